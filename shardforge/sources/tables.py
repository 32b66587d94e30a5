"""Reading input tables and turning them into keyed documents."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardforge.operators.mapping import is_object, parse_body


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``, read with its stored schema."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def key_text(key: Column | str | list) -> Column:
    """A document key as text: one column cast to string, several as a JSON object."""
    if isinstance(key, (list, tuple)):
        if len(key) == 1:
            return key_text(key[0])
        return F.to_json(F.struct(*[F.col(k) if isinstance(k, str) else k for k in key]))
    c = F.col(key) if isinstance(key, str) else key
    return c.cast("string")


_SCALAR = re.compile(
    r"(?<![\w`])(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|BOOLEAN|VARIANT|VOID|DATE|TIMESTAMP_NTZ|TIMESTAMP|BINARY|DECIMAL\(\d+,\s*\d+\))(?![\w`])"
)


def text_leaf_type(variant_schema: str) -> str:
    """A ``schema_of_variant`` result as a struct type whose scalar leaves are all text."""
    ddl = _SCALAR.sub("STRING", variant_schema)
    ddl = re.sub(r"(?<![\w`])OBJECT<", "STRUCT<", ddl)
    ddl = re.sub(r"ARRAY<STRUCT<[^<>]*>>", "ARRAY<STRING>", ddl)
    return ddl


def json_document_type(df: DataFrame, json_col: str) -> str | None:
    """The struct type shared by every JSON object of a column: one aggregate over the whole table."""
    objects = df.select(parse_body(json_col).alias("_v")).filter(is_object(F.col("_v")))
    row = objects.agg(F.schema_of_variant_agg("_v").alias("s")).collect()[0]
    s = row["s"]
    if s is None or not s.startswith("OBJECT<") or s == "OBJECT<>":
        return None
    return text_leaf_type(s)


def keyed_source(
    df: DataFrame,
    key: Column | str | list,
    json_col: str | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """(key, document) pairs: ``_key`` as text and ``doc`` as the typed row or parsed JSON.

    Without ``json_col`` the document is the whole row as a struct. With it,
    the text is kept as ``_raw`` and parsed into one struct type for the whole
    table (all members seen anywhere, scalar leaves as text); ``doc`` is null
    when the text is null or not a JSON object.
    """
    carry = carry or []
    k = key_text(key).alias("_key")
    if json_col is None:
        return df.select(*carry, k, F.struct(*[F.col(c) for c in df.columns]).alias("doc"))
    ddl = json_document_type(df, json_col)
    raw = F.col(json_col)
    if ddl is None:
        doc = F.lit(None).cast("struct<>")
    else:
        doc = F.when(is_object(parse_body(raw)), F.from_json(raw, ddl))
    return df.select(*carry, k, raw.alias("_raw"), doc.alias("doc"))
