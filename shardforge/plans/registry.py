"""Jobs over registered templates and build requests, and keyed views of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardforge.operators.mapping import enable_last_member_wins
from shardforge.sources import templates as tpl
from shardforge.sources.tables import keyed_source, read_table

KNOWN_SOURCES = ("doc_feed", "catalog_docs")


def template_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declared leaf field of every current template and document type."""
    return tpl.template_fields(read_table(spark, data_dir, "index_templates"))


def template_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching templates and the mapping source of every build request."""
    return tpl.template_resolve(read_table(spark, data_dir, "build_requests"),
                                read_table(spark, data_dir, "index_templates"))


def build_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first reason each build request cannot run (or null), and requests clashing on index and type."""
    requests = read_table(spark, data_dir, "build_requests")
    resolved = template_resolve(spark, data_dir)
    r = requests.join(resolved, "request_id")
    problem = (
        F.when(F.size("matched") == 0, "no_template")
        .when(F.col("mapping_from").isNull(), "unknown_type")
        .when(F.col("num_shards").isNotNull() & (F.col("num_shards") < 1), "bad_shards")
        .when(~F.col("source_table").isin(*KNOWN_SOURCES), "unknown_source")
    )
    w = Window.partitionBy("index_name", "doc_type")
    clashes = F.array_sort(
        F.filter(F.collect_list("request_id").over(w), lambda x: x != F.col("request_id"))
    )
    return r.select(
        F.col("request_id").cast("long"), problem.alias("problem"), clashes.cast("array<bigint>").alias("clashes_with")
    )


def keyed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row as (seq, _key, _raw, doc): the body parsed into one table-wide struct of text leaves."""
    enable_last_member_wins(spark)
    rows = read_table(spark, data_dir, "doc_feed")
    return keyed_source(rows, "doc_key", json_col="body", carry=["seq"])
