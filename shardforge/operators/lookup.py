"""Reading a restored snapshot: doc values, lookups by id and by term, counts.

Lookups are joins, not loops: a batch of ids or terms is a DataFrame joined
to the stored documents or postings, so a lookup log of any size runs as one
distributed job. Where ids are keys and placed by their own hash, the shard of
each wanted id is part of the join, so Spark skips the shards that hold none
of them. Bloom filters on ``_id`` and ``term`` skip row groups for single values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardforge.functions.hashing import java_string_hash_folded
from shardforge.functions.text import from_source


def _leaf(col, path: tuple[str, ...]):
    c = col
    for p in path:
        c = c[p]
    return c


def doc_values(snap, fields: list[str], doc_type: str | None = None) -> DataFrame:
    """``_id`` and the typed doc-value columns of ``fields``; never reads ``_source``.

    Raises when a field is not flagged ``doc_values`` in the snapshot's mapping.
    """
    mapping = snap.mapping(doc_type)
    cols = [F.col("_id")]
    for name in fields:
        spec = mapping.field(name)
        if not spec.doc_values:
            raise ValueError(f"field {name!r} has no doc values")
        cols.append(_leaf(F.col("values"), spec.path).alias(name.replace(".", "_")))
    docs = snap.docs()
    if doc_type:
        docs = docs.filter(F.col("_type") == doc_type)
    return docs.select(*cols)


def stored_fields(snap, fields: list[str], doc_type: str | None = None) -> list:
    """Column expressions for ``fields``: doc values when flagged, else parsed from ``_source``."""
    mapping = snap.mapping(doc_type)
    schema = snap.doc_schema(doc_type)
    need_source = [f for f in fields if not mapping.field(f).doc_values]
    parsed = None
    if need_source:
        parsed = from_source("_source", schema)
    cols = []
    for name in fields:
        spec = mapping.field(name)
        if spec.doc_values:
            cols.append(_leaf(F.col("values"), spec.path).alias(name.replace(".", "_")))
        else:
            cols.append(_leaf(parsed, spec.path).cast(spec.spark_type).alias(name.replace(".", "_")))
    return cols


def placed_by_id(snap) -> bool:
    """Whether a document's shard follows from its ``_id`` alone."""
    return snap.manifest["id_mode"] == "key" and snap.manifest["routing_field"] is None


def documents_by_id(snap, ids: DataFrame, id_col: str) -> DataFrame:
    """Stored documents whose ``_id`` is in ``ids``. Where the shard follows from the id, other shards are not read."""
    wanted = ids.select(F.col(id_col).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    if not placed_by_id(snap):
        return snap.docs().join(wanted, "_id", "left_semi")
    # Spark prunes partitions only by deterministic values, which rules out calling the JVM's own hash.
    shard = F.pmod(java_string_hash_folded("_id"), F.lit(snap.num_shards)).cast("int")
    return snap.docs().join(wanted.withColumn("shard", shard), ["shard", "_id"], "left_semi")


def get_by_id(snap, ids: DataFrame, fields: list[str], id_col: str = "_id", doc_type: str | None = None) -> DataFrame:
    """Stored documents whose ``_id`` is in ``ids``, with the chosen fields; unknown ids give no row."""
    hits = documents_by_id(snap, ids, id_col)
    if doc_type:
        hits = hits.filter(F.col("_type") == doc_type)
    return hits.select("_id", *stored_fields(snap, fields, doc_type))


def term_query(snap, field: str, term: str) -> DataFrame:
    """Stored documents holding ``term`` exactly in keyword field ``field``; each once, no scoring."""
    postings = snap.postings().filter((F.col("field") == field) & (F.col("term") == term)).select("shard", "doc_no")
    return snap.docs().join(postings.distinct(), ["shard", "doc_no"], "left_semi")


def id_lookups(snap, lookups: DataFrame, value_col: str = "value") -> DataFrame:
    """Each lookup row with ``hit``, and the stored ``version`` and ``shard`` on a hit."""
    docs = documents_by_id(snap, lookups, value_col).select(F.col("_id").alias("_hit_id"), F.col("_version").alias("version"), "shard")
    j = lookups.join(docs, F.col(value_col) == F.col("_hit_id"), "left")
    return j.withColumn("hit", F.col("_hit_id").isNotNull()).drop("_hit_id")


def term_hits(postings: DataFrame, lookups: DataFrame, field_col: str = "field", value_col: str = "value",
              doc_col: str = "_id") -> DataFrame:
    """Per lookup row, the number of distinct documents holding the exact term in the named field."""
    per_term = postings.groupBy(F.col("field").alias("_f"), F.col("term").alias("_t")).agg(
        F.count_distinct(doc_col).alias("hits")
    )
    j = lookups.join(per_term, (F.col(field_col) == F.col("_f")) & (F.col(value_col) == F.col("_t")), "left")
    return j.withColumn("hits", F.coalesce("hits", F.lit(0)).cast("long")).drop("_f", "_t")
