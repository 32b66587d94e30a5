"""Jobs over the typed catalog export (``catalog_docs``) and its ``catalog-main`` index.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that build snapshots write them under a fresh
folder of the session's shared work area (see :func:`storage.work_dir`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardforge.functions.hashing import routing_value, shard_of
from shardforge.functions.paths import exclude_fields
from shardforge.functions.text import to_source, tokens
from shardforge.operators import layout
from shardforge.operators.mapping import typed_errors
from shardforge.operators.numbering import assign_doc_numbers
from shardforge.operators.postings import (
    document_frequency,
    field_norms,
    keyword_postings,
    term_vocabulary,
    text_postings,
)
from shardforge.plans import snapshot as snap
from shardforge.plans import storage
from shardforge.sources.tables import keyed_source, read_table
from shardforge.sources.templates import Mapping, load_template

CATALOG_INDEX = "catalog-main"
CATALOG_TEMPLATE = "catalog"
CATALOG_TYPE = "item"
CATALOG_SHARDS = 12


def catalog_mapping(spark: SparkSession, data_dir: str) -> Mapping:
    return load_template(read_table(spark, data_dir, "index_templates"), CATALOG_TEMPLATE).mapping(CATALOG_TYPE)


def catalog_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    num_shards: int = CATALOG_SHARDS,
    routing: str | None = None,
    exclude: tuple[str, ...] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Catalog rows as keyed, checked, serialized and placed documents.

    ``_key`` is ``listing_id`` as text, ``doc`` the row (without excluded
    fields), ``_source`` its JSON text, and ``shard`` the Java string hash of
    the key, or of the routing column when given (falling back to the key).
    """
    rows = source if source is not None else read_table(spark, data_dir, "catalog_docs")
    return typed_documents(rows, "listing_id", catalog_mapping(spark, data_dir), num_shards, routing, exclude)


def typed_documents(rows: DataFrame, key: str, mapping: Mapping, num_shards: int, routing: str | None = None, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a typed table as keyed, checked, serialized and placed documents."""
    keyed = keyed_source(rows, key, carry=[routing] if routing else None)
    checked = typed_errors(keyed, mapping, exclude=exclude)
    doc_t = keyed.schema["doc"].dataType
    placed_by = routing_value(routing, "_key") if routing else F.col("_key")
    return checked.select(
        *([routing] if routing else []),
        "_key",
        exclude_fields(F.col("doc"), doc_t, exclude).alias("doc"),
        "_errors",
    ).withColumn("_source", to_source("doc")).withColumn("shard", shard_of(placed_by, num_shards))


def build_catalog(
    spark: SparkSession,
    data_dir: str,
    dest: str,
    *,
    index: str = CATALOG_INDEX,
    num_shards: int = CATALOG_SHARDS,
    routing: str | None = None,
    exclude: tuple[str, ...] = (),
    id_mode: str = "key",
    commit: bool = True,
    source: DataFrame | None = None,
    **options,
):
    """Build a catalog snapshot at ``dest``; every row is checked against the ``item`` mapping."""
    rows = source if source is not None else read_table(spark, data_dir, "catalog_docs")
    # A listing id stands for one row, so documents can be counted before their texts are made.
    options.setdefault("unique_keys", id_mode == "key")
    opts = snap.BuildOptions(
        num_shards=num_shards, id_mode=id_mode, routing_field=routing, exclude=tuple(exclude),
        on_error=options.pop("on_error", "fail"), **options,
    )
    return publish_typed(rows, "listing_id", catalog_mapping(spark, data_dir), dest, index, opts, commit)


def publish_typed(rows: DataFrame, key: str, mapping: Mapping, dest: str, index: str, opts: snap.BuildOptions, commit: bool = True):
    """Publish the rows of a typed table as documents of ``mapping``; refused ones are set aside or stop the build."""
    opts.check()
    docs = typed_documents(rows, key, mapping, opts.num_shards, opts.routing_field, opts.exclude)
    accepted = docs.filter(F.size("_errors") == 0)
    rejected = docs.filter(F.size("_errors") > 0).select("_key", "_source", F.explode("_errors").alias("e")).select(
        "_key", "_source", F.col("e.field").alias("field"), F.col("e.reason").alias("reason")
    )
    kept = mapping.without(list(opts.exclude))
    stored = snap.stored_documents(accepted, kept, doc_type=mapping.doc_type, source_col=None if opts.texts_last else "_source")
    return snap.write_snapshot(stored, dest, index, {mapping.doc_type: kept}, {mapping.doc_type: docs.schema["doc"].dataType}, opts, rejects=rejected, commit=commit)


def _catalog_snapshot(spark: SparkSession, data_dir: str, name: str = "catalog") -> snap.Snapshot:
    dest = storage.work_dir(spark, name)
    return build_catalog(spark, data_dir, dest)


def repair_catalog(spark: SparkSession, data_dir: str, dest: str, index: str = CATALOG_INDEX) -> DataFrame:
    """Rebuild the damaged shards of a catalog snapshot from ``catalog_docs``; tell per shard what was wrong and what it holds now.

    ``problem`` is ``missing``, ``changed`` or null for a sound shard. ``doc_count`` is counted from the repaired data.
    """
    documents = catalog_documents(spark, data_dir, num_shards=snap.read_manifest(spark, dest, index)["num_shards"]).filter(F.size("_errors") == 0)
    problems = snap.repair_snapshot(spark, dest, index, snap.stored_documents(documents, catalog_mapping(spark, data_dir), doc_type=CATALOG_TYPE))
    repaired = snap.open_snapshot(spark, dest, index)
    shards = spark.createDataFrame([(shard, problems.get(shard)) for shard in range(repaired.num_shards)], "shard int, problem string")
    held = repaired.docs().groupBy("shard").agg(F.count("*").alias("doc_count"))
    return shards.join(held, "shard", "left").select("shard", "problem", F.coalesce("doc_count", F.lit(0)).cast("long").alias("doc_count"))


# --------------------------------------------------------------- build jobs

def snapshot_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``catalog-main`` (12 shards, key-hash placement) and return its restored documents."""
    s = _catalog_snapshot(spark, data_dir)
    return snap.open_snapshot(spark, s.dest, s.index).docs().select("shard", "doc_no", "_id", "_key", "_source")


def snapshot_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``catalog-main``, then open it again by destination and name alone."""
    s = _catalog_snapshot(spark, data_dir)
    return snap.restore(spark, s.dest, CATALOG_INDEX).select("shard", "_id", "_source")


def doc_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore ``catalog-main`` and count its stored documents."""
    s = _catalog_snapshot(spark, data_dir)
    return snap.doc_count(snap.open_snapshot(spark, s.dest, CATALOG_INDEX))


def snapshot_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``catalog-main``, publish it to a second root, restore there and check every shard."""
    s = _catalog_snapshot(spark, data_dir)
    second = storage.work_dir(spark, "published")
    copy = snap.publish_snapshot(spark, s.dest, CATALOG_INDEX, second)
    return snap.shard_checks(copy, snap.open_snapshot(spark, s.dest, CATALOG_INDEX))


def build_restart_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build before its manifest, show it is invisible, re-run it and restore the result."""
    dest = storage.work_dir(spark, "restart")
    earlier = build_catalog(spark, data_dir, dest, index="catalog-earlier")
    before = earlier.manifest["shards"]
    build_catalog(spark, data_dir, dest, commit=False)
    try:
        snap.open_snapshot(spark, dest, CATALOG_INDEX)
    except snap.SnapshotMissing:
        pass
    else:
        raise snap.BuildFailed("a stopped build became readable")
    build_catalog(spark, data_dir, dest)
    if snap.open_snapshot(spark, dest, "catalog-earlier").manifest["shards"] != before:
        raise snap.BuildFailed("an earlier snapshot changed")
    return snap.restore(spark, dest, CATALOG_INDEX).select("shard", "_id", "_source")


def verify_catalog_build(spark: SparkSession, data_dir: str, actual_rows: DataFrame) -> DataFrame:
    """Build ``actual_rows`` as the catalog index, restore it and compare it with the catalog table.

    The comparison is a multiset difference of (_key, parsed document): one
    ``missing`` row per expected document not restored, one ``unexpected``
    row per restored document not expected.
    """
    dest = storage.work_dir(spark, "verify")
    built = build_catalog(spark, data_dir, dest, source=actual_rows)
    expected = catalog_documents(spark, data_dir).select("_key", "_source")
    return snap.snapshot_verify(expected, built.docs())


def snapshot_reindex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore ``catalog-main`` and rebuild it as ``catalog-small``: 5 shards, no description or seller."""
    s = _catalog_snapshot(spark, data_dir)
    source = snap.open_snapshot(spark, s.dest, CATALOG_INDEX)
    mapping = catalog_mapping(spark, data_dir)
    exclude = ("description", "seller.*")
    doc_t = source.doc_schema()
    from shardforge.functions.text import from_source

    restored = source.docs().select("_id", from_source("_source", doc_t).alias("doc"))
    kept = restored.select(
        F.col("_id").alias("_key"), exclude_fields(F.col("doc"), doc_t, exclude).alias("doc")
    ).withColumn("_source", to_source("doc")).withColumn("shard", shard_of("_key", 5))
    small = mapping.without(list(exclude))
    stored = snap.stored_documents(kept, small, doc_type=CATALOG_TYPE)
    new = snap.write_snapshot(
        stored, s.dest, "catalog-small", {CATALOG_TYPE: small}, {CATALOG_TYPE: kept.schema["doc"].dataType},
        snap.BuildOptions(num_shards=5, exclude=exclude),
    )
    snap.open_snapshot(spark, s.dest, CATALOG_INDEX)
    return new.docs().select("_id", "shard", "_source")


def routed_snapshot_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog with documents placed by tenant, recording the routing field."""
    dest = storage.work_dir(spark, "routed")
    built = build_catalog(spark, data_dir, dest, routing="tenant")
    docs = built.docs()
    tenant = F.get_json_object("_source", "$.tenant")
    return docs.select("_id", F.when(tenant.isNull() | (tenant == ""), F.col("_id")).otherwise(tenant).alias("routing"), "shard")


def shard_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write catalog documents one folder per shard, refuse an existing folder, read key and shard back."""
    docs = catalog_documents(spark, data_dir).select("_key", "_source", "shard")
    path = storage.work_dir(spark, "shards")
    numbered = assign_doc_numbers(docs, CATALOG_SHARDS)
    numbered.select("doc_no", "_key", "_source", "shard").write.option("compression", snap.COMPRESSION).partitionBy(
        "shard"
    ).parquet(path)
    try:
        docs.write.partitionBy("shard").parquet(path)
    except Exception as exc:
        if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise snap.BuildFailed("writing over an existing shard folder did not fail")
    return spark.read.parquet(path).select("_key", F.col("shard").cast("int").alias("shard"))


def shard_by_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input partition of the catalog becomes one shard; the count is the partition count."""
    from shardforge.operators.routing import shard_by_partition

    docs = keyed_source(read_table(spark, data_dir, "catalog_docs"), "listing_id")
    placed, n = shard_by_partition(docs)
    return placed.select("_key", "shard", F.lit(n).alias("num_shards"))


# ------------------------------------------------------------ index jobs

def _placed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_documents(spark, data_dir).withColumn("_id", F.col("_key"))


def keyword_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-value postings of the catalog's ``not_analyzed`` fields, per shard."""
    m = catalog_mapping(spark, data_dir)
    return keyword_postings(_placed_typed(spark, data_dir), m, ["shard", "_id"]).select(
        "shard", "field", "term", "_id", "tf"
    )


def text_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token postings with positions of the catalog's analyzed text fields."""
    m = catalog_mapping(spark, data_dir)
    return text_postings(_placed_typed(spark, data_dir), m, ["shard", "_id"]).select(
        "shard", "field", "term", "_id", "tf", "positions"
    )


def field_norms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token length of each analyzed catalog field per document."""
    m = catalog_mapping(spark, data_dir)
    return field_norms(_placed_typed(spark, data_dir), m, ["shard", "_id"]).select("shard", "_id", "field", "length")


def _catalog_keyword_postings(spark: SparkSession, data_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    m = catalog_mapping(spark, data_dir)
    p = keyword_postings(_placed_typed(spark, data_dir), m, ["_id"])
    return p if fields is None else p.filter(F.col("field").isin(*fields))


FREQUENCY_FIELDS = ("tenant", "category", "tags", "seller.name")


def doc_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding each term of the catalog's keyword fields."""
    return document_frequency(_catalog_keyword_postings(spark, data_dir, FREQUENCY_FIELDS))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, buckets: int = 64) -> DataFrame:
    """Exact top ``k`` rows per group without sending a whole group to one task.

    Each group is split into hash buckets; each bucket keeps its own top ``k``,
    and only those candidates (at most buckets x k per group) meet in the
    final ranking.
    """
    salted = df.withColumn("_b", F.pmod(F.xxhash64(*[c for c in df.columns if c != group]), F.lit(buckets)))
    w1 = Window.partitionBy(group, "_b").orderBy(*order)
    cand = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_b")
    w2 = Window.partitionBy(group).orderBy(*order)
    return cand.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k)


def top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent terms of each catalog keyword field (ties by term)."""
    df = doc_frequency_job(spark, data_dir)
    top = top_k_per_group(df, "field", [F.col("df").desc(), F.col("term").asc()], 10)
    return top.select("field", "rank", "term", "df")


def term_vocabulary_per_shard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms, postings and tokens per shard and field, keyword and text fields together."""
    m = catalog_mapping(spark, data_dir)
    docs = _placed_typed(spark, data_dir)
    kw = keyword_postings(docs, m, ["shard", "_id"])
    tx = text_postings(docs, m, ["shard", "_id"]).drop("positions")
    return term_vocabulary(kw.unionByName(tx), ["shard", "field"]).select("shard", "field", "terms", "postings", "tokens")


def approx_distinct_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct terms per indexed catalog field."""
    m = catalog_mapping(spark, data_dir)
    docs = _placed_typed(spark, data_dir)
    kw = keyword_postings(docs, m, ["_id"]).filter(F.col("field").isin(*FREQUENCY_FIELDS)).select("field", "term")
    tx = text_postings(docs, m, ["_id"]).select("field", "term")
    return kw.unionByName(tx).groupBy("field").agg(
        F.approx_count_distinct("term", 0.01).cast("double").alias("distinct_estimate")
    )


def approx_top_terms_job(spark: SparkSession, data_dir: str, support: float = 0.0075) -> DataFrame:
    """Description tokens found in at least ``support`` of the documents that have tokens.

    Document frequencies are counted with partial aggregation (one row per
    document and distinct token), so the hottest token costs no more than
    any other; the threshold sits between the required 1% and the excluded 0.5%.
    """
    rows = read_table(spark, data_dir, "catalog_docs").select(
        F.array_distinct(tokens("description")).alias("t")
    ).filter(F.size("t") > 0)
    n = rows.count()
    df = rows.select(F.explode("t").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.filter(F.col("df") >= F.lit(support * n)).select("term", F.col("df").cast("double").alias("df_estimate"))


def bulk_batches_job(spark: SparkSession, data_dir: str, bulk_size: int = 1000) -> DataFrame:
    """Cut each of the 12 catalog shards into batches of ``bulk_size`` documents in doc_no order."""
    docs = catalog_documents(spark, data_dir).select("_key", "_source", "shard")
    numbered = assign_doc_numbers(docs, CATALOG_SHARDS)
    return layout.batch_counts(layout.bulk_batches(numbered, bulk_size)).select("shard", "bulk_no", "doc_count")


# ----------------------------------------------------------- lookup jobs

def doc_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed category, price and qty of every stored catalog document, without reading source text."""
    from shardforge.operators.lookup import doc_values

    s = _catalog_snapshot(spark, data_dir)
    return doc_values(snap.open_snapshot(spark, s.dest, CATALOG_INDEX), ["category", "price", "qty"])


def term_query_job(spark: SparkSession, data_dir: str, field: str = "category", term: str = "books") -> DataFrame:
    """Catalog documents whose ``category`` keyword is exactly ``books``."""
    from shardforge.operators.lookup import term_query

    s = _catalog_snapshot(spark, data_dir)
    return term_query(snap.open_snapshot(spark, s.dest, CATALOG_INDEX), field, term).select("_id", "shard")


def field_exclude_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents without description, tags and seller.rating (an unknown path is ignored)."""
    docs = keyed_source(read_table(spark, data_dir, "catalog_docs"), "listing_id")
    t = docs.schema["doc"].dataType
    patterns = ("description", "seller.rating", "tags.*", "no.such.field")
    return docs.select("_key", exclude_fields(F.col("doc"), t, patterns).alias("doc"))


def doc_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row as its stored source text."""
    docs = keyed_source(read_table(spark, data_dir, "catalog_docs"), "listing_id")
    return docs.select("_key", to_source("doc").alias("_source"))
