"""The listing index ``market-2026.03`` built from the raw feed, and lookups against built indexes.

Listing rows of the feed are parsed once as variants and checked against the
strict ``listing`` mapping of the ``market`` template. Rejected rows go to a
quarantine table (one row per problem); accepted ``index`` and ``delete``
rows are reduced to each key's current row by a ``max_by`` aggregate, and the
surviving documents are written as a 16-shard snapshot whose manifest is
written last.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardforge.functions.hashing import routing_value, shard_of
from shardforge.functions.paths import exclude_fields
from shardforge.functions.text import to_source
from shardforge.operators import layout, lookup
from shardforge.operators.postings import all_field as all_field_text
from shardforge.operators.mapping import enable_last_member_wins, error_rows, validate_json
from shardforge.plans import catalog, storage
from shardforge.plans import snapshot as snap
from shardforge.plans.feed import FLUSH_BYTES, FLUSH_SHARDS, MAX_SEGMENT_BYTES, MULTI_VALUED, current_rows, deliveries, event_day, feed
from shardforge.sources.tables import read_table
from shardforge.sources.templates import Mapping, load_template

MARKET_INDEX = "market-2026.03"
MARKET_TEMPLATE = "market"
LISTING = "listing"
MARKET_SHARDS = 16
DAILY_SHARDS = 4
LOOKUP_FIELDS = ["title", "category", "price"]
FEED_COLUMNS = ("seq", "doc_type", "doc_key", "routing", "op", "version", "arrival_time", *snap.SERIES)
VERSION_COLUMNS = ("doc_key", "op", "version", "arrival_time", "seq")


def checked_rows(spark: SparkSession, data_dir: str, doc_type: str, template: str,
                 rows: DataFrame | None = None) -> tuple[DataFrame, Mapping]:
    """Feed rows of ``doc_type`` with ``doc`` (typed) and ``_errors``; repeated JSON members keep the last value."""
    mapping = load_template(read_table(spark, data_dir, "index_templates"), template).mapping(doc_type)
    return checked_against(spark, rows if rows is not None else feed(spark, data_dir), doc_type, mapping), mapping


def checked_against(spark: SparkSession, rows: DataFrame, doc_type: str, mapping: Mapping, multi_valued=MULTI_VALUED) -> DataFrame:
    """Feed rows of one type with ``doc`` and ``_errors``, and the body's delivered ``size`` in its place."""
    enable_last_member_wins(spark)
    typed = rows.filter(F.col("doc_type") == doc_type).select(
        *[c for c in FEED_COLUMNS if c in rows.columns], F.octet_length("body").cast("long").alias("size"), F.col("body").alias("_raw")
    )
    return validate_json(typed, mapping, key_col="doc_key", op_col="op", multi_valued=multi_valued).drop("_raw")


def checked_listings(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> tuple[DataFrame, Mapping]:
    return checked_rows(spark, data_dir, LISTING, MARKET_TEMPLATE, rows)


def rejects(checked: DataFrame) -> DataFrame:
    """One row per (seq, field, reason) of the rejected rows, with the row's index if the feed names one."""
    return error_rows(checked, "seq", "doc_key", *series_of(checked)).dropDuplicates(
        ["seq", "field", "reason"]
    )


def series_of(rows: DataFrame) -> list[str]:
    """The column that spreads ``rows`` over several indexes, if there is one."""
    return [c for c in snap.SERIES if c in rows.columns]


def bulk_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing delivery that cannot be indexed, one row per problem."""
    checked, _ = checked_listings(spark, data_dir)
    return rejects(checked).select("seq", "doc_key", "field", "reason")


def recency(prefix: str = "") -> Column:
    """What decides between two rows of a key: version (null lowest), then arrival time, then seq."""
    version = F.col(f"{prefix}version")
    return F.struct(version.isNotNull().alias("versioned"), version.alias("version"), F.col(f"{prefix}arrival_time").alias("arrival"), F.col(f"{prefix}seq").alias("seq"))


def current_feed_rows(checked: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The accepted rows reduced to each key's current row (of each index), deletes included."""
    series = series_of(checked)
    accepted = checked.filter(F.size("_errors") == 0).select(*columns, *series)
    # The key columns come back as part of the chosen row.
    return current_rows(accepted, [*series, "doc_key"], [recency()])


def current_documents(checked: DataFrame) -> DataFrame:
    """The accepted rows that are each key's current row (of each index), without deletes.

    They are chosen by their versions and times alone. Documents are then only looked up, so that no task has to
    sort all documents that it reads. ``checked`` is read twice and should be persisted.
    """
    keys = [*series_of(checked), "doc_key", "seq"]
    chosen = current_feed_rows(checked, VERSION_COLUMNS).filter(F.col("op") == "index")
    chosen = chosen.select(*[F.col(c).alias(f"chosen_{c}") for c in dict.fromkeys((*keys, "version", "arrival_time"))])
    # Nothing of its key is more recent than the chosen row, so only that row itself and its copies can match it.
    match = recency() >= recency("chosen_")
    for key in keys:
        match = match & (F.col(key) == F.col(f"chosen_{key}"))
    accepted = checked.filter((F.size("_errors") == 0) & (F.col("op") == "index")).drop("_errors")
    return accepted.join(chosen.hint("shuffle_hash"), match, "left_semi").dropDuplicates(keys)


def placed_documents(checked: DataFrame, mapping: Mapping, doc_type: str, num_shards: int, *, routed: bool = False,
                     exclude: tuple[str, ...] = (), ordered: bool = False, texts: bool = True) -> tuple[DataFrame, T.StructType]:
    """Current documents of one type, shaped for the snapshot writer, and their document type.

    ``ordered`` documents keep the order of their deliveries and count with their delivered size. Without ``texts``,
    the writer makes their texts.
    """
    return shaped_documents(current_documents(checked), mapping, doc_type, num_shards, routed=routed, exclude=exclude, ordered=ordered, texts=texts)


def shaped_documents(docs: DataFrame, mapping: Mapping, doc_type: str, num_shards: int, *, routed: bool = False,
                     exclude: tuple[str, ...] = (), ordered: bool = False, texts: bool = True) -> tuple[DataFrame, T.StructType]:
    """Typed feed rows in the snapshot writer's columns, and their document type."""
    doc_t = docs.schema["doc"].dataType
    doc = exclude_fields(F.col("doc"), doc_t, exclude) if exclude else F.col("doc")
    placed_by = routing_value("routing", "doc_key") if routed else F.col("doc_key")
    shaped = docs.select(
        F.col("doc_key").alias("_key"), "version", "seq", "size", doc.alias("doc"), shard_of(placed_by, num_shards).alias("shard"), *series_of(docs)
    ).withColumn("_source", to_source("doc"))
    kept = mapping.without(list(exclude)) if exclude else mapping
    columns = {"order_col": "seq", "size_col": "size"} if ordered else {}
    columns["source_col"] = "_source" if texts else None
    return snap.stored_documents(shaped, kept, doc_type=doc_type, version_col="version", **columns), shaped.schema["doc"].dataType


def publish_checked(checked: DataFrame, mapping: Mapping, dest: str, index: str, opts: snap.BuildOptions) -> snap.Snapshot:
    """Quarantine (or fail on) rejected rows, compact the others and publish them at ``dest``.

    With a routing field, documents are placed by the feed's routing value. With ``flush_bytes``, shards are
    cut into segments in the order of delivery.
    """
    opts = replace(opts, unique_keys=opts.id_mode == "key")
    stored, doc_t = placed_documents(checked, mapping, mapping.doc_type, opts.num_shards, routed=opts.routing_field is not None,
                                     exclude=opts.exclude, ordered=opts.flush_bytes is not None, texts=not opts.texts_last)
    quarantined = rejects(checked).select("seq", "doc_key", "field", "reason")
    return snap.write_snapshot(stored, dest, index, {mapping.doc_type: mapping.without(list(opts.exclude))}, {mapping.doc_type: doc_t}, opts,
                               rejects=quarantined, versions=current_feed_rows(checked, VERSION_COLUMNS))


def build_feed_index(spark: SparkSession, data_dir: str, dest: str, *, doc_type: str = LISTING,
                     template: str = MARKET_TEMPLATE, index: str = MARKET_INDEX, num_shards: int = MARKET_SHARDS,
                     on_error: str = "quarantine", rows: DataFrame | None = None, **options) -> snap.Snapshot:
    """Validate one document type of the feed and publish it at ``dest``.

    ``options`` are further :class:`~shardforge.plans.snapshot.BuildOptions`.
    """
    checked, mapping = checked_rows(spark, data_dir, doc_type, template, rows)
    # Checked rows feed the rejects, the fail-mode test and the documents: parse and validate them once.
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return publish_checked(checked, mapping, dest, index, snap.BuildOptions(num_shards=num_shards, on_error=on_error, **options))
    finally:
        checked.unpersist()


def build_market(spark: SparkSession, data_dir: str, dest: str, **options) -> snap.Snapshot:
    """The listing index from the feed, rejected rows quarantined."""
    return build_feed_index(spark, data_dir, dest, **options)


def market_snapshot(spark: SparkSession, data_dir: str) -> snap.Snapshot:
    return build_market(spark, data_dir, storage.work_dir(spark, "market"))


def feed_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``market-2026.03`` from the feed and return its restored documents."""
    s = market_snapshot(spark, data_dir)
    restored = snap.open_snapshot(spark, s.dest, s.index).docs()
    return restored.select("shard", "doc_no", "_id", F.col("_version").alias("version"), "_source")


def _lookups(spark: SparkSession, data_dir: str, kind: str, index: str) -> DataFrame:
    log = read_table(spark, data_dir, "lookup_log")
    return log.filter((F.col("kind") == kind) & (F.col("index_name") == index))


def get_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, category and price of every stored listing whose id the lookup log asks about."""
    s = market_snapshot(spark, data_dir)
    ids = read_table(spark, data_dir, "lookup_log").filter(F.col("kind") == "id").select(F.col("value").alias("_id"))
    out = lookup.get_by_id(s, ids, LOOKUP_FIELDS, doc_type=LISTING)
    return out.select("_id", "title", "category", F.col("price").cast("double").alias("price"))


def id_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id lookup of ``market-2026.03`` answered with hit or miss, the stored version and shard."""
    s = market_snapshot(spark, data_dir)
    asked = _lookups(spark, data_dir, "id", MARKET_INDEX).select("lookup_id", "value")
    answered = lookup.id_lookups(s, asked)
    return answered.select(
        "lookup_id", "hit", F.col("version").cast("long"), F.col("shard").cast("int")
    )


def term_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term lookup of ``catalog-main`` with the number of documents holding the exact term."""
    postings = catalog._catalog_keyword_postings(spark, data_dir)
    asked = _lookups(spark, data_dir, "term", catalog.CATALOG_INDEX).select("lookup_id", "field", "value")
    return lookup.term_hits(postings, asked).select("lookup_id", "hits")


def lookup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups, hits and hit rate per (index, kind) over the market and catalog indexes."""
    market = market_snapshot(spark, data_dir)
    cat = catalog._catalog_snapshot(spark, data_dir)
    log = read_table(spark, data_dir, "lookup_log").filter(
        F.col("index_name").isin(MARKET_INDEX, catalog.CATALOG_INDEX)
    )
    ids = market.docs().select(F.lit(MARKET_INDEX).alias("index_name"), "_id").unionByName(
        cat.docs().select(F.lit(catalog.CATALOG_INDEX).alias("index_name"), "_id")
    ).distinct()
    market_terms = market.postings().filter(F.col("field").isin("category", "tags", "seller.name")).select(
        F.lit(MARKET_INDEX).alias("index_name"), "field", "term"
    )
    cat_terms = catalog._catalog_keyword_postings(spark, data_dir).select(
        F.lit(catalog.CATALOG_INDEX).alias("index_name"), "field", "term"
    )
    terms = market_terms.unionByName(cat_terms).distinct()
    id_hit = log.filter(F.col("kind") == "id").join(
        ids.withColumn("_hit", F.lit(True)),
        (log["index_name"] == ids["index_name"]) & (log["value"] == ids["_id"]), "left",
    ).select(log["lookup_id"], log["index_name"], log["kind"], F.coalesce("_hit", F.lit(False)).alias("hit"))
    t = log.filter(F.col("kind") == "term").alias("l")
    term_hit = t.join(
        terms.withColumn("_hit", F.lit(True)).alias("p"),
        (F.col("l.index_name") == F.col("p.index_name")) & (F.col("l.field") == F.col("p.field"))
        & (F.col("l.value") == F.col("p.term")), "left",
    ).select("l.lookup_id", "l.index_name", "l.kind", F.coalesce("_hit", F.lit(False)).alias("hit"))
    other = log.filter(~F.col("kind").isin("id", "term")).select(
        "lookup_id", "index_name", "kind", F.lit(False).alias("hit")
    )
    answered = id_hit.unionByName(term_hit).unionByName(other)
    return answered.groupBy("index_name", "kind").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.col("hit"), True)).alias("hits"),
    ).withColumn("hit_rate", (F.col("hits") / F.col("lookups")).cast("double"))


# ------------------------------------------------------- shards and segments

def snapshot_manifest(spark: SparkSession, data_dir: str, num_shards: int = 64) -> DataFrame:
    """Build the listing index in 64 shards and list every shard from its manifest, empty ones included."""
    built = build_market(spark, data_dir, storage.work_dir(spark, "manifest"), num_shards=num_shards)
    return snap.open_snapshot(spark, built.dest, built.index).shards().select("shard", "doc_count", "status")


def segmented_snapshot_build(spark: SparkSession, data_dir: str, num_shards: int = FLUSH_SHARDS, flush_bytes: int = FLUSH_BYTES,
                             max_segment_bytes: int = MAX_SEGMENT_BYTES) -> DataFrame:
    """Build the listing index with its shards written as merged segments; count each segment from the restored data."""
    built = build_market(spark, data_dir, storage.work_dir(spark, "segmented"), num_shards=num_shards,
                         flush_bytes=flush_bytes, max_segment_bytes=max_segment_bytes)
    return layout.segment_sizes(snap.restore(spark, built.dest, built.index))


# ------------------------------------------------------------- daily indexes

def build_daily(spark: SparkSession, data_dir: str, dest: str, num_shards: int = DAILY_SHARDS) -> list[snap.Snapshot]:
    """One listing index per UTC day of ``event_time``, named ``market-YYYY.MM.DD``, each a snapshot of its own.

    A day holds its own current rows: a key may be stored on one day and deleted on the next. All days are
    written in one pass over the feed; rejected rows are set aside with their day.
    """
    rows = feed(spark, data_dir).withColumn("index_name", F.concat(F.lit("market-"), F.date_format(event_day(), "yyyy.MM.dd")))
    checked, mapping = checked_listings(spark, data_dir, rows)
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored, doc_t = placed_documents(checked, mapping, LISTING, num_shards, texts=False)
        return snap.write_series(
            stored, dest, "market-daily", {LISTING: mapping}, {LISTING: doc_t},
            snap.BuildOptions(num_shards=num_shards, on_error="quarantine", unique_keys=True),
            rejects=rejects(checked), versions=current_feed_rows(checked, VERSION_COLUMNS),
        )
    finally:
        checked.unpersist()


def daily_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily listing indexes and list every shard of each from its manifest."""
    days = build_daily(spark, data_dir, storage.work_dir(spark, "daily"))
    return spark.createDataFrame([(day.index, s["shard"], s["doc_count"]) for day in days for s in day.manifest["shards"]],
                                 "index_name string, shard int, doc_count long")


# --------------------------------------------------------- incremental builds

def upsert_snapshot(spark: SparkSession, previous: snap.Snapshot, index: str, rows: DataFrame) -> snap.Snapshot:
    """Publish ``previous`` plus later feed ``rows`` as a new snapshot beside it, under the name ``index``.

    A change counts when it is more recent than the key's current row in ``previous``, which also remembers
    deleted keys; so a late older row neither replaces a document nor brings a deleted one back. Documents
    without such a change are copied as they are stored. ``previous`` stays readable.
    """
    doc_type = previous.manifest["doc_type"]
    mapping = previous.mapping()
    checked = checked_against(spark, rows, doc_type, mapping).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        old = previous.versions().select(*[F.col(c).alias(f"old_{c}") for c in VERSION_COLUMNS])
        changes = current_feed_rows(checked, (*VERSION_COLUMNS, "routing", "size", "doc"))
        newer = changes.join(old, F.col("doc_key") == F.col("old_doc_key"), "left").where(
            F.col("old_doc_key").isNull() | (recency() > recency("old_"))
        )
        newer = storage.stored(newer.select(*changes.columns))
        stored, doc_t = shaped_documents(newer.where("op = 'index'"), mapping, doc_type, previous.num_shards)
        kept = previous.docs().join(newer.select(F.col("doc_key").alias("_key")), "_key", "left_anti")
        versions = previous.versions().join(newer.select("doc_key"), "doc_key", "left_anti").unionByName(newer.select(*VERSION_COLUMNS))
        return snap.write_snapshot(
            stored.unionByName(kept.select(*stored.columns)), previous.dest, index, {doc_type: mapping}, {doc_type: doc_t},
            snap.BuildOptions(num_shards=previous.num_shards, on_error="quarantine"),
            rejects=rejects(checked).select("seq", "doc_key", "field", "reason"), versions=versions,
            extra={"previous": previous.index},
        )
    finally:
        checked.unpersist()


def document_changes(new: snap.Snapshot, previous: snap.Snapshot) -> DataFrame:
    """(_id, shard, version, action) of every document of ``new``: kept, updated or added since ``previous``."""
    now = new.versions().where("op = 'index'").select(F.col("doc_key").alias("_id"), "seq")
    before = previous.versions().where("op = 'index'").select(F.col("doc_key").alias("_id"), F.col("seq").alias("old_seq"))
    action = F.when(F.col("old_seq").isNull(), "added").when(F.col("seq") == F.col("old_seq"), "kept").otherwise("updated")
    return new.docs().join(now, "_id").join(before, "_id", "left").select("_id", "shard", F.col("_version").alias("version"), action.alias("action"))


def incremental_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing index from the first half of March, bring it up to date with the later rows, and tell what changed."""
    rows, early = feed(spark, data_dir), F.col("arrival_time") < F.lit(DIFF_CUTOFF).cast("timestamp")
    dest = storage.work_dir(spark, "incremental")
    previous = build_market(spark, data_dir, dest, rows=rows.filter(early))
    new = upsert_snapshot(spark, previous, f"{MARKET_INDEX}-updated", rows.filter(~early))
    return document_changes(new, snap.open_snapshot(spark, dest, previous.index))


# ------------------------------------------------------------ other builds

PEOPLE_INDEX = "people-2026"
PEOPLE_TEMPLATE = "people"
PROFILE = "profile"
REVIEW = "review"
DIFF_CUTOFF = "2026-03-16T00:00:00Z"
BULK_SIZE = 10000


def build_fail_on_error(spark: SparkSession, data_dir: str, num_shards: int = 4) -> DataFrame:
    """Build the profile index in fail mode; any rejected row stops it before its manifest."""
    dest = storage.work_dir(spark, "people")
    checked, _ = checked_rows(spark, data_dir, PROFILE, PEOPLE_TEMPLATE)
    rejected = checked.filter(F.size("_errors") > 0).agg(F.count_distinct("seq")).first()[0]
    try:
        built = build_feed_index(spark, data_dir, dest, doc_type=PROFILE, template=PEOPLE_TEMPLATE,
                                 index=PEOPLE_INDEX, num_shards=num_shards, on_error="fail")
        status, stored = "published", snap.doc_count(built).first()[0]
    except snap.BuildFailed:
        status, stored = "failed", 0
    return spark.createDataFrame([(status, int(rejected), int(stored))],
                                 "status string, rejected_rows long, stored_docs long")


def multi_type_index_build(spark: SparkSession, data_dir: str, num_shards: int = MARKET_SHARDS) -> DataFrame:
    """Listings (placed by key) and reviews (placed by routing, 'text' left out) in one 16-shard index."""
    dest = storage.work_dir(spark, "multi")
    listings, listing_m = checked_rows(spark, data_dir, LISTING, MARKET_TEMPLATE)
    reviews, review_m = checked_rows(spark, data_dir, REVIEW, MARKET_TEMPLATE)
    # Checked rows feed the rejects and the documents, which are read twice: parse and validate them once.
    listings, reviews = listings.persist(StorageLevel.MEMORY_AND_DISK), reviews.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        l_docs, l_t = placed_documents(listings, listing_m, LISTING, num_shards)
        r_docs, r_t = placed_documents(reviews, review_m, REVIEW, num_shards, routed=True, exclude=("text",))
        quarantined = rejects(listings).unionByName(rejects(reviews)).select("seq", "doc_key", "field", "reason")
        docs = l_docs.unionByName(r_docs, allowMissingColumns=True)
        opts = snap.BuildOptions(num_shards=num_shards, on_error="quarantine", exclude=("review.text",), routing_field="review.routing")
        built = snap.write_snapshot(
            docs, dest, MARKET_INDEX, {LISTING: listing_m, REVIEW: review_m.without(["text"])},
            {LISTING: l_t, REVIEW: r_t}, opts, rejects=quarantined,
        )
    finally:
        listings.unpersist()
        reviews.unpersist()
    restored = snap.open_snapshot(spark, built.dest, built.index).docs()
    return restored.select(F.col("_type").alias("doc_type"), "_id", "shard", F.col("_version").alias("version"))


def all_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catch-all text of accepted profile documents: indexed values in mapping order, space separated."""
    checked, mapping = checked_rows(spark, data_dir, PROFILE, PEOPLE_TEMPLATE, deliveries(spark, data_dir))
    accepted = checked.filter((F.col("op") == "index") & (F.size("_errors") == 0))
    doc_t = accepted.schema["doc"].dataType
    return accepted.select("seq", all_field_text(F.col("doc"), doc_t, mapping).alias("all_text"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between the listing index of early arrivals and of the whole feed."""
    checked, mapping = checked_listings(spark, data_dir)
    # Both indexes hold rows of the same feed: parse and validate them once.
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    early = checked.filter(F.col("arrival_time") < F.lit(DIFF_CUTOFF).cast("timestamp"))
    opts = snap.BuildOptions(num_shards=MARKET_SHARDS, on_error="quarantine")
    try:
        old, new = (publish_checked(rows, mapping, storage.work_dir(spark, name), MARKET_INDEX, opts) for rows, name in ((early, "diff-old"), (checked, "diff-new")))
    finally:
        checked.unpersist()
    a = old.docs().select("_id", F.col("_version").alias("old_version"), F.col("_source").alias("_old"))
    b = new.docs().select("_id", F.col("_version").alias("new_version"), F.col("_source").alias("_new"))
    j = a.join(b, "_id", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(~F.equal_null(F.col("old_version"), F.col("new_version")) | (F.col("_old") != F.col("_new")), "changed")
    )
    return j.select("_id", change.alias("change"), "old_version", "new_version").filter(F.col("change").isNotNull())


def bulk_export(spark: SparkSession, data_dir: str, bulk_size: int = BULK_SIZE) -> DataFrame:
    """Write each shard's documents, in _id order, as NDJSON bulk files of at most ``bulk_size`` documents.

    Every (shard, batch) is hashed to one task, so each batch is one file; the
    result is read back from the written files.
    """
    built = market_snapshot(spark, data_dir)
    out = f"{built.dest}/bulk/{built.index}"
    docs = layout.ordered_positions(built.docs().select("shard", "_id", "_source"), "shard", ["_id"])
    batches = layout.bulk_batches(docs, bulk_size, pos_col="_pos")
    action = F.to_json(F.struct(F.struct(F.lit(built.index).alias("_index"), F.lit(LISTING).alias("_type"),
                                         F.col("_id").alias("_id")).alias("index")))
    lines = batches.select("shard", "bulk_no", "_id", F.concat_ws("\n", action, F.col("_source")).alias("value"))
    (lines.repartition("shard", "bulk_no").sortWithinPartitions("shard", "bulk_no", "_id")
     .select("shard", "bulk_no", "value").write.partitionBy("shard", "bulk_no").text(out))
    written = spark.read.text(out).filter(F.col("value").startswith('{"index":'))
    ids = written.select("shard", "bulk_no", F.get_json_object("value", "$.index._id").alias("_id"))
    return ids.groupBy(F.col("shard").cast("int").alias("shard"), F.col("bulk_no").cast("long").alias("bulk_no")).agg(
        F.count(F.lit(1)).alias("doc_count"), F.min("_id").alias("first_id"), F.max("_id").alias("last_id")
    )


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committed snapshots under one root: catalog and listing indexes, not a build stopped before its manifest."""
    dest = storage.work_dir(spark, "catalog-root")
    catalog.build_catalog(spark, data_dir, dest)
    build_market(spark, data_dir, dest)
    catalog.build_catalog(spark, data_dir, dest, index="catalog-stopped", commit=False)
    return snap.list_snapshots(spark, dest).select("index_name", "doc_type", "num_shards", "doc_count")
