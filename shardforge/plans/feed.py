"""Jobs over the raw change feed (``doc_feed``): compaction, delivery reports and shard layouts.

The feed carries re-delivered records (a repeat copies its whole row, ``seq``
included), late rows, rewritten keys and one key that is rewritten far more
than any other. Every job here is an aggregate or a map over the whole feed:
per-key selection uses ``max_by`` so partial aggregation collapses a hot key
inside each map task, and reports that rank or count keep only small
per-group results on the driver side of a shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardforge.functions.hashing import java_string_hash, routing_value, shard_of
from shardforge.operators import layout
from shardforge.operators.numbering import assign_doc_numbers, doc_id_assign, number_rows, spread
from shardforge.sources.tables import read_table

FEED = "doc_feed"
# Fields that hold a list of values; in any other field an array is a type mismatch.
MULTI_VALUED = frozenset({"tags"})
HOTSPOT_COUNT = 10
FIT_SHARD_LIMIT = 1024
FIT_CHUNK = 64


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered feed row, repeats included."""
    return read_table(spark, data_dir, FEED)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with each delivery once: a repeat copies its whole row, so one row per ``seq``."""
    return feed(spark, data_dir).dropDuplicates(["seq"])


def _nulls_lowest(c: Column) -> list[Column]:
    return [c.isNotNull(), c]


def current_rows(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (a struct compared field by field)."""
    payload = F.struct(*[F.col(c) for c in rows.columns])
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    return rows.groupBy(*keys).agg(F.max_by(payload, ranked).alias("_row")).select("_row.*")


def compact(rows: DataFrame) -> DataFrame:
    """Each (doc_type, doc_key)'s current row if it is an ``index`` row; deletes remove the key.

    Current = greatest version (null lowest), then latest arrival_time, then
    greatest seq. Exact repeats tie on every field and so count once.
    """
    keyed = rows.filter(F.col("doc_key").isNotNull())
    order = [*_nulls_lowest(F.col("version")), F.col("arrival_time"), F.col("seq")]
    current = current_rows(keyed, ["doc_type", "doc_key"], order)
    return current.filter(F.col("op") == "index")


def feed_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed collapsed to each document's current ``index`` row."""
    return compact(feed(spark, data_dir)).select(
        "doc_type", "doc_key", F.col("seq").cast("long"), F.col("version").cast("long"), "body"
    )


def unique_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-null doc_key (greatest version, then body bytes, then seq); null keys all kept once."""
    rows = feed(spark, data_dir)
    order = [*_nulls_lowest(F.col("version")), *_nulls_lowest(F.col("body")), F.col("seq")]
    kept = current_rows(rows.filter(F.col("doc_key").isNotNull()), ["doc_key"], order)
    null_keys = rows.filter(F.col("doc_key").isNull()).dropDuplicates()
    return kept.unionByName(null_keys).select("seq", "doc_key", F.col("version").cast("long"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seq delivered more than once, with its copy count and arrival time."""
    return (
        feed(spark, data_dir)
        .groupBy("seq")
        .agg(
            F.first("doc_key", ignorenulls=True).alias("doc_key"),
            F.count(F.lit(1)).alias("copies"),
            F.min("arrival_time").alias("first_arrival"),
        )
        .filter(F.col("copies") > 1)
    )


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def event_day() -> Column:
    """The UTC date of ``event_time``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(_micros("event_time") / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: rows, rows more than ``late_seconds`` late, and the worst delay."""
    rows = deliveries(spark, data_dir)
    delay = (_micros("arrival_time") - _micros("event_time")) / F.lit(1_000_000.0)
    return (
        rows.select(event_day().alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay") > late_seconds, True)).alias("late_rows"),
            F.max("delay").cast("double").alias("max_delay_seconds"),
        )
    )


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys written two or more times: rows, distinct versions, deletes and the event-time span."""
    rows = deliveries(spark, data_dir).filter(F.col("doc_key").isNotNull())
    return (
        rows.groupBy("doc_type", "doc_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("version").alias("versions"),
            F.count(F.when(F.col("op") == "delete", True)).alias("deletes"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .filter(F.col("rows") >= 2)
    )


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_key, version) pairs claimed by different deliveries with different (op, body)."""
    rows = deliveries(spark, data_dir).filter(F.col("doc_key").isNotNull() & F.col("version").isNotNull())
    # A struct is never null itself, so a null body still counts as one distinct value.
    content = F.struct(F.col("op"), F.col("body"))
    return (
        rows.groupBy("doc_key", "version")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(content).alias("bodies"))
        .filter(F.col("bodies") >= 2)
        .select("doc_key", F.col("version").cast("long"), "rows", "bodies")
    )


# ------------------------------------------------------------------ placement

def shard_by_hash(spark: SparkSession, data_dir: str, num_shards: int = 7) -> DataFrame:
    """Each delivery's shard by the Java string hash of its key."""
    rows = deliveries(spark, data_dir)
    return rows.select("seq", "doc_key", shard_of(F.col("doc_key"), num_shards).alias("shard"))


def shard_by_routing(spark: SparkSession, data_dir: str, num_shards: int = 16) -> DataFrame:
    """Each delivery's shard by its tenant routing, falling back to the key."""
    rows = deliveries(spark, data_dir)
    routed = routing_value("routing", "doc_key")
    return rows.select("seq", routed.alias("routed_by"), shard_of(routed, num_shards).alias("shard"))


def doc_id_assign_job(spark: SparkSession, data_dir: str, num_shards: int = 16) -> DataFrame:
    """Dense per-shard document numbers and automatic ids for every feed row, repeats included."""
    rows = feed(spark, data_dir).select(
        "seq", F.col("doc_key").alias("_key"), shard_of(F.col("doc_key"), num_shards).alias("shard")
    )
    numbered = assign_doc_numbers(rows, num_shards, order_cols=["_key", "seq"])
    return doc_id_assign(numbered, "auto").select("seq", "shard", "doc_no", "_id")


def listing_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, doc_key, routing, _bytes) of the listing deliveries that carry a body, each once.

    Only the body's UTF-8 size is kept, before repeats are dropped, so no body is shuffled.
    """
    rows = feed(spark, data_dir).filter((F.col("doc_type") == "listing") & F.col("body").isNotNull())
    return rows.select("seq", "doc_key", "routing", F.octet_length("body").cast("long").alias("_bytes")).dropDuplicates(["seq"])


def routing_hotspots(spark: SparkSession, data_dir: str, k: int = HOTSPOT_COUNT) -> DataFrame:
    """The ``k`` routing values with the most rows, with their share of all rows and their bytes."""
    # Bodies are measured before repeats are dropped, so none is shuffled.
    rows = feed(spark, data_dir).select("seq", "routing", F.octet_length("body").alias("_bytes")).dropDuplicates(["seq"])
    per_value = rows.groupBy("routing").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )
    total = per_value.agg(F.sum("rows").alias("_total"))
    ranked = per_value.filter(F.col("routing").isNotNull() & (F.col("routing") != ""))
    top = ranked.orderBy(F.col("rows").desc(), F.col("routing").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("routing").asc())
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(w).cast("int").alias("rank"),
        "routing",
        "rows",
        (F.col("rows") / F.col("_total")).cast("double").alias("share"),
        "bytes",
    )


def shard_stats(spark: SparkSession, data_dir: str, num_shards: int = 64) -> DataFrame:
    """Documents, bytes and status of every shard of a key-hash listing build, empty shards included."""
    rows = listing_bodies(spark, data_dir).withColumn("shard", shard_of(F.col("doc_key"), num_shards))
    return layout.shard_stats(rows, num_shards, F.col("_bytes"))


def largest_shard(spark: SparkSession, data_dir: str, num_shards: int = 16) -> DataFrame:
    """The shard with the most source bytes when listings are routed by tenant."""
    rows = listing_bodies(spark, data_dir).withColumn(
        "shard", shard_of(routing_value("routing", "doc_key"), num_shards)
    )
    stats = layout.shard_stats(rows, num_shards, F.col("_bytes"))
    return layout.largest_shard(stats).select("shard", "doc_count", "source_bytes")


def _hash_weights(rows: DataFrame, placed_by: Column) -> DataFrame:
    """Rows and bytes per distinct 32-bit placement hash: all later shard counts work on this."""
    return rows.groupBy(java_string_hash(placed_by).alias("h")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_bytes").cast("long").alias("bytes")
    )


def _shard_totals(weights: DataFrame, counts: list[int]) -> DataFrame:
    """(n, shard, rows, bytes) for each shard count in ``counts``; a null hash goes to shard 0."""
    ns = F.array(*[F.lit(n) for n in counts])
    per = weights.select("rows", "bytes", F.col("h"), F.explode(ns).alias("n"))
    shard = F.coalesce(F.pmod(F.col("h"), F.col("n")), F.lit(0))
    return per.groupBy("n", shard.alias("shard")).agg(
        F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
    )


def shard_skew_report(spark: SparkSession, data_dir: str, counts: tuple[int, ...] = (4, 16, 64)) -> DataFrame:
    """Largest shard, mean, skew and empty shards for key-hash and routing placement at several counts."""
    rows = listing_bodies(spark, data_dir)
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    parts = []
    for placement, placed_by in (("key", F.col("doc_key")), ("routing", routing_value("routing", "doc_key"))):
        shards = _shard_totals(_hash_weights(rows, placed_by), list(counts))
        parts.append(
            shards.groupBy("n")
            .agg(F.max("rows").alias("max_docs"), F.count(F.lit(1)).alias("_used"))
            .withColumn("placement", F.lit(placement))
        )
    per = parts[0].unionByName(parts[1])
    out = per.crossJoin(F.broadcast(total)).select(
        "placement",
        F.col("n").cast("int").alias("n"),
        F.col("max_docs").cast("long").alias("max_docs"),
        (F.col("_total") / F.col("n")).cast("double").alias("mean_docs"),
        "_used",
    )
    return out.select(
        "placement", "n", "max_docs", "mean_docs",
        (F.col("max_docs") / F.col("mean_docs")).alias("skew"),
        (F.col("n") - F.col("_used")).cast("int").alias("empty_shards"),
    )


def shard_count_fit(
    spark: SparkSession, data_dir: str, budget_factor: float = 1.25, budget_shards: int = 8,
    limit: int = FIT_SHARD_LIMIT, chunk: int = FIT_CHUNK,
) -> DataFrame:
    """Smallest shard count in 1..limit whose largest key-hash shard fits ``budget_factor * total / budget_shards``.

    The feed is first reduced to bytes per distinct key hash (one shuffle).
    Shard counts are then tried in chunks of ``chunk``, each chunk one small
    aggregate over that reduced table, stopping at the first chunk holding a
    fitting count; only (count, largest shard) pairs reach the driver.
    """
    rows = listing_bodies(spark, data_dir)
    weights = _hash_weights(rows, F.col("doc_key")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total_bytes = weights.agg(F.sum("bytes")).first()[0] or 0
        budget = budget_factor * total_bytes / budget_shards
        found = None
        for lo in range(1, limit + 1, chunk):
            counts = list(range(lo, min(lo + chunk, limit + 1)))
            largest = (
                _shard_totals(weights, counts).groupBy("n").agg(F.max("bytes").alias("m"))
                .filter(F.col("m") <= F.lit(budget)).orderBy("n").first()
            )
            if largest is not None:
                found = (int(largest["n"]), int(largest["m"]))
                break
    finally:
        weights.unpersist()
    n, m = found if found else (None, None)
    return spark.createDataFrame(
        [(n, m, int(total_bytes), float(budget))],
        "n int, max_shard_bytes long, total_bytes long, budget double",
    )



# ------------------------------------------------------------------- segments

FLUSH_SHARDS = 4
FLUSH_BYTES = 65536
MAX_SEGMENT_BYTES = 262144


def flushed_segments(spark: SparkSession, data_dir: str, num_shards: int = FLUSH_SHARDS,
                     flush_bytes: int = FLUSH_BYTES) -> DataFrame:
    """(shard, segment, doc_count, bytes) of listing documents flushed in seq order by accumulated bytes.

    The running byte total per shard is computed over seq-range cells of each
    shard (one task per cell) plus a small table of per-cell totals, so a shard
    holding most documents is still numbered by many tasks.
    """
    rows = listing_bodies(spark, data_dir).select(
        "seq", "_bytes", shard_of(F.col("doc_key"), num_shards).alias("shard")
    )
    cells, _ = spread(rows, "shard", num_shards, range_col="seq")
    numbered = number_rows(cells, "shard", ["seq"], running={"_before": F.col("_bytes")})
    return layout.segment_sizes(layout.flush_segments(numbered, flush_bytes))


def segment_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty flushed segments per shard with their documents and bytes."""
    return flushed_segments(spark, data_dir).select(
        F.col("shard").cast("int"), F.col("segment").cast("long"), F.col("doc_count").cast("long"),
        F.col("bytes").cast("long"),
    )


def segment_merge(spark: SparkSession, data_dir: str, max_segment_bytes: int = MAX_SEGMENT_BYTES) -> DataFrame:
    """Flushed segments packed greedily, per shard, into merged groups within the cap."""
    merged = layout.merged_segments(flushed_segments(spark, data_dir), max_segment_bytes, FLUSH_SHARDS)
    return merged.select(
        F.col("shard").cast("int"), F.col("merged").cast("long"), "first_segment", "last_segment",
        F.col("segments").cast("long"), "doc_count", "bytes",
    )


def segment_layout_report(spark: SparkSession, data_dir: str, num_shards: int = FLUSH_SHARDS,
                          max_segment_bytes: int = MAX_SEGMENT_BYTES) -> DataFrame:
    """Per shard: flushed segments, merged groups, the largest group and groups above the cap."""
    sizes = flushed_segments(spark, data_dir, num_shards)
    merged = layout.merged_segments(sizes, max_segment_bytes, num_shards)
    per = merged.groupBy("shard").agg(
        F.sum("segments").alias("flushed"),
        F.count(F.lit(1)).alias("merged"),
        F.max("bytes").alias("largest_bytes"),
        F.count(F.when(F.col("bytes") > max_segment_bytes, True)).alias("oversized"),
    )
    shards = spark.range(num_shards).select(F.col("id").cast("int").alias("shard"))
    return shards.join(per, "shard", "left").select(
        "shard", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("flushed", "merged", "largest_bytes", "oversized")]
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; tests compare each job with its statement.

FEED_COMPACT_SQL = """
SELECT doc_type, doc_key, seq, version, body FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_type, doc_key
                               ORDER BY version DESC NULLS LAST, arrival_time DESC, seq DESC) AS rn
  FROM doc_feed WHERE doc_key IS NOT NULL)
WHERE rn = 1 AND op = 'index'
"""

UNIQUE_BY_ID_SQL = """
SELECT seq, doc_key, version FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_key
                               ORDER BY version DESC NULLS LAST, body DESC NULLS LAST, seq DESC) AS rn
  FROM doc_feed WHERE doc_key IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT seq, doc_key, version FROM (SELECT DISTINCT * FROM doc_feed WHERE doc_key IS NULL)
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT seq, any_value(doc_key) AS doc_key, count(*) AS copies, min(arrival_time) AS first_arrival
FROM doc_feed GROUP BY seq HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT seq, event_time, arrival_time FROM doc_feed),
x AS (SELECT DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS day,
             (epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 AS delay FROM d)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM x GROUP BY day
"""

DUPLICATE_KEYS_REPORT_SQL = """
SELECT doc_type, doc_key, count(*) AS rows, count(DISTINCT version) AS versions,
       count(*) FILTER (WHERE op = 'delete') AS deletes,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT DISTINCT * FROM doc_feed) WHERE doc_key IS NOT NULL
GROUP BY doc_type, doc_key HAVING count(*) >= 2
"""

VERSION_CONFLICTS_SQL = """
SELECT doc_key, version, count(*) AS rows, count(DISTINCT {'op': op, 'body': body}) AS bodies
FROM (SELECT DISTINCT * FROM doc_feed) WHERE doc_key IS NOT NULL AND version IS NOT NULL
GROUP BY doc_key, version HAVING count(DISTINCT {'op': op, 'body': body}) >= 2
"""

ROUTING_HOTSPOTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM doc_feed),
t AS (SELECT count(*) AS total FROM d),
g AS (SELECT routing, count(*) AS rows, coalesce(sum(strlen(body)), 0) AS bytes
      FROM d WHERE routing IS NOT NULL AND routing <> '' GROUP BY routing)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, routing ASC) AS INTEGER) AS rank,
       routing, rows, rows / total AS share, bytes
FROM g, t QUALIFY rank <= 10
"""
