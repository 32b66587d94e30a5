"""Structured Streaming jobs over the change feed.

The feed table is read as a file stream. Each job keeps its state and
progress in a checkpoint folder, so a stopped query resumes where it left
off without counting a delivery twice:

* ``stream_dedup_delivery`` drops re-delivered records with ``dropDuplicates``
  on ``seq`` and writes to a file sink, whose commit log makes the output
  exactly-once across restarts.
* ``stream_hourly_ingest`` and ``reject_stream_monitor`` keep running
  aggregates and write every micro-batch's updated rows to their own
  ``batch_id=<n>`` folder (overwritten on replay, so a retried batch is
  idempotent); the current result is the newest row per key.
* ``feed_stream_index`` writes each micro-batch's current documents in the same
  way, and publishes what has streamed in so far as a snapshot.

The jobs run with ``trigger(availableNow=True)``: they process everything
present and stop, which is how a scheduled incremental run uses them. On a
cluster, configure the RocksDB state store provider for large dedup state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardforge.operators.mapping import enable_last_member_wins, error_rows, validate_json
from shardforge.plans import market, storage
from shardforge.plans import snapshot as snap
from shardforge.plans.feed import MULTI_VALUED, current_rows
from shardforge.plans.quality import feed_mappings
from shardforge.sources.tables import read_table
from shardforge.sources.templates import load_template

FEED = "doc_feed"
LATE_SECONDS = 3600


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table as a file stream, with the table's stored schema."""
    schema = read_table(spark, data_dir, FEED).schema
    path = f"{data_dir.rstrip('/')}/{FEED}.parquet"
    reader = spark.readStream.schema(schema)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: stream its folder, admitting only that file.
    return reader.option("pathGlobFilter", f"{FEED}.parquet").parquet(data_dir.rstrip("/"))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batches_to(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    rows = spark.read.parquet(out)
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "batch_id")
                                   .alias("_r")).select(*keys, "_r.*").drop("batch_id")


def dedup_deliveries(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Stream the feed into ``work``, each seq once however late its repeat comes; return the output."""
    stream = feed_stream(spark, data_dir).dropDuplicates(["seq"])
    _run(stream.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_dedup_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivery of the feed once, after streaming the whole table."""
    return dedup_deliveries(spark, data_dir, storage.work_dir(spark, "stream-dedup"))


def hourly_ingest(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Rows and late rows per event-time hour, updated batch by batch into ``work``.

    There is no watermark: files may arrive in any order, and no row is too late to count.
    """
    stream = feed_stream(spark, data_dir).select("seq", "event_time", "arrival_time").dropDuplicates(["seq"])
    late = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) > LATE_SECONDS * 1_000_000
    counts = stream.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, True)).alias("late_rows")
    ).select(F.col("w.start").alias("window_start"), "rows", "late_rows")
    out = f"{work}/out"
    _run(counts.writeStream.outputMode("update").foreachBatch(_batches_to(out)), f"{work}/checkpoint")
    return _latest_per_key(spark, out, ["window_start"])


def stream_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per UTC hour of event time, with the late ones, after streaming the whole table."""
    return hourly_ingest(spark, data_dir, storage.work_dir(spark, "stream-hourly"))


def reject_monitor(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Rejected deliveries per (doc_type, field, reason), counted as the feed streams in."""
    enable_last_member_wins(spark)
    stream = feed_stream(spark, data_dir).dropDuplicates(["seq"]).withColumn("_raw", F.col("body")).withColumn(
        "_key", F.col("doc_key")
    )
    parts = []
    for doc_type, mapping in feed_mappings(spark, data_dir).items():
        checked = validate_json(stream.filter(F.col("doc_type") == doc_type), mapping, op_col="op", multi_valued=MULTI_VALUED)
        parts.append(error_rows(checked, "seq", "doc_type"))
    errors = parts[0]
    for p in parts[1:]:
        errors = errors.unionByName(p)
    counts = errors.groupBy("doc_type", "field", "reason").agg(F.count(F.lit(1)).alias("row_count"))
    out = f"{work}/out"
    _run(counts.writeStream.outputMode("update").foreachBatch(_batches_to(out)), f"{work}/checkpoint")
    return _latest_per_key(spark, out, ["doc_type", "field", "reason"])


def reject_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected deliveries per type, field and reason after streaming the whole table."""
    return reject_monitor(spark, data_dir, storage.work_dir(spark, "stream-rejects"))


def index_feed(spark: SparkSession, data_dir: str, work: str) -> snap.Snapshot:
    """Take in the listing rows that are new since the last run on ``work``, and publish the index as it stands now.

    Each micro-batch is checked once and leaves its keys' current rows, deletes included, and its rejected rows in
    folders of its own, which a retry overwrites. The newest of a key's rows counts, so rows may come late, repeated
    or in any order, and no state is kept but these folders. A run that stops publishes nothing; the next one resumes
    at its checkpoint. Every run publishes to a folder of its own.
    """
    enable_last_member_wins(spark)
    mapping = load_template(read_table(spark, data_dir, "index_templates"), market.MARKET_TEMPLATE).mapping(market.LISTING)
    columns = (*market.VERSION_COLUMNS, "routing", "size", "doc")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        checked = market.checked_against(batch.sparkSession, batch, market.LISTING, mapping).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _batches_to(f"{work}/current")(market.current_feed_rows(checked, columns), batch_id)
            _batches_to(f"{work}/refused")(error_rows(checked, "seq", "doc_key"), batch_id)
        finally:
            checked.unpersist()

    _run(feed_stream(spark, data_dir).writeStream.foreachBatch(take_in), f"{work}/checkpoint")
    latest = storage.stored(current_rows(spark.read.parquet(f"{work}/current").select(*columns), ["doc_key"], [market.recency()]))
    docs, doc_t = market.shaped_documents(latest.where("op = 'index'"), mapping, market.LISTING, market.MARKET_SHARDS)
    return snap.write_snapshot(
        docs, storage.work_dir(spark, "streamed"), market.MARKET_INDEX, {market.LISTING: mapping}, {market.LISTING: doc_t},
        snap.BuildOptions(num_shards=market.MARKET_SHARDS, on_error="quarantine"),
        rejects=spark.read.parquet(f"{work}/refused").drop("batch_id").distinct(), versions=latest.select(*market.VERSION_COLUMNS),
    )


def feed_stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing documents of the published index after streaming the whole table."""
    built = index_feed(spark, data_dir, storage.work_dir(spark, "stream-index"))
    return snap.restore(spark, built.dest, built.index).select("_id", "shard", F.col("_version").alias("version"))
