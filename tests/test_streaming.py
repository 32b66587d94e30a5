"""Streaming jobs equal their batch counterparts, and a restart from the checkpoint counts nothing twice."""

from pyspark.sql import functions as F

from shardforge.plans import market, storage
from shardforge.streaming import feed_stream
from tests.conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_dedup_equals_distinct_rows(spark):
    d = data_dir("odd")
    got = feed_stream.stream_dedup_delivery(spark, d)
    src = spark.read.parquet(f"{d}/doc_feed.parquet")
    assert _same(got.select(*src.columns), src.distinct())


def test_hourly_ingest_equals_batch_and_survives_restart(spark):
    d = data_dir("odd")
    rows = spark.read.parquet(f"{d}/doc_feed.parquet").dropDuplicates(["seq"])
    late = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) > 3600 * 1_000_000
    expected = rows.groupBy(F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("rows"), F.count(F.when(late, True)).alias("late_rows"))
    work = storage.work_dir(spark, "t-hourly")
    first = feed_stream.hourly_ingest(spark, d, work)
    assert _same(first.select("window_start", "rows", "late_rows"), expected)
    again = feed_stream.hourly_ingest(spark, d, work)
    assert _same(again.select("window_start", "rows", "late_rows"), expected)


def test_hourly_ingest_counts_every_row_of_a_feed_in_shuffled_files(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('odd')}/doc_feed.parquet")
    rows.repartition(6, "arrival_time").write.parquet(f"{tmp_path}/doc_feed.parquet")
    got = feed_stream.hourly_ingest(spark, str(tmp_path), storage.work_dir(spark, "t-files"))
    assert got.agg(F.sum("rows")).first()[0] == rows.select("seq").distinct().count()


def test_streamed_index_equals_full_build_after_restart(spark, tmp_path):
    """The feed comes in shuffled files with repeats, in two runs on the same checkpoint."""
    source, folder = data_dir("odd"), str(tmp_path)
    spark.read.parquet(f"{source}/index_templates.parquet").write.parquet(f"{folder}/index_templates.parquet")
    rows = spark.read.parquet(f"{source}/doc_feed.parquet")
    rows = rows.unionByName(rows.sample(0.2, seed=1)).withColumn("part", F.floor(F.rand(2) * 2)).checkpoint()
    work = storage.work_dir(spark, "t-stream-index")
    for part in range(2):
        rows.where(F.col("part") == part).drop("part").repartition(3).write.mode("append").parquet(f"{folder}/doc_feed.parquet")
        built = feed_stream.index_feed(spark, folder, work)
    full = market.build_market(spark, source, storage.work_dir(spark, "t-stream-full"))
    content = lambda s: sorted(map(tuple, s.docs().select("_id", "shard", F.coalesce("_version", F.lit(-1)), "_source").collect()))
    refused = lambda s: sorted(map(str, s.rejects().collect()))
    assert content(built) == content(full)
    assert refused(built) == refused(full)
    # Current rows are kept as plain tables, not as streaming state.
    progress = storage.list_names(spark, f"{work}/checkpoint")
    assert "offsets" in progress and "state" not in progress
