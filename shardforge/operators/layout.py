"""Shard layout: bulk batches, size-triggered segments, segment merging, shard statistics.

Positions in a given order (documents by ``_id``, feed rows by ``seq``) are
computed without funnelling a shard into one task: rows are range-partitioned
on (shard, order), sorted inside each partition, and each partition's rows of
a shard are counted. A small table of those counts (partitions x shards rows)
gives every partition its offset within each shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardforge.operators.numbering import number_rows, spread
from shardforge.plans.storage import stored


def ordered_positions(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    *,
    pos_col: str = "_pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """0-based rank of each row within its group in ``order_cols`` order.

    Row order inside a partition is fixed by a total sort, so positions are
    stable when a task is retried; the record number comes from
    ``monotonically_increasing_id``, whose low 33 bits count records within
    the partition. (For numeric orders with running totals, see
    :func:`shardforge.operators.numbering.spread` with ``range_col``.)
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, group_col, *order_cols).sortWithinPartitions(group_col, *order_cols)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_rec", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    # Range bounds are sampled anew on every run, so counts and positions must come from one stored result.
    ranged = ranged.checkpoint()
    per_part = ranged.groupBy(group_col, "_pid").agg(
        F.min("_rec").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(group_col, "_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_o"))
    out = ranged.join(F.broadcast(offsets), [group_col, "_pid"], "left")
    out = out.withColumn(pos_col, (F.col("_o") + F.col("_rec") - F.col("_first")).cast("long"))
    return out.drop("_pid", "_rec", "_first", "_o")


def bulk_batches(docs: DataFrame, bulk_size: int, pos_col: str = "doc_no") -> DataFrame:
    """Add ``bulk_no``: consecutive batches of ``bulk_size`` documents per shard (one batch when <= 0)."""
    if bulk_size is None or bulk_size <= 0:
        return docs.withColumn("bulk_no", F.lit(0).cast("long"))
    return docs.withColumn("bulk_no", F.floor(F.col(pos_col) / F.lit(bulk_size)).cast("long"))


def batch_counts(docs: DataFrame) -> DataFrame:
    return docs.groupBy("shard", "bulk_no").agg(F.count(F.lit(1)).alias("doc_count"))


def flush_segments(df: DataFrame, flush_bytes: int, before_col: str = "_before") -> DataFrame:
    """Add ``segment`` = bytes of the shard's earlier documents integer-divided by ``flush_bytes``."""
    if flush_bytes is None or flush_bytes <= 0:
        raise ValueError("flush_bytes must be positive")
    return df.withColumn("segment", F.floor(F.col(before_col) / F.lit(flush_bytes)).cast("long"))


def segment_sizes(df: DataFrame, bytes_col: str = "_bytes") -> DataFrame:
    return df.groupBy("shard", "segment").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum(bytes_col).cast("long").alias("bytes")
    )


def merge_plan(sizes: DataFrame, max_segment_bytes: int, num_shards: int) -> DataFrame:
    """Map each (shard, segment) to its merged group: adjacent segments packed while within the cap.

    Packing is greedy: a group takes segments until the next one would pass the cap. Where a group ends
    depends only on where it starts, so the step is split in two. First every segment finds the start of the
    next group, had it opened one itself: the number of segments that end within the cap from its own
    start. Then the starts are followed from each shard's first segment, doubling the stride in every
    pass. Both work on cells of segments, so no task holds a shard's whole list.
    """
    def cells(rows: DataFrame, order: str) -> DataFrame:
        return stored(spread(rows, "shard", num_shards, range_col=order)[0])

    by_segment = cells(sizes.select("shard", "segment", "bytes"), "segment")
    placed = stored(number_rows(by_segment, "shard", ["segment"], pos_col="pos", running={"start": F.col("bytes")}).select("shard", "segment", "bytes", "pos", "start"))
    ends = placed.select("shard", "pos", (F.col("start") + F.col("bytes")).alias("at"), F.lit(1).alias("ended"))
    limits = placed.select("shard", "pos", (F.col("start") + F.lit(max_segment_bytes)).alias("at"), F.lit(0).alias("ended"))
    along = number_rows(cells(ends.unionByName(limits), "at"), "shard", ["at", F.desc("ended")], running={"fitting": F.col("ended")})
    jumps = along.where("ended = 0").select("shard", "pos", F.greatest("fitting", F.col("pos") + 1).alias("to"))
    jumps = stored(jumps.join(placed.select("shard", F.col("pos").alias("to")), ["shard", "to"]))
    starts = placed.where("pos = 0").select("shard", "pos")
    while True:
        further = stored(starts.join(jumps, ["shard", "pos"]).select("shard", F.col("to").alias("pos")))
        if further.isEmpty():
            break
        starts = starts.unionByName(further)
        jumps = stored(jumps.join(jumps.select("shard", F.col("pos").alias("to"), F.col("to").alias("far")), ["shard", "to"]).select("shard", "pos", F.col("far").alias("to")))
    opened = placed.join(starts.withColumn("opens", F.lit(1)), ["shard", "pos"], "left").fillna(0, ["opens"])
    counted = number_rows(cells(opened, "pos"), "shard", ["pos"], pos_col="_pos", running={"groups": F.col("opens")})
    return counted.select("shard", "segment", (F.col("groups") + F.col("opens") - 1).alias("merged"))


def merged_segments(sizes: DataFrame, max_segment_bytes: int, num_shards: int) -> DataFrame:
    """Rows ``(shard, merged, first_segment, last_segment, segments, doc_count, bytes)``."""
    sizes = stored(sizes)
    plan = merge_plan(sizes, max_segment_bytes, num_shards)
    return (
        sizes.join(plan, ["shard", "segment"])
        .groupBy("shard", "merged")
        .agg(
            F.min("segment").alias("first_segment"),
            F.max("segment").alias("last_segment"),
            F.count(F.lit(1)).alias("segments"),
            F.sum("doc_count").cast("long").alias("doc_count"),
            F.sum("bytes").cast("long").alias("bytes"),
        )
    )


def shard_stats(df: DataFrame, num_shards: int, bytes_col: Column | None = None) -> DataFrame:
    """Documents, source bytes and status for every shard 0..n-1, empty shards included."""
    b = bytes_col if bytes_col is not None else F.octet_length("_source")
    spark = df.sparkSession
    stats = df.groupBy("shard").agg(
        F.count(F.lit(1)).alias("doc_count"), F.coalesce(F.sum(b), F.lit(0)).cast("long").alias("source_bytes")
    )
    shards = spark.range(num_shards).select(F.col("id").cast("int").alias("shard"))
    return (
        shards.join(stats, "shard", "left")
        .select(
            "shard",
            F.coalesce("doc_count", F.lit(0)).cast("long").alias("doc_count"),
            F.coalesce("source_bytes", F.lit(0)).cast("long").alias("source_bytes"),
        )
        .withColumn("status", F.when(F.col("doc_count") == 0, "empty").otherwise("ok"))
    )


def largest_shard(stats: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` shards with the most source bytes; ties go to the lowest shard."""
    return stats.orderBy(F.col("source_bytes").desc(), F.col("shard").asc()).limit(k)
