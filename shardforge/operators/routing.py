"""Placing documents into shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardforge.functions.hashing import routing_value, shard_of


def shard_by_partition(df: DataFrame) -> tuple[DataFrame, int]:
    """Input partition i becomes shard i; the shard count is the partition count, empty ones included.

    No shuffle; the placement follows the input's own partitioning and cannot
    be recomputed from the key.
    """
    n = df.rdd.getNumPartitions()
    return df.withColumn("shard", F.spark_partition_id().cast("int")), n


def shard_by_hash(df: DataFrame, num_shards: int, key: str | Column = "_key") -> DataFrame:
    """Shard = non-negative Java string hash of the key mod n; null keys go to shard 0."""
    return df.withColumn("shard", shard_of(key, num_shards))


def shard_by_routing(df: DataFrame, num_shards: int, routing: str | Column, key: str | Column = "_key") -> DataFrame:
    """Place by a routing value, falling back to the key when routing is null or empty."""
    return df.withColumn("routed_by", routing_value(routing, key)).withColumn(
        "shard", shard_of(F.col("routed_by"), num_shards)
    )
