"""Shard placement expressions.

Documents are placed the way a JVM ``HashPartitioner`` places string keys:
the 32-bit ``String.hashCode`` of the key (``h = 31*h + unit`` over UTF-16
code units, wrapping), taken as a non-negative remainder of the shard count.
Spark's own ``hash`` is Murmur3 and would place keys differently, so the
JVM's string hash is called directly through ``reflect``; it stays inside the
JVM and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_string_hash(col: Column | str) -> Column:
    """32-bit signed ``String.hashCode`` of ``col``; a null string hashes to 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function(
        "reflect", F.lit("java.util.Objects"), F.lit("hashCode"), c.cast("string")
    ).cast("int")


def java_string_hash_folded(col: Column | str) -> Column:
    """The same hash as a pure SQL fold over UTF-16 code units.

    Slower than :func:`java_string_hash`; kept as an independent definition
    used to cross-check placement.
    """
    c = F.col(col) if isinstance(col, str) else col
    units = F.hex(F.encode(c.cast("string"), "UTF-16BE"))
    n = F.length(units) / 4
    folded = F.aggregate(
        F.sequence(F.lit(0), (n - 1).cast("int")),
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(
            h * 31 + F.conv(F.substring(units, i * 4 + 1, 4), 16, 10).cast("bigint"),
            F.lit(4294967296),
        ),
    )
    signed = F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded)
    return F.coalesce(F.when(F.length(units) == 0, F.lit(0)).otherwise(signed), F.lit(0)).cast("int")


def shard_of(col: Column | str, num_shards: int) -> Column:
    """Non-negative remainder of the key's string hash; null keys go to shard 0."""
    if num_shards < 1:
        raise ValueError(f"shard count must be at least 1, got {num_shards}")
    return F.coalesce(F.pmod(java_string_hash(col), F.lit(num_shards)), F.lit(0)).cast("int")


def routing_value(routing: Column | str, key: Column | str) -> Column:
    """The value that places a document: its routing, or its key when routing is null or empty."""
    r = F.col(routing) if isinstance(routing, str) else routing
    k = F.col(key) if isinstance(key, str) else key
    return F.when(r.isNull() | (r == ""), k).otherwise(r)
