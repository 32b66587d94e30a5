"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def struct(**kinds: str) -> StructType:
    """A struct type from field names and simple type names; needs no session, so workers can import it."""
    out = StructType()
    for name, kind in kinds.items():
        out.add(name, kind)
    return out


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


PIECES = 1000


def spread_join(rows: DataFrame, groups: DataFrame, key: list[str], count: str, spread_by: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and the number of its rows in ``count``.

    A key with more than a thousandth of all rows is split into pieces of that size, dealt by a hash of
    ``spread_by``, so that no task reads all rows of a hot key. There are at most about a thousand such keys,
    whatever the size of the data, so their list is broadcast.
    """
    piece = max(1, (groups.agg(F.sum(count)).first()[0] or 0) // PIECES)
    pieces = F.ceil(F.col(count) / piece).cast("long")
    hot = groups.where(F.col(count) > piece).select(*key, pieces.alias("_pieces"))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn("_piece", F.pmod(F.xxhash64(*spread_by), F.coalesce("_pieces", F.lit(1).cast("long"))))
    copies = groups.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    return dealt.drop("_pieces").join(copies, [*key, "_piece"]).drop("_piece")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    Clusters name it in ``spark.checkpoint.dir``; a local session without one gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder.

    The result survives lost executors and keeps its partitioning and ordering, so later joins on
    the same key need neither a shuffle nor a sort.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
