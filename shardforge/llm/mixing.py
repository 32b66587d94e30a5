"""Mixing sources to target weights with Pareto order sampling.

A source whose target is f times its size takes every document floor(f) times. The rest of the
target is a sample without replacement: documents are ranked by their random odds divided by
their inclusion odds, and the lowest ranks are taken until their words fill the target.

Inclusion odds differ between documents: they grow with the square root of the number of words, so
that a full article is likelier to be taken (or repeated) than a fragment of a few words, yet a
very long text doesn't crowd out all others. Between two documents of a source, the ratio of their
odds holds exactly, wherever the target puts the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardforge.llm.shared import stored, table

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096
BROADCAST_SOURCES = 10_000


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) plus the words that each should give (target).

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` times all
    words. No target exceeds ``most`` times its source; the excess goes to the others by weight.
    Sources reach their cap in order of size per weight, so running totals in that order find
    the common level of those below it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sized = sources.withColumn("weight", F.get(cycle, turn % len(weights))).withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = sized.withColumn("level", level).withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    target = F.least("cap", F.coalesce(F.max("level").over(whole) * F.col("weight"), F.col("cap")))
    return levels.withColumn("target", target).select(*sources.columns, "target")


def _rank(size: Column, draw: Column, chance: Column) -> Column:
    """Odds of the draw over odds of inclusion, mapped to (0, 1) to cut it in ranges; null without ``chance``."""
    ratio = draw / (1 - draw) / (chance * _weight(size))
    return ratio / (1 + ratio)


def _weight(size: Column) -> Column:
    """What a document's inclusion odds are proportional to; whole numbers, so that sums don't depend on their order."""
    return F.greatest(F.lit(1).cast("long"), F.ceil(F.sqrt(size)))


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``documents`` plus a struct ``mix`` (size, source_size, target, copies), which replaces a column of that name.

    ``size`` is the number of words and ``copies`` how often the mix takes the document. Random
    numbers come from a hash of seed, id and text, so reruns agree and rows that repeat both share
    one decision. Null texts have no words. A null source is a source of its own.

    The order within a source is never sorted as a whole: words are summed over ranges of the
    rank first, and only the range in which the target is reached is put in order.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 11) + 0.5) / float(2**53)
    sized = stored(documents.select(F.col(source_col).alias("source"), size.alias("size"), draw.alias("u")))
    sources = stored(source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), (F.sum(_weight(F.col("size"))) / F.count("*")).alias("mean_weight")), weights, share, most))
    sources = sources.withColumn("factor", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    sources = sources.withColumn("whole", F.floor("factor")).withColumn("part", F.col("factor") - F.col("whole"))
    sources = sources.withColumn("chance", F.when(F.col("part") > 0, F.col("part") / (1 - F.col("part")) / F.col("mean_weight")))
    n_sources = sources.count()

    def joined(rows: DataFrame, small: DataFrame, column: str) -> DataFrame:
        small = small.withColumnRenamed("source", "_source")
        return rows.join(F.broadcast(small) if n_sources <= BROADCAST_SOURCES else small, rows[column].eqNullSafe(small["_source"]), "left").drop("_source")

    ranked = joined(sized, sources.where("part > 0").select("source", "chance", (F.col("part") * F.col("source_size")).alias("wanted")), "source").where("chance is not null")
    ranked = ranked.withColumn("rank", _rank(F.col("size"), F.col("u"), F.col("chance"))).withColumn("range", F.floor(F.col("rank") * RANGES))
    by_range = Window.partitionBy("source").orderBy("range")
    reached = (
        ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
        .withColumn("before", F.sum("words").over(by_range) - F.col("words"))
        .where("before < wanted and before + words >= wanted").select("source", F.col("range").alias("last"), "before")
    )
    edge = joined(ranked, reached, "source").where("range = last")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    cuts = (
        edge.withColumn("total", F.col("before") + running)
        .groupBy("source").agg(F.max(F.when(F.col("total") - F.col("size") / 2 <= F.col("wanted"), F.col("rank"))).alias("taken_to"), F.min("rank").alias("first"))
        .select("source", F.coalesce("taken_to", "first").alias("cut"), F.col("taken_to").isNull().alias("open"))
    )
    plan = stored(joined(sources, cuts, "source").select("source", "source_size", "target", "whole", "chance", "cut", "open"))
    # The caller's columns travel in one struct, so that none can clash with those needed here.
    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns if c != "mix"]).alias("row"), F.col(source_col).alias("from"), size.alias("size"), draw.alias("u"))
    rows = joined(rows, plan, "from")
    rank = _rank(F.col("size"), F.col("u"), F.col("chance"))
    extra = F.coalesce(F.when(F.col("open"), rank < F.col("cut")).otherwise(rank <= F.col("cut")), F.lit(False))
    return rows.select("row.*", F.struct("size", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies")).alias("mix"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    mixed = mix_sources(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
