"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks. Distinct blocks are sorted and get integer names; then adjacent
pairs of names are named in turn, until one name is left per document. Equal names at the same
level mean equal texts: unlike a hash, a name cannot collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardforge.llm.shared import spread_join, stored, table

BLOCK = 1024


def _named(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` with a ``name``: one integer per distinct ``key``, in sorted order within partitions."""
    names = stored(rows.groupBy(*key).agg(F.count("*").alias("n")).sortWithinPartitions(*key).withColumn("name", F.monotonically_increasing_id()))
    return spread_join(rows, names, list(key), "n", ["id", "row"]).drop(*key, "n")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``documents``.

    Texts are compared without ASCII white space; null counts as empty. Of equal texts the longest
    original stays, then the smallest id. Of rows that repeat an id and a text, all are marked alike.

    A document whose length and checksum occur once has no equal, so only the others are named.
    """
    text = F.coalesce(text_col, F.lit(""))
    plain = F.translate(text, " \t\n\x0b\x0c\r", "")
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("row"), F.char_length(text).alias("n_chars"), plain.alias("plain"))
    listed = stored(rows.select("id", "row", "n_chars", F.struct(F.char_length("plain").alias("n"), F.xxhash64("plain").alias("sum")).alias("mark"), F.sha2(F.col("plain").cast("binary"), 256).alias("text_sha256")))
    repeated = listed.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    open_rows = listed.join(repeated, "mark", "left_semi").select("id", "row").distinct()
    cut = F.regexp_extract_all("plain", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    texts = stored(rows.join(open_rows.withColumnRenamed("id", "open_id").withColumnRenamed("row", "open_row"), F.expr("row = open_row and id <=> open_id"), "left_semi").select("id", "row", "plain"))
    level = texts.select("id", "row", F.posexplode(F.when(F.length("plain") > 0, cut).otherwise(F.array(F.lit("")))).alias("at", "block"))
    names, depth, done = stored(_named(level, "block")), 0, None
    while True:
        sizes = names.groupBy("id", "row").agg(F.max("at").alias("last"), F.max("name").alias("name"))
        whole = sizes.where("last = 0").select("id", "row", F.struct(F.lit(depth).alias("depth"), "name").alias("identity"))
        done = whole if done is None else done.unionByName(whole)
        rest = names.join(sizes.where("last > 0").select(F.col("id").alias("_id"), F.col("row").alias("_row")), F.expr("row = _row and id <=> _id"), "left_semi")
        pairs = stored(
            rest.groupBy("id", "row", F.expr("at div 2").cast("int").alias("at"))
            .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"), F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"))
        )
        if pairs.isEmpty():
            break
        names, depth = stored(_named(pairs, "a", "b")), depth + 1
    done = done.select(F.col("id").alias("_id"), F.col("row").alias("_row"), "identity")
    found = stored(listed.join(done, F.expr("row = _row and id <=> _id"), "left").drop("_id", "_row", "row", "mark"))
    copies = found.where("identity is not null")
    groups = stored(copies.groupBy("identity").agg(
        F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))).alias("best"), F.count("*").alias("group_size")
    ))
    # Texts without an equal are left out of the join: with no identity they would all meet in one task.
    own = F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))
    single = found.where("identity is null").withColumns({"best": own, "group_size": F.lit(1).cast("long")})
    joined = spread_join(copies, groups, ["identity"], "group_size", ["id", "n_chars"]).unionByName(single)
    return joined.select(
        "id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("n_chars") == -F.col("best.n"))).alias("kept"), "text_sha256",
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_duplicates(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
