"""From raw documents to a tokenised training mix.

Each stage reads what the one before it wrote. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardforge.llm import bpe, line_dedup, mixing, near_dedup, quality
from shardforge.llm.shared import shared_folder, table

MIN_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = quality.train(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(network, "text") >= MIN_QUALITY)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    done = line_dedup.drop_shared_lines(docs).withColumn("text", F.when(F.col("text").isNotNull(), F.col("lines.kept")))
    return done.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs).where("mix.copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, as little-endian 32-bit integers."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = docs.select("doc_id", "source", bpe.tokens(spark, path, "text").alias("t"))
    return coded.select("doc_id", "source", "t.n_tokens", "t.ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("minhash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("bpe encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
