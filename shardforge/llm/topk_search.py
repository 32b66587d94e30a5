"""Exact top-k inner-product search with a bit-sliced index.

Vectors are quantised to integers. A block of rows stores each attribute as bitmaps, one per
binary digit. A query multiplies and adds those slices with bitmap arithmetic, which gives the
scores of all rows of the block as slices too. The best rows are chosen from the most
significant slice downward, and the rows near the boundary are resolved with exact scores.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardforge.llm.shared import table

BLOCK_ROWS = 8192
QUERY_ROWS = 512
SLICE_BITS = 6


class SlicedBlock:
    """The bit slices of a block of integer vectors (rows x dimensions)."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, slice_bits: int = SLICE_BITS):
        self.ids, self.values = ids, values
        offset = values - values.min(axis=0)
        width = int(offset.max(initial=0)).bit_length()
        self.shift = max(0, width - slice_bits)
        self.bits = max(1, width - self.shift)
        digits = (offset >> self.shift).T[:, None, :] >> np.arange(self.bits)[None, :, None] & 1
        padded = np.zeros((*digits.shape[:2], -(-len(ids) // 64) * 64), np.uint8)
        padded[:, :, : len(ids)] = digits
        ones = np.packbits(padded, axis=2).view(np.uint64)
        self.slices = np.stack([ones, ~ones])  # the complement serves negative weights
        self.rows = np.packbits(np.arange(padded.shape[2]) < len(ids)).view(np.uint64)

    def score_slices(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of the weighted sum of the coarse attributes."""
        sign, size = (weights < 0).astype(int), np.abs(weights)
        digits = [np.flatnonzero(size >> j & 1) for j in range(int(size.max(initial=0)).bit_length())]
        carried: list[np.ndarray] = []
        out: list[np.ndarray] = []
        while carried or len(out) < len(digits) + self.bits:
            level = len(out)
            parts = carried + [
                self.slices[sign[d], d, level - j] for j, d in enumerate(digits) if 0 <= level - j < self.bits
            ]
            stack = np.concatenate(parts) if parts else self.rows[None] & np.uint64(0)
            carried = []
            while len(stack) > 1:  # full adders: three bitmaps become a sum and a carry
                n = len(stack) // 3
                if n:
                    a, b, c = stack[:n], stack[n : 2 * n], stack[2 * n : 3 * n]
                    half = a ^ b
                    carried.append(a & b | half & c)
                    stack = np.concatenate([half ^ c, stack[3 * n :]])
                else:
                    carried.append(stack[:1] & stack[1:])
                    stack = stack[:1] ^ stack[1:]
            out.append(stack[0] if len(stack) else self.rows & np.uint64(0))
        return out

    def top(self, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, ties to the smaller id."""
        if len(self.ids) > k:
            slices = self.score_slices(weights)
            above, level, bound = self.rows & np.uint64(0), self.rows, 0
            for i in reversed(range(len(slices))):
                chosen = above | level & slices[i]
                if np.bitwise_count(chosen).sum() >= k:
                    level, bound = level & slices[i], bound | 1 << i
                else:
                    above, level = chosen, level & ~slices[i]
            if self.shift:  # digits below the slices may lift a row over the boundary
                slack = ((1 << self.shift) - 1) * int(np.abs(weights).sum()) >> self.shift
                bound = max(0, bound - slack - 1)
                above, level = self.rows & np.uint64(0), self.rows
                for i in reversed(range(len(slices))):
                    if bound >> i & 1:
                        level = level & slices[i]
                    else:
                        above, level = above | level & slices[i], level & ~slices[i]
            rows = np.flatnonzero(np.unpackbits((above | level).view(np.uint8)))
        else:
            rows = np.arange(len(self.ids))
        scores = self.values[rows] @ weights
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def _search(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            block = SlicedBlock(rows["id"].to_numpy(), np.stack(rows["q"].to_list()).astype(np.int64))
            for query, q in zip(queries["id"], queries["q"]):
                ids, scores = block.top(np.asarray(q, np.int64), k + 1)
                keep = ids != query
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[keep][:k], "score": scores[keep][:k]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every row where ``is_query`` holds.

    Each component x becomes floor(256 * x). Scores are 64-bit integers. Rows without an id and
    vectors that are null, empty or hold a null or non-finite component take no part. A repeated
    id counts once, with its greatest vector. Only vectors of equal length are compared.

    Rows and queries are dealt into blocks of bounded size; each task scores one pair of blocks.
    """
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = (
        vectors.where(is_query.isNotNull() & F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~bad)
        .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("q"), is_query.alias("asks"))
        .groupBy("id")
        .agg(F.max("q").alias("q"), F.max("asks").alias("asks"))
        .withColumn("length", F.size("q"))
    )
    n = vectors.count()
    blocks, query_blocks = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil(vectors.where(is_query).count() / QUERY_ROWS))
    block, query_block = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(query_blocks))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    keys = ["length", "block", "query_block"]
    left = rows.withColumn("block", block).select("*", every(query_blocks).alias("query_block"))
    right = rows.where("asks").withColumn("query_block", query_block).select("*", every(blocks).alias("block"))
    found = (
        left.select("id", "q", *keys).groupBy(*keys).cogroup(right.select("id", "q", *keys).groupBy(*keys))
        .applyInPandas(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every embedding whose id is divisible by 50."""
    return top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
