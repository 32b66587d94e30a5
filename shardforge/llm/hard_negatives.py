"""Hard negatives from candidate lists that clusters of anchors share.

Anchors are clustered by direction. For a cluster, no candidate can score higher with any member
than its length times the cosine of its angle to the centre, less the angle of the member farthest
from the centre. Candidates are sorted by that bound once for each cluster, and every member walks
the shared list until the bound shows that nothing further down can enter its results.

Candidates stay in the partitions they are in; only blocks of anchors are sent to them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardforge.llm.shared import stored

#: Anchors that are sent to the tasks at a time, and members of a cluster on average.
BLOCK_ANCHORS, CLUSTER_ANCHORS = 8192, 64
#: Candidates sorted together in a task, and those scored before a member's bound is tested again.
LIST_ROWS, WALK_ROWS = 16384, 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)


def cluster(vectors: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Cluster number of each vector: k-means over directions, the same on every run."""
    points = unit(vectors)
    centres = points[:: max(1, CLUSTER_ANCHORS)]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        centres = np.where(np.linalg.norm(total, axis=1, keepdims=True) > 0, unit(total), centres)
    return (points @ centres.T).argmax(axis=1)


def products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where every sum fits its 53 bits."""
    if float(np.abs(rows).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * rows.shape[1] < 2**53:
        return (rows.astype(float) @ anchors.astype(float).T).astype(np.int64)
    return rows @ anchors.T


def upper_bounds(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Per row, what its score with any anchor divided by that anchor's length cannot exceed."""
    members = unit(anchors.astype(float))
    centre = unit(members.sum(axis=0, keepdims=True))[0]
    reach = np.arccos(np.clip(members @ centre, -1, 1)).max()
    size = np.linalg.norm(rows.astype(float), axis=1)
    angle = np.arccos(np.clip(rows @ centre / np.where(size > 0, size, 1), -1, 1))
    return size * np.cos(np.maximum(0, angle - reach)) * (1 + 1e-9) + 1e-6


class Best:
    """The ``k`` best (score, id) pairs offered so far with scores up to ``ceiling`` and from ``floor``."""

    def __init__(self, k: int, floor: float = -math.inf, ceiling: float = math.inf):
        self.k, self.floor, self.ceiling = k, floor, ceiling
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needed) & (scores <= self.ceiling)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]

    @property
    def needed(self) -> float:
        """A score below this cannot enter any more."""
        return max(self.floor, self.scores[-1]) if len(self.scores) == self.k else self.floor


def _walk(anchors: pd.DataFrame, same_label: bool, lists: Callable[[pd.Series], list[Best]]):
    """Scan of candidate batches that fills the lists of every anchor with rows of its own or of other labels."""
    vectors = np.stack(anchors["q"].to_list()).astype(np.int64)
    sizes, labels, ids = np.linalg.norm(vectors.astype(float), axis=1), anchors["label"].to_numpy(), anchors["id"].to_numpy()
    groups = [np.flatnonzero(anchors["cluster"].to_numpy() == c) for c in np.unique(anchors["cluster"])]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [lists(row) for _, row in anchors.iterrows()]
        for whole in batches:
            rows_all = np.stack(whole["q"].to_list()).astype(np.int64) if len(whole) else np.empty((0, vectors.shape[1]), np.int64)
            for at in range(0, len(whole), LIST_ROWS):
                rows, part = rows_all[at : at + LIST_ROWS], whole.iloc[at : at + LIST_ROWS]
                row_ids, row_labels = part["id"].to_numpy(), part["label"].to_numpy()
                for members in groups:
                    bounds = upper_bounds(rows, vectors[members])
                    order = np.argsort(-bounds)
                    for start in range(0, len(order), WALK_ROWS):
                        top = bounds[order[start]]
                        members = np.array([m for m in members if top * sizes[m] >= min(b.needed for b in best[m])], int)
                        if not len(members):
                            break
                        chosen = order[start : start + WALK_ROWS]
                        scores = products(rows[chosen], vectors[members])
                        for m, score in zip(members, scores.T):
                            fits = (row_labels[chosen] == labels[m]) == same_label
                            if same_label:
                                fits &= row_ids[chosen] != ids[m]
                            for b in best[m]:
                                b.offer(score[fits], row_ids[chosen][fits])
        for m, found in enumerate(best):
            for i, b in enumerate(found):
                yield pd.DataFrame({"anchor_id": ids[m], "list": i, "id": b.ids, "score": b.scores})

    return walk


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row where ``is_anchor`` holds.

    Each component x becomes floor(256 * x); a score is the integer inner product with the anchor and
    must fit 64 bits. An anchor's positives are its ``positives`` best other rows of the same label. For
    each, the negatives are the ``negatives`` best rows of other labels that score between ``low`` and
    ``high`` percent of the positive. Equal scores are ranked by id.

    Rows without an id or a label and vectors that are null, empty or hold a null or non-finite
    component take no part. A repeated id counts once, with its greatest vector. Only vectors of equal
    length are compared. An anchor without positives, or a positive without negatives, has no row.
    """
    spark, x = vectors.sparkSession, F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = stored(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~bad)
        .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("q"),
                F.col(label_col).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
        .groupBy("id").agg(F.max(F.struct("q", "label", "asks")).alias("row")).select("id", "row.*")
    )
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for length, n in rows.where("asks").groupBy(F.size("q")).count().collect():
        blocks = math.ceil(n / BLOCK_ANCHORS)
        same_length = rows.where(F.size("q") == length)
        for block in range(blocks):
            anchors = same_length.where(F.col("asks") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "q", "label").orderBy("id").toPandas()
            if len(anchors):
                found = found.unionByName(_mine(same_length, anchors, positives, negatives, low, high))
    return found


def _mine(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    anchors = anchors.assign(cluster=cluster(np.stack(anchors["q"].to_list()).astype(float)))
    columns, schema = rows.select("id", "q", "label"), "anchor_id long, list int, id long, score long"
    near = columns.mapInPandas(_walk(anchors, True, lambda row: [Best(positives)]), schema)
    near = stored(_ranked(near, positives, "anchor_id").select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    # At most BLOCK_ANCHORS x positives rows.
    bands = near.where("positive_score >= 0").orderBy("anchor_id", "place").toPandas().groupby("anchor_id")["positive_score"].apply(list)
    wanted = anchors[anchors["id"].isin(bands.index)]

    def lists(row: pd.Series) -> list[Best]:
        return [Best(negatives, -(-low * score // 100), high * score // 100) for score in bands[row["id"]]]

    if not len(wanted):
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    far = _ranked(columns.mapInPandas(_walk(wanted, False, lists), schema), negatives, "anchor_id", "list")
    return (
        far.withColumn("place", F.col("list") + 1).join(near, ["anchor_id", "place"])
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
