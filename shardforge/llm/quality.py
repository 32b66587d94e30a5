"""Text quality from a byte-level convolutional network in numpy.

A filter is a table of weights per position and byte value. Filters slide over overlapping chunks
that cover the whole text; each chunk keeps the maximum of every filter, and a logistic layer turns
the mean over the chunks into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shardforge.llm.shared import table

WIDTH, FILTERS, CHUNK = 5, 16, 128
STEP = CHUNK - WIDTH + 1
SAMPLE_DOCS = 4000


def chunks(text: str | None) -> np.ndarray:
    """All overlapping chunks of the UTF-8 bytes, zero-padded; one blank chunk for an empty text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    n = max(1, -(-(len(data) - WIDTH + 1) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class ByteNetwork:
    filters: np.ndarray  # position x byte x filter
    weights: np.ndarray
    bias: float

    def pooled(self, parts: np.ndarray, locate: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Maximum of each filter per chunk and, on request, the position where it occurs."""
        high, where = [], []
        for at in range(0, len(parts), 64):
            block = parts[at : at + 64]
            total = self.filters[0].take(block[:, :STEP], axis=0)
            for j in range(1, WIDTH):
                total += self.filters[j].take(block[:, j : j + STEP], axis=0)
            high.append(total.max(axis=1))
            if locate:
                where.append(total.argmax(axis=1))
        return np.concatenate(high), np.concatenate(where) if locate else None

    def scores(self, texts: pd.Series) -> np.ndarray:
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            parts, total = chunks(text), np.zeros(FILTERS)
            for at in range(0, len(parts), 4096):
                total += np.tanh(self.pooled(parts[at : at + 4096])[0]).sum(axis=0)
            out[i] = total @ self.weights / len(parts) + self.bias
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fit(parts: np.ndarray, owner: np.ndarray, labels: np.ndarray, epochs: int = 14, rate: float = 0.02) -> ByteNetwork:
    """Train on chunks (rows of bytes), the document number of each in ascending order, and 0/1 labels.

    Without labels there is nothing to tell texts apart, and each scores 0.5.
    """
    rng = np.random.default_rng(0)
    net = ByteNetwork(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.5, FILTERS), 0.0)
    if not len(labels):
        net.weights[:] = 0
        return net
    share = np.clip(labels.mean(), 0.01, 0.99)
    net.bias = float(np.log(share / (1 - share)))
    state = [np.zeros_like(net.filters), np.zeros_like(net.filters), np.zeros(FILTERS + 1), np.zeros(FILTERS + 1)]
    starts = np.searchsorted(owner, np.arange(len(labels) + 1))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 64):
            docs = order[at : at + 64]
            rows = np.concatenate([np.arange(starts[d], starts[d + 1]) for d in docs])
            local = np.repeat(np.arange(len(docs)), starts[docs + 1] - starts[docs])
            high, where = net.pooled(parts[rows], locate=True)
            active = np.tanh(high)
            count = np.bincount(local, minlength=len(docs))[:, None]
            mean = np.stack([np.bincount(local, active[:, f], len(docs)) for f in range(FILTERS)], axis=1) / count
            error = (1 / (1 + np.exp(-(mean @ net.weights + net.bias))) - labels[docs]) / len(docs)
            back = (error[:, None] * net.weights / count)[local] * (1 - active**2)
            slope = np.zeros_like(net.filters)
            for j in range(WIDTH):
                np.add.at(slope[j], (parts[rows][np.arange(len(rows))[:, None], where + j], np.arange(FILTERS)), back)
            head = np.append(error @ mean, error.sum())
            step += 1
            moves = []
            for k, g in ((0, slope), (2, head)):  # Adam
                state[k] = 0.9 * state[k] + 0.1 * g
                state[k + 1] = 0.99 * state[k + 1] + 0.01 * g * g
                moves.append(rate * (1 - epoch / epochs) * (state[k] / (1 - 0.9**step)) / (np.sqrt(state[k + 1] / (1 - 0.99**step)) + 1e-8))
            net.filters = (net.filters - moves[0]).astype(np.float32)
            net.weights, net.bias = net.weights - moves[1][:-1], float(net.bias - moves[1][-1])
    return net


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(documents: DataFrame, labels: DataFrame, max_docs: int = SAMPLE_DOCS) -> ByteNetwork:
    """Fit on at most ``max_docs`` labelled documents outside the held-out fifth.

    The sample is the same on every run, and each of its texts is learned from as a whole. Null labels
    are left out.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", F.coalesce("text", F.lit("")).alias("text"))
    sample = rows.toPandas().sort_values(["doc_id", "text"])
    parts = [chunks(text) for text in sample["text"]]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return fit(np.concatenate(parts) if parts else np.empty((0, CHUNK), np.uint8), owner, sample["quality"].to_numpy(float))


def quality_score(network: ByteNetwork, text: Column | str) -> Column:
    """Probability that a text is of good quality, read over its whole length; null counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(texts))

    return score(text)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and decision for every document, and whether its label could have been learned from."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    network = train(documents, table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score(network, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
