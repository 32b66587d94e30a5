"""Quality rules from a labelling of each document's lines.

A linear-chain conditional random field labels every line as content or boilerplate, from the kinds
of characters in it, the length of its words and how much of it repeats earlier text, and from the labels
beside it. Viterbi decoding finds the best labelling of the whole text. A document stays when enough
of its words lie in content lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shardforge.llm.quality import held_out
from shardforge.llm.shared import struct, table

SPACES = bytes([32, *range(9, 14)])
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
SYMBOLS = b"#*$%&|<>"
KINDS = [bytes(range(65, 91)), b"0123456789", SYMBOLS, b"!?", bytes(b for b in range(33, 127) if not chr(b).isalnum())]
FEATURES = len(KINDS) + 6
SAMPLE_DOCS = 2000
MIN_WORDS, MAX_REPEATED, MIN_CONTENT = 50, 50, 0.5


def repeated_words(words: list[bytes]) -> np.ndarray:
    """For each word, whether it lies in a run of three words that the text holds twice or more."""
    covered = np.zeros(len(words), bool)
    if len(words) > 3:
        numbers = dict(zip(dict.fromkeys(words), count()))
        codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)[1]
        _, run, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
        again = times[run] > 1
        for j in range(3):
            covered[j : j + len(again)] |= again
    return covered


@dataclass
class Lines:
    """What the rules read from a text: counts, and the features and word count of each line that has a word."""

    counts: tuple[int, ...]  # words, characters in words, symbols, repeated lines, repeated words
    features: np.ndarray
    words: np.ndarray


def read_lines(text: bytes | None) -> Lines:
    """Read a whole UTF-8 text; null counts as empty."""
    text = bytes(text or b"")
    lines = [(line, words) for line in text.split(b"\n") if (words := line.split())]
    words = list(chain.from_iterable(w for _, w in lines))
    covered = repeated_words(words)
    sizes = np.array([len(w) for _, w in lines], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
    within = np.concatenate([[0], np.cumsum(covered)])
    seen: set[bytes] = set()
    features = np.zeros((len(lines), FEATURES))
    for i, (line, held) in enumerate(lines):
        letters = sum(map(len, held))
        shares = [1 - len(line.translate(None, kind)) / len(line) for kind in KINDS]
        repeats = (within[starts[i + 1]] - within[starts[i]]) / len(held)
        features[i] = [1, *shares, min(letters / len(held), 20) / 10, math.log1p(letters) / 8, line in seen, repeats, len(set(held)) / len(held)]
        seen.add(line)
    n_chars = len(text.translate(None, SPACES + CONTINUATION))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return Lines((len(words), n_chars, n_symbols, len(lines) - len(seen), int(covered.sum())), features, sizes)


@dataclass
class LineField:
    """A linear-chain field over the labels boilerplate (0) and content (1)."""

    weights: np.ndarray  # evidence of each feature for content
    link: float  # score of two neighbouring lines that share a label

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The best labelling of a text's lines (Viterbi)."""
        scores = (features @ self.weights).tolist()
        content, plain, link = 0.0, 0.0, self.link
        back = []
        for score in scores:
            stay, leave = content >= plain - link, plain >= content - link
            back.append((stay, leave))
            content, plain = (content if stay else plain - link) + score, plain if leave else content - link
        out = np.zeros(len(scores), bool)
        label = content >= plain
        for i in range(len(scores) - 1, -1, -1):
            out[i] = label
            stay, leave = back[i]
            label = stay if label else not leave
        return out

    def content_share(self, lines: Lines) -> float:
        """Share of words in content lines; 0 for a text without words."""
        return float(lines.words[self.labels(lines.features)].sum() / max(1, lines.words.sum()))


def spliced(good: list[np.ndarray], bad: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Training texts as (features, labels): each as it is, and good ones with the lines of a bad one amid their own."""
    for label, group in ((1, good), (0, bad)):
        for lines in group:
            yield lines, np.full(len(lines), label)
    for i, lines in enumerate(good if bad else []):
        other, middle = bad[i % len(bad)], len(lines) // 2
        yield np.concatenate([lines[:middle], other, lines[middle:]]), np.repeat([1, 0, 1], [middle, len(other), len(lines) - middle])


def fit(texts: list[tuple[np.ndarray, np.ndarray]], ridge: float = 1.0, steps: int = 25) -> LineField:
    """Maximise the likelihood of each label given its features and the labels beside it, by Newton's method."""
    rows, targets = [np.empty((0, FEATURES + 1))], [np.empty(0)]
    for features, labels in texts:
        side = np.concatenate([[0], 2 * labels - 1, [0]])
        rows.append(np.column_stack([features, side[:-2] + side[2:]]))
        targets.append(labels)
    x, y = np.concatenate(rows), np.concatenate(targets)
    w = np.zeros(FEATURES + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return LineField(w[:-1], max(0.0, float(w[-1])))


@F.pandas_udf(BinaryType())
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: read_lines(text).features.tobytes())


def train(documents: DataFrame, labels: DataFrame, max_docs: int = SAMPLE_DOCS) -> LineField:
    """Fit on at most ``max_docs`` labelled documents, read whole, outside the held-out fifth.

    Lines of a document labelled good count as content, those of a bad one as boilerplate. The sample is
    the same on every run; null labels are left out. Without labels, every line is content.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", _features(F.col("text").cast("binary")).alias("x"))
    sample = rows.toPandas().sort_values(["doc_id", "x"])
    groups = [[np.frombuffer(x).reshape(-1, FEATURES) for x in sample["x"][sample["quality"] == label]] for label in (1, 0)]
    return fit(list(spliced(*groups)))


def judge_lines(field: LineField, text: Column | str) -> Column:
    """Counts of a whole text and the share of its words in content lines, as a struct; null counts as empty."""

    @F.pandas_udf(struct(n_words="long", word_chars="long", n_symbols="long", n_dup_lines="long", n_repeat_words="long", content="double"))
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = [(*lines.counts, field.content_share(lines)) for lines in map(read_lines, texts)]
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content"])

    return judge((F.col(text) if isinstance(text, str) else text).cast("binary"))


def apply_rules(documents: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """``documents`` plus a struct ``rules`` with the counts, ``content``, ``base_failed`` and ``kept``.

    A text fails the base rules with under ``MIN_WORDS`` words, or when over ``MAX_REPEATED`` percent of its
    words lie in three-word runs that it repeats. Others are kept when at least half of their words lie
    in content lines. Every row is judged by itself; a column named ``rules`` is replaced.
    """
    judged = documents.withColumn("rules", judge_lines(field, text_col))
    failed = (F.col("rules.n_words") < MIN_WORDS) | (100 * F.col("rules.n_repeat_words") > MAX_REPEATED * F.col("rules.n_words"))
    rules = F.col("rules").withField("base_failed", failed).withField("kept", ~failed & (F.col("rules.content") >= MIN_CONTENT))
    return judged.withColumn("rules", rules)


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the counts that the rules read, and whether it stays."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    judged = apply_rules(documents, train(documents, table(spark, data_dir, "labels")))
    return judged.select("doc_id", "rules.*")
