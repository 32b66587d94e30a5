"""Ranked search over whole texts with the Best Position Algorithm.

Every task holds its documents as impact lists: for each query term, the documents by falling
contribution to the score. An item is answered by reading its lists downward together. A document
met in one list is looked up in all others, which marks its positions there as seen too. The best
position of a list is the end of its unbroken run of seen positions; contributions there add up
to a bound on every document not met yet, and reading stops once it is strictly below the kth score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardforge.llm.shared import stored, table

#: Items are answered in blocks of about this many terms, so what each task holds of them is bounded.
BLOCK_TERMS = 50_000
#: Cells (documents x terms) of the position table that a task builds at a time.
TABLE_CELLS = 1 << 24
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII in a UTF-8 text, with A-Z in lower case."""
    return (text or b"").translate(_LETTERS).split()


@dataclass
class Item:
    number: int
    key: int | None
    terms: np.ndarray  # distinct term numbers of its block


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[dict[bytes, int], list[Item]]]:
    """The items in blocks of about ``BLOCK_TERMS`` distinct terms, each with its numbered vocabulary."""
    vocabulary: dict[bytes, int] = {}
    block: list[Item] = []
    for number, (key, text) in enumerate(items.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).toLocalIterator()):
        found = [vocabulary.setdefault(term, len(vocabulary)) for term in dict.fromkeys(terms(text and bytes(text)))]
        block.append(Item(number, key, np.array(found, np.int64)))
        if len(vocabulary) >= BLOCK_TERMS:
            yield vocabulary, block
            vocabulary, block = {}, []
    if block:
        yield vocabulary, block


def _count_terms(vocabulary: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, often = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = terms(text)
                counts = Counter(words)
                known = [(vocabulary[t], counts[t]) for t in counts.keys() & vocabulary.keys()]
                lengths.append(len(words))
                held.append([t for t, _ in known])
                often.append([n for _, n in known])
            arrays = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "terms", "counts"])

    return count


def _holders(size: int):
    """Documents per term, summed within the task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["term", "df"])

    return count


class ImpactLists:
    """Per term, a block's documents by falling impact, and every document's position in every list."""

    def __init__(self, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((owner, -impact, term))
        self.docs, self.impacts = owner[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.place = np.full((n_terms, n_docs), -1, np.int32)
        self.place[term[order], self.docs] = np.arange(len(order)) - self.starts[term[order]]
        self.n_docs = n_docs

    def best(self, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that may be among the ``k`` best; ``floor`` is a kth score already known."""
        lists = query[self.starts[query + 1] > self.starts[query]]
        starts, lengths = self.starts[lists], self.starts[lists + 1] - self.starts[lists]
        met = np.zeros(self.n_docs, bool)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        seen = [np.zeros(n + 1, bool) for n in lengths]  # the last cell, never seen, ends the run
        best = np.zeros(len(lists), np.int64)
        read, step = 0, k
        while len(lists):
            fresh = np.unique(np.concatenate([self.docs[s + read : s + min(n, read + step)] for s, n in zip(starts, lengths)]))
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            total = np.zeros(len(fresh), np.int64)
            for i, place in enumerate(self.place[lists][:, fresh]):
                held = place >= 0
                seen[i][place[held]] = True
                total[held] += self.impacts[starts[i] + place[held]]
                best[i] += np.argmin(seen[i][best[i] :])
            docs, scores = np.append(docs, fresh), np.append(scores, total)
            read, step = read + step, 2 * step
            kth = np.partition(scores, -k)[-k] if len(scores) >= k else 0
            open_lists = best < lengths
            bound = self.impacts[(starts + best - 1)[open_lists]].sum()
            if not open_lists.any() or bound < max(kth, floor):
                break
        return docs, scores


def _answer(items: list[Item], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        found = {item.number: (none, none) for item in items}  # ids and scores, best first
        size = max(64, TABLE_CELLS // len(weights))
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                ids, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                owner = np.repeat(np.arange(len(ids)), pc.list_value_length(batch.column(2)).to_numpy())
                term, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
                share = 10 + 90 * lengths * n_docs // n_terms
                impact = weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * share[owner]))
                lists = ImpactLists(owner, term, impact, len(ids), len(weights))
                for item in items:
                    best, score = found[item.number]
                    docs, scores = lists.best(item.terms, k, score[-1] if len(score) == k else 0)
                    best, score = np.append(best, ids[docs]), np.append(score, scores)
                    order = np.lexsort((best, -score))[:k]
                    found[item.number] = best[order], score[order]
        for item in items:
            best, score = found[item.number]
            best, score = best[score > 0], score[score > 0]
            yield pa.RecordBatch.from_arrays([pa.array([x] * len(best), pa.int64()) for x in (item.number, item.key)] + [pa.array(best), pa.array(score)], ["item", "item_id", "id", "score"])

    return answer


def search(documents: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, id, score): the ``k`` documents with the highest scores above 0 for every row of ``items``.

    A term that ``df`` of ``N`` documents hold weighs floor(1000 ln((2N + 2) / (2 df + 1))). An occurrence
    count ``tf`` adds that weight times tf / (tf + 0.008 m), where m grows with the document's length
    from 10 by 90 for each average length. Each distinct term of an item counts once.

    Equal scores are ranked by id. A null text has no terms; documents and items without terms match
    nothing. Repeated rows are documents, and items, of their own. Documents without an id count in the
    statistics and are never returned. Ids are whole numbers.

    Documents are read once per block of items and stay where they are; each task returns at most
    ``k`` of them per item.
    """
    spark = documents.sparkSession
    found = spark.createDataFrame([], "item long, item_id long, id long, score long")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    for vocabulary, block in item_blocks(items, item_col, item_text_col):
        if not vocabulary:
            continue
        counted = stored(texts.mapInArrow(_count_terms(vocabulary), "id long, n long, terms array<int>, counts array<long>"))
        n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        held = counted.select("terms").mapInArrow(_holders(len(vocabulary)), "term int, df long").groupBy("term").agg(F.sum("df")).collect()
        holders = dict(map(tuple, held))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
        usable = counted.where("id is not null and size(terms) > 0")
        found = found.unionByName(usable.mapInArrow(_answer(block, weights, n_docs, n_terms or 1, k), found.schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
