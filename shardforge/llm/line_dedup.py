"""Removal of lines that many documents share.

Line counts live in levelled sorted runs. Each batch of documents is merge-anti-joined with the
runs, so lines that are already known to be frequent are not stored again, and adds its own run.
When a level is full, its runs are compacted into one run of the next level.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardforge.llm.shared import spread_join, stored, struct, table

BLANK = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """Hash of a UTF-8 line without outer white space and with A-Z in lower case; None if nothing is left."""
    line = line.strip(BLANK).lower()
    return hashlib.blake2b(line, digest_size=16).digest() if line else None


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def _keys(text: bytes) -> set[bytes]:
    keys = set(map(line_key, set(text.split(b"\n"))))
    keys.discard(None)
    return keys


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in _texts(batch, 0):
            counts.update(_keys(text))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["key", "n_docs"])


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [sorted(_keys(text)) for text in _texts(batch, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.binary()))], ["id", "keys"])


class LineRuns:
    """Counts of line keys in sorted runs; ``runs[i]`` holds the runs of level i."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 2):
        self.min_docs, self.fanout = min_docs, fanout
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[list[DataFrame]] = [[]]

    def _run(self, counts: DataFrame) -> DataFrame:
        return stored(counts.repartition(self.partitions, "key").groupBy("key").agg(F.sum("n_docs").alias("n_docs")).sortWithinPartitions("key"))

    def add(self, texts: DataFrame) -> None:
        """Count the lines of ``texts``, a DataFrame with one string column."""
        counts = texts.mapInArrow(_count_lines, "key binary, n_docs long").groupBy("key").agg(F.sum("n_docs").alias("n_docs"))
        for run in (run for level in self.runs for run in level):
            counts = counts.join(run.where(F.col("n_docs") >= self.min_docs).hint("merge"), "key", "left_anti")
        self.runs[0].append(self._run(counts))
        for i, level in enumerate(self.runs):
            if len(level) >= self.fanout:
                merged = level[0]
                for run in level[1:]:
                    merged = merged.unionByName(run)
                self.runs[i] = []
                if i + 1 == len(self.runs):
                    self.runs.append([])
                self.runs[i + 1].append(self._run(merged))

    def frequent(self) -> DataFrame:
        """Keys of the lines found in at least ``min_docs`` documents, with their number of documents."""
        runs = [run for level in self.runs for run in level]
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        return merged.groupBy("key").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= self.min_docs)


@F.pandas_udf(struct(kept="string", n_lines="long", n_dropped="long"))
def _drop_lines(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
    out = []
    for text, drop in zip(texts, drops):
        lines = (text or "").encode().split(b"\n")
        gone = set(map(bytes, drop)) if drop is not None else ()
        kept = [line for line in lines if line_key(line) not in gone] if gone else lines
        out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["kept", "n_lines", "n_dropped"])


def drop_shared_lines(documents: DataFrame, min_docs: int = 10, batches: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` plus a struct ``lines`` (kept, n_lines, n_dropped); ``kept`` is the text without shared lines.

    A line is shared when at least ``min_docs`` rows hold it, apart from outer white space and the
    case of A-Z. Blank lines always stay. A null text is one empty line. Repeated rows count as
    documents of their own; rows without an id are treated like all others.
    """
    runs = LineRuns(documents.sparkSession, min_docs)
    for i in range(batches):
        runs.add(documents.where(F.pmod(F.xxhash64(id_col), F.lit(batches)) == i).select(text_col))
    held = documents.select(F.col(id_col), F.col(text_col)).mapInArrow(_list_lines, f"id {documents.schema[id_col].dataType.simpleString()}, keys array<binary>")
    drops = (
        spread_join(held.select("id", F.explode("keys").alias("key")), stored(runs.frequent()), ["key"], "n_docs", ["id"])
        .groupBy("id").agg(F.collect_set("key").alias("drops")).select(F.col("id").alias("_drop_id"), F.col("drops").alias("_drops"))
    )
    joined = documents.join(drops, documents[id_col].eqNullSafe(drops["_drop_id"]), "left")
    return joined.select(*[documents[c] for c in documents.columns if c != "lines"], _drop_lines(documents[text_col], drops["_drops"]).alias("lines"))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, the dropped ones, and a digest of the text that stays."""
    done = drop_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.kept").cast("binary"), 256).alias("kept_sha256"))
