"""The passage index: long documents cut into overlapping passages, so a search finds the place in a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardforge.functions.text import TOKEN_PATTERN, from_source
from shardforge.plans import snapshot as snap
from shardforge.plans import storage
from shardforge.plans.warehouse import KEYWORD, build_documents
from shardforge.sources.tables import read_table
from shardforge.sources.templates import parse_mapping

PASSAGE_INDEX, PASSAGE, PASSAGE_SHARDS = "passages-main", "passage", 16
PASSAGE_WORDS, STEP_WORDS = 200, 150
PASSAGE_MAPPING = parse_mapping(PASSAGE, {"dynamic": "strict", "properties": {
    "doc_id": {"type": "long", "doc_values": True}, "passage": {"type": "long", "doc_values": True}, "words": {"type": "long", "doc_values": True},
    "lang": KEYWORD, "source": KEYWORD, "text": {"type": "string"},
}})


def passages(text: Column | str, size: int = PASSAGE_WORDS, step: int = STEP_WORDS) -> Column:
    """(passage, words, text) structs of a text: passage n starts at word ``step`` * n and has up to ``size`` words.

    Words are runs of letters and numbers. A passage is the text from its first word to its last one,
    unchanged. The last passage is the first that holds the last word; a text without words has none.
    """
    # Each piece is a word and what stands before the next one.
    pieces = F.regexp_extract_all(text, F.lit(rf"{TOKEN_PATTERN}[^\p{{L}}\p{{N}}]*"), F.lit(0))

    def cut(p: Column, n: Column) -> Column:
        part = F.slice(p, n * step + 1, size)
        last = F.regexp_extract(F.element_at(part, -1), f"^{TOKEN_PATTERN}", 0)
        whole = F.concat(F.array_join(F.slice(part, 1, F.size(part) - 1), ""), last)
        return F.struct(n.cast("long").alias("passage"), F.size(part).cast("long").alias("words"), whole.alias("text"))

    def all_of(p: Column) -> Column:
        last = F.greatest(F.lit(0), F.ceil((F.size(p) - size) / step)).cast("int")
        return F.when(F.size(p) > 0, F.transform(F.sequence(F.lit(0), last), lambda n: cut(p, n)))

    # As an element of an array, the pieces are bound once and not cut again for every passage.
    return F.transform(F.array(pieces), all_of)[0]


def passage_documents(documents: DataFrame) -> DataFrame:
    """One document per passage of every text, keyed like ``17-0``; a text's passages share its ``doc_id``."""
    cut = documents.select("doc_id", "lang", "source", F.inline(passages("text")))
    doc = F.struct("doc_id", "passage", "words", "lang", "source", "text")
    return cut.select(F.concat_ws("-", "doc_id", "passage").alias("_key"), F.col("doc_id").cast("string").alias("doc_id"), doc.alias("doc"))


def passage_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``passages-main``, placed by document, and return its passages from the restored documents."""
    docs = passage_documents(read_table(spark, data_dir, "documents"))
    built = build_documents(docs, storage.work_dir(spark, "passages"), PASSAGE_INDEX, PASSAGE, PASSAGE_SHARDS, PASSAGE_MAPPING, routing="doc_id")
    restored = snap.open_snapshot(spark, built.dest, built.index)
    found = restored.docs().select("_id", "shard", from_source("_source", restored.doc_schema()).alias("doc"))
    return found.select("_id", "doc.doc_id", "doc.passage", "shard", "doc.words", "doc.text")
