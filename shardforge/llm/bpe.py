"""Byte-level BPE encoding and decoding.

A short word is a contiguous array of parts with the merge ranks of adjacent parts beside it. The
lowest rank is found by a scan, its boundary is deleted, and the two neighbouring ranks are
refreshed. Long words use a heap over linked parts, which gives the same merges in n log n steps.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardforge.llm.shared import struct, table

# The split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHORT_WORD = 256
NONE = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec(dict):
    """Encoder and decoder of a tokenizer file; as a dict it caches the ids of short words."""

    def __init__(self, definition: str, cached_words: int = 200_000):
        super().__init__()
        data = json.loads(definition)
        vocab, letters = data["model"]["vocab"], _byte_letters()
        self.cached_words = cached_words
        self.pieces = [b""] * (max([*vocab.values(), *(t["id"] for t in data["added_tokens"])]) + 1)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        for token, i in vocab.items():
            self.pieces[i] = token.encode() if token in self.special else bytes(map(letters.__getitem__, token))
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.first = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.ranks, self.merged = {}, []
        for pair in data["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left], vocab[right]] = len(self.merged)
            self.merged.append(vocab[left + right])
        self.words = regex.compile(PATTERN).findall
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split if self.special else lambda text: [text]

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        ids = self.merge_short(data) if len(data) <= SHORT_WORD else self.merge_long(data)
        out = np.array(ids, "<u4").tobytes()
        if len(data) <= SHORT_WORD:
            if len(self) >= self.cached_words:
                self.clear()
            self[word] = out
        return out

    def merge_short(self, word: bytes) -> list[int]:
        parts, find = [self.first[b] for b in word], self.ranks.get
        ranks = [find(pair, NONE) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != NONE:
            i = ranks.index(low)
            parts[i] = self.merged[low]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find((parts[i - 1], parts[i]), NONE)
            if i < len(ranks):
                ranks[i] = find((parts[i], parts[i + 1]), NONE)
        return parts

    def merge_long(self, word: bytes) -> list[int]:
        parts, find, n = [self.first[b] for b in word], self.ranks.get, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := find((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or find((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[j] < n:
                before[after[j]] = i
                if (rank := find((parts[i], parts[after[j]]))) is not None:
                    heapq.heappush(heap, (rank, i))
            if before[i] >= 0 and (rank := find((parts[before[i]], parts[i]))) is not None:
                heapq.heappush(heap, (rank, before[i]))
        return [part for part in parts if part >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for i, part in enumerate(self.parts(text)):
            if i % 2:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                out.extend(map(self.__getitem__, self.words(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def tokens(spark: SparkSession, tokenizer_path: str, text: Column | str) -> Column:
    """Struct (n_tokens, ids, decoded) of a text column; ``ids`` are little-endian 32-bit integers.

    Special tokens written out in a text get their own id. A null text is empty and has no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf(struct(n_tokens="long", ids="binary", decoded="string"))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec(definition.value)
        for texts in batches:
            ids = [codec.encode(text or "") for text in texts]
            yield pd.DataFrame({"n_tokens": [len(x) // 4 for x in ids], "ids": ids, "decoded": [codec.decode(x) for x in ids]})

    return encode(text)


def token_report(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document: its number of tokens and digests of the ids and of the decoded text."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = table(spark, data_dir, "documents").select("doc_id", tokens(spark, path, "text").alias("t"))
    return coded.select("doc_id", "t.n_tokens", F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))
