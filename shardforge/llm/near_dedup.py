"""Near-duplicate documents by a signature-coordinate inverted join.

Every document has a MinHash signature. Documents are posted under each (coordinate, value) pair
of a prefix of the signature that any pair above the match threshold must share. Values held by
one document are skipped. Colliding documents whose signatures match often enough are confirmed
on their full shingle sets.

Equal sets are one class with one representative. Within a posting list, all documents are first
compared with the most central one only; the pairs that are left are those between different
components. So a large group of near copies costs about one comparison per member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardforge.llm.shared import stored, table

COORDINATES = 24
ROWS_PER_COORDINATE = 3
MIN_MATCHES = 3
PREFIX = COORDINATES - MIN_MATCHES + 1
_MIX = np.random.default_rng(7).integers(1, 2**63, (COORDINATES * ROWS_PER_COORDINATE + 8, 1), np.uint64) | np.uint64(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_set(text: bytes, width: int, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a UTF-8 text; A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    total = np.full(n, min(len(words), width), np.uint64)
    for j in range(min(width, len(words))):
        total = _scramble(total + codes[j : j + n]) * _MIX[-1]
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per coordinate, each made of the minima of several hash functions."""
    lowest = np.full(COORDINATES * ROWS_PER_COORDINATE, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        mixed = shingles[None, at : at + 4096] * _MIX[: len(lowest)]
        lowest = np.minimum(lowest, ((mixed ^ mixed >> np.uint64(29)) * _MIX[-2]).min(axis=1))
    parts = lowest.reshape(COORDINATES, ROWS_PER_COORDINATE)
    value = parts[:, 0]
    for j in range(1, ROWS_PER_COORDINATE):
        value = _scramble(value) + parts[:, j]
    return value.view(np.int64)


def _describe(width: int, whole_sets: bool):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets = [shingle_set(text or b"", width, hashes) for text in batch.column(1).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                        pa.array([s.tobytes() if whole_sets else None for s in sets], pa.binary()),
                    ],
                    ["id", "n_shingles", "set_key", "signature", "shingles"],
                )

    return describe


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and shingle."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            sets = [np.frombuffer(x, np.int64) for x in batch.column(1).to_pylist()]
            owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), pa.array(np.concatenate(sets))], ["id", "shingle"])


def _compare(percent: int):
    """Whether each pair is linked, and as bits which shingles of its first set the second one holds."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, sa, sb, xa, xb = (batch.column(i) for i in range(6))
            linked, held = [], []
            for i in range(batch.num_rows):
                x, y = np.frombuffer(xa[i].as_buffer(), np.uint64), np.frombuffer(xb[i].as_buffer(), np.uint64)
                inside = np.zeros(-(-len(x) // 64) * 64, bool)
                inside[: len(x)] = y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x
                common = np.count_nonzero(inside)
                matches = np.count_nonzero(sa[i].values.to_numpy() == sb[i].values.to_numpy())
                linked.append(matches >= MIN_MATCHES and 100 * common >= percent * (len(x) + len(y) - common))
                held.append(np.packbits(inside).view(np.int64))
            yield pa.RecordBatch.from_arrays([a, b, pa.array(linked, pa.bool_()), pa.array(held, pa.list_(pa.int64()))], ["a", "b", "linked", "held"])

    return compare


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over ``links`` (a, b), for every id that has a link.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest id around it. Only minima per node are aggregated.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*")
        links = stored(small.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component, kept) for every row of ``documents``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100. A shorter text is one shingle; a text without words is linked
    with nothing. ``component`` is the smallest id reachable over links, and only that document is
    kept. Rows that share an id are one document in this sense. Rows without an id are linked with
    nothing, have no component, and are kept.

    Signatures find a pair at similarity 0.8 with a probability above 0.9999, at 0.85 above 0.999999.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    columns = f"id {kind}, n_shingles long, set_key binary, signature array<long>, shingles binary"
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(_describe(width, whole_sets=False), columns).drop("shingles"))
    usable = described.where("id is not null and set_key is not null")
    classes = stored(usable.groupBy("set_key").agg(F.min("id").alias("id"), F.any_value("signature").alias("signature"), F.max("n_shingles").alias("size")))

    posts = classes.select("id", "size", F.posexplode(F.slice("signature", 1, PREFIX)).alias("coordinate", "value"))
    shared = posts.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    posts = stored(posts.join(shared, ["coordinate", "value"]))
    # Full sets are as large as the texts, so only documents that collide with another one get theirs.
    sets = stored(
        texts.join(posts.select("id").distinct(), "id", "left_semi").mapInArrow(_describe(width, whole_sets=True), columns)
        .join(classes.select("set_key", "id"), ["set_key", "id"], "left_semi").dropDuplicates(["set_key", "id"]).select("id", "signature", "shingles")
    )
    central = posts.groupBy("id").agg(F.sum("n").alias("weight"))
    leaders = (
        posts.join(central, "id").groupBy("coordinate", "value")
        .agg(F.max(F.struct("weight", "id", "size")).alias("x"))
        .select("coordinate", "value", F.col("x.id").alias("leader"), F.col("x.size").alias("leader_size"))
    )
    posts = stored(posts.join(leaders, ["coordinate", "value"]).drop("n"))

    def compared(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("signature").alias("sa"), F.col("shingles").alias("xa"))
        right = sets.select(F.col("id").alias("b"), F.col("signature").alias("sb"), F.col("shingles").alias("xb"))
        rows = pairs.join(right, "b").join(left, "a").select("a", "b", "sa", "sb", "xa", "xb")
        return rows.mapInArrow(_compare(percent), f"a {kind}, b {kind}, linked boolean, held array<long>")

    # Sets whose sizes differ too much cannot be similar enough.
    fits = "100 * least(size, {0}) >= {1} * greatest(size, {0})".format
    led = stored(compared(posts.where("id <> leader").where(fits("leader_size", percent)).select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()))
    first = led.where("linked").select("a", "b")
    grouped = posts.join(components(first), "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads = grouped.where("id = leader").select("coordinate", "value", F.col("component").alias("main"))
    grouped = stored(grouped.join(heads.dropDuplicates(["coordinate", "value"]), ["coordinate", "value"]))
    others = grouped.join(grouped.where("component <> main").select("coordinate", "value").distinct(), ["coordinate", "value"], "left_semi")
    # What a pair can have in common is bounded before its sets are compared, which settles heavily edited
    # copies without visiting their whole group. Shingles that no other open document holds are not common.
    # Of the leader's shingles, a pair shares exactly those that both hold; of the rest, at most as many as
    # the document with fewer of them has.
    lone = (
        sets.join(others.select("id").distinct(), "id", "left_semi").select("id", "shingles").mapInArrow(_spread, f"id {kind}, shingle long")
        .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(F.count("*").alias("lone"))
    )
    others = others.join(lone, "id", "left").withColumn("common", F.col("size") - F.coalesce("lone", F.lit(0))).where(f"100 * common >= {percent} * size")
    others = others.join(led.select(F.col("a").alias("leader"), F.col("b").alias("id"), "held"), ["leader", "id"], "left")
    n_held = F.aggregate("held", F.lit(0), lambda n, bits: n + F.bit_count(bits))
    others = stored(others.select("coordinate", "value", "id", "leader", "component", "main", "size", "common", "held", (F.col("common") - n_held).alias("extra")))
    apart = others.where("component <> main").select(
        "coordinate", "value", F.col("id").alias("a"), F.col("component").alias("ca"), *[F.col(c).alias(f"{c}_a") for c in ("size", "common", "held", "extra")]
    )
    both = F.aggregate(F.zip_with("held", "held_a", lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0), lambda n, bits: n + bits)
    bound = F.coalesce(both + F.least("extra", "extra_a"), F.least("common", "common_a"))
    rest = (
        apart.join(others, ["coordinate", "value"])
        .where("ca <> component and id <> leader and (component = main or a < id)")
        .where(f"100 * least(common, common_a) >= {percent} * (size + size_a - least(common, common_a))")
        .where(100 * bound >= percent * (F.col("size") + F.col("size_a") - bound))
        .groupBy("a", F.col("id").alias("b")).agg(F.count("*").alias("collisions")).where(f"collisions >= {MIN_MATCHES - COORDINATES + PREFIX}")
    )
    links = first.unionByName(compared(rest.select("a", "b")).where("linked").select("a", "b"))
    copies = usable.select("id", "set_key").join(classes.select("set_key", F.col("id").alias("twin")), "set_key")
    grouped = components(links).withColumnRenamed("id", "twin")
    found = copies.join(grouped, "twin", "left").groupBy("id").agg(F.min(F.coalesce("component", "twin")).alias("component"))
    result = described.select("id", "n_shingles").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return result.withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, its group at similarity 0.85, and whether it stays."""
    found = near_duplicates(table(spark, data_dir, "documents"), percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
