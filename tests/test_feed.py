"""Change-feed jobs against their reference SQL, plus the laws each job promises."""

import pytest
from pyspark.sql import functions as F

from shardforge.functions.hashing import java_string_hash, java_string_hash_folded, shard_of
from shardforge.plans import feed
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (feed.feed_compact, feed.FEED_COMPACT_SQL),
    (feed.unique_by_id, feed.UNIQUE_BY_ID_SQL),
    (feed.duplicate_delivery_report, feed.DUPLICATE_DELIVERY_REPORT_SQL),
    (feed.late_arrivals, feed.LATE_ARRIVALS_SQL),
    (feed.duplicate_keys_report, feed.DUPLICATE_KEYS_REPORT_SQL),
    (feed.version_conflicts, feed.VERSION_CONFLICTS_SQL),
    (feed.routing_hotspots, feed.ROUTING_HOTSPOTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d).toPandas(), duck(d).execute(sql).df())


def java_hash(s):
    """String.hashCode over UTF-16 code units, written out in Python."""
    if s is None:
        return 0
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_string_hash_matches_brute_force(spark):
    # Made-up keys: padding, case, accents, emoji (surrogate pairs), empty and null.
    keys = ["lst_00aa", " lst_00aa ", "LST_00AA", "café", "t0042", "x" * 400, "", None, "emoji \U0001F600", "中文"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", java_string_hash("k").alias("h"), java_string_hash_folded("k").alias("f"),
                     shard_of("k", 7).alias("s")).collect()
    for r in rows:
        assert r["h"] == java_hash(r["k"]), r
        assert r["f"] == java_hash(r["k"]), r
        assert r["s"] == (java_hash(r["k"]) % 7 if r["k"] is not None else 0), r


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shard_by_hash_and_routing_brute_force(spark, folder):
    d = data_dir(folder)
    raw = spark.read.parquet(f"{d}/doc_feed.parquet").select("seq", "doc_key", "routing").distinct().collect()
    by_seq = {r["seq"]: r for r in raw}
    got = feed.shard_by_hash(spark, d).collect()
    assert len(got) == len(by_seq)
    for r in got:
        assert r["shard"] == java_hash(by_seq[r["seq"]]["doc_key"]) % 7
    routed = feed.shard_by_routing(spark, d).collect()
    for r in routed:
        src = by_seq[r["seq"]]
        value = src["routing"] if src["routing"] else src["doc_key"]
        assert r["routed_by"] == value
        assert r["shard"] == java_hash(value) % 16


def test_compact_is_idempotent(spark):
    d = data_dir("odd")
    once = feed.compact(feed.feed(spark, d))
    twice = feed.compact(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_doc_id_assign_laws(spark):
    d = data_dir("odd")
    out = feed.doc_id_assign_job(spark, d)
    total = spark.read.parquet(f"{d}/doc_feed.parquet").count()
    assert out.count() == total
    assert out.select("_id").distinct().count() == total
    dense = out.groupBy("shard").agg(F.count("*").alias("n"), F.max("doc_no").alias("m"),
                                     F.countDistinct("doc_no").alias("d"))
    assert dense.filter((F.col("m") != F.col("n") - 1) | (F.col("d") != F.col("n"))).isEmpty()


def test_shard_stats_sums_equal_input(spark):
    d = data_dir("odd")
    stats = feed.shard_stats(spark, d)
    assert stats.count() == 64
    rows = feed.listing_bodies(spark, d)
    want = rows.agg(F.count("*"), F.sum("_bytes")).first()
    got = stats.agg(F.sum("doc_count"), F.sum("source_bytes")).first()
    assert tuple(got) == tuple(want)
    best = feed.largest_shard(spark, d).first()
    assert best["shard"] is not None


def test_shard_count_fit_is_smallest(spark):
    d = data_dir("sf0.001")
    fit = feed.shard_count_fit(spark, d).first()
    bodies = [(r["doc_key"], r["_bytes"]) for r in feed.listing_bodies(spark, d).collect()]
    total = sum(b for _, b in bodies)
    budget = 1.25 * total / 8
    expected = None
    for n in range(1, 1025):
        sizes = {}
        for k, b in bodies:
            s = java_hash(k) % n
            sizes[s] = sizes.get(s, 0) + b
        if max(sizes.values()) <= budget:
            expected = (n, max(sizes.values()))
            break
    assert fit["total_bytes"] == total
    assert (fit["n"], fit["max_shard_bytes"]) == (expected or (None, None))
