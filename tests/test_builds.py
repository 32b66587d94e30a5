"""Listing builds that differ in how they are cut, stored or brought up to date, against plain Python on the odd tables."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shardforge.plans import market, storage
from shardforge.plans import snapshot as snap

from .conftest import data_dir
from .test_feed import java_hash
from .test_layout_and_registry import greedy_groups

ODD = data_dir("odd")


@pytest.fixture(scope="module")
def full(spark):
    """The listing index of the whole feed, built in one go."""
    return market.build_market(spark, ODD, storage.work_dir(spark, "t-full"))


@pytest.fixture(scope="module")
def current(spark, full):
    """Each listing key's current accepted delivery, chosen in Python: key -> (seq, version, op, body size)."""
    refused = {r["seq"] for r in full.rejects().select("seq").collect()}
    rows = spark.read.parquet(f"{ODD}/doc_feed.parquet").where("doc_type = 'listing'").collect()
    best = {}
    for r in rows:
        if r["seq"] not in refused and r["doc_key"] is not None:
            rank = (r["version"] is not None, r["version"] or 0, r["arrival_time"], r["seq"])
            if r["doc_key"] not in best or rank > best[r["doc_key"]][0]:
                best[r["doc_key"]] = (rank, (r["seq"], r["version"], r["op"], len((r["body"] or "").encode())))
    return {key: row for key, (_, row) in best.items()}


def documents(snapshot):
    return {r["_id"]: (r["_version"], json.loads(r["_source"])) for r in snapshot.docs().select("_id", "_version", "_source").collect()}


def test_manifest_lists_every_shard(spark, current):
    rows = market.snapshot_manifest(spark, ODD).collect()
    expected = defaultdict(int)
    for key, (_, _, op, _) in current.items():
        expected[java_hash(key) % 64] += op == "index"
    assert [r["shard"] for r in rows] == list(range(64))
    assert {r["shard"]: r["doc_count"] for r in rows} == {shard: expected[shard] for shard in range(64)}
    assert all(r["status"] == ("ok" if r["doc_count"] else "empty") for r in rows)


def test_file_list_describes_the_snapshot(full):
    files = full.files().collect()
    assert sum(f["rows"] for f in files if f["table"] == "docs") == full.manifest["doc_count"] == full.docs().count()
    assert {f["table"] for f in files} == {"docs", "postings", "norms", "rejects", "versions"}
    assert all(f["path"].startswith(f["table"] + "/") and f["size"] > 0 for f in files)


def test_segments_are_cut_in_order_of_delivery_and_merged(spark, full, current):
    flush, cap = 4096, 16384
    built = market.build_market(spark, ODD, storage.work_dir(spark, "t-segments"), num_shards=4, flush_bytes=flush, max_segment_bytes=cap)
    expected = {}
    for shard in range(4):
        rows = sorted((seq, size) for key, (seq, _, op, size) in current.items() if op == "index" and java_hash(key) % 4 == shard)
        cut, before = defaultdict(list), 0
        for _, size in rows:
            cut[before // flush].append(size)
            before += size
        segments = [cut[s] for s in sorted(cut)]
        for group, sizes in zip(greedy_groups([sum(s) for s in segments], cap), segments):
            n, total = expected.get((shard, group), (0, 0))
            expected[shard, group] = (n + len(sizes), total + sum(sizes))
    found = built.docs().groupBy("shard", "segment").agg(F.count("*").alias("n"), F.sum("_bytes").alias("bytes")).collect()
    assert {(r["shard"], r["segment"]): (r["n"], r["bytes"]) for r in found} == expected
    listed = built.files().where("table = 'docs'").groupBy("shard", "segment").agg(F.sum("rows").alias("n")).collect()
    assert {(r["shard"], r["segment"]): r["n"] for r in listed} == {k: n for k, (n, _) in expected.items()}
    assert documents(built) == documents(full)


def test_daily_indexes_hold_each_days_current_documents(spark, full):
    refused = {r["seq"] for r in full.rejects().select("seq").collect()}
    best, delivered = {}, defaultdict(set)
    for r in spark.read.parquet(f"{ODD}/doc_feed.parquet").where("doc_type = 'listing'").withColumn("day", F.date_format("event_time", "yyyy.MM.dd")).collect():
        if r["seq"] in refused:
            delivered[r["day"]].add(r["seq"])
        elif r["doc_key"] is not None:
            rank = (r["version"] is not None, r["version"] or 0, r["arrival_time"], r["seq"])
            place = (f"market-{r['day']}", r["doc_key"])
            if place not in best or rank > best[place][0]:
                best[place] = (rank, r["op"], r["version"])
    expected = defaultdict(dict)
    for (index, key), (_, op, version) in best.items():
        if op == "index":
            expected[index][key] = version
    dest = storage.work_dir(spark, "t-daily")
    days = {day.index: day for day in market.build_daily(spark, ODD, dest)}
    assert set(days) == set(expected)
    for index, day in days.items():
        counts = [0] * market.DAILY_SHARDS
        for key in expected[index]:
            counts[java_hash(key) % market.DAILY_SHARDS] += 1
        assert [s["doc_count"] for s in day.manifest["shards"]] == counts
    # One day is a snapshot like any other: it opens by name, restores, and can be copied elsewhere.
    index = max(expected, key=lambda name: len(expected[name]))
    day = snap.open_snapshot(spark, dest, index)
    stored = day.docs().select("_id", "_version", "shard", "doc_no").collect()
    assert {r["_id"]: r["_version"] for r in stored} == expected[index]
    for shard in range(market.DAILY_SHARDS):
        numbers = sorted(r["doc_no"] for r in stored if r["shard"] == shard)
        assert numbers == list(range(len(numbers)))
    assert {r["seq"] for r in day.rejects().collect()} == delivered[index.removeprefix("market-")]
    copy = snap.publish_snapshot(spark, dest, index, storage.work_dir(spark, "t-daily-copy"))
    assert documents(copy) == documents(day)
    assert copy.postings().count() == day.postings().count() > 0
    assert snap.list_snapshots(spark, dest).count() == len(expected)


def test_incremental_build_equals_full_build(spark, full, current):
    out = market.incremental_snapshot_upsert(spark, ODD).collect()
    assert {r["_id"]: (r["shard"], r["version"]) for r in out} == {
        key: (java_hash(key) % 16, version) for key, (_, version, op, _) in current.items() if op == "index"
    }
    assert {r["action"] for r in out} == {"kept", "updated", "added"}


CHANGES = [
    # (seq, key, op, version, hour): the previous snapshot holds the rows before hour 10. Made up for the test.
    (1, "a", "index", 5, 1), (2, "b", "index", 5, 2), (3, "c", "index", 5, 3), (4, "c", "delete", 6, 4),
    (5, "d", "index", None, 5), (6, "e", "delete", 9, 6),
    (10, "a", "index", 4, 11), (11, "b", "index", 6, 12), (12, "c", "index", 5, 13), (13, "d", "delete", None, 14),
    (14, "e", "index", 9, 15), (15, "f", "index", 1, 16), (16, "g", "delete", 1, 17), (17, "b", "index", 7, 18),
]


def changes(spark):
    body = F.when(F.col("op") == "index", F.concat(F.lit('{"title": "'), F.col("seq"), F.lit('"}')))
    return spark.createDataFrame(CHANGES, "seq long, doc_key string, op string, version long, hour int").select(
        "seq", "doc_key", F.lit("listing").alias("doc_type"), F.lit(None).cast("string").alias("routing"), "op", "version",
        F.timestamp_seconds(F.col("hour") * 3600).alias("arrival_time"), body.alias("body"), "hour",
    )


def test_late_older_changes_and_deletes(spark):
    rows = changes(spark)
    dest = storage.work_dir(spark, "t-upsert")
    previous = market.build_market(spark, ODD, dest, rows=rows.where("hour < 10"))
    new = market.upsert_snapshot(spark, previous, "next", rows.where("hour >= 10"))
    found = {r["_id"]: (r["version"], r["action"]) for r in market.document_changes(new, previous).collect()}
    assert found == {"a": (5, "kept"), "b": (7, "updated"), "e": (9, "added"), "f": (1, "added")}
    assert {key: doc["title"] for key, (_, doc) in documents(new).items()} == {"a": "1", "b": "17", "e": "14", "f": "15"}
    assert set(documents(snap.open_snapshot(spark, dest, previous.index))) == {"a", "b", "d"}
    # A third build on top of the second still knows what was deleted.
    last = market.upsert_snapshot(spark, new, "last", rows.where("seq = 12 or seq = 5"))
    assert documents(last) == documents(new)


def test_index_of_two_types_parses_each_row_once(spark, monkeypatch):
    held, place = {}, market.placed_documents

    def placed(checked, mapping, doc_type, *args, **options):
        held[doc_type] = checked.is_cached
        return place(checked, mapping, doc_type, *args, **options)

    monkeypatch.setattr(market, "placed_documents", placed)
    assert {r["doc_type"] for r in market.multi_type_index_build(spark, ODD).collect()} == {market.LISTING, market.REVIEW}
    assert held == {market.LISTING: True, market.REVIEW: True}


def test_current_rows_are_chosen_without_their_documents(spark):
    rows = changes(spark)
    checked, mapping = market.checked_listings(spark, ODD, rows.unionAll(rows))
    docs, _ = market.placed_documents(checked.persist(), mapping, market.LISTING, 4)
    assert sorted((r["_key"], json.loads(r["_source"])["title"]) for r in docs.collect()) == [("a", "1"), ("b", "17"), ("e", "14"), ("f", "15")]
    assert not re.search(r"max_by\(.*\bdoc#", docs._jdf.queryExecution().optimizedPlan().toString())
    checked.unpersist()


def test_compared_indexes_share_checked_rows(spark, monkeypatch):
    calls, check = [], market.checked_against
    monkeypatch.setattr(market, "checked_against", lambda *args, **options: calls.append(args) or check(*args, **options))
    assert {r["change"] for r in market.snapshot_diff(spark, ODD).collect()} >= {"added", "changed"}
    assert len(calls) == 1
