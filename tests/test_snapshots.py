"""Snapshot builds: round trips, placement, quarantine, fail mode and invisible unfinished builds."""

import json

import pytest
from pyspark.sql import functions as F

from shardforge.plans import catalog, market, storage
from shardforge.plans import snapshot as snap
from tests.conftest import data_dir
from tests.test_feed import java_hash


def test_catalog_round_trip_is_exact(spark):
    d = data_dir("odd")
    dest = storage.work_dir(spark, "t-catalog")
    built = catalog.build_catalog(spark, d, dest, on_error="quarantine")
    restored = snap.restore(spark, dest, catalog.CATALOG_INDEX)
    expected = catalog.catalog_documents(spark, d).filter(F.size("_errors") == 0)
    assert snap.snapshot_verify(expected.select("_key", "_source"), restored).isEmpty()
    assert snap.doc_count(built).first()[0] == restored.count()
    for r in restored.select("_key", "shard").collect():
        assert r["shard"] == java_hash(r["_key"]) % catalog.CATALOG_SHARDS
    # doc_no is dense within every shard
    dense = restored.groupBy("shard").agg(F.count("*").alias("n"), F.max("doc_no").alias("m"))
    assert dense.filter(F.col("m") != F.col("n") - 1).isEmpty()


def test_unfinished_build_is_invisible(spark):
    d = data_dir("sf0.001")
    dest = storage.work_dir(spark, "t-stopped")
    staged = catalog.build_catalog(spark, d, dest, index="stopped", commit=False)
    assert isinstance(staged, snap.Staged)
    with pytest.raises(snap.SnapshotMissing):
        snap.open_snapshot(spark, dest, "stopped")
    assert snap.list_snapshots(spark, dest).count() == 0
    snap.commit_snapshot(spark, staged)
    assert snap.list_snapshots(spark, dest).count() == 1


def test_feed_build_matches_brute_force(spark):
    d = data_dir("odd")
    got = {r["_id"]: r for r in market.feed_snapshot_build(spark, d).collect()}
    rejected = {r["seq"] for r in market.bulk_failures(spark, d).collect()}
    rows = (spark.read.parquet(f"{d}/doc_feed.parquet").filter(F.col("doc_type") == "listing")
            .select("seq", "doc_key", "op", "version", "arrival_time").distinct().collect())
    best = {}
    for r in rows:
        if r["seq"] in rejected or r["doc_key"] is None:
            continue
        rank = (r["version"] is not None, r["version"] or 0, r["arrival_time"], r["seq"])
        if r["doc_key"] not in best or rank > best[r["doc_key"]][0]:
            best[r["doc_key"]] = (rank, r)
    expected = {k: r for k, (_, r) in best.items() if r["op"] == "index"}
    assert set(got) == set(expected)
    for k, r in got.items():
        assert r["version"] == expected[k]["version"]
        assert r["shard"] == java_hash(k) % 16
        assert isinstance(json.loads(r["_source"]), dict)


def test_fail_mode_leaves_no_snapshot(spark):
    d = data_dir("odd")
    out = market.build_fail_on_error(spark, d).first()
    assert out["status"] == ("failed" if out["rejected_rows"] > 0 else "published")
    if out["status"] == "failed":
        assert out["stored_docs"] == 0


def test_snapshot_catalog_lists_committed_only(spark):
    rows = {r["index_name"]: r for r in market.snapshot_catalog(spark, data_dir("sf0.001")).collect()}
    assert set(rows) == {catalog.CATALOG_INDEX, market.MARKET_INDEX}
    assert rows[catalog.CATALOG_INDEX]["num_shards"] == 12 and rows[market.MARKET_INDEX]["num_shards"] == 16


def test_bulk_export_batches(spark):
    d = data_dir("sf0.001")
    out = market.bulk_export(spark, d, bulk_size=7).collect()
    docs = market.feed_snapshot_build(spark, d).select("shard", "_id").collect()
    per_shard = {}
    for r in docs:
        per_shard.setdefault(r["shard"], []).append(r["_id"])
    expected = {}
    for shard, ids in per_shard.items():
        ids = sorted(ids, key=lambda s: s.encode("utf-8"))
        for b in range(0, len(ids), 7):
            chunk = ids[b:b + 7]
            expected[(shard, b // 7)] = (len(chunk), chunk[0], chunk[-1])
    assert {(r["shard"], r["bulk_no"]): (r["doc_count"], r["first_id"], r["last_id"]) for r in out} == expected


def test_tables_are_written_to_folders_without_a_sort(spark):
    """More folders than files may be open at once; afterwards the session writes as it did before."""
    path, before = storage.work_dir(spark, "t-folders"), spark.conf.get(storage.OPEN_FILES)
    rows = spark.range(2000).select("id", (F.col("id") % (2 * storage.FILES_AT_ONCE)).cast("int").alias("shard"))
    with storage.several_open_files(spark):
        storage.write_folders(rows, path, ["shard"])
        assert spark.conf.get(storage.OPEN_FILES) == str(storage.FILES_AT_ONCE)
    assert spark.conf.get(storage.OPEN_FILES) == before
    assert sorted(map(tuple, spark.read.parquet(path).select("id", "shard").collect())) == [(i, i % (2 * storage.FILES_AT_ONCE)) for i in range(2000)]


def test_tables_are_written_from_small_shares_of_the_input(spark):
    source, before = storage.work_dir(spark, "t-shares"), spark.conf.get(storage.READ_SHARE)
    rows = spark.range(1 << 22).select("id", F.rand(1).alias("x"), F.lit(0).alias("shard"))
    rows.coalesce(1).write.option("parquet.block.size", str(4 << 20)).parquet(source)
    try:
        # One share would hold the whole file.
        spark.conf.set(storage.READ_SHARE, "1g")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        storage.write_folders(spark.read.parquet(source), f"{source}-copy", ["shard"])
        assert spark.conf.get(storage.READ_SHARE) == "1g"
    finally:
        spark.conf.set(storage.READ_SHARE, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(spark.read.parquet(f"{source}-copy").inputFiles()) > 1
