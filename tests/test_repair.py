"""Repair of damaged shards: only they are rewritten, and the index is whole again."""

import hashlib
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shardforge.plans import catalog, storage
from shardforge.plans import snapshot as snap
from tests.conftest import data_dir

ODD = data_dir("odd")


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def digests(root: str) -> dict[str, str]:
    return {str(p.relative_to(local(root))): hashlib.sha256(p.read_bytes()).hexdigest() for p in local(root).rglob("*.parquet")}


def contents(snapshot):
    docs = {(r["shard"], r["_id"], r["_source"]) for r in snapshot.docs().select("shard", "_id", "_source").collect()}
    terms = snapshot.postings().join(snapshot.docs().select("shard", "doc_no", "_id"), ["shard", "doc_no"]).groupBy("_id", "field", "term").count()
    return docs, sorted(map(tuple, terms.collect()))


def damage(spark, built) -> tuple[int, int, int]:
    """Lose one shard's documents, alter a text in a second shard and lose the postings of a third."""
    lost, altered, unindexed = [s["shard"] for s in built.manifest["shards"] if s["doc_count"]][:3]
    rows = built.docs().where(F.col("shard") == altered)
    first = rows.agg(F.min("_id")).first()[0]
    changed = storage.stored(rows.withColumn("_source", F.when(F.col("_id") == first, F.lit("{}")).otherwise(F.col("_source"))))
    for table, shard in (("docs", lost), ("docs", altered), ("postings", unindexed)):
        for file in local(f"{built.root}/{table}/shard={shard}").rglob("*.parquet"):
            os.remove(file)
    changed.write.mode("append").partitionBy("shard", "segment").parquet(f"{built.root}/docs")
    return lost, altered, unindexed


def test_repair_rebuilds_only_damaged_shards(spark):
    dest = storage.work_dir(spark, "t-repair")
    built = catalog.build_catalog(spark, ODD, dest, on_error="quarantine")
    whole, counts = contents(built), {s["shard"]: s["doc_count"] for s in built.manifest["shards"]}
    assert snap.shard_problems(built).isEmpty()
    lost, altered, unindexed = damage(spark, built)
    before = digests(built.root)
    with pytest.raises(FileNotFoundError):
        snap.open_snapshot(spark, dest, built.index)

    found = catalog.repair_catalog(spark, ODD, dest).collect()
    assert {r["shard"]: r["problem"] for r in found if r["problem"]} == {lost: "missing", altered: "changed", unindexed: "changed"}
    assert {r["shard"]: r["doc_count"] for r in found} == counts
    repaired = snap.open_snapshot(spark, dest, built.index)
    assert contents(repaired) == whole
    after = digests(built.root)
    assert {path: after[path] for path in before} == before
    new = {path.split("/")[3] for path in after.keys() - before.keys() if "/files/" not in path}
    assert new == {f"shard={s}" for s in (lost, altered, unindexed)}

    again = catalog.repair_catalog(spark, ODD, dest).collect()
    assert not any(r["problem"] for r in again)
    assert digests(built.root) == after
    copy = snap.publish_snapshot(spark, dest, built.index, storage.work_dir(spark, "t-repair-copy"))
    assert contents(copy) == whole


def test_repair_refuses_changed_input(spark):
    dest = storage.work_dir(spark, "t-repair-changed")
    built = catalog.build_catalog(spark, ODD, dest, on_error="quarantine")
    damage(spark, built)
    stale = built.docs().select("_type", "_key", "shard", F.lit("{}").alias("_source"), "_version", "values")
    with pytest.raises(snap.BuildFailed, match="no longer gives"):
        snap.repair_snapshot(spark, dest, built.index, stale)
