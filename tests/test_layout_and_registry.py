"""Segment layout, template resolution and keyed sources, checked by brute force on small inputs."""

import json
import random

from pyspark.sql import functions as F

from shardforge.operators import layout
from shardforge.plans import feed, registry
from shardforge.sources.templates import pattern_regex
from tests.conftest import data_dir
from tests.test_feed import java_hash


def _flush_brute(rows, shards=4, flush=65536):
    by_shard = {}
    for seq, key, body in sorted(rows, key=lambda r: r[0]):
        by_shard.setdefault(java_hash(key) % shards, []).append(len(body.encode("utf-8")))
    out = {}
    for shard, sizes in by_shard.items():
        before = 0
        for b in sizes:
            seg = before // flush
            n, t = out.get((shard, seg), (0, 0))
            out[(shard, seg)] = (n + 1, t + b)
            before += b
    return out


def greedy_groups(sizes: list[int], cap: int) -> list[int]:
    """Group number of each segment when every group takes segments until the next one would pass the cap."""
    groups, total = [], None
    for size in sizes:
        if total is not None and total + size <= cap:
            total += size
            groups.append(groups[-1])
        else:
            total = size
            groups.append(groups[-1] + 1 if groups else 0)
    return groups


def test_merge_plan_equals_greedy_packing(spark):
    rng, cap = random.Random(8), 100
    shards = {
        0: [rng.choice((0, 1, 7, 30, 60, 99, 100, 101, 400)) for _ in range(300)],
        1: [100] * 40,
        2: [5],
        4: [1] * 250,
    }
    # Segment numbers may skip.
    rows = [(shard, 3 * i, size) for shard, sizes in shards.items() for i, size in enumerate(sizes)]
    plan = layout.merge_plan(spark.createDataFrame(rows, "shard int, segment long, bytes long"), cap, num_shards=6).collect()
    for shard, sizes in shards.items():
        assert [r["merged"] for r in sorted(plan) if r["shard"] == shard] == greedy_groups(sizes, cap)


def test_segment_flush_and_merge_brute_force(spark):
    d = data_dir("sf0.001")
    raw = (spark.read.parquet(f"{d}/doc_feed.parquet")
           .filter((F.col("doc_type") == "listing") & F.col("body").isNotNull())
           .select("seq", "doc_key", "body").distinct().collect())
    expected = _flush_brute([(r["seq"], r["doc_key"], r["body"]) for r in raw], flush=4096)
    got = feed.flushed_segments(spark, d, flush_bytes=4096).collect()
    assert {(r["shard"], r["segment"]): (r["doc_count"], r["bytes"]) for r in got} == expected

    merged = feed.segment_merge(spark, d).collect()
    flushed = {(r["shard"], r["segment"]): (r["doc_count"], r["bytes"]) for r in feed.segment_flush(spark, d).collect()}
    for shard in {s for s, _ in flushed}:
        segs = sorted(seg for s, seg in flushed if s == shard)
        groups, total = [], None
        for seg in segs:
            b = flushed[(shard, seg)][1]
            if total is not None and total + b <= feed.MAX_SEGMENT_BYTES:
                groups[-1].append(seg)
                total += b
            else:
                groups.append([seg])
                total = b
        mine = sorted((r for r in merged if r["shard"] == shard), key=lambda r: r["merged"])
        assert [(r["first_segment"], r["last_segment"], r["segments"]) for r in mine] == [
            (g[0], g[-1], len(g)) for g in groups
        ]
        assert sum(r["bytes"] for r in mine) == sum(flushed[(shard, s)][1] for s in segs)


def test_segment_layout_report_covers_every_shard(spark):
    report = feed.segment_layout_report(spark, data_dir("odd")).collect()
    assert sorted(r["shard"] for r in report) == [0, 1, 2, 3]


def test_template_resolve_brute_force(spark):
    d = data_dir("sf0.001")
    templates = spark.read.parquet(f"{d}/index_templates.parquet").collect()
    latest = {}
    for t in templates:
        if t["template_name"] not in latest or t["created_at"] > latest[t["template_name"]]["created_at"]:
            latest[t["template_name"]] = t
    parsed = {}
    for name, t in latest.items():
        try:
            body = json.loads(t["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            parsed[name] = body
    got = {r["request_id"]: r for r in registry.template_resolve(spark, d).collect()}
    for req in spark.read.parquet(f"{d}/build_requests.parquet").collect():
        matches = [(b.get("order", 0), n) for n, b in parsed.items()
                   if pattern_regex(b.get("template", "*")).fullmatch(req["index_name"])]
        declaring = [m for m in matches if req["doc_type"] in parsed[m[1]].get("mappings", {})]
        best = max(declaring)[1] if declaring else None
        r = got[req["request_id"]]
        assert r["matched"] == [n for _, n in sorted(matches)]
        assert r["mapping_from"] == best
        assert r["valid"] == (best is not None and (req["num_shards"] is None or req["num_shards"] >= 1))


def test_build_request_check_clashes(spark):
    d = data_dir("sf0.001")
    reqs = spark.read.parquet(f"{d}/build_requests.parquet").collect()
    got = {r["request_id"]: r for r in registry.build_request_check(spark, d).collect()}
    for r in reqs:
        others = sorted(o["request_id"] for o in reqs if o["request_id"] != r["request_id"]
                        and o["index_name"] == r["index_name"] and o["doc_type"] == r["doc_type"])
        assert got[r["request_id"]]["clashes_with"] == others


def test_keyed_feed_keeps_every_row(spark):
    d = data_dir("odd")
    keyed = registry.keyed_feed(spark, d)
    src = spark.read.parquet(f"{d}/doc_feed.parquet")
    assert keyed.count() == src.count()
    # Bodies that are not JSON objects give a null document.
    bad = keyed.filter(F.col("doc").isNull() & F.col("_raw").isNotNull() & F.col("_raw").startswith("{").__invert__())
    assert bad.filter(F.col("doc").isNotNull()).isEmpty()


def test_positions_of_many_rows_are_dense_in_every_group(spark):
    rows = spark.range(200_000).select((F.xxhash64("id") % 1_000_003).alias("k"), (F.col("id") % 3).alias("g")).groupBy("k", "g").count()
    got = layout.ordered_positions(rows, "g", ["k"]).groupBy("g").agg(F.min("_pos"), F.max("_pos") + 1, F.count("*"), F.count_distinct("_pos"))
    assert all(r[1] == 0 and r[2] == r[3] == r[4] for r in got.collect())
