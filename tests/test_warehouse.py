"""Nested documents assembled from warehouse tables, against plain Python over the odd tables."""

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shardforge.plans import passages, storage, warehouse
from shardforge.plans import snapshot as snap

from .conftest import data_dir
from .test_feed import java_hash

ODD = data_dir("odd")


def test_order_documents_hold_their_lines(spark):
    read = lambda name, *columns: spark.read.parquet(f"{ODD}/{name}.parquet").select(*columns).collect()
    buyers = dict(map(tuple, read("customer", "c_custkey", "c_name")))
    parts = dict(map(tuple, read("part", "p_partkey", "p_name")))
    lines = defaultdict(list)
    for order, part in read("lineitem", "l_orderkey", "l_partkey"):
        lines[order].append(parts.get(part))
    expected = {
        str(order): (java_hash(str(order)) % 16, buyers.get(buyer), len(lines[order]), sorted({p for p in lines[order] if p is not None}))
        for order, buyer in read("orders", "o_orderkey", "o_custkey")
    }
    assert any(not n for _, _, n, _ in expected.values()) and any(name is None for _, name, _, _ in expected.values())
    found = {r["_id"]: tuple(r)[1:] for r in warehouse.order_index_build(spark, ODD).collect()}
    assert found == expected


def test_nested_fields_are_typed_and_searchable(spark):
    rows = spark.createDataFrame(
        [("1", (7, [("red brick", 1.5), ("blue", None)])), ("2", (8, []))],
        "_key string, doc struct<n: int, lines: array<struct<name: string, price: double>>>",
    )
    dest = storage.work_dir(spark, "t-nested")
    warehouse.build_documents(rows, dest, "nested", "thing")
    built = snap.open_snapshot(spark, dest, "nested")
    assert {f.name: f.type for f in built.mapping().fields} == {"n": "long", "lines.name": "string", "lines.price": "double"}
    terms = built.postings().join(built.docs().select("shard", "doc_no", "_id"), ["shard", "doc_no"])
    assert {(r["field"], r["term"], r["_id"]) for r in terms.collect()} == {("lines.name", t, "1") for t in ("red", "brick", "blue")}


def test_customer_documents_sum_up_their_orders(spark):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{ODD}/{name}.parquet").select(*columns).collect()]
    nations, brands = dict(read("nation", "n_nationkey", "n_name")), dict(read("part", "p_partkey", "p_brand"))
    orders, owner = defaultdict(list), {}
    for order, buyer, price, day in read("orders", "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"):
        orders[buyer].append((price, day))
        owner[order] = buyer
    bought = defaultdict(Counter)
    for order, part in read("lineitem", "l_orderkey", "l_partkey"):
        if owner.get(order) is not None and part is not None and brands.get(part) is not None:
            bought[owner[order]][brands[part]] += 1
    found = {r["_id"]: r for r in warehouse.customer_index_build(spark, ODD).collect()}
    customers = read("customer", "c_custkey", "c_nationkey")
    assert len(found) == len(customers)
    for key, nation in customers:
        row, held = found[str(key)], orders.get(key, [])
        prices = [p for p, _ in held if p is not None and math.isfinite(p)]
        assert row["shard"] == java_hash(str(key)) % 16
        assert row["nation"] == (nations.get(nation) if nation is not None else None)
        assert (row["order_count"], row["last_order"]) == (len(held), max((d for _, d in held if d is not None), default=None))
        assert row["spend"] is None if not prices else math.isclose(row["spend"], sum(prices))
        assert row["top_brands"] == [b for b, _ in sorted(bought[key].items(), key=lambda x: (-x[1], x[0]))[:3]]


def test_passages_cover_every_word(spark):
    # Texts with gaps, accents, no words, and lengths around the places where a passage begins or ends.
    texts = [None, "", " .,! ", "one", "  Héllo,  wörld_2! "] + ["\n".join(f"w{i}," for i in range(n)) + " ..." for n in (199, 200, 201, 349, 350, 351, 5000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for r in rows.select("id", passages.passages("text").alias("found")).collect():
        text = texts[r["id"]] or ""
        words = [(m.start(), m.end()) for m in re.finditer(r"[^\W_]+", text)]
        expected, n = [], 0
        while words:
            part = words[150 * n : 150 * n + 200]
            expected.append((n, len(part), text[part[0][0] : part[-1][1]]))
            if 150 * n + 200 >= len(words):
                break
            n += 1
        assert [tuple(x) for x in r["found"] or []] == expected


def test_passages_of_a_text_share_a_shard(spark):
    found = passages.passage_index_build(spark, ODD).collect()
    assert len({r["_id"] for r in found}) == len(found) > 0
    assert all(r["_id"] == f"{r['doc_id']}-{r['passage']}" and r["shard"] == java_hash(str(r["doc_id"])) % 16 for r in found)


def test_assembled_documents_are_dealt_out_by_key_alone(spark):
    """Lines may come in another order each time a document is assembled; its number must not depend on that."""
    docs = spark.range(500).select(F.lit("order").alias("_type"), F.col("id").cast("string").alias("_key"), F.lit(0).alias("shard"), F.uuid().alias("_source"))
    numbered = snap.number_documents(docs, snap.BuildOptions(num_shards=1, tasks_per_shard=7, unique_keys=True))
    assert sorted(r["doc_no"] for r in numbered.select("doc_no").collect()) == list(range(500))
