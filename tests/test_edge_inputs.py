import json

from pyspark.sql import functions as F

from shardforge.operators.numbering import assign_doc_numbers
from shardforge.plans import catalog, market, storage
from shardforge.plans import snapshot as snap

from .conftest import data_dir


def test_empty_catalog_restores_with_no_documents(spark):
    source = spark.read.parquet(data_dir("sf0.001") + "/catalog_docs.parquet").limit(0)
    built = catalog.build_catalog(spark, data_dir("sf0.001"), storage.work_dir(spark, "empty"), source=source)
    assert snap.doc_count(snap.open_snapshot(spark, built.dest, built.index)).first()[0] == 0


def test_numbers_are_dense_when_documents_come_from_an_aggregate(spark):
    rows = spark.range(200_000).groupBy((F.col("id") * 7 % 100_000).cast("string").alias("_key")).agg(F.max("id").cast("string").alias("_source"))
    rows = rows.withColumn("shard", F.pmod(F.hash("_key"), F.lit(4)))
    found = assign_doc_numbers(rows, 4).groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("doc_no").alias("d"), F.min("doc_no").alias("lo"), F.max("doc_no").alias("hi")).collect()
    assert sum(r.n for r in found) == 100_000
    assert all((r.d, r.lo, r.hi) == (r.n, 0, r.n - 1) for r in found)


def test_an_array_in_a_plain_field_rejects_only_its_own_row(spark):
    # Listings made up for the test.
    bodies = [{"title": "lamp", "tags": ["a"]}, {"title": ["x", "y"]}]
    rows = spark.createDataFrame(
        [(i, f"k{i}", "listing", "index", json.dumps(b)) for i, b in enumerate(bodies)], "seq long, doc_key string, doc_type string, op string, body string"
    )
    checked, _ = market.checked_rows(spark, data_dir("sf0.001"), "listing", market.MARKET_TEMPLATE, rows)
    got = {r.seq: (r.doc, [(e.field, e.reason) for e in r._errors]) for r in checked.select("seq", "doc", "_errors").collect()}
    assert got[0][1] == [] and got[0][0].title == "lamp" and got[0][0].tags == ["a"]
    assert got[1][1] == [("title", "type_mismatch")]


def test_documents_of_a_shard_are_numbered_without_sorting_their_texts(spark, capsys):
    docs = spark.range(3000).select(F.lit("item").alias("_type"), F.col("id").cast("string").alias("_key"), (F.col("id") % 3).cast("int").alias("shard"), F.repeat(F.lit("x"), 50).alias("_source"))
    numbered = snap.number_documents(docs, snap.BuildOptions(num_shards=3, unique_keys=True))
    numbered.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Sort [" in line and "_source" in line]
    found = {r.shard: sorted(r.numbers) for r in numbered.groupBy("shard").agg(F.collect_list("doc_no").alias("numbers")).collect()}
    assert found == {shard: list(range(1000)) for shard in range(3)}
