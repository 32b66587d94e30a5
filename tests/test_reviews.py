"""Listings indexed with their reviews, and erased authors, against plain Python over the odd tables."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shardforge.plans import market, reviews, storage
from shardforge.plans import snapshot as snap

from .conftest import data_dir
from .test_feed import java_hash

ODD = data_dir("odd")


@pytest.fixture(scope="module")
def review_index(spark):
    return market.build_feed_index(spark, ODD, storage.work_dir(spark, "t-reviews"), doc_type="review", index="reviews")


def stored(snapshot):
    return {r["_id"]: (r["shard"], r["_version"], json.loads(r["_source"])) for r in snapshot.docs().collect()}


def test_every_review_is_in_the_listing_that_it_names(spark, review_index):
    listings = set(stored(market.build_market(spark, ODD, storage.work_dir(spark, "t-listings"))))
    stars = defaultdict(list)
    for _, _, doc in stored(review_index).values():
        stars[doc.get("listing_ref")].append(doc.get("stars"))
    found = {r["_id"]: tuple(r)[1:] for r in reviews.listing_reviews_build(spark, ODD).collect()}
    assert set(found) == listings
    for key, (shard, count, mean) in found.items():
        given = [s for s in stars[key] if s is not None]
        assert (shard, count) == (java_hash(key) % 16, len(stars[key]))
        assert mean == (pytest.approx(sum(given) / len(given)) if given else None)
    assert any(count for _, count, _ in found.values())


def test_deleted_people_are_those_whose_last_row_deletes(spark):
    last = {}
    for r in spark.read.parquet(f"{ODD}/doc_feed.parquet").where("doc_type = 'profile' and doc_key is not null").collect():
        rank = (r["version"] is not None, r["version"] or 0, r["arrival_time"], r["seq"])
        if r["doc_key"] not in last or rank > last[r["doc_key"]][0]:
            last[r["doc_key"]] = (rank, r["op"])
    assert {r["author"] for r in reviews.deleted_people(spark, ODD).collect()} == {key for key, (_, op) in last.items() if op == "delete"}


def test_erased_reviews_leave_no_trace(spark, review_index):
    before = stored(review_index)
    authors = [doc["author"] for _, _, doc in before.values() if doc.get("author")][:3]
    people = spark.createDataFrame([(a,) for a in [*authors, authors[0], authors[1].upper() + " ", "nobody"]], "author string")
    new = reviews.erase_authors(review_index, people, "reviews-erased")
    assert stored(new) == {key: row for key, row in before.items() if row[2].get("author") not in authors}
    gone = set(before) - set(stored(new))
    assert gone and not new.versions().where(F.col("doc_key").isin(*gone)).count()
    assert not new.postings().where(F.col("term").isin(*authors)).count()
    numbers = new.docs().select("shard", "doc_no")
    assert not new.postings().join(numbers, ["shard", "doc_no"], "left_anti").count() and not new.norms().join(numbers, ["shard", "doc_no"], "left_anti").count()
    with pytest.raises(snap.SnapshotMissing):
        snap.open_snapshot(spark, review_index.dest, review_index.index)
    assert [r["index_name"] for r in snap.list_snapshots(spark, review_index.dest).collect()] == ["reviews-erased"]
    assert stored(reviews.erase_authors(new, people, "reviews-again")) == stored(snap.Snapshot(spark, new.dest, new.index, new.manifest))
