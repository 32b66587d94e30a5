"""Review jobs: listings indexed together with their reviews, and reviews of deleted people erased."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardforge.functions.text import from_source
from shardforge.plans import feed, market, storage
from shardforge.plans import snapshot as snap
from shardforge.plans.warehouse import build_documents, schema_mapping
from shardforge.sources.tables import read_table
from shardforge.sources.templates import Mapping, load_template

REVIEWED_INDEX, REVIEWED_TEMPLATE, REVIEW_INDEX = "market-v2-reviewed", "market_v2", "reviews"


def with_member(mapping: Mapping, name: str, kind: T.DataType) -> Mapping:
    """A dynamic ``mapping`` that admits the member ``name`` with the fields of its type."""
    extra = schema_mapping(mapping.doc_type, T.StructType([T.StructField(name, kind)]))
    return Mapping(mapping.doc_type, mapping.fields + extra.fields, mapping.objects + extra.objects, mapping.dynamic, mapping.all_enabled)


def listing_reviews_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every current listing with the current reviews that name it, and rate listings from the restored documents.

    A review names a listing by its exact key; one whose listing is not stored is in no document.
    """
    checked = [market.checked_rows(spark, data_dir, kind, market.MARKET_TEMPLATE)[0].persist(StorageLevel.MEMORY_AND_DISK) for kind in (market.LISTING, market.REVIEW)]
    try:
        listings, reviews = (market.current_feed_rows(rows, (*market.VERSION_COLUMNS, "doc")).where("op = 'index'").select("doc_key", "doc") for rows in checked)
        per_listing = reviews.where("doc.listing_ref is not null").groupBy(F.col("doc.listing_ref").alias("doc_key")).agg(
            F.collect_list(F.struct(F.col("doc_key").alias("_id"), "doc.*")).alias("reviews"))
        joined = listings.join(per_listing, "doc_key", "left")
        docs = joined.select(F.col("doc_key").alias("_key"), F.struct("doc.*", F.coalesce("reviews", F.array()).alias("reviews")).alias("doc"))
        declared = load_template(read_table(spark, data_dir, "index_templates"), REVIEWED_TEMPLATE).mapping(market.LISTING)
        mapping = with_member(declared, "reviews", docs.schema["doc"].dataType["reviews"].dataType)
        refused = market.rejects(checked[0]).unionByName(market.rejects(checked[1]))
        built = build_documents(docs, storage.work_dir(spark, "reviewed"), REVIEWED_INDEX, market.LISTING, market.MARKET_SHARDS, mapping, rejects=refused)
    finally:
        for rows in checked:
            rows.unpersist()
    restored = snap.open_snapshot(spark, built.dest, built.index)
    found = restored.docs().select("_id", "shard", from_source("_source", restored.doc_schema()).alias("doc"))
    stars = F.filter("doc.reviews.stars", lambda x: x.isNotNull())
    mean = F.when(F.size(stars) > 0, F.aggregate(stars, F.lit(0.0), lambda total, x: total + x) / F.size(stars))
    return found.select("_id", "shard", F.size("doc.reviews").cast("long").alias("review_count"), mean.alias("stars_avg"))


def deleted_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """(author) keys of profiles whose current feed row is a delete."""
    profiles = feed.feed(spark, data_dir).where("doc_type = 'profile' and doc_key is not null").select(*market.VERSION_COLUMNS)
    return feed.current_rows(profiles, ["doc_key"], [market.recency()]).where("op = 'delete'").select(F.col("doc_key").alias("author"))


def erase_authors(source: snap.Snapshot, people: DataFrame, index: str) -> snap.Snapshot:
    """Publish ``source`` beside itself as ``index`` without what ``people`` (author) wrote, then withdraw it.

    The new snapshot is built from the documents that stay, so no posting, length or column value of an
    erased one is in it. All other documents keep their shard, version and text.
    """
    doc_type = source.manifest["doc_type"]
    schema = source.doc_schema()
    held = source.docs().withColumn("author", from_source("_source", schema)["author"])
    kept = held.join(people.select("author").distinct(), "author", "left_anti")
    versions = source.versions().join(held.join(people, "author", "left_semi").select(F.col("_key").alias("doc_key")), "doc_key", "left_anti")
    new = snap.write_snapshot(
        kept.select("_type", "_key", "shard", "_source", "_version", "values"), source.dest, index, {doc_type: source.mapping()}, {doc_type: schema},
        snap.BuildOptions(num_shards=source.num_shards, routing_field=source.manifest["routing_field"]), versions=versions,
    )
    snap.withdraw_snapshot(source, "authors erased")
    return new


def author_erasure_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review index, erase what deleted people wrote, and return the reviews that are left."""
    dest = storage.work_dir(spark, "erasure")
    source = market.build_feed_index(spark, data_dir, dest, doc_type=market.REVIEW, index=REVIEW_INDEX)
    new = erase_authors(source, deleted_people(spark, data_dir), f"{REVIEW_INDEX}-erased")
    author = from_source("_source", new.doc_schema())["author"]
    return new.docs().select("_id", "shard", F.col("_version").alias("version"), author.alias("author"))
