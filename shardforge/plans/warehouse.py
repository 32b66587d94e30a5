"""Indexes of documents assembled from warehouse tables.

The tables are joined by key. In the order index, each group of related rows becomes an array inside its
document, and its template is dynamic: field types come from the tables' own schema and are recorded in the
manifest. The customer index sums such groups up, under a template that declares every member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardforge.functions.hashing import shard_of
from shardforge.functions.text import from_source, to_source
from shardforge.plans import snapshot as snap
from shardforge.plans import storage
from shardforge.sources.tables import read_table
from shardforge.sources.templates import FieldSpec, Mapping, parse_mapping

ORDER_INDEX, ORDER, WAREHOUSE_SHARDS = "orders-main", "order", 16


CUSTOMER_INDEX, CUSTOMER, TOP_BRANDS = "customers-main", "customer", 3
KEYWORD = {"type": "string", "index": "not_analyzed", "norms": {"enabled": False}, "doc_values": True}
CUSTOMER_MAPPING = parse_mapping(CUSTOMER, {"dynamic": "strict", "properties": {
    "c_custkey": {"type": "long", "doc_values": True}, "c_name": {"type": "string"}, "c_nationkey": {"type": "integer", "doc_values": True},
    "c_acctbal": {"type": "double", "doc_values": True}, "c_mktsegment": KEYWORD, "nation": KEYWORD,
    "order_count": {"type": "long", "doc_values": True}, "spend": {"type": "double", "doc_values": True},
    "last_order": {"type": "date", "doc_values": True}, "top_brands": KEYWORD,
}})


def schema_mapping(doc_type: str, schema: T.StructType) -> Mapping:
    """A dynamic mapping with a field for every leaf of ``schema``, also inside arrays of objects."""
    fields: list[FieldSpec] = []
    objects: list[tuple[str, ...]] = []

    def walk(struct: T.StructType, parent: tuple[str, ...]) -> None:
        for member in struct.fields:
            path, kind = (*parent, member.name), member.dataType
            while isinstance(kind, T.ArrayType):
                kind = kind.elementType
            if isinstance(kind, T.StructType):
                objects.append(path)
                walk(kind, path)
            else:
                fields.append(FieldSpec(path, field_type(kind)))

    walk(schema, ())
    return Mapping(doc_type, tuple(fields), tuple(objects), dynamic="true")


def field_type(kind: T.DataType) -> str:
    if isinstance(kind, T.IntegralType):
        return "long"
    if isinstance(kind, (T.FractionalType, T.DecimalType)):
        return "double"
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "date"
    return "boolean" if isinstance(kind, T.BooleanType) else "string"


def build_documents(docs: DataFrame, dest: str, index: str, doc_type: str, num_shards: int = WAREHOUSE_SHARDS,
                    mapping: Mapping | None = None, routing: str | None = None, **parts) -> snap.Snapshot:
    """Publish ``docs``, rows of a ``_key`` of their own and a struct ``doc``, as an index.

    Documents are placed by the hash of their key, or of the column ``routing``. Without a mapping, the
    document type itself gives one. ``parts`` are further tables of :func:`snapshot.write_snapshot`.
    """
    schema = docs.schema["doc"].dataType
    mapping = mapping or schema_mapping(doc_type, schema)
    placed = docs.select("_key", "doc", to_source("doc").alias("_source"), shard_of(routing or "_key", num_shards).alias("shard"))
    stored = snap.stored_documents(placed, mapping, doc_type=doc_type)
    opts = snap.BuildOptions(num_shards=num_shards, routing_field=routing, on_error="quarantine", unique_keys=True)
    return snap.write_snapshot(stored, dest, index, {doc_type: mapping}, {doc_type: schema}, opts, **parts)


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per order: its columns, its customer, and its line items with their part names.

    Orders without customer or lines have a null ``customer`` and no ``lines``. Null keys match nothing.
    """
    orders, customer, lines, part = (read_table(spark, data_dir, name) for name in ("orders", "customer", "lineitem", "part"))
    named = lines.join(part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("part_name")), "l_partkey", "left")
    per_order = named.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.collect_list(F.struct(*lines.columns, "part_name")).alias("lines"))
    buyers = customer.select(F.col("c_custkey").alias("o_custkey"), F.struct(*customer.columns).alias("customer"))
    joined = orders.join(buyers, "o_custkey", "left").join(per_order, "o_orderkey", "left")
    doc = F.struct(*orders.columns, "customer", F.coalesce("lines", F.array()).alias("lines"))
    return joined.select(F.col("o_orderkey").cast("string").alias("_key"), doc.alias("doc"))


def order_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``orders-main`` and read each order's customer, number of lines and part names from the restored documents."""
    built = build_documents(order_documents(spark, data_dir), storage.work_dir(spark, "orders"), ORDER_INDEX, ORDER)
    restored = snap.open_snapshot(spark, built.dest, built.index)
    docs = restored.docs().select("_id", "shard", from_source("_source", restored.doc_schema()).alias("doc"))
    names = F.array_sort(F.array_distinct(F.array_compact(F.col("doc.lines.part_name"))))
    return docs.select("_id", "shard", F.col("doc.customer.c_name").alias("customer_name"), F.size("doc.lines").cast("long").alias("line_count"), names.alias("part_names"))


def customer_documents(spark: SparkSession, data_dir: str, brands: int = TOP_BRANDS) -> DataFrame:
    """One document per customer: its columns, its nation, and what its orders add up to.

    Prices that are null, NaN or infinite add nothing to ``spend``. ``top_brands`` are the brands with the most
    line items, ties by code point. Null keys match nothing.
    """
    customer, nation, orders, lines, part = (read_table(spark, data_dir, name) for name in ("customer", "nation", "orders", "lineitem", "part"))
    price = F.when(~F.isnan("o_totalprice") & (F.abs("o_totalprice") < float("inf")), F.col("o_totalprice"))
    totals = orders.where("o_custkey is not null").groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count("*").alias("order_count"), F.sum(price).alias("spend"), F.max("o_orderdate").alias("last_order"))
    # Lines are counted per order and part first, so neither join multiplies rows or meets a hot brand.
    counted = lines.groupBy(F.col("l_orderkey").alias("o_orderkey"), F.col("l_partkey").alias("p_partkey")).agg(F.count("*").alias("n"))
    per_brand = (
        counted.join(part.where("p_brand is not null").select("p_partkey", "p_brand"), "p_partkey").join(orders.select("o_orderkey", "o_custkey"), "o_orderkey")
        .groupBy(F.col("o_custkey").alias("c_custkey"), "p_brand").agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("c_custkey").orderBy(F.desc("n"), "p_brand"))
    best = per_brand.withColumn("rank", rank).where(F.col("rank") <= brands).groupBy("c_custkey").agg(F.array_sort(F.collect_list(F.struct("rank", "p_brand"))).alias("best"))
    nations = nation.where("n_nationkey is not null").groupBy(F.col("n_nationkey").alias("c_nationkey")).agg(F.min("n_name").alias("nation"))
    joined = customer.join(nations, "c_nationkey", "left").join(totals, "c_custkey", "left").join(best, "c_custkey", "left")
    doc = F.struct(*customer.columns, "nation", F.coalesce("order_count", F.lit(0)).alias("order_count"), "spend", "last_order",
                   F.coalesce(F.col("best.p_brand"), F.array()).alias("top_brands"))
    return joined.select(F.col("c_custkey").cast("string").alias("_key"), doc.alias("doc"))


def customer_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``customers-main`` and read each customer's summary from the restored documents."""
    built = build_documents(customer_documents(spark, data_dir), storage.work_dir(spark, "customers"), CUSTOMER_INDEX, CUSTOMER, mapping=CUSTOMER_MAPPING)
    restored = snap.open_snapshot(spark, built.dest, built.index)
    docs = restored.docs().select("_id", "shard", from_source("_source", restored.doc_schema()).alias("doc"))
    return docs.select("_id", "shard", *[f"doc.{name}" for name in ("nation", "order_count", "spend", "last_order", "top_brands")])
