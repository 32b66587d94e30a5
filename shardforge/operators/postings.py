"""Inverted postings, field norms and the catch-all field.

The terms of one field are sorted inside their document, and each run of equal
terms becomes one posting. ``carry`` names the columns that identify a document.
As a posting needs nothing from other documents, no row is shuffled or grouped,
and a very frequent term never gathers in one task. A document with very many
terms costs little more per term than a short one. Aggregations over terms
(document frequency, vocabulary sizes) are ordinary partial-then-final aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardforge.functions.text import tokens
from shardforge.sources.templates import FieldSpec, Mapping


def _at(doc: Column, path: tuple[str, ...]) -> Column:
    c = doc
    for p in path:
        c = c[p]
    return c


def _field_type(schema: T.StructType, path: tuple[str, ...]) -> T.DataType | None:
    """Type of the values at ``path``; an array when the path leads through an array of objects."""
    t: T.DataType = schema
    many = False
    for p in path:
        if isinstance(t, T.ArrayType):
            t, many = t.elementType, True
        if not isinstance(t, T.StructType) or p not in t.names:
            return None
        t = t[p].dataType
    return T.ArrayType(t) if many and not isinstance(t, T.ArrayType) else t


def _values(doc: Column, schema: T.StructType, spec: FieldSpec) -> Column | None:
    """Non-null values of a field as an array of text; None when the document type lacks it."""
    t = _field_type(schema, spec.path)
    if t is None:
        return None
    c = _at(doc, spec.path)
    if isinstance(t, T.ArrayType):
        arr = F.transform(c, lambda x: x.cast("string"))
    else:
        arr = F.when(c.isNotNull(), F.array(c.cast("string")))
    return F.filter(arr, lambda x: x.isNotNull())


def _term_lists(df: DataFrame, mapping: Mapping, doc_col: str, keywords: bool, texts: bool) -> list[Column]:
    """One ``struct(field, analyzed, terms)`` per chosen field that the documents have."""
    schema, doc = df.schema[doc_col].dataType, F.col(doc_col)
    found = []
    for spec in mapping.keyword_fields if keywords else []:
        terms = _values(doc, schema, spec)
        if terms is not None:
            found.append((spec, False, terms))
    for spec in mapping.text_fields if texts else []:
        kind = _field_type(schema, spec.path)
        if kind is not None:
            value = _at(doc, spec.path)
            found.append((spec, True, tokens(F.array_join(value, " ") if isinstance(kind, T.ArrayType) else value)))
    return [F.struct(F.lit(spec.name).alias("field"), F.lit(analyzed).alias("analyzed"), terms.alias("terms")) for spec, analyzed, terms in found]


def _count_terms(df: DataFrame, carry: list[str], lists: list[Column], with_positions: bool) -> DataFrame:
    if not lists:
        kinds = {"field": T.StringType(), "term": T.StringType(), "tf": T.IntegerType()} | ({"positions": T.ArrayType(T.IntegerType())} if with_positions else {})
        return df.sparkSession.createDataFrame([], T.StructType([df.schema[c] for c in carry] + [T.StructField(c, kind) for c, kind in kinds.items()]))
    fields = df.select(*carry, F.explode(F.array(*lists)).alias("_f"))
    # Each step is a column of its own that the next one reads several times, so it is computed once per row.
    placed = F.sort_array(F.transform("_f.terms", lambda term, at: F.struct(term.alias("term"), at.alias("at"))))
    places = fields.select(*carry, F.col("_f.field").alias("field"), F.col("_f.analyzed").alias("_analyzed"), placed.alias("_placed"))
    term_at = lambda i: F.get("_placed", i)["term"]
    starts = F.filter(F.sequence(F.lit(0), F.size("_placed") - 1), lambda i: (i == 0) | (term_at(i - 1) != term_at(i)))
    runs = places.withColumn("_starts", F.when(F.size("_placed") > 0, starts))
    # Terms are read from the lists after the explode, in compiled code. A plain explode would make Spark filter on the
    # starts first, and so compute them twice.
    found = runs.select("*", F.posexplode_outer("_starts").alias("_run", "_start")).where("_start is not null")
    tf = F.coalesce(F.get("_starts", F.col("_run") + 1), F.size("_placed")) - F.col("_start")
    positions = [F.when(F.col("_analyzed"), F.slice("_placed", F.col("_start") + 1, tf)["at"]).alias("positions")] if with_positions else []
    return found.select(*carry, "field", term_at(F.col("_start")).alias("term"), tf.alias("tf"), *positions)


def keyword_postings(df: DataFrame, mapping: Mapping, carry: list[str], doc_col: str = "doc") -> DataFrame:
    """Rows ``(*carry, field, term, tf)`` for every ``not_analyzed`` field: whole values as terms."""
    return _count_terms(df, carry, _term_lists(df, mapping, doc_col, keywords=True, texts=False), with_positions=False)


def text_postings(df: DataFrame, mapping: Mapping, carry: list[str], doc_col: str = "doc") -> DataFrame:
    """Rows ``(*carry, field, term, tf, positions)`` for every analyzed string field."""
    return _count_terms(df, carry, _term_lists(df, mapping, doc_col, keywords=False, texts=True), with_positions=True)


def all_postings(df: DataFrame, mapping: Mapping, carry: list[str], doc_col: str = "doc") -> DataFrame:
    """Keyword and text postings from one pass over the documents; keywords have null ``positions``."""
    return _count_terms(df, carry, _term_lists(df, mapping, doc_col, keywords=True, texts=True), with_positions=True)


def field_norms(df: DataFrame, mapping: Mapping, carry: list[str], doc_col: str = "doc") -> DataFrame:
    """Rows ``(*carry, field, length)``: token count of each non-null analyzed field with norms."""
    schema = df.schema[doc_col].dataType
    doc = F.col(doc_col)
    entries = []
    for spec in mapping.fields:
        if not spec.has_norms or _field_type(schema, spec.path) is None:
            continue
        c = _at(doc, spec.path)
        text = F.array_join(c, " ") if isinstance(_field_type(schema, spec.path), T.ArrayType) else c
        entries.append(F.when(c.isNotNull(), F.struct(F.lit(spec.name).alias("field"), F.size(tokens(text)).alias("length"))))
    if not entries:
        schema_out = T.StructType([df.schema[c] for c in carry] + [
            T.StructField("field", T.StringType()), T.StructField("length", T.IntegerType())])
        return df.sparkSession.createDataFrame([], schema_out)
    return df.select(*carry, F.explode(F.array_compact(F.array(*entries))).alias("_n")).select(
        *carry, F.col("_n.field").alias("field"), F.col("_n.length").cast("int").alias("length")
    )


def all_field(doc: Column, schema: T.StructType, mapping: Mapping) -> Column:
    """Catch-all text: non-null values of the indexed fields in mapping order, one space apart."""
    parts = []
    for spec in mapping.fields:
        if not spec.indexed:
            continue
        vals = _values(doc, schema, spec)
        if vals is not None:
            parts.append(vals)
    if not parts:
        return F.lit("")
    return F.array_join(F.flatten(F.array(*parts)), " ")


def term_vocabulary(postings: DataFrame, group: list[str]) -> DataFrame:
    """Distinct terms, postings and tokens per group (e.g. shard and field)."""
    per_term = postings.groupBy(*group, "term").agg(F.count(F.lit(1)).alias("postings"), F.sum("tf").alias("tokens"))
    return per_term.groupBy(*group).agg(
        F.count("term").alias("terms"), F.sum("postings").alias("postings"), F.sum("tokens").cast("long").alias("tokens")
    )


def document_frequency(postings: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Documents per (field, term): postings hold one row per document and term."""
    group = group or ["field", "term"]
    return postings.groupBy(*group).agg(F.count(F.lit(1)).alias("df"))
