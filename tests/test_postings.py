"""Postings and norms against plain Python, on small documents with odd values."""

import re
from collections import defaultdict

from shardforge.operators.postings import all_postings, field_norms, keyword_postings, term_vocabulary, text_postings
from shardforge.sources.templates import parse_mapping

MAPPING = {
    "dynamic": "strict",
    "properties": {
        "title": {"type": "string"},
        "notes": {"type": "string", "norms": {"enabled": False}},
        "tags": {"type": "string", "index": "not_analyzed"},
        "seller": {"properties": {"name": {"type": "string", "index": "not_analyzed"}}},
        "secret": {"type": "string", "index": "no"},
    },
}
SCHEMA = "id long, doc struct<title:string, notes:string, tags:array<string>, seller:struct<name:string>, secret:string>"
ROWS = [
    (1, ("Red red BIKE, red!", "a b a", ["x", "y", "x", None, " x"], ("Ann",), "hidden")),
    (2, ("", None, [], (None,), None)),
    (3, (None, "...", None, None, "hidden")),
    (4, ("Été 自行车 42", "b", [""], ("Ann",), None)),
    (5, ("word " * 20_000 + "end", None, [f"t{i % 7_000}" for i in range(20_000)], None, None)),
]


def expected_postings():
    keywords, texts = defaultdict(int), defaultdict(list)
    for key, (title, notes, tags, seller, _) in ROWS:
        for field, values in (("tags", tags or []), ("seller.name", list(seller or []))):
            for value in values:
                if value is not None:
                    keywords[key, field, value] += 1
        for field, text in (("title", title), ("notes", notes)):
            for at, token in enumerate(re.findall(r"[^\W_]+", (text or "").lower())):
                texts[key, field, token].append(at)
    return {(*k, n, None) for k, n in keywords.items()}, {(*k, len(at), tuple(at)) for k, at in texts.items()}


def rows_of(df):
    rows = df.collect()
    found = {(r["id"], r["field"], r["term"], r["tf"], tuple(r["positions"]) if "positions" in r and r["positions"] is not None else None) for r in rows}
    assert len(found) == len(rows)
    return found


def test_postings_equal_plain_python(spark):
    docs, mapping = spark.createDataFrame(ROWS, SCHEMA), parse_mapping("item", MAPPING)
    keywords, texts = expected_postings()
    assert rows_of(keyword_postings(docs, mapping, ["id"])) == keywords
    assert rows_of(text_postings(docs, mapping, ["id"])) == texts
    assert rows_of(all_postings(docs, mapping, ["id"])) == keywords | texts


def test_norms_count_the_tokens_of_fields_that_keep_them(spark):
    docs, mapping = spark.createDataFrame(ROWS, SCHEMA), parse_mapping("item", MAPPING)
    got = {(r["id"], r["field"], r["length"]) for r in field_norms(docs, mapping, ["id"]).collect()}
    assert got == {(1, "title", 4), (2, "title", 0), (4, "title", 3), (5, "title", 20_001)}


def test_documents_without_indexed_fields_have_no_postings(spark):
    docs = spark.createDataFrame([(1, ("hidden",))], "id long, doc struct<secret:string>")
    found = all_postings(docs, parse_mapping("item", MAPPING), ["id"])
    assert found.columns == ["id", "field", "term", "tf", "positions"] and found.isEmpty()


def test_postings_need_no_shuffle(spark):
    docs, mapping = spark.createDataFrame(ROWS, SCHEMA), parse_mapping("item", MAPPING)
    assert "Exchange" not in all_postings(docs, mapping, ["id"])._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_counts_each_term_of_a_group_once(spark):
    docs, mapping = spark.createDataFrame(ROWS, SCHEMA), parse_mapping("item", MAPPING)
    keywords, texts = expected_postings()
    expected = {}
    for _, field, term, tf, _ in keywords | texts:
        terms, postings, tokens = expected.get(field, (set(), 0, 0))
        expected[field] = (terms | {term}, postings + 1, tokens + tf)
    counted = term_vocabulary(all_postings(docs, mapping, ["id"]), ["field"])
    assert {tuple(r) for r in counted.collect()} == {(f, len(terms), n, tokens) for f, (terms, n, tokens) in expected.items()}
    # Distinct counts beside other sums would send every posting on once more per aggregate.
    assert "Expand" not in counted._jdf.queryExecution().optimizedPlan().toString() and "distinct" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_terms_are_read_in_compiled_code(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    plan = all_postings(docs, parse_mapping("item", MAPPING), ["id"])._jdf.queryExecution().executedPlan().toString()
    last = next(line for line in plan.splitlines() if "Generate" in line)
    assert "*(" in last and "lambda" not in last
