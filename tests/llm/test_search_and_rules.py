"""Lexical search, hard negatives and line rules against brute-force versions over rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardforge.llm import hard_negatives, lexical_search, line_rules

from ..conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_documents() -> list[tuple[int | None, str | None]]:
    """Texts with frequent and rare words, ties, repeated rows, no terms at all, and one very long text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(120)] + ["Über", "ÜBER", "naïve", "日本", "x1"]
    texts = [" ".join(rng.choice(words[: rng.choice((5, 40, 125))]) for _ in range(rng.randrange(1, 80))) for _ in range(300)]
    texts += [None, "", " \n\t", "!?", "W1 w1-W1_w2", "w3\x00w4"] + ["w7 w8 w9"] * 15 + [" ".join(rng.choice(words) for _ in range(50_000))]
    return list(enumerate(texts)) + [(5, texts[5]), (None, "w7 w8 w9 w10")]


def ranked_by_hand(documents, items, k=10):
    counted = [(i, Counter(TERM.findall(lower(text)))) for i, text in documents]
    holders = Counter(t for _, c in counted for t in c)
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    out = []
    for item, text in items:
        scores = []
        for i, counts in counted:
            length = sum(counts.values())
            m = 100 - 90 + (90 * length * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 8 * m))
                for t in set(TERM.findall(lower(text))) if counts[t]
            )
            if i is not None and score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("cells", [lexical_search.TABLE_CELLS, 1])
def test_search_equals_scoring_every_document(spark, monkeypatch, cells):
    documents = made_up_documents()
    items = [(0, "w7 W8 w9 w9"), (1, "absent words only"), (2, None), (3, "über ÜBER 日本 w100 x1"), (3, "w3"), (4, " ".join(f"w{i}" for i in range(120))), (5, "w1 w2")]
    monkeypatch.setattr(lexical_search, "TABLE_CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)
    frame = spark.createDataFrame([(i, text, "extra") for i, text in documents], "doc_id long, text string, score string")
    found = lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranked_by_hand(documents, items))


def test_search_of_empty_tables(spark):
    nothing, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(nothing, one).collect() == []
    assert lexical_search.search(one.withColumnRenamed("item_id", "doc_id"), nothing.withColumnRenamed("doc_id", "item_id")).collect() == []


def negatives_by_hand(rows, is_anchor):
    rows = [(i, [math.floor(x * 256) for x in v], label) for i, v, label in rows]
    out = []
    for anchor, q, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, other) for i, v, other in rows)
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:5]:
            fits = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fits[:10], 1)]
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0, 1e5])
def test_hard_negatives_equal_full_scan(spark, monkeypatch, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, spread, (6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(0, spread / 4, 8)], int(rng.integers(4))) for i in range(900)]
    rows += [(900 + i, rows[3][1], i % 3) for i in range(40)] + [(1000, [0.0] * 8, 1)]
    odd = [(2000, None, 1), (2010, [0.1] * 7 + [None], 1), (2020, [math.nan] * 8, 1), (2030, [math.inf] * 8, 1), (2040, rows[0][1], None), (None, rows[0][1], 1), (2050, [], 1), (2060, [0.5] * 3, 1), rows[7]]
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "LIST_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "WALK_ROWS", 16)
    frame = spark.createDataFrame([(*row, "extra") for row in rows + odd], "vec_id long, embedding array<double>, label int, score string")
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    assert sorted(map(tuple, found.collect())) == sorted(negatives_by_hand(rows, lambda i: i % 10 == 0))


def test_hard_negatives_without_rows(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(nothing, F.col("vec_id") % 10 == 0).collect() == []


def counts_by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_plain_python():
    rng = random.Random(9)
    texts = [None, "", "\n\n \t", "a a a a", "a b c a b c", "x\ny\nx\n x\nx", "#*$ %&| <>é\x0b日本\x1c\x85", "a b c d " * 30_000]
    texts += ["".join(rng.choice("ab# \n é|") for _ in range(rng.randrange(200))) for _ in range(500)]
    for text in texts:
        assert line_rules.read_lines(text and text.encode()).counts == counts_by_hand(text), text


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(2)
    for link in (0.0, 0.7, 3.0):
        for size in range(1, 9):
            field, features = line_rules.LineField(np.array([1.0]), link), rng.normal(0, 1.5, (size, 1))
            value = lambda y: features[:, 0] @ y + link * (y[1:] == y[:-1]).sum()
            every = [np.array([i >> j & 1 for j in range(size)]) for i in range(1 << size)]
            assert value(field.labels(features).astype(int)) == pytest.approx(max(map(value, every)))


def test_field_finds_the_boundary_of_boilerplate():
    """Made-up prose with a made-up menu in its middle, after learning from whole texts only."""
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "light"]) for _ in range(12)) + "."
    menu = lambda: " | ".join(rng.choice(["HOME", "LOGIN", "CART"]) for _ in range(4))
    read = lambda lines: line_rules.read_lines("\n".join(lines).encode()).features
    groups = [[read([line() for _ in range(10)]) for _ in range(40)] for line in (prose, menu)]
    field = line_rules.fit(list(line_rules.spliced(*groups)))
    mixed = [prose() for _ in range(6)] + [menu() for _ in range(4)] + [prose() for _ in range(5)]
    assert field.labels(read(mixed)).tolist() == [True] * 6 + [False] * 4 + [True] * 5


def test_rules_follow_held_out_labels(spark):
    folder = data_dir("sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = line_rules.rule_report(spark, folder).join(labels, "doc_id").where(line_rules.held_out() & ~F.col("base_failed"))
    right, total = judged.agg(F.count_if(F.col("kept") == (F.col("quality") == 1)), F.count("*")).first()
    assert total > 100 and right / total > 0.97
    assert documents.count() == line_rules.rule_report(spark, folder).count()


def test_rules_keep_columns_and_odd_rows(spark):
    rows = [(1, None, "a"), (1, "", "b"), (None, "word " * 60, "c"), (2, " ".join(f"w{i}" for i in range(60)), "d")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, rules string")
    field = line_rules.train(frame, spark.createDataFrame([], "doc_id long, quality int"))
    judged = line_rules.apply_rules(frame, field).orderBy("text").collect()
    assert [(r.doc_id, r.rules.base_failed, r.rules.kept) for r in judged] == [(1, True, False), (1, True, False), (2, False, True), (None, True, False)]
