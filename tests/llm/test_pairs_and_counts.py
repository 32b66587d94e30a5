"""Operators that compare rows with each other, against brute-force versions over rows made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardforge.llm import exact_dedup, licenses, line_dedup, mixing, near_dedup, shared, topk_search

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, source string, n long, row string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Über", "İx", "ΑΒ", "Mit"]
    texts: list[str | None] = [None, "", "  \n\t ", "one", "One", "a b c d e", "A  b\nc d e", "x y z"]
    for size in (12, 40, 120, 400):
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * 3 + ["  ".join(base) + "\n", "".join(base)]
    texts += [f"line {i % 4}\n Shared LINE \nown {i}\n\nrare {i // 9}" for i in range(20)]
    return texts + ["long " + " ".join(rng.choice(words) for _ in range(60_000))]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, (None, "a", "b", "c", "é")[i % 5], i, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r["id"]: r for r in near_dedup.near_duplicates(documents, percent=85).collect()}
    assert len(got) == len(texts)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component"] for i in range(len(texts))] == root
    assert all(r["kept"] == (i == root[i]) for i, r in got.items())


def test_large_group_of_edited_copies(spark):
    # One text with 1 to 7 changed words: some copies are linked to the central one, some only to each other, some to none.
    rng = random.Random(11)
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    texts = []
    for i in range(500):
        copy = list(texts[rng.randrange(len(texts))] if i % 5 == 4 else base)
        for _ in range(rng.randrange(1, 8)):
            copy[rng.randrange(150)] = f"x{rng.randrange(30)}"
        texts.append(copy)
    sets = [{tuple(w[i : i + 5]) for i in range(146)} for w in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["id"]: r["component"] for r in near_dedup.near_duplicates(rows, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == root
    assert 100 < len(set(root)) < 400


def test_components_of_a_path_a_ring_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(5, 9), (9, 7), (7, 5)] + [(50, i) for i in range(51, 80)] + [(3, 3)]
    got = dict(near_dedup.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 131)} | {5: 5, 7: 5, 9: 5} | {i: 50 for i in range(50, 80)}


def test_exact_duplicates_equal_a_grouping(documents, texts):
    groups = defaultdict(list)
    plain = [(text or "").translate(dict.fromkeys(map(ord, SPACE))) for text in texts]
    for i, text in enumerate(plain):
        groups[text].append(i)
    got = {r["id"]: r for r in exact_dedup.exact_duplicates(documents).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(plain):
        best = min(groups[text], key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (best, len(groups[text]), best == i)
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("min_docs", [2, 10])
def test_shared_lines_equal_a_count(documents, texts, min_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    counts = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(documents, min_docs, batches=3).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < min_docs]
        assert tuple(got[i]["lines"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[i]["row"] == "extra"


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 90)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.3, (400, 12))
    vectors[100:180] = vectors[100]
    vectors[300] *= 900
    vectors[301, 3], vectors[350, 3] = 1e7, 3e6
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None] + [0.0] * 10), (1100, [float("nan")] * 12), (None, [1.0] * 12), (1150, [float("inf")] * 12), (1200, [])]
    got = topk_search.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5)
    q = np.floor(vectors * 256).astype(int)
    expected = set()
    for i in range(0, 400, 50):
        scores = q @ q[i]
        best = sorted((j for j in range(400) if j != i), key=lambda j: (-scores[j], j))[:5]
        expected |= {(i, rank, j, int(scores[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_license_phrases_and_changed_notices(spark):
    notice = licenses.NOTICES[0][1].split()
    texts = [
        None, "", "mit license", "Released UNDER the MIT-License; under the mit license.", "Apache License, Version 2.0 and Apache license version 2",
        "cc-by-nc cc by nc", "under the MIT x license", "é under the mit license" * 2, " ".join([*notice[:9], "indeed", *notice[9:]]),
    ]
    rows = [(i, text) for i, text in enumerate(texts)] + [(3, texts[3])]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        w = words(texts[r["id"]], r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        places = [(i, label) for label, p in licenses.PHRASES for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"]) == (len(w), len(places))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert 0 <= r["score"] <= 1
    assert {r["labels"] for r in got if r["id"] == 8} == {"mit"}


def test_notices_of_nearly_the_same_wording(spark):
    work = "This work is licensed under a Creative Commons "
    terms = "is free software: you can redistribute it and/or modify it under the terms of the GNU "
    want = {
        work + "Attribution 4.0 International License": "cc-by", work + "Attribution License.": "cc-by",
        work + "Attribution-ShareAlike 4.0 International License.": "cc-by-sa", work + "Attribution-Share Alike 3.0 Unported License": "cc-by-sa",
        work + "Attribution-NonCommercial 4.0 International License": "cc-by-nc", work + "Attribution-Non-Commercial-ShareAlike 3.0 License": "cc-by-nc",
        work + "Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
        f"This program {terms}General Public License": "gpl", f"This library {terms}Lesser General Public License": "lgpl",
        f"This program {terms}Lesser General Public License": "lgpl", f"This program {terms}Affero General Public License": "agpl",
    }
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert {list(want)[r["id"]]: r["labels"] for r in got} == want


def test_source_targets_fill_the_level(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, "d": 500, "é": 50, None: 40}
    got = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2.0).collect()}
    order = ["a", "b", "c", "d", "é", None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), 1.5 * sum(sizes.values())
    while True:
        level = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_sources -= over
    target |= {s: level * weight[s] for s in open_sources}
    assert got == pytest.approx(target)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice([None, "a", "a", "a", "b", "c"]), i, "x") for i in range(3000)]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(documents).collect()
    assert len(got) == 3000
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        taken[r["source"]] += r["mix"]["copies"] * r["mix"]["size"]
        size[r["source"]] += r["mix"]["size"]
        target[r["source"]] = r["mix"]["target"]
        assert 0 <= r["mix"]["copies"] <= 2
    for source in target:
        assert abs(taken[source] - target[source]) <= 60
        assert {r["mix"]["source_size"] for r in got if r["source"] == source} == {size[source]}
    again = {r["doc_id"]: r["mix"] for r in mixing.mix_sources(documents.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["mix"] for r in got}


def test_mix_odds_differ_between_documents(spark):
    """Of documents with w**2 words, those sampled follow odds proportional to w, and the target is met."""
    rows = [(i, "w " * (4, 100)[i % 2], "a", i, "x") for i in range(6000)] + [(-1 - i, "w " * 500, "b", i, "x") for i in range(900)]
    documents = spark.createDataFrame(rows, SCHEMA).withColumns({"_source": F.lit("kept"), "_size": F.lit(7), "size": F.lit(8), "mix": F.lit(9)})
    mixed = mixing.mix_sources(documents, weights=(1, 5), share=0.3)
    assert mixed.columns == documents.columns
    got = [r for r in mixed.collect() if r["source"] == "a"]
    assert {(r["_source"], r["_size"], r["size"]) for r in got} == {("kept", 7, 8)}
    taken = {size: sum(r["mix"]["copies"] for r in got if r["mix"]["size"] == size) / 3000 for size in (4, 100)}
    odds = {size: share / (1 - share) for size, share in taken.items()}
    assert 0 < taken[4] < taken[100] < 1
    assert odds[100] / odds[4] == pytest.approx(5, rel=0.3)
    assert abs(sum(r["mix"]["copies"] * r["mix"]["size"] for r in got) - got[0]["mix"]["target"]) <= 100


def test_join_splits_hot_keys_and_keeps_every_row(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")).where("key <> 7")
    groups = rows.groupBy("key").agg(F.count("*").alias("n")).where("key % 2 = 0")
    joined = shared.spread_join(rows, groups, ["key"], "n", ["id"])
    assert sorted(map(tuple, joined.select("id", "key", "n").collect())) == sorted(map(tuple, rows.join(groups, "key").select("id", "key", "n").collect()))


def test_shared_lines_of_rows_with_clashing_names(spark):
    rows = [(i, f"same\nown {i}", "a", i, "x") for i in range(12)]
    documents = spark.createDataFrame(rows, SCHEMA).withColumns({"_drops": F.lit(1), "_drop_id": F.lit(2), "keys": F.lit(3)})
    got = line_dedup.drop_shared_lines(documents).collect()
    assert {(r["doc_id"], r["lines"]["kept"], r["_drops"]) for r in got} == {(i, f"own {i}", 1) for i in range(12)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(empty).count() == 0
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert topk_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).count() == 0
