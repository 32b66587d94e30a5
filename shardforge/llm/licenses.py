"""License scans by diagonal voting.

All rolling word k-grams of the documents are joined with the k-grams of license templates. Hits on
one diagonal (document position minus template position) vote for one copy of the template. A copy
with words added or left out spreads over neighbouring diagonals, which are merged. Spans whose
votes cover enough of the template, with the words that tell it from similar ones, give the document
its label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardforge.llm.shared import table

K = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Label and words; a document with all words in a row has the label for certain.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Label and words of notices that may be quoted with changes.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("cc-by", "this work is licensed under a creative commons attribution license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike license"),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial license"),
)
# Words that tell a notice from others of nearly the same wording: a copy has to hold them in one of these
# forms. The first form stands in the notice, and the others count in its place.
MARKS = {
    "gpl": ("gnu general public",),
    "lgpl": ("gnu lesser general", "gnu library general"),
    "agpl": ("gnu affero general",),
    "cc-by": tuple(f"commons attribution {word}" for word in ("license", "licence", "1", "2", "3", "4", "international", "unported", "generic", "cc")),
    "cc-by-sa": ("commons attribution sharealike", "commons attribution share"),
    "cc-by-nd": ("commons attribution noderivatives", "commons attribution noderivs", "commons attribution no"),
    "cc-by-nc": ("commons attribution noncommercial", "commons attribution non"),
}
DRIFT, COVER = 3, 0.7


def scan_licenses(
    documents: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row of ``documents``.

    ``n_base`` counts the places of whole phrases, ``first_word`` and ``last_word`` are the smallest and
    largest of their starts. ``score`` is the largest share of a template's k-grams found in one place.
    Phrases and notices need at least 3 words. Null texts have no words. Rows that repeat an id and a
    text each get the same result.
    """
    spark = documents.sparkSession
    grams = []
    for number, (label, text) in enumerate([*phrases, *notices]):
        words = text.split()
        for at in range(len(words) - K + 1):
            gram = " ".join(words[at : at + K])
            forms = MARKS.get(label, ()) if number >= len(phrases) else ()
            marked = gram in forms[:1] or not any(form in text for form in forms[:1])
            for form in forms if gram in forms[:1] else (gram,):
                grams.append((number, number < len(phrases), label, len(words) - K + 1, at, marked, *form.split()))
    templates = spark.createDataFrame(grams, "template int, exact boolean, label string, n_grams int, at int, marked boolean, t0 string, t1 string, t2 string")
    templates = templates.withColumn("gram", F.xxhash64("t0", "t1", "t2"))

    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("row"), F.translate(F.coalesce(text_col, F.lit("")), UPPER, LOWER).alias("text"))
    words = rows.select("id", "row", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("w")).where(F.size("w") >= K)
    n = F.size("w")
    rolling = words.select("id", "row", F.posexplode(F.arrays_zip(F.slice("w", 1, n - 2).alias("w0"), F.slice("w", 2, n - 2).alias("w1"), F.slice("w", 3, n - 2).alias("w2"))).alias("pos", "g"))
    rolling = rolling.select("id", "row", "pos", F.col("g.w0").alias("w0"), F.col("g.w1").alias("w1"), F.col("g.w2").alias("w2")).withColumn("gram", F.xxhash64("w0", "w1", "w2"))
    # The templates are a parameter of a few hundred k-grams, so every task can hold them.
    hits = rolling.join(F.broadcast(templates), "gram").where("w0 = t0 and w1 = t1 and w2 = t2")
    key = ["id", "row", "template", "exact", "label", "n_grams"]
    diagonals = hits.groupBy(*key, (F.col("pos") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("votes"), F.max("marked").alias("marked"))
    by_place = Window.partitionBy("id", "row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_place) > DRIFT), F.lit(True))
    merged = (
        diagonals.withColumn("place", F.sum(apart.cast("int")).over(by_place)).groupBy(*key, "place")
        .agg(F.min("diagonal").alias("start"), F.max("marked").alias("marked"), (F.size(F.array_distinct(F.flatten(F.collect_list("votes")))) / F.col("n_grams")).alias("cover"))
    )
    base = F.col("exact") & (F.col("cover") == 1)
    joined_labels = lambda keep: F.array_join(F.array_sort(F.collect_set(F.when(keep, F.col("label")))), ",")
    found = merged.groupBy("id", "row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined_labels(base).alias("base_labels"), joined_labels(base | ~F.col("exact") & F.col("marked") & (F.col("cover") >= COVER)).alias("labels"), F.max("cover").alias("score"),
    ).withColumnsRenamed({"id": "_id", "row": "_row"})
    counted = rows.select("id", "row", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    return counted.join(found, F.expr("row = _row and id <=> _id"), "left").select(
        "id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
