"""Find license notices in whole texts by diagonal voting.

Every pair of neighbouring words in a text is hashed and joined to the places where the same pair
stands in a license template. A hit votes for its diagonal: its place in the text minus its place
in the template. A verbatim notice puts all its votes on one diagonal; one with a word added or
dropped spreads them over neighbouring diagonals, which are merged. Each span found is then
compared word by word with the text.

Short phrases count only where they stand verbatim. Longer notices may differ a little: at least
three quarters of their words must stand in the span. Notices of different licenses can differ by a single
word, so the word that names the license must stand at its place, moved by no more than the words added
or dropped, and the span must not hold a word that makes it another license.

Defined cases: a NULL or empty text has no words and no labels; repeated rows each get the same
result; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license wherever they stand, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Openings of common license notices, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
#: The word of a label's notice that names the license.
NAMED_BY = {"apache": "apache", "cc-by-nc": "nc", "mpl": "mozilla"}
#: Words that turn a label's notice into that of another license: CC BY-NC-SA and CC BY-NC-ND, Boost.
OTHER_LICENSE = {"cc-by-nc": ["sa", "nd"], "mit": ["organization"]}
#: Diagonals at most this far apart belong to one notice.
MERGE_DIAGONALS = 2
MIN_SHARE = 0.75


def words_of(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def _template_places(spark) -> DataFrame:
    rows = [
        (text, label, verbatim, i, pair[0], pair[1], len(text.split()))
        for templates, verbatim in ((PHRASES, True), (NOTICES, False))
        for text, label in templates.items()
        for i, pair in enumerate(zip(text.split(), text.split()[1:], strict=False))
    ]
    table = spark.createDataFrame(rows, "template string, label string, verbatim boolean, place int, w1 string, w2 string, n int")
    return table.select("template", "label", "verbatim", "place", "n", F.xxhash64("w1", "w2").alias("pair"))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Spans that may hold a template: key (of the row) and spans, an array of (template, label, verbatim, start, length, first, last).

    first and last are the diagonals that the span covers.

    docs has the columns key and text.
    """
    pairs = F.transform(F.array(words_of(F.col("text"))), lambda ws: F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1))))[0]
    hits = (
        docs.select("key", F.posexplode(pairs).alias("at", "pair"))
        .join(F.broadcast(_template_places(docs.sparkSession)), "pair")  # some sixty rows, whatever the texts
        .select("key", "template", "label", "verbatim", "n", (F.col("at") - F.col("place")).alias("diagonal"))
    )
    votes = hits.groupBy("key", "template", "label", "verbatim", "n", "diagonal").agg(F.count("*").alias("votes"))
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("verbatim"), 0).otherwise(MERGE_DIAGONALS), F.lit(True))
    merged = (
        votes.withColumn("run", F.sum(apart.cast("int")).over(along))
        .groupBy("key", "template", "label", "verbatim", "n", "run")
        .agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), F.sum("votes").alias("votes"))
    )
    likely = merged.where(F.when(F.col("verbatim"), F.col("votes") >= F.col("n") - 1).otherwise(F.col("votes") >= F.col("n") / 2))
    start = F.greatest(F.col("first"), F.lit(0))
    span = F.struct("template", "label", "verbatim", start.alias("start"), (F.col("last") + F.col("n") - start).alias("length"), "first", "last")
    return likely.groupBy("key").agg(F.collect_list(span).alias("spans"))


def _names_license(words: Column, there: Column, span: Column) -> Column:
    """Whether a notice's span names the license of its label and no other one."""
    right = F.lit(True)
    for template, label in NOTICES.items():
        checks = []
        if label in NAMED_BY:
            place = template.split().index(NAMED_BY[label])
            begin, end = (F.greatest(span[side] + place, F.lit(0)) for side in ("first", "last"))
            checks.append(F.array_contains(F.slice(words, begin + 1, end - begin + 1), NAMED_BY[label]))
        if label in OTHER_LICENSE:
            checks.append(~F.arrays_overlap(there, F.array(*map(F.lit, OTHER_LICENSE[label]))))
        for check in checks:
            right = right & ((span["template"] != template) | check)
    return right


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    score is the share of the best matching template's words that stand in its span, 0 without any.
    """
    key = F.xxhash64("doc_id", "text")
    spans = stored(candidate_spans(docs.select(key.alias("key"), "text")))
    texts = docs.select("doc_id", key.alias("key"), words_of(F.col("text")).alias("words"))

    def share(words: Column, span: Column) -> Column:
        wanted = F.array_distinct(F.split(span["template"], " "))
        there = F.slice(words, span["start"] + 1, span["length"])
        exact = F.when(F.array_join(there, " ") == span["template"], 1.0).otherwise(0.0)
        similar = F.when(_names_license(words, there, span), F.size(F.array_intersect(wanted, there)) / F.size(wanted)).otherwise(0.0)
        return F.when(span["verbatim"], exact).otherwise(similar)

    checked = F.transform(
        F.coalesce("spans", F.lit([]).cast(spans.schema["spans"].dataType)),
        lambda s: F.struct(s["label"].alias("label"), s["verbatim"].alias("verbatim"), s["start"].cast("long").alias("start"), share(F.col("words"), s).alias("share")),
    )
    found = texts.join(spans, "key", "left").select("doc_id", F.size("words").cast("long").alias("n_words"), F.filter(checked, lambda s: s["share"] >= MIN_SHARE).alias("found"))
    base = F.filter("found", lambda s: s["verbatim"])
    starts = F.transform(base, lambda s: s["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
