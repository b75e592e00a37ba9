"""The corpus pipeline, all stages in a row, on invented rows with odd texts and extra columns."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from rebound.llm import words
from rebound.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, _copy string, _mix int, _id long, copy int, id int, source_size int"


@pytest.mark.parametrize("n", range(8))
def test_shingles_of_few_words(n):
    text = " ".join("abcdefgh"[:n]).encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    assert len(words.shingle_sets(data, offsets)[0]) == (max(1, n - 4) if n else 0)
    assert len(words.all_shingles(data, offsets)) == max(0, n - 4)


def test_short_texts_after_a_very_long_one(spark):
    long = " ".join(map(str, range(120_000)))
    docs = spark.createDataFrame([(0, long), (1, "two words"), (2, "two words"), (3, None)], "doc_id long, text string").coalesce(1)
    assert sorted(r.doc_id for r in corpus_pipeline.deduplicate(spark, docs, "").collect()) == [0, 1, 3]


def test_all_stages(spark):
    dice = random.Random(5)
    vocabulary = ["".join(dice.choices("etaoinshr", k=dice.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(dice.choices(vocabulary, k=dice.randint(1, 120))) for _ in range(80)]
    texts += [texts[0], texts[0] + " end", None, "", " ", "A b", "word " * 20_000]
    rows = [(i, t, dice.choice(["en", "fr", None]), dice.choice(["a", "b", None]), "x", 1, None, 2, 3, 4) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[1], "en", "a", None, None, 5, 6, 7, 8)], SCHEMA)
    given = {tuple(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert {tuple(r) for r in docs.collect()} <= given
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert tokens.count() == docs.count() > 0


def test_empty_table_passes_all_stages(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
