"""Vector operators against comparing all pairs, and chat rendering by reading it back."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebound.llm import chat_format, vector_dedup, vector_search


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(1)
    some = random.normal(size=(300, 16))
    near = some[:60] + random.normal(size=(60, 16)) * 0.25
    return np.concatenate([some, near, some[:20], some[:20]])


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [])]
    return spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>").cache()


def test_links_equal_all_pairs(table, vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    found = {r.vec_id: r for r in vector_dedup.link_vectors(table).collect()}
    assert len(found) == len(vectors) + 5
    assert [found[i].n_links for i in range(len(vectors))] == (links.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (1000, 1050, 1100, 1150, 1200))


def test_every_link_in_a_large_near_group_is_found(spark, monkeypatch):
    random = np.random.default_rng(2)
    group = random.normal(size=32) + random.normal(size=(1500, 32)) * 0.2
    vectors = np.concatenate([random.normal(size=(1500, 32)), group])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id long, embedding array<double>").cache()
    for rows in (vector_dedup.CELL_ROWS, 400):
        monkeypatch.setattr(vector_dedup, "CELL_ROWS", rows)
        found = {r.vec_id: r for r in vector_dedup.link_vectors(table).collect()}
        assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
        assert {found[i].component_id for i in np.flatnonzero(links > 1000)} == {1500}


@pytest.mark.parametrize("length", [3, 18, 32])
def test_looked_up_cosines_are_as_close_as_promised(length):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(2_500, length))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantiser = vector_dedup.fit_quantiser(vectors[:1_000] * 1e200, 20)
    lists = (units @ quantiser.centroids.T).argmax(axis=1)
    codes, errors = quantiser.encode(units, lists)
    found = np.concatenate(list(quantiser.look_up(units[:50], codes, lists)))
    assert (np.abs(found - units @ units[:50].T) <= errors[:, None] + 1e-4).all()
    assert errors.mean() < 0.4


def test_search_is_exact(table, vectors):
    whole = np.floor(256 * np.concatenate([vectors, np.zeros((1, 16))])).astype(np.int64)
    ids = np.array([*range(len(vectors)), 1050])
    found = vector_search.search(table, F.col("vec_id") % 50 == 0).collect()
    for query in [i for i in ids if i % 50 == 0]:
        scores = whole @ whole[list(ids).index(query)]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [(ids[i], scores[i]) for i in best]


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.link_vectors(none).count() == 0
    assert vector_search.search(none, F.col("vec_id") % 50 == 0).count() == 0


def test_events_fold_into_messages_that_read_back(spark):
    # Invented chat events; some texts imitate the marks of the format.
    awkward = r"a <|end|> <\|text|> \ <|role|>"
    events = [
        (1, 1, 1, "message", "user", "first"), (1, 1, 2, "edit", "user", awkward),
        (1, 2, 3, "delta", "assistant", "bad"), (1, 2, 5, "delta", "assistant", "go"), (1, 2, 4, "regenerate", "assistant", ""),
        (1, 2, 6, "delta", "assistant", "od<"), (1, 3, 7, "message", None, None), (2, 1, None, "message", "assistant", ""),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    out = chat_format.render(chat_format.final_messages(log)).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in out.collect()}
    assert found == {1: ([("user", awkward), ("assistant", "good<"), ("", "")], "good<"), 2: ([("assistant", "")], "")}
    assert chat_format.format_digests(log.limit(0)).count() == 0
