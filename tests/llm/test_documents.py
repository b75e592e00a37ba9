"""Operators over documents against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rebound.llm import language_id, license_scan, markov_scores, piece_codec, shingle_join, source_mix, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, size string, node long"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near copies, exact copies, a repeated id, NULLs, empty and long texts; size and node are extra columns."""
    dice = random.Random(3)
    words = ["".join(dice.choices("abcdefgh", k=dice.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(dice.choices(words, k=dice.randint(1, 90))) for _ in range(60)]
    for text in texts[:15]:
        near = text.split()
        near[len(near) // 2] = "changed"
        texts += [" ".join(near), text, text + " more words"]
    texts += [None, "", " \n\t", "One", "ONE", "x " * 30_000, "Released under the MIT License. <|endoftext|> 梦 é"]
    out = [(i, text, dice.choice(["en", "fr", None]), dice.choice(["a", "b", None]), "s", 1) for i, text in enumerate(texts)]
    return [*out, out[0], (None, texts[1], "en", "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_shingle_groups_equal_brute_force(docs, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    known = {row[0]: shingles(row[1]) for row in rows if row[0] is not None}
    group = {i: i for i in known}
    for _ in known:
        for i, a in known.items():
            for j, b in known.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = shingle_join.shingle_components(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert all(r.n_shingles == len(known[r.doc_id]) for r in found if r.doc_id is not None)
    kept = shingle_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({i for i in group if group[i] == i})


def test_large_gatherings_are_compared_in_cells(spark, docs, monkeypatch):
    expected = {(r.doc_id, r.component_id) for r in shingle_join.shingle_components(docs).collect()}
    monkeypatch.setattr(shingle_join, "CELL_SHINGLES", 60)
    monkeypatch.setattr(shingle_join, "PAIRED", 2)
    assert {(r.doc_id, r.component_id) for r in shingle_join.shingle_components(docs).collect()} == expected


def test_cells_compared_together_link_only_within_themselves():
    same, other = "one two three four five six", "quite another text with other words"
    cells = [(1, 0, 1, same), (1, 0, 2, same), (1, 1, 1, same), (1, 1, 3, other), (4, 0, 4, other), (4, 0, 5, same), (4, 0, 6, other)]
    pack = pd.DataFrame(cells[::-1], columns=["centre", "cell", "node", "text"])
    pack = pack.assign(known=pack["node"], first=pack["node"] == pack["centre"], probe=True)
    assert shingle_join.links_in_pack(pack).to_numpy().tolist() == [[1, 2], [4, 6]]


def test_a_chain_through_a_connected_probe_is_found():
    first, middle, last = (np.arange(n, n + 100, dtype=np.uint64) for n in (0, 10, 20))
    probes = np.array([True, True, False])
    assert shingle_join.linked_in_cell([first, middle, last], probes, np.arange(3)) == [(0, 1), (1, 2)]
    assert shingle_join.linked_in_cell([first, middle, last], probes, np.array([7, 7, 9])) == [(1, 2)]


def test_mix_meets_its_targets(docs, rows):
    report = source_mix.mix_report(docs).collect()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows]
    assert len(report) == len(rows) and sum(r["size"] for r in report) == sum(sizes)
    targets = {r.source: (r.source_size, r.target) for r in report}
    assert math.isclose(sum(target for _, target in targets.values()), sum(sizes))
    assert all(r.taken <= 3 * r["size"] for r in report)
    assert all(target <= 3 * size + 1e-6 for size, target in targets.values())
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in report)


def test_license_phrases_equal_brute_force(docs, rows):
    found = license_scan.scan_licenses(docs).collect()
    assert len(found) == len(rows)
    labelled = [r for r in found if r.labels]
    assert [(r.labels, r.base_labels, r.n_base, r.first_word, r.score) for r in labelled] == [("mit", "mit", 1, 3, 1.0)]


def test_notices_get_the_label_of_their_own_license(spark):
    notices = {
        "Licensed under CC BY 4.0": "", "Licensed under CC BY-SA 4.0": "", "Licensed under CC BY-NC-SA 4.0": "",
        "Licensed under the Mozilla Public License, Version 2.0": "", "Licensed under the Eclipse Public License, Version 2.0": "",
        "licensed under the GNU General Public License version 2": "gpl", "licensed under the GNU General Public License version 2.0": "gpl",
        "This Source Code Form is subject to the terms of the Eclipse Public License": "",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "",
        "Licensed under CC BY-NC 4.0": "cc-by-nc", "See: licensed under CC BY-NC 3.0": "cc-by-nc",
        "Licensed under the Apache License, Version 2.0": "apache", "Licensed under the Apache Software License, Version 2.0": "apache",
        "under the Apache License, Version 2.0": "apache",
        "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    }
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(table).collect()}
    assert {text: found[i] for i, text in enumerate(notices)} == notices


def test_token_counts_equal_the_library(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    expected = Counter((row[0], len(library.encode(row[1] or "", add_special_tokens=False).ids)) for row in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()) == expected


def test_piece_ids_equal_the_library_and_decode_again(docs, rows):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = piece_codec.encode_texts(docs, path).collect()
    assert all(r.exact for r in found)
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter((row[0], tuple(library.encode(row[1] or ""))) for row in rows)


def test_words_encoded_together_equal_the_library_and_recurring_ones_stay(monkeypatch):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    monkeypatch.setattr(piece_codec, "CACHE_WORDS", 900)
    codec, encoded = piece_codec.TextCodec(piece_codec.read_model(path)), Counter()
    together = codec.grid.encode
    monkeypatch.setattr(codec.grid, "encode", lambda words: encoded.update(words) or together(words))
    dice = random.Random(5)
    for _ in range(8):  # invented words, some with characters outside the vocabulary, some longer than others
        words = ["".join(dice.choices("aeinorst" * 4 + "é\0漢😀ж12.,\n", k=dice.randint(1, 60))) for _ in range(200)]
        texts = [" again " + "  ".join(words[:100]), " ".join(words[100:]) + " again", ""]
        ids, ends = codec.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == library.encode(texts)
    assert len(codec.seen) < sum(encoded.values())
    assert encoded["▁again"] == 1


def test_likelihoods(docs, rows):
    held_out = F.col("doc_id") % 5 == 0
    found = markov_scores.score_texts(docs, held_out).collect()
    tokens = [(row[0], [*re.findall(r"[^\x20\x09-\x0D]+", lower(row[1])), None]) for row in rows]
    counts = Counter(t for i, ts in tokens if i is None or i % 5 for t in ts)
    total = sum(counts.values()) + len(counts) + 1
    expected = {i: sum(math.log10((counts[t] + 1) / total) for t in ts) for i, ts in tokens}
    assert len(found) == len(rows)
    for r in found:
        assert r.train_tokens == sum(counts.values())
        assert math.isclose(r.base_score, expected[r.doc_id], abs_tol=1e-6)
        assert r.score <= 0


def test_forward_recursion_sums_to_one():
    """All class sequences of one length have a total probability of one."""
    import itertools

    import numpy as np

    model = markov_scores.first_model()
    emits = model.emits[:3] / model.emits[:3].sum(axis=0)
    small = markov_scores.HiddenMarkovModel(model.start, model.moves, emits)
    runs = np.array(list(itertools.product(range(3), repeat=4))).ravel()
    total = np.exp(markov_scores.log_likelihoods(small, runs, np.arange(0, len(runs) + 1, 4))).sum()
    assert math.isclose(total, 1.0)


def test_expected_counts_equal_a_sum_over_all_state_paths():
    import itertools

    import numpy as np

    random = np.random.default_rng(5)
    share = lambda *shape: (lambda x: x / x.sum(axis=0))(random.random(shape))
    model = markov_scores.HiddenMarkovModel(share(markov_scores.STATES), share(markov_scores.STATES, markov_scores.STATES).T, share(4, markov_scores.STATES))
    texts = [[2], [0, 3, 1, 1], [1, 2, 3]]
    start, moves, emits, likelihood = np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros_like(model.emits), 0.0
    for text in texts:
        paths = {}
        for path in itertools.product(range(markov_scores.STATES), repeat=len(text)):
            steps = math.prod(model.moves[a, b] for a, b in itertools.pairwise(path))
            paths[path] = model.start[path[0]] * steps * math.prod(model.emits[x, s] for x, s in zip(text, path, strict=True))
        whole = sum(paths.values())
        likelihood += math.log(whole)
        for path, p in paths.items():
            start[path[0]] += p / whole
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / whole
            for x, s in zip(text, path, strict=True):
                emits[x, s] += p / whole
    found = markov_scores.expected_counts(model, np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    assert np.allclose(found, np.concatenate((start, moves.ravel(), emits.ravel(), [likelihood])))


def test_cutting_long_texts_hardly_changes_counts(monkeypatch):
    import numpy as np

    random = np.random.default_rng(8)
    model, tokens = markov_scores.first_model(), random.integers(0, 90, 7_000)
    bounds = np.array([0, 1, 400, 4_000, 7_000])
    cut = markov_scores.expected_counts(model, tokens, bounds)
    monkeypatch.setattr(markov_scores, "STRETCH", 10_000)
    whole = markov_scores.expected_counts(model, tokens, bounds)
    assert np.allclose(cut, whole, rtol=1e-3, atol=1e-3)
    assert math.isclose(cut[markov_scores.STATES + markov_scores.STATES**2 : -1].sum(), len(tokens))


def test_training_never_lowers_the_likelihood():
    import numpy as np

    random = np.random.default_rng(6)
    bounds = np.concatenate(([0], np.cumsum(random.integers(1, 300, 40))))
    # Two kinds of texts, each with classes of its own.
    tokens = random.integers(0, 50, bounds[-1]) + 50 * (np.searchsorted(bounds, np.arange(bounds[-1]), side="right") % 2)
    model, found = markov_scores.first_model(), []
    for _ in range(15):
        counts = markov_scores.expected_counts(model, tokens, bounds)
        assert math.isclose(counts[-1], markov_scores.log_likelihoods(model, tokens, bounds).sum())
        found.append(counts[-1])
        model = markov_scores.model_from_counts(counts)
    assert all(b >= a - 1e-6 * abs(a) for a, b in zip(found, found[1:], strict=False))
    assert found[-1] > found[1] + 0.1 * len(tokens)


def test_languages(spark):
    # Invented labelled texts, letters in random order, and rows without any text.
    english, french = "the cat and the other thing were there ", "les chats et une autre chose que nous avons "
    dice = random.Random(5)
    noise = "".join(dice.sample(english * 9, 9 * len(english)))
    texts = [(i, (english, french)[i % 2] * 5, ("en", "fr")[i % 2], "host") for i in range(40)]
    odd = [(50, noise, None, "host"), (51, None, "en", None), (52, "", None, "host"), (53, english, None, None)]
    docs = spark.createDataFrame([*texts, *odd], "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in language_id.keep_known_languages(docs).collect()) == [*range(40), 53]
    pages = spark.createDataFrame([(1, "http://a.example/x", f"<html lang='fr'><p>{english * 3}</p></html>"), (2, None, None)], "page_id long, url string, html string")
    found = language_id.identify_pages(pages, docs.select("text", F.col("lang").alias("language"))).collect()
    assert {r.page_id: r.language for r in found} == {1: "en", 2: None}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    for result in (
        shingle_join.shingle_components(none), shingle_join.drop_near_duplicates(none), source_mix.mix_report(none), source_mix.mix_sources(none),
        license_scan.scan_licenses(none), token_counts.count_tokens(none, os.path.join(folder, "byte_bpe_50k.json")),
        piece_codec.encode_texts(none, os.path.join(folder, "piece_bpe_32k.model")), markov_scores.score_texts(none, F.lit(False)),
        language_id.keep_known_languages(none),
    ):
        assert result.count() == 0
