"""The audit of sources against a plain calculation, and the transducer against sorted lists."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rebound.llm import lexicon, source_divergence


def expected(rows, min_docs, top=10):
    rows = [tuple(x or "" for x in row) for row in rows]
    words = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    docs, counts = defaultdict(Counter), {(lang, source): Counter() for _, lang, source in rows}
    for text, lang, source in rows:
        docs[lang].update(set(words(text)))
        counts[lang, source].update(words(text))
    out = []
    for lang in docs:
        kept = sorted((t for t, n in docs[lang].items() if n >= min_docs), key=str.encode)
        own = {source: [c[t] for t in kept] for (x, source), c in counts.items() if x == lang}
        share = lambda c: [1 + 10**9 * (n + 2) // (sum(c) + 2 * len(kept)) for n in c]
        q = share([sum(column) for column in zip(*own.values(), strict=True)])
        shares = {source: share(c) for source, c in own.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for source, p in shares.items():
            pairs = [(-sum(map(f, p, r)), other.encode()) for other, r in shares.items() if other != source]
            terms = [(-f(a, b), t.encode()) for t, n, a, b in zip(kept, own[source], p, q, strict=True) if n > 0 and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("small_parts", [False, True])
def test_audit_equals_plain_calculation(spark, monkeypatch, small_parts):
    if small_parts:
        for module, name, value in ((lexicon, "PART_TERMS", 7), (lexicon, "LEXICON_BYTES", 3000), (source_divergence, "BLOCK_TERMS", 5), (source_divergence, "CHUNK_BYTES", 400)):
            monkeypatch.setattr(module, name, value)
    dice = random.Random(4)
    vocabulary = ["".join(dice.choices("abcé梦Z", k=dice.randint(1, 4))) for _ in range(90)]
    rows = [(" ".join(dice.choices(vocabulary, k=dice.randint(0, 40))) + "3x_y", dice.choice(["en", "fr", None, ""]), dice.choice(["a", "b", "é", None])) for _ in range(200)]
    rows += [(None, "en", "empty"), ("", None, None), ("only once", "zz", "a"), ("only once", "zz", "b"), ("x" * 50_000, "en", "a")]
    rows += rows[:3]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(3)
    found = source_divergence.audit_sources(docs, min_docs=4).collect()
    assert sorted(map(tuple, found)) == expected(rows, 4)


def test_empty_table(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.audit_sources(none).count() == 0


def test_transducer_gives_places_and_terms():
    dice = random.Random(1)
    terms = sorted({"".join(dice.choices("abcé", k=dice.randint(1, 7))).encode() for _ in range(2000)})
    found = lexicon.build_transducer(terms)
    assert [found.term(i) for i in range(len(terms))] == terms
    others = [b"", b"zz", terms[5] + b"q", terms[-1][:-1]]
    words = pa.array([*terms, *others])
    offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1].astype(np.int64)
    places = found.ordinals(np.frombuffer(words.buffers()[2], np.uint8), offsets[:-1], np.diff(offsets)).tolist()
    assert places == [terms.index(t) if t in terms else -1 for t in [*terms, *others]]
    # Equal endings share states: all words of three letters need only one state for each letter.
    cube = lexicon.build_transducer(bytes([a, b, c]) for a in b"xyz" for b in b"xyz" for c in b"xyz")
    assert len(cube.final) == 4 and len(cube.arcs) == 9


def test_shares_stay_exact_beyond_64_bit_products():
    counts, totals, n = np.array([10**14, 3]), np.array(10**15 + 7), 11
    assert source_divergence.smoothed_shares(counts, totals, n).tolist() == [1 + 10**9 * (int(c) + 2) // (int(totals) + 2 * n) for c in counts]
