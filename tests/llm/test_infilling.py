"""Fill-in-the-middle examples against a plain rewriting of whole strings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import zstandard

from rebound.llm import infilling


def expected(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [1, 40, 1 << 16])
def test_examples_equal_rewritten_strings(spark, monkeypatch, frame_bytes):
    monkeypatch.setattr(infilling, "FRAME_BYTES", frame_bytes)
    dice = random.Random(frame_bytes)
    pieces = ["a", "é梦", "\n", "\n", "\r", " ", "<", "<P", "S>", "word", "\U0001f600"]  # invented text with halves of marks
    texts = ["".join(dice.choices(pieces, k=dice.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n", "one line", "x" * 100_000, "long\n" * 40_000, "holds <M> itself\n", "<P>"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(0, texts[0], "again"), (None, "no\nid", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, frames string").repartition(3)
    examples = infilling.infill_texts(docs)
    want = Counter((i, *expected(i, t)) for i, t, _ in rows)
    plain = zstandard.ZstdDecompressor()
    found = examples.collect()
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, b"".join(map(plain.decompress, r.frames)).decode()) for r in found) == want
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    digests = infilling.example_digests(examples).collect()
    assert Counter((r.doc_id, r.output_sha256, r.restored_sha256) for r in digests) == Counter((i, digest(expected(i, t)[-1]), digest(t)) for i, t, _ in rows)


def test_joined_frames_are_one_stream():
    text = "some\nlines\n".encode() * 20_000
    frames = infilling.to_frames(text, zstandard.ZstdCompressor())
    assert len(frames) > 2
    stream = zstandard.ZstdDecompressor().stream_reader(b"".join(f["data"] for f in frames), read_across_frames=True)
    assert stream.read() == text


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.example_digests(infilling.infill_texts(none)).count() == 0
