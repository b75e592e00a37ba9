"""Fill-in-the-middle examples, made from texts that are kept as seekable compressed frames.

A text is stored as zstandard frames that each hold whole lines and can be read alone. Every frame
carries the lines and characters up to its end, so a cut is found by looking them up, and only the
frame in which it falls is decompressed; all others move to their new place as they are. The frames
of an example, joined, are an ordinary zstandard stream. Digests read them one after the other, so
neither the text nor the example is ever unpacked as a whole.

An example holds a text's prefix, middle and suffix, each behind its mark, with the middle last: in
the form psm the prefix comes first, in the form spm the suffix. Cuts and forms are drawn by a hash of
the seed and the document's id, so they stay the same from run to run.

Defined cases: a NULL or empty text, and one that holds a mark itself, stay as they are (plain); rows
that repeat an id draw alike; a NULL id draws as an empty one; a line longer than a frame has a frame
of its own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.tables import stored

#: A frame ends with the first line that brings it to so many bytes.
FRAME_BYTES = 1 << 16
#: Rows handed on at a time.
ROWS = 500
#: The marks before prefix, suffix and middle.
MARKS = (b"<P>", b"<S>", b"<M>")
#: Bytes that continue a character in UTF-8.
_CONTINUED = bytes(range(0x80, 0xC0))

_FRAMED = pa.schema([
    ("doc_id", pa.int64()), ("marked", pa.bool_()),
    ("frames", pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))),
])
_EXAMPLES = pa.schema([
    ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
    ("frames", pa.list_(pa.binary())),
])
_DIGESTS = pa.schema([*[f for f in _EXAMPLES if f.name != "frames"], ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
_SQL_TYPES = {pa.int64(): "long", pa.bool_(): "boolean", pa.string(): "string", pa.list_(pa.binary()): "array<binary>"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_SQL_TYPES.get(f.type, 'array<struct<lines: long, chars: long, data: binary>>')}" for f in schema)


def _characters(data: bytes) -> int:
    return len(data.translate(None, _CONTINUED))


def _row_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _each_row(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield from batch.slice(start, ROWS).to_pylist()


def to_frames(text: bytes, codec: zstandard.ZstdCompressor) -> list[dict]:
    """Frames of whole lines; lines and chars count what the text has up to the end of each."""
    frames, start, lines, chars = [], 0, 0, 0
    while start < len(text):
        end = text.find(b"\n", start + FRAME_BYTES - 1) + 1 or len(text)
        part = text[start:end]
        lines += part.count(b"\n") + (not part.endswith(b"\n"))
        chars += _characters(part)
        frames.append({"lines": lines, "chars": chars, "data": codec.compress(part)})
        start = end
    return frames


def frame_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text as frames: doc_id, marked (whether it holds a mark) and frames."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=1)
        rows = ((row["doc_id"], row["text"] or b"") for row in _each_row(batches))
        framed = ({"doc_id": i, "marked": any(m in text for m in MARKS), "frames": to_frames(text, codec)} for i, text in rows)
        return _row_batches(framed, _FRAMED)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(compress, _ddl(_FRAMED))


class Cutter:
    """Selects lines of framed texts, decompressing only the frames in which a selection begins or ends."""

    def __init__(self):
        self.pack, self.unpack = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
        self.marks = [self.pack.compress(mark) for mark in MARKS]

    def split(self, frames: list[dict], cuts: list[int]) -> tuple[list[list[bytes]], list[int]]:
        """The frames before, between and after rising line numbers, and the characters before each."""
        ends = [frame["lines"] for frame in frames]
        parts, characters, at, rest = [], [], 0, None
        for cut in cuts:
            part, whole = [], bisect_right(ends, cut)
            if rest is not None and at < whole:
                part, at, rest = [self.pack.compress(rest)], at + 1, None
            part += [frame["data"] for frame in frames[at:whole]]
            before = frames[whole - 1] if whole else {"lines": 0, "chars": 0}
            chars, at = before["chars"], max(at, whole)
            if cut > before["lines"]:
                text = self.unpack.decompress(frames[whole]["data"])
                place = len(text) - len(text.split(b"\n", cut - before["lines"])[-1])
                done = len(text) - len(rest) if rest is not None else 0
                if place > done:
                    part.append(self.pack.compress(text[done:place]))
                chars, rest = chars + _characters(text[:place]), text[place:]
            parts.append(part)
            characters.append(chars)
        last = [self.pack.compress(rest)] if rest is not None else []
        return [*parts, last + [frame["data"] for frame in frames[at + len(last) :]]], characters

    def restore(self, frames: list[bytes], form: str) -> Iterator[bytes]:
        """The original text in pieces, from an example's frames and form alone."""
        if form == "plain":
            yield from map(self.unpack.decompress, frames)
            return
        order = [0, 1, 2] if form == "psm" else [1, 0, 2]
        places = []
        for i, frame in enumerate(frames):
            text, start = self.unpack.decompress(frame), 0
            while len(places) < 3 and (found := text.find(MARKS[order[len(places)]], start)) >= 0:
                places.append((i, found))
                start = found + 1
        bounds = dict(zip(order, pairwise([*places, (len(frames), 0)]), strict=True))
        for part in (0, 2, 1):  # prefix, middle, suffix
            (first, start), (last, end) = bounds[part]
            for i in range(first, min(last + 1, len(frames))):
                text = self.unpack.decompress(frames[i])
                yield text[start + len(MARKS[part]) if i == first else 0 : end if i == last else len(text)]


def fill_in_middle(framed: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """One example per framed text: doc_id, n (lines), form, prefix_chars, middle_chars and its frames.

    percent of the texts are cut, and suffix_first_percent of these get the form spm.
    """

    def draw(doc_id: int | None) -> list[int]:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]

    def transform(row: dict, cutter: Cutter) -> dict:
        frames, n = row["frames"], row["frames"][-1]["lines"] if row["frames"] else 0
        first, second, chosen, order = draw(row["doc_id"])
        if not n or row["marked"] or chosen % 100 >= percent:
            return {"doc_id": row["doc_id"], "n": n, "form": "plain", "frames": [frame["data"] for frame in frames]}
        parts, (before, upto) = cutter.split(frames, sorted((first % (n + 1), second % (n + 1))))
        prefix, middle, suffix = ([cutter.marks[i], *parts[j]] for i, j in ((0, 0), (2, 1), (1, 2)))
        form, output = ("spm", suffix + prefix + middle) if order % 100 < suffix_first_percent else ("psm", prefix + suffix + middle)
        return {"doc_id": row["doc_id"], "n": n, "form": form, "prefix_chars": before, "middle_chars": upto - before, "frames": output}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter()
        return _row_batches((transform(row, cutter) for row in _each_row(batches)), _EXAMPLES)

    return framed.select("doc_id", "marked", "frames").mapInArrow(cut, _ddl(_EXAMPLES))


def example_digests(examples: DataFrame) -> DataFrame:
    """Examples with the SHA-256 of their output, and of the text restored from it, in place of the frames."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter()

        def read(row: dict) -> dict:
            output, restored = hashlib.sha256(), hashlib.sha256()
            frames = row.pop("frames")
            for frame in frames:
                output.update(cutter.unpack.decompress(frame))
            for piece in cutter.restore(frames, row["form"]):
                restored.update(piece)
            return row | {"output_sha256": output.hexdigest(), "restored_sha256": restored.hexdigest()}

        return _row_batches(map(read, _each_row(batches)), _DIGESTS)

    return examples.select(*_EXAMPLES.names).mapInArrow(digest, _ddl(_DIGESTS))


def infill_texts(docs: DataFrame) -> DataFrame:
    """Examples for every document, from texts framed once and kept in the shared folder."""
    return fill_in_middle(stored(frame_texts(docs)))
