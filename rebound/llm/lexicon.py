"""A sorted vocabulary as minimal acyclic transducers, which turn terms into their lexicographic ordinals.

A transducer reads a term byte by byte. Every arc adds the number of terms that come before all those
behind it, so the sum along a term's path is its place in the sorted vocabulary, and a place leads back
to its term. Equal endings are stored once.

The vocabulary of a large corpus is cut into parts of consecutive terms, each built by one task. Texts
are read with as many parts at once as fit LEXICON_BYTES; a vocabulary beyond that takes another pass
over the texts for each further LEXICON_BYTES.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.llm.tables import stored

#: Terms of one part, at most.
PART_TERMS = 100_000
#: Bytes of the parts that are sent to all executors at once; a larger part goes alone.
LEXICON_BYTES = 32_000_000


class Transducer(NamedTuple):
    """Arcs in order of (state, byte), and for each state whether a term ends there. The root is the last state."""

    arcs: np.ndarray
    targets: np.ndarray
    before: np.ndarray
    final: np.ndarray

    def ordinals(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The ordinal of each word letters[start : start + length], or -1. All words take each step together."""
        found = np.full(len(starts), -1, np.int64)
        going = np.flatnonzero(lengths > 0)
        state, sums = np.full(len(going), len(self.final) - 1, np.int64), np.zeros(len(going), np.int64)
        step = 0
        while len(going) and len(self.arcs):
            wanted = state << 8 | letters[starts[going] + step]
            at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            on = self.arcs[at] == wanted
            going, at, sums = going[on], at[on], sums[on]
            state, sums, step = self.targets[at].astype(np.int64), sums + self.before[at], step + 1
            ended = lengths[going] == step
            here = ended & self.final[state]
            found[going[here]] = sums[here]
            going, state, sums = going[~ended], state[~ended], sums[~ended]
        return found

    def term(self, ordinal: int) -> bytes:
        state, letters = len(self.final) - 1, bytearray()
        while ordinal or not self.final[state]:
            first, last = np.searchsorted(self.arcs, (state << 8, (state + 1) << 8))
            at = first + int(np.searchsorted(self.before[first:last], ordinal, side="right")) - 1
            letters.append(int(self.arcs[at]) & 255)
            ordinal -= int(self.before[at])
            state = int(self.targets[at])
        return bytes(letters)


def build_transducer(terms: Iterable[bytes]) -> Transducer:
    """The smallest transducer for distinct terms in rising order.

    Only the path of the latest term is open. What a new term leaves behind can no longer change and
    is closed: it becomes a state of its own unless an equal one exists.
    """
    known: dict[tuple, int] = {}
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            state = known.setdefault((ends, *arcs), len(known))
            path[-1][1].append((last[len(path) - 1], state))

    for term in terms:
        shared = next((i for i, (a, b) in enumerate(zip(last, term, strict=False)) if a != b), min(len(last), len(term)))
        close(shared)
        path += [(i == len(term), []) for i in range(shared + 1, len(term) + 1)]
        last = term
    close(0)
    known[(None, *path[0][1])] = len(known)

    sizes, arcs, targets, before = [], [], [], []
    for state, (ends, *out) in enumerate(known):
        size = int(bool(ends))
        for letter, target in out:
            arcs.append(state << 8 | letter)
            targets.append(target)
            before.append(size)
            size += sizes[target]
        sizes.append(size)
    final = np.array([bool(ends) for ends, *_ in known])
    return Transducer(np.array(arcs, np.int64), np.array(targets, np.int32), np.array(before, np.int64), final)


def build_lexicon(terms: DataFrame) -> DataFrame:
    """Parts of the sorted vocabulary of each language: lang, first (term), n_terms, base (ordinal) and transducer.

    terms has lang and term (binary), no pair twice.
    """
    schema = "lang string, first binary, n_terms long, transducer binary"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part(lang: str, held: list[bytes]) -> pa.RecordBatch:
            values = [[lang], [held[0]], [len(held)], [pickle.dumps(tuple(build_transducer(held)))]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.string(), pa.binary(), pa.int64(), pa.binary()), strict=True)], ["lang", "first", "n_terms", "transducer"])

        held, current = [], None
        for batch in batches:
            for lang, term in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if held and (lang != current or len(held) == PART_TERMS):
                    yield part(current, held)
                    held = []
                current = lang
                held.append(term)
        if held:
            yield part(current, held)

    tasks = max(1, terms.count() // PART_TERMS)
    parts = stored(terms.select("lang", "term").repartitionByRange(tasks, "lang", "term").sortWithinPartitions("lang", "term").mapInArrow(build, schema))
    before = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return stored(parts.select("lang", "first", "n_terms").withColumn("base", F.coalesce(F.sum("n_terms").over(before), F.lit(0))).join(parts.select("lang", "first", "transducer"), ["lang", "first"]))


class Lexicon:
    """Some parts of the vocabulary, held by a task."""

    def __init__(self, rows: list):
        self.parts: dict[str, list] = {}
        for row in sorted(rows, key=lambda r: (r["lang"], bytes(r["first"]))):
            self.parts.setdefault(row["lang"], []).append((bytes(row["first"]), row["base"], row["n_terms"], Transducer(*pickle.loads(row["transducer"]))))

    def ordinals(self, lang: str, words: pa.BinaryArray) -> np.ndarray:
        """For each of the sorted words its ordinal in the language's vocabulary, or -1 if these parts lack it."""
        found = np.full(len(words), -1, np.int64)
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        parts = self.parts.get(lang, [])
        bounds = [bisect_left(range(len(words)), first, key=lambda i: words[i].as_py()) for first, *_ in parts] + [len(words)]
        for (_, base, _, transducer), a, b in zip(parts, bounds, bounds[1:], strict=False):
            own = transducer.ordinals(letters, offsets[a:b], np.diff(offsets[a : b + 1]))
            found[a:b] = np.where(own < 0, -1, own + base)
        return found

    def term(self, lang: str, ordinal: int) -> str | None:
        for _, base, size, transducer in self.parts.get(lang, []):
            if base <= ordinal < base + size:
                return transducer.term(ordinal - base).decode()
        return None


def lexicons(parts: DataFrame) -> Iterator[Lexicon]:
    """The whole vocabulary, as many parts at a time as fit LEXICON_BYTES."""
    sizes = parts.select("lang", "first", F.length("transducer").alias("bytes"))
    run = F.floor((F.sum("bytes").over(Window.orderBy("lang", "first")) - F.col("bytes")) / LEXICON_BYTES).alias("run")
    numbered = stored(sizes.select("lang", "first", run))
    for (number,) in numbered.select("run").distinct().orderBy("run").collect():
        yield Lexicon(parts.join(numbered.where(F.col("run") == number), ["lang", "first"]).collect())
