"""Count the tokens that a byte-level BPE tokenizer gives for whole texts.

The split pattern cuts a text into pieces, and each distinct piece is counted once. Pieces are held
together as one ragged array of symbols. In every round each piece applies its own lowest-ranked
pair at all places at once; pieces without a pair that can merge drop out with their symbol count.

Defined cases: NULL and empty texts have no tokens; special tokens that occur inside a text count as
one token each, as the tokenizer's library does by default; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split of byte-level BPE: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split with its character classes written out for texts up to U+024F, which is faster.
LATIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+".format(
    L="A-Za-zªµºÀ-ÖØ-öø-ɏ", N="0-9²³¹¼-¾", S=r"\t-\r \x85\xa0"
)
BEYOND_LATIN = re.compile("[^\x00-\u024f]")
#: Counts of distinct pieces that a worker process keeps between its tasks, and texts that it splits at once.
CACHE_PIECES = 1_000_000
TEXTS_AT_ONCE = 256
_NO_RANK = np.int64(2**62)
_SLOT_BITS = 20


class MergeTable(NamedTuple):
    """The merges of a tokenizer, with a pair (left id << 32 | right id) for each rank.

    slots finds a pair's rank by its hash; pairs whose slot is taken go to the next layer of slots.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    results: np.ndarray
    slots: list[np.ndarray]
    special: tuple[str, ...]

    def ranks(self, pairs: np.ndarray) -> np.ndarray:
        """The rank of each pair, _NO_RANK for those that never merge."""
        found = np.full(len(pairs), _NO_RANK)
        slot = _slot(pairs)
        for layer in self.slots:
            rank = layer[slot]
            hit = self.pairs[rank] == pairs
            found[hit] = rank[hit]
        return found


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _slot_layers(pairs: np.ndarray) -> list[np.ndarray]:
    layers, left = [], np.arange(len(pairs), dtype=np.int32)
    while len(left):
        slot, first = np.unique(_slot(pairs[left]), return_index=True)
        layer = np.zeros(1 << _SLOT_BITS, np.int32)
        layer[slot] = left[first]
        layers.append(layer)
        left = np.delete(left, first)
    return layers


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes: printable Latin-1 as itself, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_merges(path: str) -> MergeTable:
    """Read a tokenizer.json with a plain byte-level BPE model; any other kind is a ValueError."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not model.get("end_of_word_suffix") and not model.get("ignore_merges") and not spec["normalizer"]
    if not plain or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has added tokens that take in their surroundings")
    ids = model["vocab"]
    byte_ids = np.zeros(256, np.int64)
    for char, byte in _byte_characters().items():
        byte_ids[byte] = ids[char]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    results = np.array([ids[a + b] for a, b in merges], np.int64)
    special = tuple(sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True))
    return MergeTable(byte_ids, keys, results, _slot_layers(keys), special)


def count_symbols(pieces: list[bytes], merges: MergeTable) -> np.ndarray:
    """Tokens left of each piece (none empty) after all merges."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    symbols = merges.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), lengths)
    counts = lengths.copy()
    while len(symbols):
        ranks = np.append(merges.ranks(symbols[:-1] << 32 | symbols[1:]), _NO_RANK)
        ranks[:-1][owner[:-1] != owner[1:]] = _NO_RANK
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(first, len(owner)))
        lowest = np.minimum.reduceat(ranks, first)
        counts[owner[first]] = sizes
        joins = (ranks == np.repeat(lowest, sizes)) & (ranks < _NO_RANK)
        # In a run of overlapping pairs (a a a) every other one merges, from the left.
        at = np.arange(len(joins))
        begins = joins & ~np.append(False, joins[:-1])
        run_start = np.maximum.accumulate(np.where(begins, at, 0))
        left = np.flatnonzero(joins & ((at - run_start) % 2 == 0))
        symbols = symbols.copy()
        symbols[left] = merges.results[ranks[left]]
        keep = np.repeat(lowest < _NO_RANK, sizes)
        keep[left + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return counts


def text_counter(merges: MergeTable) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of a list of texts and remembers the pieces it has seen."""
    split, split_latin = regex.compile(SPLIT_PATTERN).findall, re.compile(LATIN_PATTERN).findall
    special = re.compile("|".join(map(re.escape, merges.special))) if merges.special else None
    seen: dict[str, int] = {}

    def cut(text: str) -> tuple[int, list[str]]:
        pieces_of = split if BEYOND_LATIN.search(text) else split_latin
        if special is None or not special.search(text):
            return 0, pieces_of(text)
        parts = special.split(text)
        return len(parts) - 1, [piece for part in parts for piece in pieces_of(part)]

    def count(texts: list[str]) -> list[int]:
        texts_cut = [cut(text) for text in texts]
        new = set().union(*(pieces for _, pieces in texts_cut))
        if len(seen) + len(new) > CACHE_PIECES:
            seen.clear()
        new = list(new.difference(seen))
        if new:
            seen.update(zip(new, count_symbols([piece.encode() for piece in new], merges).tolist(), strict=True))
        return [extra + sum(map(seen.__getitem__, pieces)) for extra, pieces in texts_cut]

    return count


#: The counter of each tokenizer file that this worker process has used.
_COUNTERS: dict[str, Callable[[list[str]], list[int]]] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit)."""
    merges = read_merges(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _COUNTERS.get(tokenizer_path) or _COUNTERS.setdefault(tokenizer_path, text_counter(merges))
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                tokens = pa.array(counter(part.column(2).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    given = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = given.schema["doc_id"].dataType.simpleString()
    counted = given.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
