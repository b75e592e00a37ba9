"""Encode whole texts into the ids of a SentencePiece BPE model, and decode them again.

BPE is run as a Viterbi pass. A segmentation is what BPE gives exactly if no merge would cross the
border between any two neighbours in it, so a forward table needs one entry per position: the
last piece of the word up to there. Words that begin alike share those entries. The distinct
words of a batch, each with its space mark, are sorted; going through them in order walks their trie
depth first, and each word continues from the entries of the prefix it shares with the one before.
Short words, which are nearly all, take each step together (see piece_grid).

Defined cases: a NULL text is encoded like an empty one, to no ids; characters outside the
vocabulary become byte pieces; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.piece_grid import SHORT, WordGrid
from rebound.llm.words import text_chunks

SPACE = "▁"
#: Words: letters or other signs, with the space marks before them. No piece reaches across two words.
WORD_PATTERN = re.compile(f"{SPACE}*(?:[^\\W\\d_²]+|(?:(?![{SPACE}\n])[\\W\\d_²])+)|{SPACE}+|\n")
#: Encoded words that a worker process keeps between its tasks.
CACHE_WORDS = 200_000
#: Text bytes encoded at once. Among more words at a time, fewer are distinct.
TEXT_BYTES = 2_000_000
#: Checked pairs of neighbouring pieces that a worker process keeps.
BORDERS = 250_000


class PieceModel(NamedTuple):
    """A BPE vocabulary: all pieces by id, ids of the mergeable pieces, their merge order and halves, byte ids, and runs of spaces by length."""

    pieces: list[str]
    ids: dict[str, int]
    order: dict[int, int]
    halves: dict[int, tuple[int, int]]
    byte_ids: list[int]
    runs: dict[int, int]


def _last_merge(piece: str, ids: dict[str, int], order: dict[int, int]) -> tuple[int, int] | None:
    """The two pieces that BPE joins last when it builds this one; None if it builds something else."""
    parts = list(piece)
    halves = None
    while len(parts) > 1:
        found = min(((order[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ids), default=None)
        if found is None:
            return None
        i = found[1]
        halves = parts[i], parts[i + 1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(ids.get(half, -1) for half in halves)


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece BPE model with byte pieces and without text normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.vocab_size())
    pieces = [model.id_to_piece(i) for i in every]
    if not model.is_byte(model.piece_to_id("<0x00>")) or model.encode("ﬁ  a", out_type=str)[-1].strip(SPACE) != "a":
        raise ValueError(f"{path} has no byte pieces or changes its texts")
    normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    runs = {len(pieces[i]): i for i in normal if not pieces[i].strip(SPACE)}
    if any(WORD_PATTERN.fullmatch(pieces[i]) is None or WORD_PATTERN.findall(pieces[i]) != [pieces[i]] for i in normal) or 1 not in runs:
        raise ValueError(f"{path} has pieces that reach across words")
    # Longer runs of spaces merge after all else and are laid out by themselves.
    ids = {pieces[i]: i for i in normal if pieces[i].strip(SPACE) or len(pieces[i]) == 1}
    order = {i: rank for rank, i in enumerate(sorted(ids.values(), key=lambda i: (-model.get_score(i), i)))}
    halves = {i: _last_merge(piece, ids, order) for piece, i in ids.items() if len(piece) > 1}
    ids = {piece: i for piece, i in ids.items() if len(piece) == 1 or halves[i]}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return PieceModel(pieces, ids, order, {i: h for i, h in halves.items() if h}, byte_ids, runs)


class WordEncoder:
    """Encodes words of a model; the forward entries and border checks are kept between words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.ids))
        self.joined: dict[int, bool] = {}

    def crosses(self, left: int, right: int) -> bool:
        """Whether BPE would merge across the border between two neighbouring pieces.

        Both pieces are taken apart from their latest merge back. Whenever a pair that stood at the
        border could merge before the next merge took one of the two away, BPE would have done it.
        On equal rank the pair further left goes first.
        """
        pieces, ids, order, halves = self.model.pieces, self.model.ids, self.model.order, self.model.halves
        taken = 1 << 60
        while True:
            both = ids.get(pieces[left] + pieces[right])
            if both is not None and order[both] < taken:
                return True
            made_left = order[left] if left in halves else -1
            made_right = order[right] if right in halves else -1
            if made_left < 0 and made_right < 0:
                return False
            if made_left > made_right:
                taken, left = made_left, halves[left][1]
            else:
                taken, right = made_right + 1, halves[right][0]

    def encode_sorted(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; words are sorted and each begins with at most one space mark."""
        joined, crosses, longest = self.joined, self.crosses, self.longest
        if len(joined) > BORDERS:
            joined.clear()
        piece_of, joined_of = self.model.ids.get, joined.get
        last: list[int] = [0]  # the last piece of the word up to each position; -1 for a character outside the vocabulary
        begin: list[int] = [0]  # where that piece begins
        before, out = "", []
        for word in words:
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], begin[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    if (piece := piece_of(word[start:end])) is None:
                        continue
                    if start and (left := last[start]) >= 0:
                        border = left << 32 | piece
                        if (bad := joined_of(border)) is None:
                            bad = joined[border] = crosses(left, piece)
                        if bad:
                            continue
                    last.append(piece)
                    begin.append(start)
                    break
                else:
                    last.append(-1)
                    begin.append(end - 1)
            found, end = [], len(word)
            while end:
                if last[end] >= 0:
                    found.append(last[end])
                else:
                    found.extend(self.model.byte_ids[b] for b in reversed(word[end - 1].encode()))
                end = begin[end]
            out.append(found[::-1])
            before = word
        return out

    def spaces(self, n: int) -> list[int]:
        """Ids of a run of space marks, which is laid out from the left in the longest runs there are."""
        out = []
        for length in sorted(self.model.runs, reverse=True):
            out += [self.model.runs[length]] * (n // length)
            n %= length
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; a word is a run of space marks, other characters, or the one before the other."""
        marks = [len(word) - len(word.lstrip(SPACE)) for word in words]
        bare = [word[max(0, n - 1) :] if len(word) > n else "" for word, n in zip(words, marks, strict=True)]
        distinct = sorted(set(bare) - {""})
        known = dict(zip(distinct, self.encode_sorted(distinct), strict=True))
        out = []
        for word, n in zip(bare, marks, strict=True):
            found = known.get(word, [])
            if n == 0 or (n == 1 and word):
                out.append(found)
            elif found and found[0] != self.model.runs[1]:
                out.append(self.spaces(n - 1) + found)
            else:  # the last mark stands alone, so it joins the run
                out.append(self.spaces(n) + found[1:])
        return out


class TextCodec:
    def __init__(self, model: PieceModel):
        self.model = model
        self.words = WordEncoder(model)
        self.grid = WordGrid(model.pieces, model.ids, model.order, model.halves, model.byte_ids)
        self.split = WORD_PATTERN.findall
        self.seen: dict[str, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)
        self.texts = [piece.replace(SPACE, " ") for piece in model.pieces]
        for byte in range(128):
            self.texts[model.byte_ids[byte]] = chr(byte)
        self.byte_of = {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
        self.beyond_ascii = np.zeros(len(model.pieces), bool)
        self.beyond_ascii[model.byte_ids[128:]] = True

    def keep(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Add encoded words to those seen."""
        self.seen.update(zip(words, range(len(self.seen), len(self.seen) + len(words)), strict=True))
        self.flat = np.append(self.flat, ids)
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))

    def look_up(self, words: Iterable[str], n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of n words seen before in one array, and the number of each word's."""
        index = np.fromiter(map(self.seen.__getitem__, words), np.int64, n)
        starts, sizes = self.bounds[index], self.bounds[index + 1] - self.bounds[index]
        return self.flat[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)], sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's end in it (after a leading 0)."""
        cut = [self.split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        words = set().union(*cut)
        new = words.difference(self.seen)
        if len(self.seen) + len(new) > CACHE_WORDS:  # of the words seen, keep those that came again
            again = list(words.difference(new))
            found = self.look_up(again, len(again))
            self.seen, self.flat, self.bounds = {}, self.flat[:0], self.bounds[:1]
            self.keep(again, *found)
        rest = [word for word in new if len(word) > SHORT or word[:2] == SPACE * 2 or word == SPACE]
        plain = sorted(new.difference(rest))
        if plain:
            self.keep(plain, *self.grid.encode(plain))
        if rest:
            found = self.words.encode_words(rest)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.keep(rest, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        ids, sizes = self.look_up(chain.from_iterable(cut), counts.sum())
        return ids, np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]

    def decode(self, ids: np.ndarray) -> str:
        """The text that these ids stand for."""
        parts = map(self.texts.__getitem__, ids.tolist())
        if self.beyond_ascii[ids].any():
            raw = (self.byte_of.get(i) or part.encode() for i, part in zip(ids.tolist(), parts, strict=True))
            text = b"".join(raw).decode("utf-8", "replace")
        else:
            text = "".join(parts)
        return text[1:] if text.startswith(" ") else text


#: The codec of each model file that this worker process has used.
_CODECS: dict[str, TextCodec] = {}


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ids, n_tokens and exact (whether the ids decode to the text again).

    A text that itself holds the space mark U+2581 reads back with spaces in its place, so it is
    not exact.
    """
    model = read_model(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _CODECS.get(model_path) or _CODECS.setdefault(model_path, TextCodec(model))
        for batch in batches:
            for row, _, offsets in text_chunks(batch.column(1), TEXT_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                texts = part.column(1).to_pylist()
                ids, ends = codec.encode(texts)
                exact = [codec.decode(ids[a:b]) == text for text, a, b in zip(texts, ends.tolist(), ends[1:].tolist(), strict=False)]
                columns = [part.column(0), pa.ListArray.from_arrays(ends.astype(np.int32), ids), pa.array(np.diff(ends)), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "exact"])

    given = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(encode, f"doc_id {id_type}, ids array<int>, n_tokens long, exact boolean")
