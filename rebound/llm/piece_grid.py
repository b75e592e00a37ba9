"""Encode many short words at once with the pieces of a BPE vocabulary, as numpy arrays.

The pass is the one that piece_codec describes. Here it takes one position after the other, for all
words together, and words that begin alike still share their entries.
"""

from __future__ import annotations

import numpy as np

from rebound.llm.words import mix

#: Longest word that is encoded here. A step costs much the same for one word as for thousands, so long words do better alone.
SHORT = 40
#: Bits of the table that rules out most strings that are no pieces, and of the one of checked borders.
MARK_BITS, BORDER_BITS = 20, 18

_STEP = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_STEP, i, 1 << 64) for i in range(2 * SHORT)], np.uint64)
_INVERSE = np.array([pow(_STEP, -i, 1 << 64) for i in range(2 * SHORT)], np.uint64)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class WordGrid:
    """The mergeable pieces with their merge order and halves, found by a 64-bit hash of their characters."""

    def __init__(self, pieces: list[str], ids: dict[str, int], order: dict[int, int], halves: dict[int, tuple[int, int]], byte_ids: list[int]):
        self.longest = max(map(len, ids))
        self.byte_ids = np.array(byte_ids, np.int32)
        self.sizes, self.hashes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.uint64)
        self.order, self.made = np.zeros(len(pieces), np.int64), np.full(len(pieces), -1, np.int64)
        self.halves = np.zeros((2, len(pieces)), np.int32)
        for piece, i in ids.items():
            self.sizes[i], self.order[i] = len(piece), order[i]
            self.hashes[i] = (mix(_codes(piece) + 1) * _POWERS[: len(piece)]).sum(dtype=np.uint64)
            if i in halves:
                self.made[i], self.halves[:, i] = order[i], halves[i]
        known = np.fromiter(ids.values(), np.int32, len(ids))
        self.found = known[np.argsort(self.hashes[known])]
        self.keys = self.hashes[self.found]
        self.marked = np.zeros(1 << MARK_BITS, bool)
        self.marked[self.keys >> np.uint64(64 - MARK_BITS)] = True
        self.borders = np.full(1 << BORDER_BITS, -1, np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, -1 where there is none."""
        pieces = np.full(len(hashes), -1, np.int32)
        likely = np.flatnonzero(self.marked[hashes >> np.uint64(64 - MARK_BITS)])
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        pieces[likely] = np.where(self.keys[at] == wanted, self.found[at], -1)
        return pieces

    def check_borders(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE would merge across the border of each pair of neighbours; see WordEncoder.crosses."""
        crossed, rows = np.zeros(len(left), bool), np.arange(len(left))
        taken = np.full(len(left), 1 << 60)
        while len(rows):
            both = self.find(self.hashes[left] + _POWERS[self.sizes[left]] * self.hashes[right])
            merged = (both >= 0) & (self.order[both] < taken)
            crossed[rows[merged]] = True
            made_left, made_right = self.made[left], self.made[right]
            more = np.flatnonzero(~merged & (np.maximum(made_left, made_right) >= 0))
            rows, left, right, made_left, made_right = rows[more], left[more], right[more], made_left[more], made_right[more]
            later = made_left > made_right
            taken = np.where(later, made_left, made_right + 1)
            left, right = np.where(later, self.halves[1, left], left), np.where(later, right, self.halves[0, right])
        return crossed

    def crosses(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """check_borders with a table of fixed size, in which a pair gives way to the next one in its place."""
        pairs = left.astype(np.int64) << 31 | right
        places = ((pairs.view(np.uint64) * np.uint64(_STEP)) >> np.uint64(64 - BORDER_BITS)).astype(np.int64)
        kept = self.borders[places]
        new = np.flatnonzero(kept >> 1 != pairs)
        kept[new] = pairs[new] << 1 | self.check_borders(left[new], right[new])
        self.borders[places[new]] = kept[new]
        return kept & 1 == 1

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of each word's; words are sorted, distinct, short and not empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width, every = int(lengths.max()), np.arange(len(words))
        codes = np.zeros((len(words), width), np.uint32)
        codes[np.arange(width) < lengths[:, None]] = _codes("".join(words)) + 1
        shared = np.append(0, np.argmin(codes[1:] == codes[:-1], axis=1))
        sums = np.zeros((width + 1, len(words)), np.uint64)
        np.cumsum((mix(codes) * _POWERS[:width]).T, axis=0, out=sums[1:])

        # The last piece of each word up to each position, -1 for a character outside the vocabulary, and where it begins.
        last, begin = np.zeros((width + 1, len(words)), np.int32), np.zeros((width + 1, len(words)), np.int8)
        for end in range(1, width + 1):
            fresh = (shared < end) & (lengths >= end)
            rows = np.flatnonzero(fresh)
            last[end], begin[end] = -1, end - 1
            for start in range(max(0, end - self.longest), end):
                pieces = self.find((sums[end, rows] - sums[start, rows]) * _INVERSE[start])
                fits = pieces >= 0
                if start:
                    met = np.flatnonzero(fits)
                    left = last[start, rows[met]]
                    met, left = met[left >= 0], left[left >= 0]
                    fits[met] = ~self.crosses(left, pieces[met])
                last[end, rows[fits]], begin[end, rows[fits]] = pieces[fits], start
                rows = rows[~fits]
            source = np.maximum.accumulate(np.where(fresh, every, 0))
            last[end], begin[end] = last[end, source], begin[end, source]

        chosen = np.zeros((len(words), width + 1), bool)
        rows, end = every, lengths
        while len(rows):
            chosen[rows, end] = True
            end = begin[end, rows].astype(np.int64)
            rows, end = rows[end > 0], end[end > 0]
        ids, counts = last.T[chosen], np.count_nonzero(chosen, axis=1)
        if (ids < 0).any():
            owners, ends = np.nonzero(chosen)
            code = codes[owners, ends - 1] - 1
            size = np.where(ids < 0, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
            outside = code[ids < 0].astype("<u4").tobytes().decode("utf-32-le").encode()
            counts = np.bincount(owners, size, len(words)).astype(np.int64)
            ids = np.repeat(ids, size)
            ids[ids < 0] = self.byte_ids[np.frombuffer(outside, np.uint8)]
        return ids, counts
