"""Words of whole text batches as 64-bit hashes, computed with numpy inside a task.

Words are runs of anything but the ASCII space characters (space, tab, line feed, vertical tab,
form feed, carriage return), with A-Z lower-cased and every other character kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes worked on at once; a longer text is one chunk of its own.
CHUNK_BYTES = 500_000
SHINGLE_WORDS = 5

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used as a hash."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_POWERS = np.cumprod(np.full(1 << 16, 0xD6E8FEB86659FD93, np.uint64))


def text_chunks(texts: pa.Array | pa.ChunkedArray, size: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into chunks of about size bytes: first row, UTF-8 bytes, and row offsets into them.

    NULL texts count as empty.
    """
    size = size or CHUNK_BYTES
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (plus the total)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _WORD_BYTE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span data[start:end]; spans follow each other and none is empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = _BYTE_VALUE[data[place + np.repeat(starts, lengths)]]
    values *= _POWERS[place & (len(_POWERS) - 1)]
    return mix(np.add.reduceat(values, first))


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others as they are."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and for each row the index of its first word (plus the total)."""
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(lower_case(data), starts, ends), bounds


def _rolling_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the hash of the five words from each word on, and for each row its first word."""
    words, bounds = word_hashes(data, offsets)
    joined = words.copy()
    for i in range(1, min(SHINGLE_WORDS, len(words))):
        joined[:-i] = joined[:-i] * _STEP + words[i:]
    return words, mix(joined), bounds


def all_shingles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hashes of all shingles of all rows with five words or more, repeats included."""
    _, joined, bounds = _rolling_shingles(data, offsets)
    if not len(joined):
        return joined
    whole = np.ones(len(joined), bool)
    for i in range(1, SHINGLE_WORDS):
        whole[np.maximum(bounds[1:] - i, 0)] = False
    return joined[whole]


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each row its sorted distinct shingle hashes.

    A shingle is five consecutive words; a shorter text has its whole word sequence as the only
    one, and a text without words has none.
    """
    words, joined, bounds = _rolling_shingles(data, offsets)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(joined[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = np.uint64((int(whole) * int(_STEP) + int(word)) % 2**64)
            sets.append(mix(np.array([whole])))
        else:
            sets.append(words[:0])
    return sets
