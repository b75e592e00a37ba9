"""Combine fixed-size arrays that tasks compute, such as histograms, model counts and bit filters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits of a membership filter (4 MB), whatever the number of its members.
FILTER_BITS = 25
#: Parts that an array is cut into on its way between tasks.
SLICES = 16
#: Up to so many partitions each make an array of their own; of more, so many share one.
FEW_PARTITIONS, PARTITIONS_PER_TASK = 64, 16


def combine_arrays(
    df: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], empty: np.ndarray, combine: np.ufunc = np.add
) -> np.ndarray:
    """Combine the arrays that compute yields for each partition of df, starting from empty, which is changed.

    All arrays have the length and type of empty. They travel as compressed slices, and every slice is
    combined by one task as it arrives, so neither a task nor the driver ever holds more than one whole
    array. Where df has many partitions, one task reads several of them.
    """
    kind = empty.dtype
    bounds = np.unique(np.linspace(0, len(empty), SLICES + 1).astype(int)).tolist()

    def rows(slices: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for i, values in slices:
            part = pa.compress(np.ascontiguousarray(values, kind), "lz4", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part], pa.binary())], ["slice", "part"])

    def values(i: int, part: pa.BinaryScalar) -> np.ndarray:
        size = (bounds[i + 1] - bounds[i]) * kind.itemsize
        return np.frombuffer(pa.decompress(part.as_buffer(), size, "lz4"), kind)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for array in compute(batches):
            yield from rows((i, array[a:b]) for i, (a, b) in enumerate(pairwise(bounds)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[i] = combine(totals[i], values(i, part)) if i in totals else values(i, part)
        yield from rows(totals.items())

    partitions = df.rdd.getNumPartitions()
    tasks = max(FEW_PARTITIONS, partitions // PARTITIONS_PER_TASK)
    parts = (df.coalesce(tasks) if partitions > tasks else df).mapInArrow(partial, "slice int, part binary")
    for batch in parts.repartition("slice").mapInArrow(merge, "slice int, part binary").toArrow().to_batches():
        for i, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = empty[bounds[i] : bounds[i + 1]]
            combine(own, values(i, part), out=own)
    return empty


def _bit(values: np.ndarray) -> np.ndarray:
    return ((values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def membership_filter(members: DataFrame) -> np.ndarray:
    """A bit filter of fixed size over the one long column of members.

    Values that are not members mostly fail passes_filter, members never do. The more members, the
    more others pass, so a filter may spare work but must not decide a result.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        marked = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            marked[_bit(batch.column(0).to_numpy(zero_copy_only=False))] = True
        yield np.packbits(marked)

    return combine_arrays(members, mark, np.zeros(1 << (FILTER_BITS - 3), np.uint8), np.bitwise_or)


def passes_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = _bit(values)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
