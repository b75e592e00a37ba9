"""Link embeddings whose cosine is at least a threshold, exactly, by product quantisation.

Each vector belongs to the list of its nearest centroid, and every list knows the angle within which
all its vectors lie. Angles obey the triangle inequality, so a vector that is further from a centroid
than this angle and the one of the threshold together has no link into that list. Lists are put into
shards, neighbouring ones together, and a vector is compared with every shard that has a list which
this does not rule out.

What a vector differs from its centroid by is cut into short pieces, and each piece is stored as the number
of the nearest of 256 typical ones. A searching vector multiplies the typical pieces once and then looks up
its approximate cosine with every stored vector. How far off that can be is known: no more than
the length of what the codes leave out, which is stored with them. Only pairs that may reach the threshold
are multiplied out in double precision, so the codes spare work and never lose a link.

Tight groups are thus compared only with what is near them. Where vectors are spread evenly over many
dimensions hardly a list can be ruled out, and the work approaches that of comparing all pairs. Equal
vectors are compared once and counted as often as they occur. Centroids and typical pieces are fitted on at
most SAMPLE_ROWS vectors; they change the work, never the result.

Defined cases: vectors that are NULL, zero, or hold NULL or non-finite components link with nothing,
nor do vectors of different length; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.components import connected_components
from rebound.llm.tables import stored
from rebound.llm.vectors import pack, sample_by_length, unpack, usable

SAMPLE_ROWS = 20_000
#: Coarse lists grow with the square root of the number of vectors, up to this many.
MAX_LISTS = 4_096
#: Vectors in a shard, and searching ones, that one task compares at a time.
CELL_ROWS = 16_384
#: Components in one piece of a residual, and typical pieces to choose from (a code is one byte).
PIECE, TYPICAL = 4, 256
#: Stored vectors whose cosines are looked up at a time, so that the sums stay in the processor's cache.
LOOKUP_ROWS = 1_024


class Quantiser(NamedTuple):
    """Centroids of unit length, and for each piece of the residuals its typical values."""

    centroids: np.ndarray
    pieces: list[np.ndarray]

    def encode(self, units: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One code per piece of each vector, and the length of what its codes leave out."""
        rest = units - self.centroids[lists]
        codes = np.empty((len(units), len(self.pieces)), np.uint8)
        for i, typical in enumerate(self.pieces):
            piece = rest[:, i * PIECE : (i + 1) * PIECE]
            codes[:, i] = _nearest(piece, typical)
            piece -= typical[codes[:, i]]
        return codes, np.linalg.norm(rest, axis=1)

    def look_up(self, asked: np.ndarray, codes: np.ndarray, lists: np.ndarray) -> Iterator[np.ndarray]:
        """Approximate cosines (stored, asked) for LOOKUP_ROWS stored vectors at a time."""
        used, place = np.unique(lists, return_inverse=True)
        coarse = (self.centroids[used] @ asked.T).astype(np.float32)
        tables = [(typical @ asked[:, i * PIECE : (i + 1) * PIECE].T).astype(np.float32) for i, typical in enumerate(self.pieces)]
        for begin in range(0, len(codes), LOOKUP_ROWS):
            cosines = coarse[place[begin : begin + LOOKUP_ROWS]]
            part = np.empty_like(cosines)
            for i, table in enumerate(tables):
                cosines += np.take(table, codes[begin : begin + LOOKUP_ROWS, i], axis=0, out=part, mode="clip")
            yield cosines


class Shards(NamedTuple):
    """Lists in the order of their shards: centroids, the least cosine that can reach each, and where shards start."""

    centroids: np.ndarray
    reach: np.ndarray
    starts: np.ndarray
    #: The shard of each list by its number.
    of_list: np.ndarray


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _cluster(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        counts = np.bincount(own, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _units(rows: np.ndarray) -> np.ndarray:
    """The rows at length one; scaled first, so that squares of huge components stay finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_quantiser(sample: np.ndarray, lists: int) -> Quantiser:
    units = _units(sample)
    centroids = _cluster(units, lists)
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    rest = units - centroids[(units @ centroids.T).argmax(axis=1)]
    return Quantiser(centroids, [_cluster(rest[:, i : i + PIECE], TYPICAL) for i in range(0, rest.shape[1], PIECE)])


def make_shards(centroids: np.ndarray, lists: pd.DataFrame, min_cosine: float) -> Shards:
    """Put lists (list, size, and least, the smallest cosine with its centroid) into shards of about CELL_ROWS vectors."""
    used = centroids[lists["list"]]
    near = _nearest(used, _cluster(used, -(-int(lists["size"].sum()) // CELL_ROWS)))
    lists = lists.iloc[np.argsort(near, kind="stable")]
    shard = np.unique((lists["size"].cumsum() - lists["size"]).to_numpy() // CELL_ROWS, return_inverse=True)[1]
    angle = np.arccos(np.clip(lists["least"], -1, 1)) + np.arccos(np.clip(min_cosine, -1, 1))
    of_list = np.zeros(len(centroids), np.int32)
    of_list[lists["list"]] = shard
    return Shards(centroids[lists["list"]], np.cos(np.minimum(angle, np.pi)).to_numpy() - 1e-7, np.flatnonzero(np.diff(shard, prepend=-1)), of_list)


def close_vectors(quantiser: Quantiser, entries: pd.DataFrame, vectors: np.ndarray, asked: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which entries each asked vector links with: those whose looked-up cosine may reach it, multiplied out."""
    close = np.zeros((len(asked), len(vectors)), bool)
    # A little more than the error of summing in single precision.
    enough = (min_cosine - 1e-4 - entries["error"].to_numpy(np.float64)).astype(np.float32)
    begin = 0
    for cosines in quantiser.look_up(asked, unpack(entries["codes"], np.uint8), entries["list"].to_numpy(np.int64)):
        maybe = cosines >= enough[begin : begin + len(cosines), None]
        there, here = np.flatnonzero(maybe.any(axis=1)) + begin, np.flatnonzero(maybe.any(axis=0))
        if len(there):
            close[np.ix_(here, there)] = asked[here] @ vectors[there].T >= min_cosine
        begin += len(cosines)
    return close


def links_in_cell(quantiser: Quantiser, entries: pd.DataFrame, searches: pd.DataFrame, min_cosine: float) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Linked vectors of each search and of each entry, and links (search, entry) that connect all of these.

    Two vectors of the same shard meet twice and count only when the smaller id searches.
    """
    vectors, ids, copies = unpack(entries["vector"]), entries["id"].to_numpy(), entries["copies"].to_numpy(np.float64)
    asked, asked_ids, asked_copies = unpack(searches["vector"]), searches["id"].to_numpy(), searches["copies"].to_numpy(np.float64)
    guest = (searches["home"] != entries["home"].iloc[0]).to_numpy()
    of_search, of_entry = np.zeros(len(asked)), np.zeros(len(vectors))
    group, links = np.arange(len(vectors)), []
    step = max(1, 4_000_000 // len(vectors))
    for begin in range(0, len(asked), step):
        close = close_vectors(quantiser, entries, vectors, asked[begin : begin + step], min_cosine)
        rows = np.flatnonzero(close.any(axis=1))
        close, rows = close[rows], rows + begin
        close &= guest[rows, None] | (asked_ids[rows, None] < ids)
        of_search[rows] = close @ copies
        of_entry += asked_copies[rows] @ close
        for i, row in zip(rows.tolist(), close, strict=True):
            near = np.flatnonzero(row)
            groups, first = np.unique(group[near], return_index=True)
            links += [(i, j) for j in near[first].tolist()]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return of_search, of_entry, links


def link_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (first of its component).

    n_links counts the other vectors with a cosine of at least min_cosine, component_id is the
    smallest id reachable by such links.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    good = given.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).where(size > 0)
    classes = stored(good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    lists = int(min(MAX_LISTS, max(1, classes.count() ** 0.5)))
    fitted = {n: fit_quantiser(sample, lists) for n, sample in sample_by_length(classes, "id", "vector", SAMPLE_ROWS).items()}

    def quantiser_for(n: int) -> Quantiser:
        """The fitted quantiser; vectors of a length that the sample lacks form one list and are all multiplied out."""
        return fitted.get(n) or Quantiser(np.zeros((1, n)), [np.zeros((1, min(PIECE, n - i))) for i in range(0, n, PIECE)])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, rows in batch.groupby(batch["vector"].map(len)):
                for begin in range(0, len(rows), 1_000):
                    some = rows.iloc[begin : begin + 1_000]
                    units = _units(np.stack(some["vector"].tolist()))
                    cosines = units @ quantiser_for(n).centroids.T
                    own = cosines.argmax(axis=1)
                    codes, errors = quantiser_for(n).encode(units, own)
                    yield pd.DataFrame({
                        "n": n, "id": some["id"], "copies": some["copies"], "list": own, "cosine": cosines.max(axis=1),
                        "codes": pack(codes), "error": errors, "vector": pack(units),
                    })

    coded = "n int, id long, copies long, list int, codes binary, error double, vector binary"
    assigned = stored(classes.mapInPandas(assign, f"{coded}, cosine double"))
    found_lists = assigned.groupBy("n", "list").agg(F.count("*").alias("size"), F.min("cosine").alias("least")).orderBy("n", "list").toPandas()
    shards = {n: make_shards(quantiser_for(n).centroids, own, min_cosine) for n, own in found_lists.groupby("n")}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector's own shard, and the shards from there on that it may link into: the others search its own."""
        for batch in batches:
            for n, rows in batch.groupby("n"):
                for begin in range(0, len(rows), 1_000):
                    some, own = rows.iloc[begin : begin + 1_000], shards[n]
                    home = own.of_list[some["list"]]
                    reached = np.logical_or.reduceat(unpack(some["vector"]) @ own.centroids.T >= own.reach, own.starts, axis=1)
                    reached &= np.arange(len(own.starts)) >= home[:, None]
                    yield some.drop(columns="cosine").assign(home=home, shards=[np.flatnonzero(row) for row in reached])

    indexed = stored(assigned.mapInPandas(search, f"{coded}, home int, shards array<int>"))
    entries = indexed.groupBy("n", F.col("home").alias("shard")).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("blocks"))
    searched = indexed.select("n", F.explode("shards").alias("shard")).groupBy("n", "shard").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("strips"))
    grid = entries.join(searched, ["n", "shard"])
    block, strip = F.pmod(F.xxhash64("id"), "blocks").cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), "strips").cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["id", "copies", "home", "vector"]
    codes = ["list", "codes", "error"]
    stores = indexed.withColumn("shard", F.col("home")).join(grid, ["n", "shard"]).select("n", "shard", block.alias("block"), every("strips").alias("strip"), F.lit(False).alias("search"), *columns, *codes)
    asks = (
        indexed.select("*", F.explode("shards").alias("shard")).join(grid, ["n", "shard"])
        .select("n", "shard", every("blocks").alias("block"), strip.alias("strip"), F.lit(True).alias("search"), *columns, *(F.lit(None).alias(name) for name in codes))
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        searches, there = cell[cell["search"]], cell[~cell["search"]]
        if not len(searches) or not len(there):
            return pd.DataFrame([], columns=["a", "b", "n"], dtype="int64")
        of_search, of_entry, links = links_in_cell(quantiser_for(int(there["n"].iloc[0])), there, searches, min_cosine)
        asked, ids = searches["id"].to_numpy(), there["id"].to_numpy()
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        x, y = np.flatnonzero(of_search), np.flatnonzero(of_entry)
        return pd.DataFrame({
            "a": np.concatenate((asked[x], ids[y], asked[a])), "b": np.concatenate((asked[x], ids[y], ids[b])),
            "n": np.concatenate((of_search[x], of_entry[y], np.zeros(len(a)))).astype(np.int64),
        })

    found = stored(stores.union(asks).groupBy("n", "shard", "block", "strip").applyInPandas(compare, "a long, b long, n long"))
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    placed = (
        classes.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    linked = good.join(placed, "vector").groupBy("vec_id").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    out = given.select("vec_id").join(linked, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
