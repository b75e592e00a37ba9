"""Exact search for the vectors with the largest integer inner product, by pivot-table elimination.

Vectors are turned into integers, floor(256 * x) for each component. A table holds the distance of
every vector to many pivots. The triangle inequality then gives each candidate x of a query q a lower
bound on |q - x|, the largest over all pivots, and with it an upper bound on their inner product,
(|q|^2 + |x|^2 - |q - x|^2) / 2. Candidates are scored in the order of their bounds until the k-th best
score exceeds every bound that is left, so the result is exact.

Queries and candidates are dealt out as a grid of blocks, and the best of the blocks are merged.

Defined cases: vectors that are NULL or hold NULL or non-finite components take no part; vectors of
different length are not compared; ties go to the smaller id; an empty table gives an empty result.
Components are expected to stay below 2^20, so that every score is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.llm.tables import stored
from rebound.llm.vectors import pack, sample_by_length, unpack, usable

PIVOTS = 32
#: Vectors that pivots are chosen from.
SAMPLE_ROWS = 2_000
#: Candidates and queries in one block of the grid.
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 2_048
#: Candidates scored at once before the stopping rule is checked again.
STEP = 512


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """The origin, and then always the vector that is farthest from all pivots so far."""
    pivots = [np.zeros(sample.shape[1])]
    nearest = np.linalg.norm(sample, axis=1)
    while len(pivots) < min(PIVOTS, len(sample) + 1):
        pivots.append(sample[nearest.argmax()])
        nearest = np.minimum(nearest, np.linalg.norm(sample - pivots[-1], axis=1))
    return np.stack(pivots)


def top_scores(queries: np.ndarray, query_ids: np.ndarray, query_far: np.ndarray, rows: np.ndarray, ids: np.ndarray, far: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best (query id, id, score) of each query among these rows, exactly; far holds distances to pivots."""
    squares = (rows**2).sum(axis=1)
    found = []
    for query, query_id, distances in zip(queries, query_ids, query_far, strict=True):
        apart = np.zeros(len(rows))
        for pivot, distance in enumerate(distances):
            np.maximum(apart, np.abs(far[pivot] - distance), out=apart)
        bounds = (query @ query + squares - apart**2) / 2
        bounds += 1e-9 * np.abs(bounds) + 1e-3  # what rounding can take away
        order = np.argsort(-bounds)
        scores, best = np.zeros(0), np.zeros(0, np.int64)
        for begin in range(0, len(order), STEP):
            if len(best) == k and scores[-1] > bounds[order[begin]]:
                break
            some = order[begin : begin + STEP]
            some = some[ids[some] != query_id]
            best = np.append(best, some)
            scores = np.append(scores, rows[some] @ query)
            keep = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[keep], scores[keep]
        found += [(int(query_id), int(ids[i]), int(s)) for i, s in zip(best, scores, strict=True)]
    return found


def search(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k best matches of each query row among all other rows: query_id, rank, vec_id, score."""
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * 256).cast("double"))
    given = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector"), is_query.alias("asks"))
    pivots = {n: choose_pivots(sample) for n, sample in sample_by_length(given, "id", "vector", SAMPLE_ROWS).items()}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, rows in batch.groupby(batch["vector"].map(len)):
                matrix = np.stack(rows["vector"].tolist())
                table = pivots.get(n, np.zeros((1, n)))
                far = np.sqrt(np.maximum(((matrix[:, None, :] - table) ** 2).sum(axis=2), 0))
                yield pd.DataFrame({"id": rows["id"], "asks": rows["asks"], "n": n, "vector": pack(matrix), "far": pack(far)})

    table = stored(given.mapInPandas(measure, "id long, asks boolean, n int, vector binary, far binary"))
    total, asking = table.agg(F.count("*"), F.count_if("asks")).first()
    blocks, strips = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asking // BLOCK_QUERIES))
    block, strip = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(strips)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = table.select("n", block.alias("block"), every(strips).alias("strip"), F.lit(False).alias("query"), "id", "vector", "far")
    queries = table.where("asks").select("n", every(blocks).alias("block"), strip.alias("strip"), F.lit(True).alias("query"), "id", "vector", "far")

    def best(cell: pd.DataFrame) -> pd.DataFrame:
        asked, there = cell[cell["query"]], cell[~cell["query"]]
        found = []
        if len(asked) and len(there):
            sides = [(unpack(x["vector"]) if len(x["vector"].iloc[0]) else np.zeros((len(x), 0)), x["id"].to_numpy(), unpack(x["far"])) for x in (asked, there)]
            (q, q_ids, q_far), (r, ids, far) = sides
            found = top_scores(q, q_ids, q_far, r, ids, np.ascontiguousarray(far.T), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = rows.union(queries).groupBy("n", "block", "strip").applyInPandas(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
