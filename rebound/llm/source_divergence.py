"""Compare the word use of the sources of each language, and name the terms that set a source apart.

A first pass over the texts finds the terms that enough documents of a language use. They become a
transducer (see rebound.llm.lexicon) through which a second pass streams all texts again, so that only
ordinals and counts are shuffled. Both passes look at each distinct word of a chunk of texts once.

Shares are integers, out of a thousand million, smoothed by two occurrences of every term. The distance of
two shares p and q is (p - q)^2 / (p + q), rounded down, so results do not depend on the order of sums.
Terms are compared in blocks of consecutive ordinals, each a small matrix of sources by terms. A
block's work grows with the square of the sources, as the list of their pairs itself does.

Terms are runs of ASCII letters and of characters beyond ASCII; only A-Z are lower-cased.

Defined cases: a NULL text, language or source counts as an empty one; a source without any kept term
is compared by its smoothed shares, and in a language without kept terms all values are 0; repeated rows
count each time; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.llm.lexicon import Lexicon, build_lexicon, lexicons
from rebound.llm.tables import stored
from rebound.llm.words import lower_case, text_chunks

#: Text bytes whose words are looked up together.
CHUNK_BYTES = 8_000_000
#: Terms compared in one block.
BLOCK_TERMS = 1024
#: What shares add up to, nearly.
WHOLE = 1_000_000_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def chunk_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """The sorted distinct terms of a chunk of texts, and for each occurrence its term's index and its row."""
    inside = _LETTER[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    per_row = np.diff(np.searchsorted(np.flatnonzero(begins), offsets))
    letters = lower_case(data)[inside]
    ends = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
    order = pc.array_sort_indices(words.dictionary)
    place = np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    return words.dictionary.take(order), place[words.indices.to_numpy()], np.repeat(np.arange(len(per_row)), per_row)


def _tallies(groups: np.ndarray, terms: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (group, term) pairs and how often each occurs."""
    pairs, counts = np.unique(groups * n_terms + terms, return_counts=True)
    return pairs // max(n_terms, 1), pairs % max(n_terms, 1), counts


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """The (lang, term) pairs with at least min_docs documents; term is binary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words, terms, rows = chunk_terms(data, offsets)
                langs = batch.column(1).slice(row, len(offsets) - 1).dictionary_encode()
                rows, terms, _ = _tallies(rows, terms, len(words))
                own, terms, n = _tallies(langs.indices.to_numpy()[rows].astype(np.int64), terms, len(words))
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(own)), words.take(pa.array(terms)), pa.array(n)], ["lang", "term", "n"])

    partial = docs.select("text", "lang").mapInArrow(count, "lang string, term binary, n long")
    return partial.groupBy("lang", "term").agg(F.sum("n").alias("docs")).where(F.col("docs") >= min_docs)


def count_terms(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Occurrences of the lexicon's terms by source: lang, source, ordinal, n."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words, terms, rows = chunk_terms(data, offsets)
                labels = batch.slice(row, len(offsets) - 1)
                langs, sources = (labels.column(i).dictionary_encode() for i in (1, 2))
                width = len(sources.dictionary)
                groups = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
                own, terms, n = _tallies(groups[rows], terms, len(words))
                ordinals = np.full(len(own), -1, np.int64)
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    here = own // width == i
                    ordinals[here] = shared.value.ordinals(lang, words)[terms[here]]
                kept = ordinals >= 0
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(own[kept] // width)), sources.dictionary.take(pa.array(own[kept] % width)), pa.array(ordinals[kept]), pa.array(n[kept])],
                    ["lang", "source", "ordinal", "n"],
                )

    partial = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, ordinal long, n long")
    return partial.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def smoothed_shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + WHOLE * (count + 2) / (total + 2 * n_terms), rounded down, for counts of any size.

    Divided a thousand at a time, as by hand, so that no product leaves 64 bits.
    """
    whole = np.broadcast_to(totals + 2 * n_terms, counts.shape)
    share, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_block(counts: np.ndarray, totals: np.ndarray, n_terms: int, top: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Of a matrix of counts (sources by terms) the summed distances of all pairs of sources, and the terms that stand out.

    The latter are at most top (source, term, value) for each source, ties to the smaller term.
    """
    shares = smoothed_shares(counts, totals[:, None], n_terms)
    overall = smoothed_shares(counts.sum(axis=0), totals.sum(), n_terms)
    pairs = np.stack([distance(own, shares).sum(axis=1) for own in shares])
    marked = []
    for i, own in enumerate(shares):
        terms = np.flatnonzero((counts[i] > 0) & (own > overall))
        values = distance(own[terms], overall[terms])
        best = np.lexsort((terms, -values))[:top]
        marked += [(i, int(terms[j]), int(values[j])) for j in best]
    return pairs, marked


def compare_sources(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """Block by block: lang, source and value, with either other (a source) or ordinal (a term).

    groups has for each language n_terms and its sources, an array of (source, total).
    """
    schema = "lang string, source string, other string, ordinal long, value long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1)
                lang, first, n_terms = (block.column(name)[0].as_py() for name in ("lang", "first", "n_terms"))
                sources, totals = block.column("sources").flatten().flatten()
                names, terms, n = block.column("cells").flatten().flatten()
                matrix = np.zeros((len(sources), min(BLOCK_TERMS, n_terms - first)), np.int64)
                matrix[pc.index_in(names, sources).to_numpy(), terms.to_numpy() - first] = n.to_numpy()
                pairs, marked = compare_block(matrix, totals.to_numpy(), n_terms, top)
                a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
                own, term, value = np.array(marked, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * (len(a) + len(own)), pa.string()), sources.take(pa.array(np.append(a, own))),
                        pa.concat_arrays([sources.take(pa.array(b)), pa.nulls(len(own), pa.string())]),
                        pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(term + first)]), pa.array(np.append(pairs[a, b], value)),
                    ],
                    ["lang", "source", "other", "ordinal", "value"],
                )

    first = (F.floor(F.col("ordinal") / BLOCK_TERMS) * BLOCK_TERMS).alias("first")
    blocks = counts.groupBy("lang", first).agg(F.collect_list(F.struct("source", "ordinal", "n")).alias("cells"))
    return blocks.join(groups, "lang").select("lang", "first", "n_terms", "sources", "cells").mapInArrow(compare, schema)


def spell(terms: DataFrame, lexicon: Lexicon) -> DataFrame:
    """terms with the lexicon's term as item; rows with other ordinals are left out."""
    shared = terms.sparkSession.sparkContext.broadcast(lexicon)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shared.value.term(lang, i) for lang, i in zip(batch.column("lang").to_pylist(), batch.column("ordinal").to_pylist(), strict=True)]
            yield batch.append_column("item", pa.array(items, pa.string())).filter(pc.is_valid(pa.array(items, pa.string())))

    return terms.mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in [*terms.dtypes, ("item", "string")]))


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language lie apart: lang, source, part, item, value, rank.

    part pair has every other source of the language as item, part term the top terms that the source uses
    more than the language as a whole. Ranks begin at 1 for each source and part; the largest value comes
    first, ties in the order of the items' UTF-8 bytes.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    parts = build_lexicon(stored(frequent_terms(docs, min_docs)))
    counts = [stored(count_terms(docs, lexicon)) for lexicon in lexicons(parts)]
    counts = reduce(DataFrame.union, counts) if counts else docs.sparkSession.createDataFrame([], "lang string, source string, ordinal long, n long")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    present = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, "total")
    sources = present.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    groups = stored(sources.join(parts.groupBy("lang").agg(F.sum("n_terms").alias("n_terms")), "lang", "left").fillna(0, "n_terms"))
    compared = stored(compare_sources(counts, groups, top))

    own = groups.select("lang", F.explode("sources.source").alias("source"), "sources")
    every = own.select("lang", "source", F.explode("sources.source").alias("item")).where("source <> item")
    apart = compared.where("other IS NOT NULL").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = every.join(apart, ["lang", "source", "item"], "left").fillna(0, "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value", place.alias("rank"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal"))
    best = stored(compared.where("ordinal IS NOT NULL").select("lang", "source", "ordinal", "value", place.alias("rank")).where(F.col("rank") <= top))
    spelled = [stored(spell(best, lexicon)) for lexicon in lexicons(parts)]
    return reduce(DataFrame.union, [pairs, *[s.select("lang", "source", F.lit("term"), "item", "value", "rank") for s in spelled]])
