"""Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

Documents with equal sets form one class, and classes are compared through prefixes. Shingles are
put into one order, rare ones first. Two similar sets must then agree early:

* their first common shingle stands within the first quarter (plus one) of each set;
* if they have no rare shingle in common, then two common ones stand next to each other within the
  first half (plus two) of each set. For the sets differ in at most a quarter of their union, which
  cannot separate all the common shingles within that stretch.

So a class is indexed by the rare shingles of its short prefix, and only where these do not fill it
also by the pairs of neighbouring frequent shingles in the extended one. A frequent shingle alone is
never looked up. Which shingles count as frequent changes the work, never the result.

Under a key with few classes all pairs are counted. Two sets whose prefixes have too few keys in common
cannot reach the threshold even if everything behind the prefixes agrees, so most of these pairs end
there. A key with more classes is divided by the size of their sets, as sets of very different size are
never similar, and most of its parts are then small too. The classes under a part that is still large are gathered around the smallest id, which takes one row per class
and not one per pair. Each gathering is then compared whole, or, where it is large, first with its
centre and then only for the members that this left unconnected.

Defined cases: NULL texts and texts without words have no shingles and link with nothing; a document
with a NULL id links with nothing; rows that repeat an id count as one document, which is linked by
each of its texts; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.components import connected_components
from rebound.llm.partials import combine_arrays, membership_filter, passes_filter
from rebound.llm.tables import stored
from rebound.llm.words import all_shingles, mix, shingle_sets, text_chunks

#: Documents link when 100 * common shingles >= PERCENT * shingles in either.
PERCENT = 75
#: Shingles are counted by hash, in a table of this fixed size.
COUNT_BITS = 22
#: Shingles of the documents that are compared in one task at a time.
CELL_SHINGLES = 1_000_000
#: Gatherings of up to so many shingles are compared together, about so many shingles at a time.
PACK_SHINGLES = 100_000
#: Up to so many classes under one key are paired, more are gathered.
PAIRED = 16
#: Sizes of two similar sets differ by a factor of at most 100 / PERCENT, so by less than this one.
SIZE_STEP = 100 / PERCENT + 0.01


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """For each slot of the count table 0 if its shingles are rare, else more the more frequent they are.

    Counts cover all documents. Rare ones fill the slots evenly, so a slot that stands out from the
    mean by four standard deviations holds a frequent shingle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        counts = np.zeros(1 << COUNT_BITS, np.int32)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                np.add.at(counts, _slot(all_shingles(data, offsets)), np.int32(1))  # many times faster than with an int
        yield counts

    counts = combine_arrays(docs.select("text"), count, np.zeros(1 << COUNT_BITS, np.int32))
    mean = counts.mean()
    usual = mean + 4 * np.sqrt(mean) + 1
    frequent = np.flatnonzero(counts > usual)
    levels = np.zeros(len(counts), np.uint16)
    levels[frequent] = np.ceil(64 * np.log2(1 + counts[frequent] - usual))
    return levels


def prefix_keys(shingles: np.ndarray, levels: np.ndarray) -> tuple[int, np.ndarray]:
    """The index keys of one sorted shingle set, and how many of them are single shingles."""
    n = len(shingles)
    level = levels[_slot(shingles)]
    rare = int(np.count_nonzero(level == 0))
    short = n - -(-n * PERCENT // 100) + 1
    if rare >= short:
        return short, shingles[level == 0][:short]
    ordered = shingles[np.argsort(level, kind="stable")]
    extended = 2 * n * (100 - PERCENT) // 100 + 2
    frequent = ordered[rare:extended]
    pairs = mix(frequent[:-1] * np.uint64(0xD1342543DE82EF95) + frequent[1:])
    return rare, np.concatenate((ordered[:rare], pairs))


def index_documents(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """One row per document with its set's size, two fingerprints of the set, and its index keys.

    singles says how many of the keys are single shingles.
    """
    table = docs.sparkSession.sparkContext.broadcast(levels)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                sets = shingle_sets(data, offsets)
                singles, keys = zip(*(prefix_keys(s, table.value) for s in sets), strict=True)
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                prints = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (np.asarray, mix)]
                columns = [
                    batch.column(0).slice(row, len(sets)), pa.array(list(map(len, sets)), pa.int64()), pa.array(singles, pa.int64()), *map(pa.array, prints),
                    pa.ListArray.from_arrays(ends, np.concatenate(keys).view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "singles", "print1", "print2", "keys"])

    return docs.select("doc_id", "text").mapInArrow(index, "doc_id long, n_shingles long, singles long, print1 long, print2 long, keys array<long>")


def linked_in_cell(sets: list[np.ndarray], probes: np.ndarray, known: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the sets of one cell: each pair found joins two groups not yet connected.

    Sets with the same value in known are connected from the start. Only sets marked in probes are
    compared with the others. One that is connected with the first set is left out once all sets that
    are no probes are connected with it too: a probe in another group is compared itself.
    """
    sizes = np.array(list(map(len, sets)))
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum([0, *sizes[:-1]])
    group, links = np.unique(known, return_inverse=True)[1], []
    marked = np.zeros(tokens.max() + 1, bool)
    for i in np.flatnonzero(probes):
        if i and group[i] == group[0] and (group[~probes] == group[0]).all():
            continue
        own = tokens[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        common = np.add.reduceat(marked[tokens], starts, dtype=np.int64)
        marked[own] = False
        for j in np.flatnonzero(100 * common >= PERCENT * (sizes + sizes[i] - common)):
            if group[i] != group[j]:
                links.append((int(i), int(j)))
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    return links


def key_rows(indexed: DataFrame, nodes: np.ndarray, keys: np.ndarray | None = None) -> DataFrame:
    """A row (node, key) for every index key of the documents that pass the filter nodes.

    With a second filter, only for keys that pass it.
    """
    bits = indexed.sparkSession.sparkContext.broadcast((nodes, keys))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, keys = bits.value
        for batch in batches:
            batch = batch.filter(pa.array(passes_filter(nodes, batch.column(0).to_numpy())))
            found = batch.column(1).flatten().to_numpy()
            owners = np.repeat(batch.column(0).to_numpy(), np.diff(batch.column(1).offsets.to_numpy()))
            if keys is not None:
                wanted = passes_filter(keys, found)
                owners, found = owners[wanted], found[wanted]
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(found)], ["node", "key"])

    return indexed.where("doc_id IS NOT NULL").select("doc_id", "keys").mapInArrow(pick, "node long, key long")


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text of the documents among nodes, and of a few others."""
    bits = docs.sparkSession.sparkContext.broadcast(membership_filter(nodes))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes_filter(bits.value, batch.column(0).to_numpy())))

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("node"), "text").mapInArrow(pick, "node long, text string")


def links_in_pack(pack: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) within each cell of a pack of cells; the texts of all of them are cut into shingles together."""
    pack = pack.sort_values(["centre", "cell", "first", "node"], ascending=[True, True, False, True], kind="stable")
    sets = [s for _, data, offsets in text_chunks(pa.array(pack["text"], pa.large_string())) for s in shingle_sets(data, offsets)]
    ids, probes, known, cells = (pack[name].to_numpy() for name in ("node", "probe", "known", ["centre", "cell"]))
    bounds = [0, *(np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1).tolist(), len(pack)]
    links = [(ids[a + i], ids[a + j]) for a, b in pairwise(bounds) for i, j in linked_in_cell(sets[a:b], probes[a:b], known[a:b])]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _compare(rows: DataFrame) -> DataFrame:
    """Links within each cell. rows: pack, centre, cell, node, known (the component so far), probe, first and text; the centre's row comes first.

    All rows of a cell are in one pack. Most cells hold a few short texts, and a call for each would
    take longer than comparing them.
    """
    return rows.groupBy("pack").applyInPandas(links_in_pack, "a long, b long")


def divide_by_size(crowded: DataFrame, heads: DataFrame) -> DataFrame:
    """Rows key, band, node, guest, centre and size, so that similar classes under a key share a band of it.

    A class is in the band of its set's size and a guest in the next one. Two similar classes thus
    meet where the larger one belongs, and guests need not be compared with each other.
    """
    band = lambda n: F.floor(F.log(n) / math.log(SIZE_STEP)).cast("int")
    bands = heads.select("node", band("low").alias("low"), band("high").alias("high"))
    rows = stored(
        crowded.join(bands, "node")
        .select("key", "node", "high", F.explode(F.sequence("low", F.col("high") + 1)).alias("band"))
        .select("key", "band", "node", (F.col("band") > F.col("high")).alias("guest"))
    )
    parts = rows.groupBy("key", "band").agg(F.min("node").alias("centre"), F.max("node").alias("last"), F.count("*").alias("size"), F.min("guest").alias("idle"))
    return stored(rows.join(parts.where("centre < last AND NOT idle").drop("last", "idle"), ["key", "band"]))


def possible_pairs(small: DataFrame, heads: DataFrame) -> DataFrame:
    """Pairs (a, b) under small keys that have enough keys in common to be similar.

    Of two prefixes, all that stands behind the one that ends first is unknown; everything else that
    the sets share is a common key. Pairs that also share a large key may be missing: they are gathered.
    """
    nodes = small.groupBy("key", "band").agg(F.array_sort(F.collect_set(F.struct("node", "guest"))).alias("nodes"))
    first = nodes.select("nodes", F.posexplode("nodes").alias("i", "a"))
    met = first.select("a", F.explode(F.slice("nodes", F.col("i") + 2, PAIRED)).alias("b")).where("NOT (a.guest AND b.guest)")
    common = met.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b")).agg(F.count("*").alias("common"))
    of = lambda side: heads.select(F.col("node").alias(side), F.struct("n", "singles", "texts").alias(f"of_{side}"))
    reach = F.expr("common + greatest(of_a.n - of_a.singles, of_b.n - of_b.singles)")
    most = F.least(reach, F.expr("least(of_a.n, of_b.n)"))
    enough = most * (100 + PERCENT) >= F.expr("of_a.n + of_b.n") * PERCENT
    return common.join(of("a"), "a").join(of("b"), "b").where(enough | F.expr("of_a.texts > 1 OR of_b.texts > 1")).select("a", "b")


def similar_classes(docs: DataFrame, indexed: DataFrame, heads: DataFrame) -> DataFrame:
    """The component of every set class that links with another: node and component.

    heads has a row for one document of each class: node, n (shingles), singles, and texts, the
    number of rows with that id, of which the smallest has low and the largest high shingles.
    """
    chosen = membership_filter(heads.select("node"))
    under = key_rows(indexed, chosen).groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("size"))
    shared = stored(under.where("first < last").select("key", "size"))
    rows = stored(key_rows(indexed, chosen, membership_filter(shared.select("key"))).join(shared, "key"))
    divided = divide_by_size(rows.where(F.col("size") > PAIRED), heads)
    small = rows.where(F.col("size") <= PAIRED).select("key", F.lit(None).cast("int").alias("band"), "node", F.lit(False).alias("guest"))
    pairs = stored(possible_pairs(small.union(divided.where(F.col("size") <= PAIRED).select(small.columns)), heads))
    large = divided.where(F.col("size") > PAIRED)
    gathered = pairs.select(F.col("a").alias("centre"), F.explode(F.array("a", "b")).alias("node")).union(large.select("centre", "node")).distinct()
    members = stored(gathered.join(heads.select("node", F.col("n").alias("n_shingles")), "node"))
    sizes = members.groupBy("centre").agg(F.sum("n_shingles").alias("total"))
    cells = F.ceil(F.col("total") / CELL_SHINGLES).cast("int")
    member_rows = members.join(sizes.withColumn("cells", cells), "centre")
    centre = F.col("node") == F.col("centre")
    light = F.col("total") <= PACK_SHINGLES
    packs = -(-(sizes.where(light).agg(F.sum("total")).first()[0] or 1) // PACK_SHINGLES)
    alone = F.xxhash64("centre", "cell")

    # Every member meets its centre; in a gathering of one cell all members meet.
    own_cell = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    first = member_rows.select(
        "centre", F.explode(F.when(centre, F.sequence(F.lit(0), F.col("cells") - 1)).otherwise(F.array(own_cell))).alias("cell"),
        "node", F.col("node").alias("known"), centre.alias("first"), F.lit(True).alias("probe"), "total",
    ).withColumn("pack", F.when(light, F.pmod(F.xxhash64("centre"), F.lit(packs))).otherwise(alone)).drop("total")
    texts = texts_of(docs, members.select("node"))
    links = stored(_compare(first.join(texts, "node")))
    groups = connected_components(links)

    # In larger gatherings, members still apart from their centre meet all the others, cell by cell.
    large = stored(member_rows.where("cells > 1"))
    if large.isEmpty():
        return groups
    of = lambda column, name: groups.select(F.col("node").alias(column), F.col("component").alias(name))
    placed = large.join(of("node", "g"), "node", "left").join(of("centre", "c"), "centre", "left")
    known = F.coalesce("g", "node")
    placed = stored(placed.select("centre", "node", "n_shingles", "cells", known.alias("known"), (known != F.coalesce("c", "centre")).alias("apart")))
    probes = placed.where("apart").groupBy("centre").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("strips"))
    grid = placed.join(probes, "centre")
    strip = F.pmod(F.xxhash64("node", F.lit(1)), F.col("strips")).cast("int")
    asked = grid.where("apart").select(
        "centre", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("column"), strip.alias("strip"), "cells", "node", "known", F.lit(True).alias("probe")
    )
    others = grid.select(
        "centre", own_cell.alias("column"), F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("strip"), "cells", "node", "known", F.lit(False).alias("probe")
    )
    second = (
        asked.unionByName(others)
        .groupBy("centre", (F.col("strip") * F.col("cells") + F.col("column")).alias("cell"), "node", "known")
        .agg(F.max("probe").alias("probe"))
        .withColumns({"first": F.lit(False), "pack": alone})
    )
    more = stored(_compare(second.join(texts, "node")))
    return connected_components(links.union(more))


def shingle_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the smallest id reachable by links."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    indexed = stored(index_documents(docs, frequency_levels(docs)))
    filled = indexed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same_set = ["n_shingles", "print1", "print2"]
    classes = filled.groupBy(*same_set).agg(F.min("doc_id").alias("node"))
    members = stored(filled.select("doc_id", "singles", *same_set).join(classes, same_set))
    repeated = members.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("a", "b")
    heads = members.where("doc_id = node").groupBy("node").agg(F.sum("n_shingles").alias("n"), F.min("singles").alias("singles"), F.count("*").alias("texts"), F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    groups = similar_classes(docs, indexed, stored(heads))
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(repeated)
    groups = connected_components(links)
    placed = (
        members.select("doc_id", "node").distinct().join(groups, "node", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("component_id"))
    )
    return indexed.select("doc_id", "n_shingles").join(placed, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without the near duplicates: of each group only the document with the smallest id stays.

    Of rows that repeat the id of a document that stays, the one with the least hash of its columns
    stays; documents with a NULL id all stay. Columns are unchanged, whatever their names.
    """
    columns = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*columns)
    key = columns[docs.columns.index(id_col)]
    copies = stored(shingle_components(docs, id_col, text_col).where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct())
    kept = plain.join(copies, F.col(key).cast("long") == F.col("copy"), "left_anti")
    repeated = stored(plain.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("n")).where("n > 1 AND id IS NOT NULL").select("id"))
    if not repeated.isEmpty():
        again = F.col(key) == F.col("id")
        same = kept.join(repeated, again, "left_semi")
        first = same.groupBy(key).agg(F.min_by(F.struct(*columns), F.xxhash64(*columns)).alias("row")).select("row.*")
        kept = kept.join(repeated, again, "left_anti").unionByName(first)
    return kept.toDF(*docs.columns)
