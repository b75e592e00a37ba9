"""Mix document sources to target weights without sorting or sampling at random.

Every document has a fixed place on a line of 2^30 hash values. A source's target is met by taking
whole copies of the source plus the documents below one threshold on that line. The threshold is
found from histograms of words per hash bucket: the first histogram names the bucket in which the
budget runs out, and each further one splits only that bucket.

Defined cases: a NULL text has no words; a NULL source is a source of its own and comes last;
documents with the same id share a place and are taken together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.llm.tables import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Each of LEVELS histograms splits its range of the hash line into 2^LEVEL_BITS buckets.
LEVEL_BITS = 10
LEVELS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hash_place(doc_id: Column) -> Column:
    """A document's place on the hash line, 0 to 2^30 - 1."""
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << (LEVEL_BITS * LEVELS)))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Words each source should give: columns source, source_size, target.

    Sources in code point order take the weights in turn and share the size of all documents. A
    target stops at max_repeats times its source; what is left over is shared by weight among the
    others. So each target is min(max_repeats * source_size, level * weight) for one common level,
    found by trying the sources in the order in which they reach their limit.
    """
    ordinal = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (ordinal % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    free_words = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    free_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = totals.withColumn("level", free_words / free_weight)
    return levels.select(
        "source", "source_size",
        F.least(limit, F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mix_thresholds(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """One row per source: source, source_size, target, whole_copies and the hash threshold cut.

    sizes has a row per document: source, size (words) and place (from hash_place). A document is
    taken whole_copies times, and once more if its place is below cut.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(
        source_targets(sizes, weights, max_repeats)
        .withColumn("whole_copies", copies)
        .withColumn("budget", F.col("target") - F.col("whole_copies") * F.col("source_size"))
        .withColumn("start", F.lit(0).cast("long"))
    )
    for level in range(LEVELS):
        width = 1 << (LEVEL_BITS * (LEVELS - 1 - level))
        span = width << LEVEL_BITS
        last = level == LEVELS - 1
        place = sizes.alias("d").join(state.alias("s"), F.expr(f"d.source <=> s.source AND d.place >= s.start AND d.place < s.start + {span}"))
        buckets = (
            place.groupBy("s.source", "s.budget", F.expr(f"s.start + {width} * floor((d.place - s.start) / {width})").alias("bucket"))
            .agg(F.sum("d.size").alias("words"))
            .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
        )
        below = F.col("upto") - F.col("words")
        fits = (F.col("upto") - F.col("words") / 2 <= F.col("budget")) if last else (F.col("upto") <= F.col("budget"))
        found = buckets.groupBy("source").agg(
            F.coalesce(F.max(F.when(fits, F.col("bucket") + width)), F.min("bucket")).alias("next_start"),
            F.min(F.when(~fits, F.col("bucket"))).alias("boundary"),
            F.min(F.when(~fits, below)).alias("used"),
        )
        start = F.coalesce(F.col("next_start") if last else F.col("boundary"), F.col("next_start"), F.col("s.start"))
        state = stored(
            state.alias("s").join(found.alias("f"), F.expr("s.source <=> f.source"), "left").select(
                "s.source", "s.source_size", "s.target", "s.whole_copies",
                (F.col("s.budget") - F.coalesce(F.col("used"), F.lit(0))).alias("budget"),
                start.cast("long").alias("start"),
            )
        )
    return state.select("source", "source_size", "target", "whole_copies", F.col("start").alias("cut"))


def copies_taken(place: Column) -> Column:
    return (F.col("whole_copies") + F.when(place < F.col("cut"), 1).otherwise(0)).cast("int")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: each row of docs as often as the mix takes it, columns unchanged."""
    sizes = stored(
        docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), hash_place(F.col(id_col)).alias("place"))
    )
    columns = [f"c{i}" for i in range(len(docs.columns))]
    of = dict(zip(docs.columns, columns, strict=True))
    plan = mix_thresholds(sizes, weights, max_repeats)
    joined = docs.toDF(*columns).join(plan, F.col(of[source_col]).eqNullSafe(F.col("source")))
    repeats = F.explode(F.array_repeat(F.lit(True), copies_taken(hash_place(F.col(of[id_col])))))
    return joined.select(*columns, repeats.alias("copy")).drop("copy").toDF(*docs.columns)


def mix_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """What the mix does with each document: doc_id, size, source_size, target, taken, source, copies."""
    sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), hash_place(F.col("doc_id")).alias("place"))
    )
    plan = mix_thresholds(sizes, weights, max_repeats)
    copies = copies_taken(F.col("d.place"))
    return sizes.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), "d.source", copies.alias("copies")
    )
