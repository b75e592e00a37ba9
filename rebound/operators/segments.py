"""Groups of sales that come back unusually often, over all combinations of four attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["product_category", "brand", "customer_country", "gender"]


def high_return_segments(fact: DataFrame, min_items: int = 10, min_score: float = 3.0) -> DataFrame:
    """Segments whose return count lies far above what the overall return rate explains.

    A segment fixes one to four attributes to a value, NULL being one. Its score is the distance from the
    expected number of returns in standard deviations. A segment is left out if one that fixes only some
    of its values scores as high, so one bad brand is not listed again for every country.

    Sales are counted per combination of all four first; the segments are sums of these counts.
    """
    counts = fact.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_returned").alias("k"))
    # Bit i of fixed says that attribute i has a value, which may be NULL.
    fixed = sum(F.when(F.grouping(name) == 0, 1 << i).otherwise(0) for i, name in enumerate(ATTRIBUTES))
    cube = counts.cube(*ATTRIBUTES).agg(fixed.alias("fixed"), F.sum("n").alias("total_items"), F.sum("k").alias("returned_items"))
    overall = counts.agg((F.sum("k") / F.sum("n")).alias("rate"))
    spread = F.sqrt(F.col("total_items") * F.col("rate") * (1 - F.col("rate")))
    score = F.when(spread > 0, (F.col("returned_items") - F.col("total_items") * F.col("rate")) / spread)
    scored = cube.where("fixed > 0").join(overall).select("fixed", *ATTRIBUTES, "total_items", "returned_items", score.alias("z_score"))

    high = scored.where((F.col("total_items") >= min_items) & (F.col("z_score") >= min_score))
    wider = F.filter(F.sequence(F.lit(1), F.lit((1 << len(ATTRIBUTES)) - 1)), lambda m: (m.bitwiseAND(F.col("fixed")) == m) & (m != F.col("fixed")))
    asked = high.select("*", F.explode_outer(wider).alias("wider"))
    others = scored.select(F.col("fixed").alias("_fixed"), *(F.col(name).alias(f"_{name}") for name in ATTRIBUTES), F.col("z_score").alias("_score"))
    same = F.col("wider") == F.col("_fixed")
    for i, name in enumerate(ATTRIBUTES):
        same &= F.when(F.col("wider").bitwiseAND(F.lit(1 << i)) > 0, F.col(name)).eqNullSafe(F.col(f"_{name}"))
    best = asked.join(others, same, "left").groupBy(*high.columns).agg(F.max("_score").alias("_score"))
    names = F.array_compact(F.array(*(F.when(F.col("fixed").bitwiseAND(F.lit(1 << i)) > 0, F.lit(name)) for i, name in enumerate(ATTRIBUTES))))
    return best.where("_score IS NULL OR z_score > _score").select(
        F.array_join(names, ",").alias("fixed_by"), *ATTRIBUTES, "total_items", "returned_items", "z_score"
    ).orderBy(F.desc("z_score"), "fixed_by", *ATTRIBUTES)
