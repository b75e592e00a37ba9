"""Exact rounding of rates and means, checked against Python fractions."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rebound.functions.measures import avg_sale_price, return_rate


def half_away(x: Fraction) -> int:
    """Round to an integer, halves away from zero."""
    magnitude = (abs(x) * 2 + 1) // 2
    return int(magnitude) if x >= 0 else -int(magnitude)


counts = st.tuples(st.integers(1, 10**12), st.integers(0, 10**12)).map(
    lambda t: (t[0], min(t[1], t[0]))
)
cents = st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**9))


@settings(max_examples=20, deadline=None)
@given(st.lists(counts, min_size=1, max_size=50), st.lists(cents, min_size=1, max_size=50))
def test_rates_and_means_round_exactly(spark, rate_rows, mean_rows):
    rates = spark.createDataFrame(rate_rows, "n bigint, k bigint").select(
        "n", "k", return_rate(F.col("k"), F.col("n")).alias("rate")
    )
    for r in rates.collect():
        expected = half_away(Fraction(100 * r.k, r.n) * 100)
        assert r.rate == float(Fraction(expected, 100))

    means = spark.createDataFrame(mean_rows, "s bigint, c bigint").select(
        "s", "c", avg_sale_price(F.col("s"), F.col("c")).alias("mean")
    )
    for r in means.collect():
        expected = half_away(Fraction(r.s, r.c))
        assert r.mean == float(Fraction(expected, 100))


def test_exact_halves(spark):
    rows = spark.createDataFrame([(8, 1), (16, 1), (200000, 1)], "n bigint, k bigint").select(
        return_rate(F.col("k"), F.col("n")).alias("rate")
    )
    # 12.5 and 6.25 are exact halves at the second decimal; 0.0005 rounds up.
    assert [r.rate for r in rows.collect()] == [12.5, 6.25, 0.0]
    means = spark.createDataFrame([(-5, 2), (5, 2), (1, 3)], "s bigint, c bigint").select(
        avg_sale_price(F.col("s"), F.col("c")).alias("mean")
    )
    assert [r.mean for r in means.collect()] == [-0.03, 0.03, 0.0]
