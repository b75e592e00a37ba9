"""The return measures every report shares, computed exactly.

Counts are longs. Money is summed as ``decimal(38,2)`` over prices already
rounded to cents, so a sum does not depend on the order in which partial
aggregates meet. Rates and means are rounded half away from zero with
integer arithmetic on the exact ratio, never through an intermediate double
or a six-digit decimal quotient. All aggregates are algebraic, so Spark
combines them map-side before the shuffle and a hot group costs one row per
task, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
_WHOLE = "decimal(38,0)"


def _exact_quotient(num: Column, den: Column) -> Column:
    """``num / den`` for integral values where ``den`` divides ``num``."""
    return (num.cast(_WHOLE) / den.cast(_WHOLE)).cast(_WHOLE)


def round_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded to an integer, half away from zero.

    ``num`` and ``den`` are integral and ``den`` is positive. The result is
    ``decimal(38,0)`` and exact for any long inputs.
    """
    a = F.abs(num).cast(_WHOLE) * 2 + den.cast(_WHOLE)
    b = den.cast(_WHOLE) * 2
    magnitude = _exact_quotient(a - F.pmod(a, b), b)
    return F.when(num < 0, -magnitude).otherwise(magnitude)


def money(price: Column | str) -> Column:
    """A price already rounded to cents, as an exact decimal."""
    c = F.col(price) if isinstance(price, str) else price
    return c.cast(MONEY)


# -- aggregates (combine map-side) ----------------------------------------


def count_items() -> Column:
    """Fact rows in the group: items, cancelled ones included."""
    return F.count(F.lit(1))


def count_returns(flag: str = "is_returned") -> Column:
    """Rows whose return flag is true; 0 when there are none."""
    return F.count_if(F.col(flag))


def revenue_lost(flag: str = "is_returned", price: str = "sale_price") -> Column:
    """Exact sum of the rounded price over returned rows, as a decimal.

    An unreturned row adds 0 and a NULL price adds nothing, so the sum is 0
    for a group without returns and NULL only when every row is returned
    with a NULL price.
    """
    return F.sum(F.when(F.col(flag), money(price)).otherwise(F.lit(0).cast(MONEY)))


def price_cents(price: str = "sale_price") -> Column:
    """Sum of the rounded prices in cents, NULL prices skipped."""
    return F.sum((money(price) * 100).cast("long"))


# -- measures derived from the aggregates ----------------------------------


def return_rate(returns: Column, items: Column) -> Column:
    """``100 * returns / items`` rounded to 2 decimals, half away from zero,
    from the exact ratio. NULL when ``items`` is 0 or NULL."""
    hundredths = round_ratio(returns.cast("long") * 10000, items)
    return F.when(items > 0, (hundredths / 100).cast("double"))


def avg_sale_price(total_cents: Column, priced: Column) -> Column:
    """Mean of the non-NULL prices, from their sum in cents and their count,
    rounded to cents half away from zero; NULL when there is no price."""
    cents = round_ratio(total_cents, priced)
    return F.when(priced > 0, (cents / 100).cast("double"))


RAW = ["_n", "_k", "_lost", "_cents", "_priced"]


def raw_aggregates(flag: str = "is_returned", price: str = "sale_price") -> list[Column]:
    """The additive aggregates every measure is derived from.

    ``_n`` rows, ``_k`` flagged rows, ``_lost`` exact sum of flagged prices,
    ``_cents`` sum of all prices in cents and ``_priced`` the number of
    non-NULL prices.
    """
    return [
        count_items().alias("_n"),
        count_returns(flag).alias("_k"),
        revenue_lost(flag, price).alias("_lost"),
        price_cents(price).alias("_cents"),
        F.count(F.col(price)).alias("_priced"),
    ]


def finish_measures(
    grouped: DataFrame,
    keys: Sequence[str],
    *,
    count_name: str = "total_orders",
    returns_name: str = "total_returns",
    rate_name: str | None = "return_rate_pct",
    revenue_name: str | None = "revenue_lost",
    avg_price_name: str | None = None,
) -> DataFrame:
    """Turn raw aggregates (see ``raw_aggregates``) into named measures:

    * ``count_name``: fact rows (items, cancelled ones included);
    * ``returns_name``: returned rows;
    * ``rate_name``: 100 x returns / rows, 2 decimals, half away from zero;
    * ``revenue_name``: sum of the price over returned rows, NULL prices
      skipped; 0 when the group has no return, NULL only when every row is
      returned with a NULL price;
    * ``avg_price_name``: mean of the non-NULL prices over all rows,
      2 decimals, half away from zero; NULL when there is none.
    """
    out = [F.col(k) for k in keys]
    out += [F.col("_n").alias(count_name), F.col("_k").alias(returns_name)]
    if rate_name:
        out.append(return_rate(F.col("_k"), F.col("_n")).alias(rate_name))
    if revenue_name:
        out.append(F.col("_lost").cast("double").alias(revenue_name))
    if avg_price_name:
        out.append(avg_sale_price(F.col("_cents"), F.col("_priced")).alias(avg_price_name))
    return grouped.select(*out)


def group_raw(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Raw aggregates of ``fact`` per ``keys``; a NULL key is its own group."""
    return fact.groupBy(*keys).agg(*raw_aggregates())


def return_measures(keys: Sequence[str], fact: DataFrame, **names) -> DataFrame:
    """Group fact rows by ``keys`` and compute the return measures named in
    ``names`` (see ``finish_measures``)."""
    return finish_measures(group_raw(fact, keys), keys, **names)
