"""Report tables ("marts") aggregated from the fact table.

Every mart is one ``groupBy().agg()`` over fact rows, so Spark computes a
partial aggregate in each task, shuffles one row per group and task, and
finishes the groups after the shuffle. The sort that ends most marts runs on
the aggregated rows only.

Measures are those of ``rebound.functions.measures``: items are counted (not
orders), cancelled items stay in every count, and a return belongs to the
month its order was created.

Each mart is split into its grouping keys and a ``finish_*`` step that
derives, filters and orders the measures from raw aggregates. That lets
``four_marts`` compute the four stored marts from a single scan of the fact
table with grouping sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.functions.columns import month_text
from rebound.functions.measures import RAW, finish_measures, group_raw, raw_aggregates, round_ratio

MONTH_KEYS = ["month"]
CATEGORY_KEYS = ["product_category"]
SKU_KEYS = ["product_id", "product_name"]
CUSTOMER_KEYS = ["user_id", "first_name", "last_name", "gender"]


def with_month(fact: DataFrame) -> DataFrame:
    """Add ``month``: the order month as ``'YYYY-MM-DD'`` text (NULL when the
    order is unknown or has no creation time)."""
    return fact.withColumn("month", month_text("order_month"))


# -- return_trends -------------------------------------------------------


def finish_return_trends(grouped: DataFrame) -> DataFrame:
    return finish_measures(
        grouped,
        MONTH_KEYS,
        count_name="total_items",
        returns_name="returned_items",
        rate_name="return_percentage",
        revenue_name=None,
    )


def sort_by_month(mart: DataFrame) -> DataFrame:
    """Month text ascending, NULL first; text order is chronological."""
    return mart.orderBy(F.asc_nulls_first("month"))


def return_trends(fact: DataFrame) -> DataFrame:
    """Items, returned items and return percentage per order month.

    Months without items are absent; the NULL month is one row. Ordered by
    month, NULL first (text order is also chronological).
    """
    return sort_by_month(finish_return_trends(group_raw(with_month(fact), MONTH_KEYS)))


# -- returns_by_category -------------------------------------------------


def finish_returns_by_category(grouped: DataFrame) -> DataFrame:
    return finish_measures(grouped, CATEGORY_KEYS, avg_price_name="avg_sale_price")


def sort_by_rate_returns(mart: DataFrame) -> DataFrame:
    """Rate descending, then returns descending, then category."""
    return mart.orderBy(
        F.desc("return_rate_pct"), F.desc("total_returns"), F.asc_nulls_first("product_category")
    )


def returns_by_category(fact: DataFrame) -> DataFrame:
    """Return rate, revenue lost and mean sale price per product category.

    Categories compare as exact text; NULL is one group. Ordered by rate,
    then returns, both descending, then category ascending with NULL first.
    """
    return sort_by_rate_returns(finish_returns_by_category(group_raw(fact, CATEGORY_KEYS)))


# -- high_return_skus ----------------------------------------------------


def having_min_items(groups: DataFrame, min_items: int = 10) -> DataFrame:
    """Groups with at least ``min_items`` items (inclusive)."""
    return groups.where(F.col("total_orders") >= min_items)


def having_any_return(groups: DataFrame) -> DataFrame:
    """Groups with at least one returned item."""
    return groups.where(F.col("total_returns") > 0)


def finish_high_return_skus(grouped: DataFrame, min_items: int = 10) -> DataFrame:
    return having_min_items(finish_measures(grouped, SKU_KEYS), min_items)


def sort_by_rate(mart: DataFrame) -> DataFrame:
    """Rate descending, then product id and name ascending."""
    return mart.orderBy(
        F.desc("return_rate_pct"), F.asc_nulls_first("product_id"), F.asc_nulls_first("product_name")
    )


def high_return_skus(fact: DataFrame, min_items: int = 10) -> DataFrame:
    """Return rate and revenue lost per (product id, product name) with at
    least ``min_items`` items. There is no rate threshold, so products
    without returns stay. Ordered by rate descending, then id and name."""
    return sort_by_rate(finish_high_return_skus(group_raw(fact, SKU_KEYS), min_items))


# -- top_returning_customers ---------------------------------------------


def finish_top_returning_customers(grouped: DataFrame) -> DataFrame:
    return having_any_return(finish_measures(grouped, CUSTOMER_KEYS))


def sort_by_rate_loss(mart: DataFrame) -> DataFrame:
    """Rate descending, revenue lost descending with NULL last, then the
    customer columns ascending."""
    return mart.orderBy(
        F.desc("return_rate_pct"),
        F.desc_nulls_last("revenue_lost"),
        *[F.asc_nulls_first(c) for c in CUSTOMER_KEYS],
    )


def customer_returns(fact: DataFrame) -> DataFrame:
    """Return measures per customer (user id, names, gender), every
    customer included."""
    return finish_measures(group_raw(fact, CUSTOMER_KEYS), CUSTOMER_KEYS)


def top_returning_customers(fact: DataFrame) -> DataFrame:
    """Return rate and revenue lost per customer with at least one return.

    The user id comes from the item, so an unknown account keeps its id with
    NULL names. No limit and no minimum volume. Ordered by rate descending,
    revenue lost descending with NULL last, then the customer columns.
    """
    return sort_by_rate_loss(
        finish_top_returning_customers(group_raw(fact, CUSTOMER_KEYS))
    )


# -- all four in one pass ------------------------------------------------

MART_KEYS = {
    "mart.return_trends": MONTH_KEYS,
    "mart.returns_by_category": CATEGORY_KEYS,
    "mart.high_return_skus": SKU_KEYS,
    "mart.top_returning_customers": CUSTOMER_KEYS,
}


def four_mart_groups(fact: DataFrame) -> DataFrame:
    """Raw aggregates of the four marts' groupings from one scan of ``fact``.

    A grouping-sets aggregate: each fact row is expanded once per grouping
    set inside the task, partially aggregated, and shuffled once. ``_set``
    tells the groupings apart (it is the position in ``MART_KEYS``).
    """
    all_keys = [k for keys in MART_KEYS.values() for k in keys]
    grouped = with_month(fact).groupingSets([tuple(k) for k in MART_KEYS.values()], *all_keys)
    gid = F.grouping_id(*all_keys)
    out = grouped.agg(*raw_aggregates(), gid.alias("_gid"))
    codes = {}
    for i, keys in enumerate(MART_KEYS.values()):
        # grouping_id sets a bit for every column NOT in the grouping set.
        code = 0
        for pos, k in enumerate(all_keys):
            if k not in keys:
                code |= 1 << (len(all_keys) - 1 - pos)
        codes[code] = i
    set_col = F.lit(None).cast("int")
    for code, i in codes.items():
        set_col = F.when(F.col("_gid") == code, F.lit(i)).otherwise(set_col)
    return out.withColumn("_set", set_col).select("_set", *all_keys, *RAW)


MART_ORDER = {
    "mart.return_trends": sort_by_month,
    "mart.returns_by_category": sort_by_rate_returns,
    "mart.high_return_skus": sort_by_rate,
    "mart.top_returning_customers": sort_by_rate_loss,
}


def unordered_mart(name: str, fact: DataFrame, min_items: int = 10) -> DataFrame:
    """One of the four stored marts without its final sort, for storing:
    a stored table promises no row order, and ``MART_ORDER`` sorts it when
    it is read back."""
    keys = MART_KEYS[name]
    source = with_month(fact) if keys == MONTH_KEYS else fact
    grouped = group_raw(source, keys)
    if name == "mart.return_trends":
        return finish_return_trends(grouped)
    if name == "mart.returns_by_category":
        return finish_returns_by_category(grouped)
    if name == "mart.high_return_skus":
        return finish_high_return_skus(grouped, min_items)
    return finish_top_returning_customers(grouped)


def split_mart_groups(groups: DataFrame, min_items: int = 10) -> dict[str, DataFrame]:
    """The four marts from ``four_mart_groups`` output, unordered (a stored
    table promises no row order; ``MART_ORDER`` sorts one on reading)."""
    finish = {
        "mart.return_trends": finish_return_trends,
        "mart.returns_by_category": finish_returns_by_category,
        "mart.high_return_skus": lambda g: finish_high_return_skus(g, min_items),
        "mart.top_returning_customers": finish_top_returning_customers,
    }
    out = {}
    for i, (name, keys) in enumerate(MART_KEYS.items()):
        part = groups.where(F.col("_set") == i).select(*keys, *RAW)
        out[name] = finish[name](part)
    return out


# -- further groupings of the same measures ------------------------------


def returns_by_country(fact: DataFrame) -> DataFrame:
    """Return rate, revenue lost and mean sale price per customer country
    (NULL from a NULL country or an unknown account is one group)."""
    out = finish_measures(
        group_raw(fact, ["customer_country"]), ["customer_country"], avg_price_name="avg_sale_price"
    )
    return out.orderBy(
        F.desc("return_rate_pct"), F.desc("total_returns"), F.asc_nulls_first("customer_country")
    )


def returns_by_brand(fact: DataFrame) -> DataFrame:
    """Return rate, revenue lost and mean sale price per product brand
    (exact text; NULL, from a NULL brand or an unknown product, is one
    group). Ordered like ``returns_by_category``."""
    out = finish_measures(group_raw(fact, ["brand"]), ["brand"], avg_price_name="avg_sale_price")
    return out.orderBy(F.desc("return_rate_pct"), F.desc("total_returns"), F.asc_nulls_first("brand"))


def _returns_by(fact: DataFrame, key: str) -> DataFrame:
    out = finish_measures(group_raw(fact, [key]), [key], avg_price_name="avg_sale_price")
    return out.orderBy(F.desc("return_rate_pct"), F.desc("total_returns"), F.asc_nulls_first(key))


def returns_by_department(fact: DataFrame) -> DataFrame:
    """Return rate, revenue lost and mean sale price per product department;
    ``fact`` must carry the products' ``department`` column (exact text;
    NULL, from a NULL department or an unknown product, is one group).
    Ordered like ``returns_by_category``."""
    return _returns_by(fact, "department")


def returns_by_distribution_center(fact: DataFrame) -> DataFrame:
    """Return rate, revenue lost and mean sale price per shipping centre of
    the product; ``fact`` must carry the products' ``distribution_center_id``
    (NULL, from a NULL centre or an unknown product, is one group)."""
    return _returns_by(fact, "distribution_center_id")


def returns_by_traffic_source(fact: DataFrame) -> DataFrame:
    """Return rate, revenue lost and mean sale price per account traffic
    source; ``fact`` must carry the accounts' ``traffic_source`` (NULL, from
    a NULL source or an unknown account, is one group)."""
    return _returns_by(fact, "traffic_source")


def age_band(age: str = "age") -> Column:
    """Ten-year band of an age: 0 for 0-9, 10 for 10-19, ...; NULL stays
    NULL."""
    return (F.floor(F.col(age) / 10) * 10).cast("long")


def returns_by_age_band(fact: DataFrame) -> DataFrame:
    """Return rate, revenue lost and mean sale price per customer age band
    (``age_band``); ``fact`` must carry the accounts' ``age`` (NULL, from a
    NULL age or an unknown account, is one band)."""
    return _returns_by(fact.withColumn("age_band", age_band()), "age_band")


def returns_by_category_country(fact: DataFrame) -> DataFrame:
    """The same measures per (product category, customer country) pair
    present, the fact table's two cluster keys."""
    keys = ["product_category", "customer_country"]
    out = finish_measures(group_raw(fact, keys), keys, avg_price_name="avg_sale_price")
    return out.orderBy(*[F.asc_nulls_first(k) for k in keys])


def _month_trend(fact: DataFrame, by: str) -> DataFrame:
    keys = ["month", by]
    out = finish_measures(
        group_raw(with_month(fact), keys),
        keys,
        count_name="total_items",
        returns_name="returned_items",
        rate_name="return_percentage",
        revenue_name=None,
    )
    return out.orderBy(*[F.asc_nulls_first(k) for k in keys])


def category_month_trend(fact: DataFrame) -> DataFrame:
    """Monthly return rate for each product category; pairs without items
    are absent, NULL month and NULL category are groups."""
    return _month_trend(fact, "product_category")


def country_month_trend(fact: DataFrame) -> DataFrame:
    """Monthly return rate for each customer country; pairs without items
    are absent, NULL month and NULL country are groups."""
    return _month_trend(fact, "customer_country")


def revenue_lost_trend(fact: DataFrame) -> DataFrame:
    """Revenue lost to returns per order month, next to its item and
    return counts."""
    out = finish_measures(
        group_raw(with_month(fact), MONTH_KEYS),
        MONTH_KEYS,
        count_name="total_items",
        returns_name="returned_items",
        rate_name=None,
    )
    return out.orderBy(F.asc_nulls_first("month"))


_MICROS_PER_DAY = 86_400_000_000


def return_delay_by_month(fact: DataFrame, late_days: int = 30) -> DataFrame:
    """How long returns trail their orders, per order month.

    Over returned fact rows: ``returned_items``; ``dated_returns``, those
    whose order has both a creation and a return time; ``avg_days_to_return``
    and ``max_days_to_return``, the mean and largest gap in days (exact,
    2 decimals, half away from zero; NULL without dated returns); and
    ``returned_after_late_days``, dated returns whose gap exceeds
    ``late_days`` days. A large gap means the month's return rate keeps
    moving long after the month ends. All aggregates combine map-side.
    """
    ret = F.col("is_returned")
    gap = F.unix_micros("returned_date") - F.unix_micros("order_date")
    dated = ret & F.col("returned_date").isNotNull() & F.col("order_date").isNotNull()
    dated_gap = F.when(dated, gap)
    grouped = with_month(fact).groupBy("month").agg(
        F.count_if(ret).alias("returned_items"),
        F.count_if(dated).alias("dated_returns"),
        F.sum(dated_gap.cast("decimal(38,0)")).alias("_gap_sum"),
        F.max(dated_gap).alias("_gap_max"),
        F.count_if(dated & (gap > F.lit(late_days * _MICROS_PER_DAY))).alias(
            "returned_after_late_days"
        ),
    )
    n = F.col("dated_returns")
    hundredths_per_day = _MICROS_PER_DAY // 100
    avg = round_ratio(F.col("_gap_sum"), n * hundredths_per_day)
    largest = round_ratio(F.col("_gap_max"), F.lit(hundredths_per_day))
    out = grouped.select(
        "month",
        "returned_items",
        "dated_returns",
        F.when(n > 0, (avg / 100).cast("double")).alias("avg_days_to_return"),
        F.when(n > 0, (largest / 100).cast("double")).alias("max_days_to_return"),
        "returned_after_late_days",
    )
    return out.orderBy(F.asc_nulls_first("month"))


def return_flag_conflicts(fact: DataFrame) -> DataFrame:
    """Per order month, fact rows whose item return flag and order return
    time disagree: returned without a date, and a date without a return.

    The two come from different tables (item status, order time), so both
    counts can be positive; neither is corrected.
    """
    ret, dated = F.col("is_returned"), F.col("returned_date").isNotNull()
    out = (
        with_month(fact)
        .groupBy("month")
        .agg(
            F.count_if(ret & ~dated).alias("returned_without_date"),
            F.count_if(~ret & dated).alias("date_without_return"),
        )
    )
    return out.orderBy(F.asc_nulls_first("month"))
