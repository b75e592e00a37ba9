"""Rankings and comparisons built on top of the marts.

These answer the dashboard questions: how the return rate moves from month
to month, whether the categories that return most also lose most, which
products lose the most revenue, which customers return the most, and which
customers return improbably often.

Windows without a partition key run on one task; they are only used on
marts with one row per month or per category, whose size is set by the
calendar and the catalogue's category list, not by the data volume.
Rankings over products and customers, which grow with the data, use
``orderBy().limit()`` (a per-task top-k merged on one task) or a window
partitioned by category with a row-number filter, which Spark limits per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions.columns import month_text, utc_month_start
from rebound.functions.measures import finish_measures, group_raw, return_rate
from rebound.operators.marts import CUSTOMER_KEYS

_RATE = "decimal(12,2)"


def _change_pp(rate: str, prev_rate: str) -> Column:
    """Difference of two 2-decimal percentages, computed exactly."""
    return (F.col(rate).cast(_RATE) - F.col(prev_rate).cast(_RATE)).cast("double")


def return_rate_change(trends: DataFrame) -> DataFrame:
    """Month-over-month change of the return rate, in percentage points.

    ``trends`` is ``return_trends``; its NULL month is dropped. ``prev_month``
    is the latest earlier month present (months without items are skipped,
    not filled) and ``change_pp`` the difference of the two rounded rates.
    """
    w = Window.orderBy("month")
    out = (
        trends.where(F.col("month").isNotNull())
        .withColumn("prev_month", F.lag("month").over(w))
        .withColumn("_prev_rate", F.lag("return_percentage").over(w))
        .withColumn("change_pp", _change_pp("return_percentage", "_prev_rate"))
    )
    return out.select(
        "month", "total_items", "returned_items", "return_percentage", "prev_month", "change_pp"
    ).orderBy("month")


def category_rate_change(category_trend: DataFrame) -> DataFrame:
    """Month-over-month change of each category's return rate.

    ``category_trend`` is ``category_month_trend``; its NULL month is
    dropped and each category, NULL included, is its own series.
    """
    w = Window.partitionBy("product_category").orderBy("month")
    out = (
        category_trend.where(F.col("month").isNotNull())
        .withColumn("prev_month", F.lag("month").over(w))
        .withColumn("_prev_rate", F.lag("return_percentage").over(w))
        .withColumn("change_pp", _change_pp("return_percentage", "_prev_rate"))
    )
    return out.select(
        "product_category",
        "month",
        "total_items",
        "returned_items",
        "return_percentage",
        "prev_month",
        "change_pp",
    ).orderBy(F.asc_nulls_first("product_category"), "month")


def category_rate_vs_loss(categories: DataFrame) -> DataFrame:
    """Rank categories by return rate and by revenue lost and compare.

    ``categories`` is ``returns_by_category``. Both ranks are descending
    (revenue lost puts NULL last), ties share a rank and leave a gap, and
    ``rank_gap = rate_rank - loss_rank``: positive means the category loses
    more money than its return rate suggests.
    """
    rate_w = Window.orderBy(F.desc_nulls_last("return_rate_pct"))
    loss_w = Window.orderBy(F.desc_nulls_last("revenue_lost"))
    out = categories.withColumn("rate_rank", F.rank().over(rate_w).cast("long")).withColumn(
        "loss_rank", F.rank().over(loss_w).cast("long")
    )
    return out.withColumn("rank_gap", F.col("rate_rank") - F.col("loss_rank")).orderBy(
        "rate_rank", "loss_rank", F.asc_nulls_first("product_category")
    )


def top_loss_skus(skus: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``high_return_skus`` with the largest revenue lost.

    Ties go to the smaller product id, then name; NULLs last throughout.
    """
    return skus.orderBy(
        F.desc_nulls_last("revenue_lost"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("product_name"),
    ).limit(k)


def top_customers_by_returns(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``top_returning_customers`` with the most returns.

    Ties go by user id, then first name, last name and gender, ascending
    with NULLs last.
    """
    return customers.orderBy(
        F.desc_nulls_last("total_returns"), *[F.asc_nulls_last(c) for c in CUSTOMER_KEYS]
    ).limit(k)


def overall_return_rate(customers: DataFrame) -> Column:
    """Returned items over all items, as a scalar subquery over the totals of
    ``marts.customer_returns``, whose shuffle Spark can then use twice."""
    return customers.agg(
        (F.sum("total_returns").cast("double") / F.sum("total_orders").cast("double")).alias("p")
    ).scalar()


def unusual_returners(
    customers: DataFrame, p: Column | float, min_items: int = 5, z: float = 2.0
) -> DataFrame:
    """Customers whose return count is improbably high.

    ``customers`` holds the return measures per customer
    (``marts.customer_returns``) and ``p`` is the overall return rate over
    all fact rows, customers without returns included
    (``overall_return_rate``). For a customer with a return,
    ``n >= min_items`` items and ``r`` returns,
    ``z_score = (r - n p) / sqrt(n p (1 - p))`` on unrounded values; rows
    with ``z_score >= z`` are kept. When ``p`` is 0 or 1 there are none.
    """
    p = p if isinstance(p, Column) else F.lit(float(p))
    n = F.col("total_orders").cast("double")
    r = F.col("total_returns").cast("double")
    expected = n * p
    spread = F.sqrt(expected * (F.lit(1.0) - p))
    scored = customers.where(
        (F.col("total_returns") > 0) & (F.col("total_orders") >= min_items) & (p > 0) & (p < 1)
    ).withColumn("z_score", (r - expected) / spread)
    return scored.where(F.col("z_score") >= z).orderBy(
        F.desc("z_score"), *[F.asc_nulls_first(c) for c in CUSTOMER_KEYS]
    )


def repurchase_after_return(fact: DataFrame, window_days: int = 180) -> DataFrame:
    """How many customers buy again, by whether they returned something from
    their first order, per UTC month of that order.

    A repeat customer has another order time after the first and at most
    ``window_days`` later. Customers whose window is not over at the latest
    order time are left out, as are rows without a customer or an order time.
    Only the first two order times of a customer are needed, which Spark picks
    in each task before the shuffle, so a bulk buyer costs two rows per task.
    """
    known = fact.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    times = known.groupBy("user_id", "order_date").agg(F.bool_or("is_returned").alias("returned"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("order_date"))
    customers = times.withColumn("place", place).where("place <= 2").groupBy("user_id").agg(
        F.min("order_date").alias("first"),
        F.max("order_date").alias("next"),
        F.min_by("returned", "place").alias("first_returned"),
    )
    window = F.make_dt_interval(hours=F.lit(24 * window_days))
    over = F.col("first") <= times.agg(F.max("order_date")).scalar() - window
    again = (F.col("next") > F.col("first")) & (F.col("next") <= F.col("first") + window)
    out = customers.where(over).groupBy(month_text(utc_month_start("first")).alias("month"), "first_returned").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(again).alias("repeat_customers")
    )
    rate = return_rate(F.col("repeat_customers"), F.col("customers"))
    return out.withColumn("repeat_rate_pct", rate).orderBy("month", "first_returned")


def top_loss_skus_per_category(fact: DataFrame, k: int = 5, min_items: int = 10) -> DataFrame:
    """Within each product category, the ``k`` products losing the most
    revenue to returns among those with at least ``min_items`` items.

    Groups are (category, product id, product name); ``loss_rank`` orders a
    category's groups by revenue lost descending, then id and name
    ascending, NULLs last throughout.
    """
    keys = ["product_category", "product_id", "product_name"]
    groups = finish_measures(group_raw(fact, keys), keys).where(F.col("total_orders") >= min_items)
    w = Window.partitionBy("product_category").orderBy(
        F.desc_nulls_last("revenue_lost"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("product_name"),
    )
    ranked = groups.withColumn("loss_rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("loss_rank") <= k).orderBy(
        F.asc_nulls_first("product_category"), "loss_rank"
    )
