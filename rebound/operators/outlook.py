"""Where the return rate is heading and why it moved.

Returns arrive weeks to months after their order, so the newest months always look better than they will
end. These reports measure that delay, project the newest months, split a change into its causes and
find the day on which a product began to come back more often.

All of them first aggregate the fact rows to counts per month, category or product and day, with partial
sums in every task. What follows works on those counts, which the calendar and the catalogue bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions.columns import month_text, utc_month_start

MICROS_PER_DAY = 86_400_000_000


def _utc_months(date: Column) -> Column:
    """Calendar months since year 0, for differences between dates."""
    return F.year(date) * 12 + F.month(date)


def item_return_delay_by_month(fact: DataFrame, late_days: int = 30) -> DataFrame:
    """Days from order to return per order month, by each item's own return time.

    ``fact`` carries ``item_returned_at``. A return is dated if both times are known; delays keep their
    fractions, and negative ones count as they are. Months without returns are included.
    """
    delay = F.when(F.col("is_returned"), F.unix_micros("item_returned_at") - F.unix_micros("order_date"))
    out = fact.groupBy(month_text("order_month").alias("month")).agg(
        F.count_if("is_returned").alias("returned_items"),
        F.count(delay).alias("dated_returns"),
        (F.sum(delay.cast("decimal(38,0)")).cast("double") / F.count(delay) / MICROS_PER_DAY).alias("mean_delay_days"),
        (F.max(delay) / MICROS_PER_DAY).alias("max_delay_days"),
        F.count_if(delay > late_days * MICROS_PER_DAY).alias(f"returns_after_{late_days}_days"),
    )
    return out.orderBy(F.asc_nulls_first("month"))


def delay_summaries(fact: DataFrame, k: int = 1000) -> DataFrame:
    """One small summary of the days to return per order month: order_month, dated_returns and a sketch.

    ``fact`` carries ``item_returned_at``. The sketch (KLL) takes some tens of kilobytes whatever the month's
    sales, and sketches of several months merge into that of all their returns. With this ``k`` the rank of a quantile is
    off by less than 0.5% of the returns.
    """
    days = F.when(F.col("is_returned"), (F.unix_micros("item_returned_at") - F.unix_micros("order_date")) / MICROS_PER_DAY)
    return fact.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        F.count(days).alias("dated_returns"), F.kll_sketch_agg_double(days, k).alias("sketch")
    )


def rolling_delay_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Median and 90th percentile of days to return over rolling windows, from ``delay_summaries`` alone.

    Each month's window ends with it and reaches back over ``months`` calendar months. Every summary is handed to the
    windows that it belongs to and merged there; windows that end in a month without sales are left out.
    """
    ends = F.explode(F.sequence("order_month", F.add_months("order_month", months - 1), F.make_ym_interval(months=F.lit(1)))).alias("end")
    windows = summaries.select(ends, "dated_returns", F.when(F.col("dated_returns") > 0, F.col("sketch")).alias("sketch"))
    merged = windows.join(summaries.select(F.col("order_month").alias("end")), "end").groupBy("end").agg(
        F.sum("dated_returns").alias("dated_returns"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    quantile = lambda q: F.when(F.col("dated_returns") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return merged.select(
        month_text("end").alias("month"), "dated_returns", quantile(0.5).alias("median_delay_days"), quantile(0.9).alias("p90_delay_days")
    ).orderBy("month")


def return_rate_projection(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """The return rate each order month will end with, from how earlier months grew at the same age.

    ``as_of`` is a month's first day; only returns known by then count. Their ages, in calendar months
    since the order month, form a triangle: old months have all ages, the newest only the first. From age
    to age, all months that have both grow by one common factor, and a month that has reached age L is
    carried on with the factors from L up to the oldest month's age. Where nothing has come back yet
    there is nothing to grow, and the factor is 1.
    """
    months_to = F.lit(as_of.year * 12 + as_of.month) - _utc_months(F.col("order_month"))
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    known = F.col("is_returned") & (F.unix_micros("item_returned_at") < int(midnight.timestamp()) * 1_000_000)
    age = F.greatest(_utc_months(utc_month_start("item_returned_at")) - _utc_months(F.col("order_month")), F.lit(0))
    counts = fact.where(F.col("order_month") < F.lit(as_of)).groupBy("order_month", F.when(known, age).alias("age")).agg(F.count(F.lit(1)).alias("n"))
    aged = F.col("age").isNotNull()
    months = counts.groupBy("order_month", (months_to - 1).alias("reached")).agg(
        F.sum("n").alias("total_items"),
        F.coalesce(F.sum(F.when(aged, F.col("n"))), F.lit(0)).alias("known_returns"),
        F.map_from_entries(F.collect_list(F.when(aged, F.struct("age", "n")))).alias("by_age"),
    )

    by_age = Window.partitionBy("order_month").orderBy("age")
    triangle = months.select("order_month", "reached", "by_age", F.explode(F.sequence(F.lit(0), "reached")).alias("age"))
    triangle = triangle.withColumn("returned", F.sum(F.coalesce(F.try_element_at("by_age", F.col("age")), F.lit(0))).over(by_age))
    triangle = triangle.withColumn("next", F.lead("returned").over(by_age)).where("age < reached")
    growth = F.when(F.sum("returned") > 0, F.sum("next") / F.sum("returned")).otherwise(1.0)
    # Factors are 1 or more, so their product from each age on is the exponential of summed logarithms.
    onwards = F.exp(F.sum(F.log("growth")).over(Window.orderBy(F.desc("age"))))
    factors = triangle.groupBy("age").agg(growth.alias("growth")).select(F.col("age").alias("reached"), onwards.alias("factor"))

    projected = F.col("known_returns") * F.coalesce("factor", F.lit(1.0))
    return months.join(factors, "reached", "left").select(
        month_text("order_month").alias("month"), "total_items", "known_returns",
        projected.alias("projected_returns"), (100 * projected / F.col("total_items")).alias("projected_rate_pct"),
    ).orderBy("month")


def return_rate_drivers(category_trend: DataFrame) -> DataFrame:
    """Split each monthly change of the return rate into what categories did and what the mix of sales did.

    ``category_trend`` is ``marts.category_month_trend``; its NULL month is dropped and each month is
    compared with the latest earlier one. A category's rate effect is the change of its own rate, at its mean share of
    the sales; its mix effect is the change of its share, at its mean distance from the overall rate. Both
    summed over a month's categories give the overall change. A category without items in one of the
    months takes its rate from the other, so all of its effect is one of mix.
    """
    trend = category_trend.where(F.col("month").isNotNull()).select("month", "product_category", "total_items", "returned_items")
    in_order = Window.orderBy("month")
    months = trend.select("month").distinct().select("month", F.lag("month").over(in_order).alias("prev_month")).where("prev_month IS NOT NULL")
    sides = trend.join(months, "month").withColumn("now", F.lit(True)).unionByName(
        trend.withColumnRenamed("month", "prev_month").join(months, "prev_month").withColumn("now", F.lit(False))
    )
    side = lambda column, now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(column))), F.lit(0))
    both = sides.groupBy("month", "prev_month", "product_category").agg(
        side("total_items", True).alias("n"), side("returned_items", True).alias("k"),
        side("total_items", False).alias("prev_n"), side("returned_items", False).alias("prev_k"),
    )
    whole = lambda column: F.sum(column).over(Window.partitionBy("month"))
    rate = lambda k, n: F.when(n > 0, 100 * k / n)
    now, before = rate(F.col("k"), F.col("n")), rate(F.col("prev_k"), F.col("prev_n"))
    rates = both.select(
        "month", "product_category", "prev_month",
        F.coalesce(now, before).alias("rate"), F.coalesce(before, now).alias("prev_rate"),
        (F.col("n") / whole("n")).alias("share"), (F.col("prev_n") / whole("prev_n")).alias("prev_share"),
        ((rate(whole("k"), whole("n")) + rate(whole("prev_k"), whole("prev_n"))) / 2).alias("overall"),
    )
    return rates.select(
        "month", "product_category", "prev_month",
        F.expr("(share + prev_share) / 2 * (rate - prev_rate)").alias("rate_effect_pp"),
        F.expr("(share - prev_share) * ((rate + prev_rate) / 2 - overall)").alias("mix_effect_pp"),
    ).orderBy("month", F.asc_nulls_first("product_category"))


def return_rate_breaks(fact: DataFrame, min_items: int = 10) -> DataFrame:
    """Per product the day from which it came back more often than before, if any.

    Every day with orders may split a product's items in two. The score says how much better two return
    rates explain them than one (twice the gain in log likelihood); the best split with a higher rate
    after it is kept, the earliest of equals. Under a steady rate a given split scores above 3.84 one time in
    twenty, but the best of many splits does so far more often, so compare products by score.

    Sales are counted per product and UTC day first, so even a product with a tenth of all sales is
    one row per day in the running sums.
    """
    micros = F.unix_micros("order_date")
    day = F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))
    sold = fact.where("product_id IS NOT NULL AND order_date IS NOT NULL")
    days = sold.groupBy("product_id", day.alias("break_day")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_returned").alias("k"))
    product = Window.partitionBy("product_id")
    before = product.orderBy("break_day").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        "product_id", "break_day", F.sum("n").over(before).alias("items_before"), F.sum("k").over(before).alias("returns_before"),
        F.sum("n").over(product).alias("items"), F.sum("k").over(product).alias("returns"),
    ).where(F.col("items_before").isNotNull() & (F.col("items") >= min_items))

    def likelihood(k: Column, n: Column) -> Column:
        part = lambda x: F.when(x > 0, x * F.log(x / n)).otherwise(0.0)
        return part(k) + part(n - k)

    n, k, n1, k1 = map(F.col, ("items", "returns", "items_before", "returns_before"))
    score = 2 * (likelihood(k1, n1) + likelihood(k - k1, n - n1) - likelihood(k, n))
    worse = splits.where((k - k1) * n1 > k1 * (n - n1)).select(
        "product_id", "break_day", "items_before", "returns_before", (n - n1).alias("items_after"), (k - k1).alias("returns_after"), score.alias("score")
    )
    best = F.max_by(F.struct(*worse.columns[1:]), F.struct(F.round("score", 9), -F.unix_date("break_day")))
    return worse.groupBy("product_id").agg(best.alias("best")).select("product_id", "best.*").orderBy(F.desc("score"), "product_id")
