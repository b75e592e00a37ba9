"""When returned goods will be back on the shelf: delays per category and a weekly forecast per product.

``fact`` carries ``item_returned_at``, the item's own return time, in both. Fact rows are first counted
with partial sums in every task, so that a category with a large part of all sales is no large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def return_delay_by_category(fact: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of days from order to return in each product category.

    A return is dated if both times are known; negative delays count as they are. Quantiles are exact: the
    smallest delay that at least this share of the dated returns do not exceed. To find them, equal delays
    are counted, summed up within each whole day by many tasks, and then over the few days of a category.
    """
    delay = F.when(F.col("is_returned"), F.unix_micros("item_returned_at") - F.unix_micros("order_date"))
    counts = fact.groupBy("product_category", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_returned").alias("returned"))
    counts = counts.withColumn("day", F.floor(F.col("delay") / MICROS_PER_DAY))

    dated = F.when(F.col("delay").isNotNull(), F.col("n"))
    time = F.col("delay").cast("decimal(20,0)") * F.col("n").cast("decimal(17,0)")
    days = counts.groupBy("product_category", "day").agg(F.sum("returned").alias("returned"), F.coalesce(F.sum(dated), F.lit(0)).alias("dated"), F.sum(time).alias("time"))
    category = Window.partitionBy("product_category")
    earlier = category.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        F.col("product_category").alias("category"), F.col("day").alias("whole_day"),
        F.sum("returned").over(category).alias("returned_items"), F.sum("dated").over(category).alias("dated_returns"),
        F.sum("time").over(category).alias("total_time"), F.coalesce(F.sum("dated").over(earlier), F.lit(0)).alias("before"),
    )

    within = Window.partitionBy("product_category", "day").orderBy("delay")
    ranked = counts.withColumn("within", F.sum(dated).over(within))
    same = ranked["product_category"].eqNullSafe(days["category"]) & ranked["day"].eqNullSafe(days["whole_day"])
    reached = 100 * (F.col("before") + F.col("within"))
    quantile = lambda percent: F.min(F.when(reached >= percent * F.col("dated_returns"), F.col("delay"))) / MICROS_PER_DAY
    return ranked.join(days, same).groupBy("product_category").agg(
        F.max("returned_items").alias("returned_items"),
        F.max("dated_returns").alias("dated_returns"),
        F.max(F.when(F.col("dated_returns") > 0, F.col("total_time").cast("double") / F.col("dated_returns") / MICROS_PER_DAY)).alias("mean_delay_days"),
        quantile(50).alias("median_delay_days"),
        quantile(90).alias("p90_delay_days"),
    ).orderBy(F.asc_nulls_first("product_category"))


def returned_stock_forecast(fact: DataFrame, as_of: dt.date, weeks: int = 8) -> DataFrame:
    """How many sold items of each product will come back in each of the next weeks.

    Only what was known at ``as_of`` (midnight UTC) counts. For every category and number of whole weeks since the
    order, the chance of a return in the following week is the share of items still out at that age that
    came back in it, over all items old enough to tell. An item still out returns in a later week if it
    did not in the weeks before. Ages without experience have no returns.
    """
    midnight = int(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    ordered, returned = F.unix_micros("order_date"), F.unix_micros("item_returned_at")
    back = F.col("is_returned") & (returned < midnight)
    sales = fact.where(ordered < midnight).select(
        "product_id", "product_category",
        F.floor((F.lit(midnight) - ordered) / MICROS_PER_WEEK).alias("age"),
        F.when(back, F.greatest(F.floor((returned - ordered) / MICROS_PER_WEEK), F.lit(0))).alias("returned_at_age"),
    )

    # An item is last seen out in the week of its return, or in its newest whole week.
    last = F.least("returned_at_age", F.col("age") - 1)
    came_back = F.count_if(F.col("returned_at_age") < F.col("age"))
    exits = sales.where("age > 0").groupBy("product_category", last.alias("at")).agg(F.count(F.lit(1)).alias("n"), came_back.alias("returns"))
    still_out = F.sum("n").over(Window.partitionBy("product_category").orderBy(F.desc("at")))
    chances = exits.select(F.col("product_category").alias("category"), "at", (F.col("returns") / still_out).alias("chance"))

    is_open = sales.where("returned_at_age IS NULL AND product_id IS NOT NULL")
    ahead = is_open.select("product_category", "age").distinct().select("*", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    found = ahead.join(chances, ahead["product_category"].eqNullSafe(chances["category"]) & (F.col("at") == F.col("age") + F.col("week") - 1), "left")
    found = found.select("product_category", "age", "week", F.coalesce("chance", F.lit(0.0)).alias("chance"))
    before = Window.partitionBy("product_category", "age").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    stays = F.coalesce(F.product(1 - F.col("chance")).over(before), F.lit(1.0))
    returns = found.select(F.col("product_category").alias("category"), F.col("age").alias("open_age"), "week", (F.col("chance") * stays).alias("share"))

    waiting = is_open.groupBy("product_id", "product_category", "age").agg(F.count(F.lit(1)).alias("n"))
    both = waiting.join(returns, waiting["product_category"].eqNullSafe(returns["category"]) & (F.col("age") == F.col("open_age")))
    week_start = F.date_add(F.lit(as_of), 7 * (F.col("week") - 1)).alias("week_start")
    return both.groupBy("product_id", week_start).agg(F.sum(F.col("n") * F.col("share")).alias("expected_returns"))
