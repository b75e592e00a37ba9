"""What was known about a customer at the time of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions.measures import return_rate
from rebound.operators.outlook import MICROS_PER_DAY


def customer_history_as_of(fact: DataFrame) -> DataFrame:
    """Each order with the return rate its customer had just before placing it.

    ``fact`` carries ``item_returned_at``. An item counts once it was ordered earlier, and its return once that
    had arrived earlier too, so nothing leaks from the future: a model trained on these rates sees what the
    shop saw. Returns without a time never count.

    Every item thus changes its customer's totals at up to two moments. Changes are summed per moment, then
    added up in two levels: over the days before, and within the day. So a bulk account with a large part of all sales is
    spread over as many tasks as it has days, and no task ever holds one customer's items.
    """
    sales = fact.where("user_id IS NOT NULL AND order_date IS NOT NULL")
    ordered = F.unix_micros("order_date")
    arrived = F.when(F.col("is_returned") & F.col("item_returned_at").isNotNull(), F.greatest(ordered, F.unix_micros("item_returned_at")))
    changes = F.array(
        F.struct(ordered.alias("moment"), F.lit(1).alias("items"), F.lit(0).alias("returns")),
        F.struct(arrived.alias("moment"), F.lit(0).alias("items"), F.lit(1).alias("returns")),
    )
    moments = (
        sales.select("user_id", F.inline(F.filter(changes, lambda c: c["moment"].isNotNull())))
        .groupBy("user_id", "moment", F.floor(F.col("moment") / MICROS_PER_DAY).alias("day"))
        .agg(F.sum("items").alias("items"), F.sum("returns").alias("returns"))
    )
    days = moments.groupBy("user_id", "day").agg(F.sum("items").alias("items"), F.sum("returns").alias("returns"))
    earlier = lambda window, column: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_day, within = Window.partitionBy("user_id").orderBy("day"), Window.partitionBy("user_id", "day").orderBy("moment")
    days = days.select("user_id", "day", earlier(by_day, "items").alias("items_before"), earlier(by_day, "returns").alias("returns_before"))
    totals = moments.select("user_id", "day", "moment", "items", earlier(within, "items").alias("i"), earlier(within, "returns").alias("r")).where("items > 0")
    history = totals.join(days, ["user_id", "day"]).select(
        "user_id", "moment", (F.col("i") + F.col("items_before")).alias("earlier_items"), (F.col("r") + F.col("returns_before")).alias("earlier_returns")
    )
    orders = sales.select("user_id", "order_id", "order_date", ordered.alias("moment")).distinct()
    rate = return_rate(F.col("earlier_returns"), F.col("earlier_items")).alias("earlier_rate_pct")
    return orders.join(history, ["user_id", "moment"]).select("user_id", "order_id", "order_date", "earlier_items", "earlier_returns", rate)
