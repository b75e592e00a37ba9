"""Products that come back together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_returned_together(fact: DataFrame, min_support: int = 3) -> DataFrame:
    """Pairs of products that, bought in one order, come back together more often than pairs usually do.

    Of the orders holding both products of a pair, ``either_returned`` counts those in which at least one came
    back and ``both_returned`` those in which both did. ``p`` is the same share over all pairs of all orders.
    It needs no list of pairs: an order with d products, r of them returned, has r (r - 1) / 2 pairs
    returned whole and d (d - 1) / 2 - (d - r) (d - r - 1) / 2 returned in part or whole.

    Pairs are only listed where they can matter. Both products must have come back in ``min_support`` orders with
    company, so most products drop out before any pair is formed; pairs are then formed among the returned
    products of an order. For pairs with enough support, the orders in which one was kept are counted last: each
    returned product meets either the products kept in its order or its partners in supported pairs, whichever are
    fewer. So a product that many others come back with costs no more than the orders it is in.
    """
    lines = fact.where("order_id IS NOT NULL AND product_id IS NOT NULL").groupBy("order_id", "product_id").agg(F.bool_or("is_returned").alias("back"))
    orders = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("d"), F.count_if("back").alias("r"))
    whole = orders.agg(
        (F.sum(F.expr("r * (r - 1) div 2")) / F.sum(F.expr("d * (d - 1) div 2 - (d - r) * (d - r - 1) div 2"))).alias("p")
    ).scalar()

    returned = lines.where("back").join(orders.where("r > 1").select("order_id"), "order_id").select("order_id", "product_id")
    frequent = returned.groupBy("product_id").count().where(F.col("count") >= min_support).select("product_id")
    candidates = returned.join(frequent, "product_id")
    a, b = (candidates.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    both = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("both_returned"))
    both = both.where(F.col("both_returned") >= min_support)

    # Orders in which x came back and y was kept.
    partners = both.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("x"), F.col("product_b").alias("y")), F.struct(F.col("product_b").alias("x"), F.col("product_a").alias("y"))
    )).alias("side")).select("side.*")
    kept = lines.where("NOT back").select("order_id", F.col("product_id").alias("y"))
    one = lines.where("back").select("order_id", F.col("product_id").alias("x")).join(orders.where("r < d"), "order_id")
    one = one.join(partners.groupBy("x").agg(F.count(F.lit(1)).alias("partners")), "x")
    by_order = one.where("d - r <= partners").join(kept, "order_id").select("x", "y")
    by_partner = one.where("d - r > partners").join(partners, "x").join(kept, ["order_id", "y"]).select("x", "y")
    single = by_order.union(by_partner).groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")).agg(
        F.count(F.lit(1)).alias("one_returned")
    )

    found = both.join(single, ["product_a", "product_b"], "left").withColumn("either_returned", F.col("both_returned") + F.coalesce("one_returned", F.lit(0)))
    rate = F.col("both_returned") / F.col("either_returned")
    z_score = F.expr("(both_returned - either_returned * p) / sqrt(either_returned * p * (1 - p))")
    return (
        found.withColumn("p", whole).withColumn("together_rate", rate).where("together_rate > p").withColumn("z_score", z_score)
        .select("product_a", "product_b", "either_returned", "both_returned", "together_rate", "z_score")
        .orderBy(F.desc("z_score"), "product_a", "product_b")
    )
