"""Products returned together: counted right, and without meeting every partner of a frequent product."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from rebound.operators.pairs import products_returned_together
from tests.compare import rows_shuffled

SALES = "order_id long, product_id long, is_returned boolean"


def expected(rows, min_support=3):
    """Both counts of every listed pair, one order after the other."""
    orders, either, both = {}, Counter(), Counter()
    for order, product, back in rows:
        products = orders.setdefault(order, {})
        products[product] = back or products.get(product, False)
    for products in orders.values():
        for a, b in combinations(sorted(products), 2):
            either[a, b] += products[a] or products[b]
            both[a, b] += products[a] and products[b]
    p = sum(both.values()) / sum(either.values())
    return {(*pair, either[pair], n) for pair, n in both.items() if n >= min_support and n / either[pair] > p}


def test_a_product_with_many_partners_costs_no_more_than_its_orders(spark):
    rows = [(3 * partner + i, product, True) for partner in range(1, 101) for i in range(3) for product in (0, partner)]
    rows += [(order, product, product == 0) for order in range(1000, 3000) for product in (0, 1 + order % 100)]
    rows += [(5000, product, product in (0, 7)) for product in range(300)]  # keeps more products than any has partners
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.sparkContext.setJobGroup("pairs", "")
    try:
        found = products_returned_together(spark.createDataFrame(rows, SALES)).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {tuple(r)[:4] for r in found} == expected(rows)
    assert found
    assert rows_shuffled(spark, "pairs") < 10 * len(rows)
