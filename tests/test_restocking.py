"""Return delays per category, the weekly forecast and unusual segments, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from rebound.operators import restocking, segments
from tests.test_outlook import day

SALES = "product_id long, product_category string, order_date timestamp, is_returned boolean, item_returned_at timestamp"


def sale(product, category, ordered, returned=None):
    return (product, category, day(ordered), returned is not None, day(returned) if returned else None)


def test_delay_quantiles_are_delays_that_occur(spark):
    rows = [sale(1, "Tops", "2025-01-01", f"2025-01-{d:02}") for d in (2, 3, 4, 11)]
    rows += [sale(1, None, "2025-01-05", "2025-01-04"), sale(1, None, "2025-01-05"), sale(1, "Hats", "2025-01-05")]
    rows += [(1, "Hats", None, True, day("2025-01-05"))]  # returned, but nobody knows when it was ordered
    found = restocking.return_delay_by_category(spark.createDataFrame(rows, SALES)).collect()
    assert [tuple(r) for r in found] == [(None, 1, 1, -1.0, -1.0, -1.0), ("Hats", 1, 0, None, None, None), ("Tops", 4, 4, 4.0, 2.0, 10.0)]


def test_forecast_of_two_open_items(spark):
    rows = [
        sale(1, "Tops", "2025-09-10", "2025-09-18"),  # back after one whole week
        sale(1, "Tops", "2025-09-10"),
        sale(2, "Tops", "2025-09-29"),
        sale(3, None, "2025-09-10"),
        sale(4, "Tops", "2025-10-02"),  # ordered later than the forecast
        sale(None, "Tops", "2025-09-29"),
    ]
    found = restocking.returned_stock_forecast(spark.createDataFrame(rows, SALES), dt.date(2025, 10, 1)).collect()
    expected = {(p, dt.date(2025, 10, 1) + dt.timedelta(days=7 * k)): 0.0 for p in (1, 2, 3) for k in range(8)}
    expected[2, dt.date(2025, 10, 8)] = 0.5
    assert {(r.product_id, r.week_start): r.expected_returns for r in found} == expected


def test_a_bad_brand_is_listed_once(spark):
    rows = [
        ("Tops", brand, country, "F", i % (2 if brand is None else 10) == 0)
        for brand in (None, "A", "B", "C", "D") for country in ("Brazil", "Japan", None) for i in range(100)
    ]
    fact = spark.createDataFrame(rows, "product_category string, brand string, customer_country string, gender string, is_returned boolean")
    found = segments.high_return_segments(fact).collect()
    assert [tuple(r)[:7] for r in found] == [("brand", None, None, None, None, 300, 150)]
    assert segments.high_return_segments(fact.where("is_returned")).count() == 0
    assert segments.high_return_segments(fact.where("false")).count() == 0
