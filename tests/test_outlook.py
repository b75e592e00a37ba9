"""Outlook reports on rows worked out by hand, and the error of stored delay summaries."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from rebound.operators import customers, outlook
from rebound.plans import jobs
from tests.conftest import data_dir

SALES = "order_month date, order_date timestamp, is_returned boolean, item_returned_at timestamp, product_id long, user_id long, order_id long"


def day(text):
    return dt.datetime.fromisoformat(f"{text}T00:00:00+00:00")


def sale(ordered, returned=None, product=1, user=1, order=1):
    return (day(ordered).date().replace(day=1), day(ordered), returned is not None, day(returned) if returned else None, product, user, order)


def test_projection_of_a_small_triangle(spark):
    rows = [sale("2025-09-05", "2025-09-20"), sale("2025-09-05", "2025-10-20"), sale("2025-09-05", "2025-11-01"), sale("2025-09-05")]  # ages 0, 1, 2
    rows += [sale("2025-10-05", "2025-10-06"), sale("2025-10-05", "2025-11-06"), sale("2025-10-05", "2025-11-07"), sale("2025-10-05")]  # ages 0, 1, 1
    rows += [sale("2025-11-05", "2025-11-06"), sale("2025-11-05"), sale("2025-11-05", "2025-12-01")]  # age 0, and one not yet known
    found = {r.month: (r.total_items, r.known_returns, r.projected_returns) for r in outlook.return_rate_projection(spark.createDataFrame(rows, SALES), dt.date(2025, 12, 1)).collect()}
    # From age 0 to 1 September and October grow from 2 to 5 returns together, from 1 to 2 September from 2 to 3.
    want = {"2025-09-01": (4, 3, 3.0), "2025-10-01": (4, 3, 3 * 3 / 2), "2025-11-01": (3, 1, 5 / 2 * 3 / 2)}
    assert found.keys() == want.keys()
    assert all(found[m][:2] == want[m][:2] and math.isclose(found[m][2], want[m][2]) for m in want)


def test_projection_with_nothing_to_grow(spark):
    rows = [sale("2025-09-05"), sale("2025-10-05"), sale("2025-10-06", "2025-10-05")]  # returned before it was ordered: age 0
    found = outlook.return_rate_projection(spark.createDataFrame(rows, SALES), dt.date(2025, 11, 1)).collect()
    assert [(r.month, r.known_returns, r.projected_returns) for r in found] == [("2025-09-01", 0, 0.0), ("2025-10-01", 1, 1.0)]


def test_drivers_sum_to_the_overall_change(spark):
    trend = spark.createDataFrame(
        [("2025-01-01", "Tops", 80, 8), ("2025-01-01", None, 20, 10), ("2025-03-01", "Tops", 50, 10), ("2025-03-01", "Hats", 50, 5), (None, "Tops", 9, 9)],
        "month string, product_category string, total_items long, returned_items long",
    )
    found = {r.product_category: (r.rate_effect_pp, r.mix_effect_pp) for r in outlook.return_rate_drivers(trend).collect()}
    # The overall rate falls from 18% to 15%. Tops go from 10% to 20% at shares of 0.8 and 0.5.
    want = {"Tops": (0.65 * 10, -0.3 * (15 - 16.5)), None: (0, -0.2 * (50 - 16.5)), "Hats": (0, 0.5 * (10 - 16.5))}
    assert found.keys() == want.keys()
    assert all(np.allclose(found[c], want[c]) for c in want)
    assert math.isclose(sum(map(sum, found.values())), -3)


def test_a_planted_break_is_found_and_steady_products_score_low(spark):
    dice = np.random.default_rng(5)
    first = dt.date(2025, 1, 1)
    rows = []
    for product in range(60):
        for i in range(400):
            ordered = str(first + dt.timedelta(days=i // 4))
            bad_batch = product == 7 and i >= 200
            rows.append(sale(ordered, ordered if dice.random() < (0.5 if bad_batch else 0.1) else None, product))
    found = {r.product_id: r for r in outlook.return_rate_breaks(spark.createDataFrame(rows, SALES)).collect()}
    assert abs((found[7].break_day - dt.date(2025, 2, 20)).days) <= 3
    assert found[7].score > 3 * max(r.score for p, r in found.items() if p != 7)
    # False alarms: the best of some hundred splits passes 12 for few of the steady products.
    assert sum(r.score > 12 for p, r in found.items() if p != 7) <= 3


def test_history_knows_only_the_past(spark):
    rows = [sale("2025-01-01", "2025-01-10", order=1), sale("2025-01-01", order=1), sale("2025-01-05", order=2), sale("2025-01-10", order=3), sale("2025-01-11", order=4), sale("2025-01-11", user=None)]
    found = customers.customer_history_as_of(spark.createDataFrame(rows, SALES)).collect()
    # The return of the 10th is not yet known to the order placed at that very moment.
    assert {r.order_id: tuple(r)[3:] for r in found} == {1: (0, 0, None), 2: (2, 0, 0.0), 3: (3, 0, 0.0), 4: (4, 1, 25.0)}
    earlier = customers.customer_history_as_of(spark.createDataFrame(rows[:3], SALES)).collect()
    assert Counter(map(tuple, earlier)) <= Counter(map(tuple, found))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantiles_from_summaries_stay_within_their_error(spark, folder):
    fact = jobs._fact_with_item_return(spark, data_dir(folder)).where("order_month IS NOT NULL").toPandas()
    fact["days"] = ((fact.item_returned_at - fact.order_date).dt.total_seconds() / 86400).where(fact.is_returned)
    number = fact.order_month.map(lambda d: d.year * 12 + d.month)
    rows = jobs.return_delay_quantiles(spark, data_dir(folder)).collect()
    assert [r.month for r in rows] == sorted({str(m) for m in fact.order_month})
    for r in rows:
        end = int(r.month[:4]) * 12 + int(r.month[5:7])
        days = fact.days[(number > end - 12) & (number <= end)].dropna()
        assert r.dated_returns == len(days)
        for q, value in ((0.5, r.median_delay_days), (0.9, r.p90_delay_days)):
            assert (value is None) == (len(days) == 0)
            if len(days):
                assert (days <= value + 1e-6).mean() >= q - 0.01 and (days >= value - 1e-6).mean() >= 0.99 - q
