"""The return models against independent solvers and known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rebound.operators import models
from rebound.plans import jobs
from tests.conftest import data_dir

SALES = "order_item_id long, order_id long, user_id long, order_item_status string, product_category string, brand string, customer_country string, gender string"


def newton(cells, outcomes, penalty=0.0005):
    """Weights by value of each feature, and the intercept, at the exact minimum."""
    columns = {v: i + 1 for i, v in enumerate(sorted({(i, v) for cell in cells for i, v in enumerate(cell)}, key=str))}
    x = np.zeros((len(cells), len(columns) + 1))
    x[:, 0] = 1
    for row, cell in enumerate(cells):
        x[row, [columns[i, v] for i, v in enumerate(cell)]] = 1
    y, w = np.array(outcomes, float), np.zeros(x.shape[1])
    ridge = np.full(len(w), 2 * penalty)
    ridge[0] = 0
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge + 1e-14), x.T @ (p - y) / len(y) + ridge * w)
    return lambda cell: 1 / (1 + math.exp(-w[0] - sum(w[columns[i, v]] for i, v in enumerate(cell) if (i, v) in columns)))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_risk_scores_are_at_the_minimum(spark, folder):
    fact = jobs.build_fact(spark, data_dir(folder)).toPandas()
    fact = fact.astype(object).where(fact.notna(), None)
    cell = lambda r: tuple(r[f] for f in models.RISK_FEATURES)
    finished = fact[fact.order_item_status.isin(["Complete", "Returned"])]
    exact = newton([cell(r) for _, r in finished.iterrows()], finished.order_item_status == "Returned")
    open_items = fact[fact.order_item_status.isin(["Shipped", "Processing"])]
    want = sorted((r.order_item_id, r.order_id or 0, exact(cell(r))) for _, r in open_items.iterrows())
    found = sorted((r.order_item_id, r.order_id or 0, r.return_probability) for r in jobs.return_risk_scores(spark, data_dir(folder)).collect())
    assert [f[:2] for f in found] == [w[:2] for w in want]
    assert all(math.isclose(f[2], w[2], rel_tol=1e-3) for f, w in zip(found, want, strict=True))
    assert math.isclose(np.mean([exact(cell(r)) for _, r in finished.iterrows()]), np.mean(finished.order_item_status == "Returned"), rel_tol=1e-6)


@pytest.mark.parametrize(("statuses", "expected"), [(["Returned"] * 2, 1.0), (["Complete"] * 2, 0.0), (["returned", None, "Cancelled"], None)])
def test_risk_without_two_outcomes(spark, statuses, expected):
    rows = [(i, 1, 1, s, "Tops", None, "France", "F") for i, s in enumerate([*statuses, "Shipped", "Processing"])]
    found = models.return_risk_scores(spark.createDataFrame(rows, SALES)).collect()
    assert [r.return_probability for r in found] == [expected] * 2


def test_risk_fit_starts_no_idle_tasks(spark):
    rows = [(i, 1, 1, ("Returned", "Complete", "Shipped")[i % 3], "Tops", f"b{i * i % 17}", "France", "F") for i in range(90)]
    spark.sparkContext.setJobGroup("risk fit", "")
    try:
        models.return_risk_scores(spark.createDataFrame(rows, SALES))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status, store = spark.sparkContext.statusTracker(), spark.sparkContext._jsc.sc().statusStore()
    jobs_run = [status.getJobInfo(job).stageIds for job in status.getJobIdsForGroup("risk fit")]
    assert np.median([sum(store.lastStageAttempt(s).numCompleteTasks() for s in stages) for stages in jobs_run]) == 1


def test_log_rising_equals_sums_of_logarithms():
    for x in (1e-6, 0.3, 1.0, 7.5, 123.4, 9e4):
        found = models.log_rising(x, np.array([1.0, 2.0, 50.0]))
        assert np.allclose(found, [sum(math.log(x + j) for j in range(m)) for m in (1, 2, 50)], rtol=1e-11, atol=1e-11)


def histograms(n, r):
    return [np.array(np.unique(x[x > 0], return_counts=True), float) for x in (r, n - r, n)]


def test_fit_recovers_a_known_prior():
    dice = np.random.default_rng(3)
    n = dice.integers(1, 200, 20_000)
    r = dice.binomial(n, dice.beta(2.0, 14.0, len(n)))
    a, b = models.fit_beta(*histograms(n, r))
    assert math.isclose(a, 2, rel_tol=0.05) and math.isclose(b, 14, rel_tol=0.05)


def test_fit_at_its_bounds():
    even = np.full(500, 10)
    a, b = models.fit_beta(*histograms(even, np.full(500, 3)))  # less spread than any beta allows
    assert math.isclose(a + b, 100_000, rel_tol=1e-3) and math.isclose(a / (a + b), 0.3, rel_tol=1e-3)
    single = np.ones(40, int)
    a, b = models.fit_beta(*histograms(single, np.arange(40) % 4 // 3))  # one sale each says nothing about a + b
    assert math.isclose(a + b, 100_000, rel_tol=1e-3) and math.isclose(a / (a + b), 0.25, rel_tol=1e-3)


def test_fair_rates_lie_between_own_and_typical(spark):
    rows = jobs.fair_sku_rates(spark, data_dir("sf0.01")).collect()
    n, r = (np.array([x[c] for x in rows]) for c in ("total_items", "total_returns"))
    a, b = models.fit_beta(*histograms(n, r))
    typical, own = 100 * a / (a + b), 100 * r / n
    fair = np.array([x.fair_rate_pct for x in rows])
    assert np.allclose(fair, 100 * (r + a) / (n + a + b))
    assert ((np.minimum(own, typical) - 1e-9 <= fair) & (fair <= np.maximum(own, typical) + 1e-9)).all()
    sales = spark.createDataFrame([(1, False), (2, False), (None, True)], "product_id long, is_returned boolean")
    assert [x.fair_rate_pct for x in models.fair_sku_rates(sales).collect()] == [0, 0]
    assert [x.fair_rate_pct for x in models.fair_sku_rates(sales.where("is_returned").fillna(5)).collect()] == [100]
