"""Every report job equals its DuckDB reference SQL, row for row.

Runs over the sf0.01 tables and over the small odd tables, which hold NULL
keys, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from rebound.operators.sql import available, reference_sql
from rebound.plans import jobs
from tests.compare import assert_same, duckdb_rows, spark_rows
from tests.conftest import data_dir

# Reports whose row order is part of what they return.
ORDERED = {
    "return_trends",
    "returns_by_category",
    "high_return_skus",
    "top_returning_customers",
    "return_rate_change",
    "top_loss_skus",
    "top_customers_by_returns",
}

# Reports with doubles that are not rounded; their other columns form a key.
UNROUNDED = {
    "item_return_delay_by_month",
    "return_rate_projection",
    "return_rate_drivers",
    "return_rate_breaks",
    "products_returned_together",
    "return_delay_by_category",
    "returned_stock_forecast",
    "high_return_segments",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    src = data_dir(folder)
    result = spark_rows(getattr(jobs, name)(spark, src))
    expected = duckdb_rows(src, reference_sql(name))
    assert_same(result, expected, ordered=name in ORDERED, unrounded=name in UNROUNDED)
