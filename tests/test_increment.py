"""Incremental refresh: equals a rebuild, touches only changed months and survives failures."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from rebound.plans import increment, refresh
from rebound.plans.warehouse import read_sources
from rebound.schemas import FACT, FACT_TABLE, MART_TABLES
from tests.conftest import data_dir


def _rows(store):
    return {name: Counter(map(tuple, refresh.read_table(store, name).collect())) for name in [FACT_TABLE, *MART_TABLES]}


def _files(store):
    """Files behind each month of the current fact table."""
    rows = refresh.current_fact(store).select("order_month", F.input_file_name().alias("file")).distinct()
    files = {}
    for r in rows.collect():
        files.setdefault(r.order_month, set()).add(r.file)
    return files


@pytest.fixture(scope="module")
def newest(spark):
    return read_sources(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def earlier(newest):
    """The same shop two months before: later orders are missing, and so are the returns that came since."""
    cutoff = F.lit("2025-11-01 00:00:00 UTC").cast("timestamp")
    known = F.coalesce(F.col("created_at") < cutoff, F.lit(True))
    late = F.coalesce(F.col("returned_at") >= cutoff, F.lit(False))
    open_again = {"status": F.when(late, "Shipped").otherwise(F.col("status")), "returned_at": F.when(~late, F.col("returned_at"))}
    return newest | {
        "order_items": newest["order_items"].where(known).withColumns(open_again),
        "customer_orders": newest["customer_orders"].where(known).withColumn("returned_at", open_again["returned_at"]),
    }


def test_swapped_nulls_change_a_month(spark):
    fact = "SELECT CAST(NULL AS STRING) AS {}, 'x' AS {}"
    first, second = (spark.sql(fact.format(*names)) for names in (("first_name", "last_name"), ("last_name", "first_name")))
    full = lambda df: df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT.fields])
    assert increment.changed_months(full(first), full(second)) == [None]
    assert increment.changed_months(full(first), full(first)) == []
