"""The fact table and the marts on a small shop with known answers
(see ``tests/shop_fixture.py``)."""

from __future__ import annotations

import datetime as dt

import pytest

from rebound.operators import marts, staging


@pytest.fixture()
def fact(tables):
    return staging.stg_order_items(*tables)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact_rows_and_flags(fact):
    got = fact.collect()
    assert len(got) == 23
    assert sum(r.is_returned for r in got) == 6
    assert sum(r.is_cancelled for r in got) == 1
    by_id = {r.order_item_id: r for r in got}
    assert by_id[11].sale_price == 10.0
    assert by_id[23].sale_price == 3.13
    assert by_id[20].is_returned is False
    assert by_id[21].is_returned is False and by_id[21].is_cancelled is False
    assert by_id[22].product_name is None and by_id[22].order_month is None
    assert by_id[22].product_id == 97 and by_id[22].user_id == 98
    assert by_id[1].retail_price == 120.0
    assert by_id[1].order_month == dt.date(2024, 1, 1)
    assert by_id[11].order_month == dt.date(2024, 2, 1)
    assert by_id[20].order_month == dt.date(2024, 4, 1)
    assert by_id[1].order_date == dt.datetime(2024, 1, 31, 23, 59, 59, 999999)


def test_fact_columns(fact):
    from rebound.schemas import FACT

    assert fact.schema.simpleString() == FACT.simpleString()


def test_return_trends(fact):
    assert rows(marts.return_trends(fact)) == [
        (None, 1, 1, 100.0),
        ("2024-01-01", 10, 3, 30.0),
        ("2024-02-01", 9, 2, 22.22),
        ("2024-04-01", 3, 0, 0.0),
    ]


def test_returns_by_category(fact):
    assert rows(marts.returns_by_category(fact)) == [
        (None, 2, 1, 50.0, 0.0, 3.13),
        ("Outerwear", 10, 3, 30.0, 300.0, 100.0),
        ("Tops", 11, 2, 18.18, 20.0, 17.55),
    ]


def test_high_return_skus(fact):
    assert rows(marts.high_return_skus(fact)) == [(1, "Jacket", 10, 3, 30.0, 300.0)]


def test_top_returning_customers(fact):
    assert rows(marts.top_returning_customers(fact)) == [
        (98, None, None, None, 1, 1, 100.0, None),
        (1, "Alex", "Kim", "F", 10, 3, 30.0, 300.0),
        (2, "Alex", "Kim", "F", 9, 2, 22.22, 20.0),
    ]


def test_duplicate_product_multiplies_items(spark, tables):
    items, orders, products, users = tables
    doubled = products.unionByName(products.where("id = 2"))
    fact = staging.stg_order_items(items, orders, doubled, users)
    assert fact.count() == 32
    assert (2, "Tee", 18, 4, 22.22, 40.0) in rows(marts.high_return_skus(fact))


def test_four_marts_in_one_pass_equal_separate_marts(fact):
    groups = marts.four_mart_groups(fact)
    split = marts.split_mart_groups(groups)
    separate = {
        "mart.return_trends": marts.return_trends(fact),
        "mart.returns_by_category": marts.returns_by_category(fact),
        "mart.high_return_skus": marts.high_return_skus(fact),
        "mart.top_returning_customers": marts.top_returning_customers(fact),
    }
    for name, df in split.items():
        assert rows(marts.MART_ORDER[name](df)) == rows(separate[name]), name


def test_result_does_not_depend_on_partitioning(spark, tables):
    items, orders, products, users = tables
    a = rows(marts.returns_by_category(staging.stg_order_items(items, orders, products, users)))
    b = rows(
        marts.returns_by_category(
            staging.stg_order_items(items.repartition(5), orders.repartition(3), products, users)
        )
    )
    assert a == b
