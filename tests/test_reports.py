"""Rankings, month-over-month changes, the z-score report and the quality
reports on small hand-built rows, including ties, gaps and NULLs."""

from __future__ import annotations

import math

from rebound.operators import quality, reports

TRENDS = "month string, total_items bigint, returned_items bigint, return_percentage double"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_return_rate_change_skips_absent_months_and_null_month(spark):
    trends = spark.createDataFrame(
        [
            (None, 5, 1, 20.0),
            ("2024-01-01", 10, 3, 30.0),
            ("2024-02-01", 9, 2, 22.22),
            ("2024-05-01", 3, 0, 0.0),
        ],
        TRENDS,
    )
    assert rows(reports.return_rate_change(trends)) == [
        ("2024-01-01", 10, 3, 30.0, None, None),
        ("2024-02-01", 9, 2, 22.22, "2024-01-01", -7.78),
        ("2024-05-01", 3, 0, 0.0, "2024-02-01", -22.22),
    ]


def test_category_rate_change_is_per_category(spark):
    trend = spark.createDataFrame(
        [
            ("2024-01-01", "Tops", 4, 1, 25.0),
            ("2024-03-01", "Tops", 3, 2, 66.67),
            ("2024-01-01", None, 2, 0, 0.0),
            ("2024-02-01", None, 2, 1, 50.0),
            (None, "Tops", 1, 1, 100.0),
        ],
        "month string, product_category string, total_items bigint, returned_items bigint, "
        "return_percentage double",
    )
    assert rows(reports.category_rate_change(trend)) == [
        (None, "2024-01-01", 2, 0, 0.0, None, None),
        (None, "2024-02-01", 2, 1, 50.0, "2024-01-01", 50.0),
        ("Tops", "2024-01-01", 4, 1, 25.0, None, None),
        ("Tops", "2024-03-01", 3, 2, 66.67, "2024-01-01", 41.67),
    ]


def test_category_ranks_share_ties_and_put_null_loss_last(spark):
    cats = spark.createDataFrame(
        [
            ("A", 10, 5, 50.0, 10.0, 1.0),
            ("B", 10, 5, 50.0, 30.0, 1.0),
            ("C", 10, 1, 10.0, None, 1.0),
            (None, 10, 2, 20.0, 30.0, 1.0),
        ],
        "product_category string, total_orders bigint, total_returns bigint, "
        "return_rate_pct double, revenue_lost double, avg_sale_price double",
    )
    got = {r.product_category: (r.rate_rank, r.loss_rank, r.rank_gap) for r in reports.category_rate_vs_loss(cats).collect()}
    assert got == {"A": (1, 3, -2), "B": (1, 1, 0), None: (3, 1, 2), "C": (4, 4, 0)}


SKUS = (
    "product_id bigint, product_name string, total_orders bigint, total_returns bigint, "
    "return_rate_pct double, revenue_lost double"
)


def test_top_loss_skus_ties_and_nulls(spark):
    skus = spark.createDataFrame(
        [
            (3, "c", 10, 1, 10.0, 50.0),
            (2, "b", 10, 1, 10.0, 50.0),
            (2, None, 10, 1, 10.0, 50.0),
            (None, "z", 10, 1, 10.0, 50.0),
            (1, "a", 10, 0, 0.0, None),
            (4, "d", 10, 2, 20.0, 70.0),
        ],
        SKUS,
    )
    got = [(r.product_id, r.product_name) for r in reports.top_loss_skus(skus, 5).collect()]
    assert got == [(4, "d"), (2, "b"), (2, None), (3, "c"), (None, "z")]
    assert reports.top_loss_skus(skus, 100).count() == 6


CUSTOMERS = (
    "user_id bigint, first_name string, last_name string, gender string, total_orders bigint, "
    "total_returns bigint, return_rate_pct double, revenue_lost double"
)


def test_top_customers_by_returns_ties(spark):
    # Invented customer names for the test.
    customers = spark.createDataFrame(
        [
            (5, "Ana", "Li", "F", 10, 3, 30.0, 3.0),
            (5, "Ana", "Li", None, 10, 3, 30.0, 3.0),
            (None, None, None, None, 4, 3, 75.0, None),
            (2, "Bo", "Wu", "M", 10, 4, 40.0, 4.0),
        ],
        CUSTOMERS,
    )
    got = [(r.user_id, r.gender) for r in reports.top_customers_by_returns(customers, 3).collect()]
    assert got == [(2, "M"), (5, "F"), (5, None)]


def test_unusual_returners_matches_formula(spark):
    data = [
        (1, "A", "B", "F", 20, 15, 75.0, 1.0),
        (2, "C", "D", "M", 20, 2, 10.0, 1.0),
        (3, "E", "F", "M", 4, 4, 100.0, 1.0),
        (4, "G", "H", "F", 50, 0, 0.0, 0.0),
        (5, "I", "J", "F", 30, 12, 40.0, 1.0),
    ]
    customers = spark.createDataFrame(data, CUSTOMERS)
    p = sum(d[5] for d in data) / sum(d[4] for d in data)
    expected = {}
    for d in data:
        n, r = d[4], d[5]
        if r > 0 and n >= 5:
            z = (r - n * p) / math.sqrt(n * p * (1 - p))
            if z >= 2.0:
                expected[d[0]] = z
    got = {r.user_id: r.z_score for r in reports.unusual_returners(customers, p, 5, 2.0).collect()}
    assert got.keys() == expected.keys() and expected
    for k in got:
        assert math.isclose(got[k], expected[k], rel_tol=1e-12)


def test_unusual_returners_empty_when_no_returns(spark):
    customers = spark.createDataFrame([(1, "A", "B", "F", 20, 3, 15.0, 0.0)], CUSTOMERS)
    assert reports.unusual_returners(customers, 0.0).count() == 0
    assert reports.unusual_returners(customers, 1.0).count() == 0


def test_status_variants_fold_case_and_unicode_space(spark):
    nbsp = "\u00a0"
    items = spark.createDataFrame(
        [
            ("Returned",),
            (" Returned",),
            (f"{nbsp}Returned{nbsp}",),
            ("RETURNED",),
            ("RETURNED",),
            ("Cancelled ",),
            ("Lost",),
            (None,),
        ],
        "status string",
    )
    # Text sorts by its UTF-8 bytes, so the no-break space comes last.
    assert rows(quality.status_variants(items)) == [
        (" Returned", "Returned", 1),
        ("Cancelled ", "Cancelled", 1),
        ("Lost", None, 1),
        ("RETURNED", "Returned", 2),
        (f"{nbsp}Returned{nbsp}", "Returned", 1),
    ]


def test_duplicate_keys_tell_copies_from_versions(spark):
    products = spark.createDataFrame(
        [
            (1, "Tee", 10.0),
            (1, "Tee", 10.0),
            (2, "Cap", 5.0),
            (2, "Cap v2", None),
            (2, "Cap v2", None),
            (3, "Hat", 1.0),
            (None, "x", 1.0),
            (None, "x", 1.0),
        ],
        "id bigint, name string, retail_price double",
    )
    got = sorted(rows(quality.duplicate_source_keys({"products": products})))
    assert got == [("products", 1, 2, 1), ("products", 2, 3, 2)]


def test_orphan_items(spark):
    from collections import Counter

    items = spark.createDataFrame(
        [
            (1, 10, 1, 100),
            (1, 10, 1, 100),
            (2, 99, 1, 100),
            (3, 10, 7, 100),
            (4, 10, 1, 555),
            (5, None, None, None),
            (None, 99, 7, 555),
            (6, 98, 8, 556),
        ],
        "id bigint, order_id bigint, product_id bigint, user_id bigint",
    )
    orders = spark.createDataFrame([(10,), (10,), (None,)], "order_id bigint")
    products = spark.createDataFrame([(1,)], "id bigint")
    users = spark.createDataFrame([(100,)], "id bigint")
    expected = Counter(
        [
            (2, 99, 1, 100, True, False, False),
            (3, 10, 7, 100, False, True, False),
            (4, 10, 1, 555, False, False, True),
            (6, 98, 8, 556, True, True, True),
        ]
    )
    got = quality.orphan_order_items(items, orders, products, users)
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_duplicate_keys_tell_null_columns_apart(spark):
    users = spark.createDataFrame([(1, "x", None), (1, None, "x")], "id bigint, first_name string, last_name string")
    assert rows(quality.duplicate_source_keys({"users": users})) == [("users", 1, 2, 2)]


def test_current_items_keep_the_newest_whole_row(spark):
    import datetime as dt

    from rebound.operators import staging
    from rebound.schemas import ORDER_ITEMS

    t = [dt.datetime(2024, 1, day) for day in range(1, 5)]
    newest = (1, 10, 5, 7, 1, "Returned", t[0], t[1], None, t[3], None)
    tie = (2, 11, 5, 7, 1, "b", t[0], None, None, None, 1.0)
    items = spark.createDataFrame(
        [
            (1, 10, 5, 7, 1, "Shipped", t[0], t[1], t[2], None, 9.0), newest, newest,
            (2, 11, 5, None, 9, "z", t[0], None, None, None, 9.0), tie, (2, 11, 5, 7, 1, "b", t[0], None, None, None, None),
            (None, 12, 5, 7, 1, "b", t[3], None, None, None, 1.0),
        ],
        ORDER_ITEMS,
    )
    current = staging.current_order_items(items)
    assert sorted(rows(current)) == [newest, tie]
    assert sorted(rows(staging.current_order_items(current))) == [newest, tie]


def test_repurchase_after_return(spark):
    import datetime as dt

    t, day = dt.datetime(2024, 1, 31, 23), dt.timedelta(days=1)
    fact = spark.createDataFrame(
        [
            (1, t, False), (1, t, True), (1, t + 180 * day, False),  # returned, and back on the last day
            (2, t, False), (2, t + 181 * day, True),  # back too late
            (3, t + day, True), (3, t + day, True),
            (4, t + 10 * day, False), (4, t + 11 * day, False), (4, t + 12 * day, False),
            (5, t + 200 * day, True),  # the time of this customer is not over
            (None, t, True), (6, None, True),
        ],
        "user_id bigint, order_date timestamp, is_returned boolean",
    )
    assert rows(reports.repurchase_after_return(fact)) == [
        ("2024-01-01", False, 1, 0, 0.0),
        ("2024-01-01", True, 1, 1, 100.0),
        ("2024-02-01", False, 1, 1, 100.0),
        ("2024-02-01", True, 1, 0, 0.0),
    ]


def test_return_delay_by_month(spark):
    import datetime as dt

    from rebound.operators import marts

    t0 = dt.datetime(2024, 1, 10)
    day = dt.timedelta(days=1)
    fact = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), True, t0, t0 + day),
            (dt.date(2024, 1, 1), True, t0, t0 + 2 * day),
            (dt.date(2024, 1, 1), True, t0, None),
            (dt.date(2024, 1, 1), False, t0, t0 + 40 * day),
            (dt.date(2024, 2, 1), True, t0, t0 + 31 * day),
            # A return time before the order time, as dirty data can have.
            (dt.date(2024, 2, 1), True, t0, t0 - dt.timedelta(seconds=432)),
            (None, True, None, t0),
        ],
        "order_month date, is_returned boolean, order_date timestamp, returned_date timestamp",
    )
    assert rows(marts.return_delay_by_month(fact)) == [
        (None, 1, 0, None, None, 0),
        ("2024-01-01", 3, 2, 1.5, 2.0, 0),
        ("2024-02-01", 2, 2, 15.5, 31.0, 1),
    ]


def test_audit_counts_worked_by_hand(spark):
    items = spark.createDataFrame(
        [(1, 10, 1, 1, "5.0"), (1, 10, 1, 1, "5.0"), (2, 11, 9, None, "free"), (None, 12, 1, 7, "NaN"), (3, None, 9, 7, None)],
        "id long, order_id long, product_id long, user_id long, sale_price string",
    )
    orders = spark.createDataFrame([(10, "2024-01-01"), (10, "soon"), (11, None), (None, "2024-01-01")], "order_id long, created_at string")
    products = spark.createDataFrame([(1, 2.0), (2, float("inf")), (3, None)], "id long, retail_price double")
    users = spark.createDataFrame([(1,), (1,), (1,)], "id long")
    found = {(r.table_name, r.check_name): r.violations for r in quality.audit_sources(items, orders, products, users).collect()}
    assert found == {
        ("order_items", "null_id"): 1,  # the fourth row
        ("order_items", "duplicate_id"): 2,  # both rows of item 1
        ("order_items", "unmatched_order_id"): 1,  # order 12; a missing reference is not an unmatched one
        ("order_items", "unmatched_product_id"): 2,  # product 9, twice
        ("order_items", "unmatched_user_id"): 2,  # user 7, twice
        ("order_items", "bad_sale_price"): 2,  # "free" and NaN
        ("customer_orders", "null_id"): 1,
        ("customer_orders", "duplicate_id"): 2,
        ("customer_orders", "bad_created_at"): 1,  # "soon"
        ("products", "null_id"): 0,
        ("products", "duplicate_id"): 0,
        ("products", "bad_retail_price"): 1,  # infinite
        ("users", "null_id"): 0,
        ("users", "duplicate_id"): 3,
    }


def test_top_loss_skus_per_category_worked_by_hand(spark):
    sales = [("Tops", 1, "Tee", True, 5.0), ("Tops", 1, "Tee", False, 5.0), ("Tops", 2, "Shirt", True, 5.0), ("Tops", 2, "Shirt", True, 4.0),
             ("Tops", 3, "Vest", True, 99.0), ("Tops", 4, "Polo", True, 5.0), ("Tops", 4, "Polo", False, 1.0), (None, 5, "Cap", False, 3.0), (None, 5, "Cap", False, 3.0)]
    fact = spark.createDataFrame(sales, "product_category string, product_id long, product_name string, is_returned boolean, sale_price double")
    found = reports.top_loss_skus_per_category(fact, k=2, min_items=2).collect()
    # The vest lost most but sold once only; tee and polo tie at 5.00, and the smaller id ranks first.
    assert [(r.product_category, r.product_id, r.revenue_lost, r.loss_rank) for r in found] == [(None, 5, 0.0, 1), ("Tops", 2, 9.0, 1), ("Tops", 1, 5.0, 2)]
