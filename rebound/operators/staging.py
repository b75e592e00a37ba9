"""The item-level fact table: order items enriched with order, product and
customer attributes.

One fact row per pairing of a kept item with each matching order, product
and customer row. Items with a NULL id are dropped; everything else is kept,
including items whose references match nothing (their attributes are NULL)
and repeated rows or keys on either side (they multiply, as in SQL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.functions.columns import (
    flag_cancelled,
    flag_returned,
    round_money,
    utc_month_start,
)
from rebound.operators.joins import HotKeys, cached_hot_keys, spread_left_join
from rebound.schemas import FACT_COLUMNS, ORDER_ITEMS

JOIN_KEYS = ("order_id", "product_id", "user_id")


def filter_valid_items(order_items: DataFrame) -> DataFrame:
    """Items the fact table keeps: every row whose id is not NULL."""
    return order_items.where(F.col("id").isNotNull())


def item_columns(order_items: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Kept items with the item columns the fact table carries, plus any
    ``extra`` ones, whose names get the prefix ``item_``."""
    return filter_valid_items(order_items).select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "inventory_item_id",
        F.col("status").alias("order_item_status"),
        "product_id",
        F.col("sale_price").alias("_sale_price"),
        "user_id",
        *[F.col(c).alias(f"item_{c}") for c in extra],
    )


def _item_id(items: DataFrame) -> list[str]:
    """The items' id column, under its source or its fact table name."""
    return [c for c in items.columns if c in ("id", "order_item_id")][:1]


def join_orders(items: DataFrame, orders: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add the order's creation and return times (left join on order id)."""
    o = orders.select(
        F.col("order_id").alias("_o_order_id"),
        F.col("created_at").cast("timestamp").alias("order_date"),
        F.col("returned_at").cast("timestamp").alias("returned_date"),
    )
    return spread_left_join(items, o, "order_id", "_o_order_id", hot, _item_id(items))


def join_products(
    items: DataFrame,
    products: DataFrame,
    hot: HotKeys | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Add product name, category, brand and list price (left join on
    product id), plus any ``extra`` product columns under their own names."""
    p = products.select(
        F.col("id").alias("_p_id"),
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        "brand",
        F.col("retail_price").alias("_retail_price"),
        *extra,
    )
    return spread_left_join(items, p, "product_id", "_p_id", hot, _item_id(items))


def join_users(
    items: DataFrame,
    users: DataFrame,
    hot: HotKeys | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Add the customer's names, city, country and gender (left join on the
    item's user id), plus any ``extra`` account columns under their own
    names."""
    u = users.select(
        F.col("id").alias("_u_id"),
        "first_name",
        "last_name",
        F.col("city").alias("customer_city"),
        F.col("country").alias("customer_country"),
        "gender",
        *extra,
    )
    return spread_left_join(items, u, "user_id", "_u_id", hot, _item_id(items))


def project_rename(joined: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Pick, derive and order the 21 fact columns from the joined rows,
    followed by any ``extra`` columns carried through the joins."""
    return joined.select(
        "order_item_id",
        "order_id",
        "inventory_item_id",
        "order_item_status",
        flag_returned("order_item_status").alias("is_returned"),
        flag_cancelled("order_item_status").alias("is_cancelled"),
        "product_id",
        "product_name",
        "product_category",
        "brand",
        round_money("_retail_price").alias("retail_price"),
        round_money("_sale_price").alias("sale_price"),
        "user_id",
        "first_name",
        "last_name",
        "customer_city",
        "customer_country",
        "gender",
        "order_date",
        "returned_date",
        utc_month_start("order_date").alias("order_month"),
        *extra,
    ).select(*FACT_COLUMNS, *extra)


def stg_order_items(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    users: DataFrame,
    *,
    hot_keys: dict[str, HotKeys] | None = None,
    detect_skew: bool = True,
    product_extra: Sequence[str] = (),
    user_extra: Sequence[str] = (),
    item_extra: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table from the four source tables.

    ``product_extra``, ``user_extra`` and ``item_extra`` name further product,
    account and item columns to carry after the 21 fact columns (for reports
    by an attribute the fact does not hold); item columns get the prefix
    ``item_``.

    The three lookups are left joins on the item's ``order_id``,
    ``product_id`` and ``user_id``. Join strategy is left to Spark (a side
    small enough by Spark's own size estimate is broadcast, otherwise both
    sides shuffle); hot and NULL keys are spread by ``spread_left_join``.
    ``hot_keys`` may be given; otherwise, with ``detect_skew``, they are
    measured on a sample of the items (``cached_hot_keys``: a footer row
    count and one small aggregate, reused while the input files are the
    same).
    """
    items = item_columns(order_items, item_extra)
    if hot_keys is None:
        hot_keys = cached_hot_keys(items, JOIN_KEYS, source=order_items) if detect_skew else {}
    # Products come last: their texts are the widest columns, and are then not sent along to the other lookups.
    joined = join_orders(items, orders, hot_keys.get("order_id"))
    joined = join_users(joined, users, hot_keys.get("user_id"), user_extra)
    joined = join_products(joined, products, hot_keys.get("product_id"), product_extra)
    return project_rename(joined, [*product_extra, *user_extra, *[f"item_{c}" for c in item_extra]])


def current_order_items(order_items: DataFrame) -> DataFrame:
    """One row per non-NULL item id: its newest version, as a whole row.

    The newest version has the latest of its four times; ties go to the row
    that is greater column by column, NULL below every value. Versions are
    compared map-side, so each task sends one row per item.
    """
    columns = ORDER_ITEMS.fieldNames()
    latest = F.greatest("created_at", "shipped_at", "delivered_at", "returned_at")
    newest = F.max(F.struct(latest.alias("_latest"), *columns)).alias("_row")
    return filter_valid_items(order_items).groupBy("id").agg(newest).select(*[f"_row.{c}" for c in columns])


# -- the building blocks on their own --------------------------------------


def item_flags(order_items: DataFrame) -> DataFrame:
    """Every item row with its id, status and both return flags."""
    return order_items.select(
        F.col("id").alias("order_item_id"),
        F.col("status").alias("order_item_status"),
        flag_returned("status").alias("is_returned"),
        flag_cancelled("status").alias("is_cancelled"),
    )


def items_with_orders(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Kept items and their order's creation and return times."""
    items = item_columns(order_items)
    hot = cached_hot_keys(items, ["order_id"], source=order_items)["order_id"]
    return join_orders(items, orders, hot).select(
        "order_item_id", "order_id", "order_date", "returned_date"
    )


def items_with_products(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Kept items and their product's name, category, brand and list price."""
    items = item_columns(order_items)
    hot = cached_hot_keys(items, ["product_id"], source=order_items)["product_id"]
    return join_products(items, products, hot).select(
        "order_item_id",
        "product_id",
        "product_name",
        "product_category",
        "brand",
        round_money("_retail_price").alias("retail_price"),
    )


def items_with_users(order_items: DataFrame, users: DataFrame) -> DataFrame:
    """Kept items and their customer's names, city, country and gender."""
    items = item_columns(order_items)
    hot = cached_hot_keys(items, ["user_id"], source=order_items)["user_id"]
    return join_users(items, users, hot).select(
        "order_item_id",
        "user_id",
        "first_name",
        "last_name",
        "customer_city",
        "customer_country",
        "gender",
    )
