"""Column names and types of the source, fact and report tables.

Source schemas are used to cast loaded CSV text by column name; the fact and
report schemas are the published shape of what the jobs store.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four source tables, keyed by the name the shop exports them under.
ORDER_ITEMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("inventory_item_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("returned_at", T.TimestampType()),
        T.StructField("sale_price", T.DoubleType()),
    ]
)

CUSTOMER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("returned_at", T.TimestampType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("num_of_item", T.LongType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("retail_price", T.DoubleType()),
        T.StructField("department", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("distribution_center_id", T.LongType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("street_address", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_items": ORDER_ITEMS,
    "customer_orders": CUSTOMER_ORDERS,
    "products": PRODUCTS,
    "users": USERS,
}

# Key column of each source table.
SOURCE_KEYS: dict[str, str] = {
    "order_items": "id",
    "customer_orders": "order_id",
    "products": "id",
    "users": "id",
}

# The item-level fact table, in column order.
FACT = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("inventory_item_id", T.LongType()),
        T.StructField("order_item_status", T.StringType()),
        T.StructField("is_returned", T.BooleanType()),
        T.StructField("is_cancelled", T.BooleanType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("retail_price", T.DoubleType()),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("returned_date", T.TimestampType()),
        T.StructField("order_month", T.DateType()),
    ]
)

FACT_COLUMNS: list[str] = FACT.fieldNames()

# Layout of the stored fact table: one folder per order month, rows sorted
# by the two cluster keys inside each month.
FACT_PARTITION_COLUMN = "order_month"
FACT_CLUSTER_COLUMNS = ["product_category", "customer_country"]

# Stored table names.
RAW_TABLES: dict[str, str] = {
    "order_items": "raw.order_items",
    "customer_orders": "raw.orders",
    "products": "raw.products",
    "users": "raw.users",
}
FACT_TABLE = "staging.stg_order_items"
MART_TABLES = [
    "mart.return_trends",
    "mart.returns_by_category",
    "mart.high_return_skus",
    "mart.top_returning_customers",
]
