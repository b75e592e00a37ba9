"""A small shop with known answers, shared by several test modules.

Prices and times arrive as text so that the casts run. The rows cover
items counted instead of orders, rounding before summing, a status that
differs only by case, a NULL status and price, references that match
nothing, an exact half cent, month boundaries given in another time zone,
the 9-versus-10 item threshold and a dropped NULL-id item.
"""

from __future__ import annotations

ITEMS = (
    [(i, 10, 1, 1, i, "Returned", "100.00") for i in range(1, 4)]
    + [(i, 10, 1, 1, i, "Complete", "100.00") for i in range(4, 10)]
    + [(10, 10, 1, 1, 10, "Cancelled", "100.00")]
    + [(i, 11, 2, 2, i, "Returned", "10.004") for i in range(11, 13)]
    + [(i, 11, 2, 2, i, "Complete", "20.00") for i in range(13, 20)]
    + [
        (20, 12, 3, 3, 20, "returned", "15.50"),
        (21, 12, 3, 3, 21, None, None),
        (22, 99, 98, 97, 22, "Returned", None),
        (23, 12, 3, 4, 23, "Complete", "3.125"),
        (None, 11, 2, 2, None, "Returned", "500.00"),
    ]
)
ITEM_SCHEMA = (
    "id bigint, order_id bigint, user_id bigint, product_id bigint, "
    "inventory_item_id bigint, status string, sale_price string"
)
ORDERS = [
    (10, "2024-01-31 23:59:59.999999 UTC", "2024-03-05 10:00:00 UTC"),
    (11, "2024-01-31 23:30:00-05:00", None),
    (12, "2024-04-01 00:00:00 UTC", None),
]
ORDER_SCHEMA = "order_id bigint, created_at string, returned_at string"
PRODUCTS = [
    (1, "Jacket", "Outerwear", "Acme", "120.004"),
    (2, "Tee", "Tops", "Acme", "20"),
    (3, "Tee", "Tops", None, "15.5"),
    (4, "Cap", None, "Bolt", "9.99"),
    (5, "Scarf", "Accessories", "Bolt", "30"),
]
PRODUCT_SCHEMA = "id bigint, name string, category string, brand string, retail_price string"
# Invented customer accounts for the test.
USERS = [
    (1, "Alex", "Kim", "Lyon", "France", "F"),
    (2, "Alex", "Kim", "São Paulo", "Brazil", "F"),
    (3, "Sam", "Roe", None, "Japan", "M"),
]
USER_SCHEMA = "id bigint, first_name string, last_name string, city string, country string, gender string"


def shop_tables(spark):
    """The four tables as DataFrames: items, orders, products, users."""
    return (
        spark.createDataFrame(ITEMS, ITEM_SCHEMA),
        spark.createDataFrame(ORDERS, ORDER_SCHEMA),
        spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA),
        spark.createDataFrame(USERS, USER_SCHEMA),
    )
