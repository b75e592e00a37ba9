"""Data-quality reports over the four source tables.

They read and report; nothing is cleaned or changed. Each report is built
from aggregations that combine map-side before their shuffle, so a hot key
(one product with a tenth of all items) costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.functions.columns import KNOWN_STATUSES, trimmed_status
from rebound.schemas import SOURCE_KEYS

# The item references checked against the other tables:
# (item column, referenced table, referenced key column, check name).
ITEM_REFERENCES = [
    ("order_id", "customer_orders", "order_id", "unmatched_order_id"),
    ("product_id", "products", "id", "unmatched_product_id"),
    ("user_id", "users", "id", "unmatched_user_id"),
]

# Value checks: (table, column, check name, type the values must have).
VALUE_CHECKS = [
    ("order_items", "sale_price", "bad_sale_price", "double"),
    ("products", "retail_price", "bad_retail_price", "double"),
    ("customer_orders", "created_at", "bad_created_at", "timestamp"),
]


def is_bad_value(c: Column, current: T.DataType, wanted: str) -> Column:
    """True for a non-NULL value that is not a finite number or a valid time.

    Typed columns can only be bad when they are non-finite doubles; text
    columns are bad when they do not parse as ``wanted``.
    """
    if isinstance(current, T.StringType):
        parsed = c.try_cast(wanted)
        bad = parsed.isNull()
        if wanted == "double":
            bad = bad | F.isnan(parsed) | (F.abs(parsed) == float("inf"))
        return c.isNotNull() & bad
    if isinstance(current, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & (F.isnan(c) | (F.abs(c) == float("inf")))
    return F.lit(False)


def _table_checks(table: str, df: DataFrame) -> DataFrame:
    """``null_id``, ``duplicate_id`` and the value checks of one table, from
    one aggregate per key value (combined map-side, NULL keys one group)."""
    key = F.col(SOURCE_KEYS[table])
    values = [
        (check, is_bad_value(F.col(column), df.schema[column].dataType, wanted))
        for t, column, check, wanted in VALUE_CHECKS
        if t == table
    ]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(bad).alias(check) for check, bad in values]
    )
    n = F.col("_n")
    totals = per_key.agg(
        F.sum(F.when(key.isNull(), n)).alias("null_id"),
        F.sum(F.when(key.isNotNull() & (n > 1), n)).alias("duplicate_id"),
        *[F.sum(check).alias(check) for check, _ in values],
    )
    names = ["null_id", "duplicate_id", *[check for check, _ in values]]
    return _as_rows(table, totals, names)


def _as_rows(table: str, one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn one row of named counts into (table_name, check_name, violations)."""
    cells = [
        F.struct(
            F.lit(n).alias("check_name"),
            F.coalesce(F.col(n), F.lit(0)).cast("long").alias("violations"),
        )
        for n in names
    ]
    return one_row.select(F.explode(F.array(*cells)).alias("c")).select(
        F.lit(table).alias("table_name"), "c.check_name", "c.violations"
    )


def _unmatched_references(items: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Item rows whose non-NULL reference equals no key of its table.

    One pass: every item becomes (reference, id) pairs for its order,
    product and user ids; pairs are counted per value (combined map-side,
    so a hot id becomes one partial row per task) and anti-joined once
    against the referenced tables' keys tagged the same way.
    """
    refs = items.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("ref"), F.col(column).cast("long").alias("value"))
                    for i, (column, _, _, _) in enumerate(ITEM_REFERENCES)
                ]
            )
        ).alias("r")
    ).select("r.ref", "r.value")
    counted = refs.where(F.col("value").isNotNull()).groupBy("ref", "value").count()
    keys = reduce(
        DataFrame.unionByName,
        [
            tables[other].select(
                F.lit(i).alias("_ref"), F.col(other_key).cast("long").alias("_value")
            )
            for i, (_, other, other_key, _) in enumerate(ITEM_REFERENCES)
        ],
    )
    missing = counted.join(
        keys,
        (counted["ref"] == keys["_ref"]) & (counted["value"] == keys["_value"]),
        "left_anti",
    )
    checks = [check for _, _, _, check in ITEM_REFERENCES]
    totals = missing.agg(
        *[F.sum(F.when(F.col("ref") == i, F.col("count"))).alias(c) for i, c in enumerate(checks)]
    )
    return _as_rows("order_items", totals, checks)


def audit_sources(
    order_items: DataFrame, customer_orders: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Count data-quality violations in the four source tables.

    One row per (table_name, check_name), zero counts included, fourteen in
    all: ``null_id`` and ``duplicate_id`` for every table (the key is ``id``,
    or ``order_id`` for orders; every row of a repeated key counts, exact
    copies included), the three unmatched references of order items, and
    the non-finite or unparsable price and time values. Each table is read
    once for its own checks; order items once more for their references,
    and the other tables once more as join keys.
    """
    tables = {
        "order_items": order_items,
        "customer_orders": customer_orders,
        "products": products,
        "users": users,
    }
    parts = [_table_checks(name, df) for name, df in tables.items()]
    parts.append(_unmatched_references(order_items, tables))
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "check_name")


def duplicate_source_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL key value held by more than one row of a source table.

    ``row_count`` is the number of rows with that key and ``version_count``
    the number of distinct whole rows among them (NULLs compare equal), so
    1 means exact copies only. Rows are told apart by a 128-bit hash, so only
    keys and hashes are shuffled, never whole rows.
    """
    parts = []
    for table, df in tables.items():
        key = SOURCE_KEYS[table]
        # Hashes pass over NULLs, so which columns are NULL is hashed as well.
        whole = [*[F.col(c).isNull() for c in df.columns], *df.columns]
        versions = (
            df.where(F.col(key).isNotNull())
            .select(key, F.xxhash64(*whole).alias("_h1"), F.xxhash64(F.lit(1), *whole).alias("_h2"))
            .groupBy(key, "_h1", "_h2")
            .count()
        )
        per_key = versions.groupBy(key).agg(
            F.sum("count").alias("row_count"), F.count(F.lit(1)).alias("version_count")
        )
        parts.append(
            per_key.where(F.col("row_count") > 1).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("long").alias("key_value"),
                F.col("row_count").cast("long"),
                F.col("version_count").cast("long"),
            )
        )
    # Unsorted: at scale the list is large, and a global sort would add a
    # range shuffle that no use of it needs.
    return reduce(DataFrame.unionByName, parts)


def unmatched_values(items: DataFrame, column: str, other: DataFrame, other_key: str) -> DataFrame:
    """Distinct non-NULL values of ``items[column]`` that equal no key of
    ``other``. The distinct is combined map-side, so a hot value costs one
    row per task."""
    values = items.select(F.col(column).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    keys = other.select(F.col(other_key).alias("_k"))
    return values.join(keys, values["_value"] == keys["_k"], "left_anti")


def orphan_order_items(
    order_items: DataFrame,
    customer_orders: DataFrame,
    products: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Quarantine list: items (non-NULL id) with a reference that matches
    nothing. One output row per such input row, repeats kept; each
    ``missing_*`` flag is true when that key is non-NULL and unmatched.

    For each reference the distinct unmatched values are found first and then
    left-joined to the items. How to join is left to adaptive execution, which
    sees how many values there are and splits keys that hold many items.
    """
    items = order_items.where(F.col("id").isNotNull()).select(
        F.col("id").alias("order_item_id"), "order_id", "product_id", "user_id"
    )
    source, flags = items, []
    others = {"customer_orders": customer_orders, "products": products, "users": users}
    for column, other, other_key, _ in ITEM_REFERENCES:
        missing = unmatched_values(source, column, others[other], other_key).select(
            F.col("_value").alias(f"_m_{column}")
        )
        items = items.join(missing, F.col(column) == F.col(f"_m_{column}"), "left")
        flags.append(F.col(f"_m_{column}").isNotNull().alias("missing_" + column.replace("_id", "")))
    out = items.select("order_item_id", "order_id", "product_id", "user_id", *flags)
    return out.where(F.col("missing_order") | F.col("missing_product") | F.col("missing_user"))


def canonical_status(status: Column | str) -> Column:
    """The known status a text probably means: equal after trimming Unicode
    white space and ignoring case; NULL when none matches."""
    folded = F.lower(trimmed_status(status))
    out = F.lit(None).cast("string")
    for known in reversed(KNOWN_STATUSES):
        out = F.when(folded == F.lit(known.lower()), F.lit(known)).otherwise(out)
    return out


def status_variants(order_items: DataFrame) -> DataFrame:
    """Status texts that are not exactly a known status, with the status
    they probably mean and how many rows carry them (all rows counted)."""
    s = F.col("status")
    counts = (
        order_items.where(s.isNotNull() & ~s.isin(KNOWN_STATUSES))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )
    return counts.select("status", canonical_status("status").alias("canonical"), "item_count").orderBy(
        "status"
    )
