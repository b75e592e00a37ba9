"""Bring the stored fact table up to the newest sources by rewriting only the order months that changed.

New orders touch the newest months, and late returns a few before them; all others stay as they are. A month
counts as changed if its rows differ as a multiset, whatever the cause, a corrected price or a renamed
product included. Finding out takes one comparison of fingerprints:

1. the fact rows of the sources and the stored ones are each reduced to one count and checksum per month;
2. only the months whose fingerprints differ are built again, joined from the orders of those months, and
   written to a new folder;
3. the four marts are computed from the updated fact table;
4. one commit makes the new months and marts current together.

Files of other months are neither rewritten nor moved. A run that fails or is stopped commits nothing, so
the previous tables stay readable, and a run without changes writes nothing at all. Each increment adds
one folder to what readers combine; ``rebuild`` and the full refresh start anew with a single one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.operators import staging
from rebound.plans.refresh import _mart_steps, _Run, _write, current_fact, month_filter
from rebound.plans.warehouse import source_fingerprint
from rebound.schemas import FACT_COLUMNS, FACT_PARTITION_COLUMN, FACT_TABLE, MART_TABLES
from rebound.sources import layout
from rebound.sources.store import TableStore, _stamp


def _fact(sources: Mapping[str, DataFrame]) -> DataFrame:
    return staging.stg_order_items(sources["order_items"], sources["customer_orders"], sources["products"], sources["users"])


def _write_fact(store: TableStore, fact: DataFrame, path: str) -> int:
    return _write(store, layout.clustered_fact(fact), path, partition_by=[FACT_PARTITION_COLUMN], options=layout.write_options())


def rebuild(spark: SparkSession, sources: Mapping[str, DataFrame], store: TableStore, *, min_items: int = 10) -> DataFrame:
    """Build the whole fact table and the four marts straight from the sources; returns their row counts."""
    run = _Run(store, f"rebuild-{source_fingerprint(sources)}-{_stamp()}", {})
    path = run.steps({FACT_TABLE: lambda path: _write_fact(store, _fact(sources), path)})[FACT_TABLE][0]
    _mart_steps(run, store, layout.read_fact(spark, path), min_items)
    return run.commit([FACT_TABLE, *MART_TABLES])


def month_fingerprints(fact: DataFrame) -> DataFrame:
    """One row per order month: its row count and a checksum that does not depend on row order.

    Spark's hash skips NULLs, so which columns are NULL is hashed too.
    """
    row = F.xxhash64(*FACT_COLUMNS, *[F.isnull(c) for c in FACT_COLUMNS]).cast("decimal(38,0)")
    return fact.groupBy(FACT_PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("checksum"))


def changed_months(stored: DataFrame, newest: DataFrame) -> list[dt.date | None]:
    """The order months whose rows differ between two fact tables; the calendar bounds their number."""
    sides = month_fingerprints(stored).unionByName(month_fingerprints(newest)).groupBy(FACT_PARTITION_COLUMN)
    kinds = sides.agg(F.count(F.lit(1)).alias("sides"), F.count_distinct("rows", "checksum").alias("kinds"))
    return [r[0] for r in kinds.where("sides = 1 OR kinds > 1").select(FACT_PARTITION_COLUMN).collect()]


def fact_of_months(sources: Mapping[str, DataFrame], months: list[dt.date | None]) -> DataFrame:
    """The sources' fact rows of some order months.

    A dated month needs only its own orders, since the filter turns the join with them into an inner one.
    The NULL month holds what no dated order matches, so it is built apart and only if asked for.
    """
    fact = _fact(sources)
    dated = fact.where(F.col(FACT_PARTITION_COLUMN).isin([m for m in months if m is not None]))
    return dated.union(fact.where(F.col(FACT_PARTITION_COLUMN).isNull())) if None in months else dated


def month_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per order month how many rows two fact tables hold and in how many they differ.

    month, rows_before, rows_after, rows_removed and rows_added; equal rows cancel out one for one, and
    months without a difference are absent.
    """
    sides = before.select(*FACT_COLUMNS, F.lit(1).alias("_b"), F.lit(0).alias("_a")).union(after.select(*FACT_COLUMNS, F.lit(0), F.lit(1)))
    rows = sides.groupBy(*FACT_COLUMNS).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    gone, new = (F.greatest(F.col(x) - F.col(y), F.lit(0)) for x, y in (("_b", "_a"), ("_a", "_b")))
    months = rows.groupBy(F.date_format(FACT_PARTITION_COLUMN, "yyyy-MM-dd").alias("month")).agg(
        F.sum("_b").alias("rows_before"), F.sum("_a").alias("rows_after"), F.sum(gone).alias("rows_removed"), F.sum(new).alias("rows_added")
    )
    return months.where("rows_removed + rows_added > 0").orderBy(F.asc_nulls_first("month"))


def incremental_refresh(
    spark: SparkSession, sources: Mapping[str, DataFrame], store: TableStore, *, min_items: int = 10
) -> DataFrame:
    """Update the stored fact table and marts to ``sources``; returns ``month_differences``.

    ``store`` must hold a fact table. Afterwards it and the marts equal their full rebuild.
    """
    before = current_fact(store)
    months = changed_months(before, _fact(sources))
    old = before.where(month_filter(months))
    if not months:
        return month_differences(old, old)
    run = _Run(store, f"increment-{source_fingerprint(sources)}-{_stamp()}", {})
    path = store.new_folder("runs", run.run_id, FACT_TABLE)
    _write_fact(store, fact_of_months(sources, months), path)
    new = layout.read_fact(spark, path)
    _mart_steps(run, store, before.where(~month_filter(months)).union(new), min_items)
    differences = month_differences(old, new)
    rows = differences.collect()
    counts = {r["month"]: r["rows_after"] for r in rows}
    for month in months:
        run.done[f"{FACT_TABLE}/{month or 'NULL'}"] = (path, counts.get(month and str(month), 0))
    run.commit(list(run.done))
    return spark.createDataFrame(rows, differences.schema)
