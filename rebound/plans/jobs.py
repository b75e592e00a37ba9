"""Jobs: each reads a folder of source tables and returns a DataFrame.

Every job takes ``(spark, source_dir)``; ``source_dir`` holds the shop's
four tables (see ``rebound.plans.warehouse``). Jobs that store a table write
it through the source folder's table store, replacing the previous version
only once the write has succeeded, and return the stored table as read
back. The other jobs return a lazy DataFrame; nothing runs until the caller
acts on it.

Jobs that report on the fact table build it within the same plan, so
Catalyst prunes every column the report does not need, down to the Parquet
scans. The joins themselves stay, since a repeated key multiplies items.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rebound.operators import accounts, customers, marts, models, outlook, pairs, quality, reports, restocking, segments, staging
from rebound.plans import increment, refresh
from rebound.plans.warehouse import read_sources, source_fingerprint, source_store
from rebound.schemas import FACT_PARTITION_COLUMN, FACT_TABLE, RAW_TABLES, SOURCE_SCHEMAS
from rebound.sources import csv_io, layout
from rebound.sources.store import TableStore


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table of ``source_dir``'s tables.

    When the source folder's store holds a fact table committed from these
    very input files (same fingerprint), that stored table is read: the same
    rows, from one pruned columnar scan instead of three joins. Otherwise
    the fact is built from the sources within the caller's plan.
    """
    s = read_sources(spark, source_dir)
    stored = source_store(spark, source_dir).current(FACT_TABLE)
    if stored is not None and f"-{source_fingerprint(s)}-" in f"-{stored.run_id}-":
        return layout.read_fact(spark, stored.path)
    return staging.stg_order_items(s["order_items"], s["customer_orders"], s["products"], s["users"])


def _store_mart(spark: SparkSession, source_dir: str, name: str, min_items: int = 10) -> DataFrame:
    """Build one of the four marts from the sources, store it as the current
    version of ``name`` (unsorted: a stored table promises no order) and
    return it as read back, in the mart's order."""
    mart = marts.unordered_mart(name, build_fact(spark, source_dir), min_items)
    entry = source_store(spark, source_dir).save(mart, name)
    return marts.MART_ORDER[name](spark.read.parquet(entry.path))


# -- building blocks of the fact table ------------------------------------


def filter_valid_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items with a non-NULL id, every column."""
    return staging.filter_valid_items(read_sources(spark, source_dir)["order_items"])


def flag_returned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item's id, status and exact-match return flag."""
    flags = staging.item_flags(read_sources(spark, source_dir)["order_items"])
    return flags.select("order_item_id", "order_item_status", "is_returned")


def flag_cancelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item's id, status and exact-match cancellation flag."""
    flags = staging.item_flags(read_sources(spark, source_dir)["order_items"])
    return flags.select("order_item_id", "order_item_status", "is_cancelled")


def join_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept items left-joined to their orders."""
    s = read_sources(spark, source_dir)
    return staging.items_with_orders(s["order_items"], s["customer_orders"])


def join_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept items left-joined to their products."""
    s = read_sources(spark, source_dir)
    return staging.items_with_products(s["order_items"], s["products"])


def join_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept items left-joined to their customers' accounts."""
    s = read_sources(spark, source_dir)
    return staging.items_with_users(s["order_items"], s["users"])


# -- the fact table and the four stored marts ----------------------------


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table and store it partitioned by order month and
    sorted by category and country; returns the stored table."""
    store = source_store(spark, source_dir)
    s = read_sources(spark, source_dir)
    fact = staging.stg_order_items(s["order_items"], s["customer_orders"], s["products"], s["users"])
    entry = store.save(
        layout.clustered_fact(fact),
        FACT_TABLE,
        partition_by=[FACT_PARTITION_COLUMN],
        options=layout.write_options(),
        label=f"fact-{source_fingerprint(s)}",
    )
    return layout.read_fact(spark, entry.path)


def return_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate per order month; stored as ``mart.return_trends``."""
    return _store_mart(spark, source_dir, "mart.return_trends")


def returns_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate, revenue lost and mean price per category; stored as
    ``mart.returns_by_category``."""
    return _store_mart(spark, source_dir, "mart.returns_by_category")


def high_return_skus(spark: SparkSession, source_dir: str, min_items: int = 10) -> DataFrame:
    """Return rate and revenue lost per product with at least ``min_items``
    items; stored as ``mart.high_return_skus``."""
    return _store_mart(spark, source_dir, "mart.high_return_skus", min_items)


def top_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate and revenue lost per customer with a return; stored as
    ``mart.top_returning_customers``."""
    return _store_mart(spark, source_dir, "mart.top_returning_customers")


# -- further reports over the fact table ---------------------------------


def returns_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate, revenue lost and mean price per customer country."""
    return marts.returns_by_country(build_fact(spark, source_dir))


def returns_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate, revenue lost and mean price per product brand."""
    return marts.returns_by_brand(build_fact(spark, source_dir))


def _fact_with_product(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    """Fact rows built in-plan with one more product column carried through
    the product join (the stored fact table does not hold it)."""
    s = read_sources(spark, source_dir)
    return staging.stg_order_items(
        s["order_items"], s["customer_orders"], s["products"], s["users"], product_extra=[column]
    )


def _fact_with_user(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    """Fact rows built in-plan with one more account column carried through
    the account join."""
    s = read_sources(spark, source_dir)
    return staging.stg_order_items(
        s["order_items"], s["customer_orders"], s["products"], s["users"], user_extra=[column]
    )


def returns_by_traffic_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate, revenue lost and mean price per account traffic source."""
    return marts.returns_by_traffic_source(_fact_with_user(spark, source_dir, "traffic_source"))


def returns_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate, revenue lost and mean price per ten-year customer age band."""
    return marts.returns_by_age_band(_fact_with_user(spark, source_dir, "age"))


def returns_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate, revenue lost and mean price per product department."""
    return marts.returns_by_department(_fact_with_product(spark, source_dir, "department"))


def returns_by_distribution_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate, revenue lost and mean price per product shipping centre."""
    fact = _fact_with_product(spark, source_dir, "distribution_center_id")
    return marts.returns_by_distribution_center(fact)


def returns_by_category_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate, revenue lost and mean price per (category, country) pair."""
    return marts.returns_by_category_country(build_fact(spark, source_dir))


def category_month_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly return rate for each product category."""
    return marts.category_month_trend(build_fact(spark, source_dir))


def country_month_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly return rate for each customer country."""
    return marts.country_month_trend(build_fact(spark, source_dir))


def revenue_lost_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lost to returns per order month, with the month's counts."""
    return marts.revenue_lost_trend(build_fact(spark, source_dir))


def return_delay_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long returns trail their orders, per order month."""
    return marts.return_delay_by_month(build_fact(spark, source_dir))


def return_flag_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month, items whose return flag and order return time disagree."""
    return marts.return_flag_conflicts(build_fact(spark, source_dir))


def return_rate_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of the return rate, in percentage points."""
    return reports.return_rate_change(marts.return_trends(build_fact(spark, source_dir)))


def category_rate_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of each category's return rate."""
    return reports.category_rate_change(marts.category_month_trend(build_fact(spark, source_dir)))


def category_rate_vs_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's rank by return rate against its rank by revenue lost."""
    return reports.category_rate_vs_loss(marts.returns_by_category(build_fact(spark, source_dir)))


def top_loss_skus(spark: SparkSession, source_dir: str, k: int = 10, min_items: int = 10) -> DataFrame:
    """The ``k`` products (with ``min_items`` items) losing the most revenue to returns."""
    return reports.top_loss_skus(marts.high_return_skus(build_fact(spark, source_dir), min_items), k)


def top_loss_skus_per_category(
    spark: SparkSession, source_dir: str, k: int = 5, min_items: int = 10
) -> DataFrame:
    """Within each category, the ``k`` products losing the most revenue."""
    return reports.top_loss_skus_per_category(build_fact(spark, source_dir), k, min_items)


def top_customers_by_returns(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most returned items."""
    return reports.top_customers_by_returns(marts.top_returning_customers(build_fact(spark, source_dir)), k)


def unusual_returners(
    spark: SparkSession, source_dir: str, min_items: int = 5, z: float = 2.0
) -> DataFrame:
    """Customers whose returns are improbably many; writes nothing."""
    customers = marts.customer_returns(build_fact(spark, source_dir))
    return reports.unusual_returners(customers, reports.overall_return_rate(customers), min_items, z)


def repurchase_after_return(spark: SparkSession, source_dir: str, window_days: int = 180) -> DataFrame:
    """Whether customers who return from their first order buy again less often."""
    return reports.repurchase_after_return(build_fact(spark, source_dir), window_days)


def current_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of every order item, so that no sale counts twice."""
    return staging.current_order_items(read_sources(spark, source_dir)["order_items"])


# -- outlook: what is still to come, and why rates move -------------------


def _fact_with_item_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows built in-plan with the item's own return time, ``item_returned_at``."""
    s = read_sources(spark, source_dir)
    return staging.stg_order_items(
        s["order_items"], s["customer_orders"], s["products"], s["users"], item_extra=["returned_at"]
    )


def item_return_delay_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to return per order month, by each item's own return time."""
    return outlook.item_return_delay_by_month(_fact_with_item_return(spark, source_dir))


def return_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of days to return over a rolling year.

    Stores one small summary per order month as ``summary.return_delays`` and
    answers every window from these alone.
    """
    summaries = outlook.delay_summaries(_fact_with_item_return(spark, source_dir))
    entry = source_store(spark, source_dir).save(summaries, "summary.return_delays")
    return outlook.rolling_delay_quantiles(spark.read.parquet(entry.path))


def return_rate_projection(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2026, 1, 1)
) -> DataFrame:
    """The return rate each order month will end with, as far as known on ``as_of``."""
    return outlook.return_rate_projection(_fact_with_item_return(spark, source_dir), as_of)


def return_delay_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, median and 90th percentile of days from order to return per product category."""
    return restocking.return_delay_by_category(_fact_with_item_return(spark, source_dir))


def returned_stock_forecast(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 10, 1)
) -> DataFrame:
    """Expected returns of each product in each of the eight weeks from ``as_of``."""
    return restocking.returned_stock_forecast(_fact_with_item_return(spark, source_dir), as_of)


def high_return_segments(
    spark: SparkSession, source_dir: str, min_items: int = 10, min_score: float = 3.0
) -> DataFrame:
    """Combinations of category, brand, country and gender that come back unusually often."""
    return segments.high_return_segments(build_fact(spark, source_dir), min_items, min_score)


def return_rate_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each monthly change of the return rate, split into rate and mix effects by category."""
    return outlook.return_rate_drivers(marts.category_month_trend(build_fact(spark, source_dir)))


def return_rate_breaks(spark: SparkSession, source_dir: str, min_items: int = 10) -> DataFrame:
    """Per product the day from which it came back more often than before."""
    return outlook.return_rate_breaks(build_fact(spark, source_dir), min_items)


def customer_history_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the return rate its customer had just before placing it."""
    return customers.customer_history_as_of(_fact_with_item_return(spark, source_dir))


def likely_same_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that probably belong to one person, with the person's smallest account id."""
    return accounts.likely_same_customer(read_sources(spark, source_dir)["users"])


def products_returned_together(spark: SparkSession, source_dir: str, min_support: int = 3) -> DataFrame:
    """Pairs of products that come back together more often than pairs usually do."""
    return pairs.products_returned_together(build_fact(spark, source_dir), min_support)


def return_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of being returned for every item still under way."""
    return models.return_risk_scores(build_fact(spark, source_dir))


def fair_sku_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product's return rate, blended with what is typical of the catalogue."""
    return models.fair_sku_rates(build_fact(spark, source_dir))


# -- data quality over the sources ---------------------------------------


def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality violation counts over the four source tables."""
    s = read_sources(spark, source_dir)
    return quality.audit_sources(s["order_items"], s["customer_orders"], s["products"], s["users"])


def duplicate_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one source row, copies told from versions."""
    return quality.duplicate_source_keys(read_sources(spark, source_dir))


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose order, product or customer reference matches nothing."""
    s = read_sources(spark, source_dir)
    return quality.orphan_order_items(s["order_items"], s["customer_orders"], s["products"], s["users"])


def status_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item status texts that are not an exact known status, with their likely meaning."""
    return quality.status_variants(read_sources(spark, source_dir)["order_items"])


# -- landing files, raw tables and stored-fact scans ---------------------


def export_source_csv(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export the four tables as CSV shards into a new landing folder (under
    ``root``, if given) and record it as the current landing export; returns
    rows per table."""
    store = source_store(spark, source_dir, root)
    export = export_landing(spark, source_dir, store)
    return export.as_dataframe(spark)


def export_landing(
    spark: SparkSession, source_dir: str, store: TableStore, names: Iterable[str] = tuple(SOURCE_SCHEMAS)
) -> csv_io.Export:
    """Export the named tables, by default all four, into a new landing folder and record it."""
    sources = read_sources(spark, source_dir)
    root = store.new_folder("landing")
    export = csv_io.export_tables({name: sources[name] for name in names}, root)
    store.append_log(
        [(f"landing.{n}", export.folders[n], export.row_counts[n]) for n in export.folders],
        run_id=f"export-{source_fingerprint(sources)}-" + root.rsplit("/", 1)[-1],
    )
    return export


def ensure_landing(spark: SparkSession, source_dir: str, names: Iterable[str] = tuple(SOURCE_SCHEMAS)) -> dict[str, str]:
    """The current landing folders of the named tables, by default all four.

    Tables that were not exported from these very input files are exported first; the others stay.
    """
    store = source_store(spark, source_dir)
    marker = f"-{source_fingerprint(read_sources(spark, source_dir))}-"
    entries = store.current_many(f"landing.{name}" for name in names)
    folders = {e.table_name.removeprefix("landing."): e.path for e in entries.values() if marker in e.run_id}
    missing = [name for name in names if name not in folders]
    return folders | export_landing(spark, source_dir, store, missing).folders if missing else folders


def ensure_fact_table(spark: SparkSession, source_dir: str) -> str:
    """The path of a stored fact table built from these very input files,
    building and storing one first if there is none."""
    stored = source_store(spark, source_dir).current(FACT_TABLE)
    fingerprint = source_fingerprint(read_sources(spark, source_dir))
    if stored is None or f"-{fingerprint}-" not in f"-{stored.run_id}-":
        stg_order_items(spark, source_dir)
        stored = source_store(spark, source_dir).current(FACT_TABLE)
    return stored.path


def current_landing(store: TableStore) -> dict[str, str]:
    """The folders of the newest recorded landing export."""
    entries = store.current_many(f"landing.{name}" for name in SOURCE_SCHEMAS)
    folders = {}
    for name in SOURCE_SCHEMAS:
        entry = entries.get(f"landing.{name}")
        if entry is None:
            raise LookupError(f"no landing export of {name} under {store.root}")
        folders[name] = entry.path
    return folders


def load_raw_table(spark: SparkSession, store: TableStore, table: str, folder: str) -> DataFrame:
    """Load one exported CSV folder into its raw table and store it;
    returns the stored table."""
    loaded = csv_io.load_csv(spark, folder, SOURCE_SCHEMAS[table])
    entry = store.save(loaded, RAW_TABLES[table])
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(entry.path)


def load_landing_table(spark: SparkSession, source_dir: str, table: str, root: str | None = None) -> DataFrame:
    """Load the current landing export of ``table`` into its raw table."""
    store = source_store(spark, source_dir, root)
    return load_raw_table(spark, store, table, current_landing(store)[table])


def validate_landing_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the current landing export's four folders; loads and writes
    nothing."""
    store = source_store(spark, source_dir)
    return csv_io.validate_landing(spark, current_landing(store), SOURCE_SCHEMAS)


def stored_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current stored fact table of ``source_dir``."""
    return refresh.read_table(source_store(spark, source_dir), FACT_TABLE)


def fact_month_scan(
    spark: SparkSession,
    source_dir: str,
    start_month: dt.date | str = "2024-01-01",
    end_month: dt.date | str = "2024-03-01",
) -> DataFrame:
    """Stored fact rows of the order months from ``start_month`` to
    ``end_month``; only those months' folders are read."""
    return layout.fact_month_scan(stored_fact(spark, source_dir), start_month, end_month)


def fact_category_country_scan(
    spark: SparkSession, source_dir: str, category: str = "Tops", country: str = "Brazil"
) -> DataFrame:
    """Stored fact rows of one category and country; files whose min/max
    exclude the pair are skipped."""
    return layout.fact_category_country_scan(stored_fact(spark, source_dir), category, country)


def full_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild everything from the sources, under ``root`` if given; see
    ``refresh.full_refresh``."""
    return refresh.full_refresh(spark, read_sources(spark, source_dir), source_store(spark, source_dir, root))


def incremental_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored fact table and marts up to date, rewriting only the
    order months that changed; see ``rebound.plans.increment``."""
    store = source_store(spark, source_dir, root)
    return increment.incremental_refresh(spark, read_sources(spark, source_dir), store)


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the four marts from the stored fact table alone."""
    return refresh.refresh_marts(spark, source_store(spark, source_dir))
