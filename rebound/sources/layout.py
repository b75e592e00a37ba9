"""Physical layout of the stored fact table, and the scans it serves.

The fact table is stored as Parquet partitioned by ``order_month`` (one
folder per month, plus one for the NULL month), with rows sorted by
``product_category`` then ``customer_country`` inside every file:

* a filter on a month range lists and reads only those months' folders
  (``PartitionFilters`` in the plan);
* a filter on category and country is pushed into the Parquet reader
  (``PushedFilters``), which skips every row group, and so every file,
  whose stored min/max range excludes the pair.

Rows are range-partitioned on (month, category, country, spread) before the
write, so each task writes a contiguous slice of that order: about one file
per task, each covering a narrow key range, which keeps min/max ranges
tight. ``spread`` are the row's ids, which let the range partitioner cut a
single hot (month, category, country) value across several tasks instead of
handing it to one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.schemas import FACT, FACT_CLUSTER_COLUMNS, FACT_PARTITION_COLUMN

ROWS_PER_FILE = 5_000_000


def clustered_fact(fact: DataFrame) -> DataFrame:
    """Arrange fact rows for a partitioned, clustered write."""
    order = [FACT_PARTITION_COLUMN, *FACT_CLUSTER_COLUMNS]
    spread = ["order_item_id", "order_id", "product_id", "user_id", "sale_price"]
    return fact.repartitionByRange(*order, *spread).sortWithinPartitions(*order)


def write_options() -> dict:
    return {"maxRecordsPerFile": ROWS_PER_FILE}


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact table, typed by the fact schema (an empty table reads
    as zero rows)."""
    return spark.read.schema(FACT).parquet(path).select(*FACT.fieldNames())


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def fact_month_scan(fact: DataFrame, start_month: dt.date | str, end_month: dt.date | str) -> DataFrame:
    """Fact rows whose order month lies in ``[start_month, end_month]``.

    On a stored fact table the filter prunes month folders before any file
    is opened; rows with a NULL month never match.
    """
    m = F.col(FACT_PARTITION_COLUMN)
    return fact.where(
        (m >= F.lit(_as_date(start_month))) & (m <= F.lit(_as_date(end_month)))
    )


def fact_category_country_scan(fact: DataFrame, category: str, country: str) -> DataFrame:
    """Fact rows of one product category and one customer country, compared
    as exact text (NULL matches nothing). The equality filters reach the
    Parquet reader, which skips row groups and files by their min/max."""
    return fact.where(
        (F.col("product_category") == F.lit(category)) & (F.col("customer_country") == F.lit(country))
    )
