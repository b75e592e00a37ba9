"""CSV landing files, the versioned table store and the fact layout."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rebound.operators import staging
from rebound.schemas import FACT, FACT_CLUSTER_COLUMNS, FACT_PARTITION_COLUMN
from rebound.sources import csv_io, layout
from tests.compare import rows_shuffled

TEXT_SCHEMA = "id bigint, name string, price double, at timestamp, code string"

# Awkward text, made up for the test, that must survive the CSV round trip unchanged.
AWKWARD = [
    (1, 'a, "b"', 1.5, dt.datetime(2024, 1, 31, 23, 59, 59, 123456), "007"),
    (2, "line one\nline two", -0.0, None, "0"),
    (3, "", None, dt.datetime(2019, 1, 1), ""),
    (4, None, 19.989999771118164, dt.datetime(2025, 12, 31, 23, 59, 59, 999999), None),
    (5, "  padded  ", 1e-7, None, " 42 "),
    (6, "back\\slash\\", 1.005, None, "x"),
    (7, "São Paulo — café", 3.0, None, " nbsp "),
    (7, "São Paulo — café", 3.0, None, " nbsp "),
]


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, TEXT_SCHEMA)
    folder = os.path.join(scratch_dir, "t")
    csv_io.export_csv(df.repartition(3), folder)
    back = csv_io.load_csv(spark, folder, df.schema)
    assert _multiset(back) == _multiset(df)


def test_load_binds_columns_by_header_name(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, TEXT_SCHEMA)
    folder = os.path.join(scratch_dir, "t")
    reordered = df.selectExpr("code", "at", "'extra' AS extra", "price", "name", "id")
    csv_io.export_csv(reordered, folder)
    back = csv_io.load_csv(spark, folder, df.schema)
    assert back.columns == df.columns
    assert _multiset(back) == _multiset(df)


def test_load_fails_on_unparsable_value(spark, scratch_dir):
    bad = spark.createDataFrame([(1, "x")], "id bigint, price string")
    folder = os.path.join(scratch_dir, "t")
    csv_io.export_csv(bad, folder)
    loaded = csv_io.load_csv(spark, folder, spark.createDataFrame([], "id bigint, price double").schema)
    with pytest.raises(Exception, match="does not parse"):
        loaded.collect()


def test_validate_folder_counts_rows_headers_and_bad_values(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, TEXT_SCHEMA)
    folder = os.path.join(scratch_dir, "t")
    csv_io.export_csv(df.repartition(2), folder)
    report = csv_io.validate_csv_folder(spark, "t", folder, df.schema).collect()[0]
    assert report.file_count == len(glob.glob(os.path.join(folder, "*.csv")))
    assert report.row_count == len(AWKWARD)
    assert report.header_ok is True
    assert report.bad_values == 0

    # A stray file with another table's header and an unparsable price, made up for the test.
    stray = spark.createDataFrame([("z", "q")], "other string, price string")
    csv_io.export_csv(stray, os.path.join(scratch_dir, "stray"))
    for f in glob.glob(os.path.join(scratch_dir, "stray", "*.csv")):
        os.link(f, os.path.join(folder, "stray-" + os.path.basename(f)))
    report = csv_io.validate_csv_folder(spark, "t", folder, df.schema).collect()[0]
    assert report.header_ok is False
    assert report.row_count == len(AWKWARD) + 1
    assert report.bad_values == 1


def test_fact_layout_partitions_and_sorts(spark, scratch_dir, tables):
    fact = staging.stg_order_items(*tables)
    path = os.path.join(scratch_dir, "fact")
    layout.clustered_fact(fact).write.partitionBy(FACT_PARTITION_COLUMN).parquet(path)
    months = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "order_month=*")))
    assert "order_month=__HIVE_DEFAULT_PARTITION__" in months
    assert len(months) == 4
    for f in glob.glob(os.path.join(path, "*", "*.parquet")):
        t = pq.ParquetFile(f).read(columns=FACT_CLUSTER_COLUMNS).to_pylist()
        keys = [tuple((r[c] is not None, r[c] or "") for c in FACT_CLUSTER_COLUMNS) for r in t]
        assert keys == sorted(keys)
    back = layout.read_fact(spark, path)
    assert back.columns == FACT.fieldNames()
    assert _multiset(back) == _multiset(fact)


def test_empty_fact_reads_as_zero_rows(spark, scratch_dir, tables):
    fact = staging.stg_order_items(*tables, detect_skew=False).where("false")
    path = os.path.join(scratch_dir, "fact")
    layout.clustered_fact(fact).write.partitionBy(FACT_PARTITION_COLUMN).parquet(path)
    assert layout.read_fact(spark, path).count() == 0


def test_month_scan_prunes_partitions(spark, scratch_dir, tables):
    fact = staging.stg_order_items(*tables)
    path = os.path.join(scratch_dir, "fact")
    layout.clustered_fact(fact).write.partitionBy(FACT_PARTITION_COLUMN).parquet(path)
    scan = layout.fact_month_scan(layout.read_fact(spark, path), "2024-02-01", "2024-04-01")
    assert "PartitionFilters: [isnotnull(order_month" in _plan(scan)
    assert scan.count() == 12
    read = {r[0] for r in scan.select("_metadata.file_path").distinct().collect()}
    assert read and all("2024-01-01" not in f and "__HIVE_DEFAULT" not in f for f in read)


def test_category_country_scan_pushes_filters(spark, scratch_dir, tables):
    fact = staging.stg_order_items(*tables)
    path = os.path.join(scratch_dir, "fact")
    layout.clustered_fact(fact).write.partitionBy(FACT_PARTITION_COLUMN).parquet(path)
    scan = layout.fact_category_country_scan(layout.read_fact(spark, path), "Tops", "Brazil")
    plan = _plan(scan)
    assert "EqualTo(product_category,Tops)" in plan and "EqualTo(customer_country,Brazil)" in plan
    assert scan.count() == 9


def test_validate_folder_same_without_broadcast(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, TEXT_SCHEMA)
    folder = os.path.join(scratch_dir, "t")
    csv_io.export_csv(df.repartition(3), folder)
    broadcast = csv_io.validate_csv_folder(spark, "t", folder, df.schema).collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = csv_io.validate_csv_folder(spark, "t", folder, df.schema)
        assert "BroadcastExchange" not in _plan(shuffled)
        assert shuffled.collect() == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_validation_moves_no_data_rows(spark, scratch_dir):
    df = spark.range(2000).selectExpr("id", "'a' AS name", "id / 2 AS price")
    folder = os.path.join(scratch_dir, "t")
    csv_io.export_csv(df.repartition(3), folder)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.sparkContext.setJobGroup("validation", "")
    try:
        report = csv_io.validate_csv_folder(spark, "t", folder, df.schema).collect()[0]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert tuple(report) == ("t", 3, 2000, True, 0)
    assert rows_shuffled(spark, "validation") < 200


def test_fact_layout_sends_only_fact_columns(spark, tables):
    fact = staging.stg_order_items(*tables, detect_skew=False)
    sent = [node for node in _plan(layout.clustered_fact(fact)).split("\n\n") if "rangepartitioning" in node]
    assert len(sent) == 1
    assert f"Input [{len(FACT)}]" in sent[0]
