"""Results follow their inputs, and CSV files keep their own column order."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from rebound.plans.warehouse import source_fingerprint
from rebound.sources import csv_io

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("city", T.StringType())])


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_fingerprint_follows_a_file_replaced_under_its_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.parquet")
    spark.range(10).toPandas().to_parquet(path)
    before = source_fingerprint({"t": spark.read.parquet(path)})
    assert before == source_fingerprint({"t": spark.read.parquet(path)})
    spark.range(3).toPandas().to_parquet(path)
    assert before != source_fingerprint({"t": spark.read.parquet(path)})


def test_fingerprint_of_files_with_odd_names(spark, scratch_dir):
    path = os.path.join(scratch_dir, "a b%20[1]{x}é*", "t.parquet")
    os.makedirs(os.path.dirname(path))
    spark.range(3).toPandas().to_parquet(path)
    spark.range(3).toPandas().to_parquet(os.path.join(scratch_dir, "other.parquet"))
    read = spark.read.parquet(scratch_dir, recursiveFileLookup=True)
    assert len(read.inputFiles()) == 2
    assert source_fingerprint({"t": read}) == source_fingerprint({"t": read})


def test_inputs_without_files_never_match(spark):
    rows = spark.createDataFrame([(1,)], "id long")
    assert source_fingerprint({"t": rows}) != source_fingerprint({"t": rows})


def test_each_file_binds_columns_by_its_own_header(spark, scratch_dir):
    write(scratch_dir, "a.csv", "id,name,city\n1,Ann,Rome\n")
    write(scratch_dir, "b.csv", "id,city,name\n2,Oslo,Bo\n")
    rows = csv_io.load_csv(spark, scratch_dir, SCHEMA).collect()
    assert sorted(map(tuple, rows)) == [(1, "Ann", "Rome"), (2, "Bo", "Oslo")]


def test_validation_sees_wide_and_empty_files(spark, scratch_dir):
    extra = [f"x{i}" for i in range(20)]
    write(scratch_dir, "a.csv", ",".join([*extra, "name", "city", "id"]) + "\n" + ",".join(["1"] * 22 + ["bad"]) + "\n")
    write(scratch_dir, "b.csv", "")
    row = csv_io.validate_csv_folder(spark, "t", scratch_dir, SCHEMA).first()
    assert (row.file_count, row.row_count, row.header_ok, row.bad_values) == (2, 1, False, 1)


def test_text_like_the_null_marker_survives(spark, scratch_dir):
    rows = [(1, "\\N", None), (2, "\\\\N", ""), (3, "N", "a\\N")]
    folder = os.path.join(scratch_dir, "out")
    csv_io.export_csv(spark.createDataFrame(rows, SCHEMA), folder)
    assert sorted(map(tuple, csv_io.load_csv(spark, folder, SCHEMA).collect())) == rows
