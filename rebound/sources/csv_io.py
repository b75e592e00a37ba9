"""CSV landing files: export source tables, check them, load them back.

Spark's CSV defaults lose data on a round trip: they turn the empty string
into NULL, cut timestamps to milliseconds, treat backslash as an escape and
split a row at a quoted line break on read. The options here keep every
value: a NULL marker distinct from the empty string (``\\N`` by default;
that exact text gets one more backslash in the file), RFC 4180 quoting with doubled quotes,
microsecond UTC timestamps, no white-space trimming, and multi-line parsing.

Loading reads every column as text, binds columns by header name and casts
them to the table's types; a value that does not parse fails the load
rather than becoming NULL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
#: A file may have line breaks inside its values, so one task reads it whole.
ROWS_PER_FILE = 1_000_000
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def write_options(null_value: str = NULL_MARKER) -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": null_value,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "encoding": "UTF-8",
    }


def read_options(null_value: str = NULL_MARKER) -> dict[str, str]:
    return {
        "header": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": null_value,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
        "inferSchema": "false",
        "pathGlobFilter": "*.csv",
        "encoding": "UTF-8",
    }


def escape_marker(text: Column, null_value: str) -> Column:
    """Text that equals the NULL marker, after any number of backslashes, gets one more."""
    return F.when(text.rlike(rf"\A\\*{re.escape(null_value)}\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def unescape_marker(text: Column, null_value: str) -> Column:
    return F.when(text.rlike(rf"\A\\+{re.escape(null_value)}\z"), F.substr(text, F.lit(2))).otherwise(text)


def export_csv(
    df: DataFrame,
    folder: str,
    *,
    null_value: str = NULL_MARKER,
    max_records_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write every row and column of ``df`` as CSV shards with a header.

    Executors write one or more shards per partition; ``folder`` must not
    exist yet, so shards of an earlier export can never mix with these.
    Timestamps carry their UTC offset, so they read back as the same instant
    whatever the reader's session time zone.
    """
    text = {f.name: escape_marker(F.col(f"`{f.name}`"), null_value) for f in df.schema.fields if f.dataType == T.StringType()}
    writer = df.withColumns(text).write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
    for k, v in write_options(null_value).items():
        writer = writer.option(k, v)
    writer.csv(folder)


@dataclass(frozen=True)
class Export:
    """Where one export put each table, and how many rows it wrote."""

    folders: dict[str, str]
    row_counts: dict[str, int]

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(n, int(c)) for n, c in self.row_counts.items()]
        return spark.createDataFrame(rows, "table_name string, row_count bigint")


def export_tables(
    tables: Mapping[str, DataFrame], root: str, *, null_value: str = NULL_MARKER
) -> Export:
    """Export a set of tables, one new folder per table under ``root``.

    ``root`` should be a folder this export alone writes to (for example a
    fresh version folder), so no shard of an earlier export is read with it.
    Row counts are those of the exported DataFrames; nothing is cleaned or
    deduplicated.
    """
    folders = {name: f"{root.rstrip('/')}/{name}" for name in tables}

    def run(name: str) -> int:
        export_csv(tables[name], folders[name], null_value=null_value)
        return tables[name].count()

    # One Spark job per table, submitted together so small tables do not
    # wait behind large ones.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(run, name) for name in tables}
    counts = {name: f.result() for name, f in futures.items()}
    return Export(folders, counts)


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The first line of every ``*.csv`` file that has one: file, header."""
    lines = spark.read.option("pathGlobFilter", "*.csv").text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"),
        F.rtrim("value", F.lit("\r")).alias("value"),
    )
    return lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))


def read_csv_text(spark: SparkSession, folder: str | list[str], *, null_value: str = NULL_MARKER) -> DataFrame:
    """Every ``*.csv`` file in ``folder``, all columns as text, named by the
    header line, which all of these files must share."""
    reader = spark.read
    for k, v in read_options(null_value).items():
        reader = reader.option(k, v)
    return reader.csv(folder)


def strict_cast(text: Column, name: str, to: T.DataType) -> Column:
    """Cast text to ``to``; a non-NULL value that does not parse raises.

    Independent of ANSI mode: the failure is an explicit ``raise_error``.
    """
    if isinstance(to, T.StringType):
        return text
    parsed = text.try_cast(to)
    failure = F.raise_error(F.concat(F.lit(f"value does not parse as {to.simpleString()} in column {name}: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), failure).cast(to))


def load_csv(
    spark: SparkSession, folder: str, schema: T.StructType, *, null_value: str = NULL_MARKER
) -> DataFrame:
    """Load a folder of CSV shards into ``schema``, binding columns by name.

    Columns may come in any order, and in another one in each file; columns not in ``schema`` are ignored and
    a missing one is an error. One output row per CSV data row; nothing is
    trimmed, deduplicated or filtered.
    """
    headers = file_headers(spark, folder)
    kinds = [row.header for row in headers.select("header").distinct().collect()]
    parts = []
    for header in kinds or [None]:
        files = folder if len(kinds) < 2 else [r.file for r in headers.where(F.col("header") == header).collect()]
        text = read_csv_text(spark, files, null_value=null_value)
        missing = [f.name for f in schema.fields if f.name not in text.columns]
        if missing:
            raise ValueError(f"CSV files in {folder} lack columns {missing}")
        parts.append(text.select(*[
            strict_cast(unescape_marker(F.col(f.name), null_value), f.name, f.dataType).alias(f.name) for f in schema.fields
        ]))
    return reduce(DataFrame.union, parts)


def validate_csv_folder(
    spark: SparkSession,
    table_name: str,
    folder: str,
    schema: T.StructType,
    *,
    null_value: str = NULL_MARKER,
) -> DataFrame:
    """Check one exported folder without loading or writing anything.

    One row: ``file_count`` (``*.csv`` files), ``row_count`` (data rows,
    headers excluded, a quoted line break kept inside its row),
    ``header_ok`` (every file's header holds exactly the schema's column
    names, in any order) and ``bad_values`` (non-NULL fields that do not
    parse as their column's type, read by each file's own header).

    Files are parsed without a header. A multi-line CSV file is not split,
    so one task reads it start to end and row ids grow through it: a file's
    header is its row with the smallest id. Only headers reach the driver.
    They tell which types each position may have, so each task counts what
    does not parse at a position, and only these counts per file are joined
    with the file's header; data rows are never moved.
    An empty file counts as a file without a proper header. Fields beyond a
    file's header belong to no column.
    """
    commas = F.length("header") - F.length(F.replace("header", F.lit(","), F.lit("")))
    width = 1 + (file_headers(spark, folder).agg(F.max(commas)).first()[0] or 0)
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    opts = read_options(null_value) | {"header": "false", "mode": "PERMISSIVE"}
    reader = spark.read.schema(raw_schema)
    for k, v in opts.items():
        reader = reader.option(k, v)
    parsed = reader.csv(folder)
    rows = parsed.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("_row"), *parsed.columns)
    first = [r[0] for r in rows.groupBy("file").agg(F.min("_row")).select("min(_row)").collect()]
    headers = [(r[0], list(r[1:])) for r in rows.where(F.col("_row").isin(first)).drop("_row").collect()]
    names = sorted(f.name for f in schema.fields)
    files = len(parsed.inputFiles())  # the listing also has the empty files, which no task reads
    header_ok = len(headers) == files and all(sorted(n for n in header if n is not None) == names for _, header in headers)

    types = {f.name: f.dataType.simpleString() for f in schema.fields if f.dataType != T.StringType()}
    checks = sorted({(i, types[n]) for _, header in headers for i, n in enumerate(header) if n in types})
    bad = [F.col(f"_c{i}").isNotNull() & F.col(f"_c{i}").try_cast(kind).isNull() for i, kind in checks]
    data = rows.where(~F.col("_row").isin(first))
    counts = data.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(b).alias(f"bad{j}") for j, b in enumerate(bad)])
    own = [(file, [types.get(header[i]) == kind for i, kind in checks]) for file, header in headers]
    own_checks = spark.createDataFrame(own, "file string, own array<boolean>")
    bad_values = sum((F.when(F.col("own")[j], F.col(f"bad{j}")).otherwise(0) for j in range(len(checks))), F.lit(0))
    return counts.join(own_checks, "file").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(bad_values), F.lit(0)).cast("long").alias("bad_values"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(files).cast("long").alias("file_count"),
        "row_count",
        F.lit(header_ok).alias("header_ok"),
        "bad_values",
    )


def validate_landing(
    spark: SparkSession,
    folders: Mapping[str, str],
    schemas: Mapping[str, T.StructType],
    *,
    null_value: str = NULL_MARKER,
) -> DataFrame:
    """``validate_csv_folder`` for each exported table, one row per table."""
    parts = [
        validate_csv_folder(spark, name, folder, schemas[name], null_value=null_value)
        for name, folder in folders.items()
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")
