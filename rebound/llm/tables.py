"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can read.

    A local session without one gets a temporary folder; a cluster without one is an error,
    because tables written to one machine's disk cannot be read by the others.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not (spark.sparkContext.master or "").startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Write df as a Parquet table and read it back.

    This cuts the lineage, so a lost executor costs a read and not a recomputation, and it tells
    Spark the table's real size, from which it chooses how to join.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/rebound-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About this many rows of df, never more, chosen by a hash of keys; all rows of a smaller df.

    Tasks drop the other rows themselves, so what reaches the driver does not grow with the input, as
    it would with a sorted limit, to which every partition sends its own candidates.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) < int(share * (1 << 30))).limit(rows)
