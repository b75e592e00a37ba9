"""Where jobs find their sources and keep their stored tables.

A source folder holds the shop's four tables as Parquet, one dataset per
table named ``<table>.parquet`` (a file or a folder of part files).

Stored tables go to a ``TableStore`` under the warehouse root: the session
setting ``spark.rebound.warehouse.dir`` if present, otherwise a ``rebound``
folder inside the cluster's shared ``spark.checkpoint.dir``. Each source folder gets its own store below
that root, so jobs over different sources never see each other's tables.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.sources.store import TableStore

SOURCE_TABLES = ("order_items", "customer_orders", "products", "users")
WAREHOUSE_CONF = "spark.rebound.warehouse.dir"


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four source tables of ``source_dir``, keyed by table name."""
    base = source_dir.rstrip("/")
    return {name: spark.read.parquet(f"{base}/{name}.parquet") for name in SOURCE_TABLES}


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored tables, from the session's settings.

    ``spark.rebound.warehouse.dir`` if set; else ``rebound`` inside the
    shared ``spark.checkpoint.dir``. Without either, a local session gets a
    temporary folder, and on a cluster this is an error.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if not (spark.sparkContext.master or "").startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir or {WAREHOUSE_CONF} to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(shared)
    return shared.rstrip("/") + "/rebound"


def source_store(spark: SparkSession, source_dir: str, root: str | None = None) -> TableStore:
    """The table store at ``root``, or else the one that belongs to the source folder."""
    if root:
        return TableStore(spark, root)
    location = source_dir.rstrip("/")
    if "://" not in location:
        location = os.path.abspath(location)
    name = location.rsplit("/", 1)[-1] or "sources"
    digest = hashlib.sha1(location.encode()).hexdigest()[:12]
    return TableStore(spark, f"{warehouse_root(spark)}/{name}-{digest}")


def source_fingerprint(sources: Mapping[str, DataFrame]) -> str:
    """Identifies a set of inputs by path, length and modification time of
    the files that hold their rows.

    One row per file is listed, no table data is read, and only one number per source comes
    back. Sources that are not read from files get a fingerprint that no
    other call returns, so nothing stored is ever reused for them.
    """
    h = hashlib.sha1()
    for name in sorted(sources):
        files = sources[name].inputFiles()
        if not files:
            return uuid.uuid4().hex[:16]
        # inputFiles gives encoded addresses; the reader wants plain paths, in which some signs are patterns.
        paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in files]
        listed = sources[name].sparkSession.read.format("binaryFile").load(paths)
        digest = F.sum(F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)"))
        h.update(f"{name}:{listed.agg(F.count('*'), digest).first()}".encode())
    return h.hexdigest()[:16]
