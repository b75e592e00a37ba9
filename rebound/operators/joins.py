"""Left outer equi-joins that stay balanced when one key holds many rows.

In a shuffled join every row of a key lands in the same task. The shop's
data has hot keys (one product carries about a tenth of all items) and NULL
foreign keys, which a plain sort-merge join also sends to a single task. The
join here keeps one shuffle per side but adds a salt to the join key:

* rows whose key is NULL can never match, so they get a salt spread over
  ``null_buckets`` values and cost nothing on the right side;
* rows of a hot key get a salt in ``[0, splits)``, and the right side's rows
  of that key are repeated once per salt value, so the hot key is split over
  ``splits`` tasks;
* every other row keeps salt 0, so its plan is an ordinary equi-join.

The salt is a hash of the left row's ``spread_by`` columns, so a recomputed task after an
executor loss sends every row to the same place again. Results equal the
plain left join row for row.

Hot keys come from ``find_hot_keys``: a sampled count over the left table,
bounded by the share that makes a key hot, which is the only data that reaches the
driver. Keys missed by the sample still join exactly through the plain path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_join_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hot values of one join key and how many ways to split each."""

    values: tuple = ()
    splits: int = 1
    null_buckets: int = 1
    shares: dict = field(default_factory=dict)

    @property
    def active(self) -> bool:
        return bool(self.values) or self.null_buckets > 1


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame,
    columns: Sequence[str],
    *,
    partitions: int | None = None,
    hot_share: float | None = None,
    sample_rows: int | None = None,
    total_rows: int | None = None,
    seed: int = 17,
) -> dict[str, HotKeys]:
    """Find the values of ``columns`` that would overload one shuffle task.

    A value is hot when its share of the rows is at least ``hot_share``,
    by default half an average partition (``0.5 / partitions``). Shares are
    estimated on a Bernoulli sample of about ``sample_rows`` rows, by
    default enough for a value at the threshold to be drawn about 400
    times. At most ``1 / hot_share`` values can reach the share, so the
    result is bounded. The number of splits for a column is chosen so that its
    heaviest value is cut into pieces of about half a partition, capped at
    ``partitions``.

    Runs two small jobs: a row count (skipped when ``total_rows``, an upper
    bound such as the unfiltered table's footer count, is given) and one
    aggregate over the sample of all key columns together.
    """
    p = partitions or default_partitions(df)
    share = hot_share if hot_share is not None else 0.5 / p
    wanted = sample_rows if sample_rows is not None else max(20_000, int(400 / share))
    total = total_rows if total_rows is not None else df.count()
    if total == 0:
        return {c: HotKeys() for c in columns}
    fraction = min(1.0, wanted / total)
    keys = df.select(*[F.col(c).cast("long").alias(c) for c in columns])
    sample = keys.sample(fraction=fraction, seed=seed) if fraction < 1.0 else keys
    expected = total * fraction
    pairs = sample.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value")
    counts = pairs.groupBy("column", "value").count()
    threshold = max(2.0, share * expected)
    nulls = counts.where(F.col("value").isNull())
    heavy = counts.where(F.col("value").isNotNull() & (F.col("count") >= threshold))
    rows = heavy.union(nulls).collect()

    out: dict[str, HotKeys] = {}
    for c in columns:
        mine = [r for r in rows if r["column"] == c]
        hot = {r["value"]: r["count"] / expected for r in mine if r["value"] is not None}
        null_share = sum(r["count"] for r in mine if r["value"] is None) / expected
        splits = 1
        if hot:
            splits = max(2, min(p, math.ceil(max(hot.values()) / share)))
        null_buckets = p if null_share >= share else 1
        out[c] = HotKeys(tuple(sorted(hot)), splits, null_buckets, hot)
    return out


_HOT_KEY_CACHE: dict[tuple, dict[str, HotKeys]] = {}
_HOT_KEY_CACHE_SIZE = 64


def cached_hot_keys(
    df: DataFrame, columns: Sequence[str], *, source: DataFrame | None = None, **kwargs
) -> dict[str, HotKeys]:
    """``find_hot_keys``, remembered per set of input files.

    Hot keys only balance the work; any set of them gives the same join
    result, so reusing them for unchanged input files is always correct.
    ``source`` (default ``df``) is the file-backed table whose files
    identify the input; its row count bounds ``df``'s. DataFrames without
    input files are not cached.
    """
    source = source if source is not None else df
    files = tuple(sorted(source.inputFiles()))
    p = kwargs.get("partitions") or default_partitions(df)
    key = (files, tuple(columns), p, tuple(sorted(kwargs.items())))
    if files and key in _HOT_KEY_CACHE:
        return _HOT_KEY_CACHE[key]
    kwargs.setdefault("total_rows", source.count())
    found = find_hot_keys(df, columns, **kwargs)
    if files:
        if len(_HOT_KEY_CACHE) >= _HOT_KEY_CACHE_SIZE:
            _HOT_KEY_CACHE.pop(next(iter(_HOT_KEY_CACHE)))
        _HOT_KEY_CACHE[key] = found
    return found


def spread_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: HotKeys | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """``left LEFT JOIN right ON left[left_key] = right[right_key]``.

    Keeps every left row, pairs it with every right row of an equal key and
    fills the right columns with NULL where nothing matches; NULL keys never
    match. With ``hot`` keys or spread NULL keys, the key is salted as the
    module describes, by a hash of ``spread_by`` (default: all left columns;
    name a key of the left rows, so that no other column has to be read). Column names of the two sides must not overlap.
    """
    if hot is None or not hot.active:
        return left.join(right, left[left_key] == right[right_key], "left")

    lk, rk = F.col(left_key), F.col(right_key)
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or left.columns])
    is_hot = lk.isin(list(hot.values)) if hot.values else F.lit(False)
    left_salt = (
        F.when(lk.isNull(), F.pmod(row_hash, F.lit(hot.null_buckets)))
        .when(is_hot, F.pmod(row_hash, F.lit(hot.splits)))
        .otherwise(F.lit(0).cast("long"))
    )
    salted_left = left.withColumn(_SALT, left_salt)

    right_hot = rk.isin(list(hot.values)) if hot.values else F.lit(False)
    right_salts = F.when(
        right_hot, F.sequence(F.lit(0).cast("long"), F.lit(hot.splits - 1).cast("long"))
    ).otherwise(F.array(F.lit(0).cast("long")))
    salted_right = right.withColumn("_right_salt", F.explode(right_salts))

    joined = salted_left.join(
        salted_right,
        (salted_left[left_key] == salted_right[right_key])
        & (salted_left[_SALT] == salted_right["_right_salt"]),
        "left",
    )
    return joined.drop(_SALT, "_right_salt")
