"""The skew-spreading left join equals a plain left join, row for row."""

from __future__ import annotations

from collections import Counter

from rebound.operators.joins import HotKeys, find_hot_keys, spread_left_join


def _left(spark):
    # Key 1 is hot, NULL keys are frequent, key 7 matches nothing, and one
    # row is an exact copy of another.
    rows = [(i, 1 if i % 3 else None, f"r{i}") for i in range(300)]
    rows += [(1000 + i, 2, "x") for i in range(20)] + [(2000, 7, "y"), (2000, 7, "y")]
    return spark.createDataFrame(rows, "lid bigint, k bigint, payload string")


def _right(spark):
    # Key 1 appears twice (a repeated key multiplies rows); key 5 is unused.
    return spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (5, "d"), (None, "e")], "rk bigint, attr string"
    )


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_spread_join_equals_plain_join(spark):
    left, right = _left(spark), _right(spark)
    plain = left.join(right, left["k"] == right["rk"], "left")
    hot = HotKeys(values=(1,), splits=4, null_buckets=8)
    spread = spread_left_join(left, right, "k", "rk", hot)
    assert spread.columns == plain.columns
    assert _multiset(spread) == _multiset(plain)


def test_hot_keys_found_on_sample(spark):
    left = _left(spark)
    hot = find_hot_keys(left, ["k"], partitions=8)["k"]
    assert hot.values == (1,)
    assert hot.splits >= 2
    assert hot.null_buckets == 8


def test_detected_keys_keep_join_exact(spark):
    left, right = _left(spark), _right(spark)
    hot = find_hot_keys(left, ["k"], partitions=8, hot_share=0.01)["k"]
    assert 2 in hot.values
    spread = spread_left_join(left, right, "k", "rk", hot)
    plain = left.join(right, left["k"] == right["rk"], "left")
    assert _multiset(spread) == _multiset(plain)


def test_no_hot_keys_is_a_plain_join(spark):
    left, right = _left(spark), _right(spark)
    spread = spread_left_join(left, right, "k", "rk", HotKeys())
    assert "_join_salt" not in spread.columns
    assert _multiset(spread) == _multiset(left.join(right, left["k"] == right["rk"], "left"))


def test_third_of_rows_on_one_key_is_split_across_tasks(spark):
    """With a sort-merge join, a key holding a third of the rows lands in one
    task; the spread join cuts it into pieces of about half a partition."""
    from pyspark.sql import functions as F

    rows = [(i, 7 if i % 3 == 0 else i, "p") for i in range(6000)]
    left = spark.createDataFrame(rows, "lid bigint, k bigint, payload string")
    right = spark.createDataFrame([(i, "x") for i in range(6000)], "rk bigint, attr string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hot = find_hot_keys(left, ["k"], partitions=8)["k"]
        assert hot.values == (7,)

        def largest_task_share(df):
            sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
            return max(r["count"] for r in sizes) / 6000

        plain = left.join(right, left["k"] == right["rk"], "left")
        spread = spread_left_join(left, right, "k", "rk", hot)
        assert largest_task_share(plain) >= 1 / 3
        assert largest_task_share(spread) < 0.2
        assert _multiset(spread) == _multiset(plain)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
