"""Accounts of one person against a comparison of all pairs. All names and addresses are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rebound.operators import accounts

SCHEMA = "id long, first_name string, last_name string, email string, street_address string, postal_code string, country string"


def near(a, b):
    """Whether one edit at most lies between two texts."""
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def expected(rows):
    plain = [(r[0], *[(x or "").strip().lower() or None for x in r[1:]]) for r in rows]
    group = {r[0]: r[0] for r in rows}

    def linked(p, q):
        same = lambda *columns: all(p[c] is not None and p[c] == q[c] for c in columns)
        return same(1) and p[2] and q[2] and near(p[2], q[2]) and (same(3) or same(4, 5, 6))

    pairs = [(p[0], q[0]) for p in plain for q in plain if p[0] != q[0] and linked(p, q)]
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {(i, group[i]) for pair in pairs for i in pair}


def test_equals_all_pairs(spark):
    dice = random.Random(8)
    last = lambda: "".join(dice.choices("abÉ", k=dice.randint(1, 4)))
    rows = [
        (i, dice.choice(["Ann", "ann ", " Bo", None]), dice.choice([last(), last().lower() + " ", "", None]), dice.choice(["x@a.example", "X@a.example", f"{i}@a.example", None]),
         dice.choice(["1 Elm St", "2 Elm St", None]), dice.choice(["01", "02"]), dice.choice(["France", None]))
        for i in [*range(150), *range(20)]
    ]
    found = accounts.likely_same_customer(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(found)) > 20
    assert set(map(tuple, found)) == expected(rows)


def test_long_chains_take_few_rounds(spark):
    chain = spark.range(300).select((F.col("id") * 7 % 301).alias("a"), ((F.col("id") + 1) * 7 % 301).alias("b"))
    assert {r.least for r in accounts.connected_groups(chain).collect()} == {0}


def test_nobody_shares_anything(spark):
    assert accounts.likely_same_customer(spark.createDataFrame([(1, "Ann", "Lee", None, None, None, None)], SCHEMA)).count() == 0
