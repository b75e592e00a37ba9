"""Accounts that probably belong to one person.

Two accounts are linked if their first names agree, their last names agree but for one character at most, and either their
email addresses or their whole postal addresses agree. Case and surrounding white space are ignored, and missing text agrees with
nothing. Accounts that links connect, directly or through others, are one person.

Accounts are never compared in pairs, so an address that very many share costs no more than others:

* accounts with equal names and an equal contact are all linked to the one with the smallest id;
* last names one replaced character apart are equal once that place is left out, and names one added character
  apart are equal once it is. So every name is filed under what is left of it without each of its
  characters in turn, and names filed together are linked to the smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.functions.columns import trimmed_status


def _comparable(text: str) -> Column:
    return F.nullif(F.lower(trimmed_status(text)), F.lit(""))


def account_links(users: DataFrame) -> DataFrame:
    """Pairs (a, b) of different account ids that connect all linked accounts, without listing every link."""
    contacts = F.array(
        F.struct(F.lit("email").alias("kind"), _comparable("email").alias("x"), F.lit("").alias("y"), F.lit("").alias("z")),
        F.struct(F.lit("address").alias("kind"), _comparable("street_address").alias("x"), _comparable("postal_code").alias("y"), _comparable("country").alias("z")),
    )
    known = F.filter(contacts, lambda c: c["x"].isNotNull() & c["y"].isNotNull() & c["z"].isNotNull())
    rows = users.select("id", _comparable("first_name").alias("first"), _comparable("last_name").alias("last"), F.explode(known).alias("contact"))
    rows = rows.where("id IS NOT NULL AND first IS NOT NULL AND last IS NOT NULL")
    same = ["first", "contact", "last"]
    names = rows.groupBy(*same).agg(F.min("id").alias("b"))
    equal = rows.join(names, same).select(F.col("id").alias("a"), "b")

    place = F.explode(F.sequence(F.lit(1), F.char_length("last"))).alias("place")
    shorter = names.select("*", place).withColumn(
        "rest", F.concat(F.substr("last", F.lit(1), F.col("place") - 1), F.substr("last", F.col("place") + 1))
    )
    filed = ["first", "contact", "place", "rest"]
    replaced = shorter.join(shorter.groupBy(*filed).agg(F.min("b").alias("least")), filed).select(F.col("b").alias("a"), F.col("least").alias("b"))
    whole = names.select("first", "contact", F.col("last").alias("rest"), F.col("b").alias("a"))
    added = shorter.select("first", "contact", "rest", "b").join(whole, ["first", "contact", "rest"]).select("a", "b")
    return equal.union(replaced).union(added).where("a <> b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """For every id of links (a, b) the smallest id it is connected with: id, least.

    In each round an id takes the smallest value among its neighbours', then that value's own. The second step
    doubles the distance covered, so long chains take few rounds. Rounds end in a checkpoint.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    state, before = edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("least")).checkpoint(), None
    while (total := state.agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0]) != before:
        before = total
        heard = edges.join(state, F.col("b") == F.col("id")).groupBy("a").agg(F.min("least").alias("heard"))
        nearer = state.join(heard, F.col("id") == F.col("a")).select("id", F.least("least", "heard").alias("least"))
        further = nearer.select(F.col("id").alias("least"), F.col("least").alias("next"))
        state = nearer.join(further, "least").select("id", F.least("least", "next").alias("least")).checkpoint()
    return state


def likely_same_customer(users: DataFrame) -> DataFrame:
    """Every account of each person with two or more: account_id and person_id, the person's smallest account id."""
    return connected_groups(account_links(users)).select(F.col("id").alias("account_id"), F.col("least").alias("person_id")).orderBy("person_id", "account_id")
