"""Accounts that belong to one person, in spite of typing errors in name and address.

Two texts that differ by one edit agree before or after their middle, so accounts are
only compared where half of the name and half of the address are equal. A very common
name alone therefore never brings accounts together, and accounts with the same name
and address are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import WHITESPACE_CLASS, clean_address, clean_letters, normalise_email
from starmart.operators.groups import linked_groups


def _plain(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, f"[{WHITESPACE_CLASS}]", ""))


def half_keys(text: str) -> list[Column]:
    """Hashes of which texts within one edit share at least one.

    A text counts as the shorter and as the longer of two: for each, one hash of
    what comes before the middle of the shorter text and one of what comes after.
    """
    c, size = F.col(text), F.length(text)
    keys = []
    for shorter in (size, size - 1):
        middle = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(F.lit("before"), shorter, F.substring(c, F.lit(1), middle)),
                 F.xxhash64(F.lit("after"), shorter, F.right(c, shorter - middle))]
    return keys


def similar_accounts(accounts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between accounts whose ``name`` and ``address`` each differ by one edit at most."""
    keys = F.array_distinct(F.array(*(F.xxhash64(n, a) for n in half_keys("name") for a in half_keys("address"))))
    keyed = accounts.withColumn("key", F.explode(keys))
    other = keyed.select("key", *(F.col(c).alias(f"other_{c}") for c in ("user_id", "name", "address")))
    near = [F.levenshtein(F.col(c), F.col(f"other_{c}")) <= 1 for c in ("name", "address")]
    pairs = keyed.join(other, "key").where(F.col("user_id") < F.col("other_user_id")).where(near[0] & near[1])
    return pairs.select(F.col("user_id").alias("a"), F.col("other_user_id").alias("b")).distinct()


def build_same_person_accounts(users: DataFrame) -> DataFrame:
    """``user_id``, ``person_id`` (the person's least id) and ``accounts`` (their number) of every account.

    Accounts are linked if their names and their addresses each differ by at most one
    inserted, deleted or replaced character, or if they share an e-mail address. Case,
    white space and the characters that the user dimension strips don't count. Missing
    or empty names and addresses link nothing.
    """
    rows = users.select(F.col("id").alias("user_id"), _plain(clean_letters("name")).alias("name"),
                        _plain(clean_address("address")).alias("address"),
                        normalise_email("email").alias("email"))
    links = None
    for keys in (["name", "address"], ["email"]):
        full = rows.where(" and ".join(f"{k} is not null" for k in keys))
        if keys != ["email"]:
            full = full.where("name <> '' and address <> ''")
        first = full.groupBy(*keys).agg(F.min("user_id").alias("b"), F.count(F.lit(1)).alias("n"))
        same = full.join(first.where("n > 1"), keys).where("user_id <> b").select(F.col("user_id").alias("a"), "b")
        links = same if links is None else links.union(same)
        if keys != ["email"]:
            links = links.union(similar_accounts(first.select(F.col("b").alias("user_id"), "name", "address")))
    people = rows.join(linked_groups(links), F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("least", "user_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(sizes, "person_id").select("user_id", "person_id", "accounts")
