"""Lasting keys for names, so that entries of all ledgers can be linked.

An id is a hash of the name key.  Entries therefore get theirs while they are
read, without a join, and a later build gives the same name the same id.  Where
two names have the same hash, the later one is given another, kept with it in its
table; only these few are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import name_key
from ledgerlens.session import staged


def hashed_id(key: Column | str, attempt: int = 0) -> Column:
    """The id that a name key gets unless another name has it."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key.isNotNull(), F.xxhash64(key, F.lit(attempt)))


def new_names(names: DataFrame, held: DataFrame | None) -> DataFrame:
    """id, key and name of all names, given in column ``name``, whose key isn't held yet.

    Spellings that differ only in case or white space are one name, shown by the
    smallest.  Every id is given once.
    """
    waiting = names.where("name is not null").distinct().select(name_key("name").alias("key"), "name").groupBy("key").agg(
        F.min("name").alias("name"))
    if held is None:
        held = waiting.limit(0).withColumn("id", F.lit(0).cast("long"))
    waiting = staged(waiting.join(held.select("key"), "key", "left_anti"), "new-names")
    taken, given, attempt = held.select("id"), waiting.limit(0).withColumn("id", F.lit(0).cast("long")), 0
    while attempt == 0 or not waiting.isEmpty():
        tried = waiting.withColumn("id", hashed_id("key", attempt)).join(taken, "id", "left_anti")
        won = staged(tried.groupBy("id").agg(F.min("key").alias("key"), F.min_by("name", "key").alias("name")), "named")
        given, taken = given.unionByName(won), taken.unionByName(won.select("id"))
        waiting, attempt = staged(waiting.join(won.select("key"), "key", "left_anti"), "new-names"), attempt + 1
    return given.select("id", "key", "name")


def with_ids(entries: DataFrame, column: str, names: DataFrame, out: str) -> DataFrame:
    """Replace ``column`` by ``out``, the id that ``names`` has for it."""
    moved = names.where(F.col("id") != hashed_id("key")).select(F.col("key").alias("_key"), F.col("id").alias("_id"))
    keyed = entries.withColumn("_own", name_key(column))
    if not moved.isEmpty():
        keyed = keyed.join(moved, F.col("_own") == F.col("_key"), "left").withColumn(out, F.coalesce("_id", hashed_id("_own")))
        return keyed.drop("_own", "_key", "_id", column)
    return keyed.withColumn(out, hashed_id("_own")).drop("_own", column)
