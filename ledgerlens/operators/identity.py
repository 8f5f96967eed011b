"""Customer identity resolution: directory rows linked by equal name keys,
phone digits or e-mail addresses, grouped into connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import name_key
from ledgerlens.operators.components import connected_components


def _keys(directory: DataFrame) -> DataFrame:
    digits = F.regexp_replace(F.coalesce(F.col("phone_number"), F.lit("")), r"[^0-9]", "")
    email = F.lower(F.coalesce(F.col("email"), F.lit("")))
    return directory.select(
        "name",
        F.concat(F.lit("n:"), name_key("name")).alias("nk"),
        F.when(digits != "", F.concat(F.lit("p:"), digits)).alias("pk"),
        F.when(email != "", F.concat(F.lit("e:"), email)).alias("ek"),
    )


def resolve_identities(directory: DataFrame) -> DataFrame:
    """One row per distinct directory name: its identity (smallest name of the
    group), the distinct names and the directory rows in the group."""
    rows = _keys(directory)
    edges = (rows.select(F.col("nk").alias("u"), F.col("pk").alias("v"))
             .unionByName(rows.select(F.col("nk").alias("u"), F.col("ek").alias("v")))
             .where(F.col("v").isNotNull()))
    comp = connected_components(edges)
    tagged = rows.join(comp, rows["nk"] == comp["node"], "left").select(
        "name", F.coalesce(F.col("root"), F.col("nk")).alias("group"))
    groups = tagged.groupBy("group").agg(
        F.min("name").alias("identity"),
        F.count_distinct("name").alias("names_in_identity"),
        F.count(F.lit(1)).alias("rows_in_identity"),
    )
    return tagged.select("name", "group").distinct().join(groups, "group").select(
        "name", "identity", "names_in_identity", "rows_in_identity")


def match_sales_customers(sales: DataFrame, identities: DataFrame) -> DataFrame:
    """Each sales spelling with the identity of the directory names sharing its name key."""
    ids = identities.select(name_key("name").alias("key"), "identity")
    keyed = ids.groupBy("key").agg(F.min("identity").alias("identity"))
    spelled = sales.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    return spelled.join(keyed, name_key("customer") == keyed["key"], "left").select(
        "customer", "identity", "lines", "revenue")


def merge_directory(directory: DataFrame, identities: DataFrame, matched: DataFrame) -> DataFrame:
    """One record per identity: for each field the value that most of its rows
    hold (ties to the smallest, empty ones don't compete), the number of its
    directory rows, and the sales lines and revenue of all its spellings."""
    fields = ("name", "location", "contact_person", "phone_number", "email")
    # equal rows are counted first, so a customer entered over and over is one row in the join
    rows = directory.groupBy(*fields).agg(F.count(F.lit(1)).alias("n")).join(
        identities.select("name", "identity"), "name")
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    votes = rows.select("identity", "n", F.inline(cells)).groupBy("identity", "field", "value").agg(F.sum("n").alias("n"))
    merged = votes.groupBy("identity").agg(
        *[F.coalesce(F.min_by("value", F.when((F.col("value") != "") & (F.col("field") == f),
                                              F.struct(-F.col("n"), F.col("value")))), F.lit("")).alias(f) for f in fields],
        F.sum(F.when(F.col("field") == "name", F.col("n"))).alias("directory_rows"))
    sold = matched.where(F.col("identity").isNotNull()).groupBy("identity").agg(
        F.sum("lines").alias("sales_lines"), F.sum("revenue").alias("revenue"))
    return merged.join(sold, "identity", "left").select(
        "identity", *fields, "directory_rows", F.coalesce("sales_lines", F.lit(0)).cast("long").alias("sales_lines"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))
