"""Copies of the tables without personal data."""

from pyspark.sql import functions as F

from ledgerlens.functions.text import fold_case
from ledgerlens.operators.privacy import hide_names, pseudonym
from ledgerlens.plans import inputs
from ledgerlens.plans.privacy import shareable_ledgers
from ledgerlens.sources.raw import RAW_SCHEMAS


def test_names_in_narratives_are_hidden(spark):
    # made-up names and narratives
    names = spark.createDataFrame([("Ann",), ("Ann Lee (Port)",), ("Bo's  Shop",), ("nan",), (" ",), (None,), ("ANN",)], "name string")
    spelt = {r.name: r.p for r in names.select("name", pseudonym("name", "s").alias("p")).collect()}
    ann, lee, bo = spelt["Ann"], spelt["Ann Lee (Port)"], spelt["Bo's  Shop"]
    texts = {"paid ANN, and ann": f"paid {ann}, and {ann}", "to ann  lee (port).": f"to {lee}.", "Anna planned nan": "Anna planned nan",
             "bo's shop-Ann": f"{bo}-{ann}", "": "", None: None, "Bo s Shop": "Bo s Shop"}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no long, item string")
    assert [r.item for r in hide_names(df, "item", names, "s").orderBy("line_no").collect()] == list(texts.values())
    assert spelt["ANN"] == ann and (spelt["nan"], spelt[" "], spelt[None]) == ("nan", " ", None)


def test_shared_copies_match_row_for_row(spark, odd, store):
    got = shareable_ledgers(spark, odd, "secret", store)
    book = inputs.raw(spark, odd, "customer_book")
    copy = spark.read.parquet(f"{store}/shareable/customer_book")
    assert copy.count() == book.count() and copy.where("phone_number is not null or email is not null").isEmpty()
    for table in RAW_SCHEMAS:
        raw, shared = inputs.raw(spark, odd, table), spark.read.parquet(f"{store}/shareable/{table}")
        assert raw.count() == shared.count()
    sales = inputs.raw(spark, odd, "sale_entries").select(F.col("line_no").cast("string").alias("row_key"), F.col("customer").alias("name"))
    both = got.where("table_name = 'sale_entries'").join(sales, "row_key").select("customer", "name").distinct().collect()
    keys = {}
    for r in both:
        key = " ".join((r.name or "").split()).casefold()
        if key in ("", "nan"):
            assert r.customer == r.name
        else:
            assert keys.setdefault(key, r.customer) == r.customer != r.name
    assert len(set(keys.values())) == len(keys) > 10


def test_case_folding_keeps_plans_small(spark):
    plan = spark.range(1).select(fold_case(F.lit("Ayo")).alias("k"))._jdf.queryExecution().analyzed().toJSON()
    assert plan.count("expressions.Literal") < 100
