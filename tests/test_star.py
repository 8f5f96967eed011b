"""Lasting ids of names, and the linked tables built with them."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import star
from ledgerlens.plans import inputs
from ledgerlens.plans.star import star_schema_build
from ledgerlens.sources.store import read_appended
from tests.rows import write_raw


@pytest.mark.parametrize("hashes", [1 << 60, 3])
def test_names_keep_their_ids(spark, monkeypatch, hashes):
    # with three hashes per attempt, most of these made-up names collide
    monkeypatch.setattr(star, "hashed_id", lambda key, attempt=0: F.when(
        (F.col(key) if isinstance(key, str) else key).isNotNull(), F.pmod(F.xxhash64(key, F.lit(attempt)), F.lit(hashes))
        + F.lit(attempt * hashes)))
    names = [f"Customer {i}" for i in range(8)]
    first = star.new_names(spark.createDataFrame([(n,) for n in [*names, "CUSTOMER  1", None]], "name string"), None).cache()
    more = star.new_names(spark.createDataFrame([(n,) for n in [*names, "customer 2", "New", "Newer"]], "name string"), first)
    known = {r.key: r.id for r in first.unionByName(more).collect()}
    assert first.count() == 8 and more.count() == 2 and len(set(known.values())) == 10
    entries = spark.createDataFrame([("customer 1 ",), ("NEW",), (None,)], "customer string")
    got = [r.id for r in star.with_ids(entries, "customer", first.unionByName(more), "id").collect()]
    assert sorted(got, key=str) == sorted([known["customer 1"], known["new"], None], key=str)


def test_entries_link_to_the_tables_of_names(spark, sf001, tmp_path, store):
    # the first build knows a part of the ledgers only
    part = write_raw(spark, f"{tmp_path}/part", {})
    sales = inputs.raw(spark, sf001, "sale_entries")
    sales.where("line_no % 50 = 0").write.mode("append").parquet(f"{part}/sale_entries.parquet")
    star_schema_build(spark, part, store)
    before = {r.key: r.id for r in read_appended(spark, f"{store}/star/customers").collect()}
    entries = star_schema_build(spark, sf001, store)
    customers = read_appended(spark, f"{store}/star/customers")
    after = {r.key: r.id for r in customers.collect()}
    assert before and before.items() <= after.items() and len(after) == len(set(after.values())) == customers.count()
    for column, table in (("customer_id", "customers"), ("category_id", "categories"), ("greenhouse_id", "greenhouses")):
        ids = entries.where(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()
        assert ids.count() > 5 and ids.join(read_appended(spark, f"{store}/star/{table}"), "id", "left_anti").isEmpty()
    ledgers = (inputs.sales, inputs.costs, inputs.deposits, inputs.withdrawals, inputs.harvests)
    assert entries.count() == sum(ledger(spark, sf001).count() for ledger in ledgers)
    spelt = inputs.sales(spark, sf001).select(F.col("row_id").cast("string").alias("source_key"), "customer").join(
        entries.where("ledger = 'sales'"), "source_key")
    assert spelt.where("upper(customer) = 'ORUNDI GROCERS'").select("customer_id").distinct().count() == 1
