"""Sheet edits between exports, text exports, merged customers and the farm report."""

import csv
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.text import fold_case
from ledgerlens.operators.changes import ledger_changes
from ledgerlens.operators.customers import customer_churn_watch
from ledgerlens.operators.deliveries import unbilled_deliveries
from ledgerlens.operators.forecast import harvest_backtest, revenue_cost_forecast
from ledgerlens.operators.identity import match_sales_customers, merge_directory, resolve_identities
from ledgerlens.plans import dashboard, farm, inputs, loads, star
from ledgerlens.streaming import jobs as S
from ledgerlens.sources import store as store_module
from tests.rows import raw_table, write_raw


def test_case_folding_follows_unicode(spark):
    # made-up names with letters whose folding is more than lower case
    names = ["STRASSE", "straße", "ΟΔΥΣΣΕΥΣ", "Οδυσσεύς", "ﬁne ﬂour", "İzmir", "ǅ", "Ꮳ", "𐐀", "", None]
    got = spark.createDataFrame([(n,) for n in names], "n string").select("n", fold_case("n").alias("f")).collect()
    assert {r.n: r.f for r in got} == {n: n and n.casefold() for n in names}


def test_changes_of_a_sheet(spark):
    # made-up deposits; line 3 gains a space, line 4 loses its user, line 5 changes a null to empty text
    rows = [dict(amount="1", entered_by="Ayo"), dict(amount="2"), dict(amount="3"), dict(amount="4", entered_by="Ayo"), dict()]
    old = raw_table(spark, "deposit_entries", rows)
    new = raw_table(spark, "deposit_entries", [rows[0], {"line_no": 9, "amount": "2"}, dict(amount="3 "), dict(amount="4"),
                                               dict(amount="")])
    got = sorted(tuple(r)[1:] for r in ledger_changes(old, new, "deposit_entries").collect())
    assert got == [(2, "removed", None, None, None), (3, "changed", "amount", "3", "3 "),
                   (4, "changed", "entered_by", "Ayo", None), (5, "changed", "amount", None, ""),
                   (9, "added", None, None, None)]


def test_laws_of_the_change_log(spark, odd):
    raw = inputs.raw(spark, odd, "cost_entries")
    later = raw.where("line_no % 5 > 0").withColumn("item", F.when(F.col("line_no") % 3 > 0, F.col("item")))
    assert ledger_changes(raw, raw, "cost_entries").isEmpty()
    there = {tuple(r) for r in ledger_changes(raw, later, "cost_entries").collect()}
    back = {tuple(r) for r in ledger_changes(later, raw, "cost_entries").collect()}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there and back == {(t, n, swap[c], column, b, a) for t, n, c, column, a, b in there}


def test_harvest_sheet_with_commas_quotes_and_line_breaks(spark, tmp_path, store):
    # a made-up sheet of two files; only the first growing line has a heading
    heading = ["Timestamp", "Date of harvest", "Quantity harvested in kgs", *[""] * 9, "Customer/Destination", "Greenhouse"]
    sheet = [["01-Mar-2024 10:00:00 EAT", "01/03/24", "1.5", "2", *[""] * 7, "3.5 KG", 'Ann "Bo", Ltd\nBack door', "Block A"],
             ["", "", "Line 1", *[f"Line {i}" for i in range(2, 10)], "Total", "", ""],
             ["", "soon", "x", *[""] * 7, "4", "1,250", "", ""]]
    for name, rows in (("a", sheet[:1]), ("b", sheet[1:])):
        (tmp_path / "sheet").mkdir(exist_ok=True)
        with open(tmp_path / "sheet" / f"{name}.csv", "w", newline="") as f:
            csv.writer(f).writerows([heading, *rows])
    got = {r.greenhouse: r for r in loads.harvest_sheet_import(spark, str(tmp_path / "sheet"), store).collect()}
    a, b = got["Block A"], got[None]
    assert (a.date, a.line_1, a.line_2, a.line_3, a.total) == (dt.date(2024, 3, 1), Decimal("1.5"), 2, 0, Decimal("3.5"))
    assert a.customer == 'Ann "Bo", Ltd\nBack door' and a.entered_at == "01-Mar-2024 10:00:00 EAT"
    assert (b.date, b.line_1, b.line_9, b.total, len(got)) == (None, 0, 4, 0, 2)


SALES = "customer string, date date, total_price decimal(18,2)"


def test_customer_record_takes_the_most_frequent_values(spark):
    # made-up directory entries of one customer, linked by phone, and of another
    book = [("Ann Ltd", "Town", "", "1", ""), ("ANN LTD", "Town", "Al", "1", ""), ("Ann Ltd", "Port", "Bo", "1", "a@x"),
            ("Ann's", "Port", "", "1", ""), ("Cy", "", "", "", "")]
    directory = spark.createDataFrame(book, "name string, location string, contact_person string, phone_number string, email string")
    sales = spark.createDataFrame([("ann  ltd", None, Decimal(5)), ("Ann's", None, None), ("Dan", None, Decimal(9))], SALES)
    ids = resolve_identities(directory)
    got = sorted(map(tuple, merge_directory(directory, ids, match_sales_customers(sales, ids)).collect()))
    assert got == [("ANN LTD", "Ann Ltd", "Port", "Al", "1", "a@x", 4, 2, Decimal(5)), ("Cy", "Cy", "", "", "", "", 1, 0, 0)]


def test_customers_who_stopped_buying(spark):
    # made-up purchases: Ann buys on days 0, 1, 1, 4, 14 under two spellings: gaps 1, 3, 10
    start = dt.date(2024, 1, 1)
    bought = [("Ann", 0), ("ANN", 1), ("Ann ", 1), ("ANN", 4), ("ANN", 14), ("Bo", 0), ("Bo", 2), ("Bo", 8), ("Cy", 30), ("Di", 3),
              (None, 40), ("Ed", None)]
    sales = spark.createDataFrame([(c, d if d is None else start + dt.timedelta(days=d), None) for c, d in bought], SALES)
    got = {r.customer: tuple(r)[2:] for r in customer_churn_watch(sales, weeks=2).collect()}
    assert got == {"ANN": (26, 4, 3.0), "Bo": (32, 3, 4.0), "Di": (37, 1, None)}


def test_backtest_learns_nothing_from_the_weeks_it_predicts(spark, sf001):
    monday = dt.date(2025, 11, 3)
    harvests = inputs.harvests(spark, sf001)
    other = harvests.withColumn("quantity", F.when(F.col("date") >= F.lit(monday), 1).otherwise(F.col("quantity"))
                                .cast("decimal(18,3)"))
    a, b = ({(r.greenhouse, r.week_start): r for r in harvest_backtest(h, monday).collect()} for h in (harvests, other))
    assert a.keys() == b.keys() and len(a) == 8 * len({g for g, _ in a})
    assert all(a[k].forecast_kg == pytest.approx(b[k].forecast_kg) for k in a)
    assert all(a[k].actual_kg != b[k].actual_kg for k in a if a[k].actual_kg > 100)


def test_forecast_has_one_row_a_month_when_ledgers_end_apart(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 5) for m in range(24)]
    sales = spark.createDataFrame([("a", m, Decimal(100)) for m in months], SALES)
    costs = spark.createDataFrame([(m, Decimal(40)) for m in months[:-2]], "date date, total_cost decimal(18,2)")
    got = sorted(revenue_cost_forecast(sales, costs, 3).collect())
    assert [r.month for r in got] == ["2025-01", "2025-02", "2025-03"]
    assert all((r.revenue_forecast, r.cost_forecast) == pytest.approx((100, 40)) for r in got)


def test_report_includes_entries_as_soon_as_they_are_taken_in(spark, tmp_path, store):
    # made-up entries; the customer and the funding source are listed with the existing exports
    sale = dict(sale_date="05/03/24", customer="Ann", size="big", unit="kg", quantity="0.5", unit_price="0.25", total_price="9")
    cost = dict(cost_date="06/03/24", item="fuel", category="Fuel & Power", total_cost="10", source_of_funds="Bank", entered_by="Ayo")
    book = [dict(name="Ann", location="Town")]
    held = write_raw(spark, f"{tmp_path}/held", {"sale_entries": [sale], "customer_book": book,
                                                 "funding_rules": [dict(entered_by="Ayo", source_of_funds="Bank")]})
    new = [write_raw(spark, f"{tmp_path}/{n}", {"sale_entries": [{**sale, "line_no": n}, {**sale, "line_no": 9, "customer": "Bo"}],
                                                "cost_entries": [{**cost, "line_no": n}]}) for n in (2, 3)]
    seen = []
    for folder in (new[0], new[0], new[1]):
        report = farm.record_entries_and_report(spark, held, folder, store, dt.date(2025, 12, 31))
        seen.append([tuple(r) for r in report.collect()])
    # 0.5 kg at 0.25 is 0.125, half to even 0.12
    assert seen == [[("2024-03", Decimal(f"9.{12 * n}"), 10 * n, 0, 0, 0, 1 + 2 * n)] for n in (1, 1, 2)]


def test_dashboard_writes_every_table_and_counts_accepted_entries(spark, sf001, tmp_path, store):
    plain = {r.table: r for r in dashboard.dashboard_refresh(spark, sf001, f"{store}/a").where("kind = 'report'").collect()}
    assert {"top_cost_categories", "customer_names", "sales_customers"} <= set(plain)
    assert all(r.rows > 0 for r in plain.values())
    new = write_raw(spark, f"{tmp_path}/new", {"greenhouse_harvests": [dict(
        line_no=10**9, harvest_date="05/03/24", customer="Ann", greenhouse="Block A", total="7")],
        "customer_book": [dict(name="Ann", location="Town")]})
    farm.intake.harvest_entry_intake(spark, new, dt.date(2025, 12, 31), store=f"{store}/e")
    more = {r.table: r for r in dashboard.dashboard_refresh(spark, sf001, f"{store}/b", f"{store}/e").collect()}
    assert more["harvest_register"].rows == plain["harvest_register"].rows + 1


def test_stream_batch_cut_short_is_written_once(spark, tmp_path, monkeypatch):
    # made-up costs; the job dies after the rows of its first batch are written
    base, cost = str(tmp_path), dict(cost_date="06/03/24", item="fuel", category="Fuel & Power", total_cost="10",
                                     source_of_funds="Bank", entered_by="Ayo")
    raw_table(spark, "cost_entries", [cost, {**cost, "total_cost": "x"}]).write.parquet(f"{base}/in/part-0")
    rules = raw_table(spark, "funding_rules", [dict(entered_by="Ayo", source_of_funds="Bank")])

    def run():
        S.await_all(S.start_cost_intake(spark, f"{base}/in/*", rules, f"{base}/cp", f"{base}/s", dt.date(2025, 12, 31)))

    def killed(*_):
        raise RuntimeError("killed")

    with monkeypatch.context() as m:
        m.setattr(store_module, "_record", killed)
        with pytest.raises(Exception, match="killed"):
            run()
    run()
    assert [r.reject_reason for r in S.read_cost_intake(spark, f"{base}/s").orderBy("row_id").collect()] == [None, "total"]
    assert inputs.read_appended(spark, f"{base}/s/ledgers/costs").count() == 1


def test_changes_shuffle_cells_alone(spark):
    rows = raw_table(spark, "deposit_entries", [dict(amount="1")])
    assert "sha2" not in ledger_changes(rows, rows, "deposit_entries")._jdf.queryExecution().analyzed().toString()


def test_churn_watch_reads_the_ledger_once(spark):
    sales = spark.createDataFrame([("Ayo", dt.date(2024, 1, 1)), ("Bo", dt.date(2024, 3, 1))], "customer string, date date")
    got = customer_churn_watch(sales, 1)
    assert [r.customer for r in got.collect()] == ["Ayo"]
    assert got.inputFiles() and "ExistingRDD" not in got._jdf.queryExecution().executedPlan().toString()


def test_next_sale_is_found_without_summing_anew(spark):
    day = dt.date(2024, 1, 10)
    sent = spark.createDataFrame([("lines", "1", day, "Ayo", "GH", 5)],
                                 "source string, source_key string, date date, customer string, structure string, quantity int")
    sales = spark.createDataFrame([("AYO", dt.date(2024, 1, 9)), ("Ayo", dt.date(2024, 2, 9)), ("ayo", dt.date(2024, 3, 9))],
                                  "customer string, date date")
    got = unbilled_deliveries(sent, sales)
    assert [(r.previous_sale, r.next_sale) for r in got.collect()] == [(dt.date(2024, 1, 9), dt.date(2024, 2, 9))]
    assert "unboundedfollowing" not in got._jdf.queryExecution().analyzed().toString().lower()


def test_star_schema_parses_every_ledger_once(spark, tmp_path, monkeypatch):
    folder, read = write_raw(spark, str(tmp_path / "raw"), {"sale_entries": [dict(sale_date="01/03/24", customer="Ayo", total_price="5")]}), []
    monkeypatch.setattr(star, "with_ids", lambda df, *a, f=star.with_ids: read.extend(df.inputFiles()) or f(df, *a))
    assert star.star_schema_build(spark, folder, str(tmp_path / "store")).count() == 1
    assert read and not [f for f in read if "/raw/" in f]
