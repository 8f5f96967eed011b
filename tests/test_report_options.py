"""Reports over chosen rows, and over entries that intake accepted."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.functions.text import name_key
from ledgerlens.operators.classify import suggest_categories
from ledgerlens.operators.harvests import stock_balance
from ledgerlens.plans import costs, customers, harvests, inputs, intake, models, pages, sales
from ledgerlens.sources.raw import RAW_SCHEMAS


@pytest.fixture()
def folders(spark, tmp_path):
    """Made-up exports: a ledger with one sale, and a folder with one new sale."""
    def sale(date, quantity):
        return (2, "", date, "Ann", "big", "kg", "10", quantity, "", "Paid", "0", "", "bo")

    for name, row in (("ledger", sale("05/01/2024", "3")), ("new", sale("07/02/2024", "4"))):
        spark.createDataFrame([row], RAW_SCHEMAS["sale_entries"]).write.parquet(f"{tmp_path}/{name}/sale_entries.parquet")
        spark.createDataFrame([("Ann", "Town", "Ann", "1", "")], RAW_SCHEMAS["customer_book"]).write.parquet(
            f"{tmp_path}/{name}/customer_book.parquet")
    return f"{tmp_path}/ledger", f"{tmp_path}/new"


def test_an_accepted_sale_shows_in_the_reports(spark, folders, store):
    ledger, new = folders
    before = {r.month: r.quantity for r in sales.revenue_by_month(spark, ledger, store=store).collect()}
    verdict = intake.sale_entry_intake(spark, new, today=dt.date(2024, 3, 1), floor=dt.date(2020, 1, 1), store=store)
    assert [r.reject_reason for r in verdict.collect()] == [None]
    after = {r.month: r.quantity for r in sales.revenue_by_month(spark, ledger, store=store).collect()}
    assert before == {"2024-01": Decimal(3)}
    assert after == {"2024-01": Decimal(3), "2024-02": Decimal(4)}


def test_reports_take_filters(spark, sf001):
    everything = {r.month: r.transactions for r in sales.revenue_by_month(spark, sf001).collect()}
    chosen = {r.month: r.transactions for r in sales.revenue_by_month(spark, sf001, years=[2024], months=[3, 4]).collect()}
    assert chosen == {m: n for m, n in everything.items() if m in ("2024-03", "2024-04")} and chosen
    start, end = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    dates = [r.date for r in costs.cost_statement(spark, sf001, start=start, end=end).select("date").collect()]
    assert dates and all(start <= d <= end for d in dates)
    assert harvests.harvest_kpis(spark, sf001, years=[1900]).first()[0] == 0


def test_names_match_without_regard_to_case(spark):
    df = spark.createDataFrame([("Groß  Hof", "GROSS HOF")], "a string, b string")
    assert df.where(name_key("a") == name_key("b")).count() == 1


def test_each_greenhouse_has_one_forecast(spark, sf001):
    names = [r.structure for r in models.harvest_volume_forecast(spark, sf001).select("structure").distinct().collect()]
    assert names and len({n.lower() for n in names}) == len(names)


def test_a_row_without_narrative_gets_the_most_frequent_category(spark):
    rows = [(i, "fuel", "Fuel & Power", "Fuel & Power") for i in range(5)] + [(9, "seed", "Seed Stock", "Seed Stock"),
                                                                           (10, None, None, None)]
    df = spark.createDataFrame(rows, "row_id long, item string, category string, category_text string")
    got = {r.row_id: r.suggested_category for r in suggest_categories(df, ["Fuel & Power", "Seed Stock"]).collect()}
    assert got == {10: "Fuel & Power"}


@pytest.mark.parametrize("filters", [{}, dict(years=[2025], months=[1, "June"], customers=["Orundi Grocers"],
                                              categories=["Farm Labour"]), dict(years=[1900])])
def test_page_figures_are_those_of_the_reports(spark, sf001, filters):
    got = {(r.report, r.figure): r for r in pages.filtered_page_figures(spark, sf001, **filters).collect()}
    for job in (costs.cost_kpis, sales.sales_kpis, customers.customer_kpis, harvests.harvest_kpis):
        row = job(spark, sf001, **filters).first().asDict()
        for figure, value in row.items():
            cell = got.pop((job.__name__, figure))
            assert (cell.label if isinstance(value, str) else cell.value) == (value if isinstance(value, str) or value is None
                                                                              else pytest.approx(float(value)))
    deposits = inputs.deposits(spark, sf001, **filters)
    assert got["deposits", "entries"].value == deposits.count()
    # harvests are filtered, the sales beside them never
    held, all_sales = inputs.harvests(spark, sf001, **filters), inputs.sales(spark, sf001)
    balance = stock_balance(held, all_sales).first()
    assert got["stock_balance", "sold"].value == pytest.approx(float(balance.sold))
    assert got["stock_balance", "first_date"].label == (balance.first_date and balance.first_date.isoformat())


def test_page_figures_refuse_an_end_without_a_start(spark, sf001):
    with pytest.raises(ValueError):
        pages.filtered_page_figures(spark, sf001, end=dt.date(2024, 1, 1))
