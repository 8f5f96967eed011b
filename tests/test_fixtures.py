"""Hand-worked cases: small raw tables with known answers.

All names and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans import cash, costs, customers, harvests, sales
from tests.rows import write_raw

SALES = [
    dict(sale_date="05/03/24", customer="  Acme ", quantity="10", unit_price="5,000", total_price="50,000"),
    dict(sale_date="6/3/2024", customer="Acme", quantity="2.5", unit_price="4000"),
    dict(sale_date="20/04/24", customer="Bolt", quantity="4", unit_price="5000", total_price="18000"),
    dict(sale_date="21/04/24", customer="Bolt", quantity="0", unit_price="0", total_price="0"),
    dict(sale_date="soon", customer="Cora", quantity="3", unit_price="6000", total_price="n/a"),
    dict(customer="Cora", quantity="0", unit_price="5000"),
    dict(sale_date="22/04/24", quantity="1"),
]
COSTS = [
    dict(cost_date="10/01/23", item="trays", category="soil_&_compost", total_cost="100000"),
    dict(cost_date="15/01/24", item="pay", category="Irrigation & Water", total_cost="300000"),
    dict(cost_date="20/02/24", item="pay", category="irrigation_&_water", total_cost="300000"),
    dict(cost_date="21/02/24", item="power", category="fuel_&_power", total_cost="50000"),
    dict(cost_date="22/02/24", category="fuel_&_power", total_cost="9000"),
    dict(cost_date="31/02/24", item="power", category="fuel_&_power", total_cost="7000"),
]
DEPOSITS = [
    dict(deposit_date="05/01/23", amount="100"),
    dict(deposit_date="09/01/24", amount="200"),
    dict(deposit_date="01/02/24", amount="50"),
]
SUBMISSIONS = [
    dict(instance_id="h1", harvest_date="01/03/24", client_name="Acme", entered_by="clerk_1"),
    dict(instance_id="h2", harvest_date="02/03/24", client_name="Bolt"),
]
STRUCTURES = [
    dict(parent_key="h1", structure_name="A", qty_small="5", qty_big="7"),
    dict(parent_key="h1", structure_name="B", qty_big="3"),
    dict(parent_key="h2", structure_name="A", qty_small="1", qty_big="1"),
    dict(parent_key="h9", structure_name="A", qty_small="2", qty_big="2"),
]
LINES = [
    dict(harvest_date="10/03/24", greenhouse="A", line_1="10", line_2="0", total="10 KGS"),
    dict(harvest_date="20/04/2024", greenhouse="A", line_1="20", line_2="6", total="26KG"),
    dict(harvest_date="21/04/24", greenhouse="B", line_1="0", line_2="0", total="40"),
    dict(harvest_date="21/04/24", greenhouse="B", line_1="4", line_2="0"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("fixture")), {
        "sale_entries": SALES, "cost_entries": COSTS, "deposit_entries": DEPOSITS,
        "harvest_submissions": SUBMISSIONS, "harvest_structures": STRUCTURES, "greenhouse_harvests": LINES,
    })


def test_sales_kpis(spark, folder):
    k = sales.sales_kpis(spark, folder).first()
    assert (k.transactions, k.revenue, k.quantity, k.customers) == (6, Decimal("96000.00"), Decimal("20.500"), 3)
    assert k.revenue_per_transaction == 16000.0
    assert k.mean_unit_price == 4000.0


def test_revenue_month_extremes(spark, folder):
    e = sales.revenue_month_extremes(spark, folder).first()
    assert (e.best_month, e.best_revenue, e.worst_month, e.worst_revenue) == (
        "2024-03", Decimal("60000.00"), "2024-04", Decimal("18000.00"))


def test_customer_summary(spark, folder):
    rows = {r.customer: (r.revenue, r.transactions, r.average_order)
            for r in customers.customer_summary(spark, folder).collect()}
    assert rows == {"Acme": (Decimal("60000.00"), 2, 30000.0), "Bolt": (Decimal("18000.00"), 2, 9000.0),
                    "Cora": (Decimal("18000.00"), 0, None)}


def test_sales_register_orders_undated_last(spark, folder):
    reg = sales.sales_register(spark, folder).orderBy("line_number").collect()
    assert [r.line_number for r in reg] == list(range(1, 7))
    assert reg[0].date == dt.date(2024, 4, 22)
    assert reg[-1].date is None


def test_cost_kpis(spark, folder):
    k = costs.cost_kpis(spark, folder).first()
    assert k.total_cost == Decimal("750000.00")
    assert (k.transactions, k.categories, k.months_covered, k.calendar_months) == (4, 3, 2, 3)
    assert (k.days_span, k.weeks) == (407, 58)
    assert k.avg_per_month == 375000.0
    assert k.top_category == "Irrigation & Water"


def test_cost_top_share(spark, folder):
    top = costs.cost_top_share(spark, folder).orderBy("rank").first()
    assert top.category == "Irrigation & Water"
    assert top.share_pct == pytest.approx(80.0)


def test_deposit_monthly_by_year_and_merged(spark, folder):
    assert cash.deposit_monthly(spark, folder).count() == 3
    merged = {(r.year, r.month): r.total for r in cash.deposit_monthly(spark, folder, merge_years=True).collect()}
    assert merged == {(2024, 1): Decimal("300.00"), (2024, 2): Decimal("50.00")}


def test_deposit_statement_merged_years(spark, folder):
    rows = cash.deposit_statement(spark, folder, merge_years=True).orderBy("month", "line_number").collect()
    assert [(r.year, r.month, r.line_number, r.amount) for r in rows] == [
        (2024, 1, 1, Decimal("200.00")), (2024, 1, 2, Decimal("100.00")), (2024, 2, 1, Decimal("50.00"))]


def test_harvest_union(spark, folder):
    k = harvests.harvest_kpis(spark, folder).first()
    assert (k.events, k.volume) == (6, Decimal("91.000"))


def test_top_greenhouses(spark, folder):
    rows = [(r.structure, r.volume) for r in harvests.top_greenhouses(spark, folder).orderBy("rank").collect()]
    assert rows == [("A", Decimal("48.000")), ("B", Decimal("43.000"))]


def test_stock_balance(spark, folder):
    s = harvests.stock_balance(spark, folder).first()
    assert (s.first_date, s.last_date) == (dt.date(2024, 3, 1), dt.date(2024, 4, 21))
    assert (s.harvested, s.sold, s.balance) == (Decimal("91.000"), Decimal("16.500"), Decimal("74.500"))


def test_line_performance(spark, folder):
    rows = {(r.greenhouse, r.line): (r.mean_kg, r.harvests, r.total_kg)
            for r in harvests.line_performance(spark, folder).collect()}
    assert rows == {("A", 1): (15.0, 2, Decimal("30.000")), ("A", 2): (6.0, 1, Decimal("6.000")),
                    ("B", 1): (4.0, 1, Decimal("4.000"))}
