"""Hand-worked cases of the reports that look for mistakes in the ledgers.

All entries below are made up for the tests.
"""

from decimal import Decimal

from ledgerlens.operators.quality import duplicate_groups
from ledgerlens.plans import accounts, costs, quality
from tests.rows import raw_table, write_raw


def test_totals_that_disagree_with_their_parts(spark, tmp_path):
    folder = write_raw(spark, str(tmp_path / "raw"), {
        "sale_entries": [
            dict(sale_date="01/03/24", quantity="2", unit_price="500", total_price="1,000"),
            dict(sale_date="01/03/24", quantity="2", unit_price="500", total_price="900"),   # a discount
            dict(sale_date="01/03/24", quantity="0", unit_price="500", total_price="700"),   # a quantity left at zero
            dict(sale_date="01/03/24", quantity="3", unit_price="500", total_price="n/a"),   # the total is worked out
            dict(sale_date="soon", quantity="0.5", unit_price="0.05", total_price="0.02"),   # 0.025 goes to the even cent
            dict(sale_date="01/03/24", quantity="2", total_price="80"),
        ],
        "greenhouse_harvests": [
            dict(harvest_date="01/03/24", line_1="1.5", line_9="2", total="3.5 KG"),
            dict(harvest_date="01/03/24", line_1="1.5", line_9="2"),                         # kilograms missing from reports
            dict(harvest_date="01/03/24", line_1="few", total="40"),                         # entered as a total
            dict(line_1="1", total="2"),
        ]})
    got = {(r.table_name, r.line_no): (r.stated_total, r.computed_total, r.difference)
           for r in quality.total_mismatch_report(spark, folder).collect()}
    assert got == {("sale_entries", 2): (900, 1000, -100), ("sale_entries", 3): (700, 0, 700),
                   ("greenhouse_harvests", 2): (0, Decimal("3.5"), Decimal("-3.5"))}


def test_cells_that_no_report_can_read(spark, tmp_path):
    folder = write_raw(spark, str(tmp_path / "raw"), {
        "sale_entries": [dict(quantity="12.5 kg", unit_price="1.2m", total_price=" 1,000 ", amount_paid="half")],
        "deposit_entries": [dict(amount="5K UGX"), dict(amount="NaN"), dict(amount="")],
        "greenhouse_harvests": [dict(harvest_date="soon", line_2="1,250", total="30 kgs"), dict(line_2="x")]})
    got = {(r.table_name, r.line_no, r.column_name): (r.value, r.suggested)
           for r in quality.unreadable_amounts(spark, folder).collect()}
    assert got == {("sale_entries", 1, "quantity"): ("12.5 kg", Decimal("12.5")),
                   ("sale_entries", 1, "unit_price"): ("1.2m", 1_200_000), ("sale_entries", 1, "amount_paid"): ("half", None),
                   ("deposit_entries", 1, "amount"): ("5K UGX", 5000),
                   ("greenhouse_harvests", 1, "line_2"): ("1,250", 1250)}


def test_cash_from_sales_and_where_it_went(spark, tmp_path):
    folder = write_raw(spark, str(tmp_path / "raw"), {
        "sale_entries": [dict(sale_date="01/03/24", total_price="900", amount_paid="1,000"),
                         dict(sale_date="02/03/24", total_price="900", amount_paid="later"),
                         dict(sale_date="soon", total_price="900", amount_paid="500")],
        "cost_entries": [dict(cost_date="03/03/24", item="pay", category="labour", total_cost="300", source_of_funds=" SALES "),
                         dict(cost_date="03/03/24", item="pay", category="labour", total_cost="70", source_of_funds="Bank")],
        "deposit_entries": [dict(deposit_date="01/05/24", amount="250")]})
    got = sorted(tuple(r) for r in accounts.sales_cash_reconciliation(spark, folder).collect())
    assert got == [("2024-03", 1000, 300, 0, 700, 700), ("2024-05", 0, 0, 250, -250, 450)]


def test_spend_by_word_of_the_narrative(spark, tmp_path):
    cost = dict(cost_date="01/03/24", category="irrigation")
    folder = write_raw(spark, str(tmp_path / "raw"), {"cost_entries": [
        cost | dict(item="Drip-pipes, 2 DRIP", total_cost="60"), cost | dict(item="pipes", total_cost="20"),
        cost | dict(item="12", total_cost="20")]})
    got = {r.word: (r.total_cost, r.transactions, r.share_pct) for r in costs.supplier_spend_by_item(spark, folder).collect()}
    assert got == {"drip": (60, 1, 60.0), "pipes": (80, 2, 80.0)}


def test_repeated_lines_stay_out_of_the_drivers_memory(spark):
    sales = raw_table(spark, "sale_entries", [dict(customer="Ayo"), dict(customer="Bo"), dict(customer="Ayo"), {}, {}])
    costs = raw_table(spark, "cost_entries", [dict(item="Ayo"), {}, {}])
    got = duplicate_groups({"sale_entries": sales, "cost_entries": costs})
    assert sorted(map(tuple, got.collect())) == [("cost_entries", 2, 2, [2, 3]), ("sale_entries", 1, 2, [1, 3]),
                                                 ("sale_entries", 4, 2, [4, 5])]
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
