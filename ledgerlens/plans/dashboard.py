"""Dashboard refresh: load every ledger once, then rebuild every report table.

The ledgers are cleaned and written first; all reports then read the
written typed tables, so the raw exports are parsed once per refresh
instead of once per report.  Each report lands in
``<store>/reports/<name>/run=<id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cash as K
from ledgerlens.operators import costs as C
from ledgerlens.operators import customers as U
from ledgerlens.operators import harvests as H
from ledgerlens.operators import sales as S
from ledgerlens.plans import inputs, loads
from ledgerlens.session import store_root
from ledgerlens.sources.ledgers import lines_as_harvests
from ledgerlens.sources.store import new_run_id, write_version


def report_tables(costs: DataFrame, sales: DataFrame, deposits: DataFrame, withdrawals: DataFrame,
                  directory: DataFrame, harvests: DataFrame, lines: DataFrame,
                  customer_book: DataFrame) -> dict[str, DataFrame]:
    """Every page's report tables from the typed ledgers and the customer book."""
    return {
        "cost_kpis": C.cost_kpis(costs),
        "cost_by_month": C.cost_by_month(costs),
        "cost_month_extremes": C.cost_month_extremes(costs),
        "cost_by_category": C.cost_by_category(costs),
        "cost_top_share": C.cost_top_share(costs),
        "cost_recent_days": C.cost_recent_days(costs),
        "top_cost_categories": C.top_cost_categories(costs),
        "category_performance": C.category_performance(costs),
        "cost_statement": C.cost_statement(costs),
        "sales_kpis": S.sales_kpis(sales),
        "revenue_by_month": S.revenue_by_month(sales),
        "profit_and_loss_monthly": S.profit_and_loss_monthly(sales, costs),
        "revenue_month_extremes": S.revenue_month_extremes(sales),
        "sales_recent_days": S.sales_recent_days(sales),
        "sales_register": S.sales_register(sales),
        "sales_customers": S.sales_customers(sales),
        "customer_kpis": U.customer_kpis(sales),
        "customer_summary": U.customer_summary(sales),
        "customer_performance": U.customer_performance(sales),
        "top_customers": U.top_customers(sales),
        "customer_names": U.customer_names(customer_book),
        "customer_directory": U.customer_directory(directory),
        "harvest_kpis": H.harvest_kpis(harvests),
        "harvest_daily": H.harvest_daily(harvests),
        "top_greenhouses": H.top_greenhouses(harvests),
        "harvest_register": H.harvest_register(harvests),
        "line_performance": H.line_performance(lines),
        "stock_balance": H.stock_balance(harvests, sales),
        "deposit_monthly": K.cash_monthly(deposits, "deposits"),
        "deposit_statement": K.cash_statement(deposits),
        "withdrawal_monthly": K.cash_monthly(withdrawals, "withdrawals"),
        "withdrawal_statement": K.cash_statement(withdrawals, extra=("reason",)),
        "cash_position_monthly": K.cash_position_monthly(deposits, withdrawals),
    }


def dashboard_refresh(spark: SparkSession, source_dir: str, store: str | None = None,
                      entries: str | None = None) -> DataFrame:
    """Load all ledgers, write all report tables and return one row per table
    written: table, kind (ledger or report), rows and path.

    ``entries`` is the store whose accepted entries the reports count as well.
    Leave it out where the exports themselves went through intake.
    """
    root = store_root(spark, store)
    run = new_run_id()
    harvests, lines = loads.harvest_history_tables(spark, source_dir, root)
    ledgers = {
        "costs": loads.costs_ledger_load(spark, source_dir, root),
        "sales": loads.sales_ledger_load(spark, source_dir, root),
        "deposits": loads.deposits_ledger_load(spark, source_dir, root),
        "withdrawals": loads.withdrawals_ledger_load(spark, source_dir, root),
        "customers": loads.customer_directory_load(spark, source_dir, root),
        "harvests": harvests,
    }
    current = {name: inputs.with_entries(df, name, entries) for name, df in ledgers.items() if name != "harvests"}
    new_lines = inputs.entries(lines, "harvest_lines", entries)
    if new_lines is not None:
        lines, harvests = lines.unionByName(new_lines), harvests.unionByName(lines_as_harvests(new_lines))
    reports = report_tables(current["costs"], current["sales"], current["deposits"], current["withdrawals"],
                            current["customers"], harvests, lines, inputs.raw(spark, source_dir, "customer_book"))
    summary = [(name, "ledger", df.count(), "") for name, df in ledgers.items()]
    for name, df in reports.items():
        path = write_version(df, f"{root}/reports", name, (), run)
        summary.append((name, "report", spark.read.parquet(path).count(), path))
    return spark.createDataFrame(summary, "table string, kind string, rows long, path string")
