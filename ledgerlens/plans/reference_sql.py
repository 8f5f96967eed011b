"""Reference SQL (DuckDB dialect) stating what each job returns.

The raw exports are expected as views named after the tables
(``sale_entries``, ``cost_entries``...).  The cleaning rules are spelled
out once as common table expressions and shared by the report queries; the
tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from ledgerlens.vocab import COST_CATEGORIES, GREENHOUSES, MONTH_ABBREVIATIONS, WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)
_DATE_RE = r"'^(\d{1,2})/(\d{1,2}|[A-Za-z]{3})/(\d{2}|\d{4})$'"
_PLAIN_RE = r"'^[+-]?(\d+(\.\d*)?|\.\d+)$'"
_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + "]"


def _sql_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def t(c: str) -> str:
    """Cleaned text: Unicode-trimmed, null when empty or 'nan'."""
    tr = f"trim({c}, {_WS})"
    return f"(CASE WHEN {tr} = '' OR lower({tr}) = 'nan' THEN NULL ELSE {tr} END)"


def day_first_date(x: str) -> str:
    d = f"regexp_extract({x}, {_DATE_RE}, 1)"
    m = f"regexp_extract({x}, {_DATE_RE}, 2)"
    y = f"regexp_extract({x}, {_DATE_RE}, 3)"
    month = (f"(CASE WHEN regexp_matches({m}, '^\\d+$') THEN CAST({m} AS INTEGER) "
             f"ELSE list_position({_MONTHS}, lower({m})) END)")
    year = (f"(CASE WHEN length({y}) = 2 THEN (CASE WHEN CAST({y} AS INTEGER) >= 69 THEN 1900 ELSE 2000 END)"
            f" + CAST({y} AS INTEGER) ELSE CAST({y} AS INTEGER) END)")
    return (f"(CASE WHEN regexp_matches({x}, {_DATE_RE}) AND (regexp_matches({m}, '^\\d+$') OR length({y}) = 4)"
            f" THEN try_cast(printf('%04d-%02d-%02d', {year}, {month}, CAST({d} AS INTEGER)) AS DATE) END)")


def dec(x: str, p: int = 18, s: int = 2, commas: bool = True) -> str:
    v = f"replace({x}, ',', '')" if commas else x
    return f"(CASE WHEN regexp_matches({v}, {_PLAIN_RE}) THEN try_cast({v} AS DECIMAL({p},{s})) END)"


def label(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower(replace({x}, '_', ' ')), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def weight(x: str) -> str:
    return f"coalesce({dec(x, 18, 3, commas=False)}, CAST(0 AS DECIMAL(18,3)))"


def strip_units(x: str) -> str:
    return f"trim(regexp_replace({x}, '\\s*[kK][gG][sS]?\\s*', '', 'g'), {_WS})"


LINES = [f"line_{i}" for i in range(1, 10)]

COSTS_CTE = f"""
costs_t AS (
  SELECT line_no, {t('cost_date')} AS date_text, {t('item')} AS item, {t('category')} AS category_text,
         {t('total_cost')} AS amount_text, {t('source_of_funds')} AS source_of_funds,
         {t('entered_by')} AS entered_by, {t('entered_at')} AS entered_at
  FROM cost_entries),
costs_p AS (
  SELECT *, {day_first_date('date_text')} AS date, {label('category_text')} AS category,
         {dec('amount_text')} AS total_cost
  FROM costs_t),
costs AS (
  SELECT line_no AS row_id, date, item, category, total_cost, CAST(year(date) AS INTEGER) AS year
  FROM costs_p
  WHERE date_text IS NOT NULL AND item IS NOT NULL AND category_text IS NOT NULL AND amount_text IS NOT NULL
    AND date IS NOT NULL AND total_cost IS NOT NULL)"""

SALES_CTE = f"""
sales_t AS (
  SELECT line_no, {t('sale_date')} AS date_text, {t('customer')} AS customer, {t('size')} AS size,
         {t('unit')} AS unit, {t('unit_price')} AS price_text, {t('quantity')} AS quantity_text,
         {t('total_price')} AS total_text, {t('amount_paid')} AS amount_paid, {t('entered_by')} AS entered_by
  FROM sale_entries),
sales_p AS (
  SELECT *, {day_first_date('date_text')} AS date, {dec('price_text')} AS unit_price,
         {dec('quantity_text', 18, 3)} AS quantity, {dec('total_text')} AS entered_total
  FROM sales_t),
sales_b AS (
  SELECT *, coalesce(entered_total,
           try_cast(round_even(CAST(unit_price AS DECIMAL(38,2)) * CAST(quantity AS DECIMAL(38,3)), 2)
                    AS DECIMAL(18,2))) AS total_price
  FROM sales_p),
sales_k AS (
  SELECT * FROM sales_b
  WHERE NOT (date IS NULL AND coalesce(quantity = 0, true) AND coalesce(total_price = 0, true))),
sales AS (
  SELECT line_no AS row_id, date, customer, size, unit, quantity, unit_price, total_price,
         CAST(year(date) AS INTEGER) AS year
  FROM sales_k)"""


def _cash_cte(name: str, table: str, date_col: str, reason: bool) -> str:
    rcol = f", {t('reason')} AS reason" if reason else ""
    rnull = " AND reason IS NULL" if reason else ""
    rout = ", reason" if reason else ""
    return f"""
{name}_t AS (
  SELECT line_no, {t(date_col)} AS date_text, {t('amount')} AS amount_text, {t('entered_by')} AS entered_by,
         {t('entered_at')} AS entered_at{rcol}
  FROM {table}),
{name}_p AS (
  SELECT *, {day_first_date('date_text')} AS date, {dec('amount_text')} AS amount FROM {name}_t),
{name} AS (
  SELECT line_no AS row_id, date, amount{rout}, entered_by, CAST(year(date) AS INTEGER) AS year
  FROM {name}_p
  WHERE NOT (date_text IS NULL AND amount_text IS NULL AND entered_by IS NULL{rnull})
    AND NOT (date_text IS NOT NULL AND date IS NULL)
    AND NOT (amount_text IS NOT NULL AND amount IS NULL))"""


DEPOSITS_CTE = _cash_cte("deposits", "deposit_entries", "deposit_date", False)
WITHDRAWALS_CTE = _cash_cte("withdrawals", "withdrawal_entries", "withdrawal_date", True)

DIRECTORY_CTE = f"""
directory AS (
  SELECT {", ".join(f"coalesce({t(c)}, '') AS {c}" for c in ["name", "location", "contact_person", "phone_number", "email"])}
  FROM customer_book WHERE {t('name')} IS NOT NULL)"""

LINES_CTE = f"""
lines_t AS (
  SELECT line_no, {t('harvest_date')} AS date_text, {", ".join(f"{t(c)} AS {c}" for c in LINES)},
         {t('total')} AS total_text, {t('customer')} AS customer, {t('greenhouse')} AS greenhouse
  FROM greenhouse_harvests),
lines AS (
  SELECT line_no AS row_id, {day_first_date('date_text')} AS date, customer, greenhouse,
         {", ".join(f"{weight(c)} AS {c}" for c in LINES)},
         {weight(strip_units('total_text'))} AS total
  FROM lines_t WHERE date_text IS NOT NULL)"""

HARVESTS_CTE = LINES_CTE + f""",
subs AS (
  SELECT {t('instance_id')} AS instance_id, {t('harvest_date')} AS date_text, {t('client_name')} AS customer,
         {t('entered_by')} AS entered_by
  FROM harvest_submissions),
items AS (
  SELECT {t('parent_key')} AS instance_id, {t('structure_name')} AS structure,
         CAST({weight(t('qty_small'))} + {weight(t('qty_big'))} AS DECIMAL(18,3)) AS quantity
  FROM harvest_structures),
legacy AS (
  SELECT 'legacy' AS source, s.instance_id AS source_key, {day_first_date('s.date_text')} AS date, s.customer,
         i.structure, i.quantity, s.entered_by
  FROM items i JOIN subs s ON i.instance_id = s.instance_id
  WHERE s.date_text IS NOT NULL AND s.customer IS NOT NULL AND i.structure IS NOT NULL
    AND s.entered_by IS NOT NULL AND {day_first_date('s.date_text')} IS NOT NULL),
harvests AS (
  SELECT * FROM legacy
  UNION ALL
  SELECT 'lines', CAST(row_id AS VARCHAR), date, customer, greenhouse, total, CAST(NULL AS VARCHAR) FROM lines)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


M2 = "DECIMAL(28,2)"
K3 = "DECIMAL(28,3)"


def ratio(num: str, den: str, zero: str = "0") -> str:
    return f"(CASE WHEN coalesce({den}, 0) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) ELSE {zero} END)"


def ym(d: str) -> str:
    return f"strftime({d}, '%Y-%m')"


# ------------------------------------------------------------------ loads

COSTS_LEDGER_LOAD_SQL = with_(COSTS_CTE) + "SELECT * FROM costs"
SALES_LEDGER_LOAD_SQL = with_(SALES_CTE) + "SELECT * FROM sales"
DEPOSITS_LEDGER_LOAD_SQL = with_(DEPOSITS_CTE) + "SELECT * FROM deposits"
WITHDRAWALS_LEDGER_LOAD_SQL = with_(WITHDRAWALS_CTE) + "SELECT * FROM withdrawals"
CUSTOMER_DIRECTORY_LOAD_SQL = with_(DIRECTORY_CTE) + "SELECT * FROM directory"
HARVEST_HISTORY_LOAD_SQL = with_(HARVESTS_CTE) + "SELECT * FROM harvests"

# ------------------------------------------------------------------ costs

COST_KPIS_SQL = with_(COSTS_CTE, """
cube AS (SELECT category, year(date) AS y, month(date) AS m, sum(total_cost) AS t, count(*) AS n,
                min(date) AS f, max(date) AS l FROM costs GROUP BY ALL),
bycat AS (SELECT category, sum(t) AS t FROM cube GROUP BY category),
k AS (SELECT coalesce(sum(t), 0) AS total_cost, coalesce(sum(n), 0) AS transactions,
             count(DISTINCT category) AS categories, count(DISTINCT m) AS months_covered,
             count(DISTINCT y * 100 + m) AS calendar_months,
             coalesce(datediff('day', min(f), max(l)), 0) AS days_span FROM cube)""") + f"""
SELECT CAST(total_cost AS {M2}) AS total_cost, CAST(transactions AS BIGINT) AS transactions,
       CAST(categories AS BIGINT) AS categories, CAST(months_covered AS BIGINT) AS months_covered,
       {ratio('total_cost', 'months_covered')} AS avg_per_month,
       CAST(calendar_months AS BIGINT) AS calendar_months,
       {ratio('total_cost', 'calendar_months')} AS avg_per_calendar_month,
       {ratio('total_cost', 'transactions')} AS avg_per_transaction,
       CAST(days_span AS INTEGER) AS days_span, CAST(floor(days_span / 7) AS INTEGER) AS weeks,
       {ratio('total_cost', 'floor(days_span / 7)')} AS avg_per_week,
       (SELECT category FROM bycat ORDER BY t DESC, category LIMIT 1) AS top_category
FROM k"""

COST_BY_MONTH_SQL = with_(COSTS_CTE) + f"""
SELECT {ym('date')} AS month, CAST(sum(total_cost) AS {M2}) AS total_cost, count(*) AS transactions
FROM costs GROUP BY 1"""

COST_MONTH_EXTREMES_SQL = with_(COSTS_CTE, f"""
m AS (SELECT {ym('date')} AS month, CAST(sum(total_cost) AS {M2}) AS total_cost FROM costs GROUP BY 1)""") + """
SELECT (SELECT month FROM m ORDER BY total_cost DESC, month LIMIT 1) AS highest_month,
       (SELECT max(total_cost) FROM m) AS highest_total,
       (SELECT month FROM m ORDER BY total_cost ASC, month LIMIT 1) AS lowest_month,
       (SELECT min(total_cost) FROM m) AS lowest_total"""

COST_BY_CATEGORY_SQL = with_(COSTS_CTE) + f"""
SELECT category, CAST(sum(total_cost) AS {M2}) AS total_cost, count(*) AS transactions FROM costs GROUP BY 1"""

_RANKED_CATS = with_(COSTS_CTE, f"""
c AS (SELECT category, CAST(sum(total_cost) AS {M2}) AS total_cost, count(*) AS transactions
      FROM costs GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_cost DESC, category) AS INTEGER) AS rank FROM c)""")

TOP_COST_CATEGORIES_SQL = _RANKED_CATS + "SELECT rank, category, total_cost FROM r WHERE rank <= 10"

CATEGORY_PERFORMANCE_SQL = _RANKED_CATS + f"""
SELECT rank, category, total_cost, transactions, {ratio('total_cost', 'transactions')} AS mean_cost
FROM r WHERE rank <= 10"""

COST_TOP_SHARE_SQL = _RANKED_CATS + """
SELECT rank, category, total_cost,
       CASE WHEN (SELECT sum(total_cost) FROM c) > 0
            THEN 100.0 * CAST(total_cost AS DOUBLE) / CAST((SELECT sum(total_cost) FROM c) AS DOUBLE)
            ELSE 0 END AS share_pct
FROM r WHERE rank <= 5"""

COST_RECENT_DAYS_SQL = with_(COSTS_CTE) + f"""
SELECT date, CAST(sum(total_cost) AS {M2}) AS total_cost, count(*) AS transactions
FROM costs GROUP BY date ORDER BY date DESC LIMIT 30"""

COST_STATEMENT_SQL = with_(COSTS_CTE) + """
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY date DESC, row_id DESC) AS INTEGER)
         AS line_number, row_id, date, item, total_cost
FROM costs"""

COST_CATEGORY_MONTH_MATRIX_SQL = with_(COSTS_CTE, f"""
c AS (SELECT {ym('date')} AS month, category, CAST(sum(total_cost) AS {M2}) AS total_cost,
             count(*) AS transactions FROM costs GROUP BY 1, 2)""") + """
SELECT month, category, total_cost, transactions,
       CASE WHEN sum(total_cost) OVER (PARTITION BY month) > 0
            THEN 100.0 * CAST(total_cost AS DOUBLE) / CAST(sum(total_cost) OVER (PARTITION BY month) AS DOUBLE)
            ELSE 0 END AS share_pct
FROM c"""

# ------------------------------------------------------------------ sales

_OVERVIEW = f"""
SELECT count(*) AS transactions, CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS {K3}) AS quantity, count(DISTINCT customer) AS customers,
       sum(unit_price) AS price_sum, count(unit_price) AS price_count
FROM sales"""

SALES_OVERVIEW_SQL = with_(SALES_CTE, f"o AS ({_OVERVIEW})") + \
    "SELECT transactions, revenue, quantity, customers FROM o"

SALES_KPIS_SQL = with_(SALES_CTE, f"o AS ({_OVERVIEW})") + f"""
SELECT transactions, revenue, quantity, customers,
       {ratio('revenue', 'transactions')} AS revenue_per_transaction,
       {ratio('price_sum', 'price_count')} AS mean_unit_price,
       {ratio('quantity', 'transactions')} AS kg_per_transaction,
       {ratio('revenue', 'customers')} AS revenue_per_customer
FROM o"""

_BY_MONTH = f"""
SELECT {ym('date')} AS month, CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS {K3}) AS quantity, count(*) AS transactions
FROM sales WHERE date IS NOT NULL GROUP BY 1"""

REVENUE_BY_MONTH_SQL = with_(SALES_CTE) + _BY_MONTH

PROFIT_AND_LOSS_MONTHLY_SQL = with_(SALES_CTE, COSTS_CTE, f"""
s AS ({_BY_MONTH}),
c AS (SELECT {ym('date')} AS month, sum(total_cost) AS costs FROM costs GROUP BY 1),
j AS (SELECT coalesce(s.month, c.month) AS month, CAST(coalesce(revenue, 0) AS {M2}) AS revenue,
             CAST(coalesce(costs, 0) AS {M2}) AS costs
      FROM s FULL OUTER JOIN c ON s.month = c.month)""") + """
SELECT month, revenue, costs, CAST(revenue - costs AS DECIMAL(29,2)) AS profit,
       CASE WHEN revenue > 0 THEN 100 * CAST(revenue - costs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM j"""

REVENUE_MONTH_EXTREMES_SQL = with_(SALES_CTE, f"m AS ({_BY_MONTH})") + """
SELECT (SELECT month FROM m ORDER BY revenue DESC, month LIMIT 1) AS best_month,
       (SELECT max(revenue) FROM m) AS best_revenue,
       (SELECT month FROM m ORDER BY revenue ASC, month LIMIT 1) AS worst_month,
       (SELECT min(revenue) FROM m) AS worst_revenue"""

REVENUE_BY_SIZE_MONTH_SQL = with_(SALES_CTE, f"""
c AS (SELECT {ym('date')} AS month, size, CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue,
             CAST(coalesce(sum(quantity), 0) AS {K3}) AS quantity, count(*) AS transactions
      FROM sales WHERE date IS NOT NULL AND size IS NOT NULL GROUP BY 1, 2)""") + f"""
SELECT *, {ratio('revenue', 'quantity', 'NULL')} AS avg_price_per_kg FROM c"""

REVENUE_YEAR_OVER_YEAR_SQL = with_(SALES_CTE, f"m AS ({_BY_MONTH})") + """
SELECT a.month, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0
            THEN 100.0 * (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE)
       END AS change_pct
FROM m a LEFT JOIN m b
  ON b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 YEAR, '%Y-%m')"""

SALES_RECENT_DAYS_SQL = with_(SALES_CTE) + f"""
SELECT date, CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS {K3}) AS quantity, count(*) AS transactions
FROM sales WHERE date IS NOT NULL GROUP BY date ORDER BY date DESC LIMIT 30"""

SALES_CUSTOMERS_SQL = with_(SALES_CTE) + "SELECT DISTINCT customer FROM sales WHERE customer IS NOT NULL"

CALENDAR_COLUMNS_SQL = with_(SALES_CTE) + """
SELECT row_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%B') AS month_name, strftime(date, '%Y-%m') AS year_month,
       strftime(date, '%B %Y') AS month_label
FROM sales"""

SALES_REGISTER_SQL = with_(SALES_CTE) + """
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, row_id DESC) AS line_number, row_id, date, customer,
       size, quantity, unit, unit_price, total_price
FROM sales"""

# ------------------------------------------------------------------ customers

CUSTOMER_SUMMARY_SQL = with_(SALES_CTE, f"""
p AS (SELECT customer, CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue, count(date) AS transactions,
             CAST(coalesce(sum(quantity), 0) AS {K3}) AS quantity, min(date) AS first_purchase,
             max(date) AS last_purchase
      FROM sales WHERE customer IS NOT NULL GROUP BY customer)""") + f"""
SELECT customer, revenue, transactions, {ratio('revenue', 'transactions', 'NULL')} AS average_order, quantity,
       first_purchase, last_purchase
FROM p"""

CUSTOMER_SUBTOTALS_SQL = with_(SALES_CTE) + f"""
SELECT customer, CAST(coalesce(sum(quantity), 0) AS {K3}) AS quantity,
       CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue
FROM sales WHERE customer IS NOT NULL GROUP BY customer"""

TOP_CUSTOMERS_SQL = with_(SALES_CTE, f"""
s AS (SELECT customer, CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue
      FROM sales WHERE customer IS NOT NULL GROUP BY customer)""") + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer) AS INTEGER) AS rank, customer, revenue
FROM s ORDER BY revenue DESC, customer LIMIT 10"""

CUSTOMER_PERFORMANCE_SQL = with_(SALES_CTE, f"""
s AS (SELECT customer, CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue, count(total_price) AS priced_lines,
             CAST(coalesce(sum(quantity), 0) AS {K3}) AS quantity
      FROM sales WHERE customer IS NOT NULL GROUP BY customer)""") + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer) AS INTEGER) AS rank, customer, revenue,
       priced_lines, {ratio('revenue', 'priced_lines', 'NULL')} AS mean_line_value, quantity
FROM s ORDER BY revenue DESC, customer LIMIT 8"""

CUSTOMER_KPIS_SQL = with_(SALES_CTE, """
p AS (SELECT customer, coalesce(sum(total_price), 0) AS revenue, count(*) AS lines
      FROM sales WHERE customer IS NOT NULL GROUP BY customer)""") + f"""
SELECT count(*) AS customer_count, {ratio('sum(revenue)', 'count(*)')} AS mean_customer_revenue,
       (SELECT customer FROM p ORDER BY revenue DESC, customer LIMIT 1) AS top_customer,
       CAST(max(revenue) AS {M2}) AS top_revenue,
       {ratio('sum(lines)', 'count(*)')} AS mean_lines_per_customer
FROM p"""

CUSTOMER_STATEMENT_SQL = with_(SALES_CTE) + """
SELECT customer, CAST(row_number() OVER (PARTITION BY customer ORDER BY date DESC NULLS LAST, row_id DESC)
         AS INTEGER) AS line_number, row_id, date, size, quantity, unit_price, total_price
FROM sales WHERE customer IS NOT NULL"""

CUSTOMER_RECEIVABLES_SQL = with_(SALES_CTE) + f"""
SELECT customer, CAST(coalesce(sum(total_price), 0) AS {M2}) AS billed,
       CAST(coalesce(sum(coalesce({dec('amount_paid')}, 0)), 0) AS {M2}) AS paid,
       CAST(CAST(coalesce(sum(total_price), 0) AS {M2}) - CAST(coalesce(sum(coalesce({dec('amount_paid')}, 0)), 0)
            AS {M2}) AS DECIMAL(29,2)) AS outstanding,
       count(*) AS lines, max(date) AS last_sale
FROM sales_k WHERE customer IS NOT NULL GROUP BY customer"""

BOOK_NAMES_CTE = f"""
book_names AS (SELECT DISTINCT trim(name, {_WS}) AS name FROM customer_book WHERE trim(name, {_WS}) <> '')"""

CUSTOMER_NAMES_SQL = with_(BOOK_NAMES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY lower(name), name) AS INTEGER) AS position, name FROM book_names"""

CUSTOMER_DIRECTORY_SQL = with_(DIRECTORY_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY lower(name), name, location, contact_person, phone_number, email)
         AS INTEGER) AS position, name, location, contact_person, phone_number, email,
       count(*) OVER () AS customer_count
FROM directory"""

CUSTOMER_RECONCILIATION_SQL = with_(SALES_CTE, BOOK_NAMES_CTE, f"""
s AS (SELECT customer AS name, count(*) AS sales_lines, CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue
      FROM sales WHERE customer IS NOT NULL GROUP BY customer),
d AS (SELECT name FROM book_names)""") + f"""
SELECT s.name, 'sales_only' AS status, s.sales_lines, s.revenue FROM s WHERE s.name NOT IN (SELECT name FROM d)
UNION ALL
SELECT d.name, 'directory_only', 0, CAST(0 AS {M2}) FROM d WHERE d.name NOT IN (SELECT name FROM s)"""

CUSTOMER_COHORT_RETENTION_SQL = with_(SALES_CTE, """
a AS (SELECT DISTINCT customer, date_trunc('month', date) AS m FROM sales
      WHERE customer IS NOT NULL AND date IS NOT NULL),
f AS (SELECT customer, min(m) AS cm FROM a GROUP BY customer),
sz AS (SELECT cm, count(*) AS cohort_size FROM f GROUP BY cm),
c AS (SELECT f.cm, CAST(datediff('month', f.cm, a.m) AS INTEGER) AS month_offset, count(*) AS active
      FROM a JOIN f USING (customer) GROUP BY 1, 2)""") + """
SELECT strftime(c.cm, '%Y-%m') AS cohort, month_offset, cohort_size, active,
       100.0 * active / cohort_size AS retention_pct
FROM c JOIN sz USING (cm)"""

# ------------------------------------------------------------------ harvests

HARVEST_KPIS_SQL = with_(HARVESTS_CTE) + f"""
SELECT count(*) AS events, CAST(coalesce(sum(quantity), 0) AS {K3}) AS volume,
       {ratio('coalesce(sum(quantity), 0)', 'count(*)')} AS mean_volume,
       count(DISTINCT structure) AS greenhouses
FROM harvests"""

HARVEST_DAILY_SQL = with_(HARVESTS_CTE) + f"""
SELECT date, CAST(coalesce(sum(quantity), 0) AS {K3}) AS volume, count(*) AS events
FROM harvests WHERE date IS NOT NULL GROUP BY date"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT row_id AS line_no, date, greenhouse, {i} AS line, line_{i} AS kg FROM lines WHERE line_{i} > 0"
    for i in range(1, 10))

UNPIVOT_LINES_SQL = with_(LINES_CTE) + _UNPIVOT

LINE_PERFORMANCE_SQL = with_(LINES_CTE, f"u AS ({_UNPIVOT})") + f"""
SELECT greenhouse, line, avg(CAST(kg AS DOUBLE)) AS mean_kg, count(*) AS harvests,
       CAST(sum(kg) AS {K3}) AS total_kg
FROM u WHERE greenhouse IS NOT NULL GROUP BY 1, 2"""

STOCK_BALANCE_SQL = with_(HARVESTS_CTE, SALES_CTE, f"""
h AS (SELECT min(date) AS first_date, max(date) AS last_date,
             CAST(coalesce(sum(quantity), 0) AS {K3}) AS harvested FROM harvests),
s AS (SELECT CAST(coalesce(sum(quantity), 0) AS {K3}) AS sold FROM sales, h
      WHERE sales.date BETWEEN h.first_date AND h.last_date)""") + """
SELECT first_date, last_date, harvested, sold, CAST(harvested - sold AS DECIMAL(29,3)) AS balance,
       CASE WHEN harvested > 0 THEN 100.0 * CAST(sold AS DOUBLE) / CAST(harvested AS DOUBLE) END AS sold_pct
FROM h, s"""

TOP_GREENHOUSES_SQL = with_(HARVESTS_CTE, f"""
g AS (SELECT structure, CAST(coalesce(sum(quantity), 0) AS {K3}) AS volume
      FROM harvests WHERE structure IS NOT NULL GROUP BY 1)""") + """
SELECT CAST(row_number() OVER (ORDER BY volume DESC, structure) AS INTEGER) AS rank, structure, volume
FROM g ORDER BY volume DESC, structure LIMIT 6"""

HARVEST_REGISTER_SQL = with_(HARVESTS_CTE) + """
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, source, source_key, structure, quantity) AS line_number,
       source, source_key, date, customer, structure, quantity, entered_by
FROM harvests"""

HARVEST_BY_CUSTOMER_SQL = with_(HARVESTS_CTE) + f"""
SELECT customer, CAST(coalesce(sum(quantity), 0) AS {K3}) AS volume, count(*) AS events,
       min(date) AS first_date, max(date) AS last_date
FROM harvests WHERE customer IS NOT NULL GROUP BY customer"""

HARVEST_VS_SALES_MONTHLY_SQL = with_(HARVESTS_CTE, SALES_CTE, f"""
h AS (SELECT {ym('date')} AS month, sum(quantity) AS harvested FROM harvests WHERE date IS NOT NULL GROUP BY 1),
s AS (SELECT {ym('date')} AS month, sum(quantity) AS sold FROM sales WHERE date IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(h.month, s.month) AS month, CAST(coalesce(harvested, 0) AS {K3}) AS harvested,
             CAST(coalesce(sold, 0) AS {K3}) AS sold
      FROM h FULL OUTER JOIN s ON h.month = s.month)""") + """
SELECT month, harvested, sold, CAST(harvested - sold AS DECIMAL(29,3)) AS balance,
       CAST(sum(harvested - sold) OVER (ORDER BY month) AS DECIMAL(38,3)) AS running_balance
FROM j"""

GREENHOUSE_MONTHLY_YIELD_SQL = with_(HARVESTS_CTE, f"""
c AS (SELECT {ym('date')} AS month, structure, CAST(coalesce(sum(quantity), 0) AS {K3}) AS volume,
             count(*) AS events
      FROM harvests WHERE date IS NOT NULL AND structure IS NOT NULL GROUP BY 1, 2)""") + """
SELECT month, structure, volume, events,
       CASE WHEN sum(volume) OVER (PARTITION BY month) > 0
            THEN 100.0 * CAST(volume AS DOUBLE) / CAST(sum(volume) OVER (PARTITION BY month) AS DOUBLE)
            ELSE 0 END AS share_pct
FROM c"""

# ------------------------------------------------------------------ cash


def _monthly(ledger: str, cte: str, count_name: str) -> str:
    return with_(cte) + f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(max(date), '%B') AS month_name, CAST(coalesce(sum(amount), 0) AS {M2}) AS total,
       count(*) AS {count_name}, max(date) AS latest_date
FROM {ledger} WHERE date IS NOT NULL GROUP BY 1, 2"""


DEPOSIT_MONTHLY_SQL = _monthly("deposits", DEPOSITS_CTE, "deposits")
WITHDRAWAL_MONTHLY_SQL = _monthly("withdrawals", WITHDRAWALS_CTE, "withdrawals")


def _statement(ledger: str, cte: str, extra: str) -> str:
    return with_(cte) + f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(row_number() OVER (PARTITION BY year(date), month(date) ORDER BY date DESC, row_id DESC) AS INTEGER)
         AS line_number, row_id, date, amount{extra}, entered_by
FROM {ledger} WHERE date IS NOT NULL"""


DEPOSIT_STATEMENT_SQL = _statement("deposits", DEPOSITS_CTE, "")
WITHDRAWAL_STATEMENT_SQL = _statement("withdrawals", WITHDRAWALS_CTE, ", reason")

CASH_POSITION_MONTHLY_SQL = with_(DEPOSITS_CTE, WITHDRAWALS_CTE, f"""
d AS (SELECT {ym('date')} AS month, sum(amount) AS deposits FROM deposits WHERE date IS NOT NULL GROUP BY 1),
w AS (SELECT {ym('date')} AS month, sum(amount) AS withdrawals FROM withdrawals WHERE date IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(d.month, w.month) AS month, CAST(coalesce(deposits, 0) AS {M2}) AS deposits,
             CAST(coalesce(withdrawals, 0) AS {M2}) AS withdrawals
      FROM d FULL OUTER JOIN w ON d.month = w.month)""") + """
SELECT month, deposits, withdrawals, CAST(deposits - withdrawals AS DECIMAL(29,2)) AS net,
       CAST(sum(deposits - withdrawals) OVER (ORDER BY month) AS DECIMAL(38,2)) AS running_balance
FROM j"""

WITHDRAWAL_BY_REASON_SQL = with_(WITHDRAWALS_CTE) + f"""
SELECT reason, CAST(coalesce(sum(amount), 0) AS {M2}) AS total, count(*) AS withdrawals,
       min(date) AS first_date, max(date) AS last_date
FROM withdrawals GROUP BY reason"""

CASH_BY_USER_SQL = with_(DEPOSITS_CTE, WITHDRAWALS_CTE, """
d AS (SELECT entered_by, sum(amount) AS t, count(*) AS n FROM deposits WHERE entered_by IS NOT NULL GROUP BY 1),
w AS (SELECT entered_by, sum(amount) AS t, count(*) AS n FROM withdrawals WHERE entered_by IS NOT NULL GROUP BY 1)""") + f"""
SELECT coalesce(d.entered_by, w.entered_by) AS entered_by, CAST(coalesce(d.t, 0) AS {M2}) AS deposits_total,
       coalesce(d.n, 0) AS deposits, CAST(coalesce(w.t, 0) AS {M2}) AS withdrawals_total,
       coalesce(w.n, 0) AS withdrawals
FROM d FULL OUTER JOIN w ON d.entered_by = w.entered_by"""

QUERIES: dict[str, str] = {
    "costs_ledger_load": COSTS_LEDGER_LOAD_SQL,
    "sales_ledger_load": SALES_LEDGER_LOAD_SQL,
    "deposits_ledger_load": DEPOSITS_LEDGER_LOAD_SQL,
    "withdrawals_ledger_load": WITHDRAWALS_LEDGER_LOAD_SQL,
    "customer_directory_load": CUSTOMER_DIRECTORY_LOAD_SQL,
    "harvest_history_load": HARVEST_HISTORY_LOAD_SQL,
    "cost_kpis": COST_KPIS_SQL,
    "cost_by_month": COST_BY_MONTH_SQL,
    "cost_month_extremes": COST_MONTH_EXTREMES_SQL,
    "cost_by_category": COST_BY_CATEGORY_SQL,
    "top_cost_categories": TOP_COST_CATEGORIES_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "cost_top_share": COST_TOP_SHARE_SQL,
    "cost_recent_days": COST_RECENT_DAYS_SQL,
    "cost_statement": COST_STATEMENT_SQL,
    "cost_category_month_matrix": COST_CATEGORY_MONTH_MATRIX_SQL,
    "sales_overview": SALES_OVERVIEW_SQL,
    "sales_kpis": SALES_KPIS_SQL,
    "revenue_by_month": REVENUE_BY_MONTH_SQL,
    "profit_and_loss_monthly": PROFIT_AND_LOSS_MONTHLY_SQL,
    "revenue_month_extremes": REVENUE_MONTH_EXTREMES_SQL,
    "revenue_by_size_month": REVENUE_BY_SIZE_MONTH_SQL,
    "revenue_year_over_year": REVENUE_YEAR_OVER_YEAR_SQL,
    "sales_recent_days": SALES_RECENT_DAYS_SQL,
    "sales_customers": SALES_CUSTOMERS_SQL,
    "calendar_columns": CALENDAR_COLUMNS_SQL,
    "sales_register": SALES_REGISTER_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "customer_subtotals": CUSTOMER_SUBTOTALS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_performance": CUSTOMER_PERFORMANCE_SQL,
    "customer_kpis": CUSTOMER_KPIS_SQL,
    "customer_statement": CUSTOMER_STATEMENT_SQL,
    "customer_receivables": CUSTOMER_RECEIVABLES_SQL,
    "customer_names": CUSTOMER_NAMES_SQL,
    "customer_directory": CUSTOMER_DIRECTORY_SQL,
    "customer_reconciliation": CUSTOMER_RECONCILIATION_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "harvest_kpis": HARVEST_KPIS_SQL,
    "harvest_daily": HARVEST_DAILY_SQL,
    "unpivot_lines": UNPIVOT_LINES_SQL,
    "line_performance": LINE_PERFORMANCE_SQL,
    "stock_balance": STOCK_BALANCE_SQL,
    "top_greenhouses": TOP_GREENHOUSES_SQL,
    "harvest_register": HARVEST_REGISTER_SQL,
    "harvest_by_customer": HARVEST_BY_CUSTOMER_SQL,
    "harvest_vs_sales_monthly": HARVEST_VS_SALES_MONTHLY_SQL,
    "greenhouse_monthly_yield": GREENHOUSE_MONTHLY_YIELD_SQL,
    "deposit_monthly": DEPOSIT_MONTHLY_SQL,
    "withdrawal_monthly": WITHDRAWAL_MONTHLY_SQL,
    "deposit_statement": DEPOSIT_STATEMENT_SQL,
    "withdrawal_statement": WITHDRAWAL_STATEMENT_SQL,
    "cash_position_monthly": CASH_POSITION_MONTHLY_SQL,
    "withdrawal_by_reason": WITHDRAWAL_BY_REASON_SQL,
    "cash_by_user": CASH_BY_USER_SQL,
}


# ------------------------------------------------------------------ parameterised statements

def _date(d) -> str:
    return f"DATE '{d.isoformat()}'"


def filter_years_sql(years) -> str:
    cond = " OR ".join(f"year(date) = {int(y)}" for y in years) or "TRUE"
    return with_(COSTS_CTE) + f"SELECT * FROM costs WHERE {cond}"


def filter_months_sql(month_numbers) -> str:
    nums = ", ".join(str(int(m)) for m in month_numbers)
    cond = f"month(date) IN ({nums})" if nums else "TRUE"
    return with_(SALES_CTE) + f"SELECT * FROM sales WHERE {cond}"


def filter_categories_sql(categories) -> str:
    cond = f"category IN {_sql_list(categories)}" if categories else "TRUE"
    return with_(COSTS_CTE) + f"SELECT * FROM costs WHERE {cond}"


def filter_customers_sql(customers) -> str:
    cond = f"customer IN {_sql_list(customers)}" if customers else "TRUE"
    return with_(SALES_CTE) + f"SELECT * FROM sales WHERE {cond}"


def filter_date_range_sql(start, end) -> str:
    conds = ["TRUE"]
    if start is not None:
        conds.append(f"date >= {_date(start)}")
    if end is not None:
        conds.append(f"date <= {_date(end)}")
    return with_(COSTS_CTE) + f"SELECT * FROM costs WHERE {' AND '.join(conds)}"


def filter_ledger_sql(years, month_numbers, customers, start, end) -> str:
    conds = ["TRUE"]
    if years:
        conds.append("(" + " OR ".join(f"year(date) = {int(y)}" for y in years) + ")")
    if month_numbers:
        conds.append(f"month(date) IN ({', '.join(str(int(m)) for m in month_numbers)})")
    if customers:
        conds.append(f"customer IN {_sql_list(customers)}")
    if start is not None:
        conds.append(f"date >= {_date(start)}")
    if end is not None:
        conds.append(f"date <= {_date(end)}")
    return with_(SALES_CTE) + f"SELECT * FROM sales WHERE {' AND '.join(conds)}"


def _date_fails(col: str, floor, today) -> str:
    return f"({col} IS NULL OR {col} < {_date(floor)} OR {col} > {_date(today)})"


def cost_entry_intake_sql(today, floor, categories=COST_CATEGORIES) -> str:
    return with_(COSTS_CTE, f"""
rules AS (SELECT DISTINCT {t('entered_by')} AS entered_by, {t('source_of_funds')} AS source_of_funds
          FROM funding_rules)""") + f"""
SELECT line_no AS row_id, date, item, category, total_cost, p.source_of_funds, p.entered_by,
  CASE WHEN {_date_fails('date', floor, today)} THEN 'date'
       WHEN item IS NULL THEN 'narrative'
       WHEN category IS NULL OR category NOT IN {_sql_list(categories)} THEN 'category'
       WHEN total_cost IS NULL OR total_cost <= 0 THEN 'total'
       WHEN p.source_of_funds IS NULL OR r.entered_by IS NULL THEN 'funding'
  END AS reject_reason
FROM costs_p p LEFT JOIN rules r
  ON p.entered_by = r.entered_by AND p.source_of_funds = r.source_of_funds"""


def sale_entry_intake_sql(today, floor) -> str:
    paid = dec("amount_paid")
    return with_(SALES_CTE, DIRECTORY_CTE, "names AS (SELECT DISTINCT name FROM directory)") + f"""
SELECT line_no AS row_id, date, customer, size, unit, quantity, unit_price,
  try_cast(CAST(quantity AS DECIMAL(38,3)) * CAST(unit_price AS DECIMAL(38,2)) AS DECIMAL(18,5)) AS total_price,
  CASE WHEN amount_paid IS NULL THEN CAST(0 AS DECIMAL(18,2)) ELSE {paid} END AS amount_paid,
  CASE WHEN {_date_fails('date', floor, today)} THEN 'date'
       WHEN customer IS NULL THEN 'customer'
       WHEN customer NOT IN (SELECT name FROM names) THEN 'customer_unknown'
       WHEN size IS NULL OR size NOT IN ('big', 'small') THEN 'size'
       WHEN unit IS NULL OR unit <> 'kg' THEN 'unit'
       WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
       WHEN unit_price IS NULL OR unit_price <= 0 THEN 'price'
       WHEN amount_paid IS NOT NULL AND ({paid} IS NULL OR {paid} < 0) THEN 'paid'
  END AS reject_reason
FROM sales_p"""


def _cash_intake_sql(name: str, cte: str, reason: bool, today, floor) -> str:
    whole = "replace(amount_text, ',', '')"
    amount = f"(CASE WHEN regexp_matches({whole}, '^\\d+$') AND try_cast({whole} AS BIGINT) > 0 " \
             f"THEN try_cast({whole} AS BIGINT) END)"
    extra = ", reason" if reason else ""
    return with_(cte) + f"""
SELECT line_no AS row_id, date, {amount} AS amount{extra}, entered_by,
  CASE WHEN {_date_fails('date', floor, today)} THEN 'date' WHEN {amount} IS NULL THEN 'amount' END
    AS reject_reason
FROM {name}_p"""


def deposit_entry_intake_sql(today, floor) -> str:
    return _cash_intake_sql("deposits", DEPOSITS_CTE, False, today, floor)


def withdrawal_entry_intake_sql(today, floor) -> str:
    return _cash_intake_sql("withdrawals", WITHDRAWALS_CTE, True, today, floor)


def harvest_entry_intake_sql(today, floor, greenhouses=GREENHOUSES) -> str:
    def val(x: str) -> str:
        return f"(CASE WHEN {x} IS NULL THEN CAST(0 AS DECIMAL(18,3)) ELSE {dec(x, 18, 3, commas=False)} END)"

    lines = ", ".join(f"{val(c)} AS {c}" for c in LINES)
    any_pos = " OR ".join(f"coalesce({c}, 0) > 0" for c in LINES)
    line_sum = " + ".join(LINES)
    bad = " OR ".join(f"{c} IS NULL OR {c} < 0" for c in LINES)
    return with_(DIRECTORY_CTE, f"""
names AS (SELECT DISTINCT name FROM directory),
h0 AS (SELECT line_no, {day_first_date(t('harvest_date'))} AS date, {t('customer')} AS customer,
              {t('greenhouse')} AS greenhouse, {", ".join(f"{t(c)} AS {c}" for c in LINES)},
              {t('total')} AS total_text
       FROM greenhouse_harvests),
h1 AS (SELECT line_no, date, customer, greenhouse, {lines},
              {val(f"CASE WHEN total_text IS NOT NULL THEN {strip_units('total_text')} END")} AS direct_total
       FROM h0),
h2 AS (SELECT *, CASE WHEN {any_pos} THEN try_cast({line_sum} AS DECIMAL(18,3)) ELSE direct_total END AS total
       FROM h1)""") + f"""
SELECT line_no AS row_id, date, customer, greenhouse, {", ".join(LINES)}, total,
  CASE WHEN {_date_fails('date', floor, today)} THEN 'date'
       WHEN customer IS NULL OR customer NOT IN (SELECT name FROM names) THEN 'customer'
       WHEN greenhouse IS NULL OR greenhouse NOT IN {_sql_list(greenhouses)} THEN 'greenhouse'
       WHEN {bad} THEN 'lines'
       WHEN total IS NULL OR total <= 0 THEN 'total'
  END AS reject_reason
FROM h2"""


def _trim_only(c: str) -> str:
    return f"trim({c}, {_WS})"


CUSTOMER_ENTRY_INTAKE_SQL = "WITH c AS (SELECT " + ", ".join(
    f"{_trim_only(c)} AS {c}" for c in ["name", "location", "contact_person", "phone_number", "email"]
) + """ FROM customer_book)
SELECT coalesce(name, '') AS name, coalesce(location, '') AS location,
       coalesce(contact_person, '') AS contact_person, coalesce(phone_number, '') AS phone_number,
       coalesce(email, '') AS email,
  CASE WHEN coalesce(name, '') = '' THEN 'name'
       WHEN coalesce(location, '') = '' THEN 'location'
       WHEN coalesce(contact_person, '') = '' THEN 'contact'
       WHEN coalesce(phone_number, '') = '' THEN 'phone'
  END AS reject_reason
FROM c"""


def ledger_domain_violations_sql(categories=COST_CATEGORIES, greenhouses=GREENHOUSES) -> str:
    cat = label(t("category"))
    return with_(DIRECTORY_CTE, f"""
names AS (SELECT DISTINCT name FROM directory),
rules AS (SELECT DISTINCT {t('entered_by')} AS entered_by, {t('source_of_funds')} AS source_of_funds
          FROM funding_rules),
v AS (
  SELECT 'sale_entries' AS table_name, line_no, 'customer' AS column_name, {t('customer')} AS value
  FROM sale_entries WHERE {t('customer')} NOT IN (SELECT name FROM names)
  UNION ALL
  SELECT 'greenhouse_harvests', line_no, 'customer', {t('customer')}
  FROM greenhouse_harvests WHERE {t('customer')} NOT IN (SELECT name FROM names)
  UNION ALL
  SELECT 'sale_entries', line_no, 'size', {t('size')} FROM sale_entries WHERE {t('size')} NOT IN ('big', 'small')
  UNION ALL
  SELECT 'sale_entries', line_no, 'unit', {t('unit')} FROM sale_entries WHERE {t('unit')} <> 'kg'
  UNION ALL
  SELECT 'cost_entries', line_no, 'category', {cat} FROM cost_entries WHERE {cat} NOT IN {_sql_list(categories)}
  UNION ALL
  SELECT 'greenhouse_harvests', line_no, 'greenhouse', {t('greenhouse')}
  FROM greenhouse_harvests WHERE {t('greenhouse')} NOT IN {_sql_list(greenhouses)}
  UNION ALL
  SELECT 'cost_entries', c.line_no, 'source_of_funds', {t('c.source_of_funds')}
  FROM cost_entries c LEFT JOIN rules r
    ON {t('c.entered_by')} = r.entered_by AND {t('c.source_of_funds')} = r.source_of_funds
  WHERE {t('c.entered_by')} IS NOT NULL AND {t('c.source_of_funds')} IS NOT NULL AND r.entered_by IS NULL)""") + \
        "SELECT * FROM v WHERE value IS NOT NULL"


LEDGER_QUALITY_SUMMARY_SQL = with_(COSTS_CTE, SALES_CTE, DEPOSITS_CTE, WITHDRAWALS_CTE, LINES_CTE, f"""
o AS (
  SELECT 'cost_entries' AS table_name,
    CASE WHEN date_text IS NULL OR item IS NULL OR category_text IS NULL OR amount_text IS NULL
           THEN 'dropped|missing_field'
         WHEN date IS NULL THEN 'rejected|bad_date'
         WHEN total_cost IS NULL THEN 'rejected|bad_amount' ELSE 'kept|' END AS o
  FROM costs_p
  UNION ALL
  SELECT 'sale_entries', CASE WHEN date IS NULL AND coalesce(quantity = 0, true) AND coalesce(total_price = 0, true)
                              THEN 'dropped|empty_line' ELSE 'kept|' END FROM sales_b
  UNION ALL
  SELECT 'deposit_entries',
    CASE WHEN date_text IS NULL AND amount_text IS NULL AND entered_by IS NULL THEN 'dropped|all_null'
         WHEN date_text IS NOT NULL AND date IS NULL THEN 'rejected|bad_date'
         WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'rejected|bad_amount' ELSE 'kept|' END
  FROM deposits_p
  UNION ALL
  SELECT 'withdrawal_entries',
    CASE WHEN date_text IS NULL AND amount_text IS NULL AND entered_by IS NULL AND reason IS NULL
           THEN 'dropped|all_null'
         WHEN date_text IS NOT NULL AND date IS NULL THEN 'rejected|bad_date'
         WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'rejected|bad_amount' ELSE 'kept|' END
  FROM withdrawals_p
  UNION ALL
  SELECT 'customer_book', CASE WHEN {t('name')} IS NULL THEN 'dropped|no_name' ELSE 'kept|' END FROM customer_book
  UNION ALL
  SELECT 'greenhouse_harvests', CASE WHEN date_text IS NULL THEN 'dropped|no_date' ELSE 'kept|' END FROM lines_t)""") + """
SELECT table_name, split_part(o, '|', 1) AS outcome, nullif(split_part(o, '|', 2), '') AS reason, count(*) AS rows
FROM o GROUP BY ALL"""


def _dup_sql(table: str, columns) -> str:
    cols = ", ".join(columns)
    return f"""
  SELECT '{table}' AS table_name, min(line_no) AS first_line_no, count(*) AS copies,
         list_sort(list(line_no)) AS line_nos
  FROM {table} GROUP BY {cols} HAVING count(*) >= 2"""


def duplicate_entry_report_sql(schemas) -> str:
    """``schemas`` maps each ledger to its raw columns other than line_no."""
    return " UNION ALL ".join(_dup_sql(tb, cols) for tb, cols in schemas.items())


def late_entry_report_sql(date_columns) -> str:
    parts = []
    for table, col in date_columns.items():
        parts.append(f"""
  SELECT '{table}' AS table_name, {day_first_date(t(col))} AS d,
         {_stamp_day(t('entered_at'))} AS stamp_day
  FROM {table}""")
    return "WITH x AS (" + " UNION ALL ".join(parts) + """),
y AS (SELECT table_name, d, datediff('day', d, stamp_day) AS lag FROM x WHERE d IS NOT NULL AND stamp_day IS NOT NULL)
SELECT table_name, strftime(d, '%Y-%m') AS month, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag < 0) AS future_rows
FROM y GROUP BY 1, 2"""


SALES_REGISTER_REPORT_SQL = with_(SALES_CTE, """
r AS (SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, row_id DESC) AS line_number, * FROM sales)""") + """
SELECT line_number, coalesce(strftime(date, '%d/%b/%Y'), '') AS date_text, coalesce(customer, '') AS customer,
       coalesce(CASE WHEN length(customer) > 20 THEN left(customer, 20) || '...' ELSE customer END, '')
         AS customer_label,
       coalesce(size, '') AS size,
       coalesce(format('{:,.1f}', round_even(quantity, 1)), '0') AS quantity_text,
       coalesce(format('{:,.0f}', round_even(unit_price, 0)), '0') AS unit_price_text,
       coalesce(format('{:,.0f}', round_even(total_price, 0)), '0') AS total_price_text
FROM r"""

QUERIES["customer_entry_intake"] = CUSTOMER_ENTRY_INTAKE_SQL
QUERIES["ledger_quality_summary"] = LEDGER_QUALITY_SUMMARY_SQL
QUERIES["sales_register_report"] = SALES_REGISTER_REPORT_SQL
QUERIES["ledger_domain_violations"] = ledger_domain_violations_sql()


def _name_key(x: str) -> str:
    return f"regexp_replace(lower(trim({x}, {_WS})), '\\s+', ' ', 'g')"


# Brute force: the closure of "reaches" over the key graph, then the smallest
# reachable node names each component.
_IDENTITY = DIRECTORY_CTE + f""",
k AS (
  SELECT name, 'n:' || {_name_key('name')} AS nk,
         CASE WHEN regexp_replace(phone_number, '[^0-9]', '', 'g') <> ''
              THEN 'p:' || regexp_replace(phone_number, '[^0-9]', '', 'g') END AS pk,
         CASE WHEN lower(email) <> '' THEN 'e:' || lower(email) END AS ek
  FROM directory),
e AS (SELECT nk AS a, pk AS b FROM k WHERE pk IS NOT NULL UNION SELECT nk, ek FROM k WHERE ek IS NOT NULL),
ee AS (SELECT a, b FROM e UNION SELECT b, a FROM e UNION SELECT nk, nk FROM k),
reach(node, label) AS (
  SELECT a, a FROM ee
  UNION
  SELECT ee.b, reach.label FROM reach JOIN ee ON reach.node = ee.a),
root AS (SELECT node, min(label) AS root FROM reach GROUP BY node),
tagged AS (SELECT k.name, root.root FROM k JOIN root ON k.nk = root.node),
g AS (SELECT root, min(name) AS identity, count(DISTINCT name) AS names_in_identity, count(*) AS rows_in_identity
      FROM tagged GROUP BY root),
ids AS (SELECT DISTINCT t.name, g.identity, g.names_in_identity, g.rows_in_identity
        FROM tagged t JOIN g USING (root))"""

CUSTOMER_IDENTITY_RESOLUTION_SQL = "WITH RECURSIVE " + _IDENTITY + "\nSELECT * FROM ids"

SALES_CUSTOMER_MATCHING_SQL = "WITH RECURSIVE " + _IDENTITY + "," + SALES_CTE + f""",
keyed AS (SELECT {_name_key('name')} AS key, min(identity) AS identity FROM ids GROUP BY 1),
s AS (SELECT customer, count(*) AS lines, CAST(coalesce(sum(total_price), 0) AS {M2}) AS revenue
      FROM sales WHERE customer IS NOT NULL GROUP BY customer)
SELECT s.customer, keyed.identity, s.lines, s.revenue
FROM s LEFT JOIN keyed ON {_name_key('s.customer')} = keyed.key"""

QUERIES["customer_identity_resolution"] = CUSTOMER_IDENTITY_RESOLUTION_SQL
QUERIES["sales_customer_matching"] = SALES_CUSTOMER_MATCHING_SQL

JOIN_LEGACY_HARVESTS_SQL = with_(HARVESTS_CTE) + "SELECT * FROM legacy"
CLEAN_HARVEST_LINES_SQL = with_(LINES_CTE) + "SELECT * FROM lines"

QUERIES["join_legacy_harvests"] = JOIN_LEGACY_HARVESTS_SQL
QUERIES["clean_harvest_lines"] = CLEAN_HARVEST_LINES_SQL

FUNDING_SOURCE_MONTHLY_SQL = with_(COSTS_CTE, f"""
c AS (SELECT {ym('date')} AS month, source_of_funds, CAST(sum(total_cost) AS {M2}) AS total_cost,
             count(*) AS transactions
      FROM costs_p
      WHERE date_text IS NOT NULL AND item IS NOT NULL AND category_text IS NOT NULL AND amount_text IS NOT NULL
        AND date IS NOT NULL AND total_cost IS NOT NULL
      GROUP BY 1, 2)""") + """
SELECT month, source_of_funds, total_cost, transactions,
       CASE WHEN sum(total_cost) OVER (PARTITION BY month) > 0
            THEN 100.0 * CAST(total_cost AS DOUBLE) / CAST(sum(total_cost) OVER (PARTITION BY month) AS DOUBLE)
            ELSE 0 END AS share_pct
FROM c"""

PAYMENT_STATUS_SUMMARY_SQL = with_(SALES_CTE, f"""
s AS (SELECT *, {t('payment_status')} AS status_text FROM sales_k
      JOIN (SELECT line_no, payment_status FROM sale_entries) USING (line_no)),
c AS (SELECT {ym('date')} AS month,
             array_to_string(list_transform(string_split(lower(status_text), ' '),
                             lambda w: upper(w[1]) || w[2:]), ' ') AS payment_status,
             count(*) AS lines, CAST(coalesce(sum(total_price), 0) AS {M2}) AS billed,
             CAST(coalesce(sum(coalesce({dec('amount_paid')}, 0)), 0) AS {M2}) AS paid
      FROM s WHERE date IS NOT NULL GROUP BY 1, 2)""") + """
SELECT month, payment_status, lines, billed, paid, CAST(billed - paid AS DECIMAL(29,2)) AS outstanding FROM c"""

GREENHOUSE_LINE_TREND_SQL = with_(LINES_CTE, f"u AS ({_UNPIVOT})") + f"""
SELECT {ym('date')} AS month, greenhouse, line, avg(CAST(kg AS DOUBLE)) AS mean_kg, count(*) AS harvests,
       CAST(sum(kg) AS {K3}) AS total_kg
FROM u WHERE greenhouse IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3"""

QUERIES["funding_source_monthly"] = FUNDING_SOURCE_MONTHLY_SQL
QUERIES["payment_status_summary"] = PAYMENT_STATUS_SUMMARY_SQL
QUERIES["greenhouse_line_trend"] = GREENHOUSE_LINE_TREND_SQL


# ------------------------------------------------------------------ merged customers and their habits

_FIELDS = ("name", "location", "contact_person", "phone_number", "email")
CUSTOMER_MASTER_SQL = "WITH RECURSIVE " + _IDENTITY + "," + SALES_CTE + f""",
member AS (SELECT d.*, i.identity FROM directory d JOIN ids i USING (name)),
votes AS ({' UNION ALL '.join(f"SELECT identity, '{f}' AS field, {f} AS value, count(*) AS n FROM member WHERE {f} <> '' GROUP BY 1, 3" for f in _FIELDS)}),
won AS (SELECT identity, field, value FROM votes
        QUALIFY row_number() OVER (PARTITION BY identity, field ORDER BY n DESC, value) = 1),
keyed AS (SELECT {_name_key('name')} AS key, min(identity) AS identity FROM ids GROUP BY 1),
sold AS (SELECT k.identity, count(*) AS lines, sum(total_price) AS revenue
         FROM sales s JOIN keyed k ON {_name_key('s.customer')} = k.key GROUP BY 1)
SELECT m.identity, {', '.join(f"coalesce((SELECT value FROM won WHERE won.identity = m.identity AND field = '{f}'), '') AS {f}" for f in _FIELDS)},
       count(*) AS directory_rows, coalesce(any_value(sold.lines), 0) AS sales_lines,
       CAST(coalesce(any_value(sold.revenue), 0) AS {M2}) AS revenue
FROM member m LEFT JOIN sold USING (identity) GROUP BY m.identity"""


def customer_churn_watch_sql(weeks: int) -> str:
    return with_(SALES_CTE, f"""
dated AS (SELECT customer, date FROM sales WHERE date IS NOT NULL),
keyed AS (SELECT {_name_key('customer')} AS key, customer, date FROM dated WHERE customer IS NOT NULL),
spelling AS (SELECT key, customer FROM keyed GROUP BY key, customer
             QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, customer) = 1),
gaps AS (SELECT key, date, date - lag(date) OVER (PARTITION BY key ORDER BY date) AS gap
         FROM (SELECT DISTINCT key, date FROM keyed)),
habit AS (SELECT key, max(date) AS last_purchase, count(*) AS purchase_days, CAST(median(gap) AS DOUBLE) AS usual_interval
          FROM gaps GROUP BY key)""") + f"""
SELECT customer, last_purchase, (SELECT max(date) FROM dated) - last_purchase AS days_since, purchase_days, usual_interval
FROM habit JOIN spelling USING (key) WHERE days_since > {7 * weeks}"""


QUERIES["customer_master"] = CUSTOMER_MASTER_SQL
QUERIES["customer_churn_watch"] = customer_churn_watch_sql(8)


# ------------------------------------------------------------------ bookkeeping, deliveries, unreadable cells

MONTHLY_TRIAL_BALANCE_SQL = with_(SALES_CTE, COSTS_CTE, DEPOSITS_CTE, WITHDRAWALS_CTE, f"""
j AS (SELECT date, 'Receivables' AS debited, 'Sales' AS credited, total_price AS amount FROM sales_k
      UNION ALL SELECT date, 'Cash', 'Receivables', {dec('amount_paid')} FROM sales_k
      UNION ALL SELECT c.date, 'Cost: ' || c.category, CASE WHEN lower(p.source_of_funds) = 'personal' THEN 'Owner' ELSE 'Cash' END,
                       c.total_cost FROM costs c JOIN costs_p p ON p.line_no = c.row_id
      UNION ALL SELECT date, 'Bank', 'Cash', amount FROM deposits
      UNION ALL SELECT date, 'Cash', 'Bank', amount FROM withdrawals),
s AS (SELECT date, debited AS account, amount AS debit, 0 AS credit FROM j WHERE date IS NOT NULL AND amount <> 0
      UNION ALL SELECT date, credited, 0, amount FROM j WHERE date IS NOT NULL AND amount <> 0),
m AS (SELECT {ym('date')} AS month, account, CAST(sum(debit) AS {M2}) AS debit, CAST(sum(credit) AS {M2}) AS credit FROM s GROUP BY 1, 2)
""") + "SELECT *, sum(debit - credit) OVER (PARTITION BY account ORDER BY month) AS balance FROM m"


def _stamp_day(x: str) -> str:
    ok = f"regexp_matches({x}, '^\\d{{2}}-[A-Za-z]{{3}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} EAT$')"
    return f"(CASE WHEN {ok} THEN try_cast(try_strptime(split_part({x}, ' ', 1), '%d-%b-%Y') AS DATE) END)"


MONTH_CLOSE_REVISIONS_SQL = with_(SALES_CTE, COSTS_CTE, f"""
e AS (SELECT date, {_stamp_day(t('r.entered_at'))} AS stamp, sales.total_price AS revenue, 0 AS costs
      FROM sales JOIN sale_entries r ON r.line_no = row_id WHERE date IS NOT NULL
      UNION ALL SELECT date, {_stamp_day(t('r.entered_at'))}, 0, costs.total_cost FROM costs JOIN cost_entries r ON r.line_no = row_id),
k AS (SELECT {ym('date')} AS month, {ym('greatest(date, coalesce(stamp, date))')} AS known_at, revenue, costs FROM e)""") + f"""
SELECT a.month, a.known_at, CAST(coalesce(sum(b.revenue), 0) AS {M2}) AS revenue, CAST(coalesce(sum(b.costs), 0) AS {M2}) AS costs,
       coalesce(sum(b.revenue), 0) - coalesce(sum(b.costs), 0) AS profit, count(*) FILTER (b.known_at = a.known_at) AS entries_added
FROM (SELECT DISTINCT month, known_at FROM k) a JOIN k b ON b.month = a.month AND b.known_at <= a.known_at GROUP BY 1, 2"""

UNBILLED_DELIVERIES_SQL = with_(HARVESTS_CTE, SALES_CTE, f"""
b AS (SELECT DISTINCT {_name_key('customer')} AS key, date FROM sales WHERE customer IS NOT NULL AND date IS NOT NULL),
h AS (SELECT *, {_name_key('customer')} AS key FROM harvests WHERE date IS NOT NULL AND customer IS NOT NULL AND quantity > 0)""") + """
SELECT source, source_key, date, customer, structure, quantity,
       (SELECT max(b.date) FROM b WHERE b.key = h.key AND b.date < h.date) AS previous_sale,
       (SELECT min(b.date) FROM b WHERE b.key = h.key AND b.date > h.date + 7) AS next_sale
FROM h WHERE date + 7 <= (SELECT max(date) FROM b)
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.key = h.key AND b.date BETWEEN h.date AND h.date + 7)"""

_STATED = r"'(?i)^([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*([km]?)\s*(?:kgs?|ugx)?$'"


def _unreadable(table: str, column: str, reading: str, where: str = "true") -> str:
    text = f"replace({t(column)}, ',', '')"
    times = f"CASE lower(regexp_extract({text}, {_STATED}, 2)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END"
    return f"""
SELECT '{table}' AS table_name, line_no, '{column}' AS column_name, {t(column)} AS value,
       CASE WHEN regexp_matches({text}, {_STATED})
            THEN try_cast(try_cast(regexp_extract({text}, {_STATED}, 1) AS DECIMAL(28,9)) * {times} AS DECIMAL(28,3)) END AS suggested
FROM {table} WHERE {t(column)} IS NOT NULL AND {reading} IS NULL AND {where}"""


UNREADABLE_AMOUNTS_SQL = " UNION ALL ".join(
    [_unreadable("sale_entries", c, dec(t(c))) for c in ("unit_price", "total_price", "amount_paid")]
    + [_unreadable("sale_entries", "quantity", dec(t("quantity"), 18, 3)), _unreadable("cost_entries", "total_cost", dec(t("total_cost")))]
    + [_unreadable(f"{side}_entries", "amount", dec(t("amount"))) for side in ("deposit", "withdrawal")]
    + [_unreadable("greenhouse_harvests", c, dec(strip_units(t(c)) if c == "total" else t(c), 18, 3, commas=False),
                   f"{t('harvest_date')} IS NOT NULL") for c in (*LINES, "total")])

QUERIES["monthly_trial_balance"] = MONTHLY_TRIAL_BALANCE_SQL
QUERIES["month_close_revisions"] = MONTH_CLOSE_REVISIONS_SQL
QUERIES["unbilled_deliveries"] = UNBILLED_DELIVERIES_SQL
QUERIES["unreadable_amounts"] = UNREADABLE_AMOUNTS_SQL

SUPPLIER_SPEND_BY_ITEM_SQL = with_(COSTS_CTE, f"""
c AS (SELECT {ym('date')} AS month, category, total_cost,
             list_distinct(list_filter(regexp_extract_all(lower(item), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'),
                                       lambda w: regexp_matches(w, '\\p{{L}}'))) AS words FROM costs),
t AS (SELECT month, category, sum(total_cost) AS whole FROM c GROUP BY 1, 2),
w AS (SELECT month, category, total_cost, unnest(words) AS word FROM c)""") + f"""
SELECT month, category, word, CAST(sum(total_cost) AS {M2}) AS total_cost, count(*) AS transactions,
       CASE WHEN any_value(whole) > 0 THEN 100.0 * CAST(sum(total_cost) AS DOUBLE) / CAST(any_value(whole) AS DOUBLE) ELSE 0 END AS share_pct
FROM w JOIN t USING (month, category) GROUP BY 1, 2, 3"""

SALES_CASH_RECONCILIATION_SQL = with_(SALES_CTE, COSTS_CTE, DEPOSITS_CTE, f"""
e AS (SELECT date, {dec('amount_paid')} AS received, 0 AS spent, 0 AS deposited FROM sales_k
      UNION ALL SELECT c.date, 0, c.total_cost, 0 FROM costs c JOIN costs_p p ON p.line_no = c.row_id WHERE lower(p.source_of_funds) = 'sales'
      UNION ALL SELECT date, 0, 0, amount FROM deposits),
m AS (SELECT {ym('date')} AS month, {', '.join(f"CAST(coalesce(sum({c}), 0) AS {M2}) AS {c}" for c in ('received', 'spent', 'deposited'))}
      FROM e WHERE date IS NOT NULL GROUP BY 1)""") + """
SELECT *, received - spent - deposited AS unaccounted, sum(received - spent - deposited) OVER (ORDER BY month) AS running_unaccounted FROM m"""

TOTAL_MISMATCH_REPORT_SQL = with_(SALES_CTE, LINES_CTE, f"""
e AS (SELECT 'sale_entries' AS table_name, line_no, CAST(entered_total AS {K3}) AS stated_total,
             CAST(round_even(CAST(unit_price AS DECIMAL(38,2)) * CAST(quantity AS DECIMAL(38,3)), 2) AS {K3}) AS computed_total FROM sales_k
      UNION ALL SELECT 'greenhouse_harvests', row_id, total, {' + '.join(LINES)} FROM lines)""") + """
SELECT *, stated_total - computed_total AS difference FROM e
WHERE stated_total <> computed_total AND (table_name = 'sale_entries' OR computed_total > 0)"""

QUERIES["supplier_spend_by_item"] = SUPPLIER_SPEND_BY_ITEM_SQL
QUERIES["sales_cash_reconciliation"] = SALES_CASH_RECONCILIATION_SQL
QUERIES["total_mismatch_report"] = TOTAL_MISMATCH_REPORT_SQL
