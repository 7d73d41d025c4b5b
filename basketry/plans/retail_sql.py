"""Reference SQL (DuckDB) for the retail queries, over tables registered by name.

These statements state each result the simple way, with plain global
windows and ``row_number`` deduplication, so tests can compare the Spark
jobs, which spread the same work over many tasks, against them.
"""

BUSINESS = "invoice_id, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

# Renamed and typed raw lines: NaN prices become null, customer ids become whole-number text.
TYPED_LINES_CTE = """
typed AS (
  SELECT invoice AS invoice_id, stock_code, description, quantity, invoice_date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS unit_price,
         CAST(CAST(CASE WHEN isnan(customer_id) THEN NULL ELSE customer_id END AS BIGINT) AS VARCHAR) AS customer_id,
         country, source_file, sheet_name, sheet_row
  FROM retail_lines
)"""

DEDUPED_CTE = TYPED_LINES_CTE + f""",
deduped AS (
  SELECT * EXCLUDE (_copy) FROM (
    SELECT *, row_number() OVER (PARTITION BY {BUSINESS}
                                 ORDER BY source_file, sheet_name, sheet_row) AS _copy
    FROM typed) WHERE _copy = 1
)"""

FLAGS = """
  coalesce(starts_with(invoice_id, 'C'), false) AS is_cancellation,
  quantity * unit_price AS line_total,
  coalesce(customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice_id, 'C'), false)
           AND quantity > 0 AND unit_price > 0, false) AS is_valid_purchase"""

TRANSACTIONS_CTE = DEDUPED_CTE + f""",
transactions AS (
  SELECT {BUSINESS},{FLAGS},
         source_file, sheet_name, sheet_row
  FROM deduped
)"""

_NET_ORDER = (
    "PARTITION BY customer_id, stock_code, _pk ORDER BY invoice_date DESC NULLS FIRST, "
    "source_file DESC NULLS LAST, sheet_name DESC NULLS LAST, sheet_row DESC NULLS LAST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
)


def netted_cte(source: str, name: str) -> str:
    """CTEs that net returns in ``source`` into ``name`` with a plain window per match key."""
    return f""",
{name}_keyed AS (
  SELECT *,
         (is_valid_purchase OR (customer_id IS NOT NULL AND quantity < 0 AND line_total IS NOT NULL)) AS _matched,
         CASE WHEN quantity = 0 THEN CAST(0 AS DOUBLE)
              ELSE round_even(line_total / CAST(quantity AS DOUBLE) * CAST(1000000 AS DOUBLE), 0) / CAST(1000000 AS DOUBLE)
         END AS _pk
  FROM {source}
),
{name}_run AS (
  SELECT *, sum(quantity) OVER ({_NET_ORDER}) AS _run FROM {name}_keyed WHERE _matched
),
{name}_peak AS (
  SELECT *, max(_run - quantity) OVER ({_NET_ORDER}) AS _peak FROM {name}_run
),
{name}_eq AS (
  SELECT * EXCLUDE (_matched, _pk, _run, _peak),
         CAST(CASE WHEN is_valid_purchase THEN greatest(0, _run - _peak) ELSE 0 END AS BIGINT) AS effective_quantity
  FROM {name}_peak
  UNION ALL
  SELECT * EXCLUDE (_matched, _pk), CAST(0 AS BIGINT) AS effective_quantity FROM {name}_keyed WHERE NOT _matched
),
{name} AS (
  SELECT *, CASE WHEN effective_quantity > 0 THEN line_total * effective_quantity / quantity
                 ELSE CAST(0 AS DOUBLE) END AS effective_line_total
  FROM {name}_eq
)"""


RETAIL_RENAME_SQL = """
SELECT invoice AS invoice_id, stock_code, description, quantity, invoice_date, price AS unit_price,
       customer_id, country, source_file, sheet_name, sheet_row
FROM retail_lines"""

RETAIL_TYPES_SQL = "WITH" + TYPED_LINES_CTE + "\nSELECT * FROM typed"

RETAIL_FLAGS_SQL = "WITH" + TYPED_LINES_CTE + f"""
SELECT {BUSINESS},{FLAGS}, source_file, sheet_name, sheet_row FROM typed"""

RETAIL_DEDUP_SQL = "WITH" + DEDUPED_CTE + "\nSELECT * FROM deduped"

TRANSACTIONS_SQL = "WITH" + TRANSACTIONS_CTE + "\nSELECT * FROM transactions"

RETAIL_BUILD_SUMMARY_SQL = "WITH" + TRANSACTIONS_CTE + """
SELECT (SELECT count(*) FROM retail_lines) AS raw_rows,
       count(*) AS prepared_rows,
       (SELECT count(*) FROM retail_lines) - count(*) AS removed_duplicates,
       count(*) FILTER (WHERE is_valid_purchase) AS valid_purchases,
       count(*) FILTER (WHERE is_cancellation) AS cancellations
FROM transactions"""

NET_RETURNS_SQL = "WITH" + TRANSACTIONS_CTE + netted_cte("transactions", "netted") + "\nSELECT * FROM netted"

RETAIL_SHEET_PROFILE_SQL = """
SELECT source_file, sheet_name, count(*) AS rows,
       sum(count(*)) OVER () AS total_rows, CAST(8 AS BIGINT) AS column_count
FROM retail_lines GROUP BY source_file, sheet_name"""

_RAW_ALL = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price",
            "customer_id", "country", "source_file", "sheet_name", "sheet_row")
_FLOATS = ("price", "customer_id")

RETAIL_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _FLOATS else "")
    + ") AS missing, count(*) AS rows FROM retail_lines"
    for c in _RAW_ALL
)

RETAIL_OVERVIEW_SQL = """
SELECT min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
       count(DISTINCT invoice) AS invoices,
       count(DISTINCT CASE WHEN isnan(customer_id) THEN NULL ELSE customer_id END) AS customers,
       count(DISTINCT stock_code) AS products, count(DISTINCT country) AS countries
FROM retail_lines"""

_COPY_GROUPS = """
WITH groups AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         count(*) AS copies
  FROM retail_lines
  GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
)"""

RETAIL_QUALITY_SQL = _COPY_GROUPS + """
SELECT CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS excess_copies,
       CAST(coalesce(sum(copies) FILTER (WHERE starts_with(invoice, 'C')), 0) AS BIGINT) AS cancellation_rows,
       count(DISTINCT invoice) FILTER (WHERE starts_with(invoice, 'C')) AS cancelled_invoices,
       CAST(coalesce(sum(copies) FILTER (WHERE quantity <= 0), 0) AS BIGINT) AS nonpositive_quantity_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE price <= 0 AND NOT isnan(price)), 0) AS BIGINT) AS nonpositive_price_rows
FROM groups"""

DUPLICATE_SUMMARY_SQL = _COPY_GROUPS + """
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS duplicate_rows,
       count(*) AS duplicate_groups,
       CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS excess_copies,
       count(DISTINCT invoice) AS invoices,
       count(DISTINCT CASE WHEN isnan(customer_id) THEN NULL ELSE customer_id END) AS customers,
       max(copies) AS largest_group
FROM groups WHERE copies > 1"""

DUPLICATE_HISTOGRAM_SQL = _COPY_GROUPS + """
SELECT copies AS group_size, count(*) AS groups FROM groups WHERE copies > 1 GROUP BY copies"""

_RAW_PURCHASES = """
  SELECT CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer_id, invoice, invoice_date
  FROM retail_lines
  WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
    AND NOT coalesce(starts_with(invoice, 'C'), false)
    AND quantity > 0 AND price > 0 AND NOT isnan(price)"""

CUSTOMER_RECURRENCE_SQL = f"""
WITH purchases AS ({_RAW_PURCHASES}
), per AS (SELECT customer_id, count(DISTINCT invoice) AS n FROM purchases GROUP BY customer_id)
SELECT count(*) AS buyers, count(*) FILTER (WHERE n = 1) AS one_invoice_buyers,
       count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(100 AS DOUBLE) * count(*) FILTER (WHERE n >= 2) / CAST(count(*) AS DOUBLE) END AS repeat_rate_pct
FROM per"""

_CUTOFFS = """
cutoffs AS (
  SELECT CAST(c AS DATE) AS cutoff_date FROM (VALUES ('2010-09-01'), ('2010-12-01'), ('2011-03-01'),
                                                   ('2011-06-01'), ('2011-09-10')) v(c)
)"""

_LABELS = f"""
WITH purchases AS ({_RAW_PURCHASES}
),{_CUTOFFS},
labels AS (
  SELECT cutoff_date, customer_id,
         NOT bool_or(invoice_date >= CAST(cutoff_date AS TIMESTAMP)
                     AND invoice_date < CAST(cutoff_date AS TIMESTAMP) + INTERVAL 90 DAY) AS inactive
  FROM cutoffs JOIN purchases
    ON invoice_date >= CAST(cutoff_date AS TIMESTAMP) - INTERVAL 180 DAY
   AND invoice_date < CAST(cutoff_date AS TIMESTAMP) + INTERVAL 90 DAY
  GROUP BY cutoff_date, customer_id
  HAVING bool_or(invoice_date < CAST(cutoff_date AS TIMESTAMP))
)"""

INACTIVITY_LABELS_SQL = _LABELS + "\nSELECT cutoff_date, customer_id, inactive FROM labels"

INACTIVITY_RATES_SQL = _LABELS + """
SELECT c.cutoff_date, count(l.customer_id) AS eligible_customers,
       count(*) FILTER (WHERE l.inactive) AS inactive_customers,
       CASE WHEN count(l.customer_id) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE l.inactive) AS DOUBLE) / CAST(count(l.customer_id) AS DOUBLE) END
         AS inactivity_rate
FROM cutoffs c LEFT JOIN labels l ON c.cutoff_date = l.cutoff_date
GROUP BY c.cutoff_date"""


WEEKLY_NET_SALES_SQL = "WITH" + TRANSACTIONS_CTE + netted_cte("transactions", "netted") + """
SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
       CAST(sum(CAST(line_total AS DECIMAL(28, 6))) AS DOUBLE) AS gross_sales,
       CAST(sum(CAST(line_total AS DECIMAL(28, 6))) - sum(CAST(effective_line_total AS DECIMAL(28, 6))) AS DOUBLE)
         AS returned_sales,
       CAST(sum(CAST(effective_line_total AS DECIMAL(28, 6))) AS DOUBLE) AS net_sales,
       count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM netted WHERE is_valid_purchase AND invoice_date IS NOT NULL
GROUP BY 1"""

# Unit by unit: on the running stock of a key, a returned unit takes the level that the
# last purchase before it had put there.
RETURN_MATCHES_SQL = "WITH" + TRANSACTIONS_CTE + """,
keyed AS (
  SELECT *, CASE WHEN quantity = 0 THEN CAST(0 AS DOUBLE) ELSE round_even(line_total / quantity * 1000000.0::DOUBLE, 0) / 1000000.0::DOUBLE END AS pk
  FROM transactions
  WHERE is_valid_purchase OR (customer_id IS NOT NULL AND quantity < 0 AND line_total IS NOT NULL)
),
ordered AS (
  SELECT *, row_number() OVER w AS n, sum(quantity) OVER w AS stock FROM keyed
  WHERE (customer_id, stock_code, pk) IN (SELECT (customer_id, stock_code, pk) FROM keyed WHERE quantity < 0)
  WINDOW w AS (PARTITION BY customer_id, stock_code, pk
               ORDER BY invoice_date NULLS LAST, source_file NULLS FIRST, sheet_name NULLS FIRST, sheet_row NULLS FIRST)
),
units AS (
  SELECT customer_id, stock_code, pk, n, quantity,
         unnest(range(least(stock, stock - quantity)::BIGINT, greatest(stock, stock - quantity)::BIGINT)) AS level
  FROM ordered
),
taken AS (
  SELECT *, lag(n) OVER (PARTITION BY customer_id, stock_code, pk, level ORDER BY n) AS bought FROM units
),
pairs AS (
  SELECT customer_id, stock_code, pk, n, bought, count(*) AS units FROM taken WHERE quantity < 0 GROUP BY ALL
)
SELECT r.customer_id, r.stock_code, r.invoice_id AS return_invoice_id, r.source_file AS return_source_file,
       r.sheet_name AS return_sheet_name, r.sheet_row AS return_sheet_row, b.invoice_id AS purchase_invoice_id,
       b.source_file AS purchase_source_file, b.sheet_name AS purchase_sheet_name, b.sheet_row AS purchase_sheet_row,
       p.units, b.line_total * p.units / b.quantity AS matched_value,
       date_diff('day', b.invoice_date::DATE, r.invoice_date::DATE) AS days_to_return
FROM pairs p JOIN ordered r ON (p.customer_id, p.stock_code, p.pk, p.n) = (r.customer_id, r.stock_code, r.pk, r.n)
LEFT JOIN ordered b ON (p.customer_id, p.stock_code, p.pk, p.bought) = (b.customer_id, b.stock_code, b.pk, b.n)"""

CROSS_SELL_PAIRS_SQL = "WITH" + TRANSACTIONS_CTE + """,
held AS (SELECT DISTINCT invoice_id, stock_code FROM transactions WHERE is_valid_purchase),
total AS (SELECT count(DISTINCT invoice_id) AS n FROM held),
products AS (SELECT stock_code, count(*) AS n FROM held GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS product, b.stock_code AS companion, count(*) AS orders_together
  FROM held a JOIN held b ON a.invoice_id = b.invoice_id AND a.stock_code <> b.stock_code GROUP BY ALL
)
SELECT product, companion, orders_together, orders_together / total.n AS support, orders_together / p.n AS confidence,
       orders_together / p.n * total.n / c.n AS lift
FROM pairs JOIN products p ON p.stock_code = product JOIN products c ON c.stock_code = companion, total
WHERE orders_together / total.n >= 0.01"""

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH purchases AS ({_RAW_PURCHASES}
),
bought AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS bought_on FROM purchases WHERE invoice_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(bought_on), max(bought_on), INTERVAL 1 DAY)) AS DATE) AS day FROM bought),
active AS (SELECT DISTINCT day, customer_id FROM days JOIN bought ON bought_on <= day AND bought_on > day - 90),
changes AS (
  SELECT coalesce(t.day, y.day + 1) AS day, t.day IS NOT NULL AS now, y.day IS NOT NULL AS before
  FROM active t FULL JOIN active y ON t.customer_id = y.customer_id AND t.day = y.day + 1
)
SELECT days.day, count(*) FILTER (WHERE now) AS active_customers, count(*) FILTER (WHERE now AND NOT before) AS became_active,
       count(*) FILTER (WHERE before AND NOT now) AS lapsed
FROM days LEFT JOIN changes ON days.day = changes.day
GROUP BY days.day"""
