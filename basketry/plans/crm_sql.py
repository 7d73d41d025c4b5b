"""Reference SQL (DuckDB) for the CRM queries, over tables registered by name."""


def _iso(c: str) -> str:
    return (f"CAST(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(trim({c}) AS DATE) END AS TIMESTAMP)")


TYPED_DEALS_CTE = f"""
typed_deals AS (
  SELECT opportunity_id, sales_agent,
         CASE WHEN product = 'GTXPro' THEN 'GTX Pro' ELSE product END AS product,
         account, deal_stage,
         {_iso('engage_date')} AS engage_date,
         {_iso('close_date')} AS close_date,
         CASE WHEN isnan(close_value) THEN NULL ELSE close_value END AS close_value,
         deal_stage IN ('Won', 'Lost') AS is_closed,
         CASE WHEN deal_stage = 'Won' THEN true WHEN deal_stage = 'Lost' THEN false END AS is_won
  FROM deals
)"""

CRM_DEALS_SQL = "WITH" + TYPED_DEALS_CTE + "\nSELECT * FROM typed_deals"

CRM_ACCOUNTS_SQL = """
SELECT account, sector, CAST(year_established AS BIGINT) AS year_established,
       CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
       CAST(employees AS BIGINT) AS employees, office_location, subsidiary_of
FROM accounts"""

CRM_PRODUCTS_SQL = """
SELECT product, series, CASE WHEN isnan(sales_price) THEN NULL ELSE sales_price END AS sales_price
FROM products"""

CRM_SALES_TEAMS_SQL = "SELECT sales_agent, manager, regional_office FROM sales_agents"

ENRICHED_CTE = TYPED_DEALS_CTE + f""",
enriched AS (
  SELECT d.*, p.series, p.sales_price, t.manager, t.regional_office,
         a.sector, a.year_established, a.revenue, a.employees, a.office_location, a.subsidiary_of
  FROM typed_deals d
  LEFT JOIN ({CRM_PRODUCTS_SQL}) p ON d.product = p.product
  LEFT JOIN sales_agents t ON d.sales_agent = t.sales_agent
  LEFT JOIN ({CRM_ACCOUNTS_SQL}) a ON d.account = a.account
)"""

BUILD_CRM_TABLES_SQL = "WITH" + ENRICHED_CTE + "\nSELECT * FROM enriched"

CRM_BUILD_SUMMARY_SQL = "WITH" + ENRICHED_CTE + """
SELECT (SELECT count(*) FROM typed_deals) AS deal_rows, count(*) AS enriched_rows,
       count(*) FILTER (WHERE is_closed) AS closed, count(*) FILTER (WHERE is_won) AS won,
       count(*) FILTER (WHERE deal_stage = 'Engaging') AS engaging
FROM enriched"""

_REFS = (("product", "products", "product"), ("sales_agent", "sales_agents", "sales_agent"),
         ("account", "accounts", "account"))

UNMATCHED_KEYS_SQL = "WITH" + TYPED_DEALS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{col}' AS column_name, d.{col} AS value FROM typed_deals d "
    f"WHERE d.{col} IS NOT NULL AND d.{col} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"
    for col, table, key in _REFS
)

CHECK_FOREIGN_KEYS_SQL = "WITH" + TYPED_DEALS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, count(DISTINCT d.{col}) AS unmatched_values, count(d.{col}) AS unmatched_rows, "
    f"count(d.{col}) = 0 AS passed FROM typed_deals d "
    f"WHERE d.{col} IS NOT NULL AND d.{col} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"
    for col, table, key in _REFS
)

CRM_KEY_COVERAGE_SQL = """
SELECT CAST(count(*) FILTER (WHERE product IN (SELECT product FROM products)) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS product_match_rate,
       CAST(count(*) FILTER (WHERE sales_agent IN (SELECT sales_agent FROM sales_agents)) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS agent_match_rate,
       CASE WHEN count(account) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE account IN (SELECT account FROM accounts)) AS DOUBLE)
                 / CAST(count(account) AS DOUBLE) END AS account_match_rate
FROM deals"""

CHECK_DEAL_STAGE_SQL = """
SELECT deal_stage, count(*) AS rows FROM deals
WHERE deal_stage IS NULL OR deal_stage NOT IN ('Prospecting', 'Engaging', 'Won', 'Lost')
GROUP BY deal_stage"""

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS rows FROM {table} "
    f"GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
    for table, key in (("accounts", "account"), ("products", "product"), ("sales_agents", "sales_agent"))
)

CHECK_EXACT_COLUMNS_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS VARCHAR) AS problem WHERE false"""

_PROFILE = {
    "deals": ("opportunity_id", "sales_agent", "product", "account", "deal_stage",
              "engage_date", "close_date", "close_value"),
    "accounts": ("account", "sector", "year_established", "revenue", "employees",
                 "office_location", "subsidiary_of"),
    "products": ("product", "series", "sales_price"),
    "sales_agents": ("sales_agent", "manager", "regional_office"),
}
_FLOAT_COLUMNS = {"close_value", "revenue", "sales_price"}

CRM_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, CAST({len(cols)} AS BIGINT) AS columns, "
    f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in _FLOAT_COLUMNS else "") + f") AS nulls FROM {t}"
    for t, cols in _PROFILE.items() for c in cols
)

CRM_DUPLICATE_IDS_SQL = """
SELECT count(*) AS rows,
       count(DISTINCT opportunity_id) + max(CASE WHEN opportunity_id IS NULL THEN 1 ELSE 0 END) AS distinct_ids,
       count(*) - count(DISTINCT opportunity_id) - max(CASE WHEN opportunity_id IS NULL THEN 1 ELSE 0 END)
         AS repeated_ids
FROM deals"""

CRM_STAGE_COUNTS_SQL = "SELECT deal_stage, count(*) AS rows FROM deals GROUP BY deal_stage"

CRM_WIN_RATE_SQL = """
SELECT count(*) FILTER (WHERE deal_stage IN ('Won', 'Lost')) AS closed,
       count(*) FILTER (WHERE deal_stage = 'Won') AS won,
       count(*) FILTER (WHERE deal_stage = 'Lost') AS lost,
       CASE WHEN count(*) FILTER (WHERE deal_stage IN ('Won', 'Lost')) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE deal_stage = 'Won') AS DOUBLE)
                 / CAST(count(*) FILTER (WHERE deal_stage IN ('Won', 'Lost')) AS DOUBLE) END AS win_rate
FROM deals"""

CRM_DATE_COVERAGE_SQL = f"""
SELECT min({_iso('engage_date')}) AS first_engage_date, max({_iso('engage_date')}) AS last_engage_date,
       min({_iso('close_date')}) AS first_close_date, max({_iso('close_date')}) AS last_close_date
FROM deals"""

CRM_VALUE_BY_STAGE_SQL = """
WITH v AS (
  SELECT deal_stage, CASE WHEN isnan(close_value) THEN NULL ELSE close_value END AS close_value
  FROM deals WHERE deal_stage IS NOT NULL
),
sorted AS (
  SELECT deal_stage, close_value,
         row_number() OVER (PARTITION BY deal_stage ORDER BY close_value) - 1 AS idx,
         count(*) OVER (PARTITION BY deal_stage) AS cnt
  FROM v WHERE close_value IS NOT NULL
),
med AS (
  SELECT deal_stage,
         CAST(cnt - 1 AS DOUBLE) * 0.5 - floor(CAST(cnt - 1 AS DOUBLE) * 0.5) AS frac,
         max(close_value) FILTER (WHERE idx = floor(CAST(cnt - 1 AS DOUBLE) * 0.5)) AS vlo,
         max(close_value) FILTER (WHERE idx = ceil(CAST(cnt - 1 AS DOUBLE) * 0.5)) AS vhi
  FROM sorted GROUP BY deal_stage, cnt
)
SELECT v.deal_stage, count(v.close_value) AS values, min(v.close_value) AS min_value,
       max(CASE WHEN m.frac >= 0.5 THEN m.vhi - (m.vhi - m.vlo) * (1 - m.frac)
                ELSE m.vlo + (m.vhi - m.vlo) * m.frac END) AS median_value,
       max(v.close_value) AS max_value, coalesce(sum(v.close_value), CAST(0 AS DOUBLE)) AS total_value
FROM v LEFT JOIN med m ON m.deal_stage = v.deal_stage
GROUP BY v.deal_stage"""

CRM_MISSING_BY_STAGE_SQL = """
SELECT deal_stage, count(*) AS rows,
       count(*) FILTER (WHERE account IS NULL) AS missing_account,
       count(*) FILTER (WHERE engage_date IS NULL) AS missing_engage_date,
       count(*) FILTER (WHERE close_date IS NULL) AS missing_close_date,
       count(*) FILTER (WHERE close_value IS NULL OR isnan(close_value)) AS missing_close_value
FROM deals WHERE deal_stage IS NOT NULL GROUP BY deal_stage"""

CRM_QUARTER_OUTCOMES_SQL = f"""
WITH closed AS (
  SELECT deal_stage, {_iso('close_date')} AS close_ts FROM deals WHERE deal_stage IN ('Won', 'Lost')
)
SELECT CAST(year(close_ts) AS VARCHAR) || 'Q' || CAST(quarter(close_ts) AS VARCHAR) AS quarter,
       count(*) FILTER (WHERE deal_stage = 'Lost') AS lost,
       count(*) FILTER (WHERE deal_stage = 'Won') AS won
FROM closed WHERE close_ts IS NOT NULL GROUP BY 1"""

AGENT_WIN_RATES_SQL = "WITH" + ENRICHED_CTE + """
SELECT sales_agent, manager, regional_office, count(*) AS deals,
       count(*) FILTER (WHERE is_closed) AS closed, count(*) FILTER (WHERE is_won) AS won,
       CASE WHEN count(*) FILTER (WHERE is_closed) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE is_won) AS DOUBLE) / CAST(count(*) FILTER (WHERE is_closed) AS DOUBLE)
       END AS win_rate,
       coalesce(sum(close_value) FILTER (WHERE is_won), CAST(0 AS DOUBLE)) AS won_value
FROM enriched GROUP BY sales_agent, manager, regional_office"""

# Walks up from every account until there is no parent or a name comes twice.
ACCOUNT_GROUP_SALES_SQL = """
WITH RECURSIVE parents AS (SELECT account, min(subsidiary_of) AS parent FROM accounts WHERE account IS NOT NULL GROUP BY account),
walk AS (
  SELECT account, account AS at, [account] AS path, false AS circle FROM parents
  UNION ALL
  SELECT w.account, p.parent, list_append(w.path, p.parent), list_contains(w.path, p.parent)
  FROM walk w JOIN parents p ON p.account = w.at WHERE NOT w.circle AND p.parent IS NOT NULL
),
ends AS (SELECT account, max_by(walk, len(path)) AS w FROM walk GROUP BY account),
heads AS (
  SELECT account, CASE WHEN w.circle THEN list_min(w.path[list_position(w.path, w.at):]) ELSE w.at END AS group_head FROM ends
),
sales AS (
  SELECT account, count(*) AS closed, count(*) FILTER (deal_stage = 'Won') AS won,
         sum(close_value) FILTER (deal_stage = 'Won' AND NOT isnan(close_value)) AS value
  FROM deals WHERE deal_stage IN ('Won', 'Lost') GROUP BY account
),
companies AS (SELECT account, count(*) AS n FROM accounts GROUP BY account)
SELECT group_head, sum(n)::BIGINT AS companies, coalesce(sum(closed), 0)::BIGINT AS closed_deals,
       coalesce(sum(won), 0)::BIGINT AS won_deals, coalesce(sum(value), 0) AS won_value
FROM companies LEFT JOIN heads USING (account) LEFT JOIN sales USING (account) GROUP BY group_head"""

DEAL_CLOSING_CURVE_SQL = "WITH" + TYPED_DEALS_CTE + """,
lasted AS (
  SELECT product, is_closed AS closed,
         date_diff('day', engage_date, CASE WHEN is_closed THEN close_date ELSE (SELECT greatest(max(engage_date), max(close_date)) FROM typed_deals) END) AS days
  FROM typed_deals WHERE engage_date IS NOT NULL
),
steps AS (
  SELECT c.product, c.days, count(*) AS at_risk, count(*) FILTER (WHERE l.closed AND l.days = c.days) AS closed
  FROM (SELECT DISTINCT product, days FROM lasted WHERE closed AND days >= 0) c JOIN lasted l ON l.product = c.product AND l.days >= c.days
  GROUP BY c.product, c.days
)
SELECT s.product, s.days, s.at_risk, s.closed,
       (SELECT product(1 - e.closed / e.at_risk) FROM steps e WHERE e.product = s.product AND e.days <= s.days) AS still_open_share
FROM steps s"""
