"""Declared column sets and schemas of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of a raw retail line, as exported from the workbooks.
RETAIL_RAW_COLUMNS = (
    "invoice", "stock_code", "description", "quantity",
    "invoice_date", "price", "customer_id", "country",
)
# Where a raw line came from; also the line's source order.
PROVENANCE_COLUMNS = ("source_file", "sheet_name", "sheet_row")
# Raw names that change on renaming; the others keep their names.
RETAIL_RENAMES = {"invoice": "invoice_id", "price": "unit_price"}
TRANSACTION_COLUMNS = tuple(RETAIL_RENAMES.get(c, c) for c in RETAIL_RAW_COLUMNS)
FLAG_COLUMNS = ("is_cancellation", "line_total", "is_valid_purchase")

RETAIL_RAW_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheet_row", T.LongType()),
])

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("is_cancellation", T.BooleanType()),
    T.StructField("line_total", T.DoubleType()),
    T.StructField("is_valid_purchase", T.BooleanType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheet_row", T.LongType()),
])

# Columns each derived stage needs; extra columns are allowed.
FEATURE_INPUT_COLUMNS = (
    "customer_id", "invoice_id", "invoice_date", "stock_code",
    "quantity", "line_total", "is_valid_purchase",
)
RFM_INPUT_COLUMNS = ("customer_id", "recency_days", "order_count", "total_spend")
SEGMENT_INPUT_COLUMNS = ("customer_id", "recency_score", "frequency_score", "monetary_score")

FEATURE_COLUMNS = (
    "customer_id", "snapshot_date", "first_purchase_date", "last_purchase_date",
    "order_count", "total_spend", "total_items", "unique_products",
    "recency_days", "tenure_days", "average_order_value",
)
SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score", "rfm_score", "segment")
SCORED_COLUMNS = FEATURE_COLUMNS + SCORE_COLUMNS

# CRM export: the raw opportunity table and its three dimension tables.
DEAL_COLUMNS = (
    "opportunity_id", "sales_agent", "product", "account",
    "deal_stage", "engage_date", "close_date", "close_value",
)
DEAL_STAGES = ("Prospecting", "Engaging", "Won", "Lost")
CLOSED_STAGES = ("Won", "Lost")
ACCOUNT_COLUMNS = (
    "account", "sector", "year_established", "revenue",
    "employees", "office_location", "subsidiary_of",
)
PRODUCT_COLUMNS = ("product", "series", "sales_price")
SALES_AGENT_COLUMNS = ("sales_agent", "manager", "regional_office")

DEALS_SCHEMA = T.StructType([
    T.StructField("opportunity_id", T.StringType()),
    T.StructField("sales_agent", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("deal_stage", T.StringType()),
    T.StructField("engage_date", T.StringType()),
    T.StructField("close_date", T.StringType()),
    T.StructField("close_value", T.DoubleType()),
])
ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("year_established", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("employees", T.LongType()),
    T.StructField("office_location", T.StringType()),
    T.StructField("subsidiary_of", T.StringType()),
])
PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("sales_price", T.DoubleType()),
])
SALES_AGENTS_SCHEMA = T.StructType([
    T.StructField("sales_agent", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("regional_office", T.StringType()),
])

# Declared schemas of the CRM tables, by table name.
CRM_SCHEMAS = {
    "deals": DEALS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "sales_agents": SALES_AGENTS_SCHEMA,
}
# The key column of each CRM dimension table.
CRM_KEYS = {"accounts": "account", "products": "product", "sales_agents": "sales_agent"}

# Headers that retail workbooks use, and the column each one means.
RETAIL_HEADERS = {
    "Invoice": "invoice_id", "InvoiceNo": "invoice_id", "StockCode": "stock_code", "Description": "description",
    "Quantity": "quantity", "InvoiceDate": "invoice_date", "Price": "unit_price", "UnitPrice": "unit_price",
    "Customer ID": "customer_id", "CustomerID": "customer_id", "Country": "country",
}
# Raw retail lines under their standard column names.
RETAIL_DELIVERY_SCHEMA = T.StructType([
    T.StructField(RETAIL_RENAMES.get(f.name, f.name), f.dataType) for f in RETAIL_RAW_SCHEMA.fields
])
