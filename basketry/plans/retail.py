"""Retail jobs: raw lines to transactions, and audits of the raw lines.

Each function takes the session and the folder holding ``retail_lines``.
The build job writes its table under the session's shared checkpoint folder
(or a path the caller gives) and returns the table as read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import audits, baskets, customer_value, predictions, recommendations, transactions as tx
from basketry.operators.activity import inactivity_labels as _labels
from basketry.operators.activity import inactivity_rates as _rates
from basketry.operators.activity import rolling_active_customers as _rolling
from basketry.operators.ranking import side_by_side
from basketry.operators.returns import match_returns
from basketry.operators.returns import net_returns as _net
from basketry.schemas import TRANSACTIONS_SCHEMA
from basketry.session import materialize, run_folder
from basketry.sources.parquet import read_back, write_table
from basketry.sources.tables import read_retail_lines
from basketry.sources.text_dates import infer_dates
from basketry.sources.workbook import read_workbooks

log = logging.getLogger(__name__)


def transactions_summary(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """Raw rows, kept rows, removed copies, valid purchases and cancellations after dedup."""
    r = raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
    p = prepared.agg(
        F.count(F.lit(1)).cast("bigint").alias("prepared_rows"),
        F.count_if("is_valid_purchase").cast("bigint").alias("valid_purchases"),
        F.count_if("is_cancellation").cast("bigint").alias("cancellations"),
    )
    return side_by_side([r, p]).select(
        "raw_rows", "prepared_rows",
        (F.col("raw_rows") - F.col("prepared_rows")).alias("removed_duplicates"),
        "valid_purchases", "cancellations",
    )


def build_transactions_table(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read raw lines, prepare them and write the transactions table.

    Returns the written table and the build summary.  The write replaces
    earlier output at ``out_path``.
    """
    return write_transactions(read_retail_lines(spark, tables_dir), out_path)


def build_transactions_from_workbooks(spark: SparkSession, folder: str, out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The same from a folder of workbooks, whose dates may be text in a format found per sheet (``infer_dates``)."""
    lines = read_workbooks(spark, folder, keep_date_text=True)
    return write_transactions(materialize(infer_dates(lines, "invoice_date"), "workbook-lines"), out_path)


def write_transactions(raw: DataFrame, out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Prepare raw lines and write them, replacing earlier output; returns the written table and the build summary."""
    spark = raw.sparkSession
    prepared = tx.prepare_transactions(raw)
    out_path = out_path or f"{run_folder(spark, 'transactions')}/transactions"
    write_table(prepared, out_path)
    table = read_back(spark, out_path, TRANSACTIONS_SCHEMA.fieldNames())
    return table, transactions_summary(raw, table)


def prepared_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions built in the session without writing them."""
    return tx.prepare_transactions(read_retail_lines(spark, tables_dir))


def build_retail_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, deduplicated, flagged transactions table, written and read back."""
    return build_transactions_table(spark, tables_dir)[0]


def retail_build_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the transactions build kept and removed."""
    return build_transactions_table(spark, tables_dir)[1]


def retail_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with the column set checked and the business columns renamed."""
    return tx.rename_retail_columns(read_retail_lines(spark, tables_dir))


def retail_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed lines cast strictly to fixed types; customer ids as whole-number text."""
    return tx.cast_retail_types(retail_rename(spark, tables_dir))


def retail_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines with cancellation and valid-purchase flags and the line total."""
    return tx.add_line_flags(retail_types(spark, tables_dir))


def retail_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines without exact copies, keeping the first in source order."""
    return tx.remove_exact_copies(retail_types(spark, tables_dir))


def net_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its effective quantity and total after netting returns."""
    return _net(prepared_transactions(spark, tables_dir))


def retail_sheet_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per file and sheet with the table's total and business column count."""
    return audits.sheet_profile(read_retail_lines(spark, tables_dir))


def retail_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values in every raw retail column."""
    return audits.null_profile(read_retail_lines(spark, tables_dir))


def retail_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time range and exact distinct invoices, customers, products and countries."""
    return audits.overview(read_retail_lines(spark, tables_dir))


def retail_overview_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time range and sketch-based distinct counts for very large inputs."""
    return audits.overview_approx(read_retail_lines(spark, tables_dir))


def retail_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Excess copies, cancellation lines and invoices, non-positive quantities and prices."""
    return audits.quality_counts(read_retail_lines(spark, tables_dir))


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, groups, excess copies, invoices, customers and largest group of repeated lines."""
    return audits.duplicate_summary(read_retail_lines(spark, tables_dir))


def duplicate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of repeated raw lines by group size."""
    return audits.duplicate_histogram(read_retail_lines(spark, tables_dir))


def customer_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers with one and with several purchase invoices, and the repeat rate."""
    return audits.customer_recurrence(read_retail_lines(spark, tables_dir))


def inactivity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cutoff, each eligible customer labelled inactive or not, at the default cutoffs."""
    return _labels(read_retail_lines(spark, tables_dir))


def inactivity_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible and inactive customers per default cutoff and their ratio."""
    return _rates(read_retail_lines(spark, tables_dir))


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day, customers who bought in the 90 days up to it, and those who became active or lapsed on it."""
    return _rolling(read_retail_lines(spark, tables_dir))


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the transactions twice into a not-yet-existing nested folder and read them back."""
    prepared = prepared_transactions(spark, tables_dir)
    target = f"{run_folder(spark, 'roundtrip')}/interim/retail/transactions"
    write_table(prepared, target)
    write_table(prepared, target)
    return read_back(spark, target, prepared.columns)


def weekly_net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly gross, returned and net purchase value, orders and buyers."""
    from basketry.operators.customer_reports import weekly_net_sales as _weekly
    from basketry.operators.returns import takes_part

    needed = ["customer_id", "invoice_id", "invoice_date", "stock_code", "quantity", "line_total",
              "is_valid_purchase", "source_file", "sheet_name", "sheet_row"]
    lines = prepared_transactions(spark, tables_dir).filter(takes_part()).select(*needed)
    return _weekly(_net(lines))


def return_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned unit with the purchase it cancels, its value and the days between them."""
    return match_returns(prepared_transactions(spark, tables_dir))


def cross_sell_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products often bought in the same order, and how strongly one suggests the other."""
    return baskets.cross_sell_pairs(prepared_transactions(spark, tables_dir))


def weekly_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast net sales of the next eight weeks, and what would have been forecast for the last eight."""
    return predictions.weekly_sales_forecast(prepared_transactions(spark, tables_dir))


def inactivity_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each recently active customer to buy nothing in 90 days; logs how good the chances are."""
    risks = materialize(predictions.inactivity_risk(read_retail_lines(spark, tables_dir)), "inactivity-risks")
    log.info("inactivity risks: %s", predictions.inactivity_risk_quality(risks).first().asDict())
    return risks


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer will spend in the next 90 days; logs how good the same forecast was for a past period."""
    forecasts = materialize(customer_value.customer_value_forecast(prepared_transactions(spark, tables_dir)), "value-forecasts")
    log.info("spend forecasts: %s", customer_value.value_forecast_quality(forecasts).first().asDict())
    return forecasts


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that it hasn't bought; logs how many of earlier ones were then bought."""
    transactions = materialize(prepared_transactions(spark, tables_dir), "transactions")
    found = materialize(recommendations.product_recommendations(transactions), "recommendations")
    log.info("recommendations: %s", recommendations.recommendation_hits(found, transactions).first().asDict())
    return found
