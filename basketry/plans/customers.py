"""Customer jobs: features at a snapshot, RFM scores and segments, and their reports.

The feature table is written once, as a table in the shared checkpoint
folder, and read by every later stage, so the netting scan behind it runs
once per job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import contracts, customer_reports as reports
from basketry.operators.features import DEFAULT_SNAPSHOT, counted_purchases, customer_features, features_of
from basketry.operators.returns import mark_returned, net_returns, store_returned_apart, takes_part
from basketry.operators.segments import score_customers
from basketry.operators.segments import metric_scores, segment_actions as _actions
from basketry.operators.transactions import prepare_transactions
from basketry.plans.retail import build_transactions_table, prepared_transactions
from basketry.schemas import (
    FEATURE_COLUMNS,
    FEATURE_INPUT_COLUMNS,
    PROVENANCE_COLUMNS,
    RFM_INPUT_COLUMNS,
    SCORED_COLUMNS,
    SEGMENT_INPUT_COLUMNS,
)
from basketry.session import materialize, run_folder
from basketry.sources.parquet import read_back, write_table
from basketry.sources.tables import read_retail_lines


def features_at(spark: SparkSession, tables_dir: str, snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Customer features from the raw lines, written once so later actions reuse them."""
    return materialize(customer_features(prepared_transactions(spark, tables_dir), snapshot), "features")


def scored_at(spark: SparkSession, tables_dir: str, snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Scored and segmented customers at the snapshot, written once for reuse."""
    return materialize(score_customers(features_at(spark, tables_dir, snapshot)), "scored")


def build_features_table(
    spark: SparkSession, transactions: DataFrame, out_path: str, snapshot: str | dt.date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Write the customer features table, replacing earlier output, and read it back."""
    write_table(customer_features(transactions, snapshot), out_path)
    return read_back(spark, out_path, FEATURE_COLUMNS)


def build_scoring_tables(
    spark: SparkSession, features: DataFrame, scored_path: str, summary_path: str
) -> tuple[DataFrame, DataFrame]:
    """Score and segment customers; write the scored table and the segment summary."""
    write_table(score_customers(features), scored_path)
    scored = read_back(spark, scored_path, SCORED_COLUMNS)
    write_table(reports.segment_summary(scored), summary_path)
    return scored, read_back(spark, summary_path)


def build_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer at the default snapshot, written and read back."""
    out = run_folder(spark, "features")
    return build_features_table(spark, prepared_transactions(spark, tables_dir), f"{out}/customer_features")


def build_customer_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored and segmented customers at the default snapshot, written with their summary."""
    out = run_folder(spark, "scoring")
    features = features_at(spark, tables_dir)
    return build_scoring_tables(spark, features, f"{out}/customer_scoring", f"{out}/segment_summary")[0]


def refresh_customers(
    spark: SparkSession, tables_dir: str, out_dir: str, snapshot: str | dt.date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """The whole retail flow, writing every intermediate table under ``out_dir``.

    Transactions, features, scores and the segment summary are each written
    with overwrite, so a rerun replaces rather than appends.
    """
    transactions, _ = build_transactions_table(spark, tables_dir, f"{out_dir}/transactions")
    features = build_features_table(spark, transactions, f"{out_dir}/customer_features", snapshot)
    scored, _ = build_scoring_tables(
        spark, features, f"{out_dir}/customer_scoring", f"{out_dir}/segment_summary"
    )
    return scored


def retail_customer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole retail flow into a new folder; returns the scored customers."""
    return refresh_customers(spark, tables_dir, run_folder(spark, "refresh"))


def quintile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form quintile score of every customer for recency, orders and spend."""
    return metric_scores(features_at(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, shares of customers and spend, and medians per segment."""
    return reports.segment_summary(scored_at(spark, tables_dir))


def segment_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored customer with the recommended action of its segment."""
    return _actions(scored_at(spark, tables_dir))


def spend_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of total spend held by the top 1% and top 5% of customers."""
    return reports.spend_concentration(features_at(spark, tables_dir))


def customer_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with one order and with recency over 90 and 180 days, with shares."""
    return reports.customer_behavior(features_at(spark, tables_dir))


def metric_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact percentiles of each customer feature."""
    return reports.metric_distributions(features_at(spark, tables_dir))


def metric_distributions_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As metric_distributions with approximate percentiles for very large inputs."""
    return reports.metric_distributions_approx(features_at(spark, tables_dir))


def features_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, customers, total spend and median orders and recency of the features."""
    return reports.features_summary(features_at(spark, tables_dir))


def scoring_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored customers and the lowest and highest combined score."""
    return reports.scoring_summary(scored_at(spark, tables_dir))


def check_scoring_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the scored table: unique ids, column count, nulls, score range and sums, segments."""
    return reports.scoring_checks(scored_at(spark, tables_dir))


def check_rfm_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values of the three scoring metrics in the feature table."""
    return contracts.rfm_input_violations(features_at(spark, tables_dir))


def check_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and out-of-range score cells of the scored table."""
    return contracts.score_range_violations(scored_at(spark, tables_dir))


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns absent from the feature, scoring and segment stage inputs.

    Columns don't depend on rows, so the stages run on an empty table with the stored columns.
    """
    stored = spark.createDataFrame([], read_retail_lines(spark, tables_dir).schema)
    transactions = prepare_transactions(stored)
    features = customer_features(transactions)
    scored = score_customers(features)
    return contracts.required_column_report(spark, {
        "features": (transactions, FEATURE_INPUT_COLUMNS),
        "rfm": (features, RFM_INPUT_COLUMNS),
        "segments": (scored, SEGMENT_INPUT_COLUMNS),
    })


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of purchased units per product taken back by returns, over all dates."""
    needed = ["customer_id", "invoice_id", "invoice_date", "stock_code", "quantity", "line_total",
              "is_valid_purchase", "source_file", "sheet_name", "sheet_row"]
    lines = prepared_transactions(spark, tables_dir).filter(takes_part()).select(*needed)
    return reports.product_return_rates(net_returns(lines))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention of buying customers over the transactions."""
    return reports.cohort_retention(prepared_transactions(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str, earlier: str = "2011-09-10", later: str = "2011-12-10") -> DataFrame:
    """Customers who moved between segments from one snapshot to a later one, with their spend at both."""
    needed = [*FEATURE_INPUT_COLUMNS, *PROVENANCE_COLUMNS]
    lines = store_returned_apart(mark_returned(prepared_transactions(spark, tables_dir).filter(takes_part()).select(*needed)))
    scored = [materialize(score_customers(materialize(customer_features(lines, s), "features")), "scored") for s in (earlier, later)]
    return reports.segment_migration(*scored)


def sales_cube(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Net sales, orders, customers and median order value by country, month and customer segment, with all subtotals."""
    purchases = materialize(counted_purchases(prepared_transactions(spark, tables_dir), snapshot, more=["country"]), "purchases")
    scored = score_customers(materialize(features_of(purchases, snapshot), "features"))
    return reports.sales_cube(purchases, materialize(scored, "scored"))
