"""Point-in-time customer features from netted transactions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import midnight
from basketry.operators.contracts import require_columns
from basketry.operators.returns import RETURNED, net_returns, takes_part
from basketry.schemas import FEATURE_COLUMNS, FEATURE_INPUT_COLUMNS, PROVENANCE_COLUMNS

DEFAULT_SNAPSHOT = "2011-12-10"


def history_before(transactions: DataFrame, snapshot: str | dt.date) -> DataFrame:
    """Lines strictly before midnight of the snapshot day; undated lines drop out."""
    return transactions.filter(F.col("invoice_date") < midnight(snapshot))


def counted_purchases(
    transactions: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT, num_chunks: int | None = None, more: Sequence[str] = ()
) -> DataFrame:
    """The purchases before the snapshot that have units left after returns, with these; ``more`` names columns to keep besides.

    History is cut at the snapshot before netting, so a later return cannot
    change an earlier snapshot.
    """
    require_columns(transactions, FEATURE_INPUT_COLUMNS, "customer features")
    # Netting materializes its input, so keep only the lines and columns it needs:
    # other lines always end with nothing left, and long text would only widen the scan.
    needed = [*FEATURE_INPUT_COLUMNS, *[c for c in (*PROVENANCE_COLUMNS, RETURNED) if c in transactions.columns], *more]
    history = history_before(transactions, snapshot).filter(takes_part()).select(*needed)
    return net_returns(history, num_chunks=num_chunks).filter(F.col("effective_quantity") > 0)


def customer_features(
    transactions: DataFrame,
    snapshot: str | dt.date = DEFAULT_SNAPSHOT,
    num_chunks: int | None = None,
) -> DataFrame:
    """One row of purchase behaviour per customer at the snapshot, net of returns.

    Only purchases with units left after netting count (``counted_purchases``).
    """
    return features_of(counted_purchases(transactions, snapshot, num_chunks), snapshot)


def features_of(kept: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """One row per customer over its ``counted_purchases``.

    Spend is summed as ``decimal(28,6)``, so the total does not depend
    on partitioning or summation order.
    """
    snap = midnight(snapshot)
    per_customer = kept.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
        F.count_distinct("invoice_id").alias("order_count"),
        F.sum(F.col("effective_line_total").cast("decimal(28,6)")).alias("_spend"),
        F.sum("effective_quantity").alias("total_items"),
        F.count_distinct("stock_code").alias("unique_products"),
    )
    snap_day = F.to_date(snap)
    return per_customer.select(
        "customer_id",
        snap.alias("snapshot_date"),
        "first_purchase_date",
        "last_purchase_date",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("_spend").cast("double").alias("total_spend"),
        F.col("total_items").cast("bigint").alias("total_items"),
        F.col("unique_products").cast("bigint").alias("unique_products"),
        F.datediff(snap_day, F.to_date("last_purchase_date")).cast("bigint").alias("recency_days"),
        F.datediff(snap_day, F.to_date("first_purchase_date")).cast("bigint").alias("tenure_days"),
        F.try_divide(F.col("_spend").cast("double"), F.col("order_count").cast("double")).alias(
            "average_order_value"
        ),
    ).select(*FEATURE_COLUMNS)
