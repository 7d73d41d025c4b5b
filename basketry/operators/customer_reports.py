"""Reports over customer features and scores.

Each report is one small aggregation over the per-customer tables; medians
and percentiles are exact and come from ``exact_percentiles``, which never
collects a group's values in one place.
"""

from __future__ import annotations

from itertools import combinations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ranking import exact_percentiles, long_metrics, top_share

DISTRIBUTION_METRICS = (
    "recency_days", "tenure_days", "order_count", "total_spend",
    "total_items", "unique_products", "average_order_value",
)
PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
PERCENTILE_NAMES = ("p25", "p50", "p75", "p90", "p95", "p99")


def _medians(df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Median of each metric per group, one column ``median_<metric>`` each."""
    long = long_metrics(df, metrics, group_cols)
    med = exact_percentiles(long, [*group_cols, "metric"], "value", [0.5])
    pivoted = med.groupBy(*group_cols).pivot("metric", list(metrics)).agg(F.first("value"))
    return pivoted.select(*group_cols, *[F.col(m).alias(f"median_{m}") for m in metrics])


def segment_summary(scored: DataFrame) -> DataFrame:
    """Customers, shares and medians per segment, highest spend first."""
    per = scored.groupBy("segment").agg(
        F.count("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("total_spend").cast("decimal(28,6)")).alias("_spend"),
    )
    totals = per.agg(F.sum("_rows").alias("_all_rows"), F.sum("_spend").alias("_all_spend"), F.lit(1).alias("_one"))
    shares = per.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").select(
        "segment",
        F.col("customers").cast("bigint").alias("customers"),
        (F.lit(100.0) * F.col("_rows") / F.col("_all_rows")).alias("customer_share_pct"),
        F.col("_spend").cast("double").alias("total_spend"),
        (F.lit(100.0) * F.col("_spend").cast("double") / F.col("_all_spend").cast("double")).alias(
            "spend_share_pct"
        ),
    )
    med = _medians(scored, ["segment"], ["total_spend", "order_count", "recency_days"])
    out = shares.join(med, "segment", "left").select(
        "segment", "customers", "customer_share_pct", "total_spend", "spend_share_pct",
        F.col("median_total_spend").alias("median_spend"),
        F.col("median_order_count").alias("median_orders"),
        F.col("median_recency_days").alias("median_recency"),
    )
    return out.orderBy(F.col("total_spend").desc(), "segment")


def features_summary(features: DataFrame) -> DataFrame:
    """Rows, distinct customers, total spend and median orders and recency."""
    base = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("total_spend").cast("decimal(28,6)")).cast("double").alias("total_spend"),
        F.lit(1).alias("_k"),
    )
    med = _medians(features.withColumn("_k", F.lit(1)), ["_k"], ["order_count", "recency_days"])
    return base.join(med, "_k", "left").select(
        "rows", "customers", "total_spend",
        F.col("median_order_count").alias("median_orders"),
        F.col("median_recency_days").alias("median_recency"),
    )


def scoring_summary(scored: DataFrame) -> DataFrame:
    """Rows and the lowest and highest combined score."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("rfm_score").cast("bigint").alias("min_rfm_score"),
        F.max("rfm_score").cast("bigint").alias("max_rfm_score"),
    )


def scoring_checks(scored: DataFrame) -> DataFrame:
    """One row of checks on the scored table; segment count is reported, not enforced."""
    nulls = sum(
        (F.count_if(F.col(c).isNull()) for c in scored.columns), F.lit(0)
    )
    in_range = F.lit(True)
    for c in ("recency_score", "frequency_score", "monetary_score"):
        in_range = in_range & F.coalesce(F.col(c).between(1, 5), F.lit(False))
    matches = F.coalesce(
        F.col("rfm_score") == F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"),
        F.lit(False),
    )
    row = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("_distinct"),
        F.count_if(F.col("customer_id").isNull()).alias("_null_ids"),
        nulls.cast("bigint").alias("null_cells"),
        F.coalesce(F.bool_and(in_range), F.lit(True)).alias("scores_in_range"),
        F.coalesce(F.bool_and(matches), F.lit(True)).alias("total_matches"),
        F.count_distinct("segment").alias("segments_present"),
    )
    return row.select(
        "rows",
        ((F.col("_null_ids") == 0) & (F.col("_distinct") == F.col("rows"))).alias("unique_customers"),
        F.lit(len(scored.columns)).cast("bigint").alias("column_count"),
        "null_cells",
        "scores_in_range",
        "total_matches",
        F.col("segments_present").cast("bigint").alias("segments_present"),
    )


def customer_behavior(features: DataFrame) -> DataFrame:
    """Customers with one order, and with recency over 90 and over 180 days, with shares."""
    row = features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("snapshot_date").alias("snapshot_date"),
        F.count_if(F.col("order_count") == 1).alias("one_order_customers"),
        F.count_if(F.col("recency_days") > 90).alias("recency_over_90"),
        F.count_if(F.col("recency_days") > 180).alias("recency_over_180"),
    )

    def pct(c: str):
        return F.try_divide(F.lit(100.0) * F.col(c), F.col("customers").cast("double"))

    return row.select(
        "customers", "snapshot_date",
        "one_order_customers", pct("one_order_customers").alias("one_order_pct"),
        "recency_over_90", pct("recency_over_90").alias("recency_over_90_pct"),
        "recency_over_180", pct("recency_over_180").alias("recency_over_180_pct"),
    )


def _moments(long: DataFrame, *more: Column) -> DataFrame:
    """Count, mean, deviation and extremes per metric, and ``more`` aggregates in the same pass."""
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("metric").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *more,
    )


def metric_distributions(features: DataFrame, metrics: Sequence[str] = DISTRIBUTION_METRICS) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact percentiles of each feature."""
    long = long_metrics(features, metrics)
    pct = exact_percentiles(long, ["metric"], "value", PERCENTILES)
    names = F.create_map(*[x for p, n in zip(PERCENTILES, PERCENTILE_NAMES) for x in (F.lit(p), F.lit(n))])
    wide = pct.withColumn("name", names[F.col("prob")]).groupBy("metric").pivot(
        "name", list(PERCENTILE_NAMES)
    ).agg(F.first("value"))
    return _moments(long).join(wide, "metric", "left").select(
        "metric", F.col("count").cast("bigint"), "mean", "std", "min", *PERCENTILE_NAMES, "max"
    )


def metric_distributions_approx(
    features: DataFrame, metrics: Sequence[str] = DISTRIBUTION_METRICS, accuracy: int = 10_000
) -> DataFrame:
    """As ``metric_distributions`` with approximate percentiles for very large inputs.

    ``percentile_approx`` keeps a bounded sketch per group; each reported value
    is an actual value whose rank is within ``count / accuracy`` of the target.
    """
    long = long_metrics(features, metrics)
    percentiles = [F.col("_p")[i].alias(n) for i, n in enumerate(PERCENTILE_NAMES)]
    return _moments(long, F.percentile_approx("value", list(PERCENTILES), accuracy).alias("_p")).select(
        "metric", F.col("count").cast("bigint"), "mean", "std", "min", *percentiles, "max"
    )


def spend_concentration(features: DataFrame) -> DataFrame:
    """Share of total spend held by the top 1% and top 5% of customers."""
    shares = top_share(features, "total_spend", (0.01, 0.05))
    return shares.select(
        "customers",
        F.col("k_0").alias("top_one_pct_count"), F.col("share_0").alias("top_one_pct_share"),
        F.col("k_1").alias("top_five_pct_count"), F.col("share_1").alias("top_five_pct_share"),
    )


def weekly_net_sales(netted: DataFrame) -> DataFrame:
    """Gross, returned and net purchase value, orders and buyers per ISO week of purchase.

    ``netted`` is the output of ``net_returns``.  Returned value is the part of
    a week's purchases later cancelled by returns, so net = gross - returned.
    """
    purchases = netted.filter(F.col("is_valid_purchase")).withColumn(
        "week_start", F.to_date(F.date_trunc("week", "invoice_date"))
    ).filter(F.col("week_start").isNotNull())
    per = purchases.groupBy("week_start").agg(
        F.sum(F.col("line_total").cast("decimal(28,6)")).alias("_gross"),
        F.sum(F.col("effective_line_total").cast("decimal(28,6)")).alias("_net"),
        F.count_distinct("invoice_id").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("buyers"),
    )
    return per.select(
        "week_start",
        F.col("_gross").cast("double").alias("gross_sales"),
        (F.col("_gross") - F.col("_net")).cast("double").alias("returned_sales"),
        F.col("_net").cast("double").alias("net_sales"),
        "orders", "buyers",
    ).orderBy("week_start")


def product_return_rates(netted: DataFrame) -> DataFrame:
    """Per product: purchased units, units still kept after netting, returned units and their share.

    ``netted`` is the output of ``net_returns``; only purchases count, so a
    return beyond what was bought adds nothing.
    """
    purchases = netted.filter(F.col("is_valid_purchase"))
    per = purchases.groupBy("stock_code").agg(
        F.sum("quantity").cast("bigint").alias("purchased_units"),
        F.sum("effective_quantity").cast("bigint").alias("kept_units"),
        F.count_distinct("customer_id").cast("bigint").alias("buyers"),
    )
    returned = F.col("purchased_units") - F.col("kept_units")
    return per.select(
        "stock_code", "purchased_units", "kept_units", returned.alias("returned_units"),
        F.try_divide(returned.cast("double"), F.col("purchased_units").cast("double")).alias("return_rate"),
        "buyers",
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again k months later.

    One aggregation collects each customer's distinct purchase months, at most
    one per month of history; all else follows from these.
    """
    month = F.to_date(F.date_trunc("month", "invoice_date"))
    months = transactions.filter(F.col("is_valid_purchase") & F.col("invoice_date").isNotNull()).groupBy("customer_id").agg(
        F.collect_set(month).alias("months")
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("months_since")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers")
    )
    first = F.when(F.col("months_since") == 0, F.col("active_customers"))
    return counts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month"))).select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_size").cast("double")).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since")


def segment_migration(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How many scored customers moved from one segment to another between two snapshots, with their spend at both.

    A customer without a row at one snapshot counts under ``none`` there, with a spend of 0.
    """
    def side(scored: DataFrame, segment: str, spend: str) -> DataFrame:
        # Exact decimals, so that sums don't depend on the order of rows.
        return scored.select("customer_id", F.col("segment").alias(segment), F.col("total_spend").cast("decimal(28,6)").alias(spend))

    both = side(earlier, "from_segment", "earlier_spend").join(side(later, "to_segment", "later_spend"), "customer_id", "full")
    moves = both.groupBy(*[F.coalesce(c, F.lit("none")).alias(c) for c in ("from_segment", "to_segment")]).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("earlier_spend", "later_spend")],
    )
    total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return moves.select("from_segment", "to_segment", "customers", (F.lit(100.0) * F.col("customers") / total).alias("from_share_pct"),
                        "earlier_spend", "later_spend")


def sales_cube(purchases: DataFrame, scored: DataFrame) -> DataFrame:
    """Net sales, orders, customers and median order value by country, month and segment, with all subtotals.

    ``purchases`` are ``counted_purchases`` with their ``country``, ``scored`` the scored customers.  Null in a
    dimension stands for all its values together.  Lines are first added up by order and customer, so only
    those sums are repeated for the eight groupings.  The median comes from mergeable summaries; its rank
    is off by a ten-thousandth at most.
    """
    dimensions = ("country", "month", "segment")
    month = F.to_date(F.date_trunc("month", "invoice_date")).alias("month")
    lines = purchases.join(scored.select("customer_id", "segment"), "customer_id")
    orders = lines.groupBy("country", month, "segment", "customer_id", "invoice_id").agg(
        F.sum(F.col("effective_line_total").cast("decimal(28,6)")).alias("sales")
    )
    groupings = [c for n in range(4) for c in combinations(dimensions, n)]

    def cells(one: str) -> DataFrame:
        """Sums per cell and order, or per cell and customer."""
        return orders.groupingSets([[*g, one] for g in groupings], *dimensions, one).agg(F.sum("sales").alias("sales"))

    by_order = cells("invoice_id").select(*dimensions, "sales", F.lit(1).alias("orders"), F.lit(0).alias("customers"))
    by_customer = cells("customer_id").select(*dimensions, F.lit(None).alias("sales"), F.lit(0).alias("orders"), F.lit(1).alias("customers"))
    return by_order.unionByName(by_customer).groupBy(*dimensions).agg(
        F.sum("sales").cast("double").alias("net_sales"), F.sum("orders").alias("orders"), F.sum("customers").alias("customers"),
        F.percentile_approx(F.col("sales").cast("double"), 0.5, 10_000).alias("median_order_value"),
    )
