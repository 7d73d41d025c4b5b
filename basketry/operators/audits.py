"""Quality audits of raw tables: shapes, missing values, copies and ranges.

Copy detection groups by all business columns (nulls equal, text exact) once;
every copy statistic is then a second, small aggregation over the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions import cancellation_flag, nan_to_null
from basketry.operators.transactions import group_copies, raw_purchase_filter
from basketry.schemas import PROVENANCE_COLUMNS, RETAIL_RAW_COLUMNS

# lg of the register count of the distinct-count sketches (2**14 registers, about 0.8% error).
SKETCH_LG_K = 14


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, missing, rows)`` for every column; NaN counts as missing."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("bigint").alias("missing"))
        for i, c in enumerate(cols)
    ])
    return agg.select(F.explode(items).alias("_c"), F.col("_rows").cast("bigint").alias("rows")).select(
        "_c.column_name", "_c.missing", "rows"
    )


def sheet_profile(raw: DataFrame) -> DataFrame:
    """Lines per file and sheet, with the table's total rows and business column count."""
    per = raw.groupBy("source_file", "sheet_name").agg(F.count(F.lit(1)).alias("rows"))
    total = per.agg(F.sum("rows").alias("total_rows"), F.lit(1).alias("_one"))
    business = len([c for c in raw.columns if c not in PROVENANCE_COLUMNS])
    return per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "source_file", "sheet_name",
        F.col("rows").cast("bigint"),
        F.col("total_rows").cast("bigint"),
        F.lit(business).cast("bigint").alias("column_count"),
    )


def overview(raw: DataFrame) -> DataFrame:
    """Time range and exact distinct invoices, customers, products and countries."""
    return raw.agg(
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct(nan_to_null("customer_id")).alias("customers"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
    ).select(
        "first_invoice_date", "last_invoice_date",
        *[F.col(c).cast("bigint").alias(c) for c in ("invoices", "customers", "products", "countries")],
    )


def overview_approx(raw: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """As ``overview`` with mergeable HLL sketches for the distinct counts.

    Each task keeps one fixed-size sketch per column, so memory and shuffle do
    not grow with the number of distinct values.
    """
    def est(c: Column) -> Column:
        # Sketches pass over empty text, which is a value like any other.
        empty = F.coalesce(F.max((c == "").cast("int")), F.lit(0))
        return (F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)) + empty).cast("bigint")

    return raw.agg(
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        est(F.col("invoice")).alias("invoices"),
        est(nan_to_null("customer_id").cast("string")).alias("customers"),
        est(F.col("stock_code")).alias("products"),
        est(F.col("country")).alias("countries"),
    )


def copy_groups(raw: DataFrame, columns: Sequence[str] = RETAIL_RAW_COLUMNS) -> DataFrame:
    """One row per distinct combination of the business columns, with its row count."""
    return group_copies(raw, columns, F.count(F.lit(1)).alias("_copies"))


def quality_counts(raw: DataFrame) -> DataFrame:
    """Excess copies, cancellation lines and invoices, non-positive quantities and prices."""
    g = copy_groups(raw)
    c = F.col("_copies")
    cancel = cancellation_flag("invoice")

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("bigint")

    return g.agg(
        F.coalesce(F.sum(c - 1), F.lit(0)).cast("bigint").alias("excess_copies"),
        rows_where(cancel).alias("cancellation_rows"),
        F.count_distinct(F.when(cancel, F.col("invoice"))).cast("bigint").alias("cancelled_invoices"),
        rows_where(F.col("quantity") <= 0).alias("nonpositive_quantity_rows"),
        rows_where(F.col("price") <= 0).alias("nonpositive_price_rows"),
    )


def duplicate_summary(raw: DataFrame) -> DataFrame:
    """Groups of two or more identical lines: rows, groups, excess, invoices, customers, largest."""
    d = copy_groups(raw).filter(F.col("_copies") > 1)
    c = F.col("_copies")
    return d.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).cast("bigint").alias("duplicate_groups"),
        F.coalesce(F.sum(c - 1), F.lit(0)).cast("bigint").alias("excess_copies"),
        F.count_distinct("invoice").cast("bigint").alias("invoices"),
        F.count_distinct(nan_to_null("customer_id")).cast("bigint").alias("customers"),
        F.max(c).cast("bigint").alias("largest_group"),
    )


def duplicate_histogram(raw: DataFrame) -> DataFrame:
    """Number of groups of identical lines by group size, sizes of two and more."""
    d = copy_groups(raw).filter(F.col("_copies") > 1)
    return d.groupBy(F.col("_copies").cast("bigint").alias("group_size")).agg(
        F.count(F.lit(1)).cast("bigint").alias("groups")
    ).orderBy("group_size")


def customer_recurrence(raw: DataFrame) -> DataFrame:
    """Buyers with one and with several purchase invoices, and the repeat rate."""
    per = raw.filter(raw_purchase_filter()).groupBy(nan_to_null("customer_id").alias("customer_id")).agg(
        F.count_distinct("invoice").alias("_invoices")
    )
    row = per.agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.count_if(F.col("_invoices") == 1).cast("bigint").alias("one_invoice_buyers"),
        F.count_if(F.col("_invoices") >= 2).cast("bigint").alias("repeat_buyers"),
    )
    return row.withColumn(
        "repeat_rate_pct", F.try_divide(F.lit(100.0) * F.col("repeat_buyers"), F.col("buyers").cast("double"))
    )
