"""Raw retail lines to typed, deduplicated, flagged transactions.

The steps run in a fixed order: check and rename columns, cast strictly,
remove exact copies, then flag.  Invalid lines are flagged, never dropped.
Provenance columns (``source_file``, ``sheet_name``, ``sheet_row``) ride
along and give the source order that decides which copy survives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.errors import ContractError
from basketry.functions import cancellation_flag, nan_to_null, valid_purchase_flag, whole_number
from basketry.operators.contracts import require_exact_columns
from basketry.schemas import (
    PROVENANCE_COLUMNS,
    RETAIL_RAW_COLUMNS,
    RETAIL_RENAMES,
    TRANSACTION_COLUMNS,
)

TEXT_COLUMNS = ("invoice_id", "stock_code", "description", "country")
FLAG_NAMES = ("is_cancellation", "line_total", "is_valid_purchase")
#: Columns that all lines of an invoice share, raw or renamed.
INVOICE_COLUMNS = ("invoice_date", "invoice", "invoice_id")
#: Into how many buckets lines are counted to find groups with very many copies.
BUCKETS = 1 << 16
#: A bucket is crowded if it holds this many times the average, and at least so many lines.
CROWDED, CROWDED_LINES = 8, 10_000


def rename_retail_columns(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Check the exact raw column set, then give the business columns their standard names."""
    if validate:
        require_exact_columns(raw, RETAIL_RAW_COLUMNS, PROVENANCE_COLUMNS, "retail lines")
    return raw.withColumnsRenamed({k: v for k, v in RETAIL_RENAMES.items() if k in raw.columns})


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _typed_columns(df: DataFrame) -> dict[str, tuple[Column, Column]]:
    """Target expression and failure condition for each business column."""
    out: dict[str, tuple[Column, Column]] = {}
    for name in TEXT_COLUMNS:
        c = F.col(name)
        out[name] = (c.cast("string"), F.lit(False))

    integral = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)

    def as_double(name: str) -> Column:
        c = F.col(name)
        if isinstance(_dtype(df, name), T.StringType):
            return (F.trim(c)).try_cast("double")
        return c.cast("double")

    q = F.col("quantity")
    if isinstance(_dtype(df, "quantity"), integral):
        q_typed = q.cast("bigint")
    else:
        q_typed = whole_number(as_double("quantity"))
    out["quantity"] = (q_typed, q_typed.isNull())

    d = F.col("invoice_date")
    d_type = _dtype(df, "invoice_date")
    if isinstance(d_type, T.TimestampNTZType):
        d_typed = d
    elif isinstance(d_type, (T.TimestampType, T.DateType)):
        d_typed = d.cast("timestamp_ntz")
    else:
        d_typed = (F.trim(d.cast("string"))).try_cast("timestamp_ntz")
    out["invoice_date"] = (d_typed, d.isNotNull() & d_typed.isNull())

    p_raw = as_double("unit_price")
    out["unit_price"] = (nan_to_null(p_raw), F.col("unit_price").isNotNull() & p_raw.isNull())

    c_raw = as_double("customer_id")
    c_num = nan_to_null(c_raw)
    whole = F.when(c_num % 1 == 0, c_num.try_cast("decimal(38,0)"))
    c_bad = (F.col("customer_id").isNotNull() & c_raw.isNull()) | (c_num.isNotNull() & whole.isNull())
    out["customer_id"] = (whole.cast("string"), F.coalesce(c_bad, F.lit(False)))
    return out


def cast_retail_types(renamed: DataFrame, validate: bool = True) -> DataFrame:
    """Cast renamed lines to fixed types; customer ids become whole-number text.

    With ``validate`` one aggregation counts failed casts, quantities that are null or
    have a fraction, and fractional customer ids, and any count above zero fails the job.
    """
    typed = _typed_columns(renamed)
    if validate:
        counts = renamed.agg(
            *[F.count_if(bad).alias(name) for name, (_, bad) in typed.items()]
        ).first().asDict()
        failures = {k: v for k, v in counts.items() if v}
        if failures:
            raise ContractError(f"Values that cannot be cast: {failures}")
    cols = [
        typed[c][0].alias(c) if c in typed else F.col(c)
        for c in renamed.columns
    ]
    return renamed.select(*cols)


def line_hash(typed: DataFrame) -> Column:
    """A 64-bit hash of the business columns, equal for exact copies: -0.0 is folded into 0.0, as grouping does."""
    business = [c for c in TRANSACTION_COLUMNS if c in typed.columns]
    return F.xxhash64(*[F.col(c) + F.lit(0.0) if isinstance(typed.schema[c].dataType, T.DoubleType) else F.col(c) for c in business])


def _spread_by(lines: DataFrame, columns: Sequence[str]) -> list[str]:
    """By which of ``columns`` lines move to be grouped: those that all lines of an invoice share, if there are any."""
    # Grouping takes -0.0 for 0.0, but hashing doesn't, so lines are never spread by doubles.
    hashable = [c for c in columns if not isinstance(_dtype(lines, c), T.DoubleType)]
    return [c for c in hashable if c in INVOICE_COLUMNS] or hashable


def _bucket(spread_by: Sequence[str]) -> Column:
    return F.pmod(F.hash(*spread_by), F.lit(BUCKETS)).alias("_bucket")


def count_lines(lines: DataFrame, columns: Sequence[str], failed: Column | None = None) -> tuple[int, int, list[int]]:
    """In one pass: how many lines there are, how many of them ``failed``, and the crowded buckets of ``group_copies``."""
    sizes = lines.groupBy(_bucket(_spread_by(lines, columns))).agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.lit(False) if failed is None else failed).alias("_failed")
    )
    # At most BUCKETS numbers come back.
    large = F.collect_list(F.when(F.col("_lines") >= CROWDED_LINES, F.struct("_bucket", "_lines")))
    total, failures, large = sizes.agg(F.sum("_lines"), F.sum("_failed"), large).first()
    return total or 0, failures or 0, [bucket for bucket, size in large if size >= CROWDED * total / BUCKETS]


def group_copies(lines: DataFrame, columns: Sequence[str], copies: Column, crowded: Sequence[int] | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` with the aggregate ``copies``, as ``groupBy`` gives it.

    Most lines have few copies or none, so grouping them before they move would only fill memory and
    spill: they move first.  Only lines in crowded buckets, where one group may hold a large share of all
    lines, are grouped in every task before they move.  An invoice's lines move together, because their common
    values then lie side by side and compress well.  ``crowded`` buckets are counted here unless they are known
    from ``count_lines``.
    """
    spread_by = _spread_by(lines, columns)
    if crowded is None:
        crowded = count_lines(lines, columns)[2]
    bucketed = lines.withColumn("_bucket", _bucket(spread_by))
    is_crowded = F.col("_bucket").isin(crowded)
    few = bucketed.filter(~is_crowded).repartition(*spread_by).groupBy(*columns).agg(copies)
    return few.unionByName(bucketed.filter(is_crowded).groupBy(*columns).agg(copies)) if crowded else few


def _in_time(typed: DataFrame) -> list[str]:
    """The business columns in the order in which copies are grouped.

    Spark sorts for this by the columns in their order.  Times settle most comparisons on a fixed-width prefix.
    """
    return sorted([c for c in TRANSACTION_COLUMNS if c in typed.columns], key=lambda c: c != "invoice_date")


def remove_exact_copies(typed: DataFrame, crowded: Sequence[int] | None = None) -> DataFrame:
    """Keep one line per distinct combination of the business columns.

    Nulls compare equal and text compares exactly.  The survivor is the copy
    first in source order, with its provenance.
    """
    business = [c for c in TRANSACTION_COLUMNS if c in typed.columns]
    provenance = [c for c in PROVENANCE_COLUMNS if c in typed.columns]
    if not provenance:
        return typed.dropDuplicates(business)
    first = F.min(F.struct(*[F.col(c) for c in provenance])).alias("_first")
    grouped = group_copies(typed, _in_time(typed), first, crowded)
    return grouped.select(
        *[F.col(c) for c in business], *[F.col(f"_first.{c}").alias(c) for c in provenance]
    ).select(*typed.columns)


def distinct_lines(renamed: DataFrame) -> tuple[DataFrame, int]:
    """Renamed lines cast strictly and without exact copies, and how many there were with these.

    The lines are those of ``cast_retail_types`` and ``remove_exact_copies``, but are read once instead of twice
    before they move: the same pass counts them, failed casts and crowded buckets.
    """
    failed = reduce(or_, [bad for _, bad in _typed_columns(renamed).values()])
    typed = cast_retail_types(renamed.withColumn("_failed", failed), validate=False)
    total, failures, crowded = count_lines(typed, _in_time(typed), F.col("_failed"))
    if failures:
        cast_retail_types(renamed)  # fails and names the columns
    return remove_exact_copies(typed.drop("_failed"), crowded), total


def add_line_flags(typed: DataFrame) -> DataFrame:
    """Add ``is_cancellation``, ``line_total`` and ``is_valid_purchase`` after the business columns."""
    cancel = cancellation_flag("invoice_id")
    total = F.col("quantity") * F.col("unit_price")
    valid = valid_purchase_flag("customer_id", cancel, "quantity", "unit_price")
    business = [c for c in typed.columns if c not in PROVENANCE_COLUMNS]
    provenance = [c for c in typed.columns if c in PROVENANCE_COLUMNS]
    return typed.select(
        *business,
        cancel.alias("is_cancellation"),
        total.alias("line_total"),
        valid.alias("is_valid_purchase"),
        *provenance,
    )


def prepare_transactions(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Rename, cast, deduplicate and flag raw retail lines, in that order."""
    renamed = rename_retail_columns(raw, validate)
    lines = distinct_lines(renamed)[0] if validate else remove_exact_copies(cast_retail_types(renamed, validate))
    return add_line_flags(lines)


def raw_purchase_filter() -> Column:
    """The valid-purchase rule applied to raw, unrenamed lines."""
    return valid_purchase_flag(
        nan_to_null("customer_id"), cancellation_flag("invoice"), "quantity", nan_to_null("price")
    )
