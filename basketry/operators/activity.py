"""Purchase inactivity labels around cutoff dates.

A customer is eligible at cutoff ``c`` with a purchase in ``[c - lookback, c)``
and inactive when it has none in ``[c, c + horizon)``.  Purchases are raw,
valid lines; they are not netted, so a returned purchase still counts as
activity.  The cutoffs are a short parameter list joined by broadcast, and the
per (cutoff, customer) flags are ``bool_or`` aggregates that combine map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions import nan_to_null, whole_number_text
from basketry.operators.transactions import raw_purchase_filter

DEFAULT_CUTOFFS = ("2010-09-01", "2010-12-01", "2011-03-01", "2011-06-01", "2011-09-10")
LOOKBACK_DAYS = 180
HORIZON_DAYS = 90


def cutoff_frame(spark: SparkSession, cutoffs: Sequence[str | dt.date]) -> DataFrame:
    """The cutoff dates as a small DataFrame of distinct dates."""
    days = [dt.date.fromisoformat(c) if isinstance(c, str) else c for c in cutoffs]
    return spark.createDataFrame([(d,) for d in sorted(set(days))], "cutoff_date date")


def raw_purchases(raw: DataFrame) -> DataFrame:
    """``customer_id`` (whole-number text) and time ``t`` of every purchase among raw lines."""
    return raw.filter(raw_purchase_filter()).select(
        whole_number_text(nan_to_null("customer_id")).alias("customer_id"), F.col("invoice_date").alias("t")
    )


def inactivity_labels(
    raw: DataFrame,
    cutoffs: Sequence[str | dt.date] = DEFAULT_CUTOFFS,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """``(cutoff_date, customer_id, inactive)`` for each cutoff and eligible customer."""
    spark = raw.sparkSession
    purchases = raw_purchases(raw)
    cuts = cutoff_frame(spark, cutoffs).withColumn("c", F.col("cutoff_date").cast("timestamp_ntz"))
    start = F.col("c") - F.make_dt_interval(F.lit(lookback_days))
    end = F.col("c") + F.make_dt_interval(F.lit(horizon_days))
    window = purchases.join(F.broadcast(cuts), (F.col("t") >= start) & (F.col("t") < end), "inner")
    flags = window.groupBy("cutoff_date", "customer_id").agg(
        F.bool_or(F.col("t") < F.col("c")).alias("_eligible"),
        F.bool_or(F.col("t") >= F.col("c")).alias("_active"),
    )
    return flags.filter("_eligible").select("cutoff_date", "customer_id", (~F.col("_active")).alias("inactive"))


def inactivity_rates(
    raw: DataFrame,
    cutoffs: Sequence[str | dt.date] = DEFAULT_CUTOFFS,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Eligible and inactive customers per cutoff, every cutoff present, and their ratio."""
    labels = inactivity_labels(raw, cutoffs, lookback_days, horizon_days)
    per = labels.groupBy("cutoff_date").agg(
        F.count(F.lit(1)).alias("_eligible"), F.count_if("inactive").alias("_inactive")
    )
    cuts = cutoff_frame(raw.sparkSession, cutoffs)
    out = cuts.join(per, "cutoff_date", "left")
    return out.select(
        "cutoff_date",
        F.coalesce("_eligible", F.lit(0)).cast("bigint").alias("eligible_customers"),
        F.coalesce("_inactive", F.lit(0)).cast("bigint").alias("inactive_customers"),
        F.try_divide(F.col("_inactive").cast("double"), F.col("_eligible").cast("double")).alias("inactivity_rate"),
    ).orderBy("cutoff_date")


def rolling_active_customers(raw: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Customers with a purchase in the ``days`` days up to each day, and how many became active or lapsed on it.

    One row per ``day`` from the first to the last purchase.  Rather than a row per customer and active
    day, only the ends of each customer's active spans are counted and summed up over the calendar.
    """
    bought = raw_purchases(raw).filter("t is not null").select("customer_id", F.to_date("t").alias("day")).distinct()
    own = Window.partitionBy("customer_id").orderBy("day")
    gap = lambda a, b: F.coalesce(F.datediff(b, a) > days, F.lit(True)).cast("bigint")
    begins, ends = gap(F.lag("day").over(own), F.col("day")), gap(F.col("day"), F.lead("day").over(own))
    marked = bought.select("day", begins.alias("begins"), ends.alias("ends"))
    none = F.lit(0).cast("bigint")
    mark = lambda day, purchase, began, ended: F.struct(
        day.alias("day"), F.lit(purchase).alias("purchase"), began.alias("began"), ended.alias("ended"))
    marks = marked.select(F.inline(F.array(
        mark(F.col("day"), True, F.col("begins"), none), mark(F.date_add("day", days), False, none, F.col("ends")),
    )))
    per_day = marks.groupBy("day").agg(F.bool_or("purchase").alias("purchase"), F.sum("began").alias("began"), F.sum("ended").alias("ended"))
    known = F.when(F.col("purchase"), F.col("day"))
    span = per_day.agg(F.min(known).alias("first"), F.max(known).alias("last")).filter("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day is left, so a single task can add them up.
    became, lapsed = F.coalesce("began", none), F.coalesce("ended", none)
    return calendar.join(per_day, "day", "left").select(
        "day", F.sum(became - lapsed).over(Window.orderBy("day")).alias("active_customers"),
        became.alias("became_active"), lapsed.alias("lapsed"),
    )
