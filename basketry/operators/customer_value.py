"""Forecast of what each customer will spend in the coming 90 days.

A customer's spend over the latest six periods of 90 days is multiplied by a factor learned from
earlier periods: how much customers then spent next, against their own spend before, who had
bought in as many periods and as lately.  The factor lowers the forecast of those who seem to have left, and
carries the trend of all sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.features import counted_purchases
from basketry.operators.returns import mark_returned, takes_part
from basketry.schemas import FEATURE_INPUT_COLUMNS, PROVENANCE_COLUMNS
from basketry.session import materialize

EVALUATED_CUTOFF, FORECAST_SNAPSHOT = "2011-09-10", "2011-12-10"
PERIOD_DAYS = 90
#: Periods whose spend is the basis of a forecast, and how many past forecasts the factors are learned from.
BASIS_PERIODS, LEARNED_PERIODS = 6, 4
#: Purchase habits beyond this many active periods count as one.
MOST_ACTIVE = 4
#: How many past customers of its own a habit needs for its factor to weigh as much as that of all customers.
PRIOR_CUSTOMERS = 20


def _total(column: str) -> Column:
    """An exact sum of money, whatever the order of rows."""
    return F.sum(F.col(column).cast("decimal(28,6)"))


def expected_spend(purchases: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """``customer_id`` and ``expected_spend`` in the 90 days from ``cutoff``, from netted purchases before it."""
    age = F.floor((F.datediff(F.lit(cutoff).cast("date"), "invoice_date") - 1) / PERIOD_DAYS)
    periods = purchases.groupBy("customer_id", age.alias("age")).agg(_total("effective_line_total").alias("spend"))
    # Step 0 is the forecast sought; step k stands k periods earlier, where the next period's spend is known.
    steps = F.explode(F.sequence(F.lit(0), F.least(F.lit(LEARNED_PERIODS), F.col("age") + 1).cast("int"))).alias("step")
    back = F.col("age") - F.col("step")
    in_basis = (back >= 0) & (back < BASIS_PERIODS)
    habits = periods.select("customer_id", "age", "spend", steps).groupBy("customer_id", "step").agg(
        F.coalesce(F.sum(F.when(in_basis, F.col("spend"))), F.lit(0)).cast("double").alias("basis"),
        F.least(F.count_if(in_basis), F.lit(MOST_ACTIVE)).alias("active"),
        F.min(F.when(in_basis, back)).alias("last"),
        F.coalesce(F.sum(F.when(back == -1, F.col("spend"))), F.lit(0)).cast("double").alias("next"),
    )
    habits = materialize(habits, "spending-habits")
    money = [_total(c).cast("double").alias(c) for c in ("next", "basis")]
    # One row per habit: at most MOST_ACTIVE x BASIS_PERIODS.
    past = habits.filter("step > 0 and basis > 0").groupBy("active", "last").agg(*money, F.count(F.lit(1)).alias("n"))
    overall = past.agg(F.coalesce(F.sum("next") / F.sum("basis"), F.lit(1 / BASIS_PERIODS))).scalar()
    factor = (F.col("next") / F.col("basis") * F.col("n") + PRIOR_CUSTOMERS * overall) / (F.col("n") + PRIOR_CUSTOMERS)
    factors = past.select("active", "last", factor.alias("factor"))
    return habits.filter("step = 0").join(F.broadcast(factors), ["active", "last"], "left").select(
        "customer_id", (F.col("basis") * F.coalesce("factor", overall)).alias("expected_spend")
    )


def customer_value_forecast(transactions: DataFrame, evaluated: str = EVALUATED_CUTOFF, snapshot: str = FORECAST_SNAPSHOT) -> DataFrame:
    """Expected spend of every customer with purchases left after returns, at an earlier cutoff and at the snapshot.

    ``cutoff_date``, ``customer_id``, ``expected_spend`` and ``actual_spend``: what the customer did spend in the
    90 days, net of returns within them; null at the snapshot.  Returns are netted among the lines
    before each cutoff only, so no forecast knows of later ones.
    """
    needed = [*FEATURE_INPUT_COLUMNS, *PROVENANCE_COLUMNS]
    lines = mark_returned(transactions.filter(takes_part()).select(*needed))
    end = dt.date.fromisoformat(evaluated) + dt.timedelta(PERIOD_DAYS)
    later = counted_purchases(lines, end).filter(F.col("invoice_date") >= F.lit(evaluated).cast("timestamp_ntz"))
    actual = later.groupBy("customer_id").agg(_total("effective_line_total").cast("double").alias("actual_spend"))

    def forecast(cutoff: str) -> DataFrame:
        own = expected_spend(counted_purchases(lines, cutoff), cutoff)
        return own.withColumn("cutoff_date", F.lit(cutoff).cast("date"))

    tested = forecast(evaluated).join(actual, "customer_id", "left").withColumn("actual_spend", F.coalesce("actual_spend", F.lit(0.0)))
    coming = forecast(snapshot).withColumn("actual_spend", F.lit(None).cast("double"))
    return tested.unionByName(coming).select("cutoff_date", "customer_id", "expected_spend", "actual_spend")


def value_forecast_quality(forecasts: DataFrame) -> DataFrame:
    """One row on forecasts whose outcome is known: customers, their actual and expected spend, and ``error_share``.

    ``error_share`` is the sum of absolute errors as a share of actual spend; forecasting 0 for everyone gives 1.
    """
    off = F.sum(F.abs(F.col("expected_spend") - F.col("actual_spend")))
    return forecasts.filter("actual_spend is not null").agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("actual_spend"), F.lit(0.0)).alias("actual_spend"),
        F.coalesce(F.sum("expected_spend"), F.lit(0.0)).alias("expected_spend"),
        F.try_divide(off, F.sum("actual_spend")).alias("error_share"),
    )
