"""Predictions from past rows: customers falling inactive, open deals' value, sales of coming weeks.

All are learned from counts, sums and medians, so they cost a few aggregations at
any size and don't change with the order of rows.  Rates of small groups are drawn
towards the rate of the group around them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import midnight, nan_to_null, whole_number_text
from basketry.operators.activity import HORIZON_DAYS, LOOKBACK_DAYS, cutoff_frame, inactivity_labels
from basketry.operators.contracts import require_references
from basketry.operators.returns import mark_returned, net_returns, takes_part
from basketry.operators.transactions import raw_purchase_filter
from basketry.session import materialize

LEARNED_CUTOFFS = ("2010-09-01", "2010-12-01", "2011-03-01", "2011-06-01")
EVALUATED_CUTOFF, SCORED_SNAPSHOT = "2011-09-10", "2011-12-10"
SPLIT_DATE = "2017-10-01"
#: How many rows of its own a group needs for its rate to weigh as much as that of the group around it.
PRIOR_ROWS = 20
#: Share of a week's weight in the sales forecast that the week before it has.
WEEKLY_DECAY = 0.6


def _drawn(hits: Column, rows: Column, around: Column) -> Column:
    """A group's share of hits, drawn towards the share ``around`` it; that alone for a group without rows."""
    return (F.coalesce(hits, F.lit(0)) + PRIOR_ROWS * around) / (F.coalesce(rows, F.lit(0)) + PRIOR_ROWS)


def _habits(raw: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """Per cutoff and customer: ``loyalty``, the number of orders ever in steps of a half doubling, and ``recent``, those in the lookback up to 6."""
    cuts = cutoff_frame(raw.sparkSession, cutoffs).withColumn("c", F.col("cutoff_date").cast("timestamp_ntz"))
    # An order dates from its first line, so later lines can't change what was known before.
    orders = raw.filter(raw_purchase_filter()).groupBy(
        whole_number_text(nan_to_null("customer_id")).alias("customer_id"), "invoice"
    ).agg(F.min("invoice_date").alias("t"))
    recent = F.count_if(F.col("t") >= F.col("c") - F.make_dt_interval(F.lit(LOOKBACK_DAYS)))
    return orders.join(F.broadcast(cuts), F.col("t") < F.col("c")).groupBy("cutoff_date", "customer_id").agg(
        F.floor(2 * F.log2(F.count(F.lit(1)))).alias("loyalty"), F.least(recent, F.lit(6)).alias("recent")
    )


def inactivity_risk(raw: DataFrame, learned: Sequence[str] = LEARNED_CUTOFFS, evaluated: str = EVALUATED_CUTOFF,
                    snapshot: str = SCORED_SNAPSHOT) -> DataFrame:
    """The chance that a customer active in the last 180 days buys nothing in the next 90.

    One row per customer eligible at ``evaluated`` and at ``snapshot``: ``cutoff_date``,
    ``customer_id``, ``inactivity_probability`` and ``inactive``, the true label, which is null at
    the snapshot.  The chance is the share of customers with about as many orders, ever
    and lately, who fell inactive after the ``learned`` cutoffs, whose 90 days must
    end before ``evaluated``.
    """
    last = dt.date.fromisoformat(evaluated) - dt.timedelta(HORIZON_DAYS)
    if late := [c for c in learned if dt.date.fromisoformat(c) > last]:
        raise ValueError(f"labels of these cutoffs are not known yet at {evaluated}: {late}")
    labels = inactivity_labels(raw, [*learned, evaluated, snapshot])
    habits = materialize(_habits(raw, [*learned, evaluated, snapshot]).join(labels, ["cutoff_date", "customer_id"]), "habits")
    scored = F.col("cutoff_date").isin(dt.date.fromisoformat(evaluated), dt.date.fromisoformat(snapshot))
    # Past customers counted by their habits: a few hundred rows at most.
    past = habits.filter(~scored).groupBy("loyalty", "recent").agg(F.count(F.lit(1)).alias("n"), F.count_if("inactive").alias("hits"))
    overall = past.agg(F.coalesce((F.sum("hits") + 1) / (F.sum("n") + 2), F.lit(0.5))).scalar()
    by_loyalty = past.groupBy("loyalty").agg(F.sum("n").alias("loyalty_n"), F.sum("hits").alias("loyalty_hits"))
    known = habits.filter(scored).join(F.broadcast(by_loyalty), "loyalty", "left").join(F.broadcast(past), ["loyalty", "recent"], "left")
    alike = _drawn(F.col("loyalty_hits"), F.col("loyalty_n"), overall)
    return known.select(
        "cutoff_date", "customer_id", _drawn(F.col("hits"), F.col("n"), alike).alias("inactivity_probability"),
        F.when(F.col("cutoff_date") != F.lit(snapshot).cast("date"), F.col("inactive")).alias("inactive"),
    )


def inactivity_risk_quality(risks: DataFrame) -> DataFrame:
    """One row: customers with a known label, how many fell inactive, and the ranking quality of the predictions.

    ``auc``: the share of pairs of an inactive and an active customer in which the
    inactive one has the higher probability, equal ones counting half; null without such a pair.
    Probabilities take few values, so the pairs are counted between values.
    """
    counts = risks.filter("inactive is not null").groupBy(F.col("inactivity_probability").alias("p")).agg(
        F.count_if("inactive").alias("left"), F.count_if(~F.col("inactive")).alias("stayed")
    )
    values = F.array_sort(F.collect_list(F.struct("p", "left", "stayed")))
    start = F.struct(F.lit(0.0).alias("won"), F.lit(0).cast("bigint").alias("below"))
    won = F.aggregate(values, start, lambda s, v: F.struct(
        (s["won"] + v["left"] * (s["below"] + v["stayed"] / 2)).alias("won"), (s["below"] + v["stayed"]).alias("below")
    ))["won"]
    return counts.agg(F.coalesce(F.sum(F.col("left") + F.col("stayed")), F.lit(0)).alias("customers"),
                      F.coalesce(F.sum("left"), F.lit(0)).alias("inactive"),
                      F.try_divide(won, (F.sum("left") * F.sum("stayed")).cast("double")).alias("auc"))


def predict_deals(deals: DataFrame, products: DataFrame, sales_agents: DataFrame, split: str = SPLIT_DATE) -> DataFrame:
    """Typed deals that are engaging, or closed from ``split`` on, with what could be expected of them.

    ``win_probability`` comes from the won share of deals closed before ``split``: the agent's, drawn
    towards that of the agent's manager, and the product's.  ``value_if_won`` is the list price
    times the median ratio of value to list price among the product's won deals.
    ``expected_value`` is their product.  The deals' own columns stay.  A product or agent without
    a row in its table fails the job.
    """
    require_references(deals, products, "product")
    require_references(deals, sales_agents, "sales_agent")
    prices = products.groupBy("product").agg(F.max(F.when(F.col("sales_price") > 0, F.col("sales_price"))).alias("price"))
    managers = sales_agents.groupBy("sales_agent").agg(F.min("manager").alias("manager"))
    known = deals.join(prices, "product", "left").join(managers, "sales_agent", "left")
    start = midnight(split)
    past = known.filter(F.col("is_closed") & (F.col("close_date") < start)).groupBy("sales_agent", "manager", "product", "price", "close_value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_won").alias("won")
    )

    def share(*keys: str) -> DataFrame:
        return past.groupBy(*keys).agg(F.sum("n").alias(f"{keys[0]}_n"), F.sum("won").alias(f"{keys[0]}_won"))

    paid = past.filter((F.col("won") > 0) & (F.col("close_value") > 0))
    ratio = F.col("close_value") / F.coalesce("price", F.lit(1.0))
    ratios = paid.groupBy("product").agg(F.percentile(ratio, 0.5, F.col("won")).alias("ratio"))
    overall = past.agg(F.coalesce((F.sum("won") + 1) / (F.sum("n") + 2), F.lit(0.5))).scalar()
    any_ratio = paid.agg(F.coalesce(F.percentile(ratio, 0.5, F.col("won")), F.lit(1.0))).scalar()
    sought = known.filter((F.col("deal_stage") == "Engaging") | (F.col("is_closed") & (F.col("close_date") >= start)))
    for group in (share("manager"), share("sales_agent"), share("product"), ratios):
        sought = sought.join(group, group.columns[0], "left")
    of_manager = _drawn(F.col("manager_won"), F.col("manager_n"), overall)
    of_agent = _drawn(F.col("sales_agent_won"), F.col("sales_agent_n"), of_manager)
    of_product = _drawn(F.col("product_won"), F.col("product_n"), overall)
    chance = F.least(F.greatest(of_agent + of_product - overall, F.lit(0.0)), F.lit(1.0))
    value = F.coalesce("price", F.lit(1.0)) * F.coalesce(F.col("ratio"), any_ratio)
    return sought.select(
        *deals.columns, chance.alias("win_probability"), value.alias("value_if_won"), (chance * value).alias("expected_value")
    )


def deal_prediction_quality(predicted: DataFrame) -> DataFrame:
    """One row on the closed deals of ``predict_deals``: how far its chances and values were off.

    ``closed_deals``; ``squared_error``, the mean squared difference of chance and outcome;
    ``value_error``, the median relative error of the value of won deals.
    """
    won = F.col("is_won").cast("double")
    off = F.abs(F.col("value_if_won") - F.col("close_value")) / F.col("close_value")
    return predicted.filter("is_closed").agg(
        F.count(F.lit(1)).alias("closed_deals"), F.avg(F.pow(F.col("win_probability") - won, F.lit(2))).alias("squared_error"),
        F.percentile_approx(F.when(F.col("is_won") & (F.col("close_value") > 0), off), 0.5, 10_000).alias("value_error"),
    )


def weekly_mean(netted: DataFrame, until: dt.date) -> DataFrame:
    """One row: ``forecast``, the mean weekly net sales before ``until`` (a Monday), each week weighing more than the one before.

    ``netted`` has ``invoice_date`` and ``effective_line_total``; weeks without lines count as 0.
    """
    age = F.floor(F.datediff(F.lit(until), F.date_trunc("week", "invoice_date")) / 7) - 1
    weeks = netted.groupBy(age.alias("age")).agg(F.sum(F.col("effective_line_total").cast("decimal(28,6)")).cast("double").alias("sales"))
    weight = F.pow(F.lit(WEEKLY_DECAY), F.col("age"))
    # The weights of all weeks since the first add up to this.
    total = (1 - F.pow(F.lit(WEEKLY_DECAY), F.max("age") + 1)) / (1 - WEEKLY_DECAY)
    return weeks.agg(F.coalesce(F.greatest(F.sum(weight * F.col("sales")) / total, F.lit(0.0)), F.lit(0.0)).alias("forecast"))


def weekly_sales_forecast(transactions: DataFrame, weeks: int = 8) -> DataFrame:
    """Net sales of the last ``weeks`` whole weeks and forecasts for these and for as many weeks from now on.

    One row per ``week_start`` (a Monday).  The week of the latest line counts as
    unfinished: from it on, ``actual_net_sales`` is null.  Every
    ``forecast_net_sales`` is the ``weekly_mean`` of what was known, and netted, when
    its stretch of weeks began.
    """
    needed = ["customer_id", "stock_code", "invoice_date", "quantity", "line_total", "is_valid_purchase",
              "source_file", "sheet_name", "sheet_row"]
    lines = mark_returned(transactions.select(*needed))
    latest = lines.agg(F.max("invoice_date")).first()[0]
    if latest is None:
        return lines.sparkSession.createDataFrame([], "week_start date, actual_net_sales double, forecast_net_sales double")
    now = latest.date() - dt.timedelta(latest.weekday())
    tested = now - dt.timedelta(7 * weeks)

    def known_at(monday: dt.date) -> DataFrame:
        return net_returns(lines.filter(takes_part() & (F.col("invoice_date") < midnight(monday)))).filter("effective_quantity > 0")

    known = materialize(known_at(now).select("invoice_date", "effective_line_total"), "net-sales")
    week = F.to_date(F.date_trunc("week", "invoice_date")).alias("week_start")
    actual = known.filter(F.col("invoice_date") >= midnight(tested)).groupBy(week).agg(
        F.sum(F.col("effective_line_total").cast("decimal(28,6)")).cast("double").alias("sales")
    )
    calendar = lines.sparkSession.range(-weeks, weeks).select(F.date_add(F.lit(now), (F.col("id") * 7).cast("int")).alias("week_start"))
    past = F.col("week_start") < F.lit(now)
    return calendar.join(F.broadcast(actual), "week_start", "left").select(
        "week_start", F.when(past, F.coalesce("sales", F.lit(0.0))).alias("actual_net_sales"),
        F.when(past, weekly_mean(known_at(tested), tested).scalar()).otherwise(weekly_mean(known, now).scalar()).alias("forecast_net_sales"),
    )
