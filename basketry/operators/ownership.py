"""Company groups: who stands at the top of each account's chain of owners, and what the group bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import nan_to_null
from basketry.schemas import CLOSED_STAGES
from basketry.session import materialize


def group_heads(accounts: DataFrame) -> DataFrame:
    """``account`` and ``group_head``, one row per distinct account name.

    The head is the company without a parent at the top of the ``subsidiary_of``
    chain; a parent that has no row of its own is a head.  If the chain enters a
    circle, the head is the circle's first name in code point order.

    Every round doubles how far up each account looks, so a chain of n companies
    takes about log2(n) joins.  Of several rows of one account the first parent counts.
    """
    own = accounts.filter("account is not null").groupBy("account").agg(F.min("subsidiary_of").alias("parent"))
    known = own.select(F.col("account").alias("parent"), F.lit(True).alias("known"))
    up = own.join(known, "parent", "left")
    # ``above``: the company ``steps`` levels up, null once the head is found; ``least``: the first name on the way there.
    above = F.when(F.col("known"), F.col("parent"))
    chains = materialize(up.select(
        "account", above.alias("above"), above.alias("least"),
        F.when(above.isNull(), F.coalesce("parent", "account")).alias("head"),
    ), "owners")
    steps, before, open_chains = 1, None, chains.filter("head is null").count()
    # Once a round finds no head, all chains left enter circles; then one look must span the longest possible circle.
    while open_chains and not (open_chains == before and steps >= open_chains):
        upper = chains.select(F.col("account").alias("above"), F.col("above").alias("next"), F.col("least").alias("further"),
                              F.col("head").alias("found"))
        chains = materialize(chains.join(upper, "above", "left").select(
            "account", F.when(F.col("found").isNull(), F.col("next")).alias("above"),
            F.least("least", "further").alias("least"), F.coalesce("head", "found").alias("head"),
        ), "owners")
        steps, before, open_chains = 2 * steps, open_chains, chains.filter("head is null").count()
    circles = chains.select(F.col("account").alias("above"), F.col("least").alias("first"))
    return chains.join(circles, "above", "left").select("account", F.coalesce("head", "first").alias("group_head"))


def account_group_sales(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Companies, closed and won deals and won value per company group, from raw deals.

    Deals without an account in ``accounts`` are left out.  Deals are summed up
    per account before any join.
    """
    won = F.col("deal_stage") == "Won"
    value = F.coalesce(nan_to_null(F.col("close_value")), F.lit(0.0)).cast("decimal(28,6)")
    sales = deals.filter(F.col("deal_stage").isin(*CLOSED_STAGES)).groupBy("account").agg(
        F.count(F.lit(1)).alias("closed"), F.count_if(won).alias("won"), F.sum(F.when(won, value)).alias("value")
    )
    companies = accounts.groupBy("account").agg(F.count(F.lit(1)).alias("rows"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return companies.join(group_heads(accounts), "account", "left").join(sales, "account", "left").groupBy("group_head").agg(
        total("rows").alias("companies"), total("closed").alias("closed_deals"), total("won").alias("won_deals"),
        total("value").cast("double").alias("won_value"),
    )
