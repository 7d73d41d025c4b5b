"""Sales-opportunity CRM: validate and type the four tables, enrich, audit.

Dimension tables (accounts, products, sales agents) must have non-null,
unique keys, so each left join from deals is many-to-one and keeps every
deal row.  The joins are left to the planner: the two fixed-size tables fall
under the broadcast threshold by their statistics, while accounts grows with
the data and is broadcast only when adaptive execution measures it small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.errors import ContractError
from basketry.functions import nan_to_null, quarter_label, whole_number
from basketry.operators.contracts import (
    require_exact_columns,
    require_references,
    require_unique_key,
    require_valid_stages,
    unmatched_values,
)
from basketry.operators.ranking import exact_percentiles, side_by_side
from basketry.schemas import (
    ACCOUNT_COLUMNS,
    CLOSED_STAGES,
    DEAL_COLUMNS,
    PRODUCT_COLUMNS,
    SALES_AGENT_COLUMNS,
)

# Whole-value spelling fixes applied to deal products.
PRODUCT_FIXES = {"GTXPro": "GTX Pro"}
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Deal columns that name a dimension row, with the table and key column they reference.
REFERENCES = (("product", "products", "product"), ("sales_agent", "sales_agents", "sales_agent"),
              ("account", "accounts", "account"))


def iso_date(c: str | Column) -> Column:
    """ISO ``YYYY-MM-DD`` text to a midnight ``timestamp_ntz``; anything else gives null."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.trim(c.cast("string"))
    return F.when(text.rlike(ISO_DATE), (text).try_cast("date")).cast("timestamp_ntz")


def _date_failures(c: str) -> Column:
    return F.col(c).isNotNull() & iso_date(c).isNull()


def prepare_deals(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Type raw deals, fix product spellings and add ``is_closed`` and ``is_won``.

    Fails on a different column set, a null or unknown stage, or a date that
    is not ISO text.  Repeated rows and ids are kept.
    """
    if validate:
        require_exact_columns(raw, DEAL_COLUMNS, (), "deals")
        require_valid_stages(raw)
        bad = raw.agg(
            F.count_if(_date_failures("engage_date")).alias("engage_date"),
            F.count_if(_date_failures("close_date")).alias("close_date"),
        ).first().asDict()
        bad = {k: v for k, v in bad.items() if v}
        if bad:
            raise ContractError(f"Unparseable dates in deals: {bad}")
    product = F.col("product").cast("string")
    fixed = product
    for wrong, right in PRODUCT_FIXES.items():
        fixed = F.when(product == F.lit(wrong), F.lit(right)).otherwise(fixed)
    stage = F.col("deal_stage").cast("string")
    return raw.select(
        F.col("opportunity_id").cast("string"),
        F.col("sales_agent").cast("string"),
        fixed.alias("product"),
        F.col("account").cast("string"),
        stage.alias("deal_stage"),
        iso_date("engage_date").alias("engage_date"),
        iso_date("close_date").alias("close_date"),
        nan_to_null(F.col("close_value").cast("double")).alias("close_value"),
        stage.isin(*CLOSED_STAGES).alias("is_closed"),
        F.when(stage == "Won", F.lit(True)).when(stage == "Lost", F.lit(False)).alias("is_won"),
    )


def _require_not_null(df: DataFrame, columns, table: str) -> None:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first().asDict()
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise ContractError(f"Missing values in {table}: {bad}")


def prepare_accounts(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Account table with a checked key; founding year and head count are non-null whole numbers."""
    if validate:
        require_exact_columns(raw, ACCOUNT_COLUMNS, (), "accounts")
        require_unique_key(raw, "account", "accounts")
    typed = raw.select(
        F.col("account").cast("string"),
        F.col("sector").cast("string"),
        whole_number(F.col("year_established").cast("double")).alias("year_established"),
        nan_to_null(F.col("revenue").cast("double")).alias("revenue"),
        whole_number(F.col("employees").cast("double")).alias("employees"),
        F.col("office_location").cast("string"),
        F.col("subsidiary_of").cast("string"),
    )
    if validate:
        _require_not_null(typed, ("year_established", "employees"), "accounts")
    return typed


def prepare_products(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Product table with a checked key; price to double, the rest to text."""
    if validate:
        require_exact_columns(raw, PRODUCT_COLUMNS, (), "products")
        require_unique_key(raw, "product", "products")
    return raw.select(
        F.col("product").cast("string"),
        F.col("series").cast("string"),
        nan_to_null(F.col("sales_price").cast("double")).alias("sales_price"),
    )


def prepare_sales_teams(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Sales-agent table with a checked key; all columns to text."""
    if validate:
        require_exact_columns(raw, SALES_AGENT_COLUMNS, (), "sales_agents")
        require_unique_key(raw, "sales_agent", "sales_agents")
    return raw.select(*[F.col(c).cast("string") for c in SALES_AGENT_COLUMNS])


def enrich_opportunities(
    deals: DataFrame, accounts: DataFrame, products: DataFrame, sales_teams: DataFrame, validate: bool = True
) -> DataFrame:
    """Typed deals with product, team and account attributes; one row per deal row.

    Every non-null reference must resolve.  A null key leaves that table's
    columns null.
    """
    if validate:
        require_unique_key(products, "product", "products")
        require_unique_key(sales_teams, "sales_agent", "sales_agents")
        require_unique_key(accounts, "account", "accounts")
        require_references(deals, products, "product")
        require_references(deals, sales_teams, "sales_agent")
        require_references(deals, accounts, "account")
    out = (
        deals.join(products, "product", "left")
        .join(sales_teams, "sales_agent", "left")
        .join(accounts, "account", "left")
    )
    order = list(deals.columns) + [
        "series", "sales_price", "manager", "regional_office",
        "sector", "year_established", "revenue", "employees", "office_location", "subsidiary_of",
    ]
    return out.select(*order)


def unmatched_report(deals: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """``(column_name, value)`` for each distinct reference that does not resolve."""
    parts = [
        unmatched_values(deals, dims[table], col, key).select(F.lit(col).alias("column_name"), "value")
        for col, table, key in REFERENCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("column_name", "value")


def foreign_key_report(deals: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference column: unmatched distinct values, deal rows carrying them, passed.

    Deals are first reduced to (value, rows) with partial aggregation, so the
    anti join handles one row per distinct value.
    """
    parts = []
    for col, table, key in REFERENCES:
        counts = deals.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("_rows")
        )
        keys = dims[table].select(F.col(key).alias("value")).distinct()
        orphans = counts.join(keys, "value", "left_anti")
        parts.append(orphans.agg(
            F.lit(col).alias("column_name"),
            F.count(F.lit(1)).cast("bigint").alias("unmatched_values"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("unmatched_values") == 0)


def key_coverage(raw_deals: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Share of raw deal rows whose product, agent and account resolve, before any fix."""
    rates = []
    for col, table, key in REFERENCES:
        counts = raw_deals.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("_rows"))
        keys = dims[table].select(F.col(key).alias("value")).distinct().withColumn("_hit", F.lit(True))
        joined = counts.join(keys, "value", "left")
        hit = F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_rows"))), F.lit(0)).cast("double")
        if col == "account":
            base = F.sum(F.when(F.col("value").isNotNull(), F.col("_rows"))).cast("double")
        else:
            base = F.sum("_rows").cast("double")
        rates.append(joined.agg(F.try_divide(hit, base).alias(f"{col.replace('sales_', '')}_match_rate")))
    return side_by_side(rates).select("product_match_rate", "agent_match_rate", "account_match_rate")


def build_summary(deals: DataFrame, enriched: DataFrame) -> DataFrame:
    """Typed deal rows, enriched rows, closed, won and engaging counts."""
    d = deals.agg(F.count(F.lit(1)).cast("bigint").alias("deal_rows"))
    e = enriched.agg(
        F.count(F.lit(1)).cast("bigint").alias("enriched_rows"),
        F.count_if("is_closed").cast("bigint").alias("closed"),
        F.count_if(F.col("is_won")).cast("bigint").alias("won"),
        F.count_if(F.col("deal_stage") == "Engaging").cast("bigint").alias("engaging"),
    )
    return side_by_side([d, e])


def table_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, column count and nulls (NaN counts as null)."""
    from basketry.operators.audits import null_profile

    parts = []
    for name, df in tables.items():
        parts.append(null_profile(df).select(
            F.lit(name).alias("table_name"), "column_name", "rows",
            F.lit(len(df.columns)).cast("bigint").alias("columns"), F.col("missing").alias("nulls"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_ids(raw_deals: DataFrame) -> DataFrame:
    """Rows, distinct ids (null counting as one value) and the repeats beyond the first."""
    row = raw_deals.agg(
        F.count(F.lit(1)).alias("rows"),
        (
            F.count_distinct("opportunity_id")
            + F.coalesce(F.max(F.col("opportunity_id").isNull().cast("int")), F.lit(0))
        ).alias("distinct_ids"),
    )
    return row.select(
        F.col("rows").cast("bigint"), F.col("distinct_ids").cast("bigint"),
        (F.col("rows") - F.col("distinct_ids")).cast("bigint").alias("repeated_ids"),
    )


def stage_counts(raw_deals: DataFrame) -> DataFrame:
    """Rows per raw deal stage, null included, most frequent first."""
    return raw_deals.groupBy("deal_stage").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).orderBy(
        F.col("rows").desc(), "deal_stage"
    )


def win_rate(raw_deals: DataFrame) -> DataFrame:
    """Closed, won and lost counts and won over closed."""
    stage = F.col("deal_stage")
    row = raw_deals.agg(
        F.count_if(stage.isin(*CLOSED_STAGES)).cast("bigint").alias("closed"),
        F.count_if(stage == "Won").cast("bigint").alias("won"),
        F.count_if(stage == "Lost").cast("bigint").alias("lost"),
    )
    return row.withColumn("win_rate", F.try_divide(F.col("won").cast("double"), F.col("closed").cast("double")))


def date_coverage(raw_deals: DataFrame) -> DataFrame:
    """First and last engage and close dates, unparseable text read as missing."""
    e, c = iso_date("engage_date"), iso_date("close_date")
    return raw_deals.agg(
        F.min(e).alias("first_engage_date"), F.max(e).alias("last_engage_date"),
        F.min(c).alias("first_close_date"), F.max(c).alias("last_close_date"),
    )


def value_by_stage(raw_deals: DataFrame) -> DataFrame:
    """Non-null value count, minimum, exact median, maximum and sum per non-null stage."""
    staged = raw_deals.filter(F.col("deal_stage").isNotNull()).select(
        "deal_stage", nan_to_null(F.col("close_value").cast("double")).alias("close_value")
    )
    base = staged.groupBy("deal_stage").agg(
        F.count("close_value").cast("bigint").alias("values"),
        F.min("close_value").alias("min_value"),
        F.max("close_value").alias("max_value"),
        F.coalesce(F.sum("close_value"), F.lit(0.0)).alias("total_value"),
    )
    med = exact_percentiles(staged, ["deal_stage"], "close_value", [0.5]).select(
        "deal_stage", F.col("value").alias("median_value")
    )
    return base.join(med, "deal_stage", "left").select(
        "deal_stage", "values", "min_value", "median_value", "max_value", "total_value"
    )


def missing_by_stage(raw_deals: DataFrame) -> DataFrame:
    """Missing account, dates and value per non-null stage."""
    cv = F.col("close_value")
    return raw_deals.filter(F.col("deal_stage").isNotNull()).groupBy("deal_stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("account").isNull()).cast("bigint").alias("missing_account"),
        F.count_if(F.col("engage_date").isNull()).cast("bigint").alias("missing_engage_date"),
        F.count_if(F.col("close_date").isNull()).cast("bigint").alias("missing_close_date"),
        F.count_if(cv.isNull() | F.isnan(cv)).cast("bigint").alias("missing_close_value"),
    )


def quarter_outcomes(raw_deals: DataFrame) -> DataFrame:
    """Lost and won deals per calendar quarter of the close date; bad dates fail the job."""
    closed = raw_deals.filter(F.col("deal_stage").isin(*CLOSED_STAGES))
    bad = closed.agg(F.count_if(_date_failures("close_date")).alias("n")).first()["n"]
    if bad:
        raise ContractError(f"Unparseable close dates in closed deals: {bad}")
    dated = closed.withColumn("_close", iso_date("close_date")).filter(F.col("_close").isNotNull())
    return dated.groupBy(quarter_label("_close").alias("quarter")).agg(
        F.count_if(F.col("deal_stage") == "Lost").cast("bigint").alias("lost"),
        F.count_if(F.col("deal_stage") == "Won").cast("bigint").alias("won"),
    ).orderBy("quarter")



def agent_win_rates(deals: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Deals, closed and won counts, win rate and won value per sales agent, with the agent's team.

    Deals are summed up per agent before the join.  The team columns of an agent
    that the team table doesn't name are null.
    """
    won = F.col("is_won") == F.lit(True)
    per = deals.groupBy("sales_agent").agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"),
        F.count_if("is_closed").cast("bigint").alias("closed"),
        F.count_if(won).cast("bigint").alias("won"),
        F.coalesce(F.sum(F.when(won, F.col("close_value"))), F.lit(0.0)).alias("won_value"),
    )
    return per.join(sales_teams, "sales_agent", "left").withColumn(
        "win_rate", F.try_divide(F.col("won").cast("double"), F.col("closed").cast("double"))
    ).select("sales_agent", "manager", "regional_office", "deals", "closed", "won", "win_rate", "won_value")


def closing_curve(deals: DataFrame) -> DataFrame:
    """Per product, the share of typed deals still open after each number of days on which any closed.

    Deals that are still open count as ``at_risk`` for as long as they have been followed: up to the latest
    date of all deals.  So young deals don't make closing look slower than it is.  Deals without an engage date,
    and closed ones without a close date or with one before the engage date, are left out.
    """
    last = deals.agg(F.greatest(F.max("engage_date"), F.max("close_date"))).scalar()
    closed = F.coalesce("is_closed", F.lit(False))
    lasted = deals.filter("engage_date is not null").select(
        "product", F.datediff(F.when(closed, F.col("close_date")).otherwise(last), "engage_date").cast("bigint").alias("days"), closed.alias("closed")
    ).filter("days >= 0")
    per_day = lasted.groupBy("product", "days").agg(F.count(F.lit(1)).alias("deals"), F.count_if("closed").alias("closed"))
    # A product has one row per number of days by now, at most as many as the calendar.
    later = Window.partitionBy("product").orderBy(F.desc("days"))
    left = per_day.withColumn("at_risk", F.sum("deals").over(later)).filter("closed > 0")
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(Window.partitionBy("product").orderBy("days"))
    return left.select("product", "days", "at_risk", "closed", share.alias("still_open_share"))
