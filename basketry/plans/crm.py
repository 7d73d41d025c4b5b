"""CRM jobs: validate, type and enrich the opportunity tables, and audit the raw export.

Each function takes the session and the folder holding ``deals``,
``accounts``, ``products`` and ``sales_agents``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.errors import ContractError
from basketry.operators import contracts, crm, ownership, predictions
from basketry.schemas import (
    CRM_KEYS,
    CRM_SCHEMAS,
    PROVENANCE_COLUMNS,
    RETAIL_RAW_COLUMNS,
)
from basketry.session import materialize, run_folder
from basketry.sources.csv_catalog import load_catalog
from basketry.sources.parquet import read_back, write_table
from basketry.sources.tables import read_crm_table, read_table
from basketry.sources.text_fields import MISSING_WORDS

log = logging.getLogger(__name__)
CRM_TABLES = ("deals", "accounts", "products", "sales_agents")


def raw_crm(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four raw CRM tables with their declared schemas."""
    return {name: read_crm_table(spark, tables_dir, name) for name in CRM_TABLES}


def typed_crm(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four raw CRM tables validated and typed; each check fails the job on a violation."""
    return {
        "deals": crm.prepare_deals(raw["deals"]),
        "accounts": crm.prepare_accounts(raw["accounts"]),
        "products": crm.prepare_products(raw["products"]),
        "sales_agents": crm.prepare_sales_teams(raw["sales_agents"]),
    }


def build_crm_tables_at(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate, type and enrich; write all five tables only after every check passes.

    Returns the enriched opportunities as written and the build summary.
    """
    return write_crm_tables(raw_crm(spark, tables_dir), out_dir)


def build_crm_from_csv(
    spark: SparkSession, folder: str, out_dir: str, missing: Sequence[str] = MISSING_WORDS
) -> tuple[DataFrame, DataFrame]:
    """As ``build_crm_tables_at``, from a folder of CSV files named after the four tables.

    A field that is empty or one of the ``missing`` words is null.  Dates and numbers that can't be read fail the job.
    """
    found = load_catalog(spark, folder, missing=missing)
    if absent := [name for name in CRM_TABLES if name not in found]:
        raise ContractError(f"No CSV file for these tables: {absent}")
    # Read once: the checks and the build go over every table several times.
    return write_crm_tables({name: materialize(found[name], name) for name in CRM_TABLES}, out_dir)


def write_crm_tables(raw: Mapping[str, DataFrame], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check and type the raw tables, enrich the deals, then write all five tables; see ``build_crm_tables_at``."""
    spark = raw["deals"].sparkSession
    typed = typed_crm(raw)
    enriched = crm.enrich_opportunities(
        typed["deals"], typed["accounts"], typed["products"], typed["sales_agents"]
    )
    for name, df in typed.items():
        write_table(df, f"{out_dir}/{name}")
    write_table(enriched, f"{out_dir}/opportunities")
    written = read_back(spark, f"{out_dir}/opportunities", enriched.columns)
    deals = read_back(spark, f"{out_dir}/deals")
    return written, crm.build_summary(deals, written)


def build_crm_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, typed and enriched opportunities (one row per deal row), with all five tables written."""
    return build_crm_tables_at(spark, tables_dir, run_folder(spark, "crm"))[0]


def crm_build_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal rows, enriched rows, and closed, won and engaging counts of a CRM build."""
    return build_crm_tables_at(spark, tables_dir, run_folder(spark, "crm"))[1]


def crm_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed deals with the product spelling fixed and closed and won flags."""
    return crm.prepare_deals(read_crm_table(spark, tables_dir, "deals"))


def crm_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account table with a checked key and fixed types."""
    return crm.prepare_accounts(read_crm_table(spark, tables_dir, "accounts"))


def crm_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table with a checked key and fixed types."""
    return crm.prepare_products(read_crm_table(spark, tables_dir, "products"))


def crm_sales_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales-agent table with a checked key, all columns as text."""
    return crm.prepare_sales_teams(read_crm_table(spark, tables_dir, "sales_agents"))


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product, agent and account values of typed deals missing from their tables."""
    raw = raw_crm(spark, tables_dir)
    return crm.unmatched_report(crm.prepare_deals(raw["deals"]), raw)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference column: unmatched distinct values, deal rows carrying them, and whether it passes."""
    raw = raw_crm(spark, tables_dir)
    return crm.foreign_key_report(crm.prepare_deals(raw["deals"]), raw)


def crm_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of raw deal rows whose product, agent and account resolve, before any fix."""
    raw = raw_crm(spark, tables_dir)
    return crm.key_coverage(raw["deals"], raw)


def check_deal_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw deal stages that are null or not one of the four allowed stages, with row counts."""
    return contracts.deal_stage_violations(read_crm_table(spark, tables_dir, "deals"))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated keys of the three dimension tables; empty when all pass."""
    parts = [
        contracts.key_violations(read_crm_table(spark, tables_dir, name), key).select(
            F.lit(name).alias("table_name"), "key_value", F.col("rows").cast("bigint")
        )
        for name, key in CRM_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_exact_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unexpected columns of the retail and CRM tables, as stored."""
    names = ("retail_lines",) + CRM_TABLES
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    declared = {"retail_lines": RETAIL_RAW_COLUMNS, **{n: CRM_SCHEMAS[n].fieldNames() for n in CRM_TABLES}}
    return contracts.exact_column_report(spark, tables, declared, {"retail_lines": PROVENANCE_COLUMNS})


def crm_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, column count and nulls of every column of the four raw CRM tables."""
    return crm.table_profile(spark, {n: read_table(spark, tables_dir, n) for n in CRM_TABLES})


def crm_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct opportunity ids and the repeats beyond the first."""
    return crm.duplicate_ids(read_crm_table(spark, tables_dir, "deals"))


def crm_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw deal rows per stage, null stage included."""
    return crm.stage_counts(read_crm_table(spark, tables_dir, "deals"))


def crm_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed, won and lost deals and the win rate among closed deals."""
    return crm.win_rate(read_crm_table(spark, tables_dir, "deals"))


def crm_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last engage and close dates, unparseable dates read as missing."""
    return crm.date_coverage(read_crm_table(spark, tables_dir, "deals"))


def crm_value_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum, exact median, maximum and sum of deal values per stage."""
    return crm.value_by_stage(read_crm_table(spark, tables_dir, "deals"))


def crm_missing_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing account, dates and value per non-null deal stage."""
    return crm.missing_by_stage(read_crm_table(spark, tables_dir, "deals"))


def crm_quarter_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost and won deals per calendar quarter of the close date."""
    return crm.quarter_outcomes(read_crm_table(spark, tables_dir, "deals"))


def agent_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rates per sales agent over the typed deals, with each agent's manager and office."""
    raw = raw_crm(spark, tables_dir)
    return crm.agent_win_rates(crm.prepare_deals(raw["deals"]), crm.prepare_sales_teams(raw["sales_agents"]))


def account_group_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed and won deals per company group, rolled up to the top of each account's chain of owners."""
    return ownership.account_group_sales(read_crm_table(spark, tables_dir, "accounts"), read_crm_table(spark, tables_dir, "deals"))


def predicted_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engaging deals, and those closed since the split date, with chances and values learned from earlier ones."""
    raw = raw_crm(spark, tables_dir)
    return predictions.predict_deals(crm.prepare_deals(raw["deals"]), raw["products"], raw["sales_agents"])


def expected_deal_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance, value if won and expected value of every open deal, with closed ones to compare; logs how good they are."""
    predicted = materialize(predicted_deals(spark, tables_dir), "predicted-deals")
    log.info("deal predictions: %s", predictions.deal_prediction_quality(predicted).first().asDict())
    return predicted.select("opportunity_id", "sales_agent", "product", "deal_stage", "win_probability", "value_if_won", "expected_value")


def deal_closing_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the share of deals still open after n days, for every n on which some closed."""
    return crm.closing_curve(materialize(crm_deals(spark, tables_dir).select("product", "engage_date", "close_date", "is_closed"), "deals"))
