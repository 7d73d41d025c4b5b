import pytest

from basketry.errors import ContractError
from basketry.operators import crm

DEALS = "opportunity_id string, sales_agent string, product string, account string, deal_stage string, " \
        "engage_date string, close_date string, close_value double"


# Companies, agents and deals below are made up for the tests.
def deals(spark, rows):
    return spark.createDataFrame(rows, DEALS)


def dims(spark):
    accounts = spark.createDataFrame([("Acme", "retail", 1990, 12.5, 40, "Testland", None)],
                                     "account string, sector string, year_established bigint, revenue double, "
                                     "employees bigint, office_location string, subsidiary_of string")
    products = spark.createDataFrame([("GTX Pro", "GTX", 4821.0), ("Nova", "N", 55.0)],
                                     "product string, series string, sales_price double")
    teams = spark.createDataFrame([("Ann", "Max", "East")], "sales_agent string, manager string, regional_office string")
    return accounts, products, teams


def test_product_fix_and_won_flag(spark):
    df = crm.prepare_deals(deals(spark, [("1", "Ann", "GTXPro", "Acme", "Won", "2017-01-02", "2017-02-03", 100.0),
                                          ("2", "Ann", "Nova", None, "Engaging", "2017-01-05", None, None)]))
    out = sorted(df.collect(), key=lambda r: r["opportunity_id"])
    assert [r["product"] for r in out] == ["GTX Pro", "Nova"]
    assert [(r["is_closed"], r["is_won"]) for r in out] == [(True, True), (False, None)]


def test_bad_stage_and_columns_fail(spark):
    with pytest.raises(ContractError, match="Unexpected deal stages"):
        crm.prepare_deals(deals(spark, [("1", "Ann", "Nova", None, "won", None, None, None)]))
    with pytest.raises(ContractError, match="Missing columns"):
        crm.prepare_deals(deals(spark, [("1", "Ann", "Nova", None, "Won", None, None, None)]).drop("close_value"))
    with pytest.raises(ContractError, match="Unparseable dates"):
        crm.prepare_deals(deals(spark, [("1", "Ann", "Nova", None, "Won", "2017-13-45", None, None)]))


def test_enrichment_keeps_rows_and_null_keys(spark):
    accounts, products, teams = dims(spark)
    d = crm.prepare_deals(deals(spark, [("1", "Ann", "GTXPro", "Acme", "Won", "2017-01-02", "2017-02-03", 100.0),
                                         ("2", "Ann", "Nova", None, "Engaging", "2017-01-05", None, None)]))
    out = crm.enrich_opportunities(d, crm.prepare_accounts(accounts), crm.prepare_products(products),
                                   crm.prepare_sales_teams(teams))
    rows = sorted(out.collect(), key=lambda r: r["opportunity_id"])
    assert len(out.columns) == 20 and len(rows) == 2
    assert (rows[1]["series"], rows[1]["manager"], rows[1]["sector"]) == ("N", "Max", None)


@pytest.mark.parametrize("column, row", [
    ("product", ("1", "Ann", "Zed", None, "Won", None, None, 1.0)),
    ("sales_agent", ("1", "Bob", "Nova", None, "Won", None, None, 1.0)),
    ("account", ("1", "Ann", "Nova", "Nobody", "Won", None, None, 1.0)),
])
def test_orphans_name_the_column(spark, column, row):
    accounts, products, teams = dims(spark)
    with pytest.raises(ContractError, match=column):
        crm.enrich_opportunities(crm.prepare_deals(deals(spark, [row])), accounts, products, teams)


def test_duplicate_dimension_key_fails(spark):
    teams = spark.createDataFrame([("Ann", "Max", "East"), ("Ann", "Max", "West")],
                                  "sales_agent string, manager string, regional_office string")
    with pytest.raises(ContractError, match="duplicate values"):
        crm.prepare_sales_teams(teams)


def test_value_by_stage_open_stage(spark):
    d = deals(spark, [("1", "Ann", "Nova", None, "Engaging", None, None, None)])
    row = crm.value_by_stage(d).first()
    assert (row["values"], row["total_value"], row["min_value"], row["median_value"]) == (0, 0.0, None, None)


def test_date_coverage_is_lenient_and_quarters_are_strict(spark):
    d = deals(spark, [("1", "Ann", "Nova", None, "Won", "2017-01-02", "2017-02-30", 5.0),
                      ("2", "Ann", "Nova", None, "Lost", "not a date", "2017-04-01", 0.0)])
    row = crm.date_coverage(d).first()
    assert (row["first_engage_date"].date().isoformat(), row["last_close_date"].date().isoformat()) == (
        "2017-01-02", "2017-04-01")
    with pytest.raises(ContractError, match="Unparseable close dates"):
        crm.quarter_outcomes(d)
    ok = deals(spark, [("1", "Ann", "Nova", None, "Won", None, "2017-02-03", 5.0),
                       ("2", "Ann", "Nova", None, "Lost", None, None, 0.0)])
    assert [tuple(r) for r in crm.quarter_outcomes(ok).collect()] == [("2017Q1", 0, 1)]


def test_failed_build_writes_nothing(spark, scratch):
    import os

    from basketry.plans.crm import build_crm_tables_at

    accounts, products, teams = dims(spark)
    folder = os.path.join(scratch, "raw")
    deals(spark, [("1", "Ann", "Zed", None, "Won", None, None, 1.0)]).write.parquet(f"{folder}/deals.parquet")
    accounts.write.parquet(f"{folder}/accounts.parquet")
    products.write.parquet(f"{folder}/products.parquet")
    teams.write.parquet(f"{folder}/sales_agents.parquet")
    out = os.path.join(scratch, "out")
    with pytest.raises(ContractError, match="product"):
        build_crm_tables_at(spark, folder, out)
    assert not os.path.exists(out)
