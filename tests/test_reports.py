"""Reports on small made-up tables that break the rules, with rows worked out by hand."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from basketry.operators import crm as crm_operators
from basketry.operators.audits import overview_approx
from basketry.operators.contracts import required_column_report
from basketry.operators.customer_reports import cohort_retention, sales_cube, scoring_checks, segment_migration
from basketry.operators.segments import SEGMENT_ACTIONS
from basketry.operators.transactions import cast_retail_types
from basketry.plans import crm
from basketry.schemas import CRM_SCHEMAS, RETAIL_RAW_SCHEMA


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crm"))
    data = {
        "deals": [
            ("1", "Ann", "GTXPro", "Acme", "Won", "2020-01-01", "2020-01-05", 10.0),
            ("1", "Ann", "Old Part", "Gone", "Lost", "2020-01-01", "2020-01-05", 0.0),
            ("2", "Bob", "GTX Pro", "Gone", "Engaging", "2020-01-01", None, None),
        ],
        "accounts": [("Acme", "retail", 1990, 1.0, None, "X", None), ("Acme", "retail", 1990, 1.0, 5, "X", None)],
        "products": [("GTX Pro", "GTX", 5.0), (None, "GTX", 5.0)],
        "sales_agents": [("Ann", "Mia", "West")],
    }
    for name, values in data.items():
        spark.createDataFrame(values, CRM_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], RETAIL_RAW_SCHEMA).drop("price").withColumn("cost", F.lit(1)).write.parquet(f"{folder}/retail_lines.parquet")
    return folder


def test_reference_reports_ignore_other_faults(spark, tables):
    assert rows(crm.unmatched_keys(spark, tables)) == [("account", "Gone"), ("product", "Old Part"), ("sales_agent", "Bob")]
    assert rows(crm.check_foreign_keys(spark, tables)) == [
        ("account", 1, 2, False), ("product", 1, 1, False), ("sales_agent", 1, 1, False)]


def test_key_and_column_reports(spark, tables):
    assert rows(crm.check_primary_key(spark, tables)) == [("accounts", "Acme", 2), ("products", None, 1)]
    found = {tuple(r.asDict().values()) for r in crm.check_exact_columns(spark, tables).collect()}
    assert {value for row in found for value in row} >= {"retail_lines", "price", "cost"}
    assert len(found) == 2


def test_stage_report(spark, tmp_path):
    deals = [("1", "Ann", "GTX Pro", None, stage, None, None, None) for stage in ("Won", "won", None, "won")]
    spark.createDataFrame(deals, CRM_SCHEMAS["deals"]).write.parquet(f"{tmp_path}/deals.parquet")
    assert [tuple(r)[-1] for r in crm.check_deal_stage(spark, str(tmp_path)).orderBy("rows").collect()] == [1, 2]


def test_agent_win_rates(spark, tables):
    assert rows(crm.agent_win_rates(spark, tables)) == [
        ("Ann", "Mia", "West", 2, 2, 1, 0.5, 10.0), ("Bob", None, None, 1, 0, 0, None, 0.0)]


def test_duplicate_ids_of_no_deals(spark, tables):
    deals = spark.read.parquet(f"{tables}/deals.parquet")
    assert tuple(crm_operators.duplicate_ids(deals).first()) == (3, 2, 1)
    assert tuple(crm_operators.duplicate_ids(deals.limit(0)).first()) == (0, 0, 0)


def test_approximate_overview_counts_empty_text(spark):
    at = dt.datetime(2020, 1, 1)
    lines = [(i, "P", None, 1, at, 1.0, None, "", "f", "s", 2) for i in ("", "1", None)]
    found = overview_approx(spark.createDataFrame(lines, RETAIL_RAW_SCHEMA)).first()
    assert (found.invoices, found.customers, found.products, found.countries) == (2, 0, 1, 1)


def test_cohorts(spark):
    day = lambda month: dt.datetime(2020, month, 9)
    buys = [("a", day(1)), ("a", day(1)), ("a", day(3)), ("b", day(1)), ("c", day(2)), ("c", day(3))]
    found = cohort_retention(spark.createDataFrame([(*b, True) for b in buys] + [("b", day(2), False)],
                                                   "customer_id string, invoice_date timestamp, is_valid_purchase boolean"))
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert [tuple(r) for r in found.collect()] == [
        (jan, 0, 2, 2, 100.0), (jan, 2, 1, 2, 50.0), (feb, 0, 1, 1, 100.0), (feb, 1, 1, 1, 100.0)]


def test_segment_migration(spark):
    scored = "customer_id string, segment string, total_spend double"
    earlier = spark.createDataFrame([("a", "S", 1.0), ("b", "S", 2.0), ("c", "T", 4.0)], scored)
    later = spark.createDataFrame([("a", "S", 1.5), ("b", "T", 2.5), ("d", "T", 8.0)], scored)
    assert rows(segment_migration(earlier, later)) == [
        ("S", "S", 1, 50.0, 1.0, 1.5), ("S", "T", 1, 50.0, 2.0, 2.5), ("T", "none", 1, 100.0, 4.0, 0.0), ("none", "T", 1, 100.0, 0.0, 8.0)]


def test_large_ids_and_fractions(spark):
    line = spark.sql("SELECT '1' invoice_id, 'P' stock_code, 'x' description, 2.0D quantity, timestamp_ntz'2020-01-01' invoice_date, "
                     "1D unit_price, 2e16D customer_id, 'X' country")
    typed = cast_retail_types(line).first()
    assert (typed.quantity, typed.customer_id) == (2, "20000000000000000")
    for column, value in (("quantity", 2.5), ("customer_id", 0.5)):
        with pytest.raises(ValueError, match="cannot be cast"):
            cast_retail_types(line.withColumn(column, F.lit(value)))


def test_actions_differ():
    assert len(set(SEGMENT_ACTIONS)) == 8 and all(SEGMENT_ACTIONS)


def test_missing_columns_are_reported_per_stage(spark):
    have = spark.createDataFrame([(1, 2)], "a int, b int")
    found = required_column_report(spark, {"first": (have, ["a", "b"]), "second": (have, ["a", "c", "d"])})
    assert rows(found) == [("second", "c"), ("second", "d")]


def test_scoring_checks_find_every_fault(spark):
    """Invented scores: a sound table, then one with a repeated id, a null, a wrong total and a score of 6."""
    columns = "customer_id string, recency_score long, frequency_score long, monetary_score long, rfm_score long, segment string"
    sound = [("a", 1, 2, 3, 6, "X"), ("b", 5, 5, 5, 15, "Y")]
    check = lambda more: scoring_checks(spark.createDataFrame(sound + more, columns)).first().asDict()
    good = {"rows": 2, "unique_customers": True, "column_count": 6, "null_cells": 0, "scores_in_range": True,
            "total_matches": True, "segments_present": 2}
    assert check([]) == good
    assert check([("a", 1, 1, 1, 3, "X")]) == good | {"rows": 3, "unique_customers": False}
    assert check([("c", 1, 1, 1, 4, "X")]) == good | {"rows": 3, "total_matches": False}
    assert check([("c", 6, 1, 1, 8, "X")]) == good | {"rows": 3, "scores_in_range": False}
    assert check([("c", 1, 1, 1, 3, None)]) == good | {"rows": 3, "null_cells": 1}
    assert check([(None, 1, 1, 1, 3, "X")]) == good | {"rows": 3, "null_cells": 1, "unique_customers": False}


def test_sales_cube(spark):
    # Invented purchases: one order spans two countries, one customer buys in two months.
    month = lambda m: dt.datetime(2020, m, 3, 10)
    lines = [("a", "1", month(1), "FR", 10.0), ("a", "1", month(1), "FR", 5.0), ("a", "1", month(1), "DE", 1.0),
             ("a", "2", month(2), "FR", 7.0), ("b", "3", month(1), "FR", 2.0), ("c", "4", month(1), "FR", 4.0)]
    segments = {"a": "X", "b": "Y", "c": "X"}
    purchases = spark.createDataFrame(lines, "customer_id string, invoice_id string, invoice_date timestamp_ntz, country string, effective_line_total double")
    found = sales_cube(purchases, spark.createDataFrame(list(segments.items()), "customer_id string, segment string")).collect()
    cells = {}
    for customer, invoice, when, country, total in lines:
        own = (country, when.date().replace(day=1), segments[customer])
        for mask in range(8):
            cell = tuple(v if mask >> i & 1 else None for i, v in enumerate(own))
            cells.setdefault(cell, []).append((invoice, customer, total))
    assert {tuple(r)[:3] for r in found} == set(cells) and len(found) == len(cells)
    for r in found:
        own = cells[tuple(r)[:3]]
        orders = {}
        for invoice, _, total in own:
            orders[invoice] = orders.get(invoice, 0) + total
        assert (r.net_sales, r.orders, r.customers) == (sum(orders.values()), len(orders), len({c for _, c, _ in own}))
        assert r.median_order_value == statistics.median_low(orders.values())
