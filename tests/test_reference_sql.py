"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from basketry.plans import crm, customers, retail
from basketry.plans.reference import reference_sql
from frames import duck_rows, rows_match, spark_rows

SQL = reference_sql()
MODULES = (retail, customers, crm)
# Queries also checked on the table copy with nulls, repeated rows and repeated keys.
ODD = ("net_returns", "build_customer_scoring", "segment_summary", "metric_distributions", "retail_quality",
       "duplicate_summary", "inactivity_rates", "crm_value_by_stage", "crm_table_profile", "build_crm_tables",
       "return_matches", "cross_sell_pairs", "account_group_sales", "rolling_active_customers", "deal_closing_curve")


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


def check(spark, name, folder):
    cols, rows = spark_rows(job(name)(spark, folder))
    dcols, drows = duck_rows(SQL[name], folder)
    assert cols == dcols
    msg = rows_match(rows, drows)
    assert msg is None, msg


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name):
    check(spark, name, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd table copy")
    check(spark, name, folder)
