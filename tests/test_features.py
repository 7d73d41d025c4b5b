import pytest

from basketry.errors import ContractError
from basketry.operators.features import customer_features
from lines import day, transactions


def feats(spark, rows, snapshot):
    return {r["customer_id"]: r for r in customer_features(transactions(spark, rows), snapshot).collect()}


def test_metrics(spark):
    rows = [("1", day("2021-01-01"), "P1", 2, 20.0), ("1", day("2021-01-01"), "P2", 1, 15.0),
            ("2", day("2021-02-15"), "P1", 3, 30.0)]
    f = feats(spark, rows, "2021-03-01")["C1"]
    assert (f["order_count"], f["total_spend"], f["total_items"], f["unique_products"]) == (2, 65.0, 6, 2)
    assert (f["average_order_value"], f["recency_days"], f["tenure_days"]) == (32.5, 14, 59)


def test_snapshot_bound_and_validity(spark):
    rows = [("1", day("2021-01-05"), "P1", 1, 10.0, "A"), ("C2", day("2021-01-06"), "P1", 1, 5.0, "A"),
            ("3", day("2021-03-01", 0, 1), "P1", 1, 7.0, "A"), ("4", day("2021-01-07"), "P1", 1, 20.0, "B"),
            ("5", day("2021-04-01"), "P1", 1, 9.0, "C")]
    f = feats(spark, rows, "2021-03-01")
    assert {k: v["total_spend"] for k, v in f.items()} == {"A": 10.0, "B": 20.0}


def test_future_return_does_not_change_snapshot(spark):
    rows = [("1", day("2021-01-01"), "P1", 10, 20.0), ("C1", day("2021-03-01"), "P1", -10, -20.0)]
    f = feats(spark, rows, "2021-02-01")["C1"]
    assert (f["order_count"], f["total_spend"], f["total_items"], f["recency_days"]) == (1, 20.0, 10, 31)


def test_fully_returned_customer_has_no_row(spark):
    rows = [("1", day("2021-01-01"), "P1", 5, 10.0), ("C1", day("2021-01-02"), "P1", -5, -10.0)]
    assert feats(spark, rows, "2021-02-01") == {}


def test_time_of_day_counts_calendar_days(spark):
    rows = [("1", day("2021-01-31", 23, 59), "P1", 1, 3.0)]
    assert feats(spark, rows, "2021-02-01")["C1"]["recency_days"] == 1


def test_missing_column_fails(spark):
    df = transactions(spark, [("1", day("2021-01-01"), "P1", 1, 1.0)]).drop("line_total")
    with pytest.raises(ContractError, match="Missing required columns"):
        customer_features(df, "2021-02-01")


def test_session_time_zone_does_not_move_the_snapshot(spark):
    rows = [("1", day("2021-01-31", 23, 59), "P1", 1, 3.0), ("2", day("2021-02-01", 0, 0), "P1", 1, 4.0)]
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        f = feats(spark, rows, "2021-02-01")["C1"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert (f["total_spend"], f["recency_days"], str(f["snapshot_date"])) == (3.0, 1, "2021-02-01 00:00:00")
