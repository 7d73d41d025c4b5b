"""Predictions, company groups and return matching on small made-up tables."""

import datetime as dt
import random

import pytest

from basketry.operators.baskets import cross_sell_pairs
from basketry.operators.ownership import account_group_sales, group_heads
from basketry.operators.predictions import (
    deal_prediction_quality,
    inactivity_risk,
    inactivity_risk_quality,
    predict_deals,
    weekly_sales_forecast,
)
from basketry.operators.returns import match_returns
from basketry.schemas import CRM_SCHEMAS
from lines import RAW_COLUMNS, day, transactions


def heads(spark, parents):
    df = spark.createDataFrame(list(parents.items()), "account string, subsidiary_of string")
    return {r.account: r.group_head for r in group_heads(df).collect()}


def test_group_heads_follow_long_chains_and_circles(spark):
    chain = {f"c{i:02}": f"c{i + 1:02}" for i in range(20)} | {"c20": None}
    circle = {"x": "z", "z": "y", "y": "x", "in": "z", "self": "self", "further": "in"}
    found = heads(spark, chain | circle | {"lone": None, "owned": "absent"})
    assert {found[c] for c in chain} == {"c20"}
    assert [found[c] for c in ("x", "y", "z", "in", "further", "self", "lone", "owned")] == ["x"] * 5 + ["self", "lone", "absent"]


def test_account_group_sales_counts_only_closed_deals_of_known_accounts(spark):
    accounts = spark.createDataFrame([("a", "top"), ("b", "a"), ("c", None)], "account string, subsidiary_of string")
    deals = spark.createDataFrame(
        [("a", "Won", 10.0), ("a", "Won", 10.0), ("b", "Lost", 0.0), ("b", "Won", None), ("c", "Engaging", None), ("zz", "Won", 5.0), (None, "Won", 5.0)],
        "account string, deal_stage string, close_value double",
    )
    assert sorted(map(tuple, account_group_sales(accounts, deals).collect())) == [("c", 1, 0, 0, 0.0), ("top", 2, 4, 3, 20.0)]
    assert account_group_sales(accounts.limit(0), deals).count() == 0


def test_match_returns_takes_newest_purchases_first(spark):
    # The order of quantities is +5, +3, -4, +2, -7: one unit of the last return finds no purchase.
    rows = [(("C" if q < 0 else "") + f"I{i}", day("2011-01-01", 9 + i), "P", q, 2.0 * q) for i, q in enumerate((5, 3, -4, 2, -7))]
    found = match_returns(transactions(spark, rows)).collect()
    assert sorted((r.return_invoice_id, r.purchase_invoice_id or "", r.units, r.matched_value) for r in found) == [
        ("CI2", "I0", 1, 2.0), ("CI2", "I1", 3, 6.0), ("CI4", "", 1, None), ("CI4", "I0", 4, 8.0), ("CI4", "I3", 2, 4.0)
    ]


@pytest.mark.parametrize("quantities", [
    random.Random(4).choices((1, 2, 5, 9, -1, -2, -4, -11), k=400),
    [1, *[q for i in range(150) for q in (i % 9 + 1, -(i % 9) - 1)], -1],
    [*[i % 5 + 1 for i in range(200)], *[-3] * 200],
], ids=["mixed", "first bought is last returned", "all returned after the last purchase"])
def test_match_returns_equals_a_stack_for_a_hot_key_over_many_chunks(spark, quantities):
    rows = [(("C" if q < 0 else "") + f"I{i:03}", day("2011-01-01", i // 60, i % 60), "P", q, 2.0 * q) for i, q in enumerate(quantities)]
    expected, purchases = [], []
    for i, q in enumerate(quantities):
        if q > 0:
            purchases.append([i, q])
        while q < 0 and purchases:
            n = min(-q, purchases[-1][1])
            expected.append((i, purchases[-1][0], n))
            q += n
            purchases[-1][1] -= n
            if not purchases[-1][1]:
                purchases.pop()
        if q < 0:
            expected.append((i, -1, -q))
    for chunks in (1, 7):
        found = match_returns(transactions(spark, rows), num_chunks=chunks).collect()
        number = lambda invoice: int(invoice[-3:]) if invoice else -1
        assert sorted((number(r.return_invoice_id), number(r.purchase_invoice_id), r.units) for r in found) == sorted(expected)


def test_cross_sell_pairs_include_pairs_exactly_at_the_support(spark):
    rows = [(f"I{i}", day("2011-01-01"), p, 1, 1.0) for i in range(4) for p in ("A", "B" if i < 2 else "C", "A")]
    found = {(r["product"], r.companion): r for r in cross_sell_pairs(transactions(spark, rows), 0.5).collect()}
    assert set(found) == {("A", "B"), ("B", "A"), ("A", "C"), ("C", "A")}
    assert tuple(found["B", "A"])[2:] == (2, 0.5, 1.0, 1.0)
    assert tuple(found["A", "B"])[2:] == (2, 0.5, 0.5, 1.0)
    assert cross_sell_pairs(transactions(spark, rows).limit(0)).count() == 0


def test_inactivity_risk_tells_regular_buyers_and_ignores_the_future(spark):
    def line(customer, when, n=0):
        return (f"{customer}-{when}-{n}", "P", None, 1, day(when), 1.0, float(customer), "Testland", "f", "s", 2)

    months = [f"{y}-{m:02}-15" for y in (2010, 2011) for m in range(1, 13)]
    rows = [line(c, m) for c in range(60) for m in months]
    rows += [line(100 + c, months[c % 21]) for c in range(300)]
    raw = spark.createDataFrame(rows, RAW_COLUMNS)
    risks = inactivity_risk(raw).collect()
    quality = inactivity_risk_quality(inactivity_risk(raw)).first()
    assert quality.auc > 0.9 and 0 < quality.inactive < quality.customers
    assert all(0 <= r.inactivity_probability <= 1 for r in risks)
    assert {r.inactive for r in risks if r.cutoff_date == dt.date(2011, 12, 10)} == {None}
    past = {r.customer_id: r.inactivity_probability for r in risks if r.cutoff_date == dt.date(2011, 9, 10)}
    cut = inactivity_risk(raw.filter("invoice_date < '2011-09-10'")).filter("cutoff_date = '2011-09-10'")
    assert {r.customer_id: r.inactivity_probability for r in cut.collect()} == past
    assert inactivity_risk(raw.limit(0)).count() == 0


def test_predict_deals_learns_from_earlier_deals_only(spark):
    date = lambda s: s and dt.datetime.fromisoformat(s)
    deal = lambda i, agent, stage, close, value: (f"D{i}", agent, "Box", stage, date(close), stage in ("Won", "Lost"), stage == "Won", value)
    rows = [deal(i, "Ann" if i % 2 else "Bo", "Won" if i % 2 or i % 8 == 0 else "Lost", "2017-05-01", 90.0) for i in range(200)]
    rows += [deal(900, "Ann", "Engaging", None, None), deal(901, "Bo", "Engaging", None, None), deal(902, "Bo", "Lost", "2017-11-01", 0.0)]
    deals = spark.createDataFrame(rows, "opportunity_id string, sales_agent string, product string, deal_stage string, "
                                        "close_date timestamp_ntz, is_closed boolean, is_won boolean, close_value double")
    products = spark.createDataFrame([("Box", "S", 100.0)], CRM_SCHEMAS["products"])
    agents = spark.createDataFrame([("Ann", "M", "West"), ("Bo", "M", "West")], CRM_SCHEMAS["sales_agents"])
    predicted = predict_deals(deals, products, agents)
    found = {r.opportunity_id: r for r in predicted.collect()}
    assert set(found) == {"D900", "D901", "D902"}
    assert found["D900"].win_probability > 0.8 > 0.5 > found["D901"].win_probability == found["D902"].win_probability
    assert found["D900"].value_if_won == 90.0
    assert deal_prediction_quality(predicted).first().closed_deals == 1
    values = [100.0] * 9 + [10.0, 20.0]
    won = spark.createDataFrame([deal(i, "Ann", "Won", "2017-05-01", v) for i, v in enumerate(values)] + rows[-3:], deals.schema)
    assert {r.value_if_won for r in predict_deals(won, products, agents).collect()} == {100.0}


def test_weekly_sales_forecast_knows_only_earlier_weeks(spark):
    monday = dt.date(2011, 1, 3)
    rows = [(f"I{w}", day(str(monday + dt.timedelta(7 * w))), "P", 10, 100.0 if w < 10 else 300.0) for w in range(13)]
    found = weekly_sales_forecast(transactions(spark, rows), weeks=2).orderBy("week_start").collect()
    assert [r.week_start for r in found] == [monday + dt.timedelta(7 * w) for w in range(10, 14)]
    assert [r.actual_net_sales for r in found] == [300.0, 300.0, None, None]
    assert abs(found[0].forecast_net_sales - 100) < 1e-9 and found[0].forecast_net_sales == found[1].forecast_net_sales
    assert 200 < found[2].forecast_net_sales < 300
    assert weekly_sales_forecast(transactions(spark, rows).limit(0)).count() == 0
