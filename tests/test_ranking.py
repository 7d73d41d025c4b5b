import random

import numpy as np
import pytest

from basketry.errors import ContractError
from basketry.operators.ranking import exact_percentiles, top_share
from basketry.operators.segments import metric_scores, rfm_scores


def frame(spark, values, metric="total_spend"):
    return spark.createDataFrame([(f"c{i}", float(v)) for i, v in enumerate(values)], f"customer_id string, {metric} double")


def scores(spark, values):
    out = metric_scores(frame(spark, values), ["total_spend"]).collect()
    by_id = {r["customer_id"]: r["score"] for r in out}
    return [by_id[f"c{i}"] for i in range(len(values))]


def model_score(values):
    n = len(values)
    out = []
    for v in values:
        b = sum(1 for x in values if x < v)
        e = sum(1 for x in values if x == v)
        avg_rank = b + (e + 1) / 2
        pct = avg_rank / n
        out.append(next(s for s in range(1, 6) if pct <= s / 5 + 1e-12))
    return out


def test_ties_share_a_score(spark):
    assert scores(spark, [1, 1, 2, 3, 4, 5]) == [2, 2, 3, 4, 5, 5]


def test_all_equal(spark):
    assert scores(spark, [7]) == [5]
    assert scores(spark, [7, 7, 7]) == [4, 4, 4]
    assert scores(spark, [7] * 6) == [3] * 6


def test_matches_rank_model(spark):
    rng = random.Random(5)
    values = [rng.choice([1, 2, 2, 3, 5, 8, 13, 21]) for _ in range(97)] + [rng.random() for _ in range(50)]
    assert scores(spark, values) == model_score(values)


def test_rfm_ladder(spark):
    df = spark.createDataFrame(
        [(f"c{i}", r, o, s) for i, (r, o, s) in enumerate(zip([1, 10, 20, 30, 40], [5, 4, 3, 2, 1], [500.0, 400.0, 300.0, 200.0, 100.0]))],
        "customer_id string, recency_days bigint, order_count bigint, total_spend double",
    )
    out = sorted(rfm_scores(df).collect(), key=lambda r: r["customer_id"])
    assert [(r["recency_score"], r["frequency_score"], r["monetary_score"]) for r in out] == [
        (5, 5, 5), (4, 4, 4), (3, 3, 3), (2, 2, 2), (1, 1, 1)]
    assert [r["rfm_score"] for r in out] == [15, 12, 9, 6, 3]


def test_recency_is_reversed_ascending_score(spark):
    df = spark.createDataFrame([(f"c{i}", i + 1, 1, 1.0) for i in range(6)],
                               "customer_id string, recency_days bigint, order_count bigint, total_spend double")
    out = sorted(rfm_scores(df).collect(), key=lambda r: r["recency_days"])
    assert [r["recency_score"] for r in out] == [5, 4, 3, 2, 1, 1]


def test_null_metric_fails(spark):
    df = spark.createDataFrame([("a", None, 1, 1.0)], "customer_id string, recency_days bigint, order_count bigint, total_spend double")
    with pytest.raises(ContractError, match="RFM values cannot be missing"):
        rfm_scores(df)
    with pytest.raises(ContractError, match="Missing required columns"):
        rfm_scores(df.drop("order_count"))


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(9)
    rows = [(g, float(rng.choice([1, 2, 3, 10, 11, 50]) if g == "ties" else rng.gauss(0, 100)))
            for g in ("ties", "wide") for _ in range(rng.randint(40, 90))]
    rows.append(("single", 4.0))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {(r["g"], r["prob"]): r["value"] for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    for g in ("ties", "wide", "single"):
        vals = np.array([v for gg, v in rows if gg == g])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("n, k", [(10, 1), (150, 2), (250, 2), (350, 4)])
def test_top_share_size(spark, n, k):
    row = top_share(frame(spark, range(1, n + 1)), "total_spend", [0.01]).first()
    count, k1, share = row["customers"], row["k_0"], row["share_0"]
    assert count == n and k1 == k
    assert share == pytest.approx(sum(range(n - k + 1, n + 1)) / sum(range(1, n + 1)))


def test_top_share_ignores_ties(spark):
    row = top_share(frame(spark, [5, 5, 5, 1] + [1] * 96), "total_spend", [0.01]).first()
    k, share = row["k_0"], row["share_0"]
    assert k == 1 and share == pytest.approx(5 / (15 + 97))
