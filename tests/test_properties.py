"""Property tests: the Spark operators against independent single-machine models."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators.returns import net_returns
from basketry.operators.segments import metric_scores
from lines import transactions
from test_ranking import model_score
from test_returns import lifo_model

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

quantities = st.lists(st.sampled_from([-4, -2, -1, 1, 2, 3]), min_size=1, max_size=12)


@SETTINGS
@given(st.lists(quantities, min_size=1, max_size=4), st.integers(min_value=1, max_value=6))
def test_netting_matches_lifo(spark, keys, chunks):
    rows, expected = [], []
    start = dt.datetime(2021, 1, 1)
    for k, seq in enumerate(keys):
        expected.extend(lifo_model([(q, q > 0) for q in seq]))
        for j, q in enumerate(seq):
            # Made-up lines, one minute apart, for customer "H" and product k.
            rows.append((("C" if q < 0 else "") + f"{k}{j}", start + dt.timedelta(minutes=j), f"P{k}", q, 2.0 * q, "H", 2.0))
    out = net_returns(transactions(spark, rows), num_chunks=chunks).orderBy("sheet_row").collect()
    assert [r["effective_quantity"] for r in out] == expected


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=40))
def test_quintiles_match_average_rank_model(spark, values):
    df = spark.createDataFrame([(f"c{i}", float(v)) for i, v in enumerate(values)], "customer_id string, total_spend double")
    got = {r["customer_id"]: r["score"] for r in metric_scores(df, ["total_spend"]).collect()}
    assert [got[f"c{i}"] for i in range(len(values))] == model_score([float(v) for v in values])
