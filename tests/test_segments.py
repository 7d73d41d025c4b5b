import itertools

import pytest

from basketry.errors import ContractError
from basketry.operators.segments import SEGMENT_ACTIONS, SEGMENT_LABELS, assign_segments, segment_actions


def segment_model(r, f, m):
    if r >= 4 and f >= 4 and m >= 4:
        return SEGMENT_LABELS[0]
    if r >= 4 and f <= 2:
        return SEGMENT_LABELS[1]
    if r >= 3 and f >= 4:
        return SEGMENT_LABELS[2]
    if r >= 3 and m >= 4:
        return SEGMENT_LABELS[3]
    if r >= 4:
        return SEGMENT_LABELS[4]
    if r <= 2 and (f >= 3 or m >= 3):
        return SEGMENT_LABELS[5]
    if r <= 2:
        return SEGMENT_LABELS[6]
    return SEGMENT_LABELS[7]


def scored(spark, triples):
    return spark.createDataFrame([(f"c{i}", *t) for i, t in enumerate(triples)],
                                 "customer_id string, recency_score bigint, frequency_score bigint, monetary_score bigint")


def test_one_customer_per_segment(spark):
    triples = [(5, 5, 5), (5, 1, 2), (3, 5, 2), (3, 2, 5), (5, 3, 2), (1, 5, 4), (1, 1, 1), (3, 2, 2)]
    out = sorted(assign_segments(scored(spark, triples)).collect(), key=lambda r: int(r["customer_id"][1:]))
    assert [r["segment"] for r in out] == list(SEGMENT_LABELS)


def test_all_125_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    out = {r["customer_id"]: r["segment"] for r in assign_segments(scored(spark, triples)).collect()}
    assert all(out[f"c{i}"] == segment_model(*t) for i, t in enumerate(triples))


def test_scores_out_of_range_fail(spark):
    with pytest.raises(ContractError, match="between 1 and 5"):
        assign_segments(scored(spark, [(0, 3, 3)]))
    with pytest.raises(ContractError, match="between 1 and 5"):
        assign_segments(scored(spark, [(3, 6, 3)]))
    with pytest.raises(ContractError, match="Missing required columns"):
        assign_segments(scored(spark, [(3, 3, 3)]).drop("monetary_score"))


def test_actions_are_distinct_per_segment(spark):
    triples = [(5, 5, 5), (5, 1, 2), (3, 5, 2), (3, 2, 5), (5, 3, 2), (1, 5, 4), (1, 1, 1), (3, 2, 2), (5, 5, 4)]
    out = segment_actions(assign_segments(scored(spark, triples))).collect()
    assert len(out) == len(triples)
    by_segment = {}
    for r in out:
        by_segment.setdefault(r["segment"], set()).add(r["recommended_action"])
    assert all(len(v) == 1 for v in by_segment.values())
    assert len({next(iter(v)) for v in by_segment.values()}) == 8
    assert len(set(SEGMENT_ACTIONS)) == 8
