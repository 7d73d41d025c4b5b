"""RFM scores, customer segments and the commercial action for each segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.contracts import require_rfm_input, require_score_range
from basketry.operators.ranking import long_metrics, quintile_thresholds, score_from_thresholds
from basketry.schemas import SCORED_COLUMNS

# Segment labels in rule order; the first rule that holds wins, the last is the default.
SEGMENT_LABELS = (
    "Valor estratégico",
    "Incorporación reciente",
    "Lealtad consolidada",
    "Alto valor",
    "Potencial de desarrollo",
    "Riesgo de inactividad",
    "Inactividad prolongada",
    "Base general",
)

# One recommended commercial action per segment, in the same order.
SEGMENT_ACTIONS = (
    "Ask for product reviews and send samples of the coming range",
    "Write two weeks after the latest invoice on how to reorder",
    "Suggest a standing order for the products bought most often",
    "Let a sales representative call before the next large order is due",
    "Show what buyers of the same products put in their baskets",
    "Phone within a week to ask why orders have stopped",
    "Post one more catalogue, then take off the mailing list",
    "Wait for the next snapshot and spend nothing extra until then",
)

METRICS = ("recency_days", "order_count", "total_spend")


def rfm_scores(features: DataFrame, validate: bool = True) -> DataFrame:
    """Add recency, frequency and monetary quintile scores and their sum.

    Scores are relative to the whole population: recency is ``6 - score`` of
    the days since the last purchase, frequency and monetary are the scores
    of order count and spend.
    """
    if validate:
        require_rfm_input(features)
    th = quintile_thresholds(features, METRICS)
    r = (F.lit(6) - score_from_thresholds("recency_days", th["recency_days"])).cast("bigint")
    f = score_from_thresholds("order_count", th["order_count"])
    m = score_from_thresholds("total_spend", th["total_spend"])
    return features.withColumns({
        "recency_score": r,
        "frequency_score": f,
        "monetary_score": m,
    }).withColumn("rfm_score", F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"))


def metric_scores(features: DataFrame, metrics=METRICS) -> DataFrame:
    """Long form ``(customer_id, metric, value, score)``; larger values score higher."""
    th = quintile_thresholds(features, metrics)
    long = long_metrics(features, metrics, ["customer_id"])
    score = None
    for m in metrics:
        s = score_from_thresholds("value", th[m])
        score = F.when(F.col("metric") == m, s) if score is None else score.when(F.col("metric") == m, s)
    return long.withColumn("score", score.cast("bigint"))


def segment_column(r: str = "recency_score", f: str = "frequency_score", m: str = "monetary_score"):
    """The segment label of the first rule that holds for the three scores."""
    R, Fq, M = F.col(r), F.col(f), F.col(m)
    rules = [
        (R >= 4) & (Fq >= 4) & (M >= 4),
        (R >= 4) & (Fq <= 2),
        (R >= 3) & (Fq >= 4),
        (R >= 3) & (M >= 4),
        R >= 4,
        (R <= 2) & ((Fq >= 3) | (M >= 3)),
        R <= 2,
    ]
    expr = F.when(rules[0], F.lit(SEGMENT_LABELS[0]))
    for cond, label in zip(rules[1:], SEGMENT_LABELS[1:7]):
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SEGMENT_LABELS[7]))


def assign_segments(scored: DataFrame, validate: bool = True) -> DataFrame:
    """Add the segment of the first matching rule; score columns must lie in 1 to 5."""
    if validate:
        require_score_range(scored)
    return scored.withColumn("segment", segment_column())


def score_customers(features: DataFrame, validate: bool = True) -> DataFrame:
    """Features plus the five score and segment columns, in their fixed order."""
    scored = rfm_scores(features, validate)
    return assign_segments(scored, validate).select(*SCORED_COLUMNS)


def segment_actions(scored: DataFrame) -> DataFrame:
    """Each scored customer with the recommended action of its segment."""
    lookup = F.create_map(*[x for pair in zip(SEGMENT_LABELS, SEGMENT_ACTIONS) for x in map(F.lit, pair)])
    return scored.select("customer_id", "segment", lookup[F.col("segment")].alias("recommended_action"))
