"""Exact ranks over a whole population without a single-partition window.

Values are first reduced to a histogram (one row per distinct value, with
partial aggregation), then ``ordered_scan`` gives every value the number of
rows before it.  Quintile scores, top-k shares and exact percentiles are
read off that histogram.  What reaches the Spark driver is bounded: at most five
score thresholds per metric, and scalar totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import quintile_from_rank
from basketry.operators.scan import ordered_scan


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def value_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    descending: bool = False,
    num_chunks: int | None = None,
) -> DataFrame:
    """Histogram ``(groups..., value, _n, _before)``: rows with the value, rows ranked before it."""
    groups = list(group_cols)
    v = F.col(value_col).cast("double")
    hist = (
        df.select(*groups, v.alias(value_col))
        .filter(_usable(F.col(value_col)))
        .groupBy(*groups, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    if not groups:
        hist = hist.withColumn("_all", F.lit(0))
        groups = ["_all"]
    order = [F.col(value_col).desc() if descending else F.col(value_col).asc()]
    scanned = ordered_scan(hist, groups, order, "_n", "_through", num_chunks=num_chunks)
    out = scanned.withColumn("_before", F.col("_through") - F.col("_n")).drop("_through")
    return out.drop("_all") if "_all" in out.columns else out


def side_by_side(rows: Sequence[DataFrame]) -> DataFrame:
    """Place one-row aggregates next to each other as a single row."""
    out = rows[0].withColumn("_one", F.lit(1))
    for r in rows[1:]:
        out = out.join(F.broadcast(r.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def long_metrics(df: DataFrame, metrics: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot metric columns into ``(ids..., metric, value double)`` rows."""
    items = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])
    return df.select(*id_cols, F.explode(items).alias("_m")).select(*id_cols, "_m.metric", "_m.value")


def quintile_thresholds(df: DataFrame, metrics: Sequence[str]) -> dict[str, list[tuple[float, int]]]:
    """For each metric, the largest value holding each score, ascending.

    Scores rise with the value, so these at most five thresholds per metric
    decide every row's score.
    """
    ranks = value_ranks(long_metrics(df, metrics), ["metric"], "value")
    totals = ranks.groupBy("metric").agg(F.sum("_n").alias("_total_n"))
    scored = ranks.join(F.broadcast(totals), "metric").withColumn(
        "score", quintile_from_rank("_before", "_n", "_total_n")
    )
    rows = scored.groupBy("metric", "score").agg(F.max("value").alias("upper")).collect()
    out: dict[str, list[tuple[float, int]]] = {m: [] for m in metrics}
    for r in rows:
        out[r["metric"]].append((r["upper"], r["score"]))
    return {m: sorted(v) for m, v in out.items()}


def score_from_thresholds(value: str | Column, thresholds: Sequence[tuple[float, int]]) -> Column:
    """Score of a value from ascending (upper value, score) thresholds."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    if not thresholds:
        return F.lit(None).cast("bigint")
    expr = None
    for upper, score in thresholds[:-1]:
        expr = (F.when(v <= F.lit(upper), F.lit(score)) if expr is None
                else expr.when(v <= F.lit(upper), F.lit(score)))
    last = F.lit(thresholds[-1][1])
    expr = last if expr is None else expr.otherwise(last)
    return F.when(v.isNotNull(), expr).cast("bigint")


def top_share(df: DataFrame, value_col: str, fractions: Sequence[float]) -> DataFrame:
    """Share of the column's total held by the top ``max(1, round(N * p))`` rows, per fraction.

    One row: ``customers`` (N), then ``k_<i>`` and ``share_<i>`` for each
    fraction.  Exactly k rows count, so ties at the cut do not change the sum.
    Sums run in ``decimal(28,6)`` and are exact in any order; k rounds half to
    even.
    """
    usable = df.filter(_usable(F.col(value_col).cast("double")))
    n = usable.agg(F.count(F.lit(1)).alias("customers"))
    ks = n.select("customers", *[
        F.greatest(
            F.lit(1), F.bround(F.col("customers").cast("double") * F.lit(float(p)), 0).cast("bigint")
        ).alias(f"k_{i}")
        for i, p in enumerate(fractions)
    ])
    ranks = value_ranks(usable, [], value_col, descending=True)
    v = F.col(value_col).cast("decimal(28,6)")
    with_k = ranks.withColumn("_one", F.lit(1)).join(F.broadcast(ks.withColumn("_one", F.lit(1))), "_one")
    aggs = [F.sum(v * F.col("_n")).alias("_total")]
    for i, _ in enumerate(fractions):
        take = F.greatest(F.lit(0), F.least(F.col("_n"), F.col(f"k_{i}") - F.col("_before")))
        aggs.append(F.sum(v * take).alias(f"_top{i}"))
    sums = with_k.agg(*aggs)
    out = side_by_side([ks, sums])
    return out.select(
        F.col("customers").cast("bigint"),
        *[c for i, _ in enumerate(fractions) for c in (
            F.col(f"k_{i}").cast("bigint").alias(f"k_{i}"),
            F.try_divide(F.col(f"_top{i}").cast("double"), F.col("_total").cast("double")).alias(f"share_{i}"),
        )],
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
) -> DataFrame:
    """Exact percentiles with linear interpolation, per group.

    With a group's ``count`` non-null values sorted ascending and indexed from
    0, percentile p lies at position (count - 1) * p between its two
    neighbours.  Returns ``(groups..., prob, value)``.
    """
    groups = list(group_cols)
    ranks = value_ranks(df, groups, value_col)
    totals = ranks.groupBy(*groups).agg(F.sum("_n").alias("_total_n"))
    targets = (
        totals.select(*groups, "_total_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"))
        .withColumn("_pos", (F.col("_total_n") - 1).cast("double") * F.col("prob"))
        .withColumn("_lo", F.floor("_pos").cast("bigint"))
        .withColumn("_hi", F.ceil("_pos").cast("bigint"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
        .select(*[F.col(g).alias(f"t_{g}") for g in groups], "prob", "_lo", "_hi", "_frac")
    )
    if not groups:
        targets = F.broadcast(targets)  # one row per probability
    cond = F.lit(True)
    for g in groups:
        cond = cond & ranks[g].eqNullSafe(targets[f"t_{g}"])
    at_lo = (F.col("_before") <= F.col("_lo")) & (F.col("_lo") < F.col("_before") + F.col("_n"))
    at_hi = (F.col("_before") <= F.col("_hi")) & (F.col("_hi") < F.col("_before") + F.col("_n"))
    hits = ranks.join(targets, cond & (at_lo | at_hi), "inner")
    picked = hits.groupBy(*[f"t_{g}" for g in groups], "prob", "_frac").agg(
        F.max(F.when(at_lo, F.col(value_col))).alias("_vlo"),
        F.max(F.when(at_hi, F.col(value_col))).alias("_vhi"),
    )
    diff = F.col("_vhi") - F.col("_vlo")
    value = F.when(F.col("_frac") >= 0.5, F.col("_vhi") - diff * (F.lit(1.0) - F.col("_frac"))).otherwise(
        F.col("_vlo") + diff * F.col("_frac")
    )
    return picked.select(*[F.col(f"t_{g}").alias(g) for g in groups], "prob", value.alias("value"))
