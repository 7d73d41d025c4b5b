"""Table contracts: column sets, keys, allowed values and references.

Each check has a form that returns its violations as a DataFrame, which a
report or a test can read, and a ``require_*`` form that raises
``ContractError`` at the first failure.  Column checks read only schemas and
start no Spark job; value checks run one aggregation each.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.errors import ContractError
from basketry.schemas import DEAL_STAGES, RFM_INPUT_COLUMNS, SEGMENT_INPUT_COLUMNS

# How many offending values an error message quotes at most.
MESSAGE_SAMPLE = 20

COLUMN_VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("problem", T.StringType()),
])
MISSING_COLUMN_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("column_name", T.StringType()),
])


def column_set_problems(
    columns: Iterable[str], declared: Sequence[str], exempt: Sequence[str] = ()
) -> list[tuple[str, str]]:
    """(column, 'missing' | 'unexpected') pairs, sorted; names compare exactly."""
    present = set(columns)
    allowed = set(declared) | set(exempt)
    missing = sorted(set(declared) - present)
    unexpected = sorted(present - allowed)
    return [(c, "missing") for c in missing] + [(c, "unexpected") for c in unexpected]


def require_exact_columns(
    df: DataFrame, declared: Sequence[str], exempt: Sequence[str] = (), table: str = "table"
) -> None:
    """Fail when a declared column is absent or an undeclared one is present."""
    problems = column_set_problems(df.columns, declared, exempt)
    missing = [c for c, p in problems if p == "missing"]
    unexpected = [c for c, p in problems if p == "unexpected"]
    if missing:
        raise ContractError(f"Missing columns in {table}: {missing}")
    if unexpected:
        raise ContractError(f"Unexpected columns in {table}: {unexpected}")


def exact_column_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    declared: Mapping[str, Sequence[str]],
    exempt: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One row per missing or unexpected column of each table; empty when all pass."""
    exempt = exempt or {}
    rows = [
        (name, col, problem)
        for name, df in tables.items()
        for col, problem in column_set_problems(df.columns, declared[name], exempt.get(name, ()))
    ]
    return spark.createDataFrame(rows, COLUMN_VIOLATION_SCHEMA)


def missing_required(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns absent from the frame, in the given order."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str], stage: str = "input") -> None:
    """Fail when a required column is absent; extra columns are allowed."""
    missing = missing_required(df, required)
    if missing:
        raise ContractError(f"Missing required columns for {stage}: {sorted(missing)}")


def required_column_report(
    spark: SparkSession, stages: Mapping[str, tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """One row per required column absent from a stage's input."""
    rows = [
        (stage, col)
        for stage, (df, required) in stages.items()
        for col in missing_required(df, required)
    ]
    return spark.createDataFrame(rows, MISSING_COLUMN_SCHEMA)


def deal_stage_violations(deals: DataFrame, allowed: Sequence[str] = DEAL_STAGES) -> DataFrame:
    """Rows per offending ``deal_stage`` value, null included; empty when all pass."""
    stage = F.col("deal_stage")
    return (
        deals.filter(stage.isNull() | ~stage.isin(*allowed))
        .groupBy("deal_stage")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def require_valid_stages(deals: DataFrame, allowed: Sequence[str] = DEAL_STAGES) -> None:
    """Fail when a deal stage is null or not allowed."""
    found = deal_stage_violations(deals, allowed).limit(MESSAGE_SAMPLE + 1).collect()
    if any(r["deal_stage"] is None for r in found):
        raise ContractError("deal_stage cannot be missing")
    if found:
        raise ContractError(f"Unexpected deal stages: {sorted(r['deal_stage'] for r in found)}")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """(key_value, rows) for each null key or key held by more than one row."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col(key).isNull() | (F.col("rows") > 1))
        .select(F.col(key).cast("string").alias("key_value"), "rows")
    )


def require_unique_key(df: DataFrame, key: str, table: str = "table") -> None:
    """Fail when a key is null or held by more than one row."""
    found = key_violations(df, key).limit(MESSAGE_SAMPLE + 1).collect()
    if any(r["key_value"] is None for r in found):
        raise ContractError(f"{table}.{key} contains missing values")
    if found:
        sample = sorted(r["key_value"] for r in found)[:MESSAGE_SAMPLE]
        raise ContractError(f"{table}.{key} contains duplicate values: {sample}")


def _missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def rfm_input_violations(features: DataFrame) -> DataFrame:
    """One row: customers, and missing values of the three scoring metrics."""
    types = {f.name: f.dataType for f in features.schema.fields}
    names = {"recency_days": "missing_recency", "order_count": "missing_orders", "total_spend": "missing_spend"}
    aggs = [F.count(F.lit(1)).alias("customers")]
    for c, alias in names.items():
        aggs.append(F.count_if(_missing(F.col(c), types[c])).alias(alias))
    out = features.agg(*aggs)
    return out.withColumn(
        "passed",
        (F.col("missing_recency") == 0) & (F.col("missing_orders") == 0) & (F.col("missing_spend") == 0),
    )


def require_rfm_input(features: DataFrame) -> None:
    """Fail when a scoring metric column is absent or has a missing value."""
    require_columns(features, RFM_INPUT_COLUMNS, "RFM scoring")
    row = rfm_input_violations(features).first()
    if not row["passed"]:
        raise ContractError(
            "RFM values cannot be missing: "
            f"recency {row['missing_recency']}, orders {row['missing_orders']}, spend {row['missing_spend']}"
        )


SCORE_NAMES = ("recency_score", "frequency_score", "monetary_score")


def score_range_violations(scored: DataFrame) -> DataFrame:
    """One row: customers, null score cells, non-null cells outside 1 to 5."""
    nulls = sum((F.col(c).isNull().cast("bigint") for c in SCORE_NAMES), F.lit(0))
    outside = sum(
        ((F.col(c).isNotNull() & ~F.col(c).between(1, 5)).cast("bigint") for c in SCORE_NAMES),
        F.lit(0),
    )
    out = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("null_scores"),
        F.coalesce(F.sum(outside), F.lit(0)).cast("bigint").alias("out_of_range_scores"),
    )
    return out.withColumn("passed", (F.col("null_scores") == 0) & (F.col("out_of_range_scores") == 0))


def require_score_range(scored: DataFrame) -> None:
    """Fail when a score column is absent, null or outside 1 to 5."""
    require_columns(scored, SEGMENT_INPUT_COLUMNS, "segments")
    row = score_range_violations(scored).first()
    if row["null_scores"]:
        raise ContractError("Scores cannot be missing")
    if row["out_of_range_scores"]:
        raise ContractError("Scores must be between 1 and 5")


def unmatched_values(data: DataFrame, reference: DataFrame, column: str, ref_column: str | None = None) -> DataFrame:
    """Distinct non-null values of ``data[column]`` absent from the reference column.

    The data side is reduced to its distinct values (with partial aggregation)
    before the anti join, so a value carried by many rows costs one row.
    """
    ref_column = ref_column or column
    values = data.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    keys = reference.select(F.col(ref_column).alias("value")).distinct()
    return values.join(keys, "value", "left_anti")


def require_references(data: DataFrame, reference: DataFrame, column: str, ref_column: str | None = None) -> None:
    """Fail when a non-null value is absent from the referenced column; quotes a bounded sample."""
    found = unmatched_values(data, reference, column, ref_column).limit(MESSAGE_SAMPLE).collect()
    if found:
        sample = sorted(r["value"] for r in found)
        raise ContractError(f"Unknown values in column {column}: {sample}")
