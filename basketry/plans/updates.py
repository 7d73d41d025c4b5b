"""Upkeep of stored transactions, customer features and scores, one delivery of retail lines at a time.

A store is a folder.  Every delivery, the first included, adds a run folder to it with the lines that
the store lacked and with whole tables of features, scores and segments.  A row in the store's
log comes last and makes the run count, so a delivery that fails a check, or a job that dies,
leaves every table as it was.

An exact copy counts once, at the position first in source order.  If a delivery brings that position
for a line stored earlier, the line is stored again, and reading keeps the first one.  Tables therefore
depend neither on how lines were split into deliveries nor on their order, and a delivery applied
twice changes nothing.  Apply one delivery at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketry.functions import midnight
from basketry.operators import transactions as tx
from basketry.operators.features import DEFAULT_SNAPSHOT, customer_features
from basketry.plans.customers import build_scoring_tables
from basketry.schemas import FEATURE_COLUMNS, PROVENANCE_COLUMNS, SCORED_COLUMNS, TRANSACTION_COLUMNS, TRANSACTIONS_SCHEMA
from basketry.session import materialize
from basketry.sources.parquet import read_back, write_table

LINE_COLUMNS = (*TRANSACTION_COLUMNS, *PROVENANCE_COLUMNS)
_LOG = "number bigint, run string, snapshot date, received_lines bigint, new_lines bigint, removed_copies bigint"


def begin_store(spark: SparkSession, store: str) -> None:
    """Make an empty store in a new folder."""
    spark.createDataFrame([], _LOG).write.parquet(f"{store}/deliveries")


def deliveries(spark: SparkSession, store: str) -> DataFrame:
    """What every delivery so far brought: lines received, new lines, copies removed."""
    return spark.read.schema(_LOG).parquet(f"{store}/deliveries")


def _latest(spark: SparkSession, store: str) -> Row | None:
    return deliveries(spark, store).orderBy(F.desc("number")).first()


def _stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """All stored lines with their ``line_hash``; one that got an earlier position is there again, not ``is_new``."""
    fields = [TRANSACTIONS_SCHEMA[c] for c in LINE_COLUMNS]
    schema = ", ".join(["line_hash bigint", *[f"{f.name} {f.dataType.simpleString()}" for f in fields], "is_new boolean"])
    runs = [r.run for r in deliveries(spark, store).select("run").collect()]
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{store}/{run}/lines" for run in runs])


def _flagged(lines: DataFrame) -> DataFrame:
    """Transactions from stored lines.  Only those stored again have copies, so all others needn't move."""
    again = materialize(lines.filter("not is_new").select("line_hash").distinct(), "lines-stored-again")
    once = lines.join(again, "line_hash", "left_anti").select(*LINE_COLUMNS)
    copies = lines.join(again, "line_hash", "left_semi").select(*LINE_COLUMNS)
    return tx.add_line_flags(once.unionByName(tx.remove_exact_copies(copies)))


def stored_transactions(spark: SparkSession, store: str) -> DataFrame:
    """The transactions of all deliveries so far."""
    return _flagged(_stored_lines(spark, store)).select(*TRANSACTIONS_SCHEMA.fieldNames())


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """``customer_features``, ``customer_scoring`` or ``segment_summary`` as of the latest delivery."""
    latest = _latest(spark, store)
    if latest is None:
        raise ValueError(f"no delivery has been applied to {store} yet")
    return spark.read.parquet(f"{store}/{latest.run}/{name}")


def missing_lines(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Lines of a delivery without copies that the store lacks (``is_new``) or holds at a later position only.

    Only lines whose hash is on both sides are compared column by column; all others are new and needn't move.
    """
    shared = materialize(delivered.select("line_hash").join(stored.select("line_hash"), "line_hash", "left_semi").distinct(), "shared-hashes")
    known = stored.join(shared, "line_hash", "left_semi").drop("is_new").withColumn("_stored", F.lit(True))
    both = delivered.join(shared, "line_hash", "left_semi").withColumn("_stored", F.lit(False)).unionByName(known)
    position = F.struct(*PROVENANCE_COLUMNS)
    found = both.repartition("line_hash").groupBy("line_hash", *TRANSACTION_COLUMNS).agg(
        F.min(position).alias("_first"), F.min(F.when(F.col("_stored"), position)).alias("_known")
    )
    is_new = F.col("_known").isNull()
    moved = found.filter(is_new | (F.col("_first") < F.col("_known"))).select(
        "line_hash", *TRANSACTION_COLUMNS, *[F.col(f"_first.{c}").alias(c) for c in PROVENANCE_COLUMNS], is_new.alias("is_new")
    )
    return delivered.join(shared, "line_hash", "left_anti").withColumn("is_new", F.lit(True)).unionByName(moved)


def apply_delivery(spark: SparkSession, raw: DataFrame, store: str, snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Bring the store up to date with a delivery of raw lines; returns the scored customers.

    Features are computed anew only for customers with new or moved lines, and for those with lines between
    the last snapshot and this one.  For all others just the days since their purchases change.
    Scores rank customers among each other, so they are computed for everyone, from the features.
    """
    day = dt.date.fromisoformat(str(snapshot))
    latest = _latest(spark, store)
    run = f"runs/{uuid.uuid4().hex}"
    delivered, received = tx.distinct_lines(tx.rename_retail_columns(raw).select(*LINE_COLUMNS))
    delivered = materialize(delivered.withColumn("line_hash", tx.line_hash(delivered)), "delivered-lines")
    stored = _stored_lines(spark, store)
    write_table(missing_lines(stored, delivered), f"{store}/{run}/lines")
    missing = read_back(spark, f"{store}/{run}/lines")

    # New lines are counted per customer on the way, those without one too; null joins nothing below.
    touched = missing.select("customer_id", "is_new")
    if latest:
        between = [midnight(d) for d in sorted((latest.snapshot, day))]
        passed = stored.filter((F.col("invoice_date") >= between[0]) & (F.col("invoice_date") < between[1]))
        touched = touched.unionByName(passed.select("customer_id", F.lit(False).alias("is_new")))
    touched = materialize(touched.groupBy("customer_id").agg(F.count_if("is_new").alias("new_lines")), "touched-customers")
    lines = stored.unionByName(missing).join(touched, "customer_id", "left_semi")
    features = customer_features(_flagged(lines), day)
    if latest:
        passed_days = (day - latest.snapshot).days
        others = stored_table(spark, store, "customer_features").join(touched, "customer_id", "left_anti")
        features = features.unionByName(others.withColumns({
            "snapshot_date": midnight(day),
            "recency_days": F.col("recency_days") + passed_days,
            "tenure_days": F.col("tenure_days") + passed_days,
        }))
    write_table(features, f"{store}/{run}/customer_features")
    features = read_back(spark, f"{store}/{run}/customer_features", FEATURE_COLUMNS)
    build_scoring_tables(spark, features, f"{store}/{run}/customer_scoring", f"{store}/{run}/segment_summary")

    new = touched.agg(F.sum("new_lines")).first()[0] or 0
    row = (latest.number + 1 if latest else 1, run, day, received, new, received - new)
    spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(f"{store}/deliveries")
    return stored_table(spark, store, "customer_scoring").select(*SCORED_COLUMNS)
