"""Customers who stop buying, reported while retail lines arrive as a stream.

Each micro-batch appends the times of its purchases, once per customer and minute, and the latest time of
any line, which tells how far the data reach.  The stream keeps no other state, so there is no
point from which on a late purchase would be ignored: the report is read off all times known so far, and a
purchase that arrives late corrects or withdraws what was reported before it.  Batches replayed after a
failure change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.activity import HORIZON_DAYS, raw_purchases
from basketry.schemas import RETAIL_RAW_SCHEMA


def append_purchase_times(batch: DataFrame, times_path: str) -> None:
    """Append each customer's purchase times, and the batch's latest time under no customer."""
    latest = batch.agg(F.max("invoice_date").alias("t")).select(F.lit(None).cast("string").alias("customer_id"), "t")
    raw_purchases(batch).distinct().unionByName(latest).filter("t is not null").write.mode("append").parquet(times_path)


def start_inactivity_stream(
    spark: SparkSession,
    source_dir: str,
    times_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start following the purchases in ``source_dir``; a restart with the same checkpoint goes on where it stopped."""
    reader = spark.readStream.schema(RETAIL_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir).writeStream.foreachBatch(lambda df, _: append_purchase_times(df, times_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def inactive_customers(spark: SparkSession, times_path: str, days: int = HORIZON_DAYS) -> DataFrame:
    """Every time a customer had bought nothing for ``days`` days, as known by now, and when it came back.

    One row per customer and ``last_purchase_at`` before the pause, with ``inactive_from`` and ``returned_at``
    (null if it hasn't).  A pause counts once the data reach its end.
    """
    times = spark.read.schema("customer_id string, t timestamp_ntz").parquet(times_path)
    latest = times.agg(F.max("t")).scalar()
    following = F.lead("t").over(Window.partitionBy("customer_id").orderBy("t"))
    pauses = times.filter("customer_id is not null").distinct().withColumns({
        "returned_at": following, "inactive_from": F.col("t") + F.make_dt_interval(F.lit(days)),
    })
    passed = (F.col("inactive_from") <= latest) & F.coalesce(F.col("returned_at") >= F.col("inactive_from"), F.lit(True))
    return pauses.filter(passed).select("customer_id", F.col("t").alias("last_purchase_at"), "inactive_from", "returned_at")
