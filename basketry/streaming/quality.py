"""Raw-line quality counters kept current while lines arrive as a stream.

Each micro-batch appends one narrow row per line: its position, a 128-bit hash of
its business columns and what the counters need.  The stream keeps no state and
reads each batch once.  ``current_counters`` counts every position once, so
copies of a batch, from a replay after a failure or from a stream started anew on
the same folder, change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.functions import cancellation_flag, nan_to_null
from basketry.schemas import PROVENANCE_COLUMNS, RETAIL_RAW_COLUMNS, RETAIL_RAW_SCHEMA


def append_line_digests(batch: DataFrame, counters_path: str) -> None:
    """Append the digest of every line of one micro-batch."""
    # Adding 0.0 makes -0.0 equal to 0.0, as in grouping.
    business = [F.col(c) + F.lit(0.0) if isinstance(batch.schema[c].dataType, T.DoubleType) else F.col(c)
                for c in RETAIL_RAW_COLUMNS]
    # A hash skips nulls, so which columns are null is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in RETAIL_RAW_COLUMNS])
    batch.select(
        *PROVENANCE_COLUMNS,
        F.xxhash64(nulls, *business).alias("line_hash"), F.xxhash64(*reversed(business), nulls).alias("line_hash_2"),
        F.when(cancellation_flag("invoice"), F.col("invoice")).alias("cancelled_invoice"),
        F.coalesce(F.col("quantity") <= 0, F.lit(False)).alias("nonpositive_quantity"),
        F.coalesce(nan_to_null("price") <= 0, F.lit(False)).alias("nonpositive_price"),
    ).write.mode("append").parquet(counters_path)


def start_quality_stream(
    spark: SparkSession,
    source_dir: str,
    counters_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the quality counters of the lines in ``source_dir``."""
    reader = spark.readStream.schema(RETAIL_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir).writeStream.foreachBatch(lambda df, _: append_line_digests(df, counters_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counters(spark: SparkSession, counters_path: str) -> DataFrame:
    """The quality counters over every line that has arrived so far."""
    digests = spark.read.parquet(counters_path).distinct()
    lines = digests.groupBy("line_hash", "line_hash_2", "cancelled_invoice", "nonpositive_quantity", "nonpositive_price").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("bigint")

    return lines.agg(
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("excess_copies"),
        rows_where(F.col("cancelled_invoice").isNotNull()).alias("cancellation_rows"),
        F.count_distinct("cancelled_invoice").cast("bigint").alias("cancelled_invoices"),
        rows_where(F.col("nonpositive_quantity")).alias("nonpositive_quantity_rows"),
        rows_where(F.col("nonpositive_price")).alias("nonpositive_price_rows"),
    )
