"""Running sums within keys, spread over many tasks even when one key is huge.

A window partitioned by the key alone sends every row of a key to one task,
and a single customer or product can hold a large share of all lines.  This
scan instead range-partitions rows on (key, order) into ``num_chunks``
contiguous chunks, so a hot key is split across many tasks:

1. ``repartitionByRange`` on the key and order, tag each row with its chunk,
   and write the rows as a table in the shared checkpoint folder, so chunk
   membership is fixed for every later read, even if tasks are retried.
2. Scan each (chunk, key) slice with an ordinary window.
3. Only a key found in two or more chunks needs a carry from earlier chunks,
   and each chunk boundary cuts at most one key, so at most ``num_chunks - 1``
   keys span chunks.  Their slice totals form a table of fewer than
   ``2 * num_chunks`` rows, which is broadcast (its size is bounded by the
   chunk count, not the data) and added to the local results.

The scan tracks one measure ``m``: the inclusive running sum, and optionally
the running peak of the exclusive running sum (starting at 0), which is what
last-in-first-out netting needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import run_folder

CHUNK = "_scan_chunk"


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = left[CHUNK] == right[f"{prefix}{CHUNK}"]
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"{prefix}{k}"])
    return cond


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    measure: str,
    running_sum: str,
    running_peak: str | None = None,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add the running sum (and optionally the running peak) of ``measure``.

    ``order`` lists sort expressions (with direction and null placement) that
    order the rows within a key; it should make rows unique within a key so
    the result does not depend on tie order.  ``num_chunks`` fixes the number
    of range partitions; by default Spark sizes them.
    """
    spark = df.sparkSession
    key_cols = list(keys)
    range_order = [F.col(k).asc_nulls_first() for k in key_cols] + list(order)
    # Written once as a table in the shared checkpoint folder: chunk ids are then
    # fixed for every later read, and branches that need only the keys read only
    # those columns.
    path = run_folder(spark, "scan")
    # Without an explicit count the range exchange starts from the session's
    # partition count and adaptive execution merges adjacent small ranges toward
    # the advisory partition size; merged ranges stay contiguous, so chunks do too.
    spread = df.repartitionByRange(num_chunks, *range_order) if num_chunks else df.repartitionByRange(*range_order)
    tagged = spread.withColumn(CHUNK, F.spark_partition_id())
    tagged.write.parquet(path)
    ranged = spark.read.schema(tagged.schema).parquet(path)

    frame = (
        Window.partitionBy(CHUNK, *key_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    m = F.col(measure)

    def local(d: DataFrame) -> DataFrame:
        d = d.withColumn(running_sum, F.sum(m).over(frame))
        if running_peak:
            d = d.withColumn(running_peak, F.max(F.col(running_sum) - m).over(frame))
        return d

    # A key continues across a chunk boundary only if it appears in two chunks; at most
    # num_chunks - 1 keys can, since each boundary cuts at most one key.  Both steps are
    # hash aggregations over distinct (chunk, key) pairs, not over rows.
    spanning = (
        ranged.select(CHUNK, *key_cols).distinct()
        .groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_chunks"))
        .filter(F.col("_chunks") > 1)
        .select(*[F.col(k).alias(f"e{k}") for k in key_cols])
    )
    span_cond = F.lit(True)
    for k in key_cols:
        span_cond = span_cond & ranged[k].eqNullSafe(spanning[f"e{k}"])
    edge_rows = ranged.join(F.broadcast(spanning), span_cond, "left_semi")
    slices = local(edge_rows).groupBy(CHUNK, *key_cols).agg(
        F.sum(m).alias("_slice_sum"),
        *([F.max(running_peak).alias("_slice_peak")] if running_peak else []),
    )
    before = Window.partitionBy(*key_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carries = slices.withColumn("_offset", F.coalesce(F.sum("_slice_sum").over(before), F.lit(0)))
    if running_peak:
        carries = carries.withColumn("_peak_at", F.col("_offset") + F.col("_slice_peak")).withColumn(
            "_carry_peak", F.max("_peak_at").over(before)
        )
    carries = carries.withColumn("_prior", F.count(F.lit(1)).over(before))
    carries = carries.filter(F.col("_prior") > 0).select(
        F.col(CHUNK).alias(f"c{CHUNK}"),
        *[F.col(k).alias(f"c{k}") for k in key_cols],
        F.col("_offset").alias("_carry_sum"),
        *([F.col("_carry_peak")] if running_peak else []),
    )

    scanned = local(ranged)
    joined = scanned.join(F.broadcast(carries), _null_safe_keys(scanned, carries, key_cols, "c"), "left")
    offset = F.coalesce(F.col("_carry_sum"), F.lit(0))
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col(running_sum) + offset).alias(running_sum))
    if running_peak:
        out_cols.append(F.greatest(F.col(running_peak) + offset, F.col("_carry_peak")).alias(running_peak))
    return joined.select(*out_cols)
