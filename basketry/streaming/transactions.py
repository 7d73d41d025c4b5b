"""Streaming ingestion of raw retail lines into the transactions table.

Lines arrive as Parquet files in any order and batch split.  Each micro-batch is
typed, reduced to distinct lines and appended; nothing stored is rewritten, so
a batch writes as much as it brings.  ``read_transactions`` keeps, per distinct
line, the copy first in source order.  That makes the table the same however
often a line was appended: by copies in several batches, by a batch replayed after
a failure, or by a stream started anew on the same folder.

``compact_transactions`` writes the kept lines to a new table folder, from which a
restarted stream can go on when many appended copies make reading slow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketry.operators import transactions as tx
from basketry.schemas import RETAIL_RAW_SCHEMA, TRANSACTIONS_SCHEMA

LINE_COLUMNS = [c for c in TRANSACTIONS_SCHEMA.fieldNames() if c not in tx.FLAG_NAMES]


def _stored_lines(spark: SparkSession, table_path: str) -> DataFrame:
    return tx.remove_exact_copies(spark.read.parquet(f"{table_path}/lines").select(*LINE_COLUMNS))


def read_transactions(spark: SparkSession, table_path: str) -> DataFrame:
    """The transactions table: distinct lines with their flags."""
    return tx.add_line_flags(_stored_lines(spark, table_path)).select(*TRANSACTIONS_SCHEMA.fieldNames())


def compact_transactions(spark: SparkSession, table_path: str, new_table_path: str) -> None:
    """Write the distinct lines of a table to a new one; the old table stays as it is."""
    _stored_lines(spark, table_path).write.parquet(f"{new_table_path}/lines")


def append_batch(batch: DataFrame, table_path: str) -> None:
    """Type one micro-batch of raw lines and append its distinct lines."""
    lines = tx.remove_exact_copies(tx.cast_retail_types(tx.rename_retail_columns(batch)))
    lines.select(*LINE_COLUMNS).write.mode("append").parquet(f"{table_path}/lines")


def start_transactions_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting ``source_dir`` into the table at ``table_path``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    reader = spark.readStream.schema(RETAIL_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir).writeStream.foreachBatch(lambda df, _: append_batch(df, table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
