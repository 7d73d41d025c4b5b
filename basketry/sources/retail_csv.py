"""Retail lines delivered as CSV text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.schemas import RETAIL_RAW_SCHEMA
from basketry.sources.text_fields import known_text, typed_text


def read_retail_csv(spark: SparkSession, folder: str, date_format: str = "yyyy-MM-dd HH:mm:ss", missing: Sequence[str] = (),
                    schema: T.StructType = RETAIL_RAW_SCHEMA) -> DataFrame:
    """All CSV files in ``folder`` and its subfolders as rows of ``schema``.

    Every file has the schema's column names as its header, in this order; another header
    fails the job, as does a date that doesn't fit ``date_format`` (a Spark datetime pattern) or a
    number that can't be read.  Quotes in a quoted field are doubled, and it may hold line
    breaks, so each file is read by one task.  A field that is empty or equals one of the
    ``missing`` words is null; other text stays as it is.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = spark.read.schema(text).csv(
        folder, header=True, enforceSchema=False, mode="FAILFAST", multiLine=True, quote='"', escape='"', recursiveFileLookup=True,
    )
    return rows.select(*[typed_text(known_text(f.name, missing), f, date_format).alias(f.name) for f in schema.fields])
