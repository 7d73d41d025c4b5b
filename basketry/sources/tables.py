"""Reading the raw tables of a folder, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.operators.contracts import require_exact_columns
from basketry.schemas import (
    CRM_SCHEMAS,
    PROVENANCE_COLUMNS,
    RETAIL_RAW_COLUMNS,
    RETAIL_RAW_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of a named table in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, declared, exempt=(), table="table"
) -> DataFrame:
    """Read with a declared schema after checking the stored column set.

    The check reads only the file footer.  When the stored types are the
    declared ones the table is read with the declared schema; a column stored
    with another type is read as stored, and the strict casts that follow
    convert it or fail the job.
    """
    stored = spark.read.parquet(path)
    require_exact_columns(stored, declared, exempt, table)
    fields = [f for f in schema.fields if f.name in stored.columns]
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    if all(stored_types[f.name] == f.dataType for f in fields):
        return spark.read.schema(T.StructType(fields)).parquet(path)
    return stored.select(*[f.name for f in fields])


def read_retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw retail lines with the declared schema; fails on missing or unexpected columns."""
    return read_declared(
        spark, table_path(folder, "retail_lines"), RETAIL_RAW_SCHEMA,
        RETAIL_RAW_COLUMNS, PROVENANCE_COLUMNS, "retail_lines",
    )


def read_crm_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw CRM table with its declared schema; fails on a different column set."""
    schema = CRM_SCHEMAS[name]
    return read_declared(spark, table_path(folder, name), schema, schema.fieldNames(), (), name)
