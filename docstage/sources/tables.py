"""Readers for the staging tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docstage import schemas
from docstage.session import table_path


def read_staging(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` under the table's declared schema."""
    return spark.read.schema(schemas.STAGING[table]).parquet(table_path(folder, table))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read any landed table of ``folder`` as stored."""
    return spark.read.parquet(table_path(folder, table))
