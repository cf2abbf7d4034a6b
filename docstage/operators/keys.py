"""Key checks against a staging table: stored keys and new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored_keys(target: DataFrame, key: str) -> DataFrame:
    """Distinct stored key values as exact text (case and spaces matter)."""
    return target.select(F.col(key).cast("string").alias(key)).filter(F.col(key).isNotNull()).distinct()


def new_rows_only(batch: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key is not among ``keys`` (hash anti-join on the
    untrimmed, case-sensitive text). Duplicates inside the batch all pass."""
    return batch.join(keys, key, "left_anti")


def first_batch_rows(rows: DataFrame, key: str, batch_order: str) -> DataFrame:
    """Rows of each key from the first batch (least ``batch_order``) that
    holds it; every row of that batch passes, later batches are ignored.

    The first batch is found with a grouped ``min`` (combined map-side) and
    joined back on the key, so the rows of a key are neither sorted nor collected.
    """
    first = rows.groupBy(key).agg(F.min(batch_order).alias("_first"))
    return rows.join(first, key).filter(F.col(batch_order) == F.col("_first")).drop("_first")
