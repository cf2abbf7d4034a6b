"""Latest versions and version histories of keyed documents.

"Latest" is decided with ``max_by`` in a grouped aggregation, which combines
partially on the map side, so a key seen many times never gathers all its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["fetched_at", "page", "pos", "response_id"]


def latest_per_key(df: DataFrame, key: str, columns: list[str], order: list[str] = ORDER,
                   count_as: str | None = None) -> DataFrame:
    """One row per ``key``: ``columns`` of its greatest row by ``order``
    (optionally with the number of rows as ``count_as``)."""
    aggs = [F.max_by(F.struct(*columns), F.struct(*order)).alias("_v")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_v.{c}").alias(c) for c in columns if c != key],
                      *([count_as] if count_as else []))


def version_runs(df: DataFrame, key: str, compared: list[str], time_col: str,
                 order: list[str] = ORDER) -> DataFrame:
    """Merge consecutive rows of a key whose ``compared`` columns are all
    equal (NULLs equal); keeps the first row of each run of equal rows, with
    ``valid_to`` the next version's ``time_col``.

    Rows per key are bounded by the number of listings that carry the key.
    """
    w = Window.partitionBy(key).orderBy(*order)
    cur = F.struct(*compared)
    d = df.withColumn("_prev", F.lag(cur).over(w)).withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
    starts = d.filter(F.col("_first") | ~F.col("_prev").eqNullSafe(cur)).drop("_prev", "_first")
    w2 = Window.partitionBy(key).orderBy(*order)
    return starts.withColumn("valid_to", F.lead(time_col).over(w2))
