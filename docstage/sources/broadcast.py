"""Joins against a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we broadcast for the narrow key tables of the page log.
BROADCAST_ROW_LIMIT = 2_000_000


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table under the shared
    checkpoint folder and reading it back (one job; a reliable RDD
    checkpoint would compute the lineage twice). The written table survives
    lost executors and gives adaptive execution exact sizes."""
    from docstage.session import scratch_path

    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame, kinds: list[str], kind_col: str = "kind", name: str = "stage"):
    """Materialize ``df`` and, in the same job, count its rows per ``kind``."""
    from pyspark.sql import Observation

    obs = Observation()
    counted = df.observe(obs, *[F.count_if(F.col(kind_col) == k).alias(k) for k in kinds])
    out = materialize(counted, name)
    return out, {k: int(obs.get[k]) for k in kinds}


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row
    count (``rows``, or counted here) is within ``limit``; otherwise a
    shuffle join is planned.

    ``small`` should already be materialized (see ``materialize``) so that
    counting does not recompute it.
    """
    n = small.count() if rows is None else rows
    if n <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
