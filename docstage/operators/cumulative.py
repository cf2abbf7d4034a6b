"""Running sums that stay distributed when one group is very large.

A plain ``sum(...).over(Window.partitionBy(g).orderBy(o))`` sorts each group in
one task. Here the ordered integer key is cut into blocks: block totals are
aggregated map-side, a window runs over the (few) blocks of each group, and a
second window runs inside each block, so no task holds more than one block of
one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def running_sum(df: DataFrame, groups: list[str], order: str, value: str, out: str,
                block: int = DEFAULT_BLOCK, order_key: Column | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``groups`` whose
    ``order`` is at most this row's (rows must be unique per groups+order).

    ``order_key`` is an integer expression for the order (defaults to the
    ``order`` column itself, which must then be integral).
    """
    key = order_key if order_key is not None else F.col(order)
    d = df.withColumn("_ok", key.cast("long")).withColumn("_blk", F.floor(F.col("_ok") / block))
    blocks = d.groupBy(*groups, "_blk").agg(F.sum(value).alias("_bsum"))
    w_blocks = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*groups, "_blk", F.coalesce(F.sum("_bsum").over(w_blocks), F.lit(0))
                           .alias("_before"))
    w_in = Window.partitionBy(*groups, "_blk").orderBy("_ok").rowsBetween(Window.unboundedPreceding, 0)
    return (
        d.join(before, [*groups, "_blk"])
        .withColumn(out, F.col("_before") + F.sum(value).over(w_in))
        .drop("_ok", "_blk", "_before")
    )
