"""Joins between ranges and the whole numbers within them, and the next value of a
key in order, for data in which one key or one range may hold most rows.

A range is cut into aligned blocks: at level k, a block holds the 2^k numbers that
agree in all but their last k bits. The pieces of a range don't overlap, and there
are at most two of each level, so a number meets each range around it exactly once
in an equi-join on (level, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstage.sources.broadcast import materialize


def range_blocks(first: Column, last: Column) -> Column:
    """The aligned blocks, as structs (level, block), that together are ``first`` to ``last``
    inclusive; an empty array when last < first."""
    first, end = first.cast("long"), last.cast("long") + 1
    half = lambda x, k: F.call_function("shiftright", x, k)

    def pieces(k):
        low, high = -half(-first, k), half(end, k)  # the whole blocks of this level are low to high - 1
        odd = low.bitwiseAND(F.lit(1)) == 1
        rest = low + F.when(odd, 1).otherwise(0)
        piece = lambda when, block: F.when(when, F.struct(k.alias("level"), block.alias("block")))
        return F.array(piece((low < high) & odd, low), piece((rest < high) & (high.bitwiseAND(F.lit(1)) == 1), high - 1))

    levels = F.sequence(F.lit(0), F.length(F.bin(end - first)))
    return F.when(first < end, F.array_compact(F.flatten(F.transform(levels, pieces)))).otherwise(F.array().cast(
        "array<struct<level:int,block:bigint>>"))


def blocks_around(value: Column, top: int) -> Column:
    """The blocks that hold ``value``, one of each level up to ``top``."""
    value = value.cast("long")
    return F.transform(F.sequence(F.lit(0), F.lit(top)), lambda k: F.struct(
        k.alias("level"), F.call_function("shiftright", value, k).alias("block")))


def with_next(rows: DataFrame, key: str, value: str, carried: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` for each of ``carried``: its value in the row of the same ``key``
    that follows by ``value`` (NULL in the last). Pairs of key and value must be distinct.

    Rows are cut into ranges of about equal size, so a key may span many tasks. The end of
    one range is tied to the begin of the next by a summary with one row per key and range.
    """
    cut = materialize(rows.repartitionByRange(key, value).withColumn("_part", F.spark_partition_id()), "ranges")
    order = F.struct(*carried)
    begins = cut.groupBy(key, "_part").agg(F.min_by(order, value).alias("_begin"))
    following = materialize(begins.select(key, "_part", F.lead("_begin").over(Window.partitionBy(key).orderBy("_part")).alias("_following")), "range-ends")
    inside = cut.withColumn("_next", F.lead(order).over(Window.partitionBy(key, "_part").orderBy(value)))
    tied = inside.join(following, [key, "_part"]).withColumn("_next", F.coalesce("_next", "_following"))
    return tied.select(*rows.columns, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in carried])
