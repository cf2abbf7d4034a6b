"""Mixing sources to target weights without sorting documents.

Every document has a fixed hash. A source's words are summed by ranges of that
hash; the range in which the running sum passes the source's budget is split
again, and only it. What remains is one threshold per source, and documents are
taken by comparing their hash with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstage.llm.columns import free_names, quoted, size_of_words, table_path, written

BITS = 10
LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets of sources from their sizes (source, source_size).

    Sources in code point order, NULL last, get ``weights`` in turn and divide
    ``share`` times all words by weight. None gets more than ``most`` times its
    own size; what it can't take goes to the others by weight. One narrow row
    per source is held in one task.
    """
    everyone = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(most))
    by_fill = Window.orderBy("fill", "turn")
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    return (
        sizes.withColumn("turn", F.row_number().over(everyone) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("fill", cap / F.col("weight"))
        # If the sources that fill up first are full, the others get this many words per unit of weight.
        .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(share))
                              - F.coalesce(F.sum(cap).over(filled), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "turn", "level"))).over(every)["level"])
        .select("source", "source_size",
                F.when(F.col("level").isNull(), cap).otherwise(F.least(cap, F.col("level") * F.col("weight"))).alias("target"))
    )


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the number of whole repeats and the hash threshold under which
    documents are taken once more."""
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("repeats", full.cast("long")).withColumn(
        "room", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("edge", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        shift = BITS * LEVELS - BITS * level
        edge = state.select(F.col("source").alias("s"), "edge", "room")
        ranges = (
            rows.join(edge, F.col("source").eqNullSafe(F.col("s"))
                      & (F.shiftright("place", shift + BITS) == F.col("edge")))
            .groupBy("s", "room", F.shiftright("place", shift).alias("at")).agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(Window.partitionBy("s").orderBy("at")))
        )
        passed = F.struct("at", (F.col("room") - F.col("upto") + F.col("words")).alias("room"), "words")
        found = ranges.groupBy("s").agg(
            F.min(F.when(F.col("upto") > F.col("room"), passed)).alias("hit"), F.max("at").alias("end"))
        # Without a range that passes the budget, all ranges are taken.
        state = state.drop("edge", "room").join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "repeats",
            F.coalesce("hit.at", F.col("end") + 1, F.lit(0)).alias("edge"), F.coalesce("hit.room", F.lit(0.0)).alias("room"),
            F.col("hit.words").alias("words"))
        state = written(state, "mix-threshold")
    nearer = (F.col("words").isNotNull() & (F.col("room") * 2 >= F.col("words"))).cast("long")
    return state.select("source", "source_size", "target", "repeats", (F.col("edge") + nearer).alias("edge"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 17, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """How often each document enters a mix whose sources have given weights.

    Returns the columns of ``docs`` with ``size`` (words; 0 for NULL), ``source_size``,
    ``target`` (words the source should give) and ``copies`` (0 to ``most``);
    names already in use get a leading underscore. Choices depend only on the
    seed, the id and the text, so reruns agree and equal rows are treated
    alike. NULL is a source of its own, the last one. An empty table stays empty.
    """
    size, total, target, copies, place, key, repeats, edge = free_names(
        docs, "size", "source_size", "target", "copies", "mix_place", "mix_source", "mix_repeats", "mix_edge")
    spot = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(quoted(doc_id)), F.col(quoted(text))), 64 - BITS * LEVELS)
    rows = written(docs.select(F.col(quoted(source)).alias("source"), spot.alias("place"),
                               size_of_words(F.col(quoted(text))).alias("size")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    chosen = _thresholds(rows, source_targets(sizes, weights, share, most)).toDF(key, total, target, repeats, edge)
    return (
        docs.withColumn(size, size_of_words(F.col(quoted(text)))).withColumn(place, spot)
        .join(chosen, F.col(quoted(source)).eqNullSafe(F.col(key)))
        .withColumn(copies, F.least(F.lit(most), F.col(repeats) + (F.col(place) < F.col(edge)).cast("long")).cast("int"))
        .select(*[docs[quoted(c)] for c in docs.columns], size, total, target, copies)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
