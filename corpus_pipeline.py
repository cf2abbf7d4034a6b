"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
return the columns of ``docs``. ``run`` writes what each stage returns to the shared
scratch folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.llm.columns import free_names, quoted, table_path, written
from docstage.llm.line_dedup import drop_shared_lines
from docstage.llm.packing import pack_documents
from docstage.llm.repetition import judge_repetition
from docstage.llm.shingle_join import one_of_each_class
from docstage.llm.source_mix import mix_sources


def _columns_of(out: DataFrame, docs: DataFrame) -> DataFrame:
    return out.select(*[quoted(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    kept, = free_names(docs, "kept")
    return _columns_of(judge_repetition(docs).filter(kept), docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many documents share from all but one of them."""
    return _columns_of(drop_shared_lines(docs), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of least id of each class of near duplicates."""
    return one_of_each_class(docs)


def weigh_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat documents until sources have their target sizes."""
    copies, = free_names(docs, "copies")
    turn, = free_names(docs, "turn")
    return _columns_of(mix_sources(docs).withColumn(turn, F.explode(F.array_repeat(F.lit(0), F.col(copies)))), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", weigh_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
