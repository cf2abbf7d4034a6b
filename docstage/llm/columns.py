"""Small helpers for operators that add columns to tables they do not own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstage.session import checkpoint_root, scratch_path, table_path

__all__ = ["checkpoint_root", "free_names", "quoted", "same_row", "scratch_path", "table_path", "written"]


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Working column names based on ``names`` that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        out.append(name)
    return out


def same_row(left: DataFrame, left_id: str, right: DataFrame, right_id: str) -> Column:
    """Join condition on ids that also matches NULL with NULL."""
    return left[quoted(left_id)].eqNullSafe(right[quoted(right_id)])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared scratch folder and read back, so
    later steps neither repeat its work nor lose it with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def size_of_words(text: Column) -> Column:
    """Number of words (runs of characters other than ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
