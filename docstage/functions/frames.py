"""The value rules as DataFrame -> DataFrame jobs over named columns.

Each job rewrites the named columns in place with the matching expression
of ``cleaning``, ``values`` or ``dates``; use them with ``DataFrame.transform``.
Columns may be VARIANT or text; a text value counts as a JSON string, so "12"
is not a number and "false" is truthy. Only the documents that ``extract_paths``
and ``count_elements`` look into are parsed when they are text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType, VariantType

from docstage.functions import cleaning as C
from docstage.functions import dates as D
from docstage.functions import values as V


def _variant(df: DataFrame, name: str) -> Column:
    """The column as VARIANT values."""
    return F.col(name) if isinstance(df.schema[name].dataType, VariantType) else F.col(name).cast(VariantType())


def _document(df: DataFrame, name: str) -> Column:
    """The column as VARIANT documents, parsed from text if need be."""
    return V.parse(F.col(name)) if isinstance(df.schema[name].dataType, StringType) else F.col(name)


def _rewrite(df: DataFrame, cols: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    cols = list(cols)
    return df.withColumns({c: fn(_variant(df, c)) for c in cols})


def extract_paths(df: DataFrame, source: str, paths: dict[str, str]) -> DataFrame:
    """Add one VARIANT column per JSON path of ``source`` (NULL on a missing
    key, an index out of range or a wrong container)."""
    v = _document(df, source)
    return df.withColumns({name: V.at(v, path) for name, path in paths.items()})


def first_truthy(df: DataFrame, out: str, first: str, second: str) -> DataFrame:
    """``out`` = ``first`` if truthy, else ``second`` as it is, as text."""
    return df.withColumn(out, V.text(V.first_truthy(_variant(df, first), _variant(df, second))))


def default_if_missing(df: DataFrame, cols: Iterable[str], default: str = "") -> DataFrame:
    return _rewrite(df, cols, lambda v: C.default_if_missing(v, default))


def fill_measures(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return _rewrite(df, cols, C.measure_or_zero)


def numeric_or_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return _rewrite(df, cols, C.number_or_zero)


def join_name_parts(df: DataFrame, col: str) -> DataFrame:
    return _rewrite(df, [col], C.join_name_parts)


def count_elements(df: DataFrame, out: str, source: str, path: str = "$") -> DataFrame:
    arr = V.as_array(_document(df, source), path)
    return df.withColumn(out, F.coalesce(F.array_size(arr), F.lit(0)).cast("bigint"))


def to_money(df: DataFrame, cols: Iterable[str], default: float | None = 0.0) -> DataFrame:
    return _rewrite(df, cols, lambda v: C.to_money(v, default))


def to_int(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return _rewrite(df, cols, C.to_int)


def to_bit(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return _rewrite(df, cols, C.to_bit)


def to_flag(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return _rewrite(df, cols, C.to_flag)


def to_day(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Text columns become days by the strict first-ten-characters rule;
    timestamp and date columns pass through unchanged."""
    out = {}
    for c in cols:
        t = df.schema[c].dataType
        if isinstance(t, (TimestampType, TimestampNTZType, DateType)):
            continue
        text = V.text(F.col(c)) if isinstance(t, VariantType) else F.col(c).cast("string")
        out[c] = D.parse_day(text)
    return df.withColumns(out) if out else df


def key_to_string(df: DataFrame, key: str) -> DataFrame:
    """The key as text, so 7 and "7" match; not trimmed."""
    t = df.schema[key].dataType
    return df.withColumn(key, V.text(F.col(key)) if isinstance(t, VariantType) else F.col(key).cast("string"))


def fill_blank_key(df: DataFrame, key: str, default: str = "0") -> DataFrame:
    return df.withColumn(key, C.blank_to_default(F.col(key).cast("string"), default))


def surrogate_key(df: DataFrame, key: str, identity_cols: list[str]) -> DataFrame:
    """Trimmed key; a NULL or blank key gets an id hashed from ``identity_cols``."""
    t = C.trim_unicode(F.col(key).cast("string"))
    gen = C.uuid_from(*[F.col(c) for c in identity_cols])
    return df.withColumn(key, F.when(t.isNull() | (t == ""), gen).otherwise(t))


nan_to_null = C.nan_to_null
