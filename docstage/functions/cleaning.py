"""Value coercions of the staging rules, as native column expressions.

Each function maps a VARIANT (or string) column to the typed staging value.
The rules follow the loader the staging tables were designed for; the truth
tables are exercised in ``tests/test_cleaning.py``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docstage.functions import values as V

# Strings Python's float() reads as numbers (without digit underscores).
NUMERIC_TEXT = r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
# Strings Python's int() reads as integers (without digit underscores).
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
# Unicode white space as Python's str.strip() removes it.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def trim_unicode(s: Column) -> Column:
    """Strip Unicode white space (tabs, U+3000, ...) at both ends."""
    return F.regexp_replace(s, EDGE_SPACE, "")


def round_money(x: Column) -> Column:
    """Round a double to 2 places from its exact binary value, half to even.

    ``round``/``bround`` work on the decimal rendering (2.675 -> 2.68); the
    formatter rounds the binary value (2.675 -> 2.67), as Python's round()
    does. Infinite values give NULL.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").try_cast("double")


def _loose_double(v: Column) -> Column:
    """Numbers, booleans and numeric strings as double; other values NULL."""
    s = V.text(v)
    from_string = F.when(
        V.is_string(v) & s.rlike(NUMERIC_TEXT), F.trim(s).try_cast("double")
    )
    return F.when(V.is_number(v) | V.is_boolean(v), V.as_double(v)).otherwise(from_string)


def to_money(v: Column, default: float | None = 0.0) -> Column:
    """Money value rounded to 2 places.

    A number, boolean or numeric string is rounded; missing, null, "", junk
    strings, arrays and objects give ``default``; a NaN ("nan") gives NULL.
    """
    x = _loose_double(v)
    return (
        F.when(x.isNull(), F.lit(default).cast("double"))
        .when(F.isnan(x), F.lit(None).cast("double"))
        .otherwise(round_money(x))
    )


def to_int(v: Column) -> Column:
    """Integer value: numbers truncate toward zero, integer strings parse,
    booleans give 1/0, anything else (fractions in text, junk) is NULL."""
    s = V.text(v)
    from_string = F.when(V.is_string(v) & s.rlike(INTEGER_TEXT), F.trim(s).try_cast("bigint"))
    return F.when(
        V.is_number(v) | V.is_boolean(v), F.try_variant_get(v, "$", "bigint")
    ).otherwise(from_string)


def to_bit(v: Column) -> Column:
    """1 for truthy, 0 for falsy, NULL when the value is missing or null."""
    return F.when(~V.is_missing_or_null(v), V.truthy(v).cast("int"))


def to_flag(v: Column) -> Column:
    """Two-valued truthiness: missing and null are false."""
    return V.truthy(v)


def boolean_or_null(v: Column) -> Column:
    """A JSON boolean as is; any other value gives NULL."""
    return F.when(V.is_boolean(v), F.try_variant_get(v, "$", "boolean"))


def number_or_zero(v: Column) -> Column:
    """A JSON number as is (unrounded), true as 1.0; anything else 0.0,
    including numeric strings such as "12"."""
    return (
        F.when(V.is_number(v), V.as_double(v))
        .when(V.is_boolean(v), V.as_double(v))
        .otherwise(F.lit(0.0))
    )


def measure_or_zero(v: Column) -> Column:
    """A line measure as double; missing, null and values that do not read as
    a number give 0.0."""
    return F.coalesce(F.nanvl(V.as_double(v), F.lit(0.0)), F.lit(0.0))


def default_if_missing(v: Column, default: str = "") -> Column:
    """Text of the value; a missing key gives ``default`` while an explicit
    JSON null stays NULL."""
    return F.when(v.isNull(), F.lit(default)).otherwise(V.text(v))


def join_name_parts(v: Column) -> Column:
    """A name held as an array of parts, a scalar, or nothing.

    An array gives its non-null parts as text joined by one space (empty parts
    kept); a scalar gives its text; missing or null gives "".
    """
    parts = V.as_array(v)
    joined = F.array_join(
        F.transform(F.filter(parts, lambda x: ~F.is_variant_null(x)), lambda x: V.text(x)),
        " ",
    )
    return (
        F.when(parts.isNotNull(), joined)
        .when(V.is_missing_or_null(v), F.lit(""))
        .otherwise(V.text(v))
    )


def blank_to_default(s: Column, default: str) -> Column:
    """Trimmed text; NULL or blank gives ``default``."""
    t = trim_unicode(s)
    return F.when(t.isNull() | (t == ""), F.lit(default)).otherwise(t)


def uuid_from(*cols: Column) -> Column:
    """A deterministic UUID-shaped id hashed from the given columns.

    Stable under task retries and re-runs, so every line of one document
    gets the same id. A NULL keeps its place among the columns."""
    h = F.md5(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0002")) for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def nan_to_null(df, columns=None):
    """Replace NaN by NULL in every floating-point column (or the given ones)."""
    from pyspark.sql.types import DoubleType, FloatType

    targets = columns or [
        f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.select(
        *[
            F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )
