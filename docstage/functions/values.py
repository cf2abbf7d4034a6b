"""Expressions over VARIANT values parsed from JSON.

Landed documents are kept as VARIANT so that a field may change type from row to
row and so that a missing key stays distinguishable from an explicit JSON null.
Every helper here is a native Spark expression: nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; invalid JSON gives SQL NULL."""
    return F.try_parse_json(text)


def at(v: Column, path: str) -> Column:
    """The value at a JSON path as VARIANT.

    SQL NULL when a key is missing, an index is out of range or a container has
    the wrong type; a JSON null gives a VARIANT null (see ``is_json_null``).
    """
    if path == "$":
        return v
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str = "$") -> Column:
    """The value as text: strings as they are, other values as their JSON text.

    Missing values and JSON nulls give SQL NULL.
    """
    return F.try_variant_get(v, path, "string")


def json_text(v: Column) -> Column:
    """JSON text of a VARIANT value (a JSON null gives the text ``null``)."""
    return F.to_json(v)


def is_json_null(v: Column) -> Column:
    """True only for an explicit JSON null (false for a missing value)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_missing_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def is_object(v: Column) -> Column:
    """True when the value is a JSON object (cast to an empty struct succeeds)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def as_array(v: Column, path: str = "$") -> Column:
    """The value as ``array<variant>``; NULL when it is not a JSON array."""
    return F.try_variant_get(v, path, "array<variant>")


def array_length(v: Column, path: str = "$") -> Column:
    """Number of elements of a JSON array, without copying them; NULL when it is not one."""
    return F.array_size(F.try_variant_get(v, path, "array<struct<>>"))


def is_number(v: Column) -> Column:
    """True for a JSON number (integers, decimals and exponent forms)."""
    return F.coalesce(F.schema_of_variant(v).rlike(NUMERIC_KIND), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "BOOLEAN", F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def as_double(v: Column) -> Column:
    """The value cast to double (numbers, numeric strings and booleans cast)."""
    return F.try_variant_get(v, "$", "double")


def number_or_null(v: Column) -> Column:
    """A JSON number as double; any other value gives NULL."""
    return F.when(is_number(v), as_double(v))


def truthy(v: Column) -> Column:
    """Python-style truthiness of a JSON value, never NULL.

    Falsy: missing, null, false, any zero number, "", [] and {}. Everything
    else is truthy, including the strings "false" and "0".
    """
    j = F.to_json(v)
    zero_number = (F.substring(j, 1, 1) != F.lit('"')) & (as_double(v) == F.lit(0.0))
    falsy = (
        v.isNull()
        | j.isin("null", "false", '""', "[]", "{}")
        | F.coalesce(zero_number, F.lit(False))
    )
    return ~falsy


def first_truthy(first: Column, second: Column) -> Column:
    """``first`` when it is truthy, else ``second`` as it is (unlike coalesce,
    "" and 0 fall through)."""
    return F.when(truthy(first), first).otherwise(second)


def is_nonempty_container(v: Column) -> Column:
    """True for a JSON array or object holding at least one element."""
    kind = F.schema_of_variant(v)
    filled = (kind != "OBJECT<>") & (~kind.startswith("ARRAY<") | (F.size(as_array(v)) > 0))
    return F.when(kind.rlike("^(OBJECT|ARRAY)<"), filled).otherwise(F.lit(False))  # most values need one look only
