"""Truth tables of the value coercions and the day rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docstage.functions import cleaning as C
from docstage.functions import dates
from docstage.functions import values as V

# JSON input -> (number_or_zero, to_money, to_int, to_bit, to_flag); None input means a missing key
TABLE = [
    (None, 0.0, 0.0, None, None, False),
    ("null", 0.0, 0.0, None, None, False),
    ('""', 0.0, 0.0, None, 0, False),
    ("0", 0.0, 0.0, 0, 0, False),
    ("0.0", 0.0, 0.0, 0, 0, False),
    ("2.675", 2.675, 2.67, 2, 1, True),
    ("0.125", 0.125, 0.12, 0, 1, True),
    ("-3.7", -3.7, -3.7, -3, 1, True),
    ('"12"', 0.0, 12.0, 12, 1, True),
    ('"3.7"', 0.0, 3.7, None, 1, True),
    ('"false"', 0.0, 0.0, None, 1, True),
    ('"nan"', 0.0, None, None, 1, True),
    ("true", 1.0, 1.0, 1, 1, True),
    ("false", 0.0, 0.0, 0, 0, False),
    ("[]", 0.0, 0.0, None, 0, False),
    ("{}", 0.0, 0.0, None, 0, False),
    ('"N/D"', 0.0, 0.0, None, 1, True),
    ('"1.234,50"', 0.0, 0.0, None, 1, True),
    ('" 12 "', 0.0, 12.0, 12, 1, True),
    ('"12d"', 0.0, 0.0, None, 1, True),
]


def test_truth_table(spark):
    docs = [('{"x": %s}' % j if j is not None else "{}",) for j, *_ in TABLE]
    df = spark.createDataFrame(docs, "j string").withColumn("v", V.at(V.parse(F.col("j")), "$.x"))
    got = df.select(C.number_or_zero(F.col("v")), C.to_money(F.col("v")), C.to_int(F.col("v")),
                    C.to_bit(F.col("v")), C.to_flag(F.col("v"))).collect()
    for (j, *want), row in zip(TABLE, got):
        assert tuple(row) == tuple(want), j


@pytest.mark.parametrize("text,day", [
    ("2024-03-05T10:11:12Z", dt.date(2024, 3, 5)), ("2024-3-5", dt.date(2024, 3, 5)),
    ("2026-11-19T22:00:00-05:00", dt.date(2026, 11, 19)), ("2024-02-30", None), ("05/03/2024", None),
    ("2024", None), ("", None), ("2024-3-5T1", None), ("0000-01-01", None)])
def test_day_rule(spark, text, day):
    got = spark.createDataFrame([(text,)], "s string").select(dates.parse_day(F.col("s")).alias("d")).first().d
    assert got == day


def test_trim_and_names(spark):
    df = spark.createDataFrame([("　 ab\t\n",)], "s string")
    assert df.select(C.trim_unicode(F.col("s"))).first()[0] == "ab"
    docs = ['{"n": ["A", null, "", "B"]}', '{"n": 7}', '{"n": null}', "{}"]
    d = spark.createDataFrame([(x,) for x in docs], "j string")
    got = [r[0] for r in d.select(C.join_name_parts(V.at(V.parse(F.col("j")), "$.n"))).collect()]
    assert got == ["A  B", "7", "", ""]


def test_text_columns_count_as_strings(spark):
    from docstage.functions import frames as FR

    df = spark.createDataFrame([("12", "3.7", "false", "0", "true")], "n string, i string, b string, f string, m string")
    row = (df.transform(lambda d: FR.numeric_or_zero(d, ["n"])).transform(lambda d: FR.to_int(d, ["i"]))
           .transform(lambda d: FR.to_bit(d, ["b"])).transform(lambda d: FR.to_flag(d, ["f"]))
           .transform(lambda d: FR.to_money(d, ["m"]))).first()
    assert tuple(row) == (0.0, None, 1, True, 0.0)


def test_surrogate_keys_tell_null_places_apart(spark):
    from docstage.functions import frames as FR

    df = spark.createDataFrame([(None, "a", None), (None, None, "a")], "k string, x string, y string")
    assert len({r.k for r in FR.surrogate_key(df, "k", ["x", "y"]).collect()}) == 2


def test_frame_jobs(spark):
    from docstage.functions import frames as FR

    df = spark.createDataFrame(
        [('{"a": 2.675, "n": ["A", "B"], "d": "2024-3-5"}', " x ", float("nan")),
         ('{"a": "nan", "n": null}', "  ", 1.0)], "j string, k string, f double")
    out = (df.transform(lambda d: FR.extract_paths(d, "j", {"a": "$.a", "d": "$.d"}))
           .transform(lambda d: FR.to_money(d, ["a"]))
           .transform(lambda d: FR.to_day(d, ["d"]))
           .transform(lambda d: FR.surrogate_key(d, "k", ["j"]))
           .transform(FR.nan_to_null)).collect()
    assert out[0].a == 2.67 and out[1].a is None
    assert out[0].d == dt.date(2024, 3, 5) and out[1].d is None
    assert out[0].k == "x" and len(out[1].k) == 36
    assert out[0].f is None and out[1].f == 1.0
