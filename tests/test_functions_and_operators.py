"""Column rules and operators on small made-up edge cases."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake.functions import (
    amount_or_zero,
    blank_or_null,
    iso_utc_timestamp,
    letters_or_na,
    strict_date,
    trim_spaces,
    utc_date,
)
from claimlake.operators import explode_delimited, fill_defaults, keep_first, preview


def _one(spark, col_expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(col_expr).collect()]


def test_trim_spaces_only(spark):
    assert _one(spark, trim_spaces("v"), ["  a  ", "\tb\t", None, " "]) == ["a", "\tb\t", None, ""]


def test_letters_or_na(spark):
    got = _one(spark, letters_or_na("v"), ["Paid", "paid", " Paid", "In Review", "P4id", None, "Paid\n", ""])
    assert got == ["Paid", "paid", "N/A", "N/A", "N/A", "N/A", "N/A", "N/A"]


def test_strict_date(spark):
    got = _one(spark, strict_date("v").cast("string"),
               ["2024-02-29", "2023-02-29", "2024-4-8", "08/04/2024", "2024/04/08", "unknown", "", None,
                " 2024-04-08", "2024-04-08 "])
    assert got == ["2024-02-29", None, None, None, None, None, None, None, None, None]


def test_amount_or_zero(spark):
    got = _one(spark, amount_or_zero("v"),
               ["12.5", " 7 ", "-3", "$5", "1,000.00", "n/a", "", None, "1e3", "NaN", "12d", "10000"])
    assert got == [12.5, 7.0, -3.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1000.0, 0.0, 0.0, 10000.0]


def test_iso_timestamp_is_utc_in_any_session_zone(spark):
    values = ["2024-01-02 03:04:05", "2024-01-02T03:04:05Z", "2024-01-02T03:04:05", "2024-13-01 00:00:00",
              "unknown", None, "2024-01-02"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = _one(spark, F.unix_seconds(iso_utc_timestamp("v")), values)
            assert got == [1704164645, 1704164645, 1704164645, None, None, None, None]
            days = _one(spark, utc_date(iso_utc_timestamp("v")).cast("string"), values[:1])
            assert days == ["2024-01-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_blank_or_null(spark):
    got = _one(spark, blank_or_null("v", ";"), [None, "", "  ", " ; ;", "A;", "\t"])
    assert got == [True, True, True, True, False, False]


def test_explode_delimited_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a;b;", "x"), ("", "y"), (None, "z")], "codes string, k string")
    got = sorted((r["k"], r["codes"]) for r in explode_delimited(df, ["codes"]).collect())
    assert got == [("x", ""), ("x", "a"), ("x", "b"), ("y", "")]
    outer = sorted((r["k"], r["codes"]) for r in explode_delimited(df, ["codes"], outer=True).collect()
                   if r["k"] == "z")
    assert outer == [("z", None)]


def test_fill_defaults_keeps_nan(spark):
    df = spark.createDataFrame([(None, float("nan")), ("a", None)], "s string, d double")
    rows = fill_defaults(df, {"s": "N/A", "d": 0.0}).collect()
    assert rows[0]["s"] == "N/A" and math.isnan(rows[0]["d"])
    assert rows[1]["s"] == "a" and rows[1]["d"] == 0.0


def test_preview_orders_and_limits(spark):
    df = spark.range(100).withColumn("v", -F.col("id"))
    assert [r["id"] for r in preview(df, 3, [F.col("v")]).collect()] == [99, 98, 97]


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", " k1", None]),
        st.one_of(st.none(), st.sampled_from(["a", "B", "b", "", " "])),
        st.one_of(st.none(), st.integers(-3, 3)),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_keep_first_is_independent_of_partitioning_and_idempotent(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, s string, n int")
    expected = {}
    for k, s, n in rows:
        key = (s is None, s or "", n is None, n if n is not None else 0)
        if k not in expected or key < expected[k][0]:
            expected[k] = (key, (k, s, n))
    once = keep_first(df.repartition(parts), ["k"])
    got = sorted((tuple(r) for r in once.collect()), key=repr)
    assert got == sorted((v[1] for v in expected.values()), key=repr)
    twice = sorted((tuple(r) for r in keep_first(once, ["k"]).collect()), key=repr)
    assert twice == got
