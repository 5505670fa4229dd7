"""Shared column helpers against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.functions.columns import calendar_days, money_sum, packed, plain_number, split_bucket, unpacked

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
WHOLE = re.compile(r"([+-]?[0-9]+)(\.0+)?")


def expected_double(text):
    t = None if text is None else text.strip(" ")
    if t is None or not PLAIN.fullmatch(t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


def expected_int(text):
    t = None if text is None else text.strip(" ")
    m = None if t is None else WHOLE.fullmatch(t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A *[+-]?[0-9]{0,12}(\.[0-9]{0,4})? *\Z"),
    st.sampled_from(["N/A", "", "1,234", "1e5", "NaN", "No rating available", ".5", "5.", "12.0", "-0", "+7"]),
    st.text(max_size=8),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_plain_number_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(plain_number("t", "double").alias("d"), plain_number("t", "int").alias("i")).collect()
    for v, r in zip(values, rows):
        want_d = expected_double(v)
        assert (r.d is None and want_d is None) or r.d == want_d, v
        assert r.i == expected_int(v), v


def test_split_bucket_matches_md5(spark):
    ids = ["0800adc33c5f66cb1863d458a648549c", "o1", "o2", ""]
    got = [r.b for r in spark.createDataFrame([(i,) for i in ids], "order_id string")
           .select(split_bucket("order_id").alias("b")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_calendar_days_ignore_time_of_day(spark):
    rows = [(dt.datetime(2018, 1, 7, 23, 59), dt.datetime(2018, 1, 8, 0, 1)),
            (dt.datetime(2018, 1, 8, 0, 1), dt.datetime(2018, 1, 7, 23, 59)),
            (dt.datetime(2018, 3, 1, 10, 0), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r.d for r in df.select(calendar_days("a", "b").alias("d")).collect()] == [1, -1, None]


def test_money_sum_is_exact_and_null_when_empty(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)] * 1000, "m double")
    assert df.agg(money_sum("m").alias("s")).first().s == 300.0
    assert df.where("m IS NULL").agg(money_sum("m").alias("s")).first().s is None


def test_packed_texts(spark):
    ids = ["", "0a", "0A", "\n", "a", "abc", "é", "00", "01" * 16, "x" * 16, "0123456789abcdef", None, " 0a"]
    rows = spark.createDataFrame([(x,) for x in ids], "id string").select("id", packed("id").alias("data"))
    found = rows.select("id", "data", unpacked("data").alias("back")).collect()
    assert [r["back"] for r in found] == ids
    assert len({r["data"] and bytes(r["data"]) for r in found}) == len(ids)
    assert len(found[8]["data"]) == 17
