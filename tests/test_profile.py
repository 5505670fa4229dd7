"""The column profile against pandas, on the odd tables and an empty one."""

from __future__ import annotations

import pandas as pd
import pytest

from orderlens.operators.quality import column_profile
from orderlens.plans import reports


def test_profile_of_every_column(spark, odd):
    rows = {(r.table_name, r.column_name): r for r in reports.raw_table_profile(spark, odd).collect()}
    for table in {t for t, _ in rows}:
        frame = spark.read.parquet(f"{odd}/{table}.parquet")
        values = list(map(tuple, frame.collect()))
        assert {c for t, c in rows if t == table} == set(frame.columns)
        for i, (name, kind) in enumerate(frame.dtypes):
            r, own = rows[table, name], [v[i] for v in values]
            there = [v for v in own if v is not None and v == v]
            nan = sum(v != v for v in own)
            assert (r.row_count, r.null_count, r.nan_count) == (len(own), own.count(None), nan)
            assert r.distinct_values == pytest.approx(len(set(there)) + (nan > 0), rel=0.05)
            least, most = (f(there, default=None) for f in (min, max))
            number, time = kind in ("int", "bigint", "double"), kind.startswith("timestamp")
            assert (r.min_number, r.max_number) == ((least, most) if number else (None, None))
            assert (r.min_time, r.max_time) == ((least, most) if time else (None, None))
            sizes = [len(v) for v in there] if kind == "string" else []
            assert (r.min_length, r.max_length) == (min(sizes, default=None), max(sizes, default=None))


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame(pd.DataFrame({"a": [1.5], "b": ["x"]})).where("false")
    rows = column_profile("t", empty).collect()
    assert [(r.column_name, r.row_count, r.null_count, r.nan_count, r.distinct_values, r.min_number) for r in rows] == [
        ("a", 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, None)]
