"""Property checks against brute-force Python on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporium.functions import casts
from emporium.operators.ranking import rank_within_groups

_moments = st.datetimes(min_value=dt.datetime(2018, 1, 1), max_value=dt.datetime(2022, 12, 31))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_moments, _moments), min_size=1, max_size=40))
def test_elapsed_days_matches_python(spark, pairs):
    text = [(a.strftime("%Y-%m-%d %H:%M:%S"), b.strftime("%Y-%m-%d %H:%M:%S")) for a, b in pairs]
    df = spark.createDataFrame(text, "a string, b string")
    got = [
        r[0]
        for r in df.select(
            casts.elapsed_days(casts.to_timestamp(F.col("a")), casts.to_timestamp(F.col("b")))
        ).collect()
    ]
    want = []
    for a, b in text:
        seconds = (dt.datetime.fromisoformat(b) - dt.datetime.fromisoformat(a)).total_seconds()
        want.append(int(seconds / 86400))
    assert got == want


_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(_rows)
def test_rank_within_groups_matches_definition(spark, rows):
    data = [(f"s{i}", g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, g string, v int")
    got = {r.id: (r.rk, r.n) for r in rank_within_groups(df, "g", "v", "rk", "n").collect()}
    for ident, g, v in data:
        same = [w for _, h, w in data if h == g]
        above = sum(1 for w in same if w is not None and (v is None or w > v))
        assert got[ident] == (1 + above, len(same)), (ident, g, v)
