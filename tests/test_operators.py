"""Core operators against brute force on generated rows."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from punctuality.operators.quantiles import rank_quantiles

T0 = dt.datetime(2023, 11, 1)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-900, 900)), min_size=1, max_size=60))
def test_rank_quantiles_match_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int").groupBy("g", "v").count()
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in rank_quantiles(df, ["g"], "v", "count", {"p50": 50, "p90": 90, "p99": 99}).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {}
    for g, vs in groups.items():
        vs.sort()
        n = len(vs)
        want[g] = (n, *[vs[math.ceil(p * n / 100) - 1] for p in (50, 90, 99)])
    assert got == want
