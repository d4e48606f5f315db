"""Property tests against direct Python versions of the same rules."""

from __future__ import annotations

import calendar
import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rivulet.operators.prefix import running
from rivulet.operators.windows import sessions

FIELDS = st.tuples(
    st.integers(1970, 2100),  # year
    st.integers(0, 99),  # month
    st.integers(0, 99),  # day
    st.integers(0, 99),  # hour
    st.integers(0, 99),  # minute
    st.integers(0, 99),  # second
)


def lenient(y, mo, d, h, mi, s) -> int:
    """Each field rolls into the next larger unit; hour 12 counts as 0."""
    months = y * 12 + (mo - 1)
    year, month = divmod(months, 12)
    base = calendar.timegm((year, month + 1, 1, 0, 0, 0))
    hour = 0 if h == 12 else h
    return (base + (d - 1) * 86400 + hour * 3600 + mi * 60 + s) * 1000


def pad(v: int, wide: bool) -> str:
    return f"{v:02d}" if wide else str(v)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=60),
    st.integers(1, 9),
    st.booleans(),
)
def test_running_matches_cumulative_sums(spark, items, buckets, exclusive):
    pdf = pd.DataFrame(
        {"seq": [10 * i + 3 for i in range(len(items))], "k": [k for k, _ in items], "v": [v for _, v in items]}
    )
    df = spark.createDataFrame(pdf)
    out = running(
        df, ["k"], "seq",
        {"s": ("sum", F.col("v")), "m": ("max", F.col("v")), "n": ("min", F.col("v"))},
        exclusive=exclusive, buckets=buckets,
    ).toPandas().set_index("seq").sort_index()
    g = pdf.sort_values("seq").groupby("k")["v"]
    s = g.cumsum() - (pdf["v"] if exclusive else 0)
    m = g.cummax() if not exclusive else g.transform(lambda x: x.shift().cummax())
    n = g.cummin() if not exclusive else g.transform(lambda x: x.shift().cummin())
    exp = pd.DataFrame({"seq": pdf["seq"], "s": s, "m": m, "n": n}).set_index("seq").sort_index()
    assert out["s"].tolist() == exp["s"].astype(int).tolist()
    assert [None if pd.isna(v) else int(v) for v in out["m"]] == [None if pd.isna(v) else int(v) for v in exp["m"]]
    assert [None if pd.isna(v) else int(v) for v in out["n"]] == [None if pd.isna(v) else int(v) for v in exp["n"]]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 400), min_size=1, max_size=50), st.integers(1, 30))
def test_sessions_match_gap_rule(spark, millis, gap):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(milliseconds=m), "registered" if m % 3 == 0 else "online") for m in millis]
    df = spark.createDataFrame(rows, "ts timestamp, kind string")
    out = sessions(df, "ts", f"{gap} milliseconds", count_if=F.col("kind") == "registered", chunk="50 milliseconds")
    got = sorted(
        (int((r.session_start.replace(tzinfo=dt.timezone.utc) - base) / dt.timedelta(milliseconds=1)),
         int((r.session_end.replace(tzinfo=dt.timezone.utc) - base) / dt.timedelta(milliseconds=1)),
         r.registrations)
        for r in out.collect()
    )
    expected, cur = [], None
    for m in sorted(millis):
        reg = 1 if m % 3 == 0 else 0
        if cur is not None and m <= cur[1]:
            cur = [cur[0], m + gap, cur[2] + reg]
        else:
            if cur is not None:
                expected.append(tuple(cur))
            cur = [m, m + gap, reg]
    expected.append(tuple(cur))
    assert got == sorted(expected)
