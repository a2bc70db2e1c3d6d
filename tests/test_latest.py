"""Latest rows per key against the aggregate-and-join formulation, on random tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagehand.operators.latest import latest_per_key

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.integers(0, 4)),
    st.sampled_from(["a", "b"]),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=12))
def test_window_form_equals_aggregate_join(spark, rows):
    df = spark.createDataFrame(rows, "k1 int, k2 int, v int, p string")
    got = Counter(map(tuple, latest_per_key(df, ["k1", "k2"], "v").collect()))
    top = df.groupBy("k1", "k2").agg(F.max("v").alias("mx"))
    d, t = df.alias("d"), top.alias("t")
    joined = d.join(
        t, (F.col("d.k1") == F.col("t.k1")) & (F.col("d.k2") == F.col("t.k2")) & F.col("d.v").eqNullSafe(F.col("t.mx"))
    ).select("d.*")
    assert got == Counter(map(tuple, joined.collect()))
    # and against plain Python
    best = {}
    for k1, k2, v, _ in rows:
        if k1 is not None and k2 is not None and v is not None:
            best[(k1, k2)] = max(best.get((k1, k2), v), v)
    want = Counter(r for r in rows if r[0] is not None and r[1] is not None and best.get((r[0], r[1])) == r[2])
    assert got == want


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=12))
def test_join_method_equals_window_method(spark, rows):
    df = spark.createDataFrame(rows, "k1 int, k2 int, v int, p string")
    for count in (None, "n"):
        window = Counter(map(tuple, latest_per_key(df, ["k1", "k2"], "v", count).collect()))
        joined = Counter(map(tuple, latest_per_key(df, ["k1", "k2"], "v", count, method="join").collect()))
        assert window == joined
