"""Merge-upsert and merge-delete against small tables and a row-by-row model."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stagehand.operators.merge import (
    MergeConflictError,
    conform,
    delete_matching,
    upsert,
)

SCHEMA = "k int, v string"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "target,source,after_upsert,after_delete",
    [
        ([(1, "a"), (2, "b")], [(2, "x"), (3, "y")], [(1, "a"), (2, "x"), (3, "y")], [(1, "a")]),
        ([(1, "a"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x")], []),
        ([(1, "a")], [(2, "x"), (2, "y")], [(1, "a"), (2, "x"), (2, "y")], [(1, "a")]),
        ([(None, "a")], [(None, "x")], [(None, "a"), (None, "x")], [(None, "a")]),
    ],
)
def test_merge_cases(spark, target, source, after_upsert, after_delete):
    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA)
    assert rows(upsert(t, s, ["k"])) == Counter(after_upsert)
    assert rows(delete_matching(t, s, ["k"])) == Counter(after_delete)


def test_double_match_raises(spark):
    t = spark.createDataFrame([(1, "a")], SCHEMA)
    s = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    with pytest.raises(MergeConflictError):
        upsert(t, s, ["k"])
    assert rows(delete_matching(t, s, ["k"])) == Counter()


def test_conform_by_name_and_type(spark):
    t = spark.createDataFrame([(1, "a")], SCHEMA)
    s = spark.createDataFrame([("x", 2)], "v string, k bigint")
    assert conform(s, t).schema == t.schema
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1,)], "k int"), t)


def test_delete_with_extra_condition(spark):
    t = spark.createDataFrame([(1, 10), (1, 30), (2, 10), (None, 10)], "k int, ts int")
    s = spark.createDataFrame([(1, 20), (1, 20), (None, 99)], "k int, ts int")
    out = delete_matching(t, s, ["k"], condition="s.ts > t.ts")
    assert rows(out) == Counter([(1, 30), (2, 10), (None, 10)])


def _model_upsert(target, source):
    src_by_key = {}
    for k, v in source:
        if k is not None:
            src_by_key.setdefault(k, []).append((k, v))
    out = []
    matched = set()
    for k, v in target:
        if k is not None and k in src_by_key:
            if len(src_by_key[k]) > 1:
                raise MergeConflictError
            out.append(src_by_key[k][0])
            matched.add(k)
        else:
            out.append((k, v))
    target_keys = {k for k, _ in target if k is not None}
    out += [(k, v) for k, v in source if k is None or k not in target_keys]
    return Counter(out)


pairs = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", "c"])), max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=pairs, source=pairs)
def test_upsert_matches_row_model(spark, target, source):
    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA)
    try:
        want = _model_upsert(target, source)
    except MergeConflictError:
        with pytest.raises(MergeConflictError):
            upsert(t, s, ["k"])
        return
    assert rows(upsert(t, s, ["k"])) == want
    keys = {k for k, _ in source if k is not None}
    assert rows(delete_matching(t, s, ["k"])) == Counter(r for r in target if r[0] is None or r[0] not in keys)


def test_hot_key_is_split(spark):
    """A key with most of the source's rows is joined by several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        t = spark.range(1000).selectExpr("id AS k", "uuid() AS v")
        s = spark.range(0, 60000, 1, 8).selectExpr("if(id % 10 = 0, 2000 + id, 5000) AS k", "uuid() AS v")
        merged = upsert(t, s, ["k"], check=False)
        merged.write.format("noop").mode("overwrite").save()
        merged.collect()
        assert "skew=true" in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=pairs, source=pairs)
def test_condition_upsert_matches_key_upsert(spark, target, source):
    from stagehand.operators.merge import upsert_where

    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA)
    try:
        want = rows(upsert(t, s, ["k"]))
    except MergeConflictError:
        with pytest.raises(MergeConflictError):
            upsert_where(t, s, "t.k = s.k")
        return
    assert rows(upsert_where(t, s, "t.k = s.k")) == want


def test_condition_upsert_with_extra_predicate(spark):
    from stagehand.operators.merge import upsert_where

    t = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    s = spark.createDataFrame([(1, "x"), (2, "y")], SCHEMA)
    # only sources with a later-sorting value match; the other is inserted
    out = upsert_where(t, s, "t.k = s.k AND s.v > 'x'")
    assert rows(out) == Counter([(1, "a"), (1, "x"), (2, "y")])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=pairs, source=pairs)
def test_merge_preview_counts(spark, target, source):
    from stagehand.operators.merge import merge_preview

    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA)
    got = dict(merge_preview(t, s, ["k"]).collect())
    src_keys = Counter(k for k, _ in source if k is not None)
    tgt_keys = {k for k, _ in target if k is not None}
    assert got["updated"] == sum(1 for k, _ in target if k is not None and k in src_keys)
    assert got["untouched"] == sum(1 for k, _ in target if k is None or k not in src_keys)
    assert got["inserted"] == sum(1 for k, _ in source if k is None or k not in tgt_keys)
    assert got["conflicts"] == sum(1 for k, _ in target if k is not None and src_keys.get(k, 0) > 1)
    if got["conflicts"] == 0:
        assert sum(rows(upsert(t, s, ["k"])).values()) == got["updated"] + got["untouched"] + got["inserted"]


def test_conflict_check_with_keys_in_another_order(spark):
    from stagehand.operators.merge import check_no_conflict

    t = spark.createDataFrame([(1, "a", 7)], "k int, v string, j int")
    s = spark.createDataFrame([(1, "x", 7), (1, "y", 7), (2, "z", 7)], "k int, v string, j int")
    with pytest.raises(MergeConflictError):
        check_no_conflict(t, s, ["j", "k"])
    check_no_conflict(t, s.filter("v <> 'y'"), ["j", "k"])
