"""Gap-free numbering against a single-partition row_number, on skewed and tied keys."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from stagehand.operators.numbering import continue_sequence, high_water_mark, number_rows


def _check_gap_free(df, order, column, start=0):
    got = df.collect()
    n = len(got)
    assert sorted(r[column] for r in got) == list(range(start + 1, start + n + 1))
    keyed = sorted(got, key=lambda r: r[column])
    keys = [tuple((r[c] is not None, r[c]) for c in order) for r in keyed]
    assert keys == sorted(keys), "numbers must follow the key order, NULLs first"


def test_matches_window_row_number(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 37).alias("a"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 11).alias("b"),
        F.col("id").alias("payload"),
    )
    numbered = number_rows(df, ["a", "b"], column="n", partitions=6)
    _check_gap_free(numbered, ["a", "b"], "n")
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("a", "b", "payload")))
    assert Counter(map(tuple, numbered.collect())) == Counter(map(tuple, expected.collect()))


def test_hot_key_is_spread_over_partitions(spark):
    # one key holds every row, and half the rows are identical copies
    df = spark.range(0, 4000).select(F.lit(7).alias("k"), (F.col("id") % 2).alias("v"))
    numbered = number_rows(df, ["k"], column="n", partitions=8)
    _check_gap_free(numbered, ["k"], "n")
    used = numbered.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used > 1


def test_start_and_empty(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    _check_gap_free(number_rows(df, ["k"], column="n", start=10), ["k"], "n", start=10)
    empty = spark.createDataFrame([], "k int")
    assert number_rows(empty, ["k"]).count() == 0


def test_continue_after_high_water_mark(spark):
    target = spark.createDataFrame([(5,), (None,), (9,)], "row_num bigint")
    assert high_water_mark(target, "row_num") == 9
    assert high_water_mark(spark.createDataFrame([(None,)], "row_num bigint"), "row_num") == 0
    batch = spark.createDataFrame([(2, "x"), (1, "y"), (2, "x")], "k int, v string")
    out = continue_sequence(batch, target, ["k"])
    assert sorted((r.k, r.row_num) for r in out.collect()) == [(1, 10), (2, 11), (2, 12)]


def test_rerun_gives_same_numbers(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, None), (1, "a")], "k int, v string")
    first = sorted(map(tuple, number_rows(df, ["k"], partitions=3).collect()))
    second = sorted(map(tuple, number_rows(df, ["k"], partitions=2).collect()))
    assert first == second == [(1, "a", 1), (1, "a", 2), (1, "b", 3), (2, None, 4)]


def test_version_history_with_one_huge_key(spark):
    from datetime import datetime, timedelta

    from stagehand.operators.versions import version_history, version_steps

    # one device with 3000 versions (some repeated) next to two small ones
    base = datetime(2024, 1, 1)
    rows = [(1, 1, base + timedelta(minutes=i // 2), "a" if i % 3 else "s") for i in range(6000)]
    rows += [(2, 1, base, "a"), (2, 1, base + timedelta(days=1), "d"), (3, 1, None, "a")]
    df = spark.createDataFrame(rows, "co_id bigint, cd_seqno int, upd_timestamp timestamp, status string")
    hist = {(r.co_id, r.version_no): (r.valid_from, r.valid_to, r.n_rows)
            for r in version_history(df, ["co_id", "cd_seqno"], "upd_timestamp").collect()}
    assert len(hist) == 3002
    assert hist[(1, 1)] == (base, base + timedelta(minutes=1), 2)
    assert hist[(1, 3000)] == (base + timedelta(minutes=2999), None, 2)
    assert hist[(2, 2)] == (base + timedelta(days=1), None, 1)
    steps = version_steps(df, ["co_id", "cd_seqno"], "upd_timestamp", ["status"]).collect()
    assert sum(r.n_steps for r in steps if r.co_id == 1) == 2999 * 4
    assert [(r.from_status, r.to_status, r.n_steps) for r in steps if r.co_id == 2] == [("a", "d", 1)]
