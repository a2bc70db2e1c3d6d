"""The mirror's past against replays of the runs, and device reports against plain SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import IntegerType, StructField, StructType

from sql_compare import assert_same_bag
from stagehand.loads import runs
from stagehand.loads.mirror import MIRROR_COLUMNS, MIRROR_SCHEMA
from stagehand.operators.merge import MergeConflictError
from stagehand.reports import lifecycle

AUDIT_SCHEMA = StructType([*MIRROR_SCHEMA.fields, StructField("run_no", IntegerType())])


@pytest.mark.parametrize(
    "query,sql",
    [
        (runs.device_change_log, runs.DEVICE_CHANGE_LOG_SQL),
        (lifecycle.monthly_device_churn, lifecycle.MONTHLY_DEVICE_CHURN_SQL),
        (lifecycle.port_swap_chains, lifecycle.PORT_SWAP_CHAINS_SQL),
    ],
    ids=["change log", "churn", "port chains"],
)
def test_matches_sql(spark, table_dir, query, sql):
    assert_same_bag(query(spark, table_dir), table_dir, sql)


def test_snapshot_matches_a_replay(spark, small_dir):
    assert assert_same_bag(runs.mirror_history_snapshot(spark, small_dir), small_dir, runs.MIRROR_AFTER_FOURTH_RUN_SQL) > 0


def row(co_id: int, n: int) -> tuple:
    return tuple({"row_num": n, "co_id": co_id, "cd_seqno": 1, "file_id": "x"}.get(c) for c in MIRROR_COLUMNS)


def test_snapshot_of_repeated_keys(spark):
    """Made-up runs over few devices, replayed row by row."""
    chance, number = random.Random(7), iter(range(1, 10_000))
    before = [row(chance.randint(1, 12), next(number)) for _ in range(14)]
    state, audits = list(before), []
    for run in range(1, 6):
        known = {r[1] for r in state}
        batch = [row(k, next(number)) for k in chance.sample(range(1, 25), 9) for _ in range(1 if k in known else chance.randint(1, 3))]
        audits += [(*r[:-1], f"run{run}", run) for r in batch]
        by_key = {r[1]: (*r[:-1], f"run{run}") for r in batch}
        state = [by_key.get(r[1], r) for r in state] + [(*r[:-1], f"run{run}") for r in batch if r[1] not in known]
        frames = spark.createDataFrame(before, MIRROR_SCHEMA), spark.createDataFrame(audits, AUDIT_SCHEMA)
        got = runs.mirror_after_run(*frames, f"run{run}").collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, state)), run


def test_impossible_run_is_named(spark):
    mirror = spark.createDataFrame([row(1, 1)], MIRROR_SCHEMA)
    audits = spark.createDataFrame([(*row(9, 2)[:-1], "fine", 1), (*row(1, 3)[:-1], "odd", 2), (*row(1, 4)[:-1], "odd", 2)], AUDIT_SCHEMA)
    assert runs.mirror_after_run(mirror, audits, "fine").count() == 2
    with pytest.raises(MergeConflictError, match="run odd"):
        runs.mirror_after_run(mirror, audits, "odd")
    with pytest.raises(ValueError, match="unknown"):
        runs.mirror_after_run(mirror, audits, "unknown")
