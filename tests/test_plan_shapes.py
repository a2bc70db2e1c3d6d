"""Physical-plan checks: no Python evaluation, map-side limits, no single-partition sort, pushdown."""

from __future__ import annotations

import re

import pytest

from stagehand.loads.mirror import latest_versions
from stagehand.operators.numbering import number_rows
from stagehand.reports import devices, history, quality, refresh_steps


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    history.status_transitions, history.sim_swaps, history.late_versions, history.sql_windows,
    quality.staging_exact_duplicates, quality.mirror_duplicate_keys, quality.port_sharing_conflicts,
    quality.sql_filter, quality.sql_joins, quality.sql_scalars, quality.sql_set_ops,
    devices.active_devices_as_of, devices.customer_device_counts, devices.sql_grouping, devices.sql_top_k,
    devices.approx_distinct_devices, devices.merge_conflict_keys, devices.mirror_change_summary,
    devices.stale_overwrites, devices.latest_per_key, devices.refresh_status_changes,
    refresh_steps.join_inner_multikey, refresh_steps.predicate_null_safe, refresh_steps.project_columns,
]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_no_python_evaluation(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)


def test_latest_per_key_limits_before_the_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(latest_versions(spark.read.parquet(f"{small_dir}/device_staging.parquet")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    partial = plan.index("WindowGroupLimit")
    lines = plan.splitlines()
    exchange_line = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    partial_line = max(i for i, line in enumerate(lines) if "Partial" in line and "WindowGroupLimit" in line)
    assert partial >= 0 and partial_line > exchange_line  # the partial limit sits below (before) the exchange


def test_numbering_has_no_single_partition_sort_of_the_data(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/device_staging.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(number_rows(df, ["co_id", "cd_seqno"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only the per-partition counts (one row per partition) pass through one task
            below = "\n".join(lines[i:i + 4])
            assert "__part" in below and "HashAggregate" in below, below


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_of(devices.active_devices_as_of(spark, small_dir))
    assert "PushedFilters: [IsNotNull(cd_activ_date), LessThanOrEqual(cd_activ_date" in plan
    assert scanned_columns(plan) == [["row_num", "co_id", "cd_seqno", "cd_activ_date", "cd_deactiv_date", "port_id", "cd_status"]]
    counts = plan_of(devices.customer_device_counts(spark, small_dir))
    assert ["co_id", "cd_seqno", "cd_status"] in scanned_columns(counts)


def scanned_columns(plan: str) -> list[list[str]]:
    """The output columns of each file scan in a plan."""
    return [[re.sub(r"#\d+L?$", "", c) for c in cols.split(",")]
            for cols in re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)]
