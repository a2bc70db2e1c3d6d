"""Report queries against their plain-SQL statements, on the small tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from sql_compare import assert_same_bag
from stagehand.reports import devices, history, quality

CASES = [
    (history.status_transitions, history.STATUS_TRANSITIONS_SQL),
    (history.sim_swaps, history.SIM_SWAPS_SQL),
    (history.sql_windows, history.VERSION_HISTORY_SQL),
    (history.late_versions, history.LATE_VERSIONS_SQL),
    (quality.staging_exact_duplicates, quality.STAGING_EXACT_DUPLICATES_SQL),
    (quality.mirror_duplicate_keys, quality.MIRROR_DUPLICATE_KEYS_SQL),
    (quality.port_sharing_conflicts, quality.PORT_SHARING_CONFLICTS_SQL),
    (quality.sql_filter, quality.MALFORMED_SERIALS_SQL),
    (quality.sql_joins, quality.ORPHANS_SQL),
    (quality.sql_scalars, quality.SERIAL_MISMATCHES_SQL),
    (quality.sql_set_ops, quality.KEY_SIDES_SQL),
    (devices.active_devices_as_of, devices.ACTIVE_DEVICES_SQL),
    (devices.customer_device_counts, devices.CUSTOMER_DEVICE_COUNTS_SQL),
    (devices.sql_grouping, devices.PLAN_STATUS_ROLLUP_SQL),
    (devices.sql_top_k, devices.TOP_CONTRACTS_SQL),
    (devices.merge_conflict_keys, devices.MERGE_CONFLICT_KEYS_SQL),
    (devices.mirror_change_summary, devices.MIRROR_CHANGE_SUMMARY_SQL),
    (devices.stale_overwrites, devices.STALE_OVERWRITES_SQL),
    (devices.latest_per_key, devices.LATEST_PER_KEY_SQL),
    (devices.refresh_status_changes, devices.REFRESH_STATUS_CHANGES_SQL),
    (devices.global_row_number, devices.GLOBAL_ROW_NUMBER_SQL),
    (devices.continue_sequence, devices.CONTINUE_SEQUENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, table_dir, query, sql):
    assert_same_bag(query(spark, table_dir), table_dir, sql)


def test_approx_distinct_within_five_percent(spark, table_dir):
    import duckdb

    got = {r["status"]: r["approx_devices"] for r in devices.approx_distinct_devices(spark, table_dir).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT lower(trim(cd_status)), count(DISTINCT (co_id, cd_seqno)) FROM '{table_dir}/device_staging.parquet' "
            "WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for status, n in exact.items():
        assert abs(got[status] - n) <= 0.05 * n, (status, got[status], n)


def test_drop_quality_agrees_with_reject_report(spark, table_dir):
    from pyspark.sql import functions as F

    from stagehand.loads import drops

    summary = drops.drop_quality_summary(spark, table_dir)
    device = summary.filter(F.col("kind") == "device_extract")
    rejects = drops.drop_parse_rejects(spark, table_dir)
    per_day = dict(rejects.groupBy("drop_date").count().collect())
    assert {r.drop_date: r.n_rejected_lines for r in device.collect()} == {
        d: per_day.get(d, 0) for d in [r.drop_date for r in device.collect()]
    }
    inventory = drops.drop_file_inventory(spark, table_dir)
    lines_per_kind = dict(
        ((r.drop_date, r.kind), r.n) for r in inventory.groupBy("drop_date", "kind").agg(F.sum("n_data_lines").alias("n")).collect()
    )
    assert {(r.drop_date, r.kind): r.n_data_lines for r in summary.collect()} == lines_per_kind


def test_iso_timestamp_recovery(spark, scratch):
    import json
    from datetime import date, datetime

    from stagehand.reports.refresh_steps import fn_cast_timestamp

    fields = ["co_id", "cd_seqno", "cd_activ_date", "cd_deactiv_date", "port_id", "cd_sm_num", "cd_status",
              "upd_timestamp", "cd_userlastmod"]
    types = ["long", "integer", "date", "date", "long", "string", "string", "timestamp", "string"]
    schema_json = json.dumps({"type": "struct", "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in zip(fields, types)]})
    spark.createDataFrame([("device_extract.json", schema_json)], "file_name string, schema_json string") \
        .write.parquet(f"{scratch}/schema_files.parquet")
    # Drop lines made up for the test: pattern-conforming, ISO, ISO with T, date only, garbage.
    lines = [
        "1,1,,,5,89,a,03/01/2024 10:43:40,op",
        "2,1,,,5,89,a,2024-03-01 07:03:34,op",
        "3,1,,,5,89,a,2024-03-01T07:03:34,op",
        "4,1,,,5,89,a,2024-03-02,op",
        "5,1,,,5,89,a,03/01/2024 25:00,op",
        '6,1,,,5,"8, 9",a,2024-03-03 01:02:03,"x, y"',
    ]
    rows = [(date(2024, 3, 1), "device_extract_20240301_0000.csv", 1, ",".join(fields))]
    rows += [(date(2024, 3, 1), "device_extract_20240301_0000.csv", i + 2, line + "\r") for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "drop_date date, file_name string, line_no int, line string") \
        .write.parquet(f"{scratch}/drop_lines.parquet")
    got = sorted((r.line_no, r.iso_value) for r in fn_cast_timestamp(spark, scratch).collect())
    assert got == [
        (3, datetime(2024, 3, 1, 7, 3, 34)),
        (4, datetime(2024, 3, 1, 7, 3, 34)),
        (5, datetime(2024, 3, 2, 0, 0)),
        (7, datetime(2024, 3, 3, 1, 2, 3)),
    ]
