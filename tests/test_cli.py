"""The command-line entry points, run in-process on the test session."""

from __future__ import annotations

import json
import os

from stagehand.cli import main


def test_job_command(spark, scratch, capsys):
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.parquet(f"{scratch}/src")
    with open(f"{scratch}/job.json", "w") as f:
        json.dump({
            "name": "copy_b",
            "sources": [{"name": "src", "kind": "path_table", "path": "$#ROOT#/src"}],
            "steps": [{"name": "out", "sql": "SELECT * FROM src WHERE v = '$#V#'"}],
            "sinks": [{"frame": "out", "kind": "files", "path": "$#ROOT#/out", "mode": "error", "stamp_column": "run"}],
        }, f)
    assert main(["job", f"{scratch}/job.json", f"ROOT={scratch}", "V=b", "--run-id", "R7"], spark) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(2, "b", "R7")]
    assert "run R7" in capsys.readouterr().out
    assert main(["job", f"{scratch}/job.json", f"ROOT={scratch}", "V=b"], spark) == 1


def test_stage_command(spark, scratch, capsys):
    os.makedirs(f"{scratch}/drops/2024-03-02")
    os.makedirs(f"{scratch}/schemas")
    with open(f"{scratch}/drops/2024-03-02/dev_1.csv", "w") as f:
        f.write("k,v\r\n1,a\r\n\r\n2,b\r\n")
    with open(f"{scratch}/schemas/dev.json", "w") as f:
        f.write('{"type":"struct","fields":[{"name":"k","type":"long","nullable":true,"metadata":{}},'
                '{"name":"v","type":"string","nullable":true,"metadata":{}}]}')
    with open(f"{scratch}/manifest.txt", "w") as f:
        f.write("1|cli_dev|dev_*.csv|dev.json\r\n2|cli_other|other_*.csv|dev.json\r\n")
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_test")
    argv = ["stage", "--manifest", f"{scratch}/manifest.txt", "--load-date", "2024-03-02", "--drops", f"{scratch}/drops",
            "--schemas", f"{scratch}/schemas", "--database", "cli_test", "--run-id", "R1"]
    assert main(argv, spark) == 1
    assert "manifest line 2" in capsys.readouterr().err
    assert sorted(map(tuple, spark.table("cli_test.cli_dev").collect())) == [(1, "a", "R1"), (2, "b", "R1")]
    assert main(argv + ["--last", "1"], spark) == 0
    spark.sql("DROP DATABASE cli_test CASCADE")


def test_ingest_command(spark, scratch):
    os.makedirs(f"{scratch}/land/2024-03-01")
    with open(f"{scratch}/land/2024-03-01/dev_1.csv", "w") as f:
        f.write("k,v\n1,a\n2,b\n")
    with open(f"{scratch}/dev.json", "w") as f:
        f.write('{"type":"struct","fields":[{"name":"k","type":"long","nullable":true,"metadata":{}},'
                '{"name":"v","type":"string","nullable":true,"metadata":{}}]}')
    argv = ["ingest", "--root", f"{scratch}/land", "--pattern", "dev_*.csv", "--schema", f"{scratch}/dev.json",
            "--target", f"{scratch}/stg", "--checkpoint", f"{scratch}/ckpt"]
    assert main(argv, spark) == 0
    assert main(argv, spark) == 0
    assert sorted((r.k, r.v, r.file_name) for r in spark.read.parquet(f"{scratch}/stg").collect()) == [
        (1, "a", "dev_1.csv"), (2, "b", "dev_1.csv")]


def test_refresh_command(spark, scratch, capsys):
    from datetime import datetime

    from stagehand.loads.mirror import MIRROR_SCHEMA

    staging_schema = (
        "co_id bigint, cd_seqno int, cd_activ_date date, cd_deactiv_date date, port_id bigint, cd_sm_num string, "
        "cd_status string, upd_timestamp timestamp, cd_userlastmod string, file_id string"
    )
    # device versions made up for the test
    spark.createDataFrame(
        [(1, 1, None, None, None, None, "a", datetime(2024, 3, 1), None, "x"),
         (2, 1, None, None, None, None, "d", datetime(2024, 3, 2), None, "x")],
        staging_schema,
    ).write.parquet(f"{scratch}/staging")
    spark.createDataFrame(
        [(5, 1, 1, None, None, None, None, "s", "I", "I", datetime(2024, 2, 1), None, "I", "old")], MIRROR_SCHEMA
    ).write.parquet(f"{scratch}/mirror")
    argv = ["refresh", "--staging", f"{scratch}/staging", "--mirror", f"{scratch}/mirror",
            "--audit", f"{scratch}/audit", "--run-id", "R9", "--latest-method", "join"]
    assert main(argv, spark) == 0
    assert "run R9" in capsys.readouterr().out
    got = sorted((r.row_num, r.co_id, r.cd_status, r.file_id) for r in spark.read.parquet(f"{scratch}/mirror").collect())
    assert got == [(6, 1, "a", "R9"), (7, 2, "d", "R9")]
    assert spark.read.parquet(f"{scratch}/audit").count() == 2
