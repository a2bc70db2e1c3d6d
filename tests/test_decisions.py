"""Edge behaviours of the public API: missing targets, unknown modes, time zones, options."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType, TimestampType

from stagehand.plans.declared import job_from_json
from stagehand.plans.job import  run_job
from stagehand.sinks.tables import PathTable
from stagehand.sources.csv import read_extract


def test_merge_into_missing_table_raises(spark, scratch):
    missing = PathTable(spark, f"{scratch}/nothing_here")
    with pytest.raises(FileNotFoundError):
        missing.upsert(spark.createDataFrame([(1,)], "k int"), ["k"])
    assert not missing.exists()


def test_timestamp_without_zone_uses_the_same_pattern(spark, scratch):
    os.makedirs(f"{scratch}/d")
    with open(f"{scratch}/d/x_1.csv", "w") as f:
        f.write("k,ts\n1,03/04/2022 10:11:12\n2,2022-03-04 10:11:12\n")
    ntz = StructType([StructField("k", LongType()), StructField("ts", TimestampNTZType())])
    ltz = StructType([StructField("k", LongType()), StructField("ts", TimestampType())])
    got_ntz = sorted(map(tuple, read_extract(spark, f"{scratch}/d", "x_*.csv", ntz).collect()))
    got_ltz = sorted(map(tuple, read_extract(spark, f"{scratch}/d", "x_*.csv", ltz).collect()))
    assert got_ntz == got_ltz == [(1, datetime(2022, 3, 4, 10, 11, 12)), (2, None)]


def test_declared_job_accepts_raw_newlines_and_trailing_semicolon(spark, scratch):
    text = json.dumps({"name": "nl", "steps": [{"name": "out", "sql": "SELECT 1 AS one;"}]})
    text = text.replace("SELECT 1", "SELECT\n  1")
    assert "\n" in text
    job = job_from_json(text)
    assert run_job(spark, job).frames["out"].collect()[0].one == 1
