"""Cases that once gave wrong rows or lost some."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.functions.normalize import is_canonical_serial
from stagehand.loads.staging import read_manifest
from stagehand.plans.declared import job_from_json
from stagehand.plans.job import Job, custom_sink, frame_source, run_job, table_sink
from stagehand.plans.params import resolve_templates
from stagehand.sinks import tables
from stagehand.sinks.tables import PathTable
from stagehand.sources.csv import read_extract, strip_line_end, with_field_rejects
from stagehand.sources.files import read_files


def test_failed_swap_keeps_all_rows(spark, scratch, monkeypatch):
    t = PathTable(spark, f"{scratch}/t")
    t.overwrite(spark.range(5))
    real = tables.move

    def broken(session, source, target):
        if "-new-" in source:
            raise OSError("made up: the store is gone")
        real(session, source, target)

    monkeypatch.setattr(tables, "move", broken)
    with pytest.raises(OSError):
        t.overwrite(t.read().where("id > 2"))
    assert t.read().count() == 5


def test_failed_task_keeps_all_rows(spark, scratch):
    t = PathTable(spark, f"{scratch}/t")
    t.overwrite(spark.range(5))
    with pytest.raises(Exception):
        t.overwrite(t.read().select(F.when(F.col("id") == 3, F.raise_error("made up")).otherwise(F.col("id")).alias("id")))
    assert t.read().count() == 5


def test_long_quoted_fields(spark):
    schema = StructType().add("a", "string").add("b", "integer")
    lines = ['"' + "x," * 50_000 + '",7', '"a ""b, c"" d",-5', "x,+5", "x,6", '"a\\",b",6']
    got = with_field_rejects(spark.createDataFrame([(x,) for x in lines], "line string"), "line", schema)
    assert [(r.n_fields, r.bad_fields) for r in got.select("n_fields", "bad_fields").collect()] == [
        (2, []), (2, ["b"]), (2, ["b"]), (2, []), (3, ["b"]),  # a backslash before a quote doesn't escape it
    ]


def test_signed_integers_are_null(spark, scratch):
    spark.createDataFrame([("k,v",), ("+5,a",), ("-5,b",), ("5,c",), ("99999999999,d",)], "x string").coalesce(1).write.text(f"{scratch}/in")
    got = read_extract(spark, f"{scratch}/in", "part-*", StructType().add("k", "integer").add("v", "string"))
    assert sorted((r.v, r.k) for r in got.collect()) == [("a", None), ("b", None), ("c", 5), ("d", None)]


def test_folder_of_part_files(spark, scratch):
    spark.range(10).repartition(3).write.parquet(f"{scratch}/t.parquet")
    assert read_files(spark, scratch, "t*.parquet").count() == 10


def test_line_ends_count(spark):
    good = "8900000000000000001"
    df = spark.createDataFrame([(good,), (good + "\n",), (good + "\r",)], "s string")
    assert [r[0] for r in df.select(is_canonical_serial("s")).collect()] == [True, False, False]
    assert spark.createDataFrame([("a\r\r",)], "s string").select(strip_line_end("s")).first()[0] == "a\r"


def test_declared_upsert_with_condition(spark, scratch):
    t = PathTable(spark, f"{scratch}/t")
    t.overwrite(spark.createDataFrame([(1, 9), (2, 1)], "k int, v int"))
    spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "k int, v int").write.parquet(f"{scratch}/s")
    job = {
        "sources": [{"name": "s_in", "kind": "path_table", "path": f"{scratch}/s"}],
        "sinks": [{"frame": "s_in", "kind": "path_table", "path": t.path, "mode": "merge-upsert", "keys": ["k"], "condition": "s.v > t.v"}],
    }
    run_job(spark, job_from_json(json.dumps(job)))
    assert sorted(map(tuple, t.read().collect())) == [(1, 5), (1, 9), (2, 5), (3, 5)]
    with pytest.raises(ValueError):
        t.upsert(t.read())


def test_later_sink_gets_rows_from_before_the_first_write(spark, scratch):
    t = PathTable(spark, f"{scratch}/t")
    t.overwrite(spark.range(6))
    got = []
    run_job(spark, Job(
        "move",
        sources=[frame_source("stays", t.read().where("id < 3")), frame_source("goes", t.read().where("id >= 3"))],
        sinks=[table_sink("stays", t, mode="overwrite"), custom_sink("goes", lambda _, df: got.extend(df.collect()))],
    ))
    assert sorted(r.id for r in got) == [3, 4, 5]
    assert sorted(r.id for r in t.read().collect()) == [0, 1, 2]


def test_callers_view_is_put_back(spark):
    spark.range(3).createOrReplaceTempView("mine")
    run_job(spark, Job("j", sources=[frame_source("mine", spark.range(7))]))
    assert spark.table("mine").count() == 3
    spark.catalog.dropTempView("mine")


def test_arguments_are_checked_without_placeholders(spark):
    templates = spark.createDataFrame([(1, "SELECT 1")], "template_id int, sql_text string")
    runs = spark.createDataFrame([(1, 1, ["broken"])], "run_no bigint, template_id int, args array<string>")
    with pytest.raises(Exception, match="NAME=VALUE"):
        resolve_templates(templates, runs).collect()


def test_manifest_lines_outside_the_range_may_be_broken():
    assert [m.line_no for m in read_manifest(["1|t|*.csv|s.json", "broken"], last=1)] == [1]
