"""Jobs: named sources, SQL and Python steps, storage levels, sinks, declared jobs and parameters."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from stagehand.plans.chains import apply_chain, apply_chains
from stagehand.plans.declared import job_from_json
from stagehand.plans.job import (
    Job,
    PythonStep,
    SqlStep,
    custom_sink,
    frame_source,
    output_frame,
    query_source,
    run_job,
    table_sink,
)
from stagehand.plans.params import MissingParameterError, parse_args, resolve_templates, substitute
from stagehand.plans.storage import STORAGE_LEVELS, storage_level
from stagehand.sinks.tables import PathTable


def test_steps_see_sources_and_earlier_steps(spark):
    df = spark.createDataFrame([(1, " A"), (2, "d"), (3, "D ")], "k int, s string")
    job = Job(
        "j",
        sources=[frame_source("src", df), query_source("odd", "SELECT * FROM src WHERE k % 2 = 1")],
        steps=[
            SqlStep("norm", "SELECT k, lower(trim(s)) AS s FROM odd;"),
            PythonStep("py", lambda spark, frames: frames["norm"].filter(F.col("s") == "d")),
            SqlStep("last", "SELECT count(*) AS n FROM py"),
        ],
    )
    result = run_job(spark, job, "R")
    assert output_frame(result, job).collect()[0].n == 1
    assert not any(t.name in ("src", "odd", "norm", "py", "last") for t in spark.catalog.listTables())


def test_no_steps_returns_source(spark):
    df = spark.createDataFrame([(1,)], "k int")
    job = Job("copy", sources=[frame_source("src", df)])
    assert output_frame(run_job(spark, job), job).collect() == df.collect()


def test_storage_levels(spark):
    assert set(STORAGE_LEVELS) >= {"DEFAULT", "OFF_HEAP", "DISK_ONLY_3"}
    assert storage_level("DEFAULT") == storage_level("MEMORY_AND_DISK_DESER")
    with pytest.raises(ValueError):
        storage_level("MEMORY_SOMETIMES")
    df = spark.range(100)
    seen = []
    job = Job("c", sources=[frame_source("src", df, "MEMORY_ONLY")],
              sinks=[custom_sink("src", lambda s, d: seen.append((d.count(), d.storageLevel.useMemory)))])
    result = run_job(spark, job)
    assert seen == [(100, True)]
    assert not result.frames["src"].is_cached


def test_fanout_sinks_see_values_before_writes(spark, scratch):
    table = PathTable(spark, f"{scratch}/t")
    table.overwrite(spark.createDataFrame([(1,)], "k bigint"), staged=False)
    derived = table.read().select((F.max("k") + 1).alias("k"))
    got = []
    job = Job("f", sources=[frame_source("next", derived)],
              sinks=[table_sink("next", table, mode="append"), custom_sink("next", lambda s, d: got.extend(d.collect()))])
    run_job(spark, job)
    assert [r.k for r in got] == [2]
    assert sorted(r.k for r in table.read().collect()) == [1, 2]


def test_stamp_per_sink(spark):
    got = []
    job = Job("s", sources=[frame_source("a", spark.createDataFrame([(1, "x")], "k int, file_id string"))],
              sinks=[custom_sink("a", lambda s, d: got.extend(d.collect()), stamp_column="file_id")])
    run_job(spark, job, "RUN9")
    assert [tuple(r) for r in got] == [(1, "RUN9")]


def test_chains(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    assert apply_chain(df, []).count() == 3
    out = apply_chains({"x": df, "y": df}, [[lambda d: d.filter("k > 1")], [lambda d: d.filter("k > 2"), lambda d: d.select("k")]])
    assert {n: d.count() for n, d in out.items()} == {"x": 2, "y": 1}
    with pytest.raises(ValueError):
        apply_chains({"x": df}, [])


def test_parameters():
    params = parse_args(["P_DB=stg", "P_NOTE=a=b", "P_DB=new", "Q='it''s'"])
    assert params == {"P_DB": "new", "P_NOTE": "a=b", "Q": "'it''s'"}
    text = "SELECT '$.k', '$P_DB', '#note#' FROM $#P_DB#.t WHERE x = $#Q#;"
    assert substitute(text, params) == "SELECT '$.k', '$P_DB', '#note#' FROM new.t WHERE x = 'it''s';"
    assert substitute("$#A#", {"A": "$#B#", "B": "no"}) == "$#B#"
    with pytest.raises(MissingParameterError) as err:
        substitute("$#B# $#A# $#B#", {})
    assert err.value.names == ["A", "B"]
    with pytest.raises(ValueError):
        parse_args(["NOEQUALS"])


def test_resolve_templates_agrees_with_python(spark):
    templates = spark.createDataFrame(
        [(1, "SELECT $#A# FROM $#DB#.t -- '$.k' #x#"), (2, "SELECT 1;\n"), (3, "$#A#$#A#")],
        "template_id int, sql_text string",
    )
    runs = spark.createDataFrame(
        [(1, 1, ["A=x=y", "DB=old", "DB=stg"]), (2, 2, []), (3, 1, ["a=1"]), (4, 3, ["A=$#A#"])],
        "run_no bigint, template_id int, args array<string>",
    )
    got = {r.run_no: (r.resolved_sql, r.missing) for r in resolve_templates(templates, runs).collect()}
    assert got == {
        1: ("SELECT x=y FROM stg.t -- '$.k' #x#", []),
        2: ("SELECT 1;\n", []),
        3: (None, ["A", "DB"]),
        4: ("$#A#$#A#", []),
    }


def test_job_from_json(spark, scratch):
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.parquet(f"{scratch}/src")
    text = json.dumps({
        "name": "declared",
        "sources": [{"name": "src", "kind": "path_table", "path": "$#ROOT#/src"}],
        "steps": [{"name": "out", "sql": "SELECT k, v, '$.k' AS lit FROM src WHERE v <> '$#SKIP#'",
                   "storage_level": "MEMORY_AND_DISK"}],
        "sinks": [{"frame": "out", "kind": "path_table", "path": "$#ROOT#/out", "mode": "overwrite",
                   "stamp_column": "file_id"}],
    })
    job = job_from_json(text, [f"ROOT={scratch}", "SKIP=b"])
    run_job(spark, job, "R1")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(1, "a", "$.k", "R1")]
    with pytest.raises(MissingParameterError):
        job_from_json(text, [f"ROOT={scratch}"])
    with pytest.raises(ValueError):
        job_from_json(json.dumps({"name": "x", "sources": [{"name": "a", "kind": "table", "table": "t", "bogus": 1}]}))
