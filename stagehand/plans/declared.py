"""Declared jobs: a job written as JSON with ``$#NAME#`` parameters, and stored SQL templates.

Layout of a job file::

    {"name": "...",
     "sources": [{"name": "mir", "kind": "path_table", "path": "$#P_MIR#"},
                 {"name": "stg", "kind": "table", "table": "$#P_DB#.device_staging"},
                 {"name": "q", "kind": "query", "query": "SELECT ..."},
                 {"name": "f", "kind": "files", "folder": "...", "pattern": "*.csv", "format": "csv",
                  "schema": {...struct schema JSON...}, "options": {"header": "true"}}],
     "steps": [{"name": "out", "sql": "SELECT ...", "storage_level": "MEMORY_ONLY"}],
     "sinks": [{"frame": "out", "kind": "path_table", "path": "...", "mode": "merge-upsert",
                "keys": ["co_id", "cd_seqno"], "condition": "s.upd_timestamp > t.upd_timestamp",
                "stamp_column": "file_id"}],
     "snapshot": ["out"]}

Parameters are substituted inside the parsed strings, so a value can hold any
character without breaking the JSON. Raw newlines inside strings are accepted.
Unknown keys are rejected rather than ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.plans.job import (
    Job,
    SqlStep,
    files_sink,
    files_source,
    output_frame,
    path_table_source,
    query_source,
    run_job,
    table_sink,
    table_source,
)
from stagehand.plans.params import parse_args, substitute, substitute_all
from stagehand.sinks.tables import PathTable
from stagehand.sources.files import schema_from_json

_SOURCE_KEYS = {"name", "kind", "path", "table", "query", "folder", "pattern", "format", "schema", "options",
                "storage_level"}
_STEP_KEYS = {"name", "sql", "storage_level"}
_SINK_KEYS = {"frame", "kind", "path", "table", "format", "mode", "keys", "condition", "options", "stamp_column"}


def _check_keys(kind: str, item: Mapping, allowed: set[str]) -> None:
    unknown = set(item) - allowed
    if unknown:
        raise ValueError(f"unknown {kind} option(s): {sorted(unknown)}")


def job_from_json(text: str, args: Iterable[str] = ()) -> Job:
    """A job from its JSON text and ``NAME=VALUE`` arguments."""
    spec = substitute_all(json.loads(text, strict=False), parse_args(args))
    _check_keys("job", spec, {"name", "sources", "steps", "sinks", "snapshot"})
    sources = []
    for s in spec.get("sources", []):
        _check_keys("source", s, _SOURCE_KEYS)
        level, kind = s.get("storage_level"), s["kind"]
        if kind == "table":
            sources.append(table_source(s["name"], s["table"], level))
        elif kind == "query":
            sources.append(query_source(s["name"], s["query"], level))
        elif kind == "path_table":
            sources.append(path_table_source(s["name"], s["path"], s.get("format", "parquet"), level))
        elif kind == "files":
            schema = schema_from_json(json.dumps(s["schema"])) if "schema" in s else None
            sources.append(files_source(s["name"], s["folder"], s["pattern"], s.get("format", "parquet"), schema,
                                        s.get("options"), level))
        else:
            raise ValueError(f"unknown source kind {kind!r}")
    steps = []
    for st in spec.get("steps", []):
        _check_keys("step", st, _STEP_KEYS)
        steps.append(SqlStep(st["name"], st["sql"], st.get("storage_level")))
    sinks = []
    for k in spec.get("sinks", []):
        _check_keys("sink", k, _SINK_KEYS)
        kind, stamp = k["kind"], k.get("stamp_column")
        if kind == "files":
            sinks.append(files_sink(k["frame"], k["path"], k.get("format", "parquet"), k.get("mode", "error"),
                                    k.get("options"), stamp))
        elif kind in ("table", "path_table"):
            if kind == "table":
                target = k["table"]
            else:
                target = lambda spark, p=k["path"], f=k.get("format", "parquet"): PathTable(spark, p, f)
            sinks.append(table_sink(k["frame"], target, k.get("mode", "error"), k.get("keys", ()),
                                    k.get("condition"), stamp))
        else:
            raise ValueError(f"unknown sink kind {kind!r}")
    return Job(spec.get("name", "declared"), sources, steps, sinks, spec.get("snapshot"))


def run_template(spark: SparkSession, templates: DataFrame, runs: DataFrame, run_no: int) -> DataFrame:
    """Resolve run ``run_no``'s SQL template from its arguments and run it as one SQL step.

    A missing parameter raises before any SQL runs; values are inserted
    verbatim, so a value that breaks the SQL fails the run.
    """
    row = runs.filter(F.col("run_no") == run_no).join(templates, "template_id").select("sql_text", "args").first()
    if row is None:
        raise KeyError(f"no run {run_no}")
    sql = substitute(row["sql_text"], parse_args(row["args"]))
    job = Job(f"run_{run_no}", steps=[SqlStep("result", sql)])
    return output_frame(run_job(spark, job), job)
