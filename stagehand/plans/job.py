"""Jobs: named sources, ordered SQL or Python steps, and sinks.

A job reads its sources in order, each under a name that later sources and
steps can use (as a SQL view or through the ``frames`` mapping). Steps run in
order; every result is visible to later steps under its name. Sinks then
write named frames in list order, each optionally stamped with the run id.
Everything before the writes is lazy: Catalyst plans each sink's query as a
whole, with filters and column pruning pushed into the scans.

With more than one sink, the frames of the later ones are materialised before
the first write, so every sink receives the values from before it even when an
earlier sink rewrites a table the frame reads.

Views registered by a job and frames it persisted are released when it ends; a
temporary view of the caller's with the same name is put back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stagehand.functions.runid import new_run_id, stamp_run_id
from stagehand.plans.storage import storage_level
from stagehand.runtime import materialize
from stagehand.sinks.files import write_files
from stagehand.sinks.tables import CatalogTable, PathTable, Table
from stagehand.sources.files import read_files

Frames = Mapping[str, DataFrame]
Reader = Callable[[SparkSession, Frames], DataFrame]
Writer = Callable[[SparkSession, DataFrame], None]


@dataclass(frozen=True)
class Source:
    """A named input. ``read`` receives the session and the frames read so far."""

    name: str
    read: Reader
    storage_level: str | None = None


@dataclass(frozen=True)
class SqlStep:
    """A SQL query over the sources and earlier steps, by name."""

    name: str
    query: str
    storage_level: str | None = None


@dataclass(frozen=True)
class PythonStep:
    """A function of (session, frames so far) returning a DataFrame."""

    name: str
    func: Reader
    storage_level: str | None = None


@dataclass(frozen=True)
class Sink:
    """Writes the frame ``frame``; with ``stamp_column`` the run id is stamped first."""

    frame: str
    write: Writer
    stamp_column: str | None = None
    label: str = ""


@dataclass(frozen=True)
class Job:
    """A named job. ``snapshot`` lists the frames to materialise before the
    first write; by default, those of every sink after the first. An empty list
    materialises nothing, for frames that no sink can change."""

    name: str
    sources: Sequence[Source] = ()
    steps: Sequence[SqlStep | PythonStep] = ()
    sinks: Sequence[Sink] = ()
    snapshot: Sequence[str] | None = None


@dataclass
class JobResult:
    run_id: str
    frames: dict[str, DataFrame]
    completed: list[str] = field(default_factory=list)


class SinkError(RuntimeError):
    """A sink failed; ``completed`` names the sinks written before it (not rolled back)."""

    def __init__(self, label: str, completed: list[str], cause: BaseException):
        super().__init__(f"sink {label!r} failed after {completed}: {cause}")
        self.label, self.completed = label, completed


# Source factories -------------------------------------------------------------------------


def parquet_source(name: str, folder: str, pattern: str = "*.parquet", storage: str | None = None) -> Source:
    return Source(name, lambda spark, _: read_files(spark, folder, pattern, "parquet"), storage)


def files_source(name: str, folder: str, pattern: str, fmt: str, schema=None, options=None,
                 storage: str | None = None) -> Source:
    return Source(name, lambda spark, _: read_files(spark, folder, pattern, fmt, schema, options), storage)


def table_source(name: str, table: str, storage: str | None = None) -> Source:
    return Source(name, lambda spark, _: spark.table(table), storage)


def query_source(name: str, query: str, storage: str | None = None) -> Source:
    """A SQL query over earlier sources (by name) or catalog tables."""
    return Source(name, lambda spark, _: spark.sql(query), storage)


def path_table_source(name: str, path: str, fmt: str = "parquet", storage: str | None = None) -> Source:
    return Source(name, lambda spark, _: PathTable(spark, path, fmt).read(), storage)


def frame_source(name: str, df: DataFrame, storage: str | None = None) -> Source:
    return Source(name, lambda spark, _: df, storage)


def custom_source(name: str, reader: Callable[[SparkSession], DataFrame], storage: str | None = None) -> Source:
    """A user-supplied reader: any function of the session returning a DataFrame."""
    return Source(name, lambda spark, _: reader(spark), storage)


# Sink factories ---------------------------------------------------------------------------


def files_sink(frame: str, path: str, fmt: str = "parquet", mode: str = "error", options=None,
               stamp_column: str | None = None) -> Sink:
    return Sink(frame, lambda spark, df: write_files(df, path, fmt, mode, options), stamp_column, f"files:{path}")


def table_sink(frame: str, table: str | Table | Callable[[SparkSession], Table], mode: str = "error",
               keys: Sequence[str] = (), condition: str | None = None, stamp_column: str | None = None) -> Sink:
    """Write to a catalog table (by name), a table object, or a function of the session giving one.

    ``mode``: ``error``, ``ignore``, ``append``, ``overwrite``, ``merge-upsert``
    or ``merge-delete`` (both on ``keys`` and/or ``condition``).
    """

    def write(spark: SparkSession, df: DataFrame) -> None:
        if isinstance(table, str):
            t = CatalogTable(spark, table)
        elif isinstance(table, Table):
            t = table
        else:
            t = table(spark)
        if mode == "append":
            t.append(df)
        elif mode == "overwrite":
            t.overwrite(df)
        elif mode == "merge-upsert":
            t.upsert(df, keys, condition)
        elif mode == "merge-delete":
            t.delete(df, keys, condition)
        elif mode in ("error", "errorifexists", "ignore"):
            if t.exists():
                if mode == "ignore":
                    return
                raise FileExistsError(f"{t!r} already exists")
            t._write(df, "error")
        else:
            raise ValueError(f"unknown table write mode {mode!r}")

    return Sink(frame, write, stamp_column, f"table:{table!r}:{mode}")


def custom_sink(frame: str, writer: Writer, stamp_column: str | None = None, label: str = "custom") -> Sink:
    """A user-supplied writer: any function of (session, frame)."""
    return Sink(frame, writer, stamp_column, label)


# Running ----------------------------------------------------------------------------------


def run_job(spark: SparkSession, job: Job, run_id: str | None = None) -> JobResult:
    """Extract, transform and load ``job``; returns its frames and completed sinks."""
    result = JobResult(run_id or new_run_id(), {})
    views: list[str] = []
    persisted: list[DataFrame] = []
    replaced: dict[str, DataFrame] = {}
    temporary = spark._jsparkSession.sessionState().catalog()

    def register(name: str, df: DataFrame, level: str | None) -> None:
        if level:
            df = df.persist(storage_level(level))
            persisted.append(df)
        if name not in views and temporary.getTempView(name).isDefined():
            replaced[name] = spark.table(name)
        df.createOrReplaceTempView(name)
        views.append(name)
        result.frames[name] = df

    try:
        for src in job.sources:
            register(src.name, src.read(spark, dict(result.frames)), src.storage_level)
        for step in job.steps:
            if isinstance(step, SqlStep):
                df = spark.sql(step.query.strip().rstrip(";"))
            else:
                df = step.func(spark, dict(result.frames))
            register(step.name, df, step.storage_level)
        _load(spark, job, result)
    finally:
        for df in persisted:
            df.unpersist()
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in replaced.items():
            df.createOrReplaceTempView(name)
    return result


def _load(spark: SparkSession, job: Job, result: JobResult) -> None:
    snapshot = {s.frame for s in job.sinks[1:]} if job.snapshot is None else set(job.snapshot)
    inputs = {
        f: materialize(result.frames[f]) if f in snapshot else result.frames[f]
        for f in dict.fromkeys(s.frame for s in job.sinks)
    }
    for sink in job.sinks:
        df = inputs[sink.frame]
        if sink.stamp_column:
            df = stamp_run_id(df, result.run_id, sink.stamp_column)
        try:
            sink.write(spark, df)
        except Exception as exc:
            raise SinkError(sink.label or sink.frame, list(result.completed), exc) from exc
        result.completed.append(sink.label or sink.frame)


def output_frame(result: JobResult, job: Job) -> DataFrame:
    """The job's last frame: its last step, or its last source if it has no steps."""
    last = job.steps[-1].name if job.steps else job.sources[-1].name
    return result.frames[last]
