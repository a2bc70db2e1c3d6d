"""Staging of dated file drops.

Extract files land in one folder per load date, ``<root>/<yyyy-MM-dd>/``. A
staging load reads the files of one date that match a glob, as typed CSV
under a stored schema, stamps the run id, and overwrites a staging table.

A manifest lists the loads of a run, one per line: ``id|target table|file
glob|schema file name``. Lines are stripped of trailing blanks and carriage
returns; a run stages a 1-based, inclusive range of lines in order and stops
at the first line whose glob matches nothing, leaving the tables of earlier
lines loaded. Restarting from that line finishes the run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.functions.runid import stamp_run_id
from stagehand.runtime import path_exists, read_text_file
from stagehand.sinks.tables import Table
from stagehand.sources.csv import read_extract
from stagehand.sources.files import read_dataset, schema_from_json

log = logging.getLogger(__name__)

RUN_ID_COLUMN = "file_id"


class SchemaStore:
    """Stored schemas by file name: JSON files in a folder, or a mapping."""

    def __init__(self, folder: str | None = None, schemas: Mapping[str, StructType] | None = None):
        self.folder, self._schemas = folder, dict(schemas or {})

    @classmethod
    def from_table(cls, table: DataFrame) -> SchemaStore:
        """Schemas from a control table of ``(file_name, schema_json)`` rows."""
        return cls(schemas={r["file_name"]: schema_from_json(r["schema_json"]) for r in table.collect()})

    def has(self, spark: SparkSession, name: str) -> bool:
        """Whether a schema of that file name is stored."""
        if name in self._schemas:
            return True
        return self.folder is not None and path_exists(spark, f"{self.folder.rstrip('/')}/{name}")

    def get(self, spark: SparkSession, name: str) -> StructType:
        if name not in self._schemas:
            if self.folder is None:
                raise KeyError(f"no stored schema named {name!r}")
            self._schemas[name] = schema_from_json(read_text_file(spark, f"{self.folder.rstrip('/')}/{name}"))
        return self._schemas[name]


def drop_folder(root: str, load_date: date | str) -> str:
    day = load_date if isinstance(load_date, str) else load_date.isoformat()
    return f"{root.rstrip('/')}/{day}"


def read_drop(spark: SparkSession, root: str, load_date: date | str, pattern: str, schema: StructType) -> DataFrame:
    """The rows of one date's files matching ``pattern``, typed by ``schema``."""
    return read_extract(spark, drop_folder(root, load_date), pattern, schema, header=True)


def stage_dated_drop(
    spark: SparkSession,
    root: str,
    load_date: date | str,
    pattern: str,
    schema: StructType,
    run_id: str,
    target: Table,
) -> int:
    """Load one date's matching files into ``target`` (overwritten), stamped with
    ``run_id``; returns the number of rows written. No matching file is an error.
    The new rows are written in full first, so a load that fails leaves the old ones."""
    rows = stamp_run_id(read_drop(spark, root, load_date, pattern, schema), run_id, RUN_ID_COLUMN)
    target.overwrite(rows)
    return target.read().count()


@dataclass(frozen=True)
class ManifestLine:
    line_no: int
    entry_id: str
    target_table: str
    pattern: str
    schema_file: str

    @classmethod
    def parse(cls, line_no: int, line: str, delimiter: str = "|") -> ManifestLine:
        parts = line.rstrip(" \r\n\t").split(delimiter)
        if len(parts) != 4:
            raise ValueError(f"manifest line {line_no} has {len(parts)} fields, expected 4: {line!r}")
        return cls(line_no, *(p.strip() for p in parts))


def read_manifest(
    manifest: DataFrame | list[str], delimiter: str = "|", first: int = 1, last: int | None = None
) -> list[ManifestLine]:
    """Manifest lines ``first..last`` from a ``(line_no, line)`` control table or a
    list of lines; other lines need not be well formed."""
    if isinstance(manifest, DataFrame):
        rows = sorted((r["line_no"], r["line"]) for r in manifest.select("line_no", "line").collect())
    else:
        rows = list(enumerate(manifest, start=1))
    return [ManifestLine.parse(n, line, delimiter) for n, line in rows if first <= n and (last is None or n <= last) and line.strip()]


@dataclass
class StagingReport:
    """Lines loaded by a manifest run, and the line that stopped it (if any)."""

    loaded: list[tuple[int, str, int]] = field(default_factory=list)
    failed_line: int | None = None
    error: str | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.loaded, "line_no int, target_table string, n_rows bigint")


class StagingError(RuntimeError):
    def __init__(self, report: StagingReport):
        super().__init__(f"staging stopped at manifest line {report.failed_line}: {report.error}")
        self.report = report


def stage_manifest(
    spark: SparkSession,
    manifest: list[ManifestLine],
    root: str,
    load_date: date | str,
    schemas: SchemaStore,
    run_id: str,
    table_for: Callable[[str], Table],
    first: int = 1,
    last: int | None = None,
) -> StagingReport:
    """Stage manifest lines ``first..last`` (inclusive, 1-based) for ``load_date``.

    ``table_for`` maps a target table name to a table. Nothing happens if
    ``last < first``. A line whose glob matches nothing (or that fails
    otherwise) stops the run with :class:`StagingError`, whose report lists the
    lines loaded before it; their tables stay loaded.
    """
    last = max((m.line_no for m in manifest), default=0) if last is None else last
    report = StagingReport()
    for entry in manifest:
        if not first <= entry.line_no <= last:
            continue
        try:
            schema = schemas.get(spark, entry.schema_file)
            n = stage_dated_drop(spark, root, load_date, entry.pattern, schema, run_id, table_for(entry.target_table))
        except Exception as exc:
            report.failed_line, report.error = entry.line_no, f"{type(exc).__name__}: {exc}"
            log.error("staging stopped at manifest line %d: %s", entry.line_no, report.error)
            raise StagingError(report) from exc
        report.loaded.append((entry.line_no, entry.target_table, n))
        log.info("manifest line %d: %d rows into %s", entry.line_no, n, entry.target_table)
    return report


def glob_regex(glob: str) -> str:
    """A file glob as an anchored regular expression: '*' any run, '?' one character."""
    special = set(".\\+^$(){}[]|")
    body = "".join(".*" if c == "*" else "." if c == "?" else ("\\" + c if c in special else c) for c in glob)
    return f"^{body}$"


def manifest_check_of(manifest: DataFrame, schema_files: DataFrame, drop_lines: DataFrame, load_date: date) -> DataFrame:
    """Each manifest line's parts, whether its schema file exists, and how many
    distinct files of ``load_date`` its glob matches.

    The manifest is a small control file: its globs are read once, and the
    file names of the date are counted against all of them in a single
    aggregate pass, so no line is paired with every file.
    """
    parts = manifest.select(
        "line_no", F.split(F.regexp_replace("line", r"[ \r]+$", ""), r"\|").alias("p")
    ).select(
        "line_no",
        F.size("p").cast("int").alias("n_parts"),
        F.get("p", 1).alias("target_table"),
        F.get("p", 2).alias("glob"),
        F.get("p", 3).alias("schema_file"),
    )
    globs = [(r["line_no"], r["glob"]) for r in parts.select("line_no", "glob").collect() if r["glob"] is not None]
    known = schema_files.select(F.col("file_name").alias("schema_file"), F.lit(True).alias("__known"))
    checked = parts.join(known, "schema_file", "left")
    if globs:
        files = drop_lines.filter(F.col("drop_date") == F.lit(load_date)).select("file_name").distinct()
        per_glob = files.agg(
            *[F.count(F.when(F.col("file_name").rlike(glob_regex(g)), 1)).alias(f"n{i}") for i, (_, g) in enumerate(globs)]
        )
        stacked = ", ".join(f"{line_no}, n{i}" for i, (line_no, _) in enumerate(globs))
        counts = per_glob.select(F.expr(f"stack({len(globs)}, {stacked}) AS (line_no, n_files)"))
        checked = checked.join(counts, "line_no", "left")
    else:
        checked = checked.withColumn("n_files", F.lit(None).cast("bigint"))
    return checked.select(
        "line_no",
        "n_parts",
        "target_table",
        "glob",
        "schema_file",
        F.coalesce("__known", F.lit(False)).alias("schema_found"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
    )


def manifest_check(spark: SparkSession, data_dir: str, load_date: date = date(2024, 3, 2)) -> DataFrame:
    """Check a staging manifest before a load: parts, schema presence, files per glob."""
    return manifest_check_of(
        read_dataset(spark, data_dir, "staging_manifest"),
        read_dataset(spark, data_dir, "schema_files"),
        read_dataset(spark, data_dir, "drop_lines"),
        load_date,
    )


MANIFEST_CHECK_SQL = """
WITH p AS (
  SELECT line_no, string_split(regexp_replace(line, '[ \\r]+$', ''), '|') AS p FROM staging_manifest),
q AS (
  SELECT line_no, CAST(len(p) AS INTEGER) AS n_parts,
         CASE WHEN len(p) >= 2 THEN p[2] END AS target_table,
         CASE WHEN len(p) >= 3 THEN p[3] END AS "glob",
         CASE WHEN len(p) >= 4 THEN p[4] END AS schema_file
  FROM p)
SELECT line_no, n_parts, target_table, "glob", schema_file,
       EXISTS (SELECT 1 FROM schema_files s WHERE s.file_name = q.schema_file) AS schema_found,
       (SELECT count(DISTINCT file_name) FROM drop_lines d
         WHERE d.drop_date = DATE '2024-03-02' AND q."glob" IS NOT NULL AND d.file_name GLOB q."glob") AS n_files
FROM q
"""
