"""What daily loads do, or would do, with the lines of the device drops.

Both reports read the raw lines, so that every line can be named, and parse them
as staging does. No load is run.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.functions.normalize import norm_status
from stagehand.loads.daily import DEVICE_SCHEMA
from stagehand.loads.mirror import DEVICE_KEYS
from stagehand.loads.staging import SchemaStore
from stagehand.sources.csv import parsed_lines, strip_line_end
from stagehand.sources.files import read_dataset

KEYS = list(DEVICE_KEYS)
DEVICE_FILES = "device_extract_%"


def extract_lines(lines: DataFrame, files: str, schema: StructType) -> DataFrame:
    """Data lines of the files whose name is LIKE ``files``, not headers or blank ones, with their fields."""
    text = strip_line_end("line")
    data = lines.where(F.col("file_name").like(files) & (F.col("line_no") > 1) & (text != ""))
    return parsed_lines(data.select("drop_date", "file_name", "line_no", text.alias("__text")), "__text", schema)


def device_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    return extract_lines(lines, DEVICE_FILES, schema)


def line_outcomes_of(rows: DataFrame, mirror: DataFrame) -> DataFrame:
    """What becomes of each line when the drop dates are loaded in order onto ``mirror``.

    ``rows`` are parsed device lines. ``outcome`` is ``null_key``, ``superseded`` (a
    newer version came the same day), ``inserted``, ``conflict`` (its date names a
    known device repeatedly, which fails that load) or ``updated``; later dates are
    judged as if every load had succeeded. ``is_current`` tells whether no later
    date brought the device again.

    A device needs one row per date for this: its newest version, how many lines
    carry it, and its first and last date. Lines meet these by device and date.
    """
    lines = rows.select("drop_date", "file_name", "line_no", *KEYS, "upd_timestamp")
    complete = lines.where(F.col("co_id").isNotNull() & F.col("cd_seqno").isNotNull())
    versions = complete.groupBy(*KEYS, "drop_date", "upd_timestamp").agg(F.count(F.lit(1)).alias("n"))
    days = versions.groupBy(*KEYS, "drop_date").agg(F.max(F.struct("upd_timestamp", "n")).alias("newest"))
    devices = days.groupBy(*KEYS).agg(F.min("drop_date").alias("first"), F.max("drop_date").alias("last"))
    known = mirror.select(*KEYS).distinct().withColumn("in_mirror", F.lit(True))
    plan = days.join(devices.join(known, KEYS, "left"), KEYS)
    met = lines.join(plan, [*KEYS, "drop_date"], "left")
    in_batch = F.col("upd_timestamp").eqNullSafe(F.col("newest.upd_timestamp"))
    outcome = (
        F.when(F.col("newest").isNull(), "null_key")
        .when(~in_batch, "superseded")
        .when(F.col("in_mirror").isNull() & (F.col("drop_date") == F.col("first")), "inserted")
        .when(F.col("newest.n") > 1, "conflict")
        .otherwise("updated")
    )
    is_current = F.coalesce(F.col("newest").isNotNull() & in_batch & (F.col("drop_date") == F.col("last")), F.lit(False))
    return met.select("drop_date", "file_name", "line_no", *KEYS, outcome.alias("outcome"), is_current.alias("is_current"))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = SchemaStore.from_table(read_dataset(spark, data_dir, "schema_files"))
    return device_lines(read_dataset(spark, data_dir, "drop_lines"), schemas.get(spark, DEVICE_SCHEMA))


def drop_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every device line of the drops."""
    return line_outcomes_of(_parsed(spark, data_dir), read_dataset(spark, data_dir, "device_mirror"))


def status_summary_of(rows: DataFrame, mirror: DataFrame, days: Iterable[date]) -> DataFrame:
    """Per drop date and normalised status: staged rows, and rows of the mirror.

    Each of ``days`` shows every status of the mirror, with 0 where no line of that
    date has it.
    """
    staged = rows.groupBy("drop_date", norm_status("cd_status").alias("status")).agg(F.count(F.lit(1)).alias("n_staged"))
    dates = F.array(*map(F.lit, days)).cast("array<date>")
    held = mirror.groupBy(norm_status("cd_status").alias("status")).agg(F.count(F.lit(1)).alias("n_mirror"))
    counts = held.select(F.explode(dates).alias("drop_date"), "status", F.lit(0).alias("n_staged"), "n_mirror")
    # A status that only the drops have is in no row of the mirror.
    both = counts.unionByName(staged.withColumn("n_mirror", F.lit(0)))
    return both.groupBy("drop_date", "status").agg(F.sum("n_staged").alias("n_staged"), F.sum("n_mirror").alias("n_mirror"))


def drop_line_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows by status for every drop date, next to the mirror's."""
    files = read_dataset(spark, data_dir, "drop_lines").where(F.col("file_name").like(DEVICE_FILES))
    days = [row[0] for row in files.select("drop_date").distinct().collect()]
    return status_summary_of(_parsed(spark, data_dir), read_dataset(spark, data_dir, "device_mirror"), days)
