"""Reports over the version history of staged devices.

Each ``<report>(spark, data_dir, ...)`` reads the tables of a folder of
Parquet datasets; each ``*_of`` function holds the logic over DataFrames.
The ``*_SQL`` constants state the same results in plain SQL over tables of
the same names; the test suite compares both.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.normalize import norm_status
from stagehand.operators.versions import repeat_rows, version_history, version_steps
from stagehand.sources.files import read_dataset

KEYS = ("co_id", "cd_seqno")
VERSION = "upd_timestamp"


def status_transitions_of(staging: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) over steps between consecutive versions."""
    steps = version_steps(staging, KEYS, VERSION, [norm_status("cd_status").alias("status")])
    return steps.groupBy(F.col("from_status"), F.col("to_status")).agg(F.sum("n_steps").cast("bigint").alias("n"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How devices move between (normalised) statuses from one staged version to the next."""
    return status_transitions_of(read_dataset(spark, data_dir, "device_staging"))


STATUS_TRANSITIONS_SQL = """
WITH r AS (
  SELECT co_id, cd_seqno, upd_timestamp AS ts, lower(trim(cd_status)) AS status
  FROM device_staging
  WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL AND upd_timestamp IS NOT NULL),
v AS (
  SELECT co_id, cd_seqno, ts, lead(ts) OVER (PARTITION BY co_id, cd_seqno ORDER BY ts) AS nts
  FROM (SELECT DISTINCT co_id, cd_seqno, ts FROM r))
SELECT r1.status AS from_status, r2.status AS to_status, count(*) AS n
FROM r r1
JOIN v ON v.co_id = r1.co_id AND v.cd_seqno = r1.cd_seqno AND v.ts = r1.ts
JOIN r r2 ON r2.co_id = r1.co_id AND r2.cd_seqno = r1.cd_seqno AND r2.ts = v.nts
GROUP BY 1, 2
"""


def sim_swaps_of(staging: DataFrame) -> DataFrame:
    """Steps between consecutive versions whose port changes, one row per row pair."""
    steps = version_steps(staging, KEYS, VERSION, ["port_id"])
    swaps = steps.filter(
        F.col("from_port_id").isNotNull()
        & F.col("to_port_id").isNotNull()
        & (F.col("from_port_id") != F.col("to_port_id"))
    ).select(
        *KEYS,
        F.col("from_port_id").alias("from_port"),
        F.col("to_port_id").alias("to_port"),
        F.col("to_version").alias("swapped_at"),
        "n_steps",
    )
    return repeat_rows(swaps, "n_steps")


def sim_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIM swaps: consecutive staged versions of a device whose port changes."""
    return sim_swaps_of(read_dataset(spark, data_dir, "device_staging"))


SIM_SWAPS_SQL = """
WITH r AS (
  SELECT co_id, cd_seqno, upd_timestamp AS ts, port_id
  FROM device_staging
  WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL AND upd_timestamp IS NOT NULL),
v AS (
  SELECT co_id, cd_seqno, ts, lead(ts) OVER (PARTITION BY co_id, cd_seqno ORDER BY ts) AS nts
  FROM (SELECT DISTINCT co_id, cd_seqno, ts FROM r))
SELECT r1.co_id, r1.cd_seqno, r1.port_id AS from_port, r2.port_id AS to_port, r2.ts AS swapped_at
FROM r r1
JOIN v ON v.co_id = r1.co_id AND v.cd_seqno = r1.cd_seqno AND v.ts = r1.ts
JOIN r r2 ON r2.co_id = r1.co_id AND r2.cd_seqno = r1.cd_seqno AND r2.ts = v.nts
WHERE r1.port_id IS NOT NULL AND r2.port_id IS NOT NULL AND r1.port_id <> r2.port_id
"""


def version_history_of(staging: DataFrame) -> DataFrame:
    return version_history(staging, KEYS, VERSION)


def sql_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's version history: versions in time order with their validity interval."""
    return version_history_of(read_dataset(spark, data_dir, "device_staging"))


VERSION_HISTORY_SQL = """
SELECT co_id, cd_seqno,
       CAST(row_number() OVER (PARTITION BY co_id, cd_seqno ORDER BY upd_timestamp) AS INTEGER) AS version_no,
       upd_timestamp AS valid_from,
       lead(upd_timestamp) OVER (PARTITION BY co_id, cd_seqno ORDER BY upd_timestamp) AS valid_to,
       n_rows
FROM (SELECT co_id, cd_seqno, upd_timestamp, count(*) AS n_rows
      FROM device_staging
      WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL AND upd_timestamp IS NOT NULL
      GROUP BY 1, 2, 3)
"""

EXTRACT_WINDOW_START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def late_versions_of(staging: DataFrame, window_start: datetime = EXTRACT_WINDOW_START) -> DataFrame:
    """Rows changed before ``window_start`` with ``days_late``, whole days rounded down.

    Works on epoch microseconds, so the session time zone plays no part.
    """
    start_us = int(window_start.astimezone(timezone.utc).timestamp()) * 1_000_000
    late = staging.filter(F.col(VERSION) < F.lit(window_start.astimezone(timezone.utc)))
    days = F.floor((F.lit(start_us) - F.unix_micros(VERSION)) / F.lit(86_400_000_000))
    return late.select(*KEYS, VERSION, days.cast("int").alias("days_late"))


def late_versions(spark: SparkSession, data_dir: str, window_start: datetime = EXTRACT_WINDOW_START) -> DataFrame:
    """Staged versions that changed before the extract window began."""
    return late_versions_of(read_dataset(spark, data_dir, "device_staging"), window_start)


LATE_VERSIONS_SQL = """
SELECT co_id, cd_seqno, upd_timestamp,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00') - epoch_us(upd_timestamp)) / 86400000000) AS INTEGER)
         AS days_late
FROM device_staging
WHERE upd_timestamp < TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""
