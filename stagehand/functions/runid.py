"""Run ids: one audit id per job run, stamped into a column of every written row."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_run_id(at: datetime | None = None, pid: int | None = None) -> str:
    """Two-digit year, three-digit day of year and five-digit second of day of
    the run's start in UTC, then the process id zero-padded to at least five
    digits, e.g. ``'240650312541807'``."""
    at = (at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    pid = os.getpid() if pid is None else pid
    second_of_day = at.hour * 3600 + at.minute * 60 + at.second
    return f"{at:%y}{at.timetuple().tm_yday:03d}{second_of_day:05d}{pid:05d}"


def stamp_run_id(df: DataFrame, run_id: str, column: str = "file_id") -> DataFrame:
    """Add ``column`` holding ``run_id`` on every row, or replace it in place."""
    return df.withColumn(column, F.lit(str(run_id)))
