"""Daily maintenance of the device mirror: delete requests, daily loads, backfills."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stagehand.loads.mirror import DEVICE_KEYS, RefreshResult, refresh_mirror
from stagehand.loads.staging import SchemaStore, stage_dated_drop
from stagehand.sinks.tables import Table

log = logging.getLogger(__name__)

DEVICE_PATTERN = "device_extract_*.csv"
DEVICE_SCHEMA = "device_extract.json"


def apply_delete_requests(mirror: Table, requests: DataFrame) -> None:
    """Remove every mirror row whose (co_id, cd_seqno) a request names.

    A request with a NULL key part matches nothing; repeated requests and
    requests for unknown devices change nothing.
    """
    mirror.delete(requests.select(*DEVICE_KEYS), keys=DEVICE_KEYS)


def delete_expired_versions(mirror: Table, requests: DataFrame) -> None:
    """Remove mirror rows named by a request made after the row's version."""
    mirror.delete(
        requests.select(*DEVICE_KEYS, "requested_at"),
        keys=DEVICE_KEYS,
        condition="s.requested_at > t.upd_timestamp",
    )


def delete_then_refresh(staging: DataFrame, requests: DataFrame, mirror: Table, audit: Table,
                        run_id: str) -> RefreshResult:
    """Apply the delete requests, then refresh the reduced mirror from staging."""
    apply_delete_requests(mirror, requests)
    return refresh_mirror(staging, mirror, audit, run_id)


def daily_device_load(
    spark: SparkSession,
    drop_root: str,
    load_date: date,
    schemas: SchemaStore,
    staging: Table,
    mirror: Table,
    audit: Table,
    run_id: str,
) -> RefreshResult:
    """Stage one day's device files (overwriting ``staging``), then refresh the mirror from them."""
    stage_dated_drop(spark, drop_root, load_date, DEVICE_PATTERN, schemas.get(spark, DEVICE_SCHEMA), run_id, staging)
    return refresh_mirror(staging.read(), mirror, audit, run_id)


@dataclass
class BackfillReport:
    loaded: list[tuple[date, str]] = field(default_factory=list)
    failed_date: date | None = None
    error: str | None = None


def backfill_days(
    spark: SparkSession,
    drop_root: str,
    first: date,
    last: date,
    run_id_for: Callable[[date], str],
    schemas: SchemaStore,
    staging: Table,
    mirror: Table,
    audit: Table,
) -> BackfillReport:
    """Replay daily loads from ``first`` to ``last`` in date order, each on the
    mirror the previous day left. Stops at the first failing date, which is
    reported; the mirror then stays as the day before left it."""
    report = BackfillReport()
    day = first
    while day <= last:
        run_id = run_id_for(day)
        try:
            daily_device_load(spark, drop_root, day, schemas, staging, mirror, audit, run_id)
        except Exception as exc:
            report.failed_date, report.error = day, f"{type(exc).__name__}: {exc}"
            log.error("backfill stopped at %s (run %s): %s", day, run_id, report.error)
            break
        report.loaded.append((day, run_id))
        log.info("backfill loaded %s with run %s", day, run_id)
        day += timedelta(days=1)
    return report
