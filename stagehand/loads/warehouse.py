"""One day's load of the whole warehouse, and the archive of its old devices."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stagehand.loads.daily import DEVICE_PATTERN, DEVICE_SCHEMA
from stagehand.loads.mirror import refresh_mirror
from stagehand.loads.staging import SchemaStore, stage_dated_drop
from stagehand.plans.declared import job_from_json
from stagehand.plans.job import JobResult, run_job
from stagehand.sinks.tables import Table
from stagehand.sources.files import NoMatchingFilesError

log = logging.getLogger(__name__)


@dataclass
class Warehouse:
    """The tables of the warehouse. ``staging`` gives the staging table of a kind of extract."""

    contracts: Table
    ports: Table
    mirror: Table
    audit: Table
    staging: Callable[[str], Table]


@dataclass
class LoadReport:
    """Loads that completed, and the one that failed."""

    completed: list[str] = field(default_factory=list)
    failed: str | None = None


class WarehouseLoadError(RuntimeError):
    def __init__(self, report: LoadReport, cause: BaseException):
        super().__init__(f"the load of {report.failed} failed after {report.completed}: {cause}")
        self.report = report


def load_day(spark: SparkSession, drop_root: str, day: date, schemas: SchemaStore, warehouse: Warehouse, run_id: str) -> LoadReport:
    """Load contracts, ports and the device mirror from the extracts of ``day``.

    Each extract overwrites its staging table. Contracts and ports are upserted by
    their ids; ports come without their activation date, so known ones keep theirs.
    A day without port files leaves the ports as they are. If a load fails,
    :class:`WarehouseLoadError` tells which ones were complete; running the day again
    repeats them without harm.
    """
    report = LoadReport()

    def staged(kind: str, pattern: str, schema_file: str) -> DataFrame:
        table = warehouse.staging(kind)
        stage_dated_drop(spark, drop_root, day, pattern, schemas.get(spark, schema_file), run_id, table)
        return table.read()

    def contracts() -> None:
        warehouse.contracts.upsert(staged("contract_master", "contract_master_*.csv", "contract_master.json"), ["co_id"])

    def ports() -> None:
        try:
            rows = staged("port_master", "port_master_*.csv", "port_master.json")
        except NoMatchingFilesError:
            log.info("no port files on %s", day)
            return
        warehouse.ports.upsert(rows, ["port_id"], keep=["port_activ"])

    def devices() -> None:
        refresh_mirror(staged("device_extract", DEVICE_PATTERN, DEVICE_SCHEMA), warehouse.mirror, warehouse.audit, run_id)

    for name, load in {"contracts": contracts, "ports": ports, "device mirror": devices}.items():
        try:
            load()
        except Exception as exc:
            report.failed = name
            raise WarehouseLoadError(report, exc) from exc
        report.completed.append(name)
    return report


def delivered_devices(mirror: DataFrame, contracts: DataFrame, ports: DataFrame) -> DataFrame:
    """Every row of the mirror with its contract and port, or NULLs where there is none."""
    return (
        mirror.select("co_id", "cd_seqno", "port_id", "cd_status", "upd_timestamp", "file_id")
        .join(contracts.select("co_id", "customer_id", "tmcode", "co_status"), "co_id", "left")
        .join(ports.select("port_id", "hlcode", "port_status"), "port_id", "left")
        .select("co_id", "cd_seqno", "port_id", "cd_status", "upd_timestamp", "file_id",
                "customer_id", "tmcode", "co_status", "hlcode", "port_status")
    )


#: Both sinks get the rows as they were before the first one rewrites the mirror.
ARCHIVE_JOB = """
{"name": "archive_deactivated_devices",
 "sources": [{"name": "mirror", "kind": "path_table", "path": "$#MIRROR#"}],
 "steps": [
   {"name": "marked", "sql": "SELECT *, coalesce(lower(trim(cd_status)) = 'd' AND cd_deactiv_date < DATE '$#CUTOFF#', false) AS is_gone FROM mirror"},
   {"name": "staying", "sql": "SELECT * EXCEPT (is_gone) FROM marked WHERE NOT is_gone"},
   {"name": "gone", "sql": "SELECT * EXCEPT (is_gone) FROM marked WHERE is_gone"}],
 "sinks": [
   {"frame": "staying", "kind": "path_table", "path": "$#MIRROR#", "mode": "overwrite"},
   {"frame": "gone", "kind": "files", "path": "$#ARCHIVE#", "mode": "append", "stamp_column": "archive_id"}]}
"""


def archive_devices(spark: SparkSession, mirror: str, archive: str, cutoff: date, run_id: str) -> JobResult:
    """Move devices deactivated before ``cutoff`` from the path table ``mirror`` to the
    folder ``archive``, stamped with the run id."""
    return run_job(spark, job_from_json(ARCHIVE_JOB, [f"MIRROR={mirror}", f"ARCHIVE={archive}", f"CUTOFF={cutoff}"]), run_id)


ARCHIVED_DEVICES_SQL = """
SELECT *, '240650000000001' AS archive_id FROM device_mirror
WHERE lower(trim(cd_status)) = 'd' AND cd_deactiv_date < DATE '2024-01-01'
"""
