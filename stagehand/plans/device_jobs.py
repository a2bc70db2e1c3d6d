"""Jobs over the device warehouse built with the job model.

Each ``<job>(spark, data_dir, ...)`` declares sources, steps and sinks over a
folder of Parquet datasets and returns the frame the job produces.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.normalize import norm_status
from stagehand.functions.runid import new_run_id, stamp_run_id
from stagehand.plans.chains import apply_chain, apply_chains
from stagehand.plans.job import (
    Job,
    PythonStep,
    SinkError,
    Source,
    SqlStep,
    custom_sink,
    custom_source,
    files_sink,
    frame_source,
    output_frame,
    parquet_source,
    query_source,
    run_job,
    table_sink,
)
from stagehand.plans.params import resolve_templates
from stagehand.plans.storage import STORAGE_LEVELS
from stagehand.runtime import scratch_path
from stagehand.sinks.tables import PathTable
from stagehand.sources.files import read_dataset


def _dataset(name: str, data_dir: str, table: str, storage: str | None = None) -> Source:
    return parquet_source(name, data_dir, f"{table}.parquet", storage)


def named_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources read in order, the last a SQL query over the first two: mirror rows per rate plan."""
    job = Job(
        "devices_per_plan",
        sources=[
            _dataset("mir", data_dir, "device_mirror"),
            _dataset("con", data_dir, "contracts"),
            # Mirror rows are counted per contract before the join.
            query_source(
                "per_plan",
                "SELECT con.tmcode, sum(m.n) AS n_devices "
                "FROM (SELECT co_id, count(*) AS n FROM mir GROUP BY co_id) m "
                "JOIN con ON con.co_id = m.co_id GROUP BY con.tmcode",
            ),
        ],
    )
    return output_frame(run_job(spark, job), job)


DEVICES_PER_PLAN_SQL = """
SELECT c.tmcode, count(*) AS n_devices FROM device_mirror m JOIN contracts c ON c.co_id = m.co_id GROUP BY c.tmcode
"""


def sql_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two SQL steps in order: deactivated staged rows, then their count per last modifier."""
    job = Job(
        "deactivations_by_user",
        sources=[_dataset("stg", data_dir, "device_staging")],
        steps=[
            SqlStep("deact", "SELECT * FROM stg WHERE lower(trim(cd_status)) = 'd'"),
            SqlStep("by_user", "SELECT cd_userlastmod, count(*) AS n FROM deact GROUP BY cd_userlastmod"),
        ],
    )
    return output_frame(run_job(spark, job), job)


DEACTIVATIONS_BY_USER_SQL = """
SELECT cd_userlastmod, count(*) AS n FROM device_staging WHERE lower(trim(cd_status)) = 'd' GROUP BY cd_userlastmod
"""


def devices_per_hlr(spark: SparkSession, frames) -> DataFrame:
    """Mirror rows per home location register of their port (counted per port before the join)."""
    per_port = frames["mir"].groupBy("port_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_port.join(frames["prt"].select("port_id", "hlcode"), "port_id")
        .groupBy("hlcode")
        .agg(F.sum("n").cast("bigint").alias("n_devices"))
    )


def python_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """A function step (devices per HLR) read by a later SQL step that adds each HLR's share."""
    job = Job(
        "hlr_shares",
        sources=[_dataset("mir", data_dir, "device_mirror"), _dataset("prt", data_dir, "ports")],
        steps=[
            PythonStep("per_hlr", devices_per_hlr),
            SqlStep("shares", "SELECT hlcode, n_devices, n_devices / sum(n_devices) OVER () AS share FROM per_hlr"),
        ],
    )
    return output_frame(run_job(spark, job), job)


HLR_SHARES_SQL = """
WITH h AS (SELECT p.hlcode, count(*) AS n_devices FROM device_mirror m JOIN ports p ON p.port_id = m.port_id GROUP BY 1)
SELECT hlcode, n_devices, n_devices / sum(n_devices) OVER () AS share FROM h
"""


def cache_levels(spark: SparkSession, data_dir: str, levels=tuple(STORAGE_LEVELS)) -> DataFrame:
    """The staging table persisted at each named level and counted while persisted.

    One job per level; each job releases its persisted data when it ends.
    Counts do not depend on the level.
    """
    counts: list[tuple[str, int]] = []
    for level in levels:
        job = Job(
            f"cache_{level}",
            sources=[_dataset("stg", data_dir, "device_staging", storage=level)],
            sinks=[custom_sink("stg", lambda s, df, lv=level: counts.append((lv, df.count())), label="count")],
        )
        run_job(spark, job)
    return spark.createDataFrame(counts, "level string, n_rows bigint")


def status_normalised(df: DataFrame) -> DataFrame:
    return df.withColumn("status", norm_status("cd_status"))


def active_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == "a")


def device_projection(df: DataFrame) -> DataFrame:
    return df.select("co_id", "cd_seqno", "status", "upd_timestamp")


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise status, keep active rows, project: applied left to right."""
    return apply_chain(read_dataset(spark, data_dir, "device_staging"), [status_normalised, active_only, device_projection])


ACTIVE_STAGED_SQL = """
SELECT co_id, cd_seqno, lower(trim(cd_status)) AS status, upd_timestamp FROM device_staging
WHERE lower(trim(cd_status)) = 'a'
"""


def per_frame_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active contracts and active ports, each through its own chain, counted per frame."""
    frames = {"contracts": read_dataset(spark, data_dir, "contracts"), "ports": read_dataset(spark, data_dir, "ports")}
    out = apply_chains(
        frames,
        [[lambda df: df.filter(norm_status("co_status") == "a")], [lambda df: df.filter(norm_status("port_status") == "a")]],
    )
    return reduce(
        DataFrame.unionByName,
        [df.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("frame"), "n_rows") for name, df in out.items()],
    )


ACTIVE_MASTERS_SQL = """
SELECT 'contracts' AS frame, count(*) AS n_rows FROM contracts WHERE lower(trim(co_status)) = 'a'
UNION ALL
SELECT 'ports', count(*) FROM ports WHERE lower(trim(port_status)) = 'a'
"""


class FrameKeeper:
    """A custom sink that keeps the frame it receives."""

    def __init__(self):
        self.frames: list[DataFrame] = []

    def __call__(self, spark: SparkSession, df: DataFrame) -> None:
        self.frames.append(df)


def custom_source_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-supplied reader (the ports table) and writer (keeps the frame), no steps."""
    keeper = FrameKeeper()
    job = Job(
        "custom_io",
        sources=[custom_source("ports", lambda s: read_dataset(s, data_dir, "ports"))],
        sinks=[custom_sink("ports", keeper)],
    )
    run_job(spark, job)
    return keeper.frames[0]


def substitute_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested run's SQL template with its placeholders resolved from its arguments."""
    return resolve_templates(read_dataset(spark, data_dir, "sql_templates"), read_dataset(spark, data_dir, "job_runs"))


def stamp_run_id_query(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The staging table with file_id replaced by one run id for every row."""
    return stamp_run_id(read_dataset(spark, data_dir, "device_staging"), run_id or new_run_id(), "file_id")


def null_key_quarantine(spark: SparkSession, data_dir: str, run_id: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Staging rows with an incomplete device key, written to a quarantine table stamped with the run id."""
    target = PathTable(spark, quarantine_path or scratch_path(spark, "quarantine"))
    job = Job(
        "null_key_quarantine",
        sources=[_dataset("stg", data_dir, "device_staging")],
        steps=[SqlStep("incomplete", "SELECT * FROM stg WHERE co_id IS NULL OR cd_seqno IS NULL")],
        sinks=[table_sink("incomplete", target, mode="overwrite", stamp_column="file_id")],
    )
    run_job(spark, job, run_id)
    return target.read()


def scan_parquet(spark: SparkSession, data_dir: str, pattern: str = "device_staging*.parquet",
                 schema_file: str | None = None) -> DataFrame:
    """Every row of the Parquet files of a folder matching a glob, under the files' own schema.

    A stored schema file, if named, is ignored for Parquet.
    """
    job = Job("scan_parquet", sources=[parquet_source("rows", data_dir, pattern)])
    return output_frame(run_job(spark, job), job)


def sink_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ports table written to a new folder in modes error, append and ignore, then read back.

    A final write in mode error must fail and change nothing.
    """
    folder = folder or scratch_path(spark, "ports-files")
    sinks = [files_sink("ports", folder, mode=m) for m in ("error", "append", "ignore")]
    run_job(spark, Job("ports_to_files", sources=[_dataset("ports", data_dir, "ports")], sinks=sinks, snapshot=()))
    try:
        run_job(spark, Job("ports_again", sources=[_dataset("ports", data_dir, "ports")],
                           sinks=[files_sink("ports", folder, mode="error")]))
    except SinkError:
        pass
    else:
        raise AssertionError(f"a write in mode error to existing {folder} did not fail")
    return spark.read.parquet(folder)


def sink_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """A catalog table created from contracts, then appended with the columns in reverse order.

    Appends resolve columns by name, so the values land in the right columns.
    """
    table = table or f"stagehand_contracts_{uuid.uuid4().hex[:12]}"
    contracts = read_dataset(spark, data_dir, "contracts")
    job = Job(
        "contracts_to_table",
        sources=[frame_source("contracts", contracts), frame_source("reversed", contracts.select(*reversed(contracts.columns)))],
        sinks=[table_sink("contracts", table, mode="error"), table_sink("reversed", table, mode="append")],
    )
    run_job(spark, job)
    return spark.table(table)
