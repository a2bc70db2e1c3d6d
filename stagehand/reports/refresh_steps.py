"""The building blocks of the mirror refresh, each as a query of its own.

The refresh can be written as one SQL statement: a per-key maximum joined
back to the staged rows, numbered after the mirror's high-water mark, and
flagged. These queries expose each step on the real tables (and a few related
checks), so that every step can be inspected and tested on its own. Each is
plain Spark: aggregates, joins, windows and built-in functions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stagehand.loads.mirror import CHANGE_FLAG, DEVICE_KEYS, latest_versions
from stagehand.operators.numbering import high_water_mark, number_rows
from stagehand.plans.job import Job, output_frame, path_table_source, run_job
from stagehand.sources.csv import parse_line, strip_line_end
from stagehand.sources.files import read_dataset, schema_from_json

KEYS = list(DEVICE_KEYS)

# Stands in for a NULL version where versions are compared with plain equality (UTC).
SENTINEL_VERSION = "4712-12-31 00:00:00"
_SENTINEL_MICROS = int(datetime(4712, 12, 31, tzinfo=timezone.utc).timestamp()) * 1_000_000


def agg_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest staged version per (co_id, cd_seqno) group, NULL key parts included
    as groups of their own; NULL when every version of the group is NULL."""
    staging = read_dataset(spark, data_dir, "device_staging")
    return staging.groupBy(*KEYS).agg(F.max("upd_timestamp").alias("max_upd_timestamp"))


GROUP_MAX_SQL = """
SELECT co_id, cd_seqno, max(upd_timestamp) AS max_upd_timestamp FROM device_staging GROUP BY co_id, cd_seqno
"""


def join_inner_multikey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows at their key's latest version, as an aggregate joined back on
    both key parts and the version compared NULL-safely.

    Gives the same rows as the window form (``latest_per_key``): NULL keys
    never match, and a key whose versions are all NULL keeps all its rows.
    """
    staging = read_dataset(spark, data_dir, "device_staging")
    latest = staging.groupBy(*KEYS).agg(F.max("upd_timestamp").alias("__max"))
    s, m = staging.alias("s"), latest.alias("m")
    cond = (
        (F.col("s.co_id") == F.col("m.co_id"))
        & (F.col("s.cd_seqno") == F.col("m.cd_seqno"))
        & F.col("s.upd_timestamp").eqNullSafe(F.col("m.__max"))
    )
    return s.join(m, cond, "inner").select("s.*")


def predicate_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows already at the staged latest version of their key, a NULL
    version matching a NULL one: rows a refresh rewrites without a change of version."""
    mirror = read_dataset(spark, data_dir, "device_mirror")
    batch_versions = latest_versions(read_dataset(spark, data_dir, "device_staging")).select(
        *KEYS, F.col("upd_timestamp").alias("batch_ts")
    ).distinct()
    return (
        mirror.join(batch_versions, KEYS)
        .filter(F.col("upd_timestamp").eqNullSafe(F.col("batch_ts")))
        .select(*KEYS, "row_num", "upd_timestamp")
    )


BATCH_VERSIONS_SQL = """
SELECT DISTINCT co_id, cd_seqno, upd_timestamp AS batch_ts FROM (
  SELECT *, max(upd_timestamp) OVER (PARTITION BY co_id, cd_seqno) AS mx
  FROM device_staging WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL)
WHERE upd_timestamp = mx OR mx IS NULL
"""

PREDICATE_NULL_SAFE_SQL = f"""
SELECT m.co_id, m.cd_seqno, m.row_num, m.upd_timestamp
FROM device_mirror m JOIN ({BATCH_VERSIONS_SQL}) b ON b.co_id = m.co_id AND b.cd_seqno = m.cd_seqno
WHERE m.upd_timestamp IS NOT DISTINCT FROM b.batch_ts
"""


def fn_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged row's comparable version: its upd_timestamp, or the sentinel
    version where it is NULL."""
    staging = read_dataset(spark, data_dir, "device_staging")
    sentinel = F.timestamp_micros(F.lit(_SENTINEL_MICROS))
    return staging.select(*KEYS, "upd_timestamp", F.coalesce("upd_timestamp", sentinel).alias("version_or_sentinel"))


COALESCE_SQL = f"""
SELECT co_id, cd_seqno, upd_timestamp,
       coalesce(upd_timestamp, CAST('{SENTINEL_VERSION}+00' AS TIMESTAMPTZ)) AS version_or_sentinel
FROM device_staging
"""


def fn_cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device drop lines whose upd_timestamp field misses the staging pattern
    (so stages as NULL) but casts as an ISO timestamp: the versions a
    correction of the extract could recover. Values are read as UTC wall-clock
    time, like the extracts."""
    stored = read_dataset(spark, data_dir, "schema_files").filter(F.col("file_name") == "device_extract.json")
    schema = schema_from_json(stored.first()["schema_json"])
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    lines = read_dataset(spark, data_dir, "drop_lines").filter(F.col("file_name").like("device_extract_%"))
    text = strip_line_end("line")
    parsed = lines.filter((F.col("line_no") > 1) & (text != "")).select(
        "drop_date", "file_name", "line_no",
        parse_line(text, schema)["upd_timestamp"].alias("typed"),
        parse_line(text, as_text)["upd_timestamp"].alias("raw"),
    )
    iso = F.expr("try_cast(concat(CAST(try_cast(raw AS TIMESTAMP_NTZ) AS STRING), 'Z') AS TIMESTAMP)")
    return parsed.filter(F.col("raw").isNotNull() & F.col("typed").isNull()).select(
        "drop_date", "file_name", "line_no", F.col("raw").alias("raw_value"), iso.alias("iso_value")
    ).filter(F.col("iso_value").isNotNull())


def fn_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract, the row_num range the next refresh assigns to its devices:
    the mirror's high-water mark plus the first and last batch positions."""
    staging, mirror = read_dataset(spark, data_dir, "device_staging"), read_dataset(spark, data_dir, "device_mirror")
    h = high_water_mark(mirror, "row_num")
    positions = number_rows(latest_versions(staging), KEYS, column="position")
    return positions.groupBy("co_id").agg(
        (F.lit(h) + F.min("position")).cast("bigint").alias("first_row_num"),
        (F.lit(h) + F.max("position")).cast("bigint").alias("last_row_num"),
    )


def agg_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirror's high-water mark: greatest row_num, or 0 when there is none."""
    mirror = read_dataset(spark, data_dir, "device_mirror")
    return mirror.agg(F.coalesce(F.max("row_num"), F.lit(0)).cast("bigint").alias("high_water_mark"))


HIGH_WATER_MARK_SQL = "SELECT CAST(coalesce(max(row_num), 0) AS BIGINT) AS high_water_mark FROM device_mirror"


def join_cross_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with the mirror's newest version attached to every row, and
    whether they are older than it.

    The one-row aggregate is a scalar subquery: Spark runs it once and uses the
    value as a constant, so no join is planned at all.
    """
    staging = read_dataset(spark, data_dir, "device_staging")
    mirror = read_dataset(spark, data_dir, "device_mirror")
    newest = mirror.agg(F.max("upd_timestamp")).scalar()
    return staging.select(
        *KEYS, "upd_timestamp", newest.alias("mirror_newest"), (F.col("upd_timestamp") < newest).alias("older")
    )


CROSS_SCALAR_SQL = """
SELECT co_id, cd_seqno, upd_timestamp, (SELECT max(upd_timestamp) FROM device_mirror) AS mirror_newest,
       upd_timestamp < (SELECT max(upd_timestamp) FROM device_mirror) AS older
FROM device_staging
"""


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh batch numbered 1..n in (co_id, cd_seqno) order, as for an empty mirror."""
    return number_rows(latest_versions(read_dataset(spark, data_dir, "device_staging")), KEYS, column="row_num")


def project_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh batch with its three change flags set to 'I'."""
    batch = latest_versions(read_dataset(spark, data_dir, "device_staging"))
    flag = F.lit(CHANGE_FLAG)
    return batch.select(
        *KEYS, "upd_timestamp", "cd_status",
        flag.alias("upd_cd_status"), flag.alias("upd_cd_deactiv_date"), flag.alias("action_flg"),
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """An export view of the mirror: device columns under business names and
    every contract column through a qualified star; devices without a contract
    row are left out."""
    m = read_dataset(spark, data_dir, "device_mirror").alias("m")
    c = read_dataset(spark, data_dir, "contracts").alias("c")
    return m.join(c, F.col("m.co_id") == F.col("c.co_id")).select(
        F.col("m.cd_seqno").alias("device_no"),
        F.col("m.cd_sm_num").alias("sim_serial"),
        F.col("m.cd_status").alias("device_status"),
        F.col("m.upd_timestamp").alias("changed_at"),
        "c.*",
    )


EXPORT_VIEW_SQL = """
SELECT m.cd_seqno AS device_no, m.cd_sm_num AS sim_serial, m.cd_status AS device_status,
       m.upd_timestamp AS changed_at, c.*
FROM device_mirror m JOIN contracts c ON c.co_id = m.co_id
"""


def scan_path_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rows of a path table (the mirror), read as a job source."""
    job = Job("read_mirror", sources=[path_table_source("mir", f"{data_dir.rstrip('/')}/device_mirror.parquet")])
    return output_frame(run_job(spark, job), job)


_BATCH_SQL = """
SELECT * EXCLUDE (mx) FROM (
  SELECT *, max(upd_timestamp) OVER (PARTITION BY co_id, cd_seqno) AS mx
  FROM device_staging WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL)
WHERE upd_timestamp = mx OR mx IS NULL
"""
# Batch rows are numbered in key order, ties ordered by the other staging columns, NULLs first.
_BATCH_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in ("co_id", "cd_seqno", "cd_activ_date", "cd_deactiv_date", "port_id", "cd_sm_num", "cd_status",
              "upd_timestamp", "cd_userlastmod", "file_id")
)

WINDOW_ROW_NUMBER_SQL = f"SELECT *, row_number() OVER (ORDER BY {_BATCH_ORDER}) AS row_num FROM ({_BATCH_SQL})"

PROJECT_FLAGS_SQL = f"""
SELECT co_id, cd_seqno, upd_timestamp, cd_status, 'I' AS upd_cd_status, 'I' AS upd_cd_deactiv_date, 'I' AS action_flg
FROM ({_BATCH_SQL})
"""

ROW_NUM_RANGES_SQL = f"""
WITH p AS (SELECT co_id, row_number() OVER (ORDER BY {_BATCH_ORDER}) AS pos FROM ({_BATCH_SQL})),
h AS (SELECT coalesce(max(row_num), 0) AS h FROM device_mirror)
SELECT co_id, CAST((SELECT h FROM h) + min(pos) AS BIGINT) AS first_row_num,
       CAST((SELECT h FROM h) + max(pos) AS BIGINT) AS last_row_num
FROM p GROUP BY co_id
"""
