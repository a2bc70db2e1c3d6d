"""Device reports over the mirror, the staging table and the contract master,
and read-only previews of what a mirror refresh would do.

Each ``<report>(spark, data_dir, ...)`` reads a folder of Parquet datasets;
``*_SQL`` constants state the same result in plain SQL over tables of the
same names, for the test suite.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.functions.normalize import norm_status
from stagehand.loads.mirror import DEVICE_KEYS, change_summary, latest_versions
from stagehand.operators.numbering import continue_sequence as number_after
from stagehand.operators.numbering import number_rows
from stagehand.sources.files import read_dataset

KEYS = list(DEVICE_KEYS)

# The batch of a mirror refresh in SQL: latest version per complete key, ties kept.
BATCH_SQL = """
SELECT * EXCLUDE (mx) FROM (
  SELECT *, max(upd_timestamp) OVER (PARTITION BY co_id, cd_seqno) AS mx
  FROM device_staging WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL)
WHERE upd_timestamp = mx OR mx IS NULL
"""


def active_as_of(mirror: DataFrame, as_of: date) -> DataFrame:
    """Mirror rows active on ``as_of``: status 'a', activated on or before it,
    not deactivated on or before it."""
    day = F.lit(as_of).cast("date")
    return mirror.filter(
        (norm_status("cd_status") == "a")
        & F.col("cd_activ_date").isNotNull()
        & (F.col("cd_activ_date") <= day)
        & (F.col("cd_deactiv_date").isNull() | (F.col("cd_deactiv_date") > day))
    ).select(*KEYS, "row_num", "port_id")


def active_devices_as_of(spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 3)) -> DataFrame:
    """Mirror devices that were active on a given date."""
    return active_as_of(read_dataset(spark, data_dir, "device_mirror"), as_of)


ACTIVE_DEVICES_SQL = """
SELECT co_id, cd_seqno, row_num, port_id FROM device_mirror
WHERE lower(trim(cd_status)) = 'a' AND cd_activ_date IS NOT NULL AND cd_activ_date <= DATE '2024-03-03'
  AND (cd_deactiv_date IS NULL OR cd_deactiv_date > DATE '2024-03-03')
"""


def customer_counts_of(contracts: DataFrame, mirror: DataFrame) -> DataFrame:
    """Per customer: contracts, distinct mirror devices, and devices with an active row.

    The mirror is reduced to one row per device, then to one row per contract,
    before it meets the contract master: a contract holding a large share of
    the devices reaches the join as a single row.
    """
    devices = mirror.groupBy(*KEYS).agg(F.max((norm_status("cd_status") == "a").cast("int")).alias("active"))
    per_contract = devices.groupBy("co_id").agg(
        F.count(F.lit(1)).alias("n_devices"), F.sum(F.coalesce("active", F.lit(0))).alias("n_active")
    )
    per_customer = (
        per_contract.join(contracts.select("co_id", "customer_id"), "co_id")
        .groupBy("customer_id")
        .agg(F.sum("n_devices").alias("n_devices"), F.sum("n_active").alias("n_active"))
    )
    return (
        contracts.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_contracts"))
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            "n_contracts",
            F.coalesce("n_devices", F.lit(0)).cast("bigint").alias("n_devices"),
            F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
        )
    )


def customer_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: contracts, devices in the mirror, and active devices."""
    return customer_counts_of(read_dataset(spark, data_dir, "contracts"), read_dataset(spark, data_dir, "device_mirror"))


CUSTOMER_DEVICE_COUNTS_SQL = """
WITH d AS (
  SELECT co_id, cd_seqno, max(CASE WHEN lower(trim(cd_status)) = 'a' THEN 1 ELSE 0 END) AS active
  FROM device_mirror GROUP BY 1, 2),
pc AS (
  SELECT c.customer_id, count(*) AS n_devices, sum(d.active) AS n_active
  FROM d JOIN contracts c ON c.co_id = d.co_id GROUP BY 1)
SELECT c.customer_id, count(*) AS n_contracts,
       CAST(coalesce(any_value(pc.n_devices), 0) AS BIGINT) AS n_devices,
       CAST(coalesce(any_value(pc.n_active), 0) AS BIGINT) AS n_active
FROM contracts c LEFT JOIN pc ON pc.customer_id = c.customer_id
GROUP BY c.customer_id
"""


def plan_status_rollup_of(mirror: DataFrame, contracts: DataFrame) -> DataFrame:
    """Mirror rows per (rate plan, status), with per-plan subtotals and a grand total.

    Mirror rows are counted per (contract, status) before the join, so each
    contract meets the contract master as a handful of rows.
    """
    per_contract = mirror.groupBy("co_id", norm_status("cd_status").alias("status")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    joined = per_contract.join(contracts.select("co_id", "tmcode"), "co_id")
    return joined.rollup("tmcode", "status").agg(
        F.grouping_id().alias("__g"), F.sum("n_rows").cast("bigint").alias("n")
    ).select(
        F.when(F.col("__g") == 0, "detail").when(F.col("__g") == 1, "plan").otherwise("all").alias("level"),
        "tmcode",
        "status",
        "n",
    )


def sql_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror devices by rate plan and normalised status, with subtotals and a total."""
    return plan_status_rollup_of(read_dataset(spark, data_dir, "device_mirror"), read_dataset(spark, data_dir, "contracts"))


PLAN_STATUS_ROLLUP_SQL = """
SELECT CASE grouping(tmcode, status) WHEN 0 THEN 'detail' WHEN 1 THEN 'plan' ELSE 'all' END AS level,
       tmcode, status, count(*) AS n
FROM (SELECT c.tmcode, lower(trim(m.cd_status)) AS status
      FROM device_mirror m JOIN contracts c ON c.co_id = m.co_id)
GROUP BY ROLLUP (tmcode, status)
"""


def top_contracts_of(mirror: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts with the most distinct devices, ties by smaller co_id, ranked 1..k."""
    per_contract = mirror.groupBy("co_id").agg(F.countDistinct("cd_seqno").alias("n_devices"))
    order = [F.col("n_devices").desc(), F.col("co_id").asc()]
    top = per_contract.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "co_id", "n_devices")


def sql_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten contracts with the most devices in the mirror."""
    return top_contracts_of(read_dataset(spark, data_dir, "device_mirror"))


TOP_CONTRACTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_devices DESC, co_id) AS INTEGER) AS rank, co_id, n_devices
FROM (SELECT co_id, count(DISTINCT cd_seqno) AS n_devices FROM device_mirror GROUP BY co_id)
ORDER BY n_devices DESC, co_id
LIMIT 10
"""


def approx_devices_by_status_of(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct complete device keys per normalised status (HyperLogLog++).

    Each task keeps a fixed-size sketch per status, so memory does not grow
    with the number of devices. ``rsd`` is the sketch's relative standard
    deviation.
    """
    complete = staging.filter(F.col("co_id").isNotNull() & F.col("cd_seqno").isNotNull())
    return complete.groupBy(norm_status("cd_status").alias("status")).agg(
        F.approx_count_distinct(F.struct(*KEYS), rsd=rsd).cast("double").alias("approx_devices")
    )


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct devices per normalised status in staging."""
    return approx_devices_by_status_of(read_dataset(spark, data_dir, "device_staging"))


def conflict_keys_of(staging: DataFrame, mirror: DataFrame) -> DataFrame:
    """Keys with mirror rows and two or more batch rows: the keys that fail a refresh."""
    tied = (
        latest_versions(staging)
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("n_batch_rows"), F.max("upd_timestamp").alias("latest_ts"))
        .filter(F.col("n_batch_rows") >= 2)
    )
    in_mirror = mirror.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_mirror_rows"))
    return tied.join(in_mirror, KEYS).select(*KEYS, "n_batch_rows", "n_mirror_rows", "latest_ts")


def merge_conflict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that would make a mirror refresh fail on a double match."""
    return conflict_keys_of(read_dataset(spark, data_dir, "device_staging"), read_dataset(spark, data_dir, "device_mirror"))


MERGE_CONFLICT_KEYS_SQL = f"""
WITH b AS ({BATCH_SQL}),
t AS (SELECT co_id, cd_seqno, count(*) AS n_batch_rows, max(upd_timestamp) AS latest_ts
      FROM b GROUP BY 1, 2 HAVING count(*) >= 2),
m AS (SELECT co_id, cd_seqno, count(*) AS n_mirror_rows FROM device_mirror GROUP BY 1, 2)
SELECT t.co_id, t.cd_seqno, t.n_batch_rows, m.n_mirror_rows, t.latest_ts
FROM t JOIN m ON m.co_id = t.co_id AND m.cd_seqno = t.cd_seqno
"""


def mirror_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, updated and untouched mirror rows, and staging rows left out, of a refresh."""
    return change_summary(read_dataset(spark, data_dir, "device_staging"), read_dataset(spark, data_dir, "device_mirror"))


MIRROR_CHANGE_SUMMARY_SQL = f"""
WITH b AS ({BATCH_SQL}),
bk AS (SELECT co_id, cd_seqno, count(*) AS n FROM b GROUP BY 1, 2),
mk AS (SELECT co_id, cd_seqno, count(*) AS n FROM device_mirror GROUP BY 1, 2)
SELECT 'inserted' AS outcome, CAST(coalesce(sum(bk.n), 0) AS BIGINT) AS n
  FROM bk WHERE NOT EXISTS (SELECT 1 FROM mk WHERE mk.co_id = bk.co_id AND mk.cd_seqno = bk.cd_seqno)
UNION ALL
SELECT 'updated', CAST(coalesce(sum(mk.n), 0) AS BIGINT)
  FROM mk WHERE EXISTS (SELECT 1 FROM bk WHERE mk.co_id = bk.co_id AND mk.cd_seqno = bk.cd_seqno)
UNION ALL
SELECT 'untouched', CAST(coalesce(sum(mk.n), 0) AS BIGINT)
  FROM mk WHERE NOT EXISTS (SELECT 1 FROM bk WHERE mk.co_id = bk.co_id AND mk.cd_seqno = bk.cd_seqno)
UNION ALL
SELECT 'null_key', count(*) FROM device_staging WHERE co_id IS NULL OR cd_seqno IS NULL
UNION ALL
SELECT 'superseded', (SELECT count(*) FROM device_staging WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL)
                     - (SELECT count(*) FROM b)
"""


def stale_overwrites_of(staging: DataFrame, mirror: DataFrame) -> DataFrame:
    """(mirror row, batch row) pairs of one key where the batch version is older."""
    batch = latest_versions(staging).filter(F.col("upd_timestamp").isNotNull()).select(
        *KEYS, F.col("upd_timestamp").alias("batch_ts")
    )
    current = mirror.filter(F.col("upd_timestamp").isNotNull()).select(
        *KEYS, F.col("row_num").alias("mirror_row_num"), F.col("upd_timestamp").alias("mirror_ts")
    )
    return current.join(batch, KEYS).filter(F.col("batch_ts") < F.col("mirror_ts")).select(
        *KEYS, "mirror_row_num", "mirror_ts", "batch_ts"
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices where a refresh would replace a newer mirror version with an older staged one."""
    return stale_overwrites_of(read_dataset(spark, data_dir, "device_staging"), read_dataset(spark, data_dir, "device_mirror"))


STALE_OVERWRITES_SQL = f"""
WITH b AS ({BATCH_SQL})
SELECT m.co_id, m.cd_seqno, m.row_num AS mirror_row_num, m.upd_timestamp AS mirror_ts, b.upd_timestamp AS batch_ts
FROM device_mirror m JOIN b ON b.co_id = m.co_id AND b.cd_seqno = m.cd_seqno
WHERE b.upd_timestamp < m.upd_timestamp
"""


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest staged rows per device key, ties and repeats kept."""
    return latest_versions(read_dataset(spark, data_dir, "device_staging"))


LATEST_PER_KEY_SQL = BATCH_SQL


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row numbered 1..N in (co_id, cd_seqno) order, NULLs first."""
    return number_rows(read_dataset(spark, data_dir, "device_staging"), KEYS, column="n")


def continue_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with a complete key numbered after the mirror's highest row_num."""
    staging = read_dataset(spark, data_dir, "device_staging")
    batch = staging.filter(F.col("co_id").isNotNull() & F.col("cd_seqno").isNotNull())
    return number_after(batch, read_dataset(spark, data_dir, "device_mirror"), KEYS, column="row_num")


# Staging columns in table order: numbering breaks ties between equal keys by these, ascending, NULLs first.
_STAGING_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in ("co_id", "cd_seqno", "cd_activ_date", "cd_deactiv_date", "port_id", "cd_sm_num", "cd_status",
              "upd_timestamp", "cd_userlastmod", "file_id")
)

GLOBAL_ROW_NUMBER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {_STAGING_ORDER}) AS n FROM device_staging
"""

CONTINUE_SEQUENCE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {_STAGING_ORDER})
          + (SELECT coalesce(max(row_num), 0) FROM device_mirror) AS row_num
FROM device_staging WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL
"""


def refresh_status_changes_of(staging: DataFrame, mirror: DataFrame) -> DataFrame:
    """How a refresh would move mirror statuses: one row per (from_status, to_status)
    with ``n`` the (mirror row, batch row) pairs of one key having those
    normalised statuses; NULL is a status of its own.

    Both sides are counted per (key, status) before the join, so repeated rows
    and ties do not multiply rows until the final sum.
    """
    batch = latest_versions(staging).groupBy(*KEYS, norm_status("cd_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n_to")
    )
    current = mirror.groupBy(*KEYS, norm_status("cd_status").alias("from_status")).agg(F.count(F.lit(1)).alias("n_from"))
    return (
        current.join(batch, KEYS)
        .groupBy("from_status", "to_status")
        .agg(F.sum(F.col("n_from") * F.col("n_to")).cast("bigint").alias("n"))
    )


def refresh_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status moves a mirror refresh would apply, from mirror status to staged status."""
    return refresh_status_changes_of(read_dataset(spark, data_dir, "device_staging"), read_dataset(spark, data_dir, "device_mirror"))


REFRESH_STATUS_CHANGES_SQL = f"""
WITH b AS ({BATCH_SQL})
SELECT lower(trim(m.cd_status)) AS from_status, lower(trim(b.cd_status)) AS to_status, count(*) AS n
FROM device_mirror m JOIN b ON b.co_id = m.co_id AND b.cd_seqno = m.cd_seqno
GROUP BY 1, 2
"""
