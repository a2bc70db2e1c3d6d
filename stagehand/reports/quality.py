"""Data-quality checks on staging, mirror and master tables.

Each ``<check>(spark, data_dir)`` reads a folder of Parquet datasets; the
``*_SQL`` constants state the same result in plain SQL over tables of the
same names, for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.normalize import is_canonical_serial, norm_serial
from stagehand.sources.files import read_dataset

KEYS = ["co_id", "cd_seqno"]


def exact_duplicates_of(df: DataFrame, count_column: str = "n_copies") -> DataFrame:
    """Distinct rows occurring two or more times, with their number of copies.

    Grouping compares NULL equal to NULL and text exactly. Partial counts are
    combined map-side, so a heavily copied row costs one row per map task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_column)).filter(F.col(count_column) >= 2)


def staging_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated exactly in the staging table and how often each occurs."""
    return exact_duplicates_of(read_dataset(spark, data_dir, "device_staging"))


STAGING_EXACT_DUPLICATES_SQL = """
SELECT co_id, cd_seqno, cd_activ_date, cd_deactiv_date, port_id, cd_sm_num, cd_status, upd_timestamp,
       cd_userlastmod, file_id, count(*) AS n_copies
FROM device_staging
GROUP BY ALL
HAVING count(*) >= 2
"""


def duplicate_keys_of(mirror: DataFrame) -> DataFrame:
    return (
        mirror.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("row_num").alias("n_row_nums"))
        .filter(F.col("n_rows") >= 2)
    )


def mirror_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device keys held by more than one mirror row."""
    return duplicate_keys_of(read_dataset(spark, data_dir, "device_mirror"))


MIRROR_DUPLICATE_KEYS_SQL = """
SELECT co_id, cd_seqno, count(*) AS n_rows, count(DISTINCT row_num) AS n_row_nums
FROM device_mirror
GROUP BY co_id, cd_seqno
HAVING count(*) >= 2
"""


def shared_ports_of(mirror: DataFrame) -> DataFrame:
    """Ports held by two or more distinct device keys, with the smallest key."""
    holders = mirror.filter(F.col("port_id").isNotNull()).select("port_id", *KEYS).distinct()
    return (
        holders.groupBy("port_id")
        .agg(F.count(F.lit(1)).alias("n_devices"), F.min(F.struct(*KEYS)).alias("first"))
        .filter(F.col("n_devices") >= 2)
        .select("port_id", "n_devices", F.col("first.co_id").alias("first_co_id"),
                F.col("first.cd_seqno").alias("first_cd_seqno"))
    )


def port_sharing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports that the mirror assigns to more than one device."""
    return shared_ports_of(read_dataset(spark, data_dir, "device_mirror"))


PORT_SHARING_CONFLICTS_SQL = """
SELECT port_id, count(*) AS n_devices,
       min(struct_pack(co_id, cd_seqno)).co_id AS first_co_id,
       min(struct_pack(co_id, cd_seqno)).cd_seqno AS first_cd_seqno
FROM (SELECT DISTINCT port_id, co_id, cd_seqno FROM device_mirror WHERE port_id IS NOT NULL)
GROUP BY port_id
HAVING count(*) >= 2
"""


def malformed_serials_of(staging: DataFrame) -> DataFrame:
    """Rows whose SIM serial, blanks removed, is not 19 digits starting with 89."""
    return staging.filter(F.col("cd_sm_num").isNotNull() & ~is_canonical_serial("cd_sm_num")).select(
        *KEYS, "cd_sm_num", F.length("cd_sm_num").cast("int").alias("sm_length")
    )


def sql_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged SIM serial numbers that are malformed."""
    return malformed_serials_of(read_dataset(spark, data_dir, "device_staging"))


MALFORMED_SERIALS_SQL = """
SELECT co_id, cd_seqno, cd_sm_num, CAST(length(cd_sm_num) AS INTEGER) AS sm_length
FROM device_staging
WHERE cd_sm_num IS NOT NULL
  AND NOT regexp_full_match(replace(cd_sm_num, ' ', ''), '89[0-9]{17}')
"""


def orphans_of(mirror: DataFrame, contracts: DataFrame, ports: DataFrame) -> DataFrame:
    """Mirror rows whose contract, or whose non-NULL port, is missing from the masters.

    Both masters are unique on their key, so the left joins keep the mirror's
    multiplicity; only the key and a marker of each master is read.
    """
    con = contracts.select("co_id", F.lit(True).alias("__has_contract"))
    prt = ports.select("port_id", F.lit(True).alias("__has_port"))
    joined = mirror.select(*KEYS, "row_num", "port_id").join(con, "co_id", "left").join(prt, "port_id", "left")
    no_contract = F.col("__has_contract").isNull()
    no_port = F.col("port_id").isNotNull() & F.col("__has_port").isNull()
    return joined.filter(no_contract | no_port).select(
        *KEYS,
        "row_num",
        F.when(no_contract & no_port, "both").when(no_contract, "contract").otherwise("port").alias("missing"),
    )


def sql_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror devices whose contract or port is missing from the master tables."""
    return orphans_of(*(read_dataset(spark, data_dir, t) for t in ("device_mirror", "contracts", "ports")))


ORPHANS_SQL = """
SELECT m.co_id, m.cd_seqno, m.row_num,
       CASE WHEN c.co_id IS NULL AND m.port_id IS NOT NULL AND p.port_id IS NULL THEN 'both'
            WHEN c.co_id IS NULL THEN 'contract' ELSE 'port' END AS missing
FROM device_mirror m
LEFT JOIN contracts c ON c.co_id = m.co_id
LEFT JOIN ports p ON p.port_id = m.port_id
WHERE c.co_id IS NULL OR (m.port_id IS NOT NULL AND p.port_id IS NULL)
"""


def serial_mismatches_of(mirror: DataFrame, ports: DataFrame) -> DataFrame:
    """Mirror rows whose normalised SIM serial is NULL or differs from their port's."""
    joined = mirror.select(*KEYS, "row_num", "port_id", "cd_sm_num").join(
        ports.select("port_id", "sm_num"), "port_id"
    )
    mine, theirs = norm_serial("cd_sm_num"), norm_serial("sm_num")
    return joined.filter(mine.isNull() | (mine != theirs)).select(*KEYS, "row_num", "port_id", "cd_sm_num", "sm_num")


def sql_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror devices whose SIM serial differs from their port's serial once normalised."""
    return serial_mismatches_of(read_dataset(spark, data_dir, "device_mirror"), read_dataset(spark, data_dir, "ports"))


SERIAL_MISMATCHES_SQL = """
WITH j AS (
  SELECT m.co_id, m.cd_seqno, m.row_num, m.port_id, m.cd_sm_num, p.sm_num,
         regexp_replace(upper(replace(m.cd_sm_num, ' ', '')), 'F$', '') AS a,
         regexp_replace(upper(replace(p.sm_num, ' ', '')), 'F$', '') AS b
  FROM device_mirror m JOIN ports p ON p.port_id = m.port_id)
SELECT co_id, cd_seqno, row_num, port_id, cd_sm_num, sm_num FROM j WHERE a IS NULL OR a <> b
"""


def key_sides_of(staging: DataFrame, mirror: DataFrame) -> DataFrame:
    """Each distinct complete device key of staging or mirror with the side(s) holding it."""
    complete = F.col("co_id").isNotNull() & F.col("cd_seqno").isNotNull()
    s = staging.filter(complete).select(*KEYS).distinct().withColumn("__s", F.lit(True))
    m = mirror.filter(complete).select(*KEYS).distinct().withColumn("__m", F.lit(True))
    return s.join(m, KEYS, "full_outer").select(
        *KEYS,
        F.when(F.col("__s").isNull(), "mirror_only").when(F.col("__m").isNull(), "staging_only")
        .otherwise("both").alias("side"),
    )


def sql_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device keys only in the mirror, only in staging, or in both."""
    return key_sides_of(read_dataset(spark, data_dir, "device_staging"), read_dataset(spark, data_dir, "device_mirror"))


KEY_SIDES_SQL = """
WITH s AS (SELECT co_id, cd_seqno FROM device_staging WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL),
     m AS (SELECT co_id, cd_seqno FROM device_mirror WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL)
SELECT co_id, cd_seqno, 'both' AS side FROM (SELECT * FROM s INTERSECT SELECT * FROM m)
UNION ALL
SELECT co_id, cd_seqno, 'staging_only' FROM (SELECT * FROM s EXCEPT SELECT * FROM m)
UNION ALL
SELECT co_id, cd_seqno, 'mirror_only' FROM (SELECT * FROM m EXCEPT SELECT * FROM s)
"""
