"""Reports on the life of devices and ports: churn per month, and ports handed on.

The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.loads.mirror import DEVICE_KEYS
from stagehand.operators.numbering import number_rows
from stagehand.sources.files import read_dataset

KEYS = list(DEVICE_KEYS)


def monthly_churn_of(mirror: DataFrame, contracts: DataFrame) -> DataFrame:
    """Activations, deactivations and active devices per month and rate plan.

    A device is active from the month of its activation to the one before its
    deactivation. Its intervals become steps: up where it wasn't active yet, down
    where it is no longer. The running sum of a plan's steps is its number of
    active devices, so no device is repeated for the months in between. Steps are
    counted per contract before the rate plan is looked up; a contract with many
    devices meets it as one row per month.
    """
    month = lambda c: F.trunc(c, "month")
    spans = mirror.select(*KEYS, month("cd_activ_date").alias("start"), month("cd_deactiv_date").alias("end")).distinct()

    # Until when the device's earlier intervals reach; one that is still open has no end.
    before = Window.partitionBy(*KEYS).orderBy("start", F.col("end").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    forever = F.to_date(F.lit("9999-12-01"))
    active = (
        spans.where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col("start"))))
        .withColumn("end", F.coalesce("end", forever))
        .withColumn("covered", F.max("end").over(before))
        .where(F.col("covered").isNull() | (F.col("end") > F.col("covered")))
        .withColumn("start", F.greatest("start", "covered"))
    )
    change = lambda when, activated=0, deactivated=0, step=0: [
        F.col(when).alias("month"), F.lit(activated).alias("activated"), F.lit(deactivated).alias("deactivated"), F.lit(step).alias("step")
    ]
    events = [
        spans.where("start IS NOT NULL").select(*KEYS, "start").distinct().select("co_id", *change("start", activated=1)),
        spans.where("end IS NOT NULL").select(*KEYS, "end").distinct().select("co_id", *change("end", deactivated=1)),
        active.select("co_id", *change("start", step=1)),
        active.where(F.col("end") < forever).select("co_id", *change("end", step=-1)),
    ]
    sums = lambda rows, *by: rows.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("activated", "deactivated", "step")])
    per_contract = sums(reduce(DataFrame.unionByName, events), "co_id", "month")
    per_plan = sums(per_contract.join(contracts.select("co_id", "tmcode"), "co_id", "left"), "month", "tmcode")
    so_far = Window.partitionBy("tmcode").orderBy("month")  # a row per calendar month
    return (
        per_plan.withColumn("n_active", F.sum("step").over(so_far))
        .where("activated + deactivated > 0")
        .select("month", "tmcode", F.col("activated").alias("n_activated"), F.col("deactivated").alias("n_deactivated"), "n_active")
    )


def monthly_device_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activations, deactivations and active devices per month and rate plan."""
    return monthly_churn_of(read_dataset(spark, data_dir, "device_mirror"), read_dataset(spark, data_dir, "contracts"))


MONTHLY_DEVICE_CHURN_SQL = """
WITH d AS (
  SELECT DISTINCT m.co_id, m.cd_seqno, c.tmcode, cd_activ_date AS a, cd_deactiv_date AS b
  FROM device_mirror m LEFT JOIN contracts c ON c.co_id = m.co_id),
e AS (
  SELECT DISTINCT date_trunc('month', a) AS month, tmcode FROM d WHERE a IS NOT NULL
  UNION SELECT DISTINCT date_trunc('month', b), tmcode FROM d WHERE b IS NOT NULL)
SELECT CAST(e.month AS DATE) AS month, e.tmcode,
       count(DISTINCT (co_id, cd_seqno)) FILTER (WHERE date_trunc('month', a) = e.month) AS n_activated,
       count(DISTINCT (co_id, cd_seqno)) FILTER (WHERE date_trunc('month', b) = e.month) AS n_deactivated,
       count(DISTINCT (co_id, cd_seqno)) FILTER (WHERE a <= last_day(e.month) AND (b IS NULL OR b > last_day(e.month))) AS n_active
FROM e JOIN d ON d.tmcode IS NOT DISTINCT FROM e.tmcode
GROUP BY e.month, e.tmcode
"""


def port_chains_of(staging: DataFrame) -> DataFrame:
    """Hand-overs of every port that went from one device to another two or more times.

    A port's distinct versions get consecutive numbers within one numbering of all
    versions, so that each meets the next by a join on the number. The hand-overs
    found are numbered alike. A port that holds a large share of all versions is
    spread over tasks in both steps.
    """
    version = ["port_id", "upd_timestamp", *KEYS]
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in version])
    numbered = number_rows(staging.where(complete).select(*version).distinct(), version, "n")
    later = numbered.select((F.col("n") - 1).alias("n"), *[F.col(c).alias(f"to_{c}") for c in version])
    other_device = (F.col("to_co_id") != F.col("co_id")) | (F.col("to_cd_seqno") != F.col("cd_seqno"))
    steps = numbered.join(later, "n").where((F.col("to_port_id") == F.col("port_id")) & other_device)
    steps = number_rows(steps, ["port_id", "n"], "step")
    ports = steps.groupBy("port_id").agg(F.min("step").alias("first"), F.count(F.lit(1)).alias("n_steps")).where("n_steps > 1")
    return steps.join(ports, "port_id").select(
        "port_id",
        (F.col("step") - F.col("first") + 1).cast("int").alias("step_no"),
        F.col("co_id").alias("from_co_id"), F.col("cd_seqno").alias("from_cd_seqno"),
        "to_co_id", "to_cd_seqno", F.col("to_upd_timestamp").alias("handed_at"),
    )


def port_swap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports handed on from device to device two or more times."""
    return port_chains_of(read_dataset(spark, data_dir, "device_staging"))


PORT_SWAP_CHAINS_SQL = """
WITH v AS (
  SELECT DISTINCT port_id, upd_timestamp AS ts, co_id, cd_seqno FROM device_staging
  WHERE port_id IS NOT NULL AND upd_timestamp IS NOT NULL AND co_id IS NOT NULL AND cd_seqno IS NOT NULL),
p AS (
  SELECT *, lag(co_id) OVER w AS from_co_id, lag(cd_seqno) OVER w AS from_cd_seqno FROM v
  WINDOW w AS (PARTITION BY port_id ORDER BY ts, co_id, cd_seqno)),
h AS (
  SELECT *, row_number() OVER (PARTITION BY port_id ORDER BY ts, co_id, cd_seqno) AS step_no, count(*) OVER (PARTITION BY port_id) AS n
  FROM p WHERE from_co_id IS NOT NULL AND (from_co_id, from_cd_seqno) <> (co_id, cd_seqno))
SELECT port_id, CAST(step_no AS INTEGER) AS step_no, from_co_id, from_cd_seqno, co_id AS to_co_id, cd_seqno AS to_cd_seqno, ts AS handed_at
FROM h WHERE n > 1
"""
