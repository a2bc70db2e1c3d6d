"""The mirror's past, from the audit tables of its refresh runs.

Every refresh keeps the batch that it merged. With a copy of the mirror from
before the first run, the batches tell what the mirror held after any run, and
which run changed what.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.loads.mirror import DEVICE_KEYS, MIRROR_COLUMNS
from stagehand.operators.merge import MergeConflictError
from stagehand.operators.versions import repeat_rows
from stagehand.sources.files import read_dataset

KEYS = list(DEVICE_KEYS)
COMPARED = ("cd_activ_date", "cd_deactiv_date", "port_id", "cd_sm_num", "cd_status")


def mirror_after_run(mirror: DataFrame, audits: DataFrame, run_id: str) -> DataFrame:
    """The mirror's rows after the run ``run_id``.

    ``mirror`` is the copy from before the first run; ``audits`` holds the batches
    of all runs, in the order of ``run_no``. No run is replayed: a device's last
    batch row up to that run stands in every row that the device has by then, which
    are its rows in the copy or, for a device new since, those of its first run.

    Raises :class:`~stagehand.operators.merge.MergeConflictError`, naming the first
    such run, if a run holds several rows of a device that the mirror already had:
    no merge can have written that.
    """
    run_no = audits.where(F.col("file_id") == run_id).agg(F.max("run_no")).first()[0]
    if run_no is None:
        raise ValueError(f"no audit table of a run {run_id!r}")
    applied = audits.where(F.col("run_no") <= run_no)
    held = mirror.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_held"))
    per_run = applied.groupBy(*KEYS, "run_no").agg(F.count(F.lit(1)).alias("n"), F.max("file_id").alias("run"))
    devices = (
        per_run.groupBy(*KEYS)
        .agg(
            F.min(F.struct("run_no", "n")).alias("first"),
            F.max("run_no").alias("last_run"),
            F.sort_array(F.collect_list(F.when(F.col("n") > 1, F.struct("run_no", "run")))).alias("doubled"),
        )
        .join(held, KEYS, "left")
    )
    # The first run of a device that the mirror lacked may insert several rows.
    wrong = F.filter("doubled", lambda d: F.col("n_held").isNotNull() | (d["run_no"] > F.col("first.run_no")))
    contradiction = devices.agg(F.min(F.get(wrong, F.lit(0)))).first()[0]
    if contradiction:
        raise MergeConflictError(f"run {contradiction['run']} has several rows of a device that was in the mirror before")
    copies = F.when(F.col("n_held").isNotNull(), F.col("n_held")).when(F.col("last_run") == F.col("first.run_no"), 1).otherwise(F.col("first.n"))
    last = devices.select(*KEYS, F.col("last_run").alias("run_no"), copies.alias("copies"))
    replaced = repeat_rows(applied.join(last, [*KEYS, "run_no"]).select(*MIRROR_COLUMNS, "copies"), "copies")
    return mirror.join(last, KEYS, "left_anti").select(*MIRROR_COLUMNS).unionByName(replaced)


def mirror_history_snapshot(spark: SparkSession, data_dir: str, run_id: str = "240690312243355") -> DataFrame:
    """The device mirror as it was after a refresh run."""
    return mirror_after_run(read_dataset(spark, data_dir, "device_mirror"), read_dataset(spark, data_dir, "refresh_audits"), run_id)


# Replays the runs up to the fourth one after the other.
MIRROR_AFTER_FOURTH_RUN_SQL = (
    "WITH m0 AS (SELECT {columns} FROM device_mirror)"
    + "".join(
        ", a{n} AS (SELECT {{columns}} FROM refresh_audits WHERE run_no = {n}), m{n} AS ("
        "SELECT m.* FROM m{before} m WHERE NOT EXISTS (SELECT 1 FROM a{n} a WHERE a.co_id = m.co_id AND a.cd_seqno = m.cd_seqno) "
        "UNION ALL SELECT a.* FROM a{n} a LEFT JOIN m{before} m ON a.co_id = m.co_id AND a.cd_seqno = m.cd_seqno)".format(n=n, before=n - 1)
        for n in range(1, 5)
    )
    + " SELECT * FROM m4"
).format(columns=", ".join(MIRROR_COLUMNS))


def change_log_of(mirror: DataFrame, audits: DataFrame) -> DataFrame:
    """One row for each column of a device that a run changed: run, column, old and new value as text.

    The mirror's copy counts as run 0. A device's rows are compared with those of
    the next run that holds it, every one with every one. Which run is next is
    found among distinct runs, so a device brings as many rows to that step as
    there are runs, however often it is repeated.
    """
    names = [*KEYS, "run_no", "file_id", *COMPARED]
    rows = mirror.withColumn("run_no", F.lit(0)).select(*names).unionByName(audits.select(*names))
    runs = rows.select(*KEYS, "run_no").distinct()
    following = runs.withColumn("next_run", F.lead("run_no").over(Window.partitionBy(*KEYS).orderBy("run_no"))).where("next_run IS NOT NULL")
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in COMPARED])
    old = rows.join(following, [*KEYS, "run_no"]).select(*KEYS, F.col("next_run").alias("run_no"), values.alias("old"))
    new = rows.where("run_no > 0").select(*KEYS, "run_no", "file_id", values.alias("new"))
    fields = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
            for c in COMPARED
        ]
    )
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return old.join(new, [*KEYS, "run_no"]).select(*KEYS, "run_no", "file_id", F.inline(changed))


def device_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which refresh run changed which column of a device, from what to what."""
    return change_log_of(read_dataset(spark, data_dir, "device_mirror"), read_dataset(spark, data_dir, "refresh_audits"))


DEVICE_CHANGE_LOG_SQL = f"""
WITH r AS (
  SELECT co_id, cd_seqno, 0 AS run_no, file_id, {", ".join(COMPARED)} FROM device_mirror
  UNION ALL SELECT co_id, cd_seqno, run_no, file_id, {", ".join(COMPARED)} FROM refresh_audits),
s AS (
  SELECT a.co_id, a.cd_seqno, b.run_no, b.file_id, {", ".join(f"a.{c} AS old_{c}, b.{c} AS new_{c}" for c in COMPARED)}
  FROM r a JOIN r b ON a.co_id = b.co_id AND a.cd_seqno = b.cd_seqno AND b.run_no = (
    SELECT min(c.run_no) FROM r c WHERE c.co_id = a.co_id AND c.cd_seqno = a.cd_seqno AND c.run_no > a.run_no))
""" + " UNION ALL ".join(
    f"SELECT co_id, cd_seqno, run_no, file_id, '{c}' AS column_name, CAST(old_{c} AS VARCHAR) AS old_value, "
    f"CAST(new_{c} AS VARCHAR) AS new_value FROM s WHERE old_{c} IS DISTINCT FROM new_{c}"
    for c in COMPARED
)
