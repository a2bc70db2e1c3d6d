"""The device mirror refresh.

The mirror holds the current state of every contract device, keyed by
``(co_id, cd_seqno)``. A refresh takes the staged extract, keeps the latest
version of each device (ties kept), numbers those rows after the mirror's
highest ``row_num`` in key order, flags them ``'I'``, stamps the run id, and
then

1. merge-upserts them into the mirror (a double match fails the run before
   anything is written), and
2. overwrites the audit table with the same numbered rows.

Both sinks receive the batch as it was computed before the merge: the batch
is materialised while it is numbered, so rewriting the mirror cannot shift
its numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stagehand.functions.runid import stamp_run_id
from stagehand.operators.latest import latest_per_key
from stagehand.operators.merge import check_no_conflict, upsert
from stagehand.operators.numbering import high_water_mark, number_rows
from stagehand.runtime import temporary_results
from stagehand.sinks.tables import Table

DEVICE_KEYS = ("co_id", "cd_seqno")
VERSION = "upd_timestamp"
RUN_ID_COLUMN = "file_id"
CHANGE_FLAG = "I"

MIRROR_SCHEMA = StructType(
    [
        StructField("row_num", LongType()),
        StructField("co_id", LongType()),
        StructField("cd_seqno", IntegerType()),
        StructField("cd_activ_date", DateType()),
        StructField("cd_deactiv_date", DateType()),
        StructField("port_id", LongType()),
        StructField("cd_sm_num", StringType()),
        StructField("cd_status", StringType()),
        StructField("upd_cd_status", StringType()),
        StructField("upd_cd_deactiv_date", StringType()),
        StructField("upd_timestamp", TimestampType()),
        StructField("cd_userlastmod", StringType()),
        StructField("action_flg", StringType()),
        StructField("file_id", StringType()),
    ]
)
MIRROR_COLUMNS = [f.name for f in MIRROR_SCHEMA.fields]


def latest_versions(staging: DataFrame, with_key_count: bool = False, method: str = "window") -> DataFrame:
    """Staged rows with a complete key that carry their key's latest version
    (``method``: see :func:`~stagehand.operators.latest.latest_per_key`)."""
    return latest_per_key(
        staging, DEVICE_KEYS, VERSION, count_column="n_key_rows" if with_key_count else None, method=method
    )


def numbered_batch(staging: DataFrame, mirror: DataFrame, run_id: str, latest_method: str = "window") -> DataFrame:
    """The refresh batch: latest versions numbered after the mirror's high-water
    mark in key order, flagged and stamped with ``run_id``, in mirror columns.

    The result is materialised (checkpointed), so it is a snapshot that does
    not change when the mirror is rewritten.
    """
    start = high_water_mark(mirror, "row_num")
    batch = latest_versions(staging, method=latest_method)
    return flag_and_stamp(number_rows(batch, DEVICE_KEYS, "row_num", start=start), run_id)


def flag_and_stamp(numbered: DataFrame, run_id: str) -> DataFrame:
    """Add the ``'I'`` change flags and the run id, and order the mirror columns."""
    flagged = numbered.withColumns(
        {"upd_cd_status": F.lit(CHANGE_FLAG), "upd_cd_deactiv_date": F.lit(CHANGE_FLAG), "action_flg": F.lit(CHANGE_FLAG)}
    )
    stamped = stamp_run_id(flagged, run_id, RUN_ID_COLUMN)
    return stamped.select(*[F.col(f.name).cast(f.dataType) for f in MIRROR_SCHEMA.fields])


@dataclass
class RefreshResult:
    """What a refresh wrote: the numbered batch, as the audit table holds it, and the
    sinks that completed."""

    batch: DataFrame
    completed: list[str]


def refresh_mirror(staging: DataFrame, mirror: Table, audit: Table, run_id: str,
                   latest_method: str = "window") -> RefreshResult:
    """Refresh ``mirror`` from ``staging`` and overwrite ``audit`` with the batch.

    ``latest_method="join"`` picks the latest versions by a per-key maximum
    joined back, for extracts where one key's latest version is tied across a
    large share of the rows.

    Raises :class:`~stagehand.operators.merge.MergeConflictError` before any
    write when a mirror row would be matched by two batch rows (a key whose
    tied latest versions are already in the mirror).
    """
    completed: list[str] = []
    with temporary_results():
        current = mirror.read()
        batch = numbered_batch(staging, current, run_id, latest_method)
        if not batch.isEmpty():
            # An empty batch leaves the mirror as it is: no need to rewrite it.
            check_no_conflict(current, batch, DEVICE_KEYS)
            mirror.overwrite(upsert(current, batch, DEVICE_KEYS, check=False))
        completed.append("mirror")
        audit.overwrite(batch, staged=False)
        completed.append("audit")
    return RefreshResult(audit.read(), completed)


def initial_load(staging: DataFrame, mirror: Table, audit: Table, run_id: str) -> RefreshResult:
    """First load of a mirror: creates it empty if missing, then refreshes it
    (numbers start at 1)."""
    if not mirror.exists():
        mirror.create(MIRROR_SCHEMA)
    return refresh_mirror(staging, mirror, audit, run_id)


def change_summary(staging: DataFrame, mirror: DataFrame) -> DataFrame:
    """Counts of what a refresh does, one row per outcome:

    ``inserted`` batch rows whose key is not in the mirror, ``updated`` mirror
    rows whose key has a batch row, ``untouched`` mirror rows without one,
    ``null_key`` staging rows with an incomplete key, and ``superseded`` the
    other staging rows not in the batch. Every outcome appears, 0 if empty.

    Each side is pre-aggregated to one row per key before the key join, and
    the per-outcome contributions are summed in one final aggregation.
    """
    spark = staging.sparkSession
    keys = list(DEVICE_KEYS)
    complete = F.col("co_id").isNotNull() & F.col("cd_seqno").isNotNull()
    per_key = (
        latest_versions(staging)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_batch"))
        .join(mirror.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_mirror")), keys, "full_outer")
    )
    from_keys = per_key.select(
        F.expr(
            "stack(4,"
            " 'inserted', if(n_mirror IS NULL, n_batch, 0),"
            " 'updated', if(n_batch IS NOT NULL, n_mirror, 0),"
            " 'untouched', if(n_batch IS NULL, n_mirror, 0),"
            " 'superseded', -coalesce(n_batch, 0)) AS (outcome, n)"
        )
    )
    from_staging = staging.select(F.when(complete, "superseded").otherwise("null_key").alias("outcome"), F.lit(1).alias("n"))
    zeros = spark.createDataFrame([(o, 0) for o in OUTCOMES], "outcome string, n bigint")
    return (
        zeros.unionByName(from_keys.select("outcome", F.col("n").cast("bigint").alias("n")))
        .unionByName(from_staging.select("outcome", F.col("n").cast("bigint").alias("n")))
        .groupBy("outcome")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
    )


OUTCOMES = ("inserted", "updated", "untouched", "null_key", "superseded")
