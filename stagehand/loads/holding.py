"""Device changes that wait for their contract.

A device can be reported before the contract master names its contract. Such lines
are held in a table of their own and staged on the day the contract arrives.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions.runid import stamp_run_id
from stagehand.loads.staging import RUN_ID_COLUMN
from stagehand.sinks.tables import Table

ORIGIN = ["drop_date", "file_name", "line_no"]
FULL_KEY = "co_id IS NOT NULL AND cd_seqno IS NOT NULL"


def stage_known(lines: DataFrame, contracts: DataFrame, held: Table, staging: Table, day: date, run_id: str) -> None:
    """Stage the device lines of ``day`` whose contract is known, and those that waited for it.

    ``lines`` are that day's parsed lines with their origin; ``contracts`` has the
    ``co_id`` of every contract known by then. ``held`` keeps each line that ever had to
    wait, and in ``released_on`` the day it was staged. Lines without a full key name no
    device to wait for and are staged as they are.

    Days are loaded in order. Loading the last day again, also after a load that broke
    off, gives the same two tables.
    """
    known = contracts.select("co_id").where("co_id IS NOT NULL").distinct()
    keyed = lines.where(FULL_KEY)
    today, unset = F.lit(day), F.lit(None).cast("date")
    new = keyed.join(known, "co_id", "left_anti").withColumn("released_on", unset)
    if held.exists():
        earlier = held.read().where(F.col("drop_date") < today)
        done = earlier.where(F.col("released_on") < today)
        waiting = earlier.where(F.col("released_on").isNull() | (F.col("released_on") >= today)).drop("released_on")
        arrived = known.withColumn("released_on", today)
        new = done.unionByName(waiting.join(arrived, "co_id", "left")).unionByName(new)
    held.overwrite(new.select(*lines.columns, "released_on"))

    released = held.read().where(F.col("released_on") == today).drop("released_on")
    ready = lines.where(f"NOT ({FULL_KEY})").unionByName(keyed.join(known, "co_id", "left_semi")).unionByName(released)
    staging.overwrite(stamp_run_id(ready.drop(*ORIGIN), run_id, RUN_ID_COLUMN))
