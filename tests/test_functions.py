"""Run ids and the normalising column expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from stagehand.functions.normalize import is_canonical_serial, norm_serial, norm_status
from stagehand.functions.runid import new_run_id, stamp_run_id


def test_run_id_layout():
    at = datetime(2024, 3, 5, 8, 41, 52, tzinfo=timezone.utc)
    assert new_run_id(at, pid=41807) == "24065" + f"{8 * 3600 + 41 * 60 + 52:05d}" + "41807"
    assert new_run_id(at, pid=7).endswith("00007")
    assert len(new_run_id(at, pid=1234567)) == 17


def test_stamp_replaces_in_place(spark):
    df = spark.createDataFrame([(1, "old"), (2, None)], "k int, file_id string")
    out = stamp_run_id(df, "R", "file_id")
    assert out.columns == ["k", "file_id"] and {r.file_id for r in out.collect()} == {"R"}
    assert stamp_run_id(df, "R", "run").columns == ["k", "file_id", "run"]


def test_normalisers(spark):
    # serials and statuses made up for the test, with the usual blemishes
    df = spark.createDataFrame(
        [(" A ", "8949 2413 7045 9946 254"), ("d", "8949241370459946254f"), (None, None), ("S", "89492413704599462")],
        "s string, sm string",
    )
    got = df.select(norm_status("s"), norm_serial("sm"), is_canonical_serial("sm")).collect()
    assert [tuple(r) for r in got] == [
        ("a", "8949241370459946254", True),
        ("d", "8949241370459946254", False),
        (None, None, None),
        ("s", "89492413704599462", False),
    ]
    assert df.select(F.lit(1)).count() == 4
