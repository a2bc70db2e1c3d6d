"""The mirror refresh on small hand-made tables: versions, NULLs, ties, reruns and failures."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stagehand.loads.mirror import MIRROR_SCHEMA, change_summary, initial_load, refresh_mirror
from stagehand.operators.merge import MergeConflictError
from stagehand.sinks.tables import PathTable

STAGING = (
    "co_id bigint, cd_seqno int, cd_activ_date date, cd_deactiv_date date, port_id bigint, cd_sm_num string, "
    "cd_status string, upd_timestamp timestamp, cd_userlastmod string, file_id string"
)


def staged(spark, rows):
    """Rows of (co_id, cd_seqno, version, status); other columns NULL."""
    data = [(k1, k2, None, None, None, None, st, ts, None, "extract") for k1, k2, ts, st in rows]
    return spark.createDataFrame(data, STAGING)


def mirror_rows(spark, rows):
    data = [(n, k1, k2, None, None, None, None, st, "I", "I", ts, None, "I", "old") for n, k1, k2, st, ts in rows]
    return spark.createDataFrame(data, MIRROR_SCHEMA)


# Device versions made up for the test: an older and a newer version, an all-NULL key,
# a NULL losing to a real version, and a row with an incomplete key.
BATCH = [
    (1, 1, datetime(2022, 3, 1), "a"),
    (1, 1, datetime(2022, 3, 2), "b"),
    (1, 2, None, "c"),
    (2, 1, None, "d"),
    (2, 1, datetime(2022, 3, 1), "e"),
    (None, 1, datetime(2022, 3, 3), "f"),
]
START = [(7, 1, 1, "old", datetime(2022, 3, 5)), (10, 9, 1, "keep", None)]


def tables(spark, scratch, start=START):
    mirror, audit = PathTable(spark, f"{scratch}/mirror"), PathTable(spark, f"{scratch}/audit")
    if start is not None:
        mirror.overwrite(mirror_rows(spark, start), staged=False)
    return mirror, audit


def state(table):
    return sorted((r.row_num, r.co_id, r.cd_seqno, r.cd_status, r.file_id) for r in table.read().collect())


def test_refresh(spark, scratch):
    mirror, audit = tables(spark, scratch)
    result = refresh_mirror(staged(spark, BATCH), mirror, audit, "R1")
    assert result.completed == ["mirror", "audit"]
    assert state(mirror) == [(10, 9, 1, "keep", "old"), (11, 1, 1, "b", "R1"), (12, 1, 2, "c", "R1"), (13, 2, 1, "e", "R1")]
    assert state(audit) == [(11, 1, 1, "b", "R1"), (12, 1, 2, "c", "R1"), (13, 2, 1, "e", "R1")]
    flags = audit.read().select("upd_cd_status", "upd_cd_deactiv_date", "action_flg").distinct().collect()
    assert [tuple(r) for r in flags] == [("I", "I", "I")]


def test_rerun_renumbers(spark, scratch):
    mirror, audit = tables(spark, scratch)
    refresh_mirror(staged(spark, BATCH), mirror, audit, "R1")
    refresh_mirror(staged(spark, BATCH), mirror, audit, "R2")
    assert [r[0] for r in state(mirror)] == [10, 14, 15, 16]


def test_empty_mirror_and_empty_batch(spark, scratch):
    mirror, audit = tables(spark, scratch, start=None)
    initial_load(staged(spark, BATCH), mirror, audit, "R1")
    assert [r[0] for r in state(mirror)] == [1, 2, 3]
    before = state(mirror)
    refresh_mirror(staged(spark, []), mirror, audit, "R2")
    assert state(mirror) == before
    assert audit.read().count() == 0


def test_tie_on_new_key_inserts_both(spark, scratch):
    mirror, audit = tables(spark, scratch)
    refresh_mirror(staged(spark, BATCH + [(2, 1, datetime(2022, 3, 1), "g")]), mirror, audit, "R1")
    assert sorted(r[3] for r in state(mirror) if r[1] == 2) == ["e", "g"]


def test_tie_on_existing_key_fails_before_writing(spark, scratch):
    mirror, audit = tables(spark, scratch)
    audit.overwrite(mirror_rows(spark, [(1, 5, 5, "prev", None)]), staged=False)
    before_mirror, before_audit = state(mirror), state(audit)
    with pytest.raises(MergeConflictError):
        refresh_mirror(staged(spark, BATCH + [(1, 1, datetime(2022, 3, 2), "h")]), mirror, audit, "R1")
    assert state(mirror) == before_mirror
    assert state(audit) == before_audit


def test_change_summary(spark):
    summary = dict(change_summary(staged(spark, BATCH), mirror_rows(spark, START)).collect())
    assert summary == {"inserted": 2, "updated": 1, "untouched": 1, "null_key": 1, "superseded": 2}


def test_older_batch_version_still_overwrites(spark, scratch):
    mirror, audit = tables(spark, scratch)
    refresh_mirror(staged(spark, [(1, 1, datetime(2022, 3, 1), "older")]), mirror, audit, "R1")
    row = mirror.read().filter(F.col("co_id") == 1).collect()[0]
    assert (row.cd_status, row.upd_timestamp) == ("older", datetime(2022, 3, 1))


def test_refresh_of_a_small_batch(spark, scratch):
    mirror, audit = tables(spark, scratch)
    refresh_mirror(staged(spark, BATCH), mirror, audit, "R1")
    assert state(mirror) == [(10, 9, 1, "keep", "old"), (11, 1, 1, "b", "R1"), (12, 1, 2, "c", "R1"), (13, 2, 1, "e", "R1")]


def test_refresh_with_join_form_of_latest(spark, scratch):
    mirror, audit = tables(spark, scratch)
    refresh_mirror(staged(spark, BATCH), mirror, audit, "R1", latest_method="join")
    assert state(mirror) == [(10, 9, 1, "keep", "old"), (11, 1, 1, "b", "R1"), (12, 1, 2, "c", "R1"), (13, 2, 1, "e", "R1")]
