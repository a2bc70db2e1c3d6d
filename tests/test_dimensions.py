"""Histories and keys that grow day by day, against plain Python. All rows are made up."""

from __future__ import annotations

import os
import random
from datetime import date

from stagehand.loads.dimensions import add_keys, first_versions, load_history
from stagehand.loads.mirror import MIRROR_SCHEMA, refresh_mirror
from stagehand.runtime import checkpoint_root
from stagehand.sinks.tables import PathTable

SCHEMA = "co_id long, tmcode int, co_status string"
DAYS = [date(2024, 3, day) for day in (1, 2, 3, 4)]


def test_history_closes_and_opens_versions(spark, scratch):
    chance = random.Random(6)
    value = lambda: (chance.choice([None, 1, 2]), chance.choice(["a", "A", None]))
    versions = {k: [(*value(), None)] for k in range(6)}
    table = PathTable(spark, f"{scratch}/history")
    table.overwrite(first_versions(spark.createDataFrame([(k, *v[0][:2]) for k, v in versions.items()], SCHEMA)))
    extracts = []
    for day in DAYS[:3]:
        rows = {k: value() for k in chance.sample(range(10), 6)}
        for k, new in rows.items():
            if k not in versions or versions[k][-1][:2] != new:
                versions.setdefault(k, []).append((*new, day))
        extracts.append((day, spark.createDataFrame([(k, *v) for k, v in rows.items()] * 2 + [(None, 1, "a")], SCHEMA)))
    ambiguous = spark.createDataFrame([(1, 7, "x"), (1, 8, "x"), (2, 9, "x")], SCHEMA)
    report = load_history(table, [*extracts, (DAYS[3], ambiguous)], "co_id")
    assert report.loaded == DAYS[:3] and report.failed == DAYS[3] and "co_id 1" in report.error
    want = {
        (k, n + 1, *v, all_versions[n + 1][2] if n + 1 < len(all_versions) else None)
        for k, all_versions in versions.items() for n, v in enumerate(all_versions)
    }
    read = lambda: [tuple(r) for r in table.read().select("co_id", "version_no", "tmcode", "co_status", "valid_from", "valid_to").collect()]
    assert set(read()) == want and len(read()) == len(want)
    load_history(table, extracts[-1:], "co_id")
    assert set(read()) == want


def test_keys_stay_with_their_devices(spark, scratch):
    chance = random.Random(9)
    table = PathTable(spark, f"{scratch}/keys")
    table.create(spark.createDataFrame([], "device_key bigint, co_id bigint, cd_seqno int, first_seen date").schema)
    known: dict = {}
    for day in [None, *DAYS, DAYS[-1]]:
        rows = [(chance.choice([None, *range(20)]), chance.choice([None, 1, 2])) for _ in range(15)] if day != DAYS[-1] else rows
        for key in sorted({r for r in rows if None not in r} - known.keys()):
            known[key] = (len(known) + 1, day)
        add_keys(table, spark.createDataFrame(rows, "co_id long, cd_seqno int"), day)
    got = table.read().collect()
    assert {(r.co_id, r.cd_seqno): (r.device_key, r.first_seen) for r in got} == known and len(got) == len(known)


def test_refresh_leaves_no_scratch_data(spark, scratch):
    mirror, audit = PathTable(spark, f"{scratch}/mirror"), PathTable(spark, f"{scratch}/audit")
    mirror.create(MIRROR_SCHEMA)
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    row = tuple({"co_id": 1, "cd_seqno": 1}.get(f.name) for f in MIRROR_SCHEMA.fields)
    result = refresh_mirror(spark.createDataFrame([row], MIRROR_SCHEMA).drop("row_num"), mirror, audit, "run")
    assert result.batch.count() == mirror.read().count() == 1
    assert set(os.listdir(root)) == before
