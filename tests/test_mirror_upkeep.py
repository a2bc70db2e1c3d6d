"""A mirror fed by a stream: order, portions, restarts and repeats don't matter. Rows are made up."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from stagehand.sinks.tables import PathTable
from stagehand.streaming.mirror_upkeep import StreamedMirror

SCHEMA = "co_id long, cd_seqno int, cd_status string, upd_timestamp timestamp"


def changes(chance: random.Random, n: int) -> list[tuple]:
    when = [None, *(datetime(2024, 3, day) for day in range(1, 6))]
    return [(chance.choice([None, *range(8)]), chance.choice([1, 1, 1, None]), chance.choice("as"), chance.choice(when)) for _ in range(n)]


def newest(rows: list[tuple]) -> list[tuple]:
    """Row by row: whatever isn't older than another row of its device."""
    top: dict = {}
    for r in rows:
        top[r[:2]] = max(top.get(r[:2], datetime.min), r[3] or datetime.min)
    return sorted({r for r in rows if None not in r[:2] and (r[3] or datetime.min) == top[r[:2]]}, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_gives_the_same_mirror(spark, scratch, seed):
    chance = random.Random(seed)
    held, arriving = [r for r in changes(chance, 12) if None not in r[:2]], changes(chance, 60)
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    base = PathTable(spark, f"{scratch}/mirror")
    base.overwrite(frame(held))
    mirror = lambda: StreamedMirror(PathTable(spark, f"{scratch}/mirror"), PathTable(spark, f"{scratch}/changes"))
    source = f"{scratch}/arriving"
    stream = lambda: spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(source)
    chance.shuffle(arriving)
    for start in (0, 25):  # stopped in between, then taken up again
        frame(arriving[start : start + 35]).coalesce(2).write.mode("append").parquet(source)
        mirror().follow(stream(), f"{scratch}/checkpoint", fold_every=2).awaitTermination()
    expected = newest(held + arriving)
    assert sorted(map(tuple, mirror().read().collect()), key=str) == expected
    mirror().merge(frame(arriving[10:30]))
    assert sorted(map(tuple, mirror().read().collect()), key=str) == expected
    mirror().fold()
    assert sorted(map(tuple, PathTable(spark, f"{scratch}/mirror").read().collect()), key=str) == expected
    assert PathTable(spark, f"{scratch}/changes").read().count() == 0
