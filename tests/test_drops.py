"""Drop lines traced through their loads, and drops written for others. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from stagehand.loads.outcomes import device_lines, line_outcomes_of, status_summary_of
from stagehand.loads.staging import read_drop, stage_dated_drop
from stagehand.sinks.drops import export_drop
from stagehand.sinks.tables import PathTable

TYPES = {"co_id": LongType(), "cd_seqno": IntegerType(), "cd_activ_date": DateType(), "cd_status": StringType(), "upd_timestamp": TimestampType()}
SCHEMA = StructType([StructField(name, kind) for name, kind in TYPES.items()])
LINES = "drop_date date, file_name string, line_no int, line string"


@pytest.fixture(scope="module")
def lines() -> list[tuple]:
    chance, rows = random.Random(12), []
    for day in (1, 2, 3):
        for part in range(2):
            name = f"device_extract_2024030{day}_000{part}.csv"
            rows.append((date(2024, 3, day), name, 1, "CO_ID,CD_SEQNO,ACTIV,STATUS,UPD\r"))
            for n in range(2, 42):
                when = chance.choice(["", "03/01/2024 10:00:00", "03/01/2024 11:00:00", "2024-03-01"])
                line = f"{chance.choice(['', 'x1', *range(14)])},{chance.choice([1, 1, 1, ''])},,{chance.choice([' A', 'a', '', 'D '])},{when}\r"
                rows.append((date(2024, 3, day), name, n, chance.choice([line, line, line, "\r"])))
    return [*rows, (date(2024, 3, 1), "port_master_20240301_00.csv", 2, "1,1,,a,")]


def parsed(lines: list[tuple]) -> list[tuple]:
    """Date, file, number, key, status and version of the data lines."""
    rows = []
    for day, name, n, line in lines:
        fields = line.rstrip("\r").split(",")
        if name.startswith("device") and n > 1 and len(fields) > 1:
            number = lambda text: int(text) if text.isdigit() else None
            when = datetime.strptime(fields[4], "%m/%d/%Y %H:%M:%S") if "/" in fields[4] else None
            rows.append((day, name, n, number(fields[0]), number(fields[1]), fields[3] or None, when))
    return rows


def test_outcomes_match_loading_day_by_day(spark, lines):
    known, expected, current = {(k, 1) for k in range(4)}, {}, {}
    rows = parsed(lines)
    for day in sorted({r[0] for r in rows}):
        devices = defaultdict(list)
        for r in (r for r in rows if r[0] == day):
            if None in r[3:5]:
                expected[r[1:3]] = "null_key"
            else:
                devices[r[3:5]].append(r)
        for key, versions in devices.items():
            newest = max((r[6] for r in versions if r[6]), default=None)
            batch = [r for r in versions if r[6] == newest]
            expected.update({r[1:3]: "superseded" for r in versions})
            expected.update({r[1:3]: "inserted" if key not in known else "conflict" if len(batch) > 1 else "updated" for r in batch})
            current[key] = {r[1:3] for r in batch}
        known |= devices.keys()
    mirror = spark.createDataFrame([(k, 1) for k in range(4)] * 2, "co_id long, cd_seqno int")
    got = line_outcomes_of(device_lines(spark.createDataFrame(lines, LINES), SCHEMA), mirror).collect()
    assert len(got) == len(rows) and {(r.file_name, r.line_no): r.outcome for r in got} == expected
    assert {(r.file_name, r.line_no) for r in got if r.is_current} == set().union(*current.values())
    assert set(expected.values()) == {"null_key", "superseded", "inserted", "conflict", "updated"}


def test_status_summary(spark, lines):
    rows = parsed(lines)
    normal = lambda status: status and status.strip(" ").lower()
    mirror = Counter({"a": 2, "s": 1, None: 1})
    frame = spark.createDataFrame([(s,) for s in ["A ", "a", " s", None]], "cd_status string")
    staged = Counter((r[0], normal(r[5])) for r in rows)
    days = [*{r[0] for r in rows}, date(2024, 3, 9)]
    want = {(day, s): (staged[day, s], mirror[s]) for day in days for s in {*mirror, *(s for d, s in staged if d == day)}}
    got = status_summary_of(device_lines(spark.createDataFrame(lines, LINES), SCHEMA), frame, days).collect()
    assert {(r.drop_date, r.status): (r.n_staged, r.n_mirror) for r in got} == want and len(got) == len(want)


def test_exported_drop_is_staged_unharmed(spark, scratch):
    texts = ['say "hi"', '"', '""', "a,b", "\\", '\\"', "c:\\d,", " blanks ", "Größe", "x\ty", "#no comment", "'", '",",', "N/A", "x" * 5000]
    when = datetime(2024, 3, 5, 7, 8, 9, 123456, tzinfo=timezone.utc)
    rows = [(i, 1, date(1999, 12, 31), text, when) for i, text in enumerate(texts)]
    rows += [rows[0], (None, None, None, None, None), (50, 1, None, "two\r\nlines", None), (51, 1, None, "", None)]
    day = date(2024, 3, 5)
    names = export_drop(spark.createDataFrame(rows, SCHEMA).repartition(3), SCHEMA, scratch, day, "device_extract")
    assert len(names) == 3 and names[0] == "device_extract_20240305_0000.csv"
    table = PathTable(spark, f"{scratch}/staging")
    stage_dated_drop(spark, scratch, day, "device_extract_*.csv", SCHEMA, "run", table)
    clean = lambda text: text and text.replace("\r", " ").replace("\n", " ")
    want = [(*r[:3], clean(r[3]) or None, r[4] and r[4].replace(microsecond=0, tzinfo=None), "run") for r in rows]
    assert Counter(map(tuple, table.read().collect())) == Counter(want)
    with pytest.raises(FileExistsError):
        export_drop(spark.createDataFrame(rows, SCHEMA), SCHEMA, scratch, day, "device_extract")
    assert read_drop(spark, scratch, day, "*.csv", SCHEMA).count() == len(rows)
