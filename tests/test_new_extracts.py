"""Fraud reach, held device lines and derived schemas against plain Python."""

from __future__ import annotations

import csv
from collections import defaultdict
from datetime import date

import pytest

from stagehand.loads.holding import stage_known
from stagehand.loads.schemas import HeaderMismatchError, column_types_of, schema_from_drops
from stagehand.loads.staging import SchemaStore
from stagehand.reports.fraud import fraud_case_reach, reach_of
from stagehand.sinks.tables import PathTable
from stagehand.sources.files import read_dataset


def walked(links, cases):
    """Breadth-first search from all cases at once."""
    ports, contracts = defaultdict(set), defaultdict(set)
    for co_id, port_id in links:
        if co_id is not None and port_id is not None:
            ports[co_id].add(port_id)
            contracts[port_id].add(co_id)
    reached = {c: (0, c) for c in cases if c is not None}
    level, distance = dict(reached), 0
    while level:
        distance += 1
        after = {}
        for co_id, (_, case) in level.items():
            for port in ports[co_id]:
                for other in contracts[port] - reached.keys():
                    after[other] = (distance, min(case, after.get(other, (0, case))[1]))
        reached |= after
        level = after
    return {(c, *found) for c, found in reached.items()}


def test_fraud_reach_of_tables(spark, table_dir):
    rows = lambda name, *columns: [tuple(r) for r in read_dataset(spark, table_dir, name).select(*columns).collect()]
    links = rows("device_mirror", "co_id", "port_id") + rows("device_staging", "co_id", "port_id")
    cases = {c for c, reason in rows("delete_requests", "co_id", "reason") if reason and reason.strip(" ").lower() == "fraud_block"}
    got = [tuple(r) for r in fraud_case_reach(spark, table_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == walked(links, cases)


def test_fraud_reach_over_long_chains(spark):
    """A chain of seven contracts between two cases, a circle, a lone case and NULLs."""
    links = [(i, 10 * i + j) for i in range(1, 8) for j in (0, 10)] + [(20, 1), (21, 1), (21, 2), (20, 2), (None, 10), (30, None), (1, 10)]
    cases = [(7,), (1,), (40,), (1,), (None,)]
    got = reach_of(spark.createDataFrame(links, "co_id bigint, port_id bigint"), spark.createDataFrame(cases, "co_id bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(walked(links, [c for c, in cases]))
    assert (4, 3, 1) in {tuple(r) for r in got.collect()}


def test_lines_wait_for_their_contract(spark, scratch):
    held, staging = PathTable(spark, f"{scratch}/held"), PathTable(spark, f"{scratch}/staging")
    days = [date(2024, 3, d) for d in (1, 2, 3)]
    arrivals = [[(1,)], [(1,), (2,)], [(1,), (2,), (2,)]]
    keys = [[(1, 1), (2, 1), (2, 1), (3, 1), (None, 1)], [(2, 2), (3, None)], [(4, 1), (2, 3)]]
    staged = [[(1, 1), (None, 1)], [(2, 1), (2, 1), (2, 2), (3, None)], [(2, 3)]]

    def load(i):
        lines = [(days[i], "f", n, *key) for n, key in enumerate(keys[i], 2)]
        lines = spark.createDataFrame(lines, "drop_date date, file_name string, line_no int, co_id bigint, cd_seqno int")
        stage_known(lines, spark.createDataFrame(arrivals[i], "co_id bigint"), held, staging, days[i], f"run{i}")
        got = [tuple(r) for r in staging.read().select("co_id", "cd_seqno").collect()]
        assert sorted(got, key=str) == sorted(staged[i], key=str)

    for i in (0, 0, 1, 1, 2, 2):  # each load repeated, as after a stop
        load(i)
    got = {(r.drop_date.day, r.line_no, r.co_id, r.released_on and r.released_on.day) for r in held.read().collect()}
    assert got == {(1, 3, 2, 2), (1, 4, 2, 2), (1, 5, 3, None), (3, 2, 4, None)}
    assert held.read().count() == 4


def lines_of(spark, files):
    rows = [(date(2024, 3, 1), name, n, line) for name, text in files.items() for n, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "drop_date date, file_name string, line_no int, line string")


def test_column_types(spark):
    """Made-up extracts: codes with leading zeros, misfits, empty columns and surplus fields."""
    day, moment = "02/28/2024", "02/28/2024 10:00:00"
    many = [f'{i},00{i},{day},{moment},,"x,{i}"' for i in range(39)]
    files = {
        "sim_cards_20240301_01.csv": ["ID,Code,Day,Moment,None,Text\r", *[line + "\r" for line in many], "\r"],
        "sim_cards_20240302_01.csv": ["id,code,day,moment,none,text", f"N/A,7,02/30/2024,{day},,,surplus"],
        "plans_20240301.csv": ["big", "99999999999999999999", "1"],
    }
    got = [tuple(r) for r in column_types_of(lines_of(spark, files)).orderBy("kind", "position").collect()]
    assert got == [
        ("plans", 1, "big", "string", 2, 0),
        ("sim_cards", 1, "id", "long", 40, 1),
        ("sim_cards", 2, "code", "string", 40, 0),
        ("sim_cards", 3, "day", "date", 40, 1),
        ("sim_cards", 4, "moment", "timestamp", 40, 1),
        ("sim_cards", 5, "none", "string", 0, 0),
        ("sim_cards", 6, "text", "string", 39, 0),
    ]
    assert column_types_of(lines_of(spark, files).limit(0)).count() == 0
    with pytest.raises(HeaderMismatchError, match="plans"):
        column_types_of(lines_of(spark, files | {"plans_20240302.csv": ["small"]}))


def test_derived_schemas_are_read_by_staging(spark, table_dir, scratch):
    columns = schema_from_drops(spark, table_dir, scratch).collect()
    lines = read_dataset(spark, table_dir, "drop_lines").where("file_name LIKE 'device_extract_%' AND line_no > 1").select("line").collect()
    fields = [next(csv.reader([r.line.rstrip("\r")]), []) for r in lines]
    device = sorted((c for c in columns if c.kind == "device_extract"), key=lambda c: c.position)
    assert [c.n_values for c in device] == [sum(len(f) > i and f[i] != "" for f in fields) for i in range(9)]
    stored = SchemaStore(scratch).get(spark, "device_extract.json")
    assert [f.name for f in stored.fields] == [c.column_name for c in device]
    assert stored["co_id"].dataType.typeName() == "long" and stored["upd_timestamp"].dataType.typeName() == "timestamp"
