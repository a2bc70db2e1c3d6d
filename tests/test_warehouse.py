"""The whole day's load, and the archive job. All rows are made up."""

from __future__ import annotations

from datetime import date

import pytest

from stagehand.loads.mirror import MIRROR_COLUMNS, MIRROR_SCHEMA
from stagehand.loads.staging import SchemaStore
from stagehand.loads.warehouse import Warehouse, WarehouseLoadError, archive_devices, delivered_devices, load_day
from stagehand.sinks.tables import PathTable

DAY = date(2024, 3, 2)
CONTRACTS = "co_id long, customer_id long, tmcode int, co_status string, co_signed date, co_activated timestamp"
PORTS = "port_id long, sm_num string, hlcode int, port_status string, port_activ timestamp"


@pytest.fixture()
def warehouse(spark, scratch):
    tables = {name: PathTable(spark, f"{scratch}/{name}") for name in ("contracts", "ports", "mirror", "audit")}
    rows = {"contracts": ([(1, 10, 5, "a", None, None)], CONTRACTS), "mirror": ([], MIRROR_SCHEMA),
            "ports": ([(7, "s", 1, "r", None), (8, "s", 1, "r", None)], PORTS)}
    for name, (data, schema) in rows.items():
        tables[name].overwrite(spark.createDataFrame(data, schema))
    stamped = spark.createDataFrame([(9, "s", 1, "r")], "port_id long, sm_num string, hlcode int, port_status string")
    tables["ports"].overwrite(tables["ports"].read().unionByName(stamped.selectExpr("*", "TIMESTAMP '2020-01-01 00:00:00' AS port_activ")))
    return Warehouse(**tables, staging=lambda kind: PathTable(spark, f"{scratch}/staging_{kind}"))


def drop(scratch: str, spark, **files: str) -> SchemaStore:
    for kind, lines in files.items():
        spark.createDataFrame([(line,) for line in ["header", *lines.split("\n")]], "value string").coalesce(1).write.text(
            f"{scratch}/drops/{DAY}/{kind}_20240302_0000.csv"
        )
    device = [f for f in MIRROR_SCHEMA.fields if f.name in ("co_id", "cd_seqno", "cd_activ_date", "cd_deactiv_date", "port_id", "cd_sm_num", "cd_status", "upd_timestamp", "cd_userlastmod")]
    frame = lambda schema: spark.createDataFrame([], schema).schema
    return SchemaStore(schemas={
        "device_extract.json": type(MIRROR_SCHEMA)(device), "contract_master.json": frame(CONTRACTS),
        "port_master.json": frame(PORTS.rsplit(",", 1)[0]),
    })


def test_whole_day(spark, scratch, warehouse):
    schemas = drop(scratch, spark, contract_master="1,11,6,s,,\n2,20,7,a,,", port_master="9,new,2,a\n10,new,3,a",
                   device_extract="1,1,,,9,x,a,03/02/2024 10:00:00,op\n3,1,,,99,x,a,,op")
    assert load_day(spark, f"{scratch}/drops", DAY, schemas, warehouse, "run").completed == ["contracts", "ports", "device mirror"]
    ports = {r.port_id: (r.sm_num, r.port_activ and r.port_activ.year) for r in warehouse.ports.read().collect()}
    assert ports == {7: ("s", None), 8: ("s", None), 9: ("new", 2020), 10: ("new", None)}
    got = delivered_devices(warehouse.mirror.read(), warehouse.contracts.read(), warehouse.ports.read()).orderBy("co_id").collect()
    assert [(r.co_id, r.customer_id, r.tmcode, r.hlcode, r.file_id) for r in got] == [(1, 11, 6, 2, "run"), (3, None, None, None, "run")]


def test_failed_load_is_reported(spark, scratch, warehouse):
    schemas = drop(scratch, spark, contract_master="2,20,7,a,,")
    with pytest.raises(WarehouseLoadError) as failure:
        load_day(spark, f"{scratch}/drops", DAY, schemas, warehouse, "run")
    assert failure.value.report.completed == ["contracts", "ports"] and failure.value.report.failed == "device mirror"


def test_archive_and_mirror_hold_all_rows(spark, scratch):
    made = [(" D ", date(2023, 1, 1)), ("d", date(2024, 1, 1)), ("d", None), (None, date(2023, 1, 1)), ("a", date(2020, 1, 1)), ("d", date(2023, 12, 31))]
    rows = [tuple({"row_num": i, "cd_status": s, "cd_deactiv_date": d}.get(c) for c in MIRROR_COLUMNS) for i, (s, d) in enumerate(made)]
    PathTable(spark, f"{scratch}/m").overwrite(spark.createDataFrame(rows, MIRROR_SCHEMA))
    archive_devices(spark, f"{scratch}/m", f"{scratch}/archive", date(2024, 1, 1), "run7")
    archived = spark.read.parquet(f"{scratch}/archive").collect()
    assert sorted((r.row_num, r.archive_id) for r in archived) == [(0, "run7"), (5, "run7")]
    assert sorted(r.row_num for r in PathTable(spark, f"{scratch}/m").read().collect()) == [1, 2, 3, 4]
