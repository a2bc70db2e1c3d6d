"""CSV staging under stored schemas, manifests, and the drop-line reports."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from stagehand.loads.drops import file_inventory_of, parse_rejects_of
from stagehand.loads.staging import (
    ManifestLine,
    SchemaStore,
    StagingError,
    read_manifest,
    stage_dated_drop,
    stage_manifest,
)
from stagehand.sinks.tables import PathTable
from stagehand.sources.csv import read_extract, with_field_rejects
from stagehand.sources.files import NoMatchingFilesError

SCHEMA = StructType(
    [StructField("a", LongType()), StructField("b", StringType()), StructField("d", DateType()),
     StructField("t", TimestampType())]
)


def write(path, lines, ending="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write("".join(line + ending for line in lines))


def test_typed_csv_rules(spark, scratch):
    # Extract lines made up for the test, deliberately malformed in most fields.
    write(f"{scratch}/2022-03-04/x_1.csv", [
        "b,a,d,t",
        "1,x,03/04/2022,03/04/2022 10:11:12",
        "zz,y,2022-03-04,03/04/2022",
        "3,,13/45/2022,",
        "4,w",
        "",
        "5,\"q, r\",3/4/2022,03/04/2022 10:11",
        "6,v,02/29/2023,03/04/2022 10:11:12.5,extra",
    ], ending="\r\n")
    got = sorted(map(tuple, read_extract(spark, f"{scratch}/2022-03-04", "x_*.csv", SCHEMA).collect()),
                 key=lambda r: (r[0] is None, r[0]))
    assert got == [
        (1, "x", date(2022, 3, 4), datetime(2022, 3, 4, 10, 11, 12)),
        (3, None, None, None),
        (4, "w", None, None),
        (5, "q, r", None, None),
        (6, "v", None, None),
        (None, "y", None, None),
    ]


def test_stage_dated_drop_and_missing_glob(spark, scratch):
    write(f"{scratch}/drops/2024-03-01/dev_1.csv", ["a,b,d,t", "1,x,,"])
    write(f"{scratch}/drops/2024-03-01/dev_2.csv", ["a,b,d,t", "2,y,,", "2,y,,"])
    schema = SCHEMA
    target = PathTable(spark, f"{scratch}/stg")
    n = stage_dated_drop(spark, f"{scratch}/drops", date(2024, 3, 1), "dev_*.csv", schema, "RUN", target)
    assert n == 3
    assert {r.file_id for r in target.read().collect()} == {"RUN"}
    with pytest.raises(NoMatchingFilesError):
        stage_dated_drop(spark, f"{scratch}/drops", date(2024, 3, 1), "nothing_*.csv", schema, "RUN", target)
    assert target.read().count() == 3


def test_manifest_lines_and_ranges(spark, scratch):
    lines = ["1|t_one|one_*.csv|s.json", "2|t_two|two_*.csv|s.json\r", "3|t_three|three_*.csv|s.json  "]
    manifest = read_manifest(lines)
    assert manifest[1] == ManifestLine(2, "2", "t_two", "two_*.csv", "s.json")
    assert manifest[2].schema_file == "s.json"
    for name in ("one", "three"):
        write(f"{scratch}/drops/2024-03-02/{name}_1.csv", ["a,b,d,t", "1,x,,"])
    schemas = SchemaStore(schemas={"s.json": SCHEMA})
    tables = {}

    def table_for(name):
        return tables.setdefault(name, PathTable(spark, f"{scratch}/wh/{name}"))

    assert stage_manifest(spark, manifest, f"{scratch}/drops", "2024-03-02", schemas, "R", table_for, 3, 2).loaded == []
    with pytest.raises(StagingError) as err:
        stage_manifest(spark, manifest, f"{scratch}/drops", "2024-03-02", schemas, "R", table_for)
    assert err.value.report.failed_line == 2
    assert err.value.report.loaded == [(1, "t_one", 1)]
    write(f"{scratch}/drops/2024-03-02/two_1.csv", ["a,b,d,t", "1,x,,", "2,y,,"])
    restart = stage_manifest(spark, manifest, f"{scratch}/drops", "2024-03-02", schemas, "R", table_for, first=2)
    assert restart.loaded == [(2, "t_two", 2), (3, "t_three", 1)]


def test_drop_line_reports(spark):
    # Raw drop lines made up for the test: a header, a repeat, a blank line and broken fields.
    lines = spark.createDataFrame(
        [
            (date(2024, 3, 1), "dev_20240301_0000.csv", 1, "a,b,d,t\r"),
            (date(2024, 3, 1), "dev_20240301_0000.csv", 2, "1,x,03/04/2022,\r"),
            (date(2024, 3, 1), "dev_20240301_0000.csv", 3, "\r"),
            (date(2024, 3, 1), "dev_20240301_0000.csv", 4, "1,x,03/04/2022,\r"),
            (date(2024, 3, 1), "dev_20240301_0000.csv", 5, "9z,\"a,b\",2022-01-01,03/04/2022 10:11:12,extra\r"),
            (date(2024, 3, 1), "dev_20240301_0000.csv", 6, "7"),
        ],
        "drop_date date, file_name string, line_no int, line string",
    )
    inv = file_inventory_of(lines).collect()[0]
    assert (inv.kind, inv.n_lines, inv.n_data_lines, inv.n_blank_lines, inv.n_repeated_lines, inv.crlf) == (
        "dev", 6, 4, 1, 1, True)
    rejects = sorted((r.line_no, r.bad_fields, r.n_fields) for r in parse_rejects_of(lines, SCHEMA).collect())
    assert rejects == [(5, ["a", "d"], 5), (6, [], 1)]


def test_reject_report_against_python_parse(spark, table_dir):
    import csv
    import re as regex

    from stagehand.loads.drops import drop_parse_rejects

    int_ok = regex.compile(r"^[0-9]+$")

    def date_ok(s):
        try:
            return bool(regex.fullmatch(r"\d{2}/\d{2}/\d{4}", s)) and datetime.strptime(s, "%m/%d/%Y") is not None
        except ValueError:
            return False

    def ts_ok(s):
        try:
            return bool(regex.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", s)) and datetime.strptime(s, "%m/%d/%Y %H:%M:%S") is not None
        except ValueError:
            return False

    checks = [("co_id", int_ok.match), ("cd_seqno", int_ok.match), ("cd_activ_date", date_ok), ("cd_deactiv_date", date_ok),
              ("port_id", int_ok.match), ("cd_sm_num", None), ("cd_status", None), ("upd_timestamp", ts_ok),
              ("cd_userlastmod", None)]
    lines = spark.read.parquet(f"{table_dir}/drop_lines.parquet").filter("file_name LIKE 'device_extract_%' AND line_no > 1").collect()
    want = {}
    for r in lines:
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        fields = next(csv.reader([text]))
        bad = [name for (name, ok), value in zip(checks, fields) if ok is not None and value != "" and not ok(value)]
        if bad or len(fields) != 9:
            want[(r.file_name, r.line_no)] = (bad, len(fields))
    got = {(r.file_name, r.line_no): (r.bad_fields, r.n_fields) for r in drop_parse_rejects(spark, table_dir).collect()}
    assert got == want


def test_fields_are_counted_as_they_are_read(spark):
    schema = StructType([StructField(name, StringType()) for name in "abcde"])
    counts = {'x"a,b"y,7': 3, '"abc,d,7': 1, '"b""c",1': 2, "a,,b,": 4, '"a,b","c""d,",\\,"\\"': 4, "": 1, 'a,"b,c': 2, '"",""': 2}
    lines = spark.createDataFrame([(line,) for line in counts], "line string")
    assert {r.line: r.n_fields for r in with_field_rejects(lines, "line", schema).collect()} == counts
