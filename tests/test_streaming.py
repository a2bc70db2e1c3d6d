"""Streaming ingest of landed files: every file exactly once across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql.types import LongType, StringType, StructField, StructType

from stagehand.streaming.drop_ingest import ingest_landed

SCHEMA = StructType([StructField("k", LongType()), StructField("v", StringType())])


def land(root, day, name, lines):
    os.makedirs(f"{root}/{day}", exist_ok=True)
    with open(f"{root}/{day}/{name}", "w") as f:
        f.write("".join(line + "\n" for line in lines))


def test_each_file_once(spark, scratch):
    root, target, ckpt = f"{scratch}/landing", f"{scratch}/staged", f"{scratch}/ckpt"
    land(root, "2024-03-01", "dev_1.csv", ["k,v", "1,a", "1,a"])
    land(root, "2024-03-01", "other_1.csv", ["k,v", "9,z"])
    ingest_landed(spark, root, "dev_*.csv", SCHEMA, target, ckpt)
    ingest_landed(spark, root, "dev_*.csv", SCHEMA, target, ckpt)
    land(root, "2024-03-02", "dev_2.csv", ["k,v", "2,b"])
    ingest_landed(spark, root, "dev_*.csv", SCHEMA, target, ckpt)
    got = sorted((r.k, r.v, str(r.drop_date), r.file_name) for r in spark.read.parquet(target).collect())
    assert got == [
        (1, "a", "2024-03-01", "dev_1.csv"),
        (1, "a", "2024-03-01", "dev_1.csv"),
        (2, "b", "2024-03-02", "dev_2.csv"),
    ]


def test_archiving_committed_files(spark, scratch):
    from stagehand.streaming.drop_ingest import drop_stream, ingest

    root, target, ckpt, archive = f"{scratch}/land", f"{scratch}/staged", f"{scratch}/ckpt", f"{scratch}/archive"
    land(root, "2024-03-01", "dev_1.csv", ["k,v", "1,a"])
    for day, name, row in (("2024-03-02", "dev_2.csv", "2,b"), (None, None, None)):
        query = ingest(drop_stream(spark, root, "dev_*.csv", SCHEMA, archive_to=archive), target, ckpt)
        query.awaitTermination()
        if day:
            land(root, day, name, ["k,v", row])
    assert sorted((r.k, r.v) for r in spark.read.parquet(target).collect()) == [(1, "a"), (2, "b")]
    archived = [f for _, _, files in os.walk(archive) for f in files if f.endswith(".csv")]
    assert archived == ["dev_1.csv"]
    assert not os.path.exists(f"{root}/2024-03-01/dev_1.csv")
