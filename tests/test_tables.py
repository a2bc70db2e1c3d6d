"""Path and catalog tables: schema-checked appends, staged overwrites, write modes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stagehand.plans.job import Job, SinkError, files_sink, frame_source, run_job
from stagehand.runtime import move
from stagehand.sinks import tables
from stagehand.sinks.tables import CatalogTable, PathTable, SchemaMismatchError


def test_append_checks_schema(spark, scratch):
    t = PathTable(spark, f"{scratch}/t")
    t.overwrite(spark.createDataFrame([(1, "a")], "k int, v string"), staged=False)
    for bad in ("k int", "k int, v string, extra int", "k bigint, v string"):
        with pytest.raises(SchemaMismatchError):
            t.append(spark.createDataFrame([], bad))
    t.append(spark.createDataFrame([("b", 2)], "v string, k int"))
    assert sorted(map(tuple, t.read().collect())) == [(1, "a"), (2, "b")]


def test_overwrite_from_itself_is_staged(spark, scratch):
    t = PathTable(spark, f"{scratch}/t")
    t.overwrite(spark.range(10).withColumnRenamed("id", "k"), staged=False)
    t.overwrite(t.read().filter("k % 2 = 0"))
    assert sorted(r.k for r in t.read().collect()) == [0, 2, 4, 6, 8]


def test_failed_overwrite_keeps_rows(spark, scratch):
    t = PathTable(spark, f"{scratch}/t")
    t.overwrite(spark.range(5).withColumnRenamed("id", "k"), staged=False)
    broken = t.read().select(F.when(F.col("k") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("k")).alias("k"))
    with pytest.raises(Exception):
        t.overwrite(broken)
    assert sorted(r.k for r in t.read().collect()) == [0, 1, 2, 3, 4]


def test_file_modes(spark, scratch):
    df = spark.createDataFrame([(1,)], "k int")
    folder = f"{scratch}/files"
    run_job(spark, Job("w", [frame_source("df", df)], sinks=[files_sink("df", folder, mode=m) for m in ("error", "append", "ignore")], snapshot=()))
    assert spark.read.parquet(folder).count() == 2
    with pytest.raises(SinkError) as err:
        run_job(spark, Job("w2", [frame_source("df", df)], sinks=[files_sink("df", folder, mode="append"), files_sink("df", folder, mode="error")], snapshot=()))
    assert len(err.value.completed) == 1
    assert spark.read.parquet(folder).count() == 3


def test_catalog_table_appends_by_name(spark):
    t = CatalogTable(spark, "stagehand_test_by_name")
    spark.sql("DROP TABLE IF EXISTS stagehand_test_by_name")
    df = spark.createDataFrame([(1, "a", 2.5)], "k int, v string, x double")
    t.create(df.schema)
    t.append(df)
    t.append(df.select("x", "v", "k"))
    assert sorted(map(tuple, t.read().collect())) == [(1, "a", 2.5), (1, "a", 2.5)]
    spark.sql("DROP TABLE stagehand_test_by_name")


def test_external_catalog_table_switches_location(spark, scratch):
    from stagehand.operators.merge import MergeConflictError

    spark.range(6).withColumnRenamed("id", "k").withColumn("v", F.lit("old")).write.parquet(f"{scratch}/ext/v1")
    spark.sql("DROP TABLE IF EXISTS stagehand_ext_test")
    spark.sql(f"CREATE TABLE stagehand_ext_test USING parquet LOCATION '{scratch}/ext/v1'")
    t = CatalogTable(spark, "stagehand_ext_test")
    t.upsert(spark.createDataFrame([(2, "new"), (9, "ins")], "k bigint, v string"), ["k"])
    assert sorted(map(tuple, t.read().collect())) == [
        (0, "old"), (1, "old"), (2, "new"), (3, "old"), (4, "old"), (5, "old"), (9, "ins")]
    assert t.previous_location.endswith("/ext/v1")
    assert sorted(r.k for r in spark.read.parquet(f"{scratch}/ext/v1").collect()) == [0, 1, 2, 3, 4, 5]
    with pytest.raises(MergeConflictError):
        t.upsert(spark.createDataFrame([(1, "x"), (1, "y")], "k bigint, v string"), ["k"])
    assert t.read().count() == 7
    t.delete(spark.createDataFrame([(0,), (1,)], "k bigint"), ["k"])
    assert sorted(r.k for r in t.read().collect()) == [2, 3, 4, 5, 9]
    spark.sql("DROP TABLE stagehand_ext_test")


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_overwrite_survives_a_killed_job(spark, scratch, monkeypatch, moves):
    """The job ends before, between or after the two moves of the folders."""
    rows = lambda: sorted(r.k for r in PathTable(spark, f"{scratch}/t").read().collect())
    PathTable(spark, f"{scratch}/t").overwrite(spark.range(3).withColumnRenamed("id", "k"))
    done = []

    def killed(*args):
        if len(done) == moves:
            raise KeyboardInterrupt
        done.append(move(*args))

    monkeypatch.setattr(tables, "move", killed)
    if moves < 2:
        with pytest.raises(KeyboardInterrupt):
            PathTable(spark, f"{scratch}/t").overwrite(spark.range(5).withColumnRenamed("id", "k"))
    else:
        PathTable(spark, f"{scratch}/t").overwrite(spark.range(5).withColumnRenamed("id", "k"))
    monkeypatch.undo()
    assert rows() == (list(range(5)) if moves else list(range(3)))
    PathTable(spark, f"{scratch}/t").overwrite(spark.range(2).withColumnRenamed("id", "k"))
    assert rows() == [0, 1]


def test_relative_path(spark, tmp_path):
    table = PathTable(spark, f"{tmp_path}/t")
    assert table._beside("new", "1") == f"{tmp_path}/_t-new-1" and PathTable(spark, "t")._beside("new", "1") == "_t-new-1"


def test_deleted_table_stays_deleted(spark, scratch):
    for n in (1, 2):
        PathTable(spark, f"{scratch}/t").overwrite(spark.range(n))
    move(spark, f"{scratch}/t", f"{scratch}/elsewhere")
    assert not PathTable(spark, f"{scratch}/t").exists()
