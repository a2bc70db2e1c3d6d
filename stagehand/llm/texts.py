"""Helpers shared by the text operators: per-row Python work over whole texts,
stable row ids, and removal of rows by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from stagehand.runtime import scratch_path

BYTES_PER_ROW = 64  # generous size of a short row in a broadcast hash table
BITMAP_BYTES = 4200  # size of 32,768 ids as bits, in such a table
ROWS = 200  # texts that a task works on at a time
HANDED_ROWS = 500  # texts that a Python task of a long job gets at a time


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def not_among(keep: Sequence[str], added: Sequence[str]) -> list[str]:
    """The columns to keep without those that an added column replaces."""
    taken = {name.lower() for name in added}
    return [c for c in keep if c.lower() not in taken]


def hand_over_few(spark: SparkSession) -> None:
    """Let the session hand Python tasks at most ``HANDED_ROWS`` rows at a time.

    Spark's default of 10,000 whole texts takes a task hundreds of MB, in the
    JVM and again in Python. A lower setting stays; results don't depend on it.
    """
    limit = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    if not 0 < limit <= HANDED_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", HANDED_ROWS)


def few_rows(batches) -> Iterator[pa.RecordBatch]:
    """Batches of few rows: what Python makes of a row takes several times its size."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def map_texts(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    make: Callable[[], Callable[[str], tuple]],
    fields: Sequence[StructField],
) -> DataFrame:
    """Run a Python function over every whole text; NULL counts as empty.

    ``make()`` is called once per task and returns a function from a text to a
    tuple of values for ``fields``. The result has the ``keep`` columns and
    then ``fields``, which replace kept columns of the same name; other columns
    never leave the scan. Texts are handed over one at a time, so a task holds
    one Arrow batch and one text's work.
    """
    keep = not_among(keep, [f.name for f in fields])
    data = docs.select(*[quoted(c) for c in keep], F.coalesce(quoted(text).cast("string"), F.lit("")))
    added = StructType(list(fields))
    schema = StructType([docs.schema[c] for c in keep] + list(fields))
    types = to_arrow_schema(added).types
    names = schema.names
    n_kept = len(keep)

    def run(batches):
        work = make()
        for batch in batches:
            rows = [work(value.as_py()) for value in batch.column(n_kept)]
            columns = list(zip(*rows)) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(n_kept)]
                + [pa.array(column, type=kind) for column, kind in zip(columns, types)],
                names=names,
            )

    return data.mapInArrow(run, schema)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once below the session's checkpoint folder and read
    back, so that later passes read only the columns they need."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered_copy(rows: DataFrame, column: str) -> DataFrame:
    """A stored copy of ``rows`` with a unique, non-NULL row id in ``column``.

    Ids made on the fly may change when a lost task is recomputed; those of a
    stored copy can't.
    """
    return stored(rows.withColumn(column, F.monotonically_increasing_id()))


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, safe from clashing names."""
    return F.struct(*[quoted(c) for c in docs.columns])


def _broadcast_limit(spark: SparkSession) -> int:
    limit = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760"))
    if limit.startswith("-"):  # broadcasts are off
        return -1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(limit)


def bounded(rows: DataFrame, count: int, row_bytes: int = BYTES_PER_ROW) -> DataFrame:
    """``rows`` with a broadcast hint if ``count`` rows fit the session's
    broadcast threshold; otherwise as it is, for a shuffled join."""
    return F.broadcast(rows) if count * row_bytes <= _broadcast_limit(rows.sparkSession) else rows


def without_rows(rows: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """``rows`` (an id in ``column`` and a struct) without those whose id is in
    ``dropped``, a stored frame of ids.

    Dropped ids become bitmaps of neighbouring ids, an eighth of a byte for each
    row of the table, so that texts needn't be shuffled to meet them. Only a
    table whose bitmaps exceed the broadcast threshold is joined by shuffling.
    """
    bucket, place = F.bitmap_bucket_number(column), F.bitmap_bit_position(column)
    buckets = dropped.select(bucket.alias("bucket")).distinct().count()
    if buckets * BITMAP_BYTES > _broadcast_limit(rows.sparkSession):
        return rows.join(dropped, column, "left_anti")
    bitmaps = (
        dropped.select(bucket.alias("bucket"), place.alias("place"))
        .repartition("bucket")  # ids are smaller than each task's own bitmaps
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("place").alias("bits"))
    )
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    is_dropped = F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1
    return (
        rows.withColumn("bucket", bucket)
        .join(F.broadcast(bitmaps), "bucket", "left")
        .where(F.col("bits").isNull() | ~is_dropped)
        .select(*rows.columns)
    )
