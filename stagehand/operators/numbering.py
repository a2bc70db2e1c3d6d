"""Gap-free global numbering without a single-partition sort.

``row_number() OVER (ORDER BY ...)`` with no PARTITION BY moves the whole
relation into one task. Here the relation is range-partitioned on the order
columns instead, each partition is sorted, and every row gets

    start + (rows in all earlier partitions) + (position within its partition) + 1.

The per-partition counts form a table with one row per partition, a size
bound fixed by the partition count, so it is computed once on the driver and
broadcast. The ranged relation is
checkpointed first: range bounds are sampled and tie order is arbitrary, so the
counts and the numbers must come from the same materialised copy.

Rows equal in the order columns are ordered by their remaining columns, so a
rerun over the same input gives every row the same number. A unique id taken
before the shuffle breaks the last ties; it lets the range partitioner split
a key (or a group of identical rows) that holds a large share of the data
over several partitions instead of sending it to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from stagehand.runtime import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _order_col(c: Column | str) -> Column:
    # Ascending with NULLs first: Spark's default for ascending order.
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    column: str = "n",
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` start+1 .. start+N in ``order``; rows equal in
    the order columns take their block of numbers in any order.

    ``start`` is usually an int, such as a target's high-water mark.
    """
    order_cols = [_order_col(c) for c in order]
    named = {c for c in order if isinstance(c, str)}
    order_cols += [
        F.col(f"`{f.name}`").asc_nulls_first()
        for f in df.schema.fields
        if f.name not in named and f.name != column and not isinstance(f.dataType, (MapType, ArrayType, StructType))
    ]
    base = df.withColumn("__tie", F.monotonically_increasing_id())
    # Without an explicit count the range shuffle uses the session's shuffle
    # partitions and adaptive execution may merge neighbouring ranges; merged
    # ranges stay contiguous, so partition order is still key order.
    ranged = (
        (base.repartitionByRange(partitions, *order_cols, F.col("__tie")) if partitions
         else base.repartitionByRange(*order_cols, F.col("__tie")))
        .sortWithinPartitions(*order_cols, F.col("__tie"))
        .withColumn("__pos", F.monotonically_increasing_id())
        .drop("__tie")
    )
    ranged = materialize(ranged)
    ranged = ranged.withColumn("__part", F.shiftright(F.col("__pos"), _LOCAL_BITS)).withColumn(
        "__local", F.col("__pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # One row per range partition: computed once, then broadcast to every later use.
    counts = sorted(
        (r["__part"], r["__cnt"])
        for r in ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__cnt")).collect()
    )
    running, rows = 0, []
    for part, cnt in counts:
        rows.append((part, running))
        running += cnt
    offsets = df.sparkSession.createDataFrame(rows, "__part bigint, __offset bigint")
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    out_cols = [c for c in df.columns if c != column]
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(column, (start_col + F.col("__offset") + F.col("__local") + 1).cast("bigint"))
        .select(*out_cols, column)
    )


def high_water_mark(df: DataFrame, column: str) -> int:
    """Greatest non-NULL value of ``column``, or 0 for an empty or all-NULL column."""
    return int(df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0])


def continue_sequence(
    batch: DataFrame,
    target: DataFrame,
    order: Sequence[Column | str],
    column: str = "row_num",
    target_column: str | None = None,
) -> DataFrame:
    """Number ``batch`` after the target's highest number: H+1 .. H+n in ``order``."""
    start = high_water_mark(target, target_column or column)
    return number_rows(batch, order, column=column, start=start)
