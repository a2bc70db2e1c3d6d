"""Latest version per key, keeping ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    count_column: str | None = None,
    method: str = "window",
) -> DataFrame:
    """Rows carrying their key's greatest non-NULL ``version``, ties and repeats included.

    Rows with a NULL in any key column are dropped. A NULL version loses to any
    real one, and a key whose versions are all NULL keeps all of its rows.

    Planned as ``rank() = 1`` over a window partitioned by the key: Spark
    inserts a partial ``WindowGroupLimit`` before the shuffle, so each map task
    forwards only its own latest rows per key. A key holding a large share of
    the table is thus reduced map-side before it reaches a single reducer.

    With ``count_column`` the output also carries the number of surviving rows
    of its key (used to find keys that would match a merge target twice).

    ``method="join"`` computes the same rows as a per-key maximum (combined
    map-side) joined back on the key, the version compared NULL-safely. It
    shuffles every row once, but adaptive execution can split a key whose
    latest version is tied across a large share of the table over several
    tasks, which the window cannot.
    """
    keys = list(keys)
    if method == "join":
        return _latest_by_join(df, keys, version, count_column)
    if method != "window":
        raise ValueError(f"unknown method {method!r}")
    by_key = Window.partitionBy(*keys)
    ranked = (
        df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)) if keys else F.lit(True))
        .withColumn("__rank", F.rank().over(by_key.orderBy(F.col(version).desc_nulls_last())))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )
    if count_column:
        ranked = ranked.withColumn(count_column, F.count(F.lit(1)).over(by_key))
    return ranked


def _latest_by_join(df: DataFrame, keys: list[str], version: str, count_column: str | None) -> DataFrame:
    complete = df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)) if keys else F.lit(True))
    top = complete.groupBy(*keys).agg(F.max(version).alias("__top"))
    out = (
        complete.join(top, keys)
        .filter(F.col(version).eqNullSafe(F.col("__top")))
        .select(*[F.col(f"`{c}`") for c in df.columns])
    )
    if count_column:
        counts = out.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_column))
        out = out.join(counts, keys).select(*[F.col(f"`{c}`") for c in df.columns], count_column)
    return out
