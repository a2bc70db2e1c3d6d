"""Version history of keyed rows: consecutive versions and the steps between them.

No window is partitioned by the key: a key holding a large share of all
versions would put them all in one task. Instead the distinct (key, version)
pairs are numbered 1..N in (key, version) order with the skew-proof global
numbering; the next version of pair n is pair n+1 when it has the same key,
found by an equi-join on the number, and a pair's position within its key
is n minus the key's first number. Every shuffle is on the number or on
(key, version), which spread any single key across tasks; the only per-key
aggregate (the first number) is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.operators.numbering import number_rows


def _complete(keys: Sequence[str], version: str) -> Column:
    cond = F.col(version).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def numbered_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Distinct complete (key, version) pairs with ``__n`` (1..N in key, version
    order), ``__next`` (the key's next later version, or NULL) and ``__pos``
    (1-based position among the key's versions)."""
    keys = list(keys)
    pairs = df.filter(_complete(keys, version)).select(*keys, version).distinct()
    numbered = number_rows(pairs, [*keys, version], column="__n")
    successor = numbered.select(
        (F.col("__n") - 1).alias("__n"), *[F.col(k).alias(f"__next_{k}") for k in keys], F.col(version).alias("__nv")
    )
    same_key = None
    for k in keys:
        c = F.col(f"__next_{k}") == F.col(k)
        same_key = c if same_key is None else same_key & c
    first = numbered.groupBy(*keys).agg(F.min("__n").alias("__first"))
    return (
        numbered.join(successor, "__n", "left")
        .join(first, keys)
        .select(
            *keys,
            version,
            "__n",
            F.when(same_key, F.col("__nv")).alias("__next"),
            (F.col("__n") - F.col("__first") + 1).alias("__pos"),
        )
    )


def version_history(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per distinct (key, version): ``version_no`` (1-based, ascending),
    ``valid_from``, ``valid_to`` (the next later version, NULL for the last)
    and ``n_rows``. Rows with a NULL key part or version are left out."""
    keys = list(keys)
    per_version = df.filter(_complete(keys, version)).groupBy(*keys, version).agg(F.count(F.lit(1)).alias("n_rows"))
    return numbered_versions(df, keys, version).join(per_version, [*keys, version]).select(
        *keys,
        F.col("__pos").cast("int").alias("version_no"),
        F.col(version).alias("valid_from"),
        F.col("__next").alias("valid_to"),
        "n_rows",
    )


def version_steps(df: DataFrame, keys: Sequence[str], version: str, values: Sequence[Column | str]) -> DataFrame:
    """Steps between consecutive versions of each key.

    A step pairs a row at one version with a row at the key's next later
    version; ties and repeats give one step per pair. The result is grouped:
    one row per (key, from_version, to_version, from values, to values) with
    ``n_steps`` the number of such row pairs, so a heavily repeated version
    never multiplies into rows before the caller asks for them.

    ``values`` are columns (or expressions with aliases) carried from both rows;
    they appear as ``from_<name>`` and ``to_<name>``.

    Rows are first counted per (key, version, values); each group meets the
    groups of its key's next version through joins on (key, version).
    """
    keys = list(keys)
    value_cols = [F.col(v) if isinstance(v, str) else v for v in values]
    projected = df.filter(_complete(keys, version)).select(*keys, version, *value_cols)
    names = projected.columns[len(keys) + 1:]
    counted = projected.groupBy(*keys, version, *names).agg(F.count(F.lit(1)).alias("__n"))
    successors = numbered_versions(df, keys, version).filter(F.col("__next").isNotNull()).select(*keys, version, "__next")
    frm = (
        counted.join(successors, [*keys, version])
        .select(
            *keys,
            F.col(version).alias("from_version"),
            F.col("__next").alias("to_version"),
            *[F.col(n).alias(f"from_{n}") for n in names],
            F.col("__n").alias("__n_from"),
        )
    )
    to = counted.select(
        *keys,
        F.col(version).alias("to_version"),
        *[F.col(n).alias(f"to_{n}") for n in names],
        F.col("__n").alias("__n_to"),
    )
    return frm.join(to, [*keys, "to_version"]).select(
        *keys,
        "from_version",
        "to_version",
        *[f"from_{n}" for n in names],
        *[f"to_{n}" for n in names],
        (F.col("__n_from") * F.col("__n_to")).alias("n_steps"),
    )


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Expand each row into ``count`` identical rows (and drop ``count``)."""
    return df.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col(count).cast("int")))).drop("__copy", count)
