"""Merge a source frame into a target frame: upsert and delete.

These compute the new state of the target as a DataFrame; writing it back is
the job of a table (see ``stagehand.sinks.tables``). Semantics follow SQL
``MERGE``:

* upsert: every target row matched by a source row is replaced by all of that
  source row's values, unmatched source rows are inserted, other target rows
  stay. A target row matched by two or more source rows is an error.
* delete: target rows matched by any source row are removed; repeated source
  rows are harmless and nothing is inserted.

A NULL in a compared column never matches. Source columns are taken by name
and cast to the target's types; a missing column is an error, extra ones are
ignored.

An upsert is an anti join for the rows that stay and a left join for the new
ones. Adaptive execution broadcasts a small side of either and splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeConflictError(ValueError):
    """A target row is matched by more than one source row."""


def conform(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source columns reordered, by name, to the target's columns and types."""
    have = {c.lower(): c for c in source.columns}
    missing = [f.name for f in target.schema.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"source lacks target columns: {missing}")
    return source.select(
        *[F.col(f"`{have[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in target.schema.fields]
    )


def conflicting_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with at least one target row and two or more source rows."""
    keys = list(keys)
    doubled = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_source")).filter("n_source > 1")
    return doubled.join(target.select(*keys), keys, "left_semi")


def check_no_conflict(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`MergeConflictError` if an upsert on ``keys`` would match a target row twice.

    The source keys with two or more rows are computed once and counted. With
    none, the target is not read at all.
    """
    keys = list(keys)
    doubled = (
        source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_source")).filter("n_source > 1").select(*keys)
    ).persist()
    try:
        if doubled.count() == 0:
            return
        sample = target.select(*keys).join(doubled, keys, "left_semi").limit(5).collect()
    finally:
        doubled.unpersist()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise MergeConflictError(
            f"merge would match target rows more than once; keys {tuple(keys)} such as {shown}"
        )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """New target state after upserting ``source`` on equal ``keys``.

    A source row takes the place of each target row with its key, so repeated
    target keys keep their number of rows. Rows with a NULL in a key match
    nothing and are passed on without a shuffle.

    A replaced row keeps its own values in the columns ``keep``. The source may lack
    these; inserted rows then have NULL there.
    """
    keys, keep = list(keys), list(keep)
    src = conform(source.withColumns({c: F.lit(None) for c in keep if c not in source.columns}), target)
    if check:
        check_no_conflict(target, src, keys)
    complete = reduce(Column.__and__, [F.col(f"`{k}`").isNotNull() for k in keys])
    keyed, held = src.where(complete), target.where(complete)
    replaced = keyed.join(held.select(*keys), keys, "left").select(*target.columns)
    if keep:
        own = held.select(*keys, F.struct(*keep).alias("__own"))
        values = {c: F.when(F.col("__own").isNotNull(), F.col(f"__own.{c}")).otherwise(F.col(c)) for c in keep}
        replaced = keyed.join(own, keys, "left").withColumns(values).select(*target.columns)
    parts = [
        held.join(keyed.select(*keys), keys, "left_anti").select(*target.columns),
        replaced,
        target.where(~complete),
        src.where(~complete),
    ]
    return reduce(DataFrame.unionByName, parts)


def upsert_where(
    target: DataFrame,
    source: DataFrame,
    condition: str,
    target_alias: str = "t",
    source_alias: str = "s",
    check: bool = True,
) -> DataFrame:
    """Upsert under any SQL match condition over the two aliases."""
    src = conform(source, target)
    t = target.withColumn("__row", F.monotonically_increasing_id()).alias(target_alias)
    s = src.alias(source_alias)
    cond = F.expr(condition)
    matched = t.join(s, cond, "inner")
    if check:
        doubled = matched.groupBy(F.col(f"{target_alias}.__row")).count().filter("count > 1").limit(1).collect()
        if doubled:
            raise MergeConflictError("merge would match a target row more than once")
    kept = t.join(s, cond, "left_anti").select(*[F.col(f"{target_alias}.`{c}`") for c in target.columns])
    replaced = matched.select(*[F.col(f"{source_alias}.`{c}`") for c in target.columns])
    inserted = s.join(t, cond, "left_anti").select(*[F.col(f"{source_alias}.`{c}`") for c in target.columns])
    return kept.unionByName(replaced).unionByName(inserted)


def delete_matching(target: DataFrame, source: DataFrame, keys: Sequence[str] = (), condition: str | None = None,
                    target_alias: str = "t", source_alias: str = "s") -> DataFrame:
    """Target rows that no source row matches, with their multiplicity.

    The match is equality on ``keys`` and, if given, a further SQL condition
    over the aliases (for instance ``s.requested_at > t.upd_timestamp``). The
    equality part lets Spark plan a sort-merge (or broadcast) anti join; the
    extra condition is evaluated on the key-matched pairs only.
    """
    t = target.alias(target_alias)
    s = source.alias(source_alias)
    cond = None
    for k in keys:
        c = F.col(f"{target_alias}.`{k}`") == F.col(f"{source_alias}.`{k}`")
        cond = c if cond is None else cond & c
    if condition:
        cond = F.expr(condition) if cond is None else cond & F.expr(condition)
    if cond is None:
        raise ValueError("a delete needs keys or a condition")
    return t.join(s, cond, "left_anti").select(*[F.col(f"{target_alias}.`{c}`") for c in target.columns])


def merge_preview(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What an upsert on ``keys`` would do, without doing it: one row per outcome
    with ``n`` rows — ``updated`` target rows with a source match, ``untouched``
    target rows without one, ``inserted`` source rows matching no target row,
    and ``conflicts`` target rows matched by two or more source rows (any
    makes the upsert fail). Every outcome appears, 0 if empty.

    Both sides are counted per key before they meet, so repeated keys cost one
    row each in the join.
    """
    keys = list(keys)
    spark = target.sparkSession
    complete = None
    for k in keys:
        c = F.col(k).isNotNull()
        complete = c if complete is None else complete & c
    t = target.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_t"))
    s = source.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_s"))
    per_key = t.join(s, keys, "full_outer").select(
        F.expr(
            "stack(4,"
            " 'updated', if(n_s IS NOT NULL, n_t, 0),"
            " 'untouched', if(n_s IS NULL, n_t, 0),"
            " 'inserted', if(n_t IS NULL, n_s, 0),"
            " 'conflicts', if(n_s > 1, n_t, 0)) AS (outcome, n)"
        )
    )
    null_keys = [
        target.filter(~complete).select(F.lit("untouched").alias("outcome"), F.lit(1).alias("n")),
        source.filter(~complete).select(F.lit("inserted").alias("outcome"), F.lit(1).alias("n")),
    ]
    zeros = spark.createDataFrame([(o, 0) for o in ("updated", "untouched", "inserted", "conflicts")], "outcome string, n bigint")
    parts = [zeros, per_key.select("outcome", F.col("n").cast("bigint").alias("n"))]
    parts += [p.select("outcome", F.col("n").cast("bigint").alias("n")) for p in null_keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("outcome").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
