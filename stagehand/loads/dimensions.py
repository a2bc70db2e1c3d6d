"""Dimension tables that grow from day to day: versions of contracts, and device keys.

Both loads give the same table when a day is loaded again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.loads.mirror import DEVICE_KEYS
from stagehand.operators.numbering import continue_sequence
from stagehand.runtime import materialize, temporary_results
from stagehand.sinks.tables import Table


class AmbiguousVersionError(ValueError):
    """An extract holds two differing rows of one key."""


def first_versions(rows: DataFrame) -> DataFrame:
    """Rows as the first versions of a history, valid since ever."""
    unknown = F.lit(None).cast("date")
    return rows.withColumns({"version_no": F.lit(1), "valid_from": unknown, "valid_to": unknown})


def load_versions(history: Table, extract: DataFrame, day: date, key: str) -> None:
    """Bring a history up to date with an extract: a row that differs from its key's
    current version in any column ends that version on ``day`` and opens the next.

    NULLs are equal. Rows without a key are left out and equal rows count once; two
    differing rows of a key raise :class:`AmbiguousVersionError` before anything is
    written. Keys that the extract doesn't name stay as they are, and a history that
    nothing changes is not rewritten.
    """
    with temporary_results():
        versions = history.read()
        rows = extract.where(F.col(key).isNotNull()).distinct()
        names = [c for c in rows.columns if c != key]
        current = versions.where("valid_to IS NULL").select(key, "version_no", F.struct(*names).alias("held"))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"held.{c}")) for c in names], F.col("held").isNotNull())
        twice = rows.groupBy(key).count().where("count > 1").select(key).first()
        if twice:
            raise AmbiguousVersionError(f"{key} {twice[0]} has differing rows on {day}")
        changed = materialize(rows.join(current, key, "left").where(~same).select(*rows.columns, "version_no"))
        if changed.isEmpty():
            return
        today = F.lit(day)
        ended = changed.select(key, today.alias("__ended"))
        closed = versions.join(ended, key, "left").withColumn("valid_to", F.coalesce("valid_to", "__ended")).select(*versions.columns)
        opened = changed.withColumns(
            {"version_no": F.coalesce("version_no", F.lit(0)) + 1, "valid_from": today, "valid_to": F.lit(None).cast("date")}
        )
        history.overwrite(closed.unionByName(opened.select(*versions.columns)))


@dataclass
class HistoryReport:
    loaded: list[date] = field(default_factory=list)
    failed: date | None = None
    error: str | None = None


def load_history(history: Table, extracts: Iterable[tuple[date, DataFrame]], key: str) -> HistoryReport:
    """Load extracts in the order of their dates. Stops at the first ambiguous one and
    reports it; the history then is as the day before left it."""
    report = HistoryReport()
    for day, extract in sorted(extracts, key=lambda item: item[0]):
        try:
            load_versions(history, extract, day, key)
        except AmbiguousVersionError as exc:
            report.failed, report.error = day, str(exc)
            break
        report.loaded.append(day)
    return report


def add_keys(table: Table, rows: DataFrame, first_seen: date | None, keys: Sequence[str] = DEVICE_KEYS, column: str = "device_key") -> None:
    """Give each key of ``rows`` that ``table`` lacks the next number, in key order.

    ``table`` holds the number, the keys and ``first_seen``. Only new keys are written;
    numbers are never changed or used again. Rows with an incomplete key are left out.
    """
    with temporary_results():
        known = table.read()
        complete = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
        new = rows.where(complete).select(*keys).distinct().join(known.select(*keys), list(keys), "left_anti")
        numbered = continue_sequence(new, known, keys, column)
        table.append(numbered.withColumn("first_seen", F.lit(first_seen).cast("date")).select(*known.columns))
