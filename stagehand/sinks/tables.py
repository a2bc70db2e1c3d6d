"""Mutable tables: a Parquet folder addressed by path, or a catalog table.

Both support read, append, overwrite, upsert and delete. A path table is
overwritten by writing the new rows once, to a folder beside it, and swapping
the two folders; if any step fails the table has its previous rows. If the job
dies between the two moves of a swap, whoever opens the table next completes it.
One writer per table is assumed. An external catalog table is switched to its new folder
with ``ALTER TABLE ... SET LOCATION``. The previous folder is left in place (for
rollback or a retention job) and reported in ``previous_location``; a path
table removes it if this object wrote it. Other catalog tables are rewritten
from a staged copy, which stays if the rewrite fails. Table formats with their own commit
protocol do row-level merges without a full rewrite; Delta or Iceberg tables
in a catalog can be merged with ``DataFrame.mergeInto`` instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagehand.operators.merge import delete_matching, upsert, upsert_where
from stagehand.runtime import list_names, materialize, move, path_exists, remove_own, scratch_path, temporary_results


class SchemaMismatchError(ValueError):
    """An appended frame does not have the table's columns and types."""


def check_same_schema(df: DataFrame, table_schema: StructType) -> None:
    """Columns must match by name (case-insensitive) and type; no column may be missing or extra."""
    want = {f.name.lower(): f.dataType for f in table_schema.fields}
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, table has {dtype.simpleString()}")
    problems += [f"extra column {name}" for name in have if name not in want]
    if problems:
        raise SchemaMismatchError("; ".join(problems))


class Table:
    """A mutable table: read, create, append, overwrite, upsert, delete."""

    spark: SparkSession

    def read(self) -> DataFrame:
        raise NotImplementedError

    def exists(self) -> bool:
        raise NotImplementedError

    def _write(self, df: DataFrame, mode: str) -> None:
        raise NotImplementedError

    def create(self, schema: StructType) -> None:
        """Create the table with no rows; an existing table is an error."""
        self._write(self.spark.createDataFrame([], schema), "error")

    def append(self, df: DataFrame) -> None:
        """Append after checking that ``df`` has exactly the table's columns and types."""
        table = self.read()
        check_same_schema(df, table.schema)
        self._write(df.select(*table.columns), "append")

    def overwrite(self, df: DataFrame, staged: bool = True) -> None:
        """Replace the table's rows with ``df``.

        With ``staged`` (required when ``df`` reads this table) the new rows
        are written in full to a scratch folder first.
        """
        if not staged or not self.exists():
            self._write(df, "overwrite")
            return
        tmp = scratch_path(self.spark, "stage")
        df.write.mode("error").parquet(tmp)
        try:
            self._write(self.spark.read.parquet(tmp), "overwrite")
        except Exception as exc:
            raise OSError(f"{self!r} was not overwritten; its new rows are in {tmp}") from exc
        remove_own(self.spark, tmp)

    def upsert(self, source: DataFrame, keys: Sequence[str] = (), condition: str | None = None, keep: Sequence[str] = ()) -> None:
        """Merge-upsert ``source``; raises before writing on a double match.

        A row matches where the ``keys`` are equal and ``condition`` holds, a SQL
        condition over ``t`` (the table) and ``s`` (the source). ``source`` is
        computed once. In an upsert on keys alone, matched rows keep their own values
        in the columns ``keep``.
        """
        if not keys and not condition:
            raise ValueError("an upsert needs keys or a condition")
        if condition and keep:
            raise ValueError("an upsert under a condition takes all columns")
        with temporary_results():
            current, source = self.read(), materialize(source)
            if condition:
                equal = [f"t.`{k}` = s.`{k}`" for k in keys]
                self.overwrite(upsert_where(current, source, " AND ".join([*equal, f"({condition})"])))
            else:
                self.overwrite(upsert(current, source, keys, keep=keep))

    def delete(self, source: DataFrame, keys: Sequence[str] = (), condition: str | None = None) -> None:
        """Merge-delete: remove table rows matched by any ``source`` row."""
        current = self.read()
        self.overwrite(delete_matching(current, source, keys, condition))


class PathTable(Table):
    """A table stored as files in one folder, addressed by its path."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark, self.path, self.fmt = spark, path.rstrip("/"), fmt
        self.previous_location: str | None = None
        self._wrote = False

    def _beside(self, role: str, version: str) -> str:
        """A folder of the swap numbered ``version``, next to the table's own."""
        parent, slash, name = self.path.rpartition("/")
        return f"{parent}{slash}_{name}-{role}-{version}"

    def _complete_swap(self) -> None:
        """Finish an overwrite that was broken off between its two moves.

        Only then are both the new and the previous rows beside the table and
        nothing in its place. A table that was deleted has no new rows waiting.
        """
        marker = self._beside("previous", "*")
        folder, slash, pattern = marker.rpartition("/")
        for name in list_names(self.spark, folder if slash else ".", pattern):
            new = self._beside("new", name[len(pattern) - 1 :])
            if path_exists(self.spark, new):
                move(self.spark, new, self.path)
                self.spark.catalog.refreshByPath(self.path)
                return

    def exists(self) -> bool:
        if not path_exists(self.spark, self.path):
            self._complete_swap()
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"table {self.path} does not exist")
        return self.spark.read.format(self.fmt).load(self.path)

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.mode(mode).format(self.fmt).save(self.path)

    def overwrite(self, df: DataFrame, staged: bool = True) -> None:
        """Replace the table's rows with ``df``, which may read the table."""
        if not self.exists():
            self._write(df, "error")
            self._wrote = True
            return
        version = uuid.uuid4().hex[:12]
        new, old = self._beside("new", version), self._beside("previous", version)
        try:
            df.write.format(self.fmt).save(new)
        except Exception:
            remove_own(self.spark, new)
            raise
        move(self.spark, self.path, old)
        try:
            move(self.spark, new, self.path)
        except Exception:
            # A reader that came between the moves may have completed the swap.
            if path_exists(self.spark, new):
                move(self.spark, old, self.path)
                raise
        self.spark.catalog.refreshByPath(self.path)
        if self._wrote:
            remove_own(self.spark, old)
        else:
            self.previous_location = old
        self._wrote = True

    def __repr__(self) -> str:
        return f"PathTable({self.path!r})"


class CatalogTable(Table):
    """A table of the session catalog (``database.table``)."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.previous_location: str | None = None

    def exists(self) -> bool:
        return bool(self.spark.catalog.tableExists(self.name))

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _write(self, df: DataFrame, mode: str) -> None:
        # saveAsTable resolves appended columns by name.
        df.write.mode(mode).saveAsTable(self.name)

    def _details(self) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {r["col_name"]: r["data_type"] for r in rows if r["col_name"]}

    def overwrite(self, df: DataFrame, staged: bool = True) -> None:
        """Replace the table's rows with ``df``; see the module notes on staging.

        An external, unpartitioned, unbucketed table gets one write to a new
        location and a location switch; other tables are staged and copied.
        """
        if staged and self.exists():
            details = self._details()
            partitioned = any(c.isPartition for c in self.spark.catalog.listColumns(self.name))
            if details.get("Type") == "EXTERNAL" and details.get("Location") and not partitioned \
                    and "Num Buckets" not in details:
                old = details["Location"].rstrip("/")
                new = f"{old.rsplit('/', 1)[0]}/{self.name.split('.')[-1]}-{uuid.uuid4().hex[:12]}"
                df.write.mode("error").format(details.get("Provider", "parquet")).save(new)
                self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{new}'")
                self.spark.catalog.refreshTable(self.name)
                self.previous_location = old
                return
        super().overwrite(df, staged)

    def __repr__(self) -> str:
        return f"CatalogTable({self.name!r})"
