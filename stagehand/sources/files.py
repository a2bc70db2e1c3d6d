"""File sources: Parquet under its own schema, other formats under a stored schema."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class NoMatchingFilesError(FileNotFoundError):
    """A file glob matched nothing."""


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def schema_from_json(schema_json: str) -> StructType:
    """A Spark struct schema from its JSON form (the output of ``StructType.json()``)."""
    return StructType.fromJson(json.loads(schema_json))


def read_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the files of ``folder`` matching a glob, or the files in folders that
    match it (a dataset of part files). The glob may span folders, as in
    ``*/device_*.csv``; Spark lists the files.

    Parquet (and ORC when no schema is given) is read under the files' own
    schema and any stored schema is ignored. Every other format needs a schema;
    schema inference is never used, so a scan plans without touching the data.
    A glob that matches nothing is an error.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if fmt != "parquet":
        if schema is None and fmt != "orc":
            raise ValueError(f"format {fmt!r} needs a stored schema")
        if schema is not None:
            reader = reader.schema(schema)
    try:
        return reader.load(f"{folder.rstrip('/')}/{pattern}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise NoMatchingFilesError(f"no file in {folder} matches {pattern!r}") from exc
