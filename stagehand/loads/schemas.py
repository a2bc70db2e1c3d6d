"""Stored schemas for new extracts, derived from all values in their drop files."""

from __future__ import annotations

import csv
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from stagehand.loads.drops import KIND
from stagehand.runtime import scratch_path, write_text_file
from stagehand.sources.csv import DATE_FORMAT, TIMESTAMP_FORMAT, parse_line, strip_line_end
from stagehand.sources.files import read_dataset

#: Column types from the narrowest; text takes whatever none of them reads.
TYPES = {"long": LongType(), "date": DateType(), "timestamp": TimestampType()}

def _moment(shape: str, pattern: str) -> Callable[[Column], Column]:
    # Parsing what can't match is slow, as each failure is an exception.
    return lambda value: F.try_to_timestamp(F.when(value.rlike(shape), value), F.lit(pattern)).isNotNull()


#: Whether staging reads a value as the type. Numbers with leading zeros are codes.
READS = {
    "long": lambda value: value.rlike(r"\A(0|[1-9][0-9]*)\z") & value.try_cast("bigint").isNotNull(),
    "date": _moment(r"\A[0-9/+]+\z", DATE_FORMAT),
    "timestamp": _moment(r"\A[0-9/+]+ [0-9:]+\z", TIMESTAMP_FORMAT),
}

COLUMNS = "kind string, position int, column_name string, data_type string, n_values bigint, n_misfits bigint"


class HeaderMismatchError(ValueError):
    """Files of one kind of extract name different columns."""


def headers_of(lines: DataFrame) -> dict[str, list[str]]:
    """The column names of each kind of extract, lower-cased. Its files must agree on them."""
    header = F.lower(strip_line_end("line"))
    kinds = lines.where("line_no = 1").groupBy(F.regexp_extract("file_name", KIND, 1).alias("kind"))
    names = {}
    for kind, first, last in kinds.agg(F.min(header), F.max(header)).collect():
        if first != last:
            raise HeaderMismatchError(f"files of {kind} name different columns: {first!r} and {last!r}")
        names[kind] = next(csv.reader([first]), [])
    return names


def column_types_of(lines: DataFrame, max_misfit: float = 0.025) -> DataFrame:
    """Type of every column of every kind of extract, with its values and misfits.

    A column gets the first type that staging reads from all its non-empty values but
    a share of ``max_misfit``, else text.
    """
    spark, names = lines.sparkSession, headers_of(lines)
    width = max(map(len, names.values()), default=0)
    if not width:
        return spark.createDataFrame([], COLUMNS)
    row = StructType([StructField(f"c{i}", StringType()) for i in range(width)])
    text = strip_line_end("line")
    data = lines.where((F.col("line_no") > 1) & (text != "")).select(
        F.regexp_extract("file_name", KIND, 1).alias("kind"),
        parse_line(text, row).alias("row"),
    )
    fields = F.array(*[F.col(f"row.c{i}") for i in range(width)])
    values = data.select("kind", F.posexplode(fields).alias("at", "value")).where("value <> ''").groupBy("kind", "at")
    counts = values.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(~reads(F.col("value"))).alias(t) for t, reads in READS.items()])
    counted = {(r["kind"], r["at"]): r for r in counts.collect()}  # a row per column

    def chosen(found) -> tuple[str, int, int]:
        if found is None:
            return "string", 0, 0
        fits = [t for t in TYPES if found[t] <= max_misfit * found["n"]]
        return (fits[0], found["n"], found[fits[0]]) if fits else ("string", found["n"], 0)

    rows = [(kind, i + 1, name, *chosen(counted.get((kind, i)))) for kind in sorted(names) for i, name in enumerate(names[kind])]
    return spark.createDataFrame(rows, COLUMNS)


def write_schemas(columns: DataFrame, folder: str) -> None:
    """Write ``<kind>.json`` for every kind of extract, as a ``SchemaStore`` reads it."""
    fields: dict[str, list[StructField]] = {}
    for r in sorted(columns.collect(), key=lambda r: (r["kind"], r["position"])):
        fields.setdefault(r["kind"], []).append(StructField(r["column_name"], TYPES.get(r["data_type"], StringType())))
    for kind, of in fields.items():
        write_text_file(columns.sparkSession, f"{folder.rstrip('/')}/{kind}.json", StructType(of).json())


def schema_from_drops(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Column types of all extracts; their schema files are written to ``folder``, a new one by default."""
    columns = column_types_of(read_dataset(spark, data_dir, "drop_lines"))
    write_schemas(columns, folder or scratch_path(spark, "schemas"))
    return columns
