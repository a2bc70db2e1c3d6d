"""Reports over the raw lines of the drop files.

Drops can also be landed as a table of raw lines ``(drop_date, file_name,
line_no, line)``. These reports work on that table, so they see what the CSV
reader hides: blank and repeated lines, line endings, and the fields that did
not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.loads.staging import SchemaStore
from stagehand.sinks.tables import Table
from stagehand.sources.csv import keep_where, strip_line_end, with_field_rejects, with_field_rejects_by
from stagehand.sources.files import read_dataset

FILE_KEYS = ["drop_date", "file_name"]
# A file's kind is its name up to the '_' before the 8-digit date.
KIND = r"^(.*?)_[0-9]{8}(?![0-9])"


def file_inventory_of(lines: DataFrame) -> DataFrame:
    """Per file: line counts, blank and repeated data lines, CRLF endings and file kind.

    Lines are first counted per (file, text), so a file made of one line
    repeated many times collapses map-side before the per-file aggregate.
    """
    text = strip_line_end("line")
    data = (F.col("line_no") > 1) & (text != "")
    per_text = lines.groupBy(*FILE_KEYS, text.alias("text")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(text == "", 1)).alias("n_blank"),
        F.count(F.when(data, 1)).alias("n_data"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
    )
    return per_text.groupBy(*FILE_KEYS).agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.sum("n_data").cast("bigint").alias("n_data_lines"),
        F.sum("n_blank").cast("bigint").alias("n_blank_lines"),
        F.sum(F.greatest(F.col("n_data") - 1, F.lit(0))).cast("bigint").alias("n_repeated_lines"),
        F.max("crlf").alias("crlf"),
    ).select(
        *FILE_KEYS,
        F.regexp_extract("file_name", KIND, 1).alias("kind"),
        "n_lines", "n_data_lines", "n_blank_lines", "n_repeated_lines", "crlf",
    )


def drop_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the dated drop files from their raw lines."""
    return file_inventory_of(read_dataset(spark, data_dir, "drop_lines"))


DROP_FILE_INVENTORY_SQL = """
WITH l AS (
  SELECT drop_date, file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM drop_lines),
d AS (
  SELECT drop_date, file_name, text, count(*) AS c FROM l WHERE line_no > 1 AND text <> '' GROUP BY 1, 2, 3)
SELECT l.drop_date, l.file_name,
       regexp_extract(l.file_name, '^(.*?)_[0-9]{8}', 1) AS kind,
       count(*) AS n_lines,
       count(*) FILTER (WHERE line_no > 1 AND text <> '') AS n_data_lines,
       count(*) FILTER (WHERE text = '') AS n_blank_lines,
       CAST(coalesce((SELECT sum(c - 1) FROM d WHERE d.drop_date = l.drop_date AND d.file_name = l.file_name), 0)
            AS BIGINT) AS n_repeated_lines,
       bool_or(ends_with(line, chr(13))) AS crlf
FROM l GROUP BY l.drop_date, l.file_name
"""


def parse_rejects_of(lines: DataFrame, schema: StructType, expected_fields: int | None = None) -> DataFrame:
    """Data lines (not line 1, not blank) with a non-empty field that does not
    parse under ``schema``, or with a field count other than the schema's."""
    expected = expected_fields or len(schema.fields)
    text = strip_line_end("line")
    data = lines.filter((F.col("line_no") > 1) & (text != "")).select(
        "drop_date", "file_name", "line_no", text.alias("__text")
    )
    checked = with_field_rejects(data, "__text", schema).select("drop_date", "file_name", "line_no", "bad_fields", "n_fields")
    return keep_where(checked, (F.size("bad_fields") > 0) | (F.col("n_fields") != expected))


def drop_parse_rejects(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "device_extract_%",
    schema_file: str = "device_extract.json",
    reject_table: Table | None = None,
) -> DataFrame:
    """Quarantine report of extract lines that do not parse or have the wrong field count.

    ``pattern`` is a SQL LIKE pattern on file names. With ``reject_table`` the
    report is also written there, beside the staging table.
    """
    schemas = SchemaStore.from_table(read_dataset(spark, data_dir, "schema_files"))
    lines = read_dataset(spark, data_dir, "drop_lines").filter(F.col("file_name").like(pattern))
    rejects = parse_rejects_of(lines, schemas.get(spark, schema_file))
    if reject_table is None:
        return rejects
    reject_table.overwrite(rejects, staged=False)
    return reject_table.read()


def drop_quality_of(lines: DataFrame, schemas: SchemaStore, spark: SparkSession) -> DataFrame:
    """Per drop date and file kind: files, data lines, and data lines rejected by
    the parse under the kind's stored schema (``<kind>.json``).

    One pass over the lines: each line is parsed only under its own kind's
    schema. Kinds without a stored schema count no rejects.
    """
    kind = F.regexp_extract("file_name", KIND, 1)
    kinds = [r[0] for r in lines.select(kind.alias("k")).distinct().collect()]
    known = {k: schemas.get(spark, f"{k}.json") for k in kinds if schemas.has(spark, f"{k}.json")}
    text = strip_line_end("line")
    data = (F.col("line_no") > 1) & (text != "")
    checked = with_field_rejects_by(
        lines.select("drop_date", "file_name", "line_no", text.alias("__text"), data.alias("__data"), kind.alias("kind")),
        "__text",
        F.col("kind"),
        known,
    )
    rejected = F.col("__data") & F.coalesce((F.size("bad_fields") > 0) | (F.col("n_fields") != F.col("n_expected")), F.lit(False))
    return (
        checked.groupBy("drop_date", "kind")
        .agg(
            F.countDistinct("file_name").alias("n_files"),
            F.count(F.when(F.col("__data"), 1)).alias("n_data_lines"),
            F.count(F.when(rejected, 1)).alias("n_rejected_lines"),
        )
    )


def drop_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop date and kind of extract: files, data lines and lines that do not parse."""
    schemas = SchemaStore.from_table(read_dataset(spark, data_dir, "schema_files"))
    return drop_quality_of(read_dataset(spark, data_dir, "drop_lines"), schemas, spark)
