"""Streaming ingest of extract files as they land in date folders.

The file source lists ``<root>/*/<pattern>`` on every trigger and remembers
in its checkpoint which files it has read; the Parquet file sink commits each
micro-batch in its own log. Together they read every file exactly once
across stops and restarts: a restarted query resumes from the checkpoint,
and readers of the target see only committed batches.

Run it continuously, or on a schedule with ``available_now`` (process what
has landed, then stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.sources.csv import as_read, extract_options, plain_integers

DATE_FOLDER = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"


def drop_stream(spark: SparkSession, root: str, pattern: str, schema: StructType,
                max_files_per_trigger: int | None = None, archive_to: str | None = None) -> DataFrame:
    """A stream of the typed rows of files matching ``<root>/*/<pattern>``,
    with ``drop_date`` (from the date folder) and ``file_name``.

    With ``archive_to``, files are moved there once their batch is committed
    (Spark's ``cleanSource``), which keeps the listing of a long-running
    ingest short. Nothing is moved unless asked.
    """
    reader = spark.readStream.format("csv").schema(as_read(schema)).options(**extract_options(header=True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_to:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_to)
    rows = reader.load(f"{root.rstrip('/')}/*/{pattern}")
    typed = rows.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_name").alias("file_name"))
    return plain_integers(typed, schema).select(
        *schema.fieldNames(),
        F.to_date(F.regexp_extract(F.col("__path"), DATE_FOLDER, 1)).alias("drop_date"),
        "file_name",
    )


def ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None):
    """Append ``stream`` to the Parquet folder ``target``; returns the started query.

    With ``available_now`` the query processes every file present, then stops.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def ingest_landed(spark: SparkSession, root: str, pattern: str, schema: StructType, target: str, checkpoint: str) -> None:
    """Append every newly landed file to ``target`` and stop (one scheduled run)."""
    query = ingest(drop_stream(spark, root, pattern, schema), target, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
