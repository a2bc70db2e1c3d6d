"""Command-line entry points, for ``spark-submit`` or ``python -m stagehand.cli``.

    job     PATH [NAME=VALUE ...]     run a JSON-declared job
    stage   --manifest PATH --load-date DATE --drops ROOT --schemas FOLDER --database DB
            [--first N] [--last N] [--run-id ID]
                                      stage manifest lines into catalog tables DB.<target>
    refresh --staging PATH --mirror PATH --audit PATH [--run-id ID] [--latest-method window|join]
                                      refresh a mirror path table from a staging dataset
    ingest  --root ROOT --pattern GLOB --schema FILE --target PATH --checkpoint PATH [--every INTERVAL]
                                      append landed extract files to a staging folder, each
                                      file once; without --every, process what has landed and stop

Job, manifest and schema files are read through Spark's file system layer, so
they can live on the same shared storage as the data. The session takes its
settings from ``spark-submit``. Exit status is 0 on success, 1 on failure; a
failing manifest line or sink is named on standard error.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession

from stagehand.functions.runid import new_run_id
from stagehand.loads.mirror import refresh_mirror
from stagehand.loads.staging import SchemaStore, StagingError, read_manifest, stage_manifest
from stagehand.plans.declared import job_from_json
from stagehand.plans.job import SinkError, run_job
from stagehand.runtime import read_text_file
from stagehand.sinks.tables import CatalogTable, PathTable
from stagehand.sources.files import schema_from_json
from stagehand.streaming.drop_ingest import drop_stream, ingest, ingest_landed


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stagehand")
    sub = p.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a JSON-declared job")
    job.add_argument("path")
    job.add_argument("params", nargs="*", help="NAME=VALUE")
    job.add_argument("--run-id")
    stage = sub.add_parser("stage", help="stage manifest lines for one load date")
    stage.add_argument("--manifest", required=True)
    stage.add_argument("--load-date", required=True, type=date.fromisoformat)
    stage.add_argument("--drops", required=True, help="folder holding one sub-folder per load date")
    stage.add_argument("--schemas", required=True, help="folder of stored schema files")
    stage.add_argument("--database", required=True)
    stage.add_argument("--first", type=int, default=1)
    stage.add_argument("--last", type=int)
    stage.add_argument("--run-id")
    refresh = sub.add_parser("refresh", help="refresh a mirror table from staging")
    refresh.add_argument("--staging", required=True)
    refresh.add_argument("--mirror", required=True)
    refresh.add_argument("--audit", required=True)
    refresh.add_argument("--run-id")
    refresh.add_argument("--latest-method", choices=("window", "join"), default="window",
                         help="how latest versions are found; 'join' for keys with huge ties")
    ingest = sub.add_parser("ingest", help="stream landed extract files into a staging folder")
    ingest.add_argument("--root", required=True)
    ingest.add_argument("--pattern", required=True)
    ingest.add_argument("--schema", required=True, help="stored schema file")
    ingest.add_argument("--target", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--every", help="trigger interval, e.g. '5 minutes'; runs until stopped")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"stagehand-{args.command}").getOrCreate()
    run_id = getattr(args, "run_id", None) or new_run_id()
    try:
        if args.command == "job":
            job = job_from_json(read_text_file(spark, args.path), args.params)
            result = run_job(spark, job, run_id)
            print(f"run {result.run_id}: wrote {', '.join(result.completed) or 'nothing'}")
        elif args.command == "stage":
            lines = read_text_file(spark, args.manifest).splitlines()
            report = stage_manifest(
                spark,
                read_manifest(lines, first=args.first, last=args.last),
                args.drops,
                args.load_date,
                SchemaStore(folder=args.schemas),
                run_id,
                lambda name: CatalogTable(spark, f"{args.database}.{name}"),
                args.first,
                args.last,
            )
            for line_no, table, n in report.loaded:
                print(f"line {line_no}: {n} rows into {args.database}.{table}")
        elif args.command == "ingest":
            schema = schema_from_json(read_text_file(spark, args.schema))
            if args.every:
                stream = drop_stream(spark, args.root, args.pattern, schema)
                ingest(stream, args.target, args.checkpoint, available_now=False, processing_time=args.every).awaitTermination()
            else:
                ingest_landed(spark, args.root, args.pattern, schema, args.target, args.checkpoint)
            print(f"ingested into {args.target}")
        else:
            staging = spark.read.parquet(args.staging)
            result = refresh_mirror(
                staging, PathTable(spark, args.mirror), PathTable(spark, args.audit), run_id, args.latest_method
            )
            print(f"run {run_id}: wrote {', '.join(result.completed)}")
    except (StagingError, SinkError) as exc:
        print(str(exc), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
