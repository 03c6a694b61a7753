"""Command-line runner for the main jobs, for use with spark-submit.

    spark-submit --py-files sentinela.zip sentinela/cli.py load-extract --source /data/esavi --namespace esavi
    python -m sentinela.cli report annual_volume --source /data/esavi --out /data/reports/annual_volume

The folder given as ``--source`` holds the tables as ``<name>.parquet``.
The session comes from spark-submit's configuration; nothing is set here.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sentinela.plans import (dashboards, duplicates, entities, extract, incremental, inspection, jobs,
                             reports, surveillance)
from sentinela.session import scratch_deleted

REPORT_MODULES = [reports, surveillance, inspection, entities, dashboards, duplicates, extract]


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, f"{name}_query", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sentinela")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load-extract", "load-archives", "refresh-reports"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=name != "refresh-reports")
        p.add_argument("--namespace", required=True)
        p.add_argument("--format", default="parquet")
        if name == "load-extract":
            p.add_argument("--buckets", type=int, help="bucket the entity tables by notification number")
    for name in ("ingest-deliveries", "ingest-archives"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--state", required=True, help="shared folder that keeps progress")
        p.add_argument("--max-files", type=int)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True, help="folder to write the result as parquet")
    args = parser.parse_args(argv)

    # Spark then deletes checkpoints that nothing refers to any more.
    spark = SparkSession.builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true").getOrCreate()
    if args.command == "load-extract":
        result = jobs.load_entity_tables(spark, extract.read_extract(spark, args.source), args.namespace, args.format,
                                         buckets=args.buckets)
    elif args.command == "load-archives":
        pacotes = extract.read_table(spark, args.source, "esavi_pacotes")
        result = jobs.load_entity_tables_from_zip(spark, pacotes, args.namespace, args.format)
    elif args.command == "refresh-reports":
        result = jobs.refresh_report_tables(spark, args.namespace, args.format)
    elif args.command == "ingest-deliveries":
        base = extract.entity(extract.filtered_extract(spark, args.source), "evento")
        remessas = extract.read_table(spark, args.source, "esavi_remessas")
        result = incremental.resume_delivery_ingest(spark, base, remessas, args.state, args.max_files)
    elif args.command == "ingest-archives":
        result = incremental.ingest_new_archives(spark, extract.read_table(spark, args.source, "esavi_pacotes"),
                                                 args.state)
    else:
        with scratch_deleted(spark):
            _report(args.name)(spark, args.source).write.mode("errorifexists").parquet(args.out)
        return
    result.show(truncate=False)


if __name__ == "__main__":
    main()
