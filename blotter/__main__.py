"""Command line: run a batch query into Parquet, or the streaming processor.

    spark-submit -m blotter query share_anomalies --tables /data/incidents --out /data/out/anomalies
    spark-submit -m blotter process --tables /data/incidents --archive /data/topic-archive \\
        --results /data/results --checkpoints /data/checkpoints [--days 7] [--percent 40] [--compat]

    spark-submit -m blotter publish --exports /data/exports --kafka-servers broker:9092 --topic reports \\
        [--checkpoints /data/checkpoints/publish]

``publish`` sends the record lines of export files to the topic: of all files there are, or, with ``--checkpoints``,
of files as they appear. ``process`` keeps the monthly and anomaly tables under ``--results`` up to
date from a topic archive (Parquet files of topic messages, taken in
modification-time order, one per trigger) or, with ``--kafka-servers`` and
``--topic``, from the topic itself, and runs until stopped or until the
archive is drained with ``--until-drained``. The tables can be in a relational database instead (``--database`` with
a JDBC url; the password comes from the environment variable ``BLOTTER_DATABASE_PASSWORD``), and ``--code-file`` names
the code CSV file, which otherwise comes from ``--tables``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from blotter.operators import codes, ingest
from blotter.plans import batch, results
from blotter.sinks.jdbc import database, database_tables
from blotter.sinks.result_tables import AnomalyTable, MonthlyTable
from blotter.sinks.topic import check_publish_options, publish
from blotter.sources import tables
from blotter.sources.code_table import read_code_csv, scan_code_lines
from blotter.sources.exports import export_file_stream, read_export_dir
from blotter.sources.topic import archive_stream, kafka_stream
from blotter.streaming import jobs

BATCH_QUERIES = {
    name: fn for module in (batch, results) for name, fn in vars(module).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
    and fn.__code__.co_varnames[:2] == ("spark", "folder")
}


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.name not in BATCH_QUERIES:
        raise SystemExit(f"unknown query {args.name}; one of: {', '.join(sorted(BATCH_QUERIES))}")
    BATCH_QUERIES[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)


def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = jobs.StreamSettings(days=args.days, percent=args.percent, compat=args.compat,
                                   state_partitions=args.state_partitions).checked()
    if args.kafka_servers:
        options = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic}

        def read_topic():
            return kafka_stream(spark, options)
    else:
        def read_topic():
            return archive_stream(spark, args.archive)
    scan = read_code_csv(spark, args.code_file) if args.code_file else scan_code_lines(tables.code_lines(spark, args.tables))
    dimension = codes.code_dimension(scan, compat=args.compat)
    if args.database:
        given = {"url": args.database, "user": args.database_user, "password": os.environ.get("BLOTTER_DATABASE_PASSWORD")}
        monthly, anomalies = database_tables(spark, database({k: v for k, v in given.items() if v}), tables.stored_monthly(spark, args.tables),
                                             tables.stored_anomalies(spark, args.tables), total_only=args.compat)
    else:
        monthly = MonthlyTable(spark, f"{args.results}/monthly", total_only=args.compat)
        anomalies = AnomalyTable(spark, f"{args.results}/anomalies")
        for table, stored in ((monthly, tables.stored_monthly), (anomalies, tables.stored_anomalies)):
            if not table.initialised():
                table.start_generation(stored(spark, args.tables))
    queries = jobs.start_processor(spark, read_topic, dimension, monthly, anomalies, args.checkpoints, settings)
    if args.until_drained:
        jobs.drain(queries)
    else:
        jobs.await_all(spark, queries)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    options = check_publish_options({"kafka.bootstrap.servers": args.kafka_servers, "topic": args.topic})
    if args.checkpoints:
        files = export_file_stream(spark, args.exports)
        jobs.await_all(spark, [jobs.start_publishing(files, lambda records, _: publish(records, options), args.checkpoints)])
    else:
        publish(ingest.ordered_topic_records(ingest.admit_lines(read_export_dir(spark, args.exports))), options)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one batch query into Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder of the deployment's Parquet tables")
    q.add_argument("--out", required=True)
    p = sub.add_parser("process", help="run the streaming processor")
    p.add_argument("--tables", required=True, help="folder with the code table and stored result tables")
    p.add_argument("--archive", help="folder of topic-message Parquet files")
    p.add_argument("--kafka-servers")
    p.add_argument("--topic", default="reports")
    p.add_argument("--code-file", help="the offence-code CSV file")
    p.add_argument("--results", help="folder of the result tables")
    p.add_argument("--database", help="JDBC url of a database that holds the result tables instead")
    p.add_argument("--database-user")
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--days", type=int, default=7)
    p.add_argument("--percent", type=int, default=40)
    p.add_argument("--compat", action="store_true")
    p.add_argument("--state-partitions", type=int)
    p.add_argument("--until-drained", action="store_true")
    f = sub.add_parser("publish", help="send export files to the topic")
    f.add_argument("--exports", required=True, help="folder of export files")
    f.add_argument("--kafka-servers", required=True)
    f.add_argument("--topic", default="reports")
    f.add_argument("--checkpoints", help="publish files as they appear and keep track of them here")
    args = parser.parse_args(argv)
    if args.command == "process" and not (args.archive or args.kafka_servers):
        parser.error("process needs --archive or --kafka-servers")
    if args.command == "process" and bool(args.results) == bool(args.database):
        parser.error("process needs either --results or --database")
    spark = SparkSession.builder.appName(f"blotter-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    {"query": _query, "process": _process, "publish": _publish}[args.command](spark, args)


if __name__ == "__main__":
    main()
