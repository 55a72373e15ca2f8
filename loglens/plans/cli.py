"""Command-line entry for the monitoring jobs.

Run with ``spark-submit`` (or ``python -m loglens``)::

    python -m loglens monitor  --input-dir L --parquet-out A --alerts-out B --checkpoint C
    python -m loglens reports  --parquet-dir A --report-out R --k 3
    python -m loglens dashboard --parquet-dir A --alerts-dir B --out D [--services s1,s2] [--k 3]
    python -m loglens export   --table T.parquet --landing-dir L
    python -m loglens compact  --parquet-dir A --out-dir A2

Paths may use any scheme Spark can open.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from loglens.operators.windows import ERROR_THRESHOLD
from loglens.schema import ALERT_SCHEMA
from loglens.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    mon = sub.add_parser("monitor", help="archive, live metrics and alerts over a landing folder")
    mon.add_argument("--input-dir", required=True)
    mon.add_argument("--parquet-out", required=True)
    mon.add_argument("--alerts-out", required=True)
    mon.add_argument("--checkpoint", required=True)
    mon.add_argument("--error-threshold", type=float, default=ERROR_THRESHOLD)
    mon.add_argument("--trigger-seconds", type=float, default=2)
    mon.add_argument("--metrics-trigger-seconds", type=float, default=10)
    mon.add_argument("--max-files-per-trigger", type=int, default=20)
    mon.add_argument("--files-per-partition", type=int, default=None,
                     help="cluster each micro-batch so an archive partition gets at most this "
                          "many new files")
    mon.add_argument("--once", action="store_true", help="process what has landed, then stop")

    rep = sub.add_parser("reports", help="batch reports over the archive")
    rep.add_argument("--parquet-dir", required=True)
    rep.add_argument("--report-out", required=True, help="folder, or 'none' to print the reports")
    rep.add_argument("--k", type=int, default=3)

    dash = sub.add_parser("dashboard", help="refresh the dashboard panels")
    dash.add_argument("--parquet-dir", required=True)
    dash.add_argument("--alerts-dir", required=True)
    dash.add_argument("--out", required=True)
    dash.add_argument("--services", default=None, help="comma-separated; all when absent")
    dash.add_argument("--k", type=int, default=3)

    exp = sub.add_parser("export", help="publish a log table as landed JSON-lines files")
    exp.add_argument("--table", required=True)
    exp.add_argument("--landing-dir", required=True)
    exp.add_argument("--records-per-file", type=int, default=50_000,
                     help="for tables without file_name and landed_at; others keep their landing order")

    comp = sub.add_parser("compact", help="rewrite archive partitions into fewer files")
    comp.add_argument("--parquet-dir", required=True)
    comp.add_argument("--rows-per-file", type=int, default=1_000_000)
    comp.add_argument("--out-dir", required=True, help="new folder for the compacted archive")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = build_session(f"loglens-{args.command}")
    try:
        if args.command == "monitor":
            from loglens.streaming.monitor import run_monitor_until_interrupted, start_monitor
            once = args.once
            monitor = start_monitor(
                spark, args.input_dir, args.parquet_out, args.alerts_out, args.checkpoint,
                error_threshold=args.error_threshold,
                trigger_seconds=None if once else args.trigger_seconds,
                metrics_trigger_seconds=None if once else args.metrics_trigger_seconds,
                max_files_per_trigger=args.max_files_per_trigger,
                files_per_partition=args.files_per_partition)
            if once:
                monitor.await_completion()
            else:
                run_monitor_until_interrupted(monitor, spark)
        elif args.command == "reports":
            from loglens.plans.jobs import anomaly_report, preview_reports, run_batch_reports
            from loglens.sources.archive import scan_event_store
            events = scan_event_store(spark, args.parquet_dir)
            if args.report_out.strip().lower() == "none":
                preview_reports(events).orderBy("report", "position").show(1000, truncate=False)
                anomaly_report(events, args.k).show(truncate=False)
            else:
                for name, path in run_batch_reports(events, args.report_out, args.k).items():
                    print(f"{name}\t{path}")
        elif args.command == "dashboard":
            from loglens.plans.jobs import dashboard_panels, write_dashboard
            from loglens.sources.archive import load_events, load_table
            picked = None if args.services is None else \
                [s for s in args.services.split(",") if s]
            panels = dashboard_panels(load_events(spark, args.parquet_dir),
                                      load_table(spark, args.alerts_dir, ALERT_SCHEMA),
                                      picked, args.k)
            for name, path in write_dashboard(panels, args.out).items():
                print(f"{name}\t{path}")
        elif args.command == "export":
            from loglens.sources.landing import publish_in_order, write_landing
            table = spark.read.parquet(args.table)
            if {"file_name", "landed_at"} <= set(table.columns):
                publish_in_order(table, args.landing_dir)
            else:
                write_landing(table, args.landing_dir, args.records_per_file)
        elif args.command == "compact":
            from loglens.sources.archive import compact_archive
            compact_archive(spark, args.parquet_dir, args.out_dir, args.rows_per_file)
    finally:
        if existing is None:
            spark.stop()
    return 0
