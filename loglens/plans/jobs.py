"""End-to-end batch jobs: reports, anomalies, dashboard panels, replay.

Each job has a library form taking DataFrames and folders, and an entry
point ``f(spark, tables_dir)`` that runs it over the tables folder with
output under the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators import anomaly as A
from loglens.operators import summaries as S
from loglens.operators.enrich import complete_feature_rows, service_filter
from loglens.operators.windows import alert_feed
from loglens.plans.anomalies import dashboard_points
from loglens.plans.tables import alert_log, enriched_records, log_records
from loglens.schema import RECORD_FIELDS
from loglens.session import fresh_dir
from loglens.sources import landing as L
from loglens.sources.revised import report_revisions, revise_hourly_report
from loglens.sources.snapshots import read_report, write_report

REPORT_NAMES = ("q1_service_summary", "q2_noisy_hosts", "q3_hourly_trend", "q4_anomalies")


def anomaly_report(events: DataFrame, k: int = 3) -> DataFrame:
    """Rows of the smallest cluster, or a typed empty table when declined."""
    labelled, fit = A.kmeans_labels(complete_feature_rows(events), k)
    return A.anomaly_rows(labelled.select(*A.LABELLED_COLUMNS), fit)


def run_batch_reports(events: DataFrame, report_out: str | None, k: int = 3) -> dict[str, str]:
    """Write the four batch reports; nothing at all for an empty archive.

    Aggregate reports are single-file snapshots; the anomaly report keeps
    its parallelism because it grows with the data.  A declined
    clustering writes an empty ``q4_anomalies`` so a stale list can never
    pass for a current one.
    """
    if events.isEmpty():
        return {}
    reports = {
        "q1_service_summary": (S.service_summary(events), True),
        "q2_noisy_hosts": (S.noisy_hosts(events), True),
        "q3_hourly_trend": (S.hourly_trend(events), True),
        "q4_anomalies": (anomaly_report(events, k), False),
    }
    return _write_all({name: (df, single) for name, (df, single) in reports.items()}, report_out)


def preview_reports(events: DataFrame) -> DataFrame:
    """The three aggregate reports in one table, each report's rows numbered in its order.

    Numbering needs a report in one task; they have a row per service, ten
    rows, and a row per hour.
    """
    services, hosts, hours = S.service_summary(events), S.noisy_hosts(events), S.hourly_trend(events)
    service = F.asc_nulls_first("service_name")
    reports = (
        ("q1_service_summary", services.withColumnRenamed("total_events", "events"),
         [F.desc("error_rate"), service]),
        ("q2_noisy_hosts", hosts,
         [F.desc("errors"), F.desc("events"), F.asc_nulls_first("host"), service]),
        ("q3_hourly_trend", hours, [F.asc_nulls_first("hour")]),
    )
    table = None
    for name, report, order in reports:
        position = F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order))
        numbered = report.select(F.lit(name).alias("report"), position.alias("position"), "*")
        table = numbered if table is None else table.unionByName(numbered, allowMissingColumns=True)
    return table.select("report", "position", "service_name", "host", "hour", "events", "errors",
                        "avg_resp_ms", "p99_resp_ms", "error_rate")


def report_preview_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Print the slowest anomalies and return the other reports; nothing is written."""
    events = enriched_records(spark, tables_dir)
    anomaly_report(events, k).show()
    return preview_reports(events)


def _write_all(reports: dict[str, tuple[DataFrame, bool]], out: str | None) -> dict[str, str]:
    """Write independent reports as concurrent Spark jobs.

    Each report is its own job; running them together keeps the cluster
    busy while a small report's final stages run on few tasks.
    """
    def write(item):
        name, (df, single) = item
        return name, write_report(df, out, name, single_file=single)

    with ThreadPoolExecutor(max_workers=max(1, len(reports))) as pool:
        results = list(pool.map(write, reports.items()))
    return {name: path for name, path in results if path}


def batch_report_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Run the reports into a fresh report folder; return q1 as written."""
    events = enriched_records(spark, tables_dir)
    report_out = fresh_dir(spark, "reports")
    written = run_batch_reports(events, report_out, k)
    if "q1_service_summary" not in written:
        return S.service_summary(events).where(F.lit(False))
    return spark.read.parquet(written["q1_service_summary"]).orderBy(
        F.desc("error_rate"), F.asc_nulls_first("service_name"))


def anomaly_report_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Write ``q4_anomalies`` (empty when declined) and return its rows."""
    report = anomaly_report(enriched_records(spark, tables_dir), k)
    path = write_report(report, fresh_dir(spark, "reports"), "q4_anomalies", single_file=False)
    stored = spark.read.parquet(path)
    return stored.orderBy(*A.anomaly_order(stored))


def report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the noisy-host report twice into one folder and read it back."""
    report = S.noisy_hosts(enriched_records(spark, tables_dir))
    report_out = fresh_dir(spark, "reports")
    for _ in range(2):
        write_report(report, report_out, "q2_noisy_hosts")
    return read_report(spark, report_out, "q2_noisy_hosts")


@dataclass
class DashboardPanels:
    """Every panel of the monitoring dashboard as a lazy DataFrame."""
    services: DataFrame
    kpis: DataFrame
    service_table: DataFrame
    noisy_hosts: DataFrame
    minute_trend: DataFrame
    cluster_sizes: DataFrame
    cluster_points: DataFrame
    anomalies: DataFrame
    alerts: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return list(vars(self).items())


def dashboard_panels(events: DataFrame, alerts: DataFrame,
                     picked: Iterable[str] | None = None, k: int = 3) -> DashboardPanels:
    """Recompute the panels for a service selection and cluster count.

    Nothing is collected: each panel stays a DataFrame, and the service
    selection prunes archive partitions before any file is read.
    """
    chosen = service_filter(events, picked)
    points, fit = dashboard_points(events, picked, k)
    return DashboardPanels(
        services=S.distinct_services(events),
        kpis=S.global_kpis(chosen),
        service_table=S.service_summary_exact(chosen),
        noisy_hosts=S.noisy_hosts(chosen.where(F.col("host").isNotNull())),
        minute_trend=S.minute_trend_filled(chosen),
        cluster_sizes=A.cluster_sizes(points),
        cluster_points=points,
        anomalies=A.anomaly_rows(points, fit),
        alerts=alert_feed(alerts),
    )


def write_dashboard(panels: DashboardPanels, out_dir: str) -> dict[str, str]:
    """Materialize every panel as a snapshot a UI can load."""
    unbounded = ("cluster_points", "anomalies", "alerts", "minute_trend")
    return _write_all({name: (df, name not in unbounded) for name, df in panels.items()}, out_dir)


def dashboard_refresh_job(spark: SparkSession, tables_dir: str,
                          picked: Iterable[str] | None = None, k: int = 3) -> DataFrame:
    """Refresh all panels into a fresh folder; return one row per panel."""
    panels = dashboard_panels(enriched_records(spark, tables_dir),
                              alert_log(spark, tables_dir), picked, k)
    written = write_dashboard(panels, fresh_dir(spark, "dashboard"))
    schema = T.StructType([T.StructField("panel", T.StringType()),
                           T.StructField("path", T.StringType())])
    index = spark.createDataFrame(sorted(written.items()), schema)
    counts = None
    for name, path in sorted(written.items()):
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("panel"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return index.join(counts, "panel").select("panel", "rows", "path").orderBy("panel")


def ordered_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay log_records into a fresh landing folder in landing order.

    Returns the new files decoded, each row with the ``position`` of its file.
    """
    landing_dir = fresh_dir(spark, "landing")
    L.publish_in_order(log_records(spark, tables_dir), landing_dir)
    return L.read_in_order(spark, landing_dir)


def landing_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same replay without the positions: exactly the records of the table."""
    return ordered_replay_job(spark, tables_dir).drop("position")


def report_revision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report per service as it was revised on each day that events landed."""
    events, report_dir = enriched_records(spark, tables_dir), fresh_dir(spark, "revised")
    # One row per day; each day is a run of its own.
    days = events.select(F.to_date("landed_at").alias("day")).where("day is not null").distinct()
    for row in days.orderBy("day").collect():
        revise_hourly_report(events, report_dir, row["day"])
    return report_revisions(spark, report_dir)
