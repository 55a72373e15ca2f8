"""Report entry points over a tables folder: ``f(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import enrich as E
from loglens.operators import incidents as I
from loglens.operators import leads as L
from loglens.operators import summaries as S
from loglens.operators import windows as W
from loglens.plans.tables import alert_log, enriched_records, log_records


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrich_events(log_records(spark, tables_dir))


def service_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.service_summary(enriched_records(spark, tables_dir))


def service_summary_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.service_summary_exact(enriched_records(spark, tables_dir))


def host_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.host_error_counts(enriched_records(spark, tables_dir))


def noisy_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.noisy_hosts(enriched_records(spark, tables_dir))


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hourly_trend(enriched_records(spark, tables_dir))


def daily_service_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_service_summary(enriched_records(spark, tables_dir))


def archive_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.archive_partition_counts(enriched_records(spark, tables_dir))


def global_kpis(spark: SparkSession, tables_dir: str,
                picked: Iterable[str] | None = None) -> DataFrame:
    return S.global_kpis(E.service_filter(enriched_records(spark, tables_dir), picked))


def minute_trend_filled(spark: SparkSession, tables_dir: str,
                        picked: Iterable[str] | None = None) -> DataFrame:
    return S.minute_trend_filled(E.service_filter(enriched_records(spark, tables_dir), picked))


def distinct_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.distinct_services(log_records(spark, tables_dir))


def event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.event_count(log_records(spark, tables_dir))


def service_filter(spark: SparkSession, tables_dir: str,
                   picked: Iterable[str] | None = None) -> DataFrame:
    return E.service_filter(log_records(spark, tables_dir), picked)


def dashboard_service_table(spark: SparkSession, tables_dir: str,
                            picked: Iterable[str] | None = None) -> DataFrame:
    return S.dashboard_service_table(enriched_records(spark, tables_dir), picked)


def dashboard_noisy_hosts(spark: SparkSession, tables_dir: str,
                          picked: Iterable[str] | None = None) -> DataFrame:
    return S.dashboard_noisy_hosts(enriched_records(spark, tables_dir), picked)


def complete_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.complete_feature_rows(enriched_records(spark, tables_dir))


def window_metrics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_metrics(enriched_records(spark, tables_dir))


def window_metrics_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_metrics_exact(enriched_records(spark, tables_dir))


def error_spike_alerts_batch(spark: SparkSession, tables_dir: str,
                             error_threshold: float = W.ERROR_THRESHOLD) -> DataFrame:
    return W.error_spike_alerts(enriched_records(spark, tables_dir), error_threshold)


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.alert_feed(alert_log(spark, tables_dir))


def alert_history_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.alert_history_unique(alert_log(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's timestamp text and the instant it names (or null)."""
    return enriched_records(spark, tables_dir).select("timestamp", "event_time")


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's event time and its UTC day, the archive's partition."""
    return enriched_records(spark, tables_dir).select("timestamp", "event_time", "date")


def error_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's level and whether it counts as an error."""
    return enriched_records(spark, tables_dir).select("log_level", "is_error")


def error_spike_filter(spark: SparkSession, tables_dir: str,
                       error_threshold: float = W.ERROR_THRESHOLD) -> DataFrame:
    """One-minute service windows at or over the error-rate threshold."""
    return W.error_spike_filter(W.window_metrics(enriched_records(spark, tables_dir)),
                                error_threshold)


def hourly_service_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hourly_service_trend(enriched_records(spark, tables_dir))


def host_share_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.host_share_by_service(enriched_records(spark, tables_dir))


def service_latency_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.latency_heatmap(enriched_records(spark, tables_dir))


def error_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.error_signatures(enriched_records(spark, tables_dir))


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.incidents(enriched_records(spark, tables_dir))


def host_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.host_silences(enriched_records(spark, tables_dir))


def service_slow_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.slow_requests(enriched_records(spark, tables_dir))


def alert_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.alert_rule_backtest(enriched_records(spark, tables_dir))


def host_peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.host_peer_comparison(enriched_records(spark, tables_dir))


def incident_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.incident_causes(enriched_records(spark, tables_dir))


def incident_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.incident_cascades(enriched_records(spark, tables_dir))
