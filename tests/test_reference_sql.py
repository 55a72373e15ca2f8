"""The Spark queries against their reference SQL on the shared tables."""

import pytest

from loglens.plans import decoding, jobs, reports, streams
from loglens.plans import reference_sql as sql
from tests.sqlcheck import compare

CASES = [
    (reports.enrich_events, sql.ENRICH_EVENTS_SQL),
    (reports.parse_event_time, sql.PARSE_EVENT_TIME_SQL),
    (reports.event_date, sql.EVENT_DATE_SQL),
    (reports.error_flag, sql.ERROR_FLAG_SQL),
    (reports.error_spike_filter, sql.ERROR_SPIKE_FILTER_SQL),
    (reports.service_summary, sql.SERVICE_SUMMARY_SQL),
    (reports.service_summary_exact, sql.SERVICE_SUMMARY_EXACT_SQL),
    (reports.host_error_counts, sql.HOST_ERROR_COUNTS_SQL),
    (reports.noisy_hosts, sql.NOISY_HOSTS_SQL),
    (reports.hourly_trend, sql.HOURLY_TREND_SQL),
    (reports.daily_service_summary, sql.DAILY_SERVICE_SUMMARY_SQL),
    (reports.archive_partition_counts, sql.ARCHIVE_PARTITION_COUNTS_SQL),
    (reports.global_kpis, sql.GLOBAL_KPIS_SQL),
    (reports.minute_trend_filled, sql.MINUTE_TREND_FILLED_SQL),
    (reports.distinct_services, sql.DISTINCT_SERVICES_SQL),
    (reports.event_count, sql.EVENT_COUNT_SQL),
    (reports.service_filter, sql.SERVICE_FILTER_SQL),
    (reports.dashboard_service_table, sql.DASHBOARD_SERVICE_TABLE_SQL),
    (reports.dashboard_noisy_hosts, sql.DASHBOARD_NOISY_HOSTS_SQL),
    (reports.complete_feature_rows, sql.COMPLETE_FEATURE_ROWS_SQL),
    (reports.window_metrics_batch, sql.WINDOW_METRICS_BATCH_SQL),
    (reports.window_metrics_exact, sql.WINDOW_METRICS_EXACT_SQL),
    (reports.error_spike_alerts_batch, sql.ERROR_SPIKE_ALERTS_BATCH_SQL),
    (reports.alert_feed, sql.ALERT_FEED_SQL),
    (reports.alert_history_unique, sql.ALERT_HISTORY_UNIQUE_SQL),
    (reports.hourly_service_trend, sql.HOURLY_SERVICE_TREND_SQL),
    (reports.host_share_by_service, sql.HOST_SHARE_BY_SERVICE_SQL),
    (streams.lateness_profile, sql.LATENESS_PROFILE_SQL),
    (decoding.json_line_decode, sql.JSON_LINE_DECODE_SQL),
    (decoding.decode_quality_by_file, sql.DECODE_QUALITY_BY_FILE_SQL),
    (streams.stream_window_metrics, sql.STREAM_WINDOW_METRICS_SQL),
    (streams.stream_late_rows, sql.STREAM_LATE_ROWS_SQL),
    (streams.stream_batch_reconcile, sql.STREAM_BATCH_RECONCILE_SQL),
    (streams.stream_live_metrics_job, sql.STREAM_LIVE_METRICS_SQL),
    (jobs.batch_report_job, sql.SERVICE_SUMMARY_SQL),
    (jobs.report_sink, sql.NOISY_HOSTS_SQL),
    (jobs.landing_replay_job, sql.LANDING_REPLAY_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, query, reference, tables):
    from tests.conftest import tables_root
    import os
    folder = os.path.join(tables_root(), tables)
    assert compare(query(spark, folder), reference, folder) == []
