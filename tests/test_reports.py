import datetime as dt

from pyspark.sql import functions as F

from loglens.operators import summaries as S
from loglens.operators.enrich import enrich, service_filter
from loglens.operators.windows import alert_feed, error_spike_alerts, window_metrics
from loglens.schema import ALERT_SCHEMA
from tests.rows import EIGHT, records


def _events(spark, rows=EIGHT):
    return enrich(records(spark, rows))


def test_service_summaries_by_hand(spark):
    ev = _events(spark)
    approx = [tuple(r) for r in S.service_summary(ev).collect()]
    assert approx == [("pay", 3, 1, 573.33, 1500.0, 0.3333), ("auth", 5, 1, 200.0, 900.0, 0.2)]
    exact = [tuple(r) for r in S.service_summary_exact(ev).collect()]
    assert exact == [("pay", 3, 1, 573.33, 1472.4, 0.3333), ("auth", 5, 1, 200.0, 865.6, 0.2)]


def test_global_kpis_by_hand_and_when_empty(spark):
    ev = _events(spark)
    assert tuple(S.global_kpis(ev).first()) == (8, 2, 0.25, 340.0, 1458.0)
    empty = service_filter(ev, [])
    assert tuple(S.global_kpis(empty).collect()[0]) == (0, 0, 0.0, None, None)


def test_hourly_trend_by_hand(spark):
    rows = EIGHT + [("junk", "auth", "ERROR", None, 500, "auth-01")]
    got = [tuple(r) for r in S.hourly_trend(_events(spark, rows)).collect()]
    assert got == [(None, 1, 1, None), ("2024-01-01 00:00", 7, 2, 382.86),
                   ("2024-01-01 01:00", 1, 0, 40.0)]


def test_noisy_hosts_order_and_ties(spark):
    got = [r["host"] for r in S.noisy_hosts(_events(spark)).collect()]
    assert got == ["auth-01", "pay-01", "auth-02", "pay-02"]
    rows = [("2024-01-01T00:00:00+00:00", "s", "INFO", 1.0, 200, f"h{i:02d}") for i in range(11)]
    got = [r["host"] for r in S.noisy_hosts(_events(spark, rows[::-1])).collect()]
    assert got == [f"h{i:02d}" for i in range(10)]


def test_null_keys_are_groups(spark):
    rows = EIGHT + [("2024-01-01T00:00:00+00:00", None, "ERROR", 5.0, 500, None)] * 2
    counts = {(r["host"], r["service_name"]): (r["events"], r["errors"])
              for r in S.host_error_counts(_events(spark, rows)).collect()}
    assert counts[(None, None)] == (2, 2)
    summary = {r["service_name"]: r for r in S.service_summary_exact(_events(spark, rows)).collect()}
    assert summary[None]["total_events"] == 2 and summary[None]["p99_resp_ms"] == 5.0
    noisy = S.dashboard_noisy_hosts(_events(spark, rows)).collect()
    assert all(r["host"] is not None for r in noisy)


def test_minute_trend_fills_gaps(spark):
    got = S.minute_trend_filled(_events(spark)).collect()
    assert len(got) == 61
    assert sum(1 for r in got if r["events"] == 0) == 57
    empty = [r for r in got if r["events"] == 0]
    assert all(r["errors"] == 0 and r["avg_resp_ms"] is None for r in empty)
    assert got[0]["event_time"] == dt.datetime(2024, 1, 1, 0, 0)
    assert got[-1]["event_time"] == dt.datetime(2024, 1, 1, 1, 0)


def test_minute_trend_spanning_days(spark):
    rows = [("2024-01-01T23:58:30+00:00", "a", "INFO", 1.0, 200, "h"),
            ("2024-01-03T00:01:10+00:00", "a", "INFO", 3.0, 200, "h")]
    got = S.minute_trend_filled(_events(spark, rows)).collect()
    assert len(got) == 2 + 1440 + 2
    times = [r["event_time"] for r in got]
    assert times == sorted(set(times))


def test_windows_and_alerts_by_hand(spark):
    ev = _events(spark)
    metrics = window_metrics(ev).orderBy("window_start", "service_name").collect()
    assert len(metrics) == 5
    alerts = error_spike_alerts(ev).orderBy("window_start").collect()
    assert [(a["service_name"], a["window_start"].minute, a["error_rate"]) for a in alerts] == \
        [("auth", 0, 0.3333), ("pay", 1, 1.0)]
    assert all(a["detected_at"] == a["window_end"] + dt.timedelta(minutes=1) for a in alerts)


def test_alert_feed_keeps_repeats_and_puts_missing_detection_last(spark):
    t = dt.datetime(2024, 1, 1)
    row = ("error_spike", t, t, "a", 1, 1, 1.0, 1.0, 1.0)
    rows = [row + (t,), row + (None,), row + (t + dt.timedelta(hours=1),), row + (t,)]
    feed = alert_feed(spark.createDataFrame(rows, ALERT_SCHEMA)).collect()
    assert [r["detected_at"] for r in feed] == [t + dt.timedelta(hours=1), t, t, None]


def test_distinct_services_binary_order(spark):
    rows = [(None, s, "INFO", 1.0, 200, "h") for s in ["b", "B", " a", "a", None, "a"]]
    got = [r[0] for r in S.distinct_services(records(spark, rows)).collect()]
    assert got == [" a", "B", "a", "b"]


def test_reports_use_no_python_evaluation(spark):
    ev = _events(spark)
    for df in (S.service_summary_exact(ev), S.minute_trend_filled(ev), window_metrics(ev)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_noisy_hosts_is_a_top_n(spark):
    plan = S.noisy_hosts(_events(spark))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_empty_input(spark):
    ev = _events(spark).where(F.lit(False))
    assert S.service_summary(ev).count() == 0
    assert S.minute_trend_filled(ev).count() == 0
    assert S.event_count(ev).first()[0] == 0
