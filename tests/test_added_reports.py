import datetime as dt

from loglens.operators import summaries as S
from loglens.operators.enrich import enrich
from loglens.operators.replay import lateness_profile
from loglens.operators.windows import alert_history_unique
from loglens.schema import ALERT_SCHEMA
from tests.rows import EIGHT, records

UTC = dt.timezone.utc


def test_hourly_service_trend_by_hand(spark):
    got = {(r["hour"], r["service_name"]): (r["events"], r["errors"], r["avg_resp_ms"])
           for r in S.hourly_service_trend(enrich(records(spark, EIGHT))).collect()}
    assert got == {("2024-01-01 00:00", "auth"): (4, 1, 240.0),
                   ("2024-01-01 00:00", "pay"): (3, 1, 573.33),
                   ("2024-01-01 01:00", "auth"): (1, 0, 40.0)}


def test_host_share_by_hand(spark):
    got = {(r["service_name"], r["host"]): (r["event_share"], r["error_share"])
           for r in S.host_share_by_service(enrich(records(spark, EIGHT))).collect()}
    assert got == {("auth", "auth-01"): (0.6, 1.0), ("auth", "auth-02"): (0.4, 0.0),
                   ("pay", "pay-01"): (0.6667, 1.0), ("pay", "pay-02"): (0.3333, 0.0)}


def test_lateness_profile_by_hand(spark):
    landed = dt.datetime(2024, 1, 1, 0, 10, tzinfo=UTC)
    rows = [("2024-01-01T00:09:30+00:00", "a", "INFO", 1.0, 200, "h", "f", landed),
            ("2024-01-01T00:08:00+00:00", "a", "INFO", 1.0, 200, "h", "f", landed),
            ("2023-12-31T22:00:00+00:00", "a", "INFO", 1.0, 200, "h", "f", landed),
            ("junk", "a", "INFO", 1.0, 200, "h", "f", landed)]
    r = lateness_profile(enrich(records(spark, rows))).first()
    assert (r["rows"], r["late_rows"], r["late_over_hour"]) == (3, 2, 1)
    assert r["max_lateness_s"] == 7800.0 and r["p99_lateness_s"] == 7800.0


def test_alert_history_counts_rewrites(spark):
    t = dt.datetime(2024, 1, 1)
    base = ("error_spike", t, t + dt.timedelta(minutes=1), "a", 3, 1, 0.3333, 5.0, 9.0)
    rows = [base + (t + dt.timedelta(minutes=2),), base + (t + dt.timedelta(hours=1),),
            base + (None,)]
    got = alert_history_unique(spark.createDataFrame(rows, ALERT_SCHEMA)).collect()
    assert len(got) == 1
    assert got[0]["writes"] == 3
    assert got[0]["first_detected_at"] == t + dt.timedelta(minutes=2)
    assert got[0]["last_detected_at"] == t + dt.timedelta(hours=1)
