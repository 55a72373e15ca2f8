import datetime as dt

from pyspark.sql import functions as F

from loglens.functions.time import parse_event_time
from loglens.operators.enrich import complete_feature_rows, enrich, enrich_events, service_filter
from tests.rows import EIGHT, records

UTC = dt.timezone.utc


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_event_time("t")).collect()]


def test_accepts_iso_with_offset_and_any_fraction(spark):
    got = _parse(spark, ["2024-05-06T14:03:07.120334+00:00", "2024-05-06T14:03:07+00:00",
                         "2024-05-06T14:03:07.1+00:00", "2024-05-06T14:03:07.12+05:30"])
    want = [dt.datetime(2024, 5, 6, 14, 3, 7, 120334), dt.datetime(2024, 5, 6, 14, 3, 7),
            dt.datetime(2024, 5, 6, 14, 3, 7, 100000), dt.datetime(2024, 5, 6, 8, 33, 7, 120000)]
    assert got == want


def test_other_text_gives_null(spark):
    bad = ["junk", "", None, "1715000000", "2024-13-45T99:00:00+00:00", "2024-02-30T00:00:00+00:00",
           "2024-05-06T14:03:07Z", "2024-05-06 14:03:07+00:00", "2024-05-06T14:03:07.1234567+00:00",
           "yesterday", " 2024-05-06T14:03:07+00:00", "2024-05-06T24:00:00+00:00"]
    assert _parse(spark, bad) == [None] * len(bad)


def test_offset_moves_the_utc_day(spark):
    rows = [("2024-01-01T01:00:01+02:00", "a", "INFO", 1.0, 200, "h")]
    out = enrich_events(records(spark, rows)).collect()[0]
    assert out["event_time"] == dt.datetime(2023, 12, 31, 23, 0, 1)
    assert out["date"] == dt.date(2023, 12, 31)


def test_enrich_keeps_every_row_and_flags_exact_levels(spark):
    rows = [("junk", None, level, None, None, None)
            for level in ["ERROR", "CRITICAL", "error", "ERROR ", " CRITICAL", None, "WARN"]]
    rows += rows[:1]  # an exact repeat counts too
    out = enrich_events(records(spark, rows))
    assert out.columns == ["timestamp", "service_name", "log_level", "message", "response_time_ms",
                           "status_code", "host", "event_time", "date", "is_error"]
    got = [r["is_error"] for r in out.collect()]
    assert got == [1, 1, 0, 0, 0, 0, 0, 1]
    assert out.where(F.col("event_time").isNotNull() | F.col("date").isNotNull()).count() == 0


def test_service_filter_default_empty_and_exact(spark):
    rows = [(t, s, "INFO", 1.0, 200, "h") for t, s, *_ in EIGHT] + \
           [("x", None, "INFO", 1.0, 200, "h"), ("x", "Auth", "INFO", 1.0, 200, "h"),
            ("x", " auth", "INFO", 1.0, 200, "h")]
    df = records(spark, rows)
    assert service_filter(df).count() == 10
    assert service_filter(df, []).count() == 0
    assert service_filter(df, ["auth"]).count() == 5
    assert service_filter(df, ["auth", "pay", "Auth"]).count() == 9


def test_complete_feature_rows_drops_any_missing_input(spark):
    rows = [("2024-01-01T00:00:00+00:00", "a", "INFO", 1.0, 200, "h"),
            ("2024-01-01T00:00:00+00:00", "a", "INFO", None, 200, "h"),
            ("2024-01-01T00:00:00+00:00", "a", "INFO", 1.0, None, "h"),
            ("2024-01-01T00:00:00+00:00", None, "INFO", 1.0, 200, "h"),
            ("2024-01-01T00:00:00+00:00", "a", None, 1.0, 200, "h"),
            ("2024-01-01T00:00:00+00:00", "a", "INFO", 1.0, 200, None),
            ("junk", "a", "INFO", 1.0, 200, "h"),
            ("2024-01-01T00:00:00+00:00", "", "", 1.0, 200, "")]
    out = complete_feature_rows(enrich(records(spark, rows)))
    assert out.columns == ["response_time_ms", "status_code_d", "service_name", "log_level",
                           "host", "event_time"]
    got = out.collect()
    assert len(got) == 2
    assert all(r["status_code_d"] == 200.0 for r in got)
