"""Small hand-built log tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

RECORDS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("log_level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("response_time_ms", T.DoubleType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("host", T.StringType()),
])

LANDED = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def records(spark, rows):
    """rows: (timestamp, service, level, latency, status, host[, file, landed])."""
    full = []
    for i, r in enumerate(rows):
        ts, svc, level, lat, status, host = r[:6]
        file_name = r[6] if len(r) > 6 else "f.json"
        landed = r[7] if len(r) > 7 else LANDED
        full.append((file_name, landed, ts, svc, level, f"message {i}", lat, status, host))
    return spark.createDataFrame(full, RECORDS)


# Eight rows on 2024-01-01 with answers worked out by hand.
EIGHT = [
    ("2024-01-01T00:00:05+00:00", "auth", "INFO", 10.0, 200, "auth-01"),
    ("2024-01-01T00:00:20+00:00", "auth", "ERROR", 900.0, 500, "auth-01"),
    ("2024-01-01T00:00:59.999999+00:00", "auth", "WARN", 20.0, 401, "auth-02"),
    ("2024-01-01T00:01:00+00:00", "auth", "INFO", 30.0, 200, "auth-02"),
    ("2024-01-01T00:01:30+00:00", "pay", "CRITICAL", 1500.0, 503, "pay-01"),
    ("2024-01-01T00:03:10+00:00", "pay", "INFO", 100.0, 200, "pay-01"),
    ("2024-01-01T00:03:40+00:00", "pay", "error", 120.0, 500, "pay-02"),
    ("2024-01-01T01:00:00+00:00", "auth", "INFO", 40.0, 200, "auth-01"),
]
