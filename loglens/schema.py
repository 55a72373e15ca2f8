"""Schemas of the log record and of every stored table."""

from pyspark.sql import types as T

#: The seven fields of one landed log line, in landing order.
RECORD_FIELDS = ("timestamp", "service_name", "log_level", "message",
                 "response_time_ms", "status_code", "host")

RECORD_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("log_level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("response_time_ms", T.DoubleType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("host", T.StringType()),
])

#: Columns derived by enrichment.
DERIVED_FIELDS = ("event_time", "date", "is_error")

#: The partitioned archive as read back: data columns, then partitions.
ARCHIVE_PARTITIONS = ("date", "service_name")
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("log_level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("response_time_ms", T.DoubleType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("host", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("is_error", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("service_name", T.StringType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("alert_type", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("error_rate", T.DoubleType()),
    T.StructField("avg_resp_ms", T.DoubleType()),
    T.StructField("p99_resp_ms", T.DoubleType()),
    T.StructField("detected_at", T.TimestampType()),
])

ALERT_FIELDS = tuple(f.name for f in ALERT_SCHEMA.fields)

#: Clustering context carried with every labelled row.
FEATURE_CONTEXT = ("event_time", "service_name", "log_level",
                   "response_time_ms", "status_code_d", "host")
