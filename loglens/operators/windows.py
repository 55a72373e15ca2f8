"""One-minute service windows, error-spike alerts and the alert feed.

:func:`window_metrics` is written once for batch tables and streams: on a
stream with a watermark Spark keeps the per-window partial aggregates in
its state store and emits each window when it closes (append mode) or
whenever it changes (update mode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.measures import (
    DEFAULT_ACCURACY, error_count, mean_half_up, p99_approx, rate_half_up, row_count,
)
from loglens.functions.time import minute_window
from loglens.operators.summaries import exact_measures
from loglens.schema import ALERT_FIELDS

WINDOW_METRIC_COLUMNS = ("window_start", "window_end", "service_name", "events",
                         "errors", "error_rate", "avg_resp_ms", "p99_resp_ms")

#: Default error-rate threshold of an error-spike alert.
ERROR_THRESHOLD = 0.30


def window_metrics(events: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Five measures per tumbling one-minute window and service.

    Rows without an event time join no window.  Empty windows give no row.
    On a watermarked stream this is the stateful aggregate.
    """
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(minute_window("event_time").alias("window"), "service_name")
            .agg(row_count().alias("events"),
                 error_count().alias("errors"),
                 mean_half_up().alias("avg_resp_ms"),
                 p99_approx(accuracy=accuracy).alias("p99_resp_ms"))
            .withColumn("error_rate", rate_half_up("errors", "events"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "service_name", "events", "errors", "error_rate",
                    "avg_resp_ms", "p99_resp_ms"))


def window_metrics_exact(events: DataFrame) -> DataFrame:
    """Window metrics with the exact interpolated p99 (one scan)."""
    timed = (events.where(F.col("event_time").isNotNull())
             .withColumn("window_start", F.date_trunc("minute", "event_time")))
    return (exact_measures(timed, ["window_start", "service_name"])
            .withColumn("window_end", F.col("window_start") + F.expr("interval 1 minute"))
            .select(*WINDOW_METRIC_COLUMNS))


def error_spike_filter(metrics: DataFrame, error_threshold: float = ERROR_THRESHOLD) -> DataFrame:
    """Windows whose rounded error rate reaches the threshold.

    No minimum volume: a lone error in its window is a spike.
    """
    return metrics.where(F.col("error_rate") >= F.lit(error_threshold))


def alert_records(metrics: DataFrame, detected_at: Column | None = None) -> DataFrame:
    """Shape window metrics as alerts; ``detected_at`` defaults to now."""
    stamp = F.current_timestamp() if detected_at is None else detected_at
    return metrics.select(F.lit("error_spike").alias("alert_type"),
                          "window_start", "window_end", "service_name",
                          "events", "errors", "error_rate", "avg_resp_ms",
                          "p99_resp_ms", stamp.alias("detected_at"))


def error_spike_alerts(events: DataFrame, error_threshold: float = ERROR_THRESHOLD,
                       accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Recompute alerts over stored events (backfill).

    Every window is final in a batch recomputation, so ``detected_at`` is
    set to one minute after the window's end, the earliest moment a
    one-minute watermark could have closed it.
    """
    spikes = error_spike_filter(window_metrics(events, accuracy), error_threshold)
    return alert_records(spikes, F.col("window_end") + F.expr("interval 1 minute"))


def alert_feed(alerts: DataFrame) -> DataFrame:
    """All stored alerts, newest detection first; repeats kept."""
    order = [F.desc_nulls_last("detected_at")]
    order += [F.asc_nulls_first(c) for c in ALERT_FIELDS if c != "detected_at"]
    return alerts.select(*ALERT_FIELDS).orderBy(*order)


def alert_history_unique(alerts: DataFrame) -> DataFrame:
    """One row per alerted window and service, with its write history.

    A monitor restarted on a lost checkpoint writes some alerts again;
    ``writes`` counts the copies and the detection times show when.
    """
    keys = ["alert_type", "window_start", "window_end", "service_name"]
    return (alerts.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.min("detected_at").alias("first_detected_at"),
                 F.max("detected_at").alias("last_detected_at"),
                 F.max("events").alias("events"),
                 F.max("errors").alias("errors"),
                 F.max("error_rate").alias("error_rate")))
