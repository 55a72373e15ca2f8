"""What a watermarked stream keeps, drops and emits, computed in batch.

The monitor reads landed files oldest first, a bounded number per
micro-batch, and aggregates one-minute windows behind a one-minute
watermark.  Spark applies the watermark with a lag: the watermark after
batch ``b`` is ``W_b = max(event_time in batches 1..b) - delay``; batch
``b`` evicts and emits windows with ``end <= W_(b-1)`` and drops a new row
as too late when its window's ``end <= W_(b-2)``.  Rows without an event
time join no window and are never dropped.

Reproducing that schedule from the landed table lets a team reconcile the
archive with what the live monitor reported - which rows it dropped,
which windows lost events, what it alerted on - or backfill the live
outputs for a replayed stretch, without running the stream.

Files are ordered by ``(landed_at, file_name)``; the ordering and the
running maximum are computed per file and per micro-batch with
range-partitioned prefix scans, and rows meet their batch's threshold
through a join on ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.measures import DEFAULT_ACCURACY, rate_half_up
from loglens.operators.keys import join_on_keys
from loglens.operators.sequence import global_row_index, running_max
from loglens.operators.windows import (
    ERROR_THRESHOLD, alert_records, error_spike_filter, window_metrics,
)
from loglens.session import work_root

#: Files the monitor takes per micro-batch.
FILES_PER_TRIGGER = 20
#: Watermark delay behind the newest event time.
WATERMARK_DELAY = "1 minute"
#: A schedule of at most so many files is broadcast, so events stay where they are.
BROADCAST_FILES = 1_000_000


def _delay(delay: str):
    return F.expr(f"interval {delay}")


def file_schedule(events: DataFrame, files_per_trigger: int = FILES_PER_TRIGGER,
                  delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per landed file: its micro-batch and the lateness bound it meets.

    Columns: ``file_name``, ``batch`` (1-based), ``late_bound``, the
    watermark ``W_(b-2)`` (null for the first two batches or before any
    event time was seen), and ``final_mark``, the watermark after the last
    file.  A row of the file is dropped when its window ends at or before
    ``late_bound``; a window is final once it ends at or before
    ``final_mark``.
    """
    files = (events.groupBy("file_name")
             .agg(F.min("landed_at").alias("_landed"),
                  F.max("event_time").alias("_file_max")))
    # One row per file, read by several small branches below: checkpoint
    # it in the shared folder so the rows are scanned once for it.
    work_root(events.sparkSession)
    files = files.checkpoint(eager=True)
    files = global_row_index(files, [F.col("_landed").asc(), F.col("file_name").asc()], "_seq")
    files = files.withColumn("batch", (F.col("_seq") / F.lit(files_per_trigger)).cast("long") + 1)
    batches = files.groupBy("batch").agg(F.max("_file_max").alias("_batch_max"))
    seen = running_max(batches, "batch", "_batch_max", "_seen_max")
    bounds = seen.select((F.col("batch") + 2).alias("batch"),
                         (F.col("_seen_max") - _delay(delay)).alias("late_bound"))
    final = files.agg((F.max("_file_max") - _delay(delay)).alias("final_mark"))
    return join_on_keys(files.join(bounds, "batch", "left"), final, []).select(
        "file_name", "batch", "late_bound", "final_mark")


def replay(events: DataFrame, files_per_trigger: int = FILES_PER_TRIGGER,
           delay: str = WATERMARK_DELAY) -> DataFrame:
    """Enriched rows with ``batch``, ``window_start`` and ``dropped``.

    ``events`` must carry ``file_name`` and ``landed_at`` next to the
    enriched record.
    """
    schedule = file_schedule(events, files_per_trigger, delay).checkpoint(eager=True)
    if schedule.count() <= BROADCAST_FILES:
        schedule = F.broadcast(schedule)
    window_start = F.date_trunc("minute", "event_time")
    window_end = window_start + F.expr("interval 1 minute")
    return (events.join(schedule, "file_name", "left")
            .withColumn("window_start", window_start)
            .withColumn("dropped", F.coalesce(
                F.col("event_time").isNotNull() & (window_end <= F.col("late_bound")),
                F.lit(False))))


def late_rows(replayed: DataFrame) -> DataFrame:
    """Rows the stream dropped as too late, with their window start."""
    return (replayed.where("dropped")
            .select("file_name", "landed_at", "timestamp", "service_name",
                    "event_time", "window_start"))


def batch_reconcile(replayed: DataFrame) -> DataFrame:
    """Per window and service with drops: archived versus dropped counts."""
    return (replayed.where(F.col("event_time").isNotNull())
            .groupBy("window_start", "service_name")
            .agg(F.count(F.lit(1)).alias("archived_events"),
                 F.sum(F.col("dropped").cast("long")).alias("dropped_events"))
            .where(F.col("dropped_events") > 0))


def kept_rows(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("event_time").isNotNull() & ~F.col("dropped"))


def closed_window_metrics(replayed: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Windows the append-mode stream emits: final, each once.

    A window is final when it ends at or before the last watermark; all
    rows of a window share its end, so the rows are filtered before the
    aggregate.
    """
    window_end = F.col("window_start") + F.expr("interval 1 minute")
    closed = kept_rows(replayed).where(window_end <= F.col("final_mark"))
    return window_metrics(closed, accuracy)


def live_window_metrics(replayed: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Last version of every window the update-mode stream emitted."""
    return (window_metrics(kept_rows(replayed), accuracy)
            .select("window_start", "service_name", "events", "errors",
                    "error_rate", "avg_resp_ms", "p99_resp_ms"))


def stream_alerts(replayed: DataFrame, error_threshold: float = ERROR_THRESHOLD,
                  accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Alerts the stream appends: closed windows at or over the threshold."""
    closed = closed_window_metrics(replayed, accuracy)
    return alert_records(error_spike_filter(closed, error_threshold))


def alert_corrections(replayed: DataFrame, error_threshold: float = ERROR_THRESHOLD) -> DataFrame:
    """Alerts the stream missed, raised falsely or raised with wrong counts.

    Both alert sets come from one aggregate per window and service: over all
    rows, and over those the stream kept.  Windows the stream has not closed
    are left out.
    """
    window_end = F.col("window_start") + F.expr("interval 1 minute")
    kept = (~F.col("dropped")).cast("long")
    counts = (replayed.where(F.col("event_time").isNotNull() & (window_end <= F.col("final_mark")))
              .groupBy("window_start", "service_name")
              .agg(F.count(F.lit(1)).alias("events"), F.sum("is_error").cast("long").alias("errors"),
                   F.sum(kept).alias("_events"), F.sum(kept * F.col("is_error")).alias("_errors"))
              .withColumn("error_rate", rate_half_up("errors", "events")))
    true = F.col("error_rate") >= error_threshold
    sent = F.coalesce(rate_half_up("_errors", "_events") >= error_threshold, F.lit(False))
    same = (F.col("events") == F.col("_events")) & (F.col("errors") == F.col("_errors"))
    change = (F.when(true & ~sent, "missed").when(~true & sent, "false")
              .when(true & sent & ~same, "changed"))
    return (counts.withColumn("change", change).where(F.col("change").isNotNull())
            .select("window_start", "service_name", "change",
                    F.when(sent, F.col("_events")).alias("sent_events"),
                    F.when(sent, F.col("_errors")).alias("sent_errors"),
                    "events", "errors", "error_rate"))


def lateness_profile(events: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """How late rows land, per service: the evidence for a watermark delay.

    Lateness is ``landed_at - event_time`` in seconds for rows with an
    event time.  ``late_rows`` counts rows later than the watermark delay
    (the monitor may drop them from window metrics), ``late_over_hour``
    rows more than an hour late; the p99 comes from the mergeable sketch.
    """
    lateness = ((F.unix_micros("landed_at") - F.unix_micros("event_time")) / F.lit(1e6))
    timed = events.where(F.col("event_time").isNotNull()).withColumn("_late", lateness)
    return (timed.groupBy("service_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum((F.col("_late") > delay_seconds).cast("long")).alias("late_rows"),
                 F.sum((F.col("_late") > 3600).cast("long")).alias("late_over_hour"),
                 F.percentile_approx("_late", 0.99, 10000).alias("p99_lateness_s"),
                 F.max("_late").alias("max_lateness_s")))
