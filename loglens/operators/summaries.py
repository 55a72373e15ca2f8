"""Service, host, hour and day reports over enriched events.

Each function takes enriched events (see :func:`loglens.operators.enrich.enrich`)
and returns a small per-group table.  Aggregations run map-side first, so
the shuffle carries one partial row per group and task, however skewed
the traffic is.  Grouping keys compare as exact text and a null key is a
group of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.measures import (
    DEFAULT_ACCURACY, error_count, half_up_mean, latency_decimal, mean_half_up, oversized_latency,
    p99_approx, rate_half_up, round_half_up_double, row_count,
)
from loglens.functions.time import hour_label
from loglens.operators.enrich import service_filter
from loglens.operators.quantiles import percentile_with_totals
from loglens.session import work_root

SUMMARY_COLUMNS = ("service_name", "total_events", "errors", "avg_resp_ms",
                   "p99_resp_ms", "error_rate")


def exact_measures(events: DataFrame, keys: list[str], count_name: str = "events") -> DataFrame:
    """Count, errors, error rate, mean and exact p99 per group, in one scan.

    Rows are first reduced to a histogram of ``(keys, latency)`` with row
    and error counts, checkpointed to the shared folder.  The exact
    percentile ranks that histogram and the totals and mean are summed in
    the same slices, so the raw input is read and shuffled once.
    """
    lat = latency_decimal("response_time_ms")
    hist = (events.groupBy(*keys, "response_time_ms")
            .agg(row_count().alias("_n"), error_count().alias("_err"))
            .withColumn("_lat_sum", lat * F.col("_n"))
            .withColumn("_lat_n", F.when(F.col("response_time_ms").isNotNull(), F.col("_n")))
            .withColumn("_lat_over", oversized_latency() * F.col("_n")))
    # The ranking below reads the histogram in several branches; a reliable
    # checkpoint in the shared folder makes the input scan happen once.
    work_root(events.sparkSession)
    hist = hist.checkpoint(eager=True)
    stats = percentile_with_totals(hist, keys, "response_time_ms", 0.99, "_p99", "_n",
                                   totals=("_n", "_err", "_lat_sum", "_lat_n", "_lat_over"))
    return stats.select(
        *keys,
        F.col("_n").alias(count_name),
        F.col("_err").alias("errors"),
        half_up_mean(F.col("_lat_sum"), F.col("_lat_n"), oversized=F.col("_lat_over")).alias("avg_resp_ms"),
        round_half_up_double("_p99", 2).alias("p99_resp_ms"),
        rate_half_up("_err", "_n").alias("error_rate"))


def service_summary(events: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per-service totals with an approximate p99, worst error rate first."""
    return (events.groupBy("service_name")
            .agg(row_count().alias("total_events"),
                 error_count().alias("errors"),
                 mean_half_up().alias("avg_resp_ms"),
                 p99_approx(accuracy=accuracy).alias("p99_resp_ms"))
            .withColumn("error_rate", rate_half_up("errors", "total_events"))
            .select(*SUMMARY_COLUMNS)
            .orderBy(F.desc("error_rate"), F.asc_nulls_first("service_name")))


def service_summary_exact(events: DataFrame) -> DataFrame:
    """Per-service totals with the exact interpolated p99."""
    return (exact_measures(events, ["service_name"], "total_events")
            .select(*SUMMARY_COLUMNS)
            .orderBy(F.desc("error_rate"), F.asc_nulls_first("service_name")))


def host_error_counts(events: DataFrame) -> DataFrame:
    """Events and errors per (host, service); error-free hosts included."""
    return (events.groupBy("host", "service_name")
            .agg(row_count().alias("events"), error_count().alias("errors")))


def noisy_hosts(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (host, service) pairs with most errors, then most events.

    Sort and limit stay adjacent so Spark plans a per-task top-n followed
    by one small merge instead of a full sort.
    """
    return (host_error_counts(events)
            .orderBy(F.desc("errors"), F.desc("events"),
                     F.asc_nulls_first("host"), F.asc_nulls_first("service_name"))
            .limit(n))


def hourly_trend(events: DataFrame) -> DataFrame:
    """Events, errors and mean latency per UTC hour; null times form one row.

    Grouping uses the truncated timestamp and formats only the few
    resulting rows.
    """
    return (events.groupBy(F.date_trunc("hour", "event_time").alias("_hour"))
            .agg(row_count().alias("events"),
                 error_count().alias("errors"),
                 mean_half_up().alias("avg_resp_ms"))
            .select(hour_label("_hour").alias("hour"), "events", "errors", "avg_resp_ms")
            .orderBy(F.asc_nulls_first("hour")))


def hourly_service_trend(events: DataFrame) -> DataFrame:
    """Events, errors and mean latency per UTC hour and service."""
    return (events.groupBy(F.date_trunc("hour", "event_time").alias("_hour"), "service_name")
            .agg(row_count().alias("events"),
                 error_count().alias("errors"),
                 mean_half_up().alias("avg_resp_ms"))
            .select(hour_label("_hour").alias("hour"), "service_name", "events", "errors",
                    "avg_resp_ms"))


def host_share_by_service(events: DataFrame) -> DataFrame:
    """Each host's share of its service's events and errors.

    Host totals are aggregated map-side; service totals are a window over
    the small per-host table, so no raw row is shuffled by service.
    """
    per_host = host_error_counts(events)
    service = Window.partitionBy("service_name")
    return per_host.select(
        "service_name", "host", "events", "errors",
        rate_half_up(F.col("events"), F.sum("events").over(service)).alias("event_share"),
        rate_half_up(F.col("errors"), F.sum("errors").over(service)).alias("error_share"))


def daily_service_summary(events: DataFrame) -> DataFrame:
    """Per UTC day and service, matching the archive's partitions."""
    return (exact_measures(events, ["date", "service_name"])
            .select("date", "service_name", "events", "errors", "error_rate",
                    "avg_resp_ms", "p99_resp_ms"))


def archive_partition_counts(events: DataFrame) -> DataFrame:
    """Rows and errors per (date, service) archive partition, nulls included."""
    return (events.groupBy("date", "service_name")
            .agg(row_count().alias("rows"), error_count().alias("errors")))


def global_kpis(events: DataFrame) -> DataFrame:
    """Exactly one row of headline numbers, also for empty input."""
    zero = F.lit(0).cast("long")
    return (exact_measures(events, [], "total_events")
            .select(F.coalesce("total_events", zero).alias("total_events"),
                    F.coalesce("errors", zero).alias("errors"),
                    F.coalesce("error_rate", F.lit(0.0)).alias("error_rate"),
                    "avg_resp_ms", "p99_resp_ms"))


def minute_trend_filled(events: DataFrame) -> DataFrame:
    """Per-minute series from the first to the last event, gaps filled.

    The calendar is built day by day (one row per UTC day, then that
    day's minutes clipped to the data's range) so no single array holds
    the whole span, and the per-minute aggregate is left-joined onto it.
    """
    timed = events.where(F.col("event_time").isNotNull())
    per_minute = (timed.groupBy(F.date_trunc("minute", "event_time").alias("event_time"))
                  .agg(row_count().alias("events"),
                       error_count().alias("errors"),
                       mean_half_up().alias("avg_resp_ms")))
    # One row per minute, read for the bounds and for the join: checkpoint
    # it so the events are scanned once.
    work_root(events.sparkSession)
    per_minute = per_minute.checkpoint(eager=True)
    bounds = per_minute.agg(F.min("event_time").alias("_first"),
                            F.max("event_time").alias("_last"))
    days = (bounds.where(F.col("_first").isNotNull())
            .select("_first", "_last",
                    F.explode(F.sequence(F.date_trunc("day", "_first"),
                                         F.date_trunc("day", "_last"),
                                         F.expr("interval 1 day"))).alias("_day")))
    days = days.repartition("_day")
    calendar = days.select(F.explode(F.sequence(
        F.greatest("_day", "_first"),
        F.least(F.col("_day") + F.expr("interval 1 day") - F.expr("interval 1 minute"),
                F.col("_last")),
        F.expr("interval 1 minute"))).alias("event_time"))
    return (calendar.join(per_minute, "event_time", "left")
            .select("event_time",
                    F.coalesce("events", F.lit(0).cast("long")).alias("events"),
                    F.coalesce("errors", F.lit(0).cast("long")).alias("errors"),
                    "avg_resp_ms")
            .orderBy("event_time"))


def distinct_services(events: DataFrame) -> DataFrame:
    """Distinct non-null service names in binary order."""
    return (events.where(F.col("service_name").isNotNull())
            .select("service_name").distinct().orderBy("service_name"))


def event_count(events: DataFrame) -> DataFrame:
    """One row: the number of rows, bad ones and repeats included."""
    return events.agg(row_count().alias("events"))


def dashboard_service_table(events: DataFrame, picked: Iterable[str] | None = None) -> DataFrame:
    """Service table of the dashboard: exact p99 over the chosen services."""
    return service_summary_exact(service_filter(events, picked))


def dashboard_noisy_hosts(events: DataFrame, picked: Iterable[str] | None = None,
                          n: int = 10) -> DataFrame:
    """Noisy hosts of the dashboard: chosen services, null hosts left out."""
    chosen = service_filter(events, picked).where(F.col("host").isNotNull())
    return noisy_hosts(chosen, n)


__all__ = [
    "service_summary", "service_summary_exact", "host_error_counts", "noisy_hosts",
    "hourly_trend", "daily_service_summary", "archive_partition_counts", "global_kpis",
    "minute_trend_filled", "distinct_services", "event_count", "dashboard_service_table",
    "dashboard_noisy_hosts", "hourly_service_trend", "host_share_by_service", "exact_measures",
]
