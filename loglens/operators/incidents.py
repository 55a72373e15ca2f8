"""Reports for finding out what went wrong: incidents, silences, slow requests.

Each function takes enriched events.  Keys compare as exact text and a null
key is a group of its own unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.measures import finite, rate_half_up
from loglens.functions.time import hour_label
from loglens.operators.keys import join_on_keys
from loglens.operators.quantiles import exact_percentile
from loglens.operators.windows import ERROR_THRESHOLD
from loglens.session import work_root


def message_signature() -> Column:
    """The first line of a message, numbers aside."""
    return F.regexp_replace(F.substring_index("message", "\n", 1), "[0-9]+", "#")


def latency_heatmap(events: DataFrame) -> DataFrame:
    """Events per hour, service and latency band (powers of two in ms).

    A band is named by its lower bound; below 1 ms it is 0.  Missing and
    impossible latencies share the null band.
    """
    value = F.col("response_time_ms")
    # The logarithm may be off by a hair at a power of two itself.
    power = F.pow(F.lit(2.0), F.least(F.floor(F.log2(value)), F.lit(1023)))
    power = F.when(power > value, power / 2).when(power <= value / 2, power * 2).otherwise(power)
    band = F.when(finite("response_time_ms") & (value >= 0), F.when(value < 1, 0.0).otherwise(power))
    return (events.groupBy(hour_label("event_time").alias("hour"), "service_name", band.alias("band_from_ms"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("is_error").cast("long").alias("errors")))


def error_signatures(events: DataFrame) -> DataFrame:
    """Errors grouped by the first line of their message, numbers aside."""
    return (events.where(F.col("is_error") == 1)
            .groupBy("service_name", message_signature().alias("signature"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("host").alias("hosts"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen"),
                 F.min("message").alias("example")))


def incidents(events: DataFrame, error_threshold: float = ERROR_THRESHOLD) -> DataFrame:
    """Successive error-spike minutes of a service, merged.

    Events are first counted per minute, service and host; what follows
    works on those counts.
    """
    work_root(events.sparkSession)
    hosts = (events.where(F.col("event_time").isNotNull())
             .groupBy(F.date_trunc("minute", "event_time").alias("minute"), "service_name", "host")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("is_error").cast("long").alias("err"))
             .checkpoint(eager=True))
    spikes = (hosts.groupBy("minute", "service_name").agg(F.sum("n").alias("n"), F.sum("err").alias("err"))
              .withColumn("rate", rate_half_up("err", "n")).where(F.col("rate") >= error_threshold))
    # Minutes without a gap keep their distance to their number.
    number = F.row_number().over(Window.partitionBy("service_name").orderBy("minute"))
    spikes = spikes.withColumn("run", F.unix_timestamp("minute") / 60 - number)
    merged = (spikes.groupBy("service_name", "run")
              .agg(F.min("minute").alias("started_at"),
                   (F.max("minute") + F.expr("interval 1 minute")).alias("ended_at"),
                   F.count(F.lit(1)).alias("minutes"), F.sum("n").alias("events"),
                   F.sum("err").alias("errors"), F.max("rate").alias("peak_error_rate"))
              .withColumn("error_rate", rate_half_up("errors", "events")))
    failing = (join_on_keys(hosts, spikes.select("minute", "service_name", "run"), ["minute", "service_name"])
               .groupBy("service_name", "run", "host").agg(F.sum("err").alias("err")))
    order = F.struct(-F.col("err"), F.col("host").isNull(), "host")
    worst = failing.groupBy("service_name", "run").agg(F.min_by("host", order).alias("worst_host"))
    return join_on_keys(merged, worst, ["service_name", "run"]).select(
        "service_name", "started_at", "ended_at", "minutes", "events", "errors",
        "error_rate", "peak_error_rate", "worst_host")


def host_silences(events: DataFrame) -> DataFrame:
    """Each host's longest time without an event, up to the newest event of all.

    Rows without an event time, service or host are left out.
    """
    known = events.where(F.col("event_time").isNotNull() & F.col("service_name").isNotNull()
                         & F.col("host").isNotNull())
    keys = ["service_name", "host"]
    times = known.groupBy(*keys, "event_time").agg(F.count(F.lit(1)).alias("n"))
    newest = known.agg(F.max("event_time").alias("newest"))
    following = F.lead("event_time").over(Window.partitionBy(*keys).orderBy("event_time"))
    gaps = join_on_keys(times.withColumn("next", following), newest, [])
    until = F.coalesce("next", "newest")
    length = F.unix_micros(until) - F.unix_micros("event_time")
    silence = F.struct(F.col("event_time").alias("silent_from"), until.alias("silent_until"),
                       F.col("next").isNull().alias("still_silent"))
    return (gaps.groupBy(*keys)
            .agg(F.sum("n").alias("events"),
                 F.max_by(silence, F.struct(length, "event_time")).alias("longest"))
            .select(*keys, "events", "longest.*"))


def slow_requests(events: DataFrame, factor: float = 5.0) -> DataFrame:
    """Requests slower than their service's median by ``factor`` median deviations."""
    timed = events.where(finite("response_time_ms"))
    keys = ["service_name"]
    median = exact_percentile(timed, keys, "response_time_ms", 0.5, "service_median_ms")
    placed = join_on_keys(timed, median, keys)
    apart = placed.withColumn("_apart", F.abs(F.col("response_time_ms") - F.col("service_median_ms")))
    spread = exact_percentile(apart, keys, "_apart", 0.5, "service_spread_ms")
    bound = F.col("service_median_ms") + F.lit(factor) * F.col("service_spread_ms")
    return (join_on_keys(placed, spread, keys).where(F.col("response_time_ms") > bound)
            .select("event_time", "service_name", "host", "log_level", "status_code",
                    "response_time_ms", "service_median_ms", "service_spread_ms"))
