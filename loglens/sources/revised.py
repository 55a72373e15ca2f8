"""Hourly report per service that grows by what landed each day and keeps every revision.

The report folder holds ``figures``, the figures that each run changed, and the
small table ``finished``, which names the run that counts for each day.  A day
is finished only after its figures are in place, so the leavings of a stopped
run are never read and the day is simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.measures import finite, half_up_mean, latency_decimal, oversized_latency
from loglens.functions.time import hour_label
from loglens.session import use_utc
from loglens.sources.archive import load_table

KEYS = ["hour", "service_name"]
#: What adds up from run to run; the mean latency is computed from its parts.
_TOTALS = "events bigint, errors bigint, timed bigint, latency decimal(38,12), oversized double"
_FIGURES_SCHEMA = f"hour string, service_name string, new_events bigint, {_TOTALS}, revised_on date, run string"
_FINISHED_SCHEMA = "revised_on date, run string"


def finished_days(spark: SparkSession, report_dir: str) -> DataFrame:
    """``revised_on, run`` of every finished day; of runs that finished together one counts."""
    finished = load_table(spark, f"{report_dir}/finished", _FINISHED_SCHEMA)
    return finished.groupBy("revised_on").agg(F.min("run").alias("run"))


def _figures(spark: SparkSession, report_dir: str) -> DataFrame:
    figures = load_table(spark, f"{report_dir}/figures", _FIGURES_SCHEMA)
    # One row per day that the report was ever run for.
    return figures.join(F.broadcast(finished_days(spark, report_dir)), ["revised_on", "run"], "left_semi")


def revise_hourly_report(events: DataFrame, report_dir: str, day: dt.date) -> bool:
    """Add the events that landed on ``day`` (UTC) to the report; False if that was done before.

    Days are run in order.  Only that day's events are read; the older part of
    an hour's figures comes from its latest revision.
    """
    spark = events.sparkSession
    use_utc(spark)
    if not finished_days(spark, report_dir).where(F.col("revised_on") == F.lit(day)).isEmpty():
        return False
    start, end = (F.lit(str(x)).cast("timestamp") for x in (day, day + dt.timedelta(days=1)))
    latency = F.when(finite("response_time_ms"), F.col("response_time_ms"))
    landed = (events.where((F.col("landed_at") >= start) & (F.col("landed_at") < end))
              .groupBy(hour_label("event_time").alias("hour"), "service_name")
              .agg(F.count(F.lit(1)).alias("new_events"), F.count(F.lit(1)).alias("events"),
                   F.sum("is_error").cast("long").alias("errors"), F.count(latency).alias("timed"),
                   F.sum(latency_decimal(latency)).alias("latency"), F.sum(oversized_latency(latency)).alias("oversized")))
    totals = ["events", "errors", "timed", "latency", "oversized"]
    latest = (_figures(spark, report_dir).where(F.col("revised_on") < F.lit(day)).groupBy(*KEYS)
              .agg(F.max_by(F.struct(*totals), "revised_on").alias("latest"))
              .select(*KEYS, F.lit(0).cast("long").alias("new_events"), "latest.*"))
    revised = (landed.unionByName(latest).groupBy(*KEYS)
               .agg(*[F.sum(x).alias(x) for x in ["new_events", *totals]]).where("new_events > 0"))
    run = uuid.uuid4().hex
    revised = revised.withColumn("latency", F.col("latency").cast("decimal(38,12)"))
    (revised.withColumns({"revised_on": F.lit(day), "run": F.lit(run)})
     .write.mode("append").partitionBy("revised_on", "run").parquet(f"{report_dir}/figures"))
    (spark.range(1, numPartitions=1).select(F.lit(day).alias("revised_on"), F.lit(run).alias("run"))
     .write.mode("append").parquet(f"{report_dir}/finished"))
    return True


def report_revisions(spark: SparkSession, report_dir: str) -> DataFrame:
    """Every revision of every hour and service: what was known by the end of ``revised_on``."""
    mean = half_up_mean(F.col("latency"), F.col("timed"), oversized=F.col("oversized"))
    return _figures(spark, report_dir).select("revised_on", *KEYS, "new_events", "events", "errors", mean.alias("avg_resp_ms"))
