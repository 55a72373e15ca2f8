"""The revised hourly report against a full recomputation for every day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions.measures import finite, mean_half_up
from loglens.functions.time import hour_label
from loglens.plans.jobs import report_revision_job
from loglens.plans.tables import enriched_records
from loglens.sources.revised import report_revisions, revise_hourly_report


def _recomputed(events, day):
    """All figures by the end of ``day`` of the hours and services that had news on it."""
    landed = F.to_date("landed_at")
    latency = F.when(finite("response_time_ms"), F.col("response_time_ms"))
    rows = (events.where(landed <= F.lit(day)).groupBy(hour_label("event_time").alias("hour"), "service_name")
            .agg(F.count_if(landed == F.lit(day)).alias("new"), F.count(F.lit(1)).alias("events"),
                 F.sum("is_error").alias("errors"), mean_half_up(latency).alias("mean")).where("new > 0"))
    return {(day, *tuple(r)) for r in rows.collect()}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_every_revision_equals_a_full_recomputation(spark, request, tables):
    folder = request.getfixturevalue(tables)
    events = enriched_records(spark, folder).cache()
    got = report_revision_job(spark, folder).collect()
    days = {r["revised_on"] for r in got}
    assert len(days) > 1 and {tuple(r) for r in got} == set().union(*(_recomputed(events, day) for day in days))
    assert sum(r["new_events"] for r in got) == events.count()


def test_repeated_and_stopped_runs_change_nothing(spark, sf0001, scratch):
    events = enriched_records(spark, sf0001)
    first, second = dt.date(2024, 5, 6), dt.date(2024, 5, 7)
    assert report_revisions(spark, scratch).collect() == []
    assert revise_hourly_report(events, scratch, first)
    before = {tuple(r) for r in report_revisions(spark, scratch).collect()}
    # A run that stopped before its day was finished has left figures behind.
    leavings = spark.read.parquet(f"{scratch}/figures").withColumns({"revised_on": F.lit(second), "run": F.lit("stopped")})
    leavings.write.mode("append").partitionBy("revised_on", "run").parquet(f"{scratch}/figures")
    assert {tuple(r) for r in report_revisions(spark, scratch).collect()} == before
    assert revise_hourly_report(events, scratch, second) and not revise_hourly_report(events, scratch, first)
    after = {tuple(r) for r in report_revisions(spark, scratch).collect()}
    assert before < after and after - before == _recomputed(events, second)
