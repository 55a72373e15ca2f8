"""Enrichment, service selection and clustering inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.flags import error_flag
from loglens.functions.time import parse_event_time, utc_day
from loglens.schema import RECORD_FIELDS


def enrich(records: DataFrame) -> DataFrame:
    """Add ``event_time``, its UTC ``date`` and the ``is_error`` flag.

    Every input column is kept and no row is dropped: unparseable times
    give null ``event_time`` and ``date``, a null level gives ``is_error``
    0.  Works on batch and streaming input alike.
    """
    return (records
            .withColumn("event_time", parse_event_time("timestamp"))
            .withColumn("date", utc_day("event_time"))
            .withColumn("is_error", error_flag("log_level")))


def enrich_events(records: DataFrame) -> DataFrame:
    """The enriched record: seven fields, then event_time, date, is_error."""
    return enrich(records).select(*RECORD_FIELDS, "event_time", "date", "is_error")


def service_filter(records: DataFrame, picked: Iterable[str] | None = None) -> DataFrame:
    """Keep rows of the picked services (exact text match).

    ``None`` keeps every row with a non-null service; an empty selection
    keeps nothing.  On the partitioned archive the predicate prunes
    ``service_name=`` folders before any file is opened.
    """
    if picked is None:
        return records.where(F.col("service_name").isNotNull())
    picked = list(picked)
    if not picked:
        return records.where(F.lit(False))
    return records.where(F.col("service_name").isin(picked))


def complete_feature_rows(events: DataFrame) -> DataFrame:
    """Clustering inputs with status as a double; incomplete rows dropped."""
    return (events
            .select("response_time_ms",
                    F.col("status_code").cast("double").alias("status_code_d"),
                    "service_name", "log_level", "host", "event_time")
            .dropna(how="any"))
