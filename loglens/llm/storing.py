"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import fresh_dir, work_root


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds inside the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there, so no executor is missed.

    Nothing reads the shuffle files of this step again. They are removed once the rows are stored; else the
    disks would fill with those of all steps.
    """
    spark = rows.sparkSession
    work_root(spark)
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        # A query takes the setting when it is made.
        return rows.select("*").checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """The rows as a Parquet table in the shared folder; unlike a checkpoint, they are computed only once."""
    folder = fresh_dir(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def broadcast_if_small(rows: DataFrame, most_rows: int) -> DataFrame:
    """Stored rows, marked for a broadcast when there are at most ``most_rows``; else joins shuffle."""
    rows = stored(rows)
    return F.broadcast(rows) if rows.count() <= most_rows else rows


def in_small_batches(rows: int) -> Callable:
    """Let the steps of an operator on documents exchange at most ``rows`` rows with Python at once.

    Spark counts rows, not bytes, and keeps room for the largest batch outside its heap. The setting
    holds while the operator runs its jobs, then the session's own comes back.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"

    def decorate(operator: Callable) -> Callable:
        @wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            with _setting(docs.sparkSession, setting, str(rows)):
                return operator(docs, *args, **kwargs)

        return run

    return decorate
