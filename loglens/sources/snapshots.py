"""Report snapshots: readers always find a whole report, the newest finished one.

A report folder holds ``data/<snapshot>`` for every time the report was
written, and the small table ``published``, which names the snapshots that
are complete.  A row is appended to it, in a single file, only after all
data files are in place; that moment switches readers to the new
snapshot.  Whoever still reads the older one keeps its files, and a figure
quoted earlier can be looked up in the revision it came from.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.archive import load_table

PUBLISHED_SCHEMA = "revision long, snapshot string, published_at timestamp"


def _folder(report_out: str, name: str) -> str:
    return f"{report_out.rstrip('/')}/{name}"


def revisions(spark: SparkSession, report_out: str, name: str) -> DataFrame:
    """Finished snapshots of a report: ``revision, snapshot, published_at``; none if never written."""
    return load_table(spark, f"{_folder(report_out, name)}/published", PUBLISHED_SCHEMA)


def write_report(report: DataFrame | None, report_out: str | None, name: str,
                 single_file: bool = True) -> str | None:
    """Publish ``report`` as the newest snapshot of ``<report_out>/<name>``.

    Returns the folder of the snapshot's data.  A destination of ``None`` or
    ``"none"`` (any case) writes nothing; an absent report, or one whose
    computation fails, leaves the older snapshot in place.  Small aggregate
    reports are written as one file; unbounded reports keep their
    parallelism.
    """
    if report is None or report_out is None or report_out.strip().lower() == "none":
        return None
    spark, folder, snapshot = report.sparkSession, _folder(report_out, name), uuid.uuid4().hex
    path = f"{folder}/data/{snapshot}"
    (report.coalesce(1) if single_file else report).write.parquet(path)
    last = revisions(spark, report_out, name).agg(F.max("revision")).first()[0] or 0
    published = spark.range(1, numPartitions=1).select(
        F.lit(last + 1).cast("long").alias("revision"), F.lit(snapshot).alias("snapshot"),
        F.current_timestamp().alias("published_at"))
    published.write.mode("append").parquet(f"{folder}/published")
    return path


def read_report(spark: SparkSession, report_out: str, name: str,
                revision: int | None = None) -> DataFrame:
    """The newest finished snapshot of a report, or a given revision of it."""
    known = revisions(spark, report_out, name)
    if revision is not None:
        known = known.where(F.col("revision") == revision)
    # Two writers that finish together may take the same number; the later one counts.
    newest = known.orderBy(F.desc("revision"), F.desc("published_at"), "snapshot").first()
    if newest is None:
        raise AnalysisException(f"no finished snapshot of report {name} in {report_out}")
    return spark.read.parquet(f"{_folder(report_out, name)}/data/{newest['snapshot']}")
