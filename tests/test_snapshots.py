"""Reports are switched as a whole, and replays keep the landing order."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from loglens.schema import RECORD_FIELDS
from loglens.sources.snapshots import read_report, revisions, write_report


def test_a_new_snapshot_replaces_the_old_one_for_new_readers_only(spark, scratch):
    out = os.path.join(scratch, "reports")
    write_report(spark.range(2), out, "r")
    reading = read_report(spark, out, "r")
    write_report(spark.range(5), out, "r", single_file=False)
    assert reading.count() == 2 and read_report(spark, out, "r").count() == 5
    assert read_report(spark, out, "r", revision=1).count() == 2
    assert [r["revision"] for r in revisions(spark, out, "r").orderBy("revision").collect()] == [1, 2]


def test_unfinished_and_absent_reports_leave_the_old_snapshot(spark, scratch):
    out = os.path.join(scratch, "reports")
    with pytest.raises(AnalysisException):
        read_report(spark, out, "r")
    write_report(spark.range(2), out, "r")
    with pytest.raises(Exception):
        write_report(spark.range(9).selectExpr("raise_error('made up for the test') x"), out, "r")
    # Files of a snapshot that was never finished.
    spark.range(9).write.parquet(f"{out}/r/data/unfinished")
    assert write_report(spark.range(9), "NoNe", "r") is None and write_report(None, out, "r") is None
    assert read_report(spark, out, "r").count() == 2


def _rows(df, columns=RECORD_FIELDS):
    return sorted(tuple(str(r[c]) for c in columns) for r in df.collect())


def _landed(count):
    """One file a minute; every third one brings events that are minutes late."""
    return [(f"f{i:03d}.json", i, [(max(0, i - (i % 3) * 7), s, "ERROR" if s % 2 else "INFO") for s in range(1 + i % 4)]) for i in range(count)]
