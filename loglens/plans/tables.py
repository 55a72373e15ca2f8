"""Loading the log tables from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.enrich import enrich
from loglens.session import table_path, use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_records")


def enriched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log_records with event_time, date and is_error added."""
    return enrich(log_records(spark, tables_dir))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_log")
