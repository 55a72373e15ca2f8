"""Entry points over the raw landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.plans.tables import log_lines
from loglens.sources import landing as L


def json_line_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.json_line_decode(log_lines(spark, tables_dir))


def decode_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.decode_quality_by_file(log_lines(spark, tables_dir))
