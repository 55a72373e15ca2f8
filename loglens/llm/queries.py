"""Each operator applied to its whole stored table, with production parameters.

Every function takes the session and the folder with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import bpe, decontamination, license_scan, line_rules, ngram_join, pii, quality_model, secret_scan, suffix_dedup, toxicity


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return ngram_join.near_duplicates(_table(spark, tables, "documents"))


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Documents judged by repetition and by the boilerplate lines of their source."""
    return line_rules.judge_quality(_table(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality_model.score_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.leak_report(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return bpe.encode_documents(_table(spark, tables, "documents"), with_ids=False)


def licence_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and passages in every document."""
    return license_scan.scan_licences(_table(spark, tables, "documents"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(_table(spark, tables, "documents"))


def exposed_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.secret_report(_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return suffix_dedup.repeated_report(_table(spark, tables, "documents"))
