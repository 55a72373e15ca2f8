"""Clustering entry points over a tables folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import anomaly as A
from loglens.operators.enrich import complete_feature_rows, service_filter
from loglens.plans.tables import enriched_records


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_feature_rows(enriched_records(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.standardize_features(_features(spark, tables_dir))


def min_rows_guard(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return A.min_rows_guard(_features(spark, tables_dir), k)


def kmeans_assign(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return A.kmeans_assign(_features(spark, tables_dir), k)


def kmeans_best_of_n(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return A.kmeans_best_of_n(_features(spark, tables_dir), k)


def cluster_centroids(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    features = _features(spark, tables_dir)
    _, fit = A.kmeans_labels(features, k)
    return A.cluster_centroids(features, fit)


def cluster_sizes(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    labelled, _ = A.kmeans_labels(_features(spark, tables_dir), k)
    return A.cluster_sizes(labelled)


def anomaly_cluster_rows(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    labelled, fit = A.kmeans_labels(_features(spark, tables_dir), k)
    return A.anomaly_rows(labelled.select(*A.LABELLED_COLUMNS), fit)


def top_anomalies(spark: SparkSession, tables_dir: str, k: int = 3, n: int = 15) -> DataFrame:
    return A.top_anomalies(anomaly_cluster_rows(spark, tables_dir, k), n)


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.kmeans_k_sweep(_features(spark, tables_dir))


def dashboard_features(events: DataFrame, picked: Iterable[str] | None = None) -> DataFrame:
    """Dashboard clustering input: chosen services with both features present."""
    chosen = service_filter(events, picked)
    return (chosen.where(F.col("response_time_ms").isNotNull() & ~F.isnan("response_time_ms")
                         & F.col("status_code").isNotNull())
            .select("service_name", "log_level", "response_time_ms",
                    F.col("status_code").cast("double").alias("status_code_d"),
                    "host", "event_time"))


def dashboard_points(events: DataFrame, picked: Iterable[str] | None = None, k: int = 3
                     ) -> tuple[DataFrame, A.Fit | None]:
    """Every event of the chosen services with its cluster, and the fit.

    These are the points of the plot of latency against status code; none
    when there are too few rows to cluster.
    """
    labelled, fit = A.kmeans_labels(dashboard_features(events, picked), k, A.best_of_n_seeds())
    return labelled.select("service_name", "log_level", "response_time_ms",
                           "status_code_d", "cluster"), fit


def dashboard_anomaly_table(events: DataFrame, picked: Iterable[str] | None = None,
                            k: int = 3) -> DataFrame:
    return A.anomaly_rows(*dashboard_points(events, picked, k))


def dashboard_cluster_points(spark: SparkSession, tables_dir: str,
                             picked: Iterable[str] | None = None, k: int = 3) -> DataFrame:
    return dashboard_points(enriched_records(spark, tables_dir), picked, k)[0]


def dashboard_anomalies(spark: SparkSession, tables_dir: str,
                        picked: Iterable[str] | None = None, k: int = 3) -> DataFrame:
    return dashboard_anomaly_table(enriched_records(spark, tables_dir), picked, k)
