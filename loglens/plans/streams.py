"""What the monitor's streams keep, drop and emit, from the landed table.

These entry points evaluate the monitor's micro-batch schedule (files
oldest first, 20 per micro-batch, one-minute watermark) over the whole
``log_records`` table in batch; see :mod:`loglens.operators.replay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import replay as R
from loglens.operators.windows import ERROR_THRESHOLD
from loglens.plans.tables import enriched_records


def _replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.replay(enriched_records(spark, tables_dir))


def stream_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows as the append-mode stream emits them."""
    return R.closed_window_metrics(_replayed(spark, tables_dir))


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the watermark drops from the metrics (the archive keeps them)."""
    return R.late_rows(_replayed(spark, tables_dir))


def stream_batch_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose streamed count falls short of the archive's."""
    return R.batch_reconcile(_replayed(spark, tables_dir))


def stream_live_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final version of every window of the update-mode metrics stream."""
    return R.live_window_metrics(_replayed(spark, tables_dir))


def stream_alert_job(spark: SparkSession, tables_dir: str,
                     error_threshold: float = ERROR_THRESHOLD) -> DataFrame:
    """Alerts the append-mode alert stream writes."""
    return R.stream_alerts(_replayed(spark, tables_dir), error_threshold)


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: how late rows land compared with the watermark delay."""
    return R.lateness_profile(enriched_records(spark, tables_dir))


def alert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late rows changed in the alerts of the stream."""
    return R.alert_corrections(_replayed(spark, tables_dir))
