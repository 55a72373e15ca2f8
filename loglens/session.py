"""Session set-up and the shared working folder.

All jobs compute in UTC: event days, hour labels and minute windows are
UTC calendar units.  Scratch output (streaming checkpoints, staged
archives, landing folders) lives under the folder the cluster names in
``spark.checkpoint.dir`` so that it survives the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "loglens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for log analytics.

    Broadcasts are decided at run time only: the planner's estimate from
    file sizes is switched off, and adaptive execution broadcasts a join
    side after measuring it (up to 64 MB), otherwise keeping a shuffle
    join whose skewed partitions (a hot service, host or file) it splits.
    Joins with a proven size bound (one row, one row per slice) carry an
    explicit broadcast hint.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.streaming.schemaInference": "false",
        # Checkpointed intermediates are removed once no plan refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session compute calendar units in UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def list_paths_together(spark: SparkSession) -> None:
    """Let a task list many of the paths that a read names one by one.

    Spark starts a task for each of up to 10,000 paths, which takes far longer than looking at a file.
    A lower setting of the session stays.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = min(int(spark.conf.get(setting)), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(setting, tasks)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged tables.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh private folder, which is
    then given to the context as its checkpoint folder so later calls
    agree.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            # Named in the session but not yet given to the context, which
            # DataFrame.checkpoint() reads.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach")
    root = tempfile.mkdtemp(prefix="loglens-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared work root."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir \
        else f"{tables_dir.rstrip('/')}/{name}.parquet"
