"""Latency/status anomalies by k-means clustering.

Rows are described by two standardized features: latency and HTTP status
(status codes count as magnitudes).  K-means groups them and the
smallest cluster is reported as anomalous.

Scale notes:

* Many rows share a (latency, status) pair, so the rows are first reduced
  to the distinct pairs weighted by their row counts.  The standardizing
  moments and the model both come from that table: Lloyd's updates and
  the cost are identical to fitting every row, while the cached training
  set is bounded by the value domain instead of growing with traffic.
* Each row's cluster is the nearest center, evaluated as a column
  expression over the ``k`` fitted centers, so labelling the full table is
  a narrow projection with no join and no shuffle.

Clusters are renumbered by member count ascending (ties by center), so
cluster 0 is always the anomaly candidate and ids are stable across
partitionings.  Clusters without members, which only exist when there are
fewer distinct points than clusters, come last.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from loglens.schema import FEATURE_CONTEXT

#: Rows required per requested cluster before fitting.
ROWS_PER_CLUSTER = 5
#: Seeds of the best-of-n fits: 42, 43, ... 51.
FIRST_SEED = 42
N_FITS = 10
MAX_ITER = 20
TOLERANCE = 1e-4

LABELLED_COLUMNS = (*FEATURE_CONTEXT, "cluster")


@dataclass(frozen=True)
class Scaling:
    """Mean and sample deviation of both features over the input rows."""
    rows: int
    mean_latency: float | None
    std_latency: float | None
    mean_status: float | None
    std_status: float | None


@dataclass(frozen=True)
class Fit:
    """A fitted clustering, clusters already renumbered by size."""
    k: int
    seed: int
    centers: tuple[tuple[float, float], ...]
    sizes: tuple[int, ...]
    cost: float


def weighted_points(features: DataFrame) -> DataFrame:
    """Distinct (latency, status) pairs with their row counts as weights.

    Aggregated map-side, so a value shared by a third of all rows costs
    one partial row per task.  Everything the fit needs comes from here.
    """
    return (features.groupBy("response_time_ms", "status_code_d")
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def scaling_of_points(points: DataFrame) -> Scaling:
    """Weighted mean and sample deviation of both features (two passes)."""
    w = F.col("weight")
    first = points.agg(F.sum(w).alias("n"),
                       (F.sum(w * F.col("response_time_ms")) / F.sum(w)).alias("ml"),
                       (F.sum(w * F.col("status_code_d")) / F.sum(w)).alias("ms")).first()
    n = int(first["n"] or 0)
    if n == 0:
        return Scaling(0, None, None, None, None)
    second = points.agg(
        F.sum(w * (F.col("response_time_ms") - F.lit(first["ml"])) ** 2).alias("vl"),
        F.sum(w * (F.col("status_code_d") - F.lit(first["ms"])) ** 2).alias("vs")).first()

    def deviation(squares):
        return math.sqrt(squares / (n - 1)) if n > 1 else None

    return Scaling(n, first["ml"], deviation(second["vl"]), first["ms"], deviation(second["vs"]))


def feature_scaling(features: DataFrame) -> Scaling:
    """Moments of the two features over all rows (from the weighted points)."""
    return scaling_of_points(weighted_points(features))


def _z(value: str, mean: float | None, std: float | None) -> Column:
    if mean is None or std is None or std != std or std == 0.0:
        return F.lit(0.0)
    return (F.col(value) - F.lit(mean)) / F.lit(std)


def with_standard_scores(features: DataFrame, scaling: Scaling) -> DataFrame:
    """Add ``z_latency`` and ``z_status``; a constant feature scores 0."""
    return (features
            .withColumn("z_latency", _z("response_time_ms", scaling.mean_latency, scaling.std_latency))
            .withColumn("z_status", _z("status_code_d", scaling.mean_status, scaling.std_status)))


def standardize_features(features: DataFrame) -> DataFrame:
    """Context columns plus the two standard scores, one row per input row."""
    scaled = with_standard_scores(features, feature_scaling(features))
    return scaled.select(*FEATURE_CONTEXT, "z_latency", "z_status")


def min_rows_guard(features: DataFrame, k: int = 3) -> DataFrame:
    """One row: ``k``, the complete-row count and whether to proceed."""
    return (features.agg(F.count(F.lit(1)).alias("complete_rows"))
            .select(F.lit(k).cast("int").alias("k"), "complete_rows",
                    (F.col("complete_rows") >= F.lit(ROWS_PER_CLUSTER * k)).alias("proceed")))


def _training_points(points: DataFrame, scaling: Scaling) -> DataFrame:
    """Weighted points with standard scores as an MLlib feature vector."""
    scored = with_standard_scores(points, scaling)
    assembler = VectorAssembler(inputCols=["z_latency", "z_status"], outputCol="features")
    return assembler.transform(scored)


def nearest_center(centers: tuple[tuple[float, float], ...]) -> Column:
    """Index of the nearest center; the lower index wins a tie."""
    best_idx: Column = F.lit(0)
    best_d: Column | None = None
    dists = [(F.col("z_latency") - F.lit(cx)) ** 2 + (F.col("z_status") - F.lit(cy)) ** 2
             for cx, cy in centers]
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best_idx = F.when(d < best_d, F.lit(i)).otherwise(best_idx)
        best_d = F.least(best_d, d)
    return best_idx.cast("int")


def _squared_distance_to(centers, cluster: Column) -> Column:
    expr = None
    for i, (cx, cy) in enumerate(centers):
        d = (F.col("z_latency") - F.lit(cx)) ** 2 + (F.col("z_status") - F.lit(cy)) ** 2
        expr = F.when(cluster == i, d) if expr is None else expr.when(cluster == i, d)
    return expr


def _fit_once(points: DataFrame, k: int, seed: int,
              few: tuple[tuple[float, float], ...] | None) -> Fit:
    if few is not None and len(few) <= k:
        # Every distinct point is its own center: the optimum, at zero cost.
        raw_centers = few
    else:
        model = KMeans(k=k, seed=seed, maxIter=MAX_ITER, tol=TOLERANCE,
                       featuresCol="features", weightCol="weight",
                       predictionCol="_raw").fit(points)
        raw_centers = tuple((float(c[0]), float(c[1])) for c in model.clusterCenters())
    # Fewer distinct points than clusters: the last center stands for the rest, without members.
    raw_centers += raw_centers[-1:] * (k - len(raw_centers))
    labelled = points.withColumn("_raw", nearest_center(raw_centers))
    stats = (labelled.groupBy("_raw")
             .agg(F.sum("weight").alias("n"),
                  F.sum(F.col("weight") * _squared_distance_to(raw_centers, F.col("_raw")))
                  .alias("cost"))
             .collect())
    sizes = {int(r["_raw"]): int(r["n"]) for r in stats}
    cost = float(sum(r["cost"] for r in stats))
    order = sorted(range(len(raw_centers)),
                   key=lambda i: (i not in sizes, sizes.get(i, 0), raw_centers[i][0], raw_centers[i][1]))
    return Fit(k=k, seed=seed,
               centers=tuple(raw_centers[i] for i in order),
               sizes=tuple(sizes.get(i, 0) for i in order),
               cost=cost)


def fit_best(points: DataFrame, scaling: Scaling, ks: tuple[int, ...], seeds: tuple[int, ...],
             parallelism: int = 8) -> dict[int, Fit]:
    """Cheapest fit per ``k`` over all ``seeds``; ties go to the earlier seed.

    ``points`` are the weighted distinct pairs of :func:`weighted_points`.
    They are cached once and every (k, seed) fit runs as its own
    concurrent Spark job over them.
    """
    training = _training_points(points, scaling).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        head = training.select("z_latency", "z_status").limit(max(ks) + 1).collect()
        few = tuple((float(r[0]), float(r[1])) for r in head) if len(head) <= max(ks) else None
        jobs = [(k, seed) for k in ks for seed in seeds]
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
            fits = list(pool.map(lambda job: _fit_once(training, job[0], job[1], few), jobs))
    finally:
        training.unpersist()
    best: dict[int, Fit] = {}
    for fit in fits:
        if fit.k not in best or fit.cost < best[fit.k].cost:
            best[fit.k] = fit
    return best


def fit_kmeans(features: DataFrame, k: int = 3, seeds: tuple[int, ...] = (FIRST_SEED,)
               ) -> tuple[Fit | None, Scaling]:
    """Fit once per seed on the weighted distinct points; keep the cheapest.

    Returns ``(None, scaling)`` when there are fewer than ``5 k`` rows.
    """
    points = weighted_points(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaling = scaling_of_points(points)
        if scaling.rows < ROWS_PER_CLUSTER * k:
            return None, scaling
        return fit_best(points, scaling, (k,), seeds)[k], scaling
    finally:
        points.unpersist()


def best_of_n_seeds(n: int = N_FITS) -> tuple[int, ...]:
    return tuple(range(FIRST_SEED, FIRST_SEED + n))


def assign_clusters(scaled: DataFrame, fit: Fit) -> DataFrame:
    """Label every row with its nearest renumbered center."""
    return scaled.withColumn("cluster", nearest_center(fit.centers))


def kmeans_labels(features: DataFrame, k: int = 3, seeds: tuple[int, ...] = (FIRST_SEED,)
                  ) -> tuple[DataFrame, Fit | None]:
    """Standardize, fit and label; ``(empty, None)`` below ``5 k`` rows.

    The input is read twice: once into the weighted points that give the
    moments and the fit, and once to label every row.
    """
    fit, scaling = fit_kmeans(features, k, seeds)
    scaled = with_standard_scores(features, scaling)
    if fit is None:
        return scaled.withColumn("cluster", F.lit(None).cast("int")).where(F.lit(False)), None
    return assign_clusters(scaled, fit), fit


def kmeans_assign(features: DataFrame, k: int = 3, seed: int = FIRST_SEED) -> DataFrame:
    """Every complete row with its cluster from one fit."""
    labelled, _ = kmeans_labels(features, k, (seed,))
    return labelled.select(*LABELLED_COLUMNS)


def kmeans_best_of_n(features: DataFrame, k: int = 3, n: int = N_FITS) -> DataFrame:
    """Every complete row with its cluster from the cheapest of ``n`` fits."""
    labelled, _ = kmeans_labels(features, k, best_of_n_seeds(n))
    return labelled.select(*LABELLED_COLUMNS)


def cluster_centroids(spark_df: DataFrame, fit: Fit | None) -> DataFrame:
    """Centers in standardized space, 3 decimals, one row per cluster id."""
    spark = spark_df.sparkSession
    schema = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("z_latency", T.DoubleType()),
                           T.StructField("z_status", T.DoubleType())])
    rows = [] if fit is None else [(i, c[0], c[1]) for i, c in enumerate(fit.centers)]
    centers = spark.createDataFrame(rows, schema)
    return centers.select("cluster",
                          F.round(F.col("z_latency").cast("decimal(30,12)"), 3).cast("double").alias("z_latency"),
                          F.round(F.col("z_status").cast("decimal(30,12)"), 3).cast("double").alias("z_status"))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Rows per occupied cluster, smallest first."""
    return (labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("count", "cluster"))


def anomaly_order(df: DataFrame) -> list[Column]:
    rest = [c for c in ("event_time", "service_name", "log_level", "status_code_d", "host", "cluster")
            if c in df.columns]
    return [F.desc("response_time_ms")] + [F.asc_nulls_first(c) for c in rest]


def anomaly_rows(labelled: DataFrame, fit: Fit | None) -> DataFrame:
    """All rows of cluster 0, slowest first; none unless two clusters are occupied."""
    occupied = 0 if fit is None else sum(1 for s in fit.sizes if s > 0)
    if occupied < 2:
        return labelled.where(F.lit(False))
    members = labelled.where(F.col("cluster") == 0)
    return members.orderBy(*anomaly_order(members))


def top_anomalies(anomalies: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` slowest anomaly rows."""
    return anomalies.orderBy(*anomaly_order(anomalies)).limit(n)


def kmeans_k_sweep(features: DataFrame, ks: tuple[int, ...] = (2, 3, 4, 5, 6),
                   n: int = N_FITS) -> DataFrame:
    """Best-of-n cost and smallest occupied cluster size for each ``k``."""
    points = weighted_points(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaling = scaling_of_points(points)
        eligible = tuple(k for k in ks if scaling.rows >= ROWS_PER_CLUSTER * k)
        fits = fit_best(points, scaling, eligible, best_of_n_seeds(n)) if eligible else {}
    finally:
        points.unpersist()
    rows = [(k, fits[k].cost, min(s for s in fits[k].sizes if s > 0)) for k in eligible]
    schema = T.StructType([T.StructField("k", T.IntegerType()),
                           T.StructField("cost", T.DoubleType()),
                           T.StructField("smallest", T.LongType())])
    return features.sparkSession.createDataFrame(rows, schema)
