import datetime as dt
import math
import os

from pyspark.sql import functions as F

from loglens.operators import anomaly as A
from loglens.operators.enrich import complete_feature_rows, enrich
from loglens.plans import anomalies as P
from tests.rows import records


def _features(spark, points):
    t = dt.datetime(2024, 1, 1)
    rows = [(t + dt.timedelta(seconds=i), "s", "INFO", float(lat), float(st), "h")
            for i, (lat, st) in enumerate(points)]
    return spark.createDataFrame(
        rows, "event_time timestamp, service_name string, log_level string, "
              "response_time_ms double, status_code_d double, host string")


def test_guard_needs_five_rows_per_cluster(spark):
    assert A.min_rows_guard(_features(spark, [(i, 200) for i in range(14)]), 3).first()["proceed"] is False
    assert A.min_rows_guard(_features(spark, [(i, 200) for i in range(15)]), 3).first()["proceed"] is True
    assert A.kmeans_assign(_features(spark, [(i, 200) for i in range(14)])).count() == 0
    assert A.kmeans_assign(_features(spark, [(i, 200) for i in range(15)])).count() == 15


def test_identical_rows_give_one_cluster_and_no_anomalies(spark):
    feats = _features(spark, [(50, 200)] * 20)
    labelled, fit = A.kmeans_labels(feats, 3)
    assert labelled.select("cluster").distinct().count() == 1
    assert A.anomaly_rows(labelled, fit).count() == 0


def test_standard_scores_use_sample_deviation(spark):
    z = A.standardize_features(_features(spark, [(1, 200), (2, 200), (3, 200)])).collect()
    assert [round(r["z_latency"], 12) for r in z] == [-1.0, 0.0, 1.0]
    assert all(r["z_status"] == 0.0 for r in z)


def test_weighted_moments_match_row_moments(spark, sf0001):
    feats = complete_feature_rows(enrich(spark.read.parquet(os.path.join(sf0001, "log_records.parquet"))))
    got = A.feature_scaling(feats)
    row = feats.agg(F.avg("response_time_ms"), F.stddev_samp("response_time_ms"),
                    F.avg("status_code_d"), F.stddev_samp("status_code_d"), F.count(F.lit(1))).first()
    assert got.rows == row[4]
    for a, b in zip((got.mean_latency, got.std_latency, got.mean_status, got.std_status), row[:4]):
        assert math.isclose(a, b, rel_tol=1e-9)


def _planted(spark):
    points = [(50 + i % 20, 200) for i in range(300)]
    points += [(1000 + i % 20, 500) for i in range(60)]
    points += [(5000 + i % 20, 500) for i in range(12)]
    return _features(spark, points)


def test_planted_groups_are_recovered_and_numbered_by_size(spark):
    for seeds in ((42,), A.best_of_n_seeds()):
        labelled, fit = A.kmeans_labels(_planted(spark), 3, seeds)
        got = {(r["response_time_ms"] // 1000, r["cluster"]) for r in labelled.collect()}
        assert got == {(0.0, 2), (1.0, 1), (5.0, 0)}
        assert fit.sizes == (12, 60, 300)
    anomalies = A.anomaly_rows(labelled, fit).collect()
    assert len(anomalies) == 12
    assert [r["response_time_ms"] for r in anomalies] == sorted(
        (r["response_time_ms"] for r in anomalies), reverse=True)


def _nearest(z, centers):
    d = [(z[0] - c[0]) ** 2 + (z[1] - c[1]) ** 2 for c in centers]
    return d.index(min(d)), d


def test_fit_invariants_on_log_rows(spark, sf0001):
    feats = complete_feature_rows(enrich(spark.read.parquet(os.path.join(sf0001, "log_records.parquet"))))
    single, scaling = A.fit_kmeans(feats, 3, (42,))
    best, _ = A.fit_kmeans(feats, 3, A.best_of_n_seeds())
    scaled = A.with_standard_scores(feats, scaling)
    assert best.cost <= single.cost + 1e-9
    labelled = A.assign_clusters(scaled, best).collect()
    assert len(labelled) == scaling.rows == sum(best.sizes)
    sums = {}
    for r in labelled:
        idx, d = _nearest((r["z_latency"], r["z_status"]), best.centers)
        assert d[r["cluster"]] <= min(d) + 1e-9
        s = sums.setdefault(r["cluster"], [0, 0.0, 0.0])
        s[0] += 1
        s[1] += r["z_latency"]
        s[2] += r["z_status"]
    sizes = [sums.get(i, [0])[0] for i in range(3)]
    assert sizes == list(best.sizes) and sizes == sorted(sizes)
    for i, (n, zl, zs) in sums.items():
        assert math.dist((zl / n, zs / n), best.centers[i]) < 0.05


def test_k_sweep_agrees_with_its_fits(spark, sf0001):
    sweep = P.kmeans_k_sweep(spark, sf0001).collect()
    assert [r["k"] for r in sweep] == [2, 3, 4, 5, 6]
    costs = [r["cost"] for r in sweep]
    assert all(c > 0 for c in costs)
    assert costs[-1] <= costs[0]


def test_top_anomalies_are_the_slowest_of_cluster_zero(spark, sf0001):
    everything = P.anomaly_cluster_rows(spark, sf0001).collect()
    top = P.top_anomalies(spark, sf0001).collect()
    assert len(top) == min(15, len(everything))
    left_out = [r["response_time_ms"] for r in everything[len(top):]]
    assert all(t["response_time_ms"] >= max(left_out, default=0) for t in top)
    assert all(r["cluster"] == 0 for r in everything)


def test_dashboard_anomalies_for_an_empty_selection(spark, sf0001):
    assert P.dashboard_anomalies(spark, sf0001, picked=[]).count() == 0
    cols = P.dashboard_anomalies(spark, sf0001).columns
    assert cols == ["service_name", "log_level", "response_time_ms", "status_code_d", "cluster"]


def test_guard_declines_below_five_k_rows_from_records(spark):
    rows = [("2024-01-01T00:00:00+00:00", "s", "INFO", float(i), 200, "h") for i in range(14)]
    feats = complete_feature_rows(enrich(records(spark, rows)))
    labelled, fit = A.kmeans_labels(feats, 3)
    assert fit is None and labelled.count() == 0
    assert A.cluster_centroids(feats, fit).count() == 0
    assert A.anomaly_rows(labelled, fit).count() == 0
    assert feats.where(F.col("status_code_d") == 200.0).count() == 14


def test_null_host_dropped_for_batch_clustering_but_kept_on_the_dashboard(spark):
    rows = [("2024-01-01T00:00:00+00:00", "s", "INFO", 10.0, 200, None),
            ("2024-01-01T00:00:00+00:00", "s", "INFO", 11.0, 200, "h")]
    events = enrich(records(spark, rows))
    assert complete_feature_rows(events).count() == 1
    assert P.dashboard_features(events).count() == 2
    assert P.dashboard_features(events, ["other"]).count() == 0
