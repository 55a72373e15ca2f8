"""Batch reports with and without a destination, and the dashboard's plot."""

import os

from pyspark.sql import functions as F

from loglens.operators import anomaly as A
from loglens.operators import summaries as S
from loglens.operators.enrich import complete_feature_rows, enrich
from loglens.plans.anomalies import dashboard_points
from loglens.plans.jobs import preview_reports, run_batch_reports
from loglens.sources.snapshots import read_report
from tests.rows import EIGHT, records


def test_preview_numbers_the_rows_of_every_report(spark):
    events = enrich(records(spark, EIGHT))
    rows = preview_reports(events).orderBy("report", "position").collect()
    found = [(r["report"][:2], r["position"], r["service_name"], r["host"], r["hour"], r["events"], r["errors"]) for r in rows]
    hours = [r["hour"] for r in S.hourly_trend(events).collect()]
    assert found == [
        ("q1", 1, "pay", None, None, 3, 1),
        ("q1", 2, "auth", None, None, 5, 1),
        ("q2", 1, "auth", "auth-01", None, 3, 1),
        ("q2", 2, "pay", "pay-01", None, 2, 1),
        ("q2", 3, "auth", "auth-02", None, 2, 0),
        ("q2", 4, "pay", "pay-02", None, 1, 0),
        ("q3", 1, None, None, hours[0], 7, 2),
        ("q3", 2, None, None, hours[1], 1, 0),
    ]
    assert preview_reports(events.where(F.lit(False))).count() == 0


def test_empty_archive_writes_nothing(spark, scratch):
    out = os.path.join(scratch, "reports")
    assert run_batch_reports(enrich(records(spark, [])), out) == {}
    assert not os.path.exists(out)


def test_declined_clustering_replaces_old_anomalies_with_none(spark, scratch):
    out = os.path.join(scratch, "reports")
    run_batch_reports(enrich(records(spark, EIGHT * 3)), out)
    assert read_report(spark, out, "q4_anomalies").count() > 0
    run_batch_reports(enrich(records(spark, EIGHT)), out)
    assert read_report(spark, out, "q4_anomalies").count() == 0
    assert read_report(spark, out, "q1_service_summary").count() == 2


def test_every_cluster_has_a_center_when_points_are_few(spark):
    rows = [(t, "s", "INFO", 10.0 if k % 4 else 900.0, 200, "h") for k, t in enumerate(["2024-01-01T00:00:05+00:00"] * 20)]
    features = complete_feature_rows(enrich(records(spark, rows)))
    labelled, fit = A.kmeans_labels(features, 3)
    assert [r["cluster"] for r in A.cluster_centroids(features, fit).orderBy("cluster").collect()] == [0, 1, 2]
    assert fit.sizes == (5, 15, 0)
    assert {r["response_time_ms"] for r in A.anomaly_rows(labelled, fit).collect()} == {900.0}


def test_dashboard_plots_every_event_with_both_features(spark):
    odd = [(None, None, None, 5.0, 200, None), (None, "pay", None, None, 200, None), (None, "pay", None, float("nan"), 200, None),
           (None, "pay", None, 7.0, 404, None)]
    events = enrich(records(spark, EIGHT * 3 + odd))
    points, _ = dashboard_points(events)
    assert points.count() == 25 and points.where("cluster is null").count() == 0
    assert dashboard_points(events, ["nobody"])[0].count() == 0
