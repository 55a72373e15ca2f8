"""The command line end to end: export, monitor, reports, dashboard, compact."""

import os

from loglens.plans.cli import main
from loglens.sources.snapshots import read_report
from tests.rows import EIGHT, records


def test_command_line_jobs(spark, scratch, capsys):
    table = os.path.join(scratch, "logs.parquet")
    rows = EIGHT * 3 + [("junk", "pay", "ERROR", 2000.0, 503, "pay-02")]
    records(spark, rows).write.parquet(table)
    landing, archive, alerts = (os.path.join(scratch, n) for n in ("landing", "archive", "alerts"))
    cp, reports, panels = (os.path.join(scratch, n) for n in ("cp", "reports", "panels"))

    assert main(["export", "--table", table, "--landing-dir", landing, "--records-per-file", "5"]) == 0
    assert main(["monitor", "--input-dir", landing, "--parquet-out", archive, "--alerts-out", alerts,
                 "--checkpoint", cp, "--once"]) == 0
    assert spark.read.parquet(archive).count() == len(rows)
    assert main(["reports", "--parquet-dir", archive, "--report-out", reports, "--k", "3"]) == 0
    assert sorted(os.listdir(reports)) == ["q1_service_summary", "q2_noisy_hosts",
                                           "q3_hourly_trend", "q4_anomalies"]
    q1 = {r["service_name"]: r["total_events"] for r in
          read_report(spark, reports, "q1_service_summary").collect()}
    assert q1 == {"auth": 15, "pay": 10}
    assert main(["dashboard", "--parquet-dir", archive, "--alerts-dir", alerts, "--out", panels,
                 "--services", "pay"]) == 0
    kpis = read_report(spark, panels, "kpis").first()
    assert kpis["total_events"] == 10
    compacted = os.path.join(scratch, "compacted")
    assert main(["compact", "--parquet-dir", archive, "--out-dir", compacted]) == 0
    assert spark.read.parquet(compacted).count() == len(rows)
    assert spark.read.parquet(archive).count() == len(rows)
    assert main(["reports", "--parquet-dir", archive, "--report-out", "None"]) == 0
    shown = capsys.readouterr().out
    assert all(name in shown for name in ("q1_service_summary", "q2_noisy_hosts", "q3_hourly_trend", "cluster"))
