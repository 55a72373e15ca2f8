import datetime as dt
import random

from pyspark.sql import functions as F

from loglens.operators import replay as R
from loglens.operators.enrich import enrich
from tests.rows import records

MIDNIGHT = dt.datetime(2024, 1, 1)


def _ts(minutes, seconds):
    t = MIDNIGHT + dt.timedelta(minutes=minutes, seconds=seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S+00:00")


# (file, landed minute, [(minute, second, level) or None for an unparseable time])
LATE_DATA = [
    ("f1.json", 1, [(0, 10, "ERROR"), (0, 50, "INFO"), None]),
    ("f2.json", 2, [(2, 0, "ERROR")]),
    ("f3.json", 3, [(0, 20, "INFO"), (2, 10, "INFO")]),
    ("f4.json", 4, [(0, 30, "ERROR"), (1, 5, "INFO")]),
    ("f5.json", 5, [(10, 0, "INFO")]),
]


def late_data_rows(files=LATE_DATA):
    rows = []
    for name, landed, events in files:
        landed_at = (MIDNIGHT + dt.timedelta(minutes=landed)).replace(tzinfo=dt.timezone.utc)
        for e in events:
            ts, level = ("junk", "INFO") if e is None else (_ts(e[0], e[1]), e[2])
            rows.append((ts, "svc", level, 10.0, 200, "svc-01", name, landed_at))
    return rows


def test_late_row_schedule_by_hand(spark):
    replayed = R.replay(enrich(records(spark, late_data_rows())), files_per_trigger=1)
    late = [(r["timestamp"], r["window_start"]) for r in R.late_rows(replayed).collect()]
    assert late == [(_ts(0, 30), MIDNIGHT)]
    closed = {r["window_start"]: r["events"] for r in R.closed_window_metrics(replayed).collect()}
    assert closed == {MIDNIGHT: 3, MIDNIGHT + dt.timedelta(minutes=1): 1,
                      MIDNIGHT + dt.timedelta(minutes=2): 2}
    live = {r["window_start"]: r["events"] for r in R.live_window_metrics(replayed).collect()}
    assert live[MIDNIGHT + dt.timedelta(minutes=10)] == 1
    alerts = sorted(r["window_start"] for r in R.stream_alerts(replayed).collect())
    assert alerts == [MIDNIGHT, MIDNIGHT + dt.timedelta(minutes=2)]
    recon = [tuple(r) for r in R.batch_reconcile(replayed).collect()]
    assert recon == [(MIDNIGHT, "svc", 4, 1)]


def _brute_force(files, per_batch):
    """Walk the micro-batches one by one, as the stream does."""
    # A file is known by its rows, so a file without rows takes no slot.
    order = sorted((f for f in files if f[2]), key=lambda f: (f[1], f[0]))
    marks, seen, dropped = [], None, []
    for b in range(0, len(order), per_batch):
        batch_no = b // per_batch + 1
        bound = marks[batch_no - 3] if batch_no >= 3 else None
        for name, _, events in order[b:b + per_batch]:
            for e in events:
                if e is None:
                    continue
                t = MIDNIGHT + dt.timedelta(minutes=e[0], seconds=e[1])
                end = t.replace(second=0) + dt.timedelta(minutes=1)
                if bound is not None and end <= bound:
                    dropped.append((name, t))
        times = [MIDNIGHT + dt.timedelta(minutes=e[0], seconds=e[1])
                 for _, _, events in order[b:b + per_batch] for e in events if e is not None]
        if times:
            seen = max(times) if seen is None else max(seen, max(times))
        marks.append(None if seen is None else seen - dt.timedelta(minutes=1))
    return sorted(dropped)


def test_replay_matches_a_step_by_step_walk(spark):
    rng = random.Random(11)
    files = []
    for i in range(60):
        landed = i // 2 + rng.choice([0, 0, 1])
        events = []
        for _ in range(rng.randint(0, 4)):
            if rng.random() < 0.1:
                events.append(None)
            else:
                lag = rng.choice([0, 0, 0, 1, 3, 7])
                events.append((max(0, landed - lag), rng.randint(0, 59), "INFO"))
        files.append((f"f{i:03d}.json", landed, events))
    for per_batch in (1, 3, 20):
        replayed = R.replay(enrich(records(spark, late_data_rows(files))), files_per_trigger=per_batch)
        got = sorted((r["file_name"], r["event_time"]) for r in R.late_rows(replayed).collect())
        assert got == _brute_force(files, per_batch), per_batch


def test_schedule_numbers_files_in_landing_order(spark):
    replayed = R.file_schedule(enrich(records(spark, late_data_rows())), files_per_trigger=2)
    got = {r["file_name"]: r["batch"] for r in replayed.collect()}
    assert got == {"f1.json": 1, "f2.json": 1, "f3.json": 2, "f4.json": 2, "f5.json": 3}
    assert replayed.where(F.col("late_bound").isNotNull()).count() == 1


def test_schedule_is_right_over_many_partitions(spark):
    """Slices that Spark does not merge must still give one order of files."""
    rng = random.Random(5)
    files = [(f"f{i:03}.json", i, [(i + rng.randint(-6, 0), rng.randint(0, 59), "INFO")]) for i in range(10, 160)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        schedule = R.file_schedule(enrich(records(spark, late_data_rows(files))), files_per_trigger=4)
        got = {r["file_name"]: (r["batch"], r["late_bound"]) for r in schedule.collect()}
    finally:
        spark.conf.set(setting, "true")
    marks, newest = [], MIDNIGHT
    for k in range(0, len(files), 4):
        bound = marks[-2] if len(marks) >= 2 else None
        for name, _, events in files[k:k + 4]:
            assert got[name] == (k // 4 + 1, bound)
            newest = max(newest, *(MIDNIGHT + dt.timedelta(minutes=m, seconds=s) for m, s, _ in events))
        marks.append(newest - dt.timedelta(minutes=1))
