"""Leads from incidents to causes, compared with plain-Python readings of the rules."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from loglens.operators import incidents as I
from loglens.operators import leads as L

START = dt.datetime(2024, 1, 1)
COLUMNS = "event_time timestamp, service_name string, host string, status_code int, response_time_ms double, message string, is_error int"
TEXTS = ["timeout after 12 s", "timeout after 7 s\nretry", "disk full", "", None]


def _share(part, whole):
    return float((Decimal(part) / Decimal(whole)).quantize(Decimal("0.0001"), ROUND_HALF_UP)) if whole else 0.0


@pytest.fixture(scope="module")
def rows():
    """Made-up events of four services over two hours, with nulls, odd latencies and repeats."""
    rng = random.Random(5)
    made = []
    for _ in range(900):
        second = None if rng.random() < 0.02 else rng.choice([rng.randrange(7200), 60 * rng.randrange(40) + 3])
        latency = rng.choice([None, float("nan"), float("inf"), -1.0, 0.0, -0.0, 1e300] + [float(x) for x in range(20)])
        made.append((None if second is None else START + dt.timedelta(seconds=second), rng.choice(["a", "A", "c", None]),
                     rng.choice(["h1", "h2", "h3", None]), rng.choice([500, 503, None]), latency, rng.choice(TEXTS), int(rng.random() < 0.25)))
    made.append((START, "lone", "only", 200, 1.0, "", 0))
    return made + made[:30]


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).cache()


def _minutes(rows):
    found = defaultdict(lambda: [0, 0])
    for time, service, *_, error in rows:
        if time is not None:
            count = found[service, int((time - START).total_seconds()) // 60]
            count[0] += 1
            count[1] += error
    return found


def _runs(alerting):
    """First minute of the unbroken run that each alerting minute belongs to."""
    first = {}
    for service, minute in sorted(alerting, key=lambda x: (str(x[0]), x[1])):
        first[service, minute] = first.get((service, minute - 1), minute)
    return first


def test_rules_are_tried_on_every_window(events, rows):
    minutes = _minutes(rows)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in L.alert_rule_backtest(events).collect()}
    assert len(got) == 40
    for (percent, least), found in got.items():
        hit = {k: err for k, (n, err) in minutes.items() if n >= least and _share(err, n) >= percent / 100}
        covered = sum(hit.values())
        assert found == (len(hit), len({s for s, _ in hit}), len({(k[0], m) for k, m in _runs(hit).items()}), covered,
                         _share(covered, sum(err for _, err in minutes.values())))
    assert got[30, 1][2] == I.incidents(events).count()


def test_rules_without_events_find_nothing(events):
    assert {tuple(r)[2:] for r in L.alert_rule_backtest(events.limit(0)).collect()} == {(0, 0, 0, 0, 0.0)}


def test_hosts_are_compared_with_each_of_their_peers(events, rows):
    own = defaultdict(list)
    for _, service, host, _, latency, *_ in rows:
        if None not in (service, host, latency) and abs(latency) < float("inf"):
            own[service, host].append(latency)
    want = {}
    for (service, host), mine in own.items():
        peers = [x for (s, h), values in own.items() if s == service and h != host for x in values]
        if peers:
            twice = sum(2 * (x > y) + (x == y) for x in mine for y in peers)
            want[service, host] = (len(mine), len(peers), _share(twice, 2 * len(mine) * len(peers)))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in L.host_peer_comparison(events).collect()} == want
    doubled = {tuple(r)[:2]: r["slower_share"] for r in L.host_peer_comparison(events.union(events)).collect()}
    assert doubled == {k: x[2] for k, x in want.items()}


def test_causes_stand_out_against_the_usual_errors(events, rows):
    minutes = _minutes(rows)
    first = _runs({k for k, (n, err) in minutes.items() if _share(err, n) >= 0.3})
    inside, usual = defaultdict(Counter), defaultdict(Counter)
    for time, service, host, status, _, text, error in rows:
        if time is None or not error:
            continue
        signature = None if text is None else re.sub("[0-9]+", "#", text.split("\n")[0])
        begun = first.get((service, int((time - START).total_seconds()) // 60))
        for field, value in (("host", host), ("status_code", None if status is None else str(status)), ("signature", signature)):
            usual[service, field][value] += 1
            if begun is not None:
                inside[service, begun, field][value] += 1
    want = {}
    for (service, begun, field), found in inside.items():
        total, others = sum(found.values()), usual[service, field]
        shares = {x: (_share(n, total), _share(others[x] - n, sum(others.values()) - total)) for x, n in found.items()}
        best = min(found, key=lambda x: (-round(10_000 * (shares[x][0] - shares[x][1])), -found[x], x is None, x or ""))
        want[service, START + dt.timedelta(minutes=begun), field] = (best, found[best], *shares[best])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in L.incident_causes(events).collect()} == want


def test_cascades_count_each_incident_once(events, rows):
    first = _runs({k for k, (n, err) in _minutes(rows).items() if _share(err, n) >= 0.3})
    starts = defaultdict(set)
    for (service, _), begun in first.items():
        starts[service].add(begun)
    every = [x for own in starts.values() for x in own]
    span = range(min(every), max(every) + 1)
    follows = lambda minute, service: any(0 < x - minute <= 10 for x in starts[service])
    want = {}
    for a in starts:
        for b in starts:
            if a != b and (followed := sum(follows(x, b) for x in starts[a])):
                want[a, b] = (len(starts[a]), followed, _share(followed, len(starts[a])), _share(sum(follows(x, b) for x in span), len(span)))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in L.incident_cascades(events).collect()} == want
