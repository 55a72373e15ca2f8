import datetime as dt
import statistics
import sys

from loglens.operators import incidents as I

START = dt.datetime(2024, 1, 1)
COLUMNS = ("event_time timestamp, service_name string, host string, log_level string, status_code int, "
           "response_time_ms double, message string, is_error int")


def _events(spark, rows):
    """Rows of (second, service, host, latency, message, is_error), made up for the tests."""
    return spark.createDataFrame(
        [(None if s is None else START + dt.timedelta(seconds=s), svc, host, "INFO", 200, ms, text, err)
         for s, svc, host, ms, text, err in rows], COLUMNS)


def test_latency_bands_are_powers_of_two(spark):
    latencies = [64.0, 63.99, 0.0, 0.99, 1.0, 2.0 ** 70, 3e300, sys.float_info.max, None, -1.0, float("nan"), float("inf")]
    got = I.latency_heatmap(_events(spark, [(0, "a", "h", ms, "", 1) for ms in latencies])).collect()
    bands = {r["band_from_ms"]: r["events"] for r in got}
    assert {k: v for k, v in bands.items() if k is None or k < 1e100} == {64.0: 1, 32.0: 1, 0.0: 2, 1.0: 1, 2.0 ** 70: 1, None: 4}
    assert {2.0 ** 1023} < set(bands) - {None} and float("inf") not in bands
    assert sum(bands.values()) == len(latencies) and {r["hour"] for r in got} == {"2024-01-01 00:00"}


def test_signatures_ignore_numbers_and_later_lines(spark):
    rows = [(0, "a", "h1", 1.0, "timeout 12 of 7\nx", 1), (9, "a", "h2", 1.0, "timeout 3 of 44", 1),
            (None, "a", None, 1.0, None, 1), (3, "a", "h1", 1.0, "fine", 0)]
    got = {r["signature"]: r for r in I.error_signatures(_events(spark, rows)).collect()}
    assert set(got) == {"timeout # of #", None}
    assert (got["timeout # of #"]["events"], got["timeout # of #"]["hosts"]) == (2, 2)
    assert got["timeout # of #"]["last_seen"] == START + dt.timedelta(seconds=9)
    assert got[None]["hosts"] == 0 and got[None]["first_seen"] is None


def test_successive_spikes_are_one_incident(spark):
    rows = [(0, "a", "h2", 1.0, "", 1), (61, "a", "h1", 1.0, "", 1), (62, "a", "h1", 1.0, "", 0),
            (180, "a", None, 1.0, "", 1), (10, None, "h", 1.0, "", 1), (130, "b", "h", 1.0, "", 0)]
    got = sorted((tuple(r) for r in I.incidents(_events(spark, rows)).collect()), key=lambda r: (r[0] or "", r[1]))
    minute = lambda n: START + dt.timedelta(minutes=n)
    assert got == [(None, minute(0), minute(1), 1, 1, 1, 1.0, 1.0, "h"),
                   ("a", minute(0), minute(2), 2, 3, 2, 0.6667, 1.0, "h1"),
                   ("a", minute(3), minute(4), 1, 1, 1, 1.0, 1.0, None)]


def test_longest_silence_counts_up_to_the_newest_event(spark):
    rows = [(0, "a", "h", 1.0, "", 0), (0, "a", "h", 1.0, "", 0), (50, "a", "h", 1.0, "", 0),
            (100, "a", "h", 1.0, "", 0), (100, "a", "i", 1.0, "", 0), (7, "a", None, 1.0, "", 0)]
    got = {r["host"]: tuple(r)[2:] for r in I.host_silences(_events(spark, rows)).collect()}
    at = lambda n: START + dt.timedelta(seconds=n)
    assert got == {"h": (4, at(50), at(100), False), "i": (1, at(100), at(100), True)}


def test_slow_requests_compare_with_their_own_service(spark):
    values = {"a": [1.0, 2.0, 3.0, 4.0, 50.0], None: [100.0, 110.0, 120.0, 700.0], "c": [5.0, 5.0, 5.0, 6.0]}
    rows = [(0, svc, "h", ms, "", 0) for svc, own in values.items() for ms in own] + [(0, "a", "h", None, "", 0)]
    want = []
    for svc, own in values.items():
        median = statistics.median(own)
        spread = statistics.median(abs(x - median) for x in own)
        want += [(svc, ms, median, spread) for ms in own if ms > median + 5 * spread]
    got = [(r["service_name"], r["response_time_ms"], r["service_median_ms"], r["service_spread_ms"])
           for r in I.slow_requests(_events(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
