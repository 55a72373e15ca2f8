import hashlib
import random
from fractions import Fraction

import numpy as np

from loglens.llm import periodic_runs
from tests.llm.docs import WORDS, documents


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every period tried at every place; runs inside one of a smaller period have that period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        place = 0
        while place + period < len(words):
            end = place
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - place + period
            inside = any(start <= place and place + length <= start + size for start, size, _ in found)
            if end > place and length >= max(24, 3 * period) and not inside:
                found.append((place, length, period))
            place = end + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def _sequence(rng: random.Random) -> list[int]:
    """Random stretches, repeated stretches, and copies of what is there already."""
    words: list[int] = []
    while len(words) < rng.randint(20, 200):
        part = [rng.randint(0, rng.choice([1, 3, 30])) for _ in range(rng.randint(1, 20))]
        if rng.random() < 0.4:
            part = [part[k % len(part)] for k in range(rng.randint(1, 6 * len(part)))]
        elif words and rng.random() < 0.5:
            part = words[-rng.randint(1, len(words)) :]
        words += part
    return words[:400]


def test_runs_equal_those_of_a_search_over_all_periods():
    rng = random.Random(6)
    several = 0
    for _ in range(1500):
        words = _sequence(rng)
        found = periodic_runs.find_runs(np.array(words))
        assert found == _plain_runs(words)
        several += len(found) > 1
    assert several > 100


def test_report_on_whole_texts(spark):
    rng = random.Random(7)
    texts = {k: rng.choice([" ", "\n", " \t"]).join(f"w{x}é" for x in _sequence(rng)) for k in range(150)}
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: "a " * 23, 1004: "a " * 24, 1005: "long " * 50_000, 1006: " ".join(f"u{k % 40}" for k in range(119)), 1007: " ".join(f"u{k % 40}" for k in range(120))}
    got = {r["doc_id"]: r for r in periodic_runs.run_report(documents(spark, texts)).collect()}
    for k, text in texts.items():
        words = WORDS.findall(text or "")
        runs = _plain_runs(words) if k != 1005 else [(0, 50_000, 1)]
        row = got[k]
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest()
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
        kept = " ".join(x for i, x in enumerate(words) if i not in dropped)
        assert row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert {got[k]["n_runs"] for k in (1003, 1006)} == {0} and {got[k]["n_runs"] for k in (1004, 1005, 1007)} == {1}


def test_odd_rows_and_an_empty_table(spark):
    docs = documents(spark, {1: "b " * 30}).selectExpr("cast(null as long) doc_id", "text", "1 as runs")
    assert [r["text"] for r in periodic_runs.collapse_runs(docs.union(docs)).collect()] == ["b", "b"]
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
