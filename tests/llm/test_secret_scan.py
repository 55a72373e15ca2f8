import hashlib
import random
import re

from loglens.llm import secret_scan
from loglens.llm.automata import LANE
from loglens.llm.secret_scan import BASE, MORE
from tests.llm.docs import documents

#: Pieces of made-up secrets and of what surrounds them; none of this opens anything.
PIECES = [
    "token", "API_KEY", "apikey", "PassWord", "secret", "KelvinK", "ſecret", "=", ":", " ", '"', "'", "\n", "é", "AKIA", "AKIAAKI", "0123456789ABCDEF",
    "abc123", "deadbeef" * 3, "a", "/+.", "-", "_", "ghp_", "x" * 36, "xoxb-", "AIza", "sk_live_", "eyJ", ".eyJ", "bearer ", "http://", "user", "@",
    "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "-----BEGIN EC PRIVATE KEY-----", "ftp://me:word@host", "passwd=short", "secret=token: abc123456", " " * 700, "f" * 1500,
]


def _least(rule, match: str) -> bool:
    """Whether enough characters follow the first that completes the pattern."""
    first = next(k for k in range(1, len(match) + 1) if re.fullmatch(rule.pattern, match[:k], re.ASCII | re.IGNORECASE if rule.any_case else 0))
    return len(match) - first + 1 >= rule.least


def _plain_spans(text: str) -> list[str]:
    found = []
    for number, rule in enumerate(BASE + MORE):
        for match in re.finditer(rule.pattern, text, re.ASCII | re.IGNORECASE if rule.any_case else 0):
            if _least(rule, match[0]):
                found.append((match.start(), number, match.end()))
    return [f"{(BASE + MORE)[number].kind}:{start}:{end}" for start, number, end in sorted(found)]


def test_spans_equal_those_of_one_search_per_rule(spark):
    rng = random.Random(5)
    texts = {k: "".join(rng.choice(PIECES) for _ in range(rng.randint(1, 30))) for k in range(600)}
    texts |= {1000: None, 1001: "", 1002: "é" * LANE + "token=" + "f" * 5 * LANE, 1003: "AKIA" + "A1" * 8, 1004: "AKIA" + "A" * 15, 1005: "a1" * 12 + " " + "a1" * 11}
    got = {r["doc_id"]: r for r in secret_scan.secret_report(documents(spark, texts)).collect()}
    kinds = set()
    for k, text in texts.items():
        spans = _plain_spans(text or "")
        kinds |= {x.split(":")[0] for x in spans}
        assert got[k]["spans"] == ",".join(spans)
        base = [x for x in spans if x.split(":")[0] in ("assign", "access", "hex")]
        assert got[k]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [got[k][f"n_{x.kind}"] for x in BASE] == [sum(y.startswith(x.kind) for y in base) for x in BASE]
    assert kinds >= {"assign", "access", "hex", "github", "google", "url", "bearer"}


def test_short_matches_still_use_up_their_text(spark):
    # Made up: the first value is too short, and what it takes cannot begin another match.
    texts = {1: "secret=token: abc123456", 2: "secret=tokens: abc123456", 3: 'TOKEN" := "abcdef'}
    got = {r["doc_id"]: r["spans"] for r in secret_scan.secret_report(documents(spark, texts)).collect()}
    assert got == {1: "", 2: "assign:0:13", 3: ""}


def test_odd_rows_and_an_empty_table(spark):
    docs = documents(spark, {1: "a token=abcdef"}).selectExpr("cast(null as long) doc_id", "text", "1 as spans")
    assert [tuple(r["spans"][0]) for r in secret_scan.find_secrets(docs.union(docs)).collect()] == [("assign", 2, 14)] * 2
    assert secret_scan.secret_report(docs.limit(0)).count() == 0
