"""Secret scan: all rules compiled into one automaton that reads every text once.

Texts are read from their end to their beginning, so that the state at a byte tells which rules have a
match that begins there. From the leftmost such byte the rule's own automaton is followed to the end of
its longest match; the search goes on behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.automata import BREAK, Automaton, Positions, compile_rules, states_after
from loglens.llm.textbytes import TextSlice, text_slices


@dataclass
class Rule:
    """A kind of secret. ``least`` characters from the first that completes the pattern on must match."""

    kind: str
    pattern: str
    least: int = 1
    any_case: bool = False


#: Rules whose places are reported in columns of their own.
BASE = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]+""", 6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published forms of keys and tokens.
MORE = (
    Rule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 36),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9\-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_\-]+", 35),
    Rule("stripe", r"(sk|rk|pk)_(live|test)_[A-Za-z0-9]+", 16),
    Rule("jwt", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", 16),
    Rule("bearer", r"bearer\x20+[A-Za-z0-9._~+/\-]+", 20, any_case=True),
    Rule("url", r"[a-z]+://[A-Za-z0-9._%+\-]+:[A-Za-z0-9._%+!$&*\-]+@"),
    Rule("private", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        patterns = [Positions(rule.pattern, rule.any_case) for rule in rules]
        self.rules = rules
        self.beginnings = compile_rules(patterns, backwards=True)
        self.endings = [compile_rules([x], backwards=False) for x in patterns]

    def spans(self, part: TextSlice) -> Iterator[tuple[int, int, int, int]]:
        """Row, rule, start and end (bytes) of every match, rule by rule."""
        offsets = part.offsets + np.arange(len(part.offsets))
        data = np.full(offsets[-1], BREAK, dtype=np.uint8)
        for k in range(part.rows):
            data[offsets[k] : offsets[k + 1] - 1] = part.data[part.offsets[k] : part.offsets[k + 1]]
        marks = self.beginnings.marks[states_after(self.beginnings, data[::-1])][::-1]
        marked = np.flatnonzero(marks)
        for number, rule in enumerate(self.rules):
            starts = marked[marks[marked] >> number & 1 == 1]
            k = 0
            while k < len(starts):
                start = int(starts[k])
                first, end = _longest(self.endings[number], data, start)
                if end - first + 1 >= rule.least:
                    row = int(np.searchsorted(offsets, start, side="right")) - 1
                    yield row, number, start - int(offsets[row]), end - int(offsets[row])
                k = int(np.searchsorted(starts, end))


def _longest(automaton: Automaton, data: np.ndarray, start: int) -> tuple[int, int]:
    """Ends of the shortest and of the longest match from ``start`` on."""
    state, first, end, size = 0, 0, 0, 64
    # Texts end with a byte that ends all matches, and leads to the state without a way out.
    stuck = int(automaton.moves[automaton.kinds[BREAK]])
    while True:
        for k, kind in enumerate(automaton.kinds[data[start : start + size]].tolist()):
            state = int(automaton.moves[state + kind])
            if state == stuck:
                return first, end
            if automaton.marks[state // automaton.width]:
                end = start + k + 1
                first = first or end
        start, size = start + size, 2 * size


def _scanned(scanner: Scanner) -> Callable:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            for part in text_slices(batch["text"]):
                # Characters before each byte: those bytes that begin one.
                chars = np.concatenate([[0], np.cumsum(part.data & 0xC0 != 0x80)])
                for row, rule, start, end in scanner.spans(part):
                    base = int(part.offsets[row])
                    start, end = (int(chars[base + x] - chars[base]) for x in (start, end))
                    found[part.first + row].append((start, rule, end))
            rows = [[{"kind": scanner.rules[rule].kind, "start": start, "end": end} for start, rule, end in sorted(own)] for own in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    return scanned


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE + MORE) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, a list of ``kind, start, end``.

    Places count characters, ``end`` is exclusive. Spans of one kind never overlap: the leftmost
    match is taken, as long as it gets, and the search goes on behind it, also where the match is then
    too short for its rule. Spans are ordered by start, then by rule.

    Null and empty texts have no spans. Repeated rows and null ids are kept. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(_scanned(Scanner(rules)), "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """``find_secrets`` as counts and text: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` joins ``kind:start:end`` with commas; ``base_sha256`` is the digest of those of the three base
    kinds alone.
    """
    of = lambda *kinds: F.filter("spans", lambda x: x["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [F.size(of(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in BASE]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(joined(of(*(rule.kind for rule in BASE))), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
