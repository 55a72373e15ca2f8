"""Periodic runs: stretches of text that repeat the same words again and again.

A run is a longest stretch of ``LEAST_WORDS`` words or more that goes through its smallest period at least
``LEAST_TURNS`` times. Runs are found on a grammar in place of the text:

1. The most frequent pair of neighbouring symbols is replaced by a new symbol, again and again (Re-Pair),
   until no pair occurs twice. What is left is joined in pairs, level by level.
2. Every run crosses the boundary between the two halves of exactly one smallest symbol that contains
   it. For each symbol the runs across its boundary are computed once, however often it occurs.
3. They are translated to all places of the symbol in the text. Pieces of longer runs of the same
   period are dropped.

In a run every window of ``WINDOW`` words has a copy one period away, so only stretches of text in which
all windows occur twice are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.textbytes import RangeHasher, combine, find_words, mix, text_slices

LEAST_WORDS = 24
LEAST_TURNS = 3
#: A run has a window of so many words, and its copy, at each of its words: 9 <= min over q of max(q, 24 - 2q) + 1.
WINDOW = 9
#: On one side of any boundary a run has so many words more than its period.
SEED = 4


class Grammar:
    """A word sequence as a binary grammar.

    ``halves`` has the two halves of every symbol, or None for a word; ``start`` a place where the symbol
    occurs, and ``size`` its words. ``root`` is the symbol of the whole sequence.
    """

    def __init__(self, words: list[int]):
        count = max(words) + 1
        self.halves: list[tuple[int, int] | None] = [None] * count
        self.start, self.size = [0] * count, [1] * count
        self.symbols, self.following = list(words), list(range(1, len(words) + 1))
        self._replace_pairs()
        places = [0]
        while self.following[places[-1]] < len(words):
            places.append(self.following[places[-1]])
        level = [self.symbols[k] for k in places]
        while len(level) > 1:
            pairs = [self._symbol(places[k], level[k], level[k + 1]) for k in range(0, len(level) - 1, 2)]
            level = pairs + level[len(pairs) * 2 :]
            places = places[::2]
        self.root = level[0]

    def _symbol(self, place: int, left: int, right: int) -> int:
        self.halves.append((left, right))
        self.start.append(place)
        self.size.append(self.size[left] + self.size[right])
        return len(self.size) - 1

    def _replace_pairs(self) -> None:
        symbols, following = self.symbols, self.following
        preceding = list(range(-1, len(symbols) - 1))
        places: dict[tuple[int, int], set[int]] = {}
        for k in range(len(symbols) - 1):
            places.setdefault((symbols[k], symbols[k + 1]), set()).add(k)
        # Among equally frequent pairs the oldest goes first, which keeps the grammar flat.
        queue = [(-len(found), age, pair) for age, (pair, found) in enumerate(places.items()) if len(found) > 1]
        heapify(queue)
        age = len(places)
        while queue:
            count, _, pair = heappop(queue)
            found = places.get(pair, ())
            if len(found) != -count:
                if len(found) > 1:
                    heappush(queue, (-len(found), age, pair))
                    age += 1
                continue
            del places[pair]
            left, right = pair
            new, grown = None, {}
            for k in sorted(found):
                after = following[k]
                # In a row of equal symbols a pair may have lost a half to the pair before it.
                if symbols[k] != left or after == len(symbols) or symbols[after] != right:
                    continue
                if new is None:
                    new = self._symbol(k, left, right)
                before, beyond = preceding[k], following[after]
                if before >= 0:
                    places.get((symbols[before], left), set()).discard(before)
                    grown.setdefault((symbols[before], new), set()).add(before)
                symbols[k], symbols[after], following[k] = new, -1, beyond
                if beyond < len(symbols):
                    places.get((right, symbols[beyond]), set()).discard(after)
                    preceding[beyond] = k
                    grown.setdefault((new, symbols[beyond]), set()).add(k)
            for other, own in grown.items():
                own = {k for k in own if symbols[k] == other[0] and following[k] < len(symbols) and symbols[following[k]] == other[1]}
                places[other] = own
                if len(own) > 1:
                    heappush(queue, (-len(own), age, other))
                    age += 1


def _difference(words: np.ndarray, place: int, period: int, stop: int) -> int:
    """First place from ``place`` up to ``stop`` whose word differs from that one period later."""
    size = 64
    while place < stop:
        size = min(size, stop - place)
        differs = words[place : place + size] != words[place + period : place + period + size]
        if differs.any():
            return place + int(differs.argmax())
        place, size = place + size, 4 * size
    return stop


def _crossing(words: np.ndarray, backwards: np.ndarray, grams: np.ndarray, start: int, middle: int, end: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) inside ``start`` to ``end`` that cross ``middle``.

    ``grams`` has the hash of the ``SEED`` words at each place. A run repeats the seed that ends at the
    boundary one period before, or the seed that begins there one period later.
    """
    longest = (end - start) // LEAST_TURNS
    left = min(longest, middle - SEED - start)
    right = min(longest, end - SEED - middle)
    before = np.flatnonzero(grams[middle - SEED - left : middle - SEED][::-1] == grams[middle - SEED]) + 1 if left > 0 else np.zeros(0, np.int64)
    after = np.flatnonzero(grams[middle + 1 : middle + 1 + right] == grams[middle]) + 1 if right > 0 else np.zeros(0, np.int64)
    periods = np.concatenate([before, after])
    seeds = np.concatenate([middle - SEED - before, np.full(len(after), middle)])
    order = np.argsort(periods, kind="stable")
    periods, seeds = periods[order], seeds[order]
    found: list[tuple[int, int, int]] = []
    while len(periods):
        period, seed = int(periods[0]), int(seeds[0])
        periods, seeds = periods[1:], seeds[1:]
        high = _difference(words, seed, period, end - period) + period
        # Seen from the other end, the run goes on to the left.
        mirrored = len(words) - 1
        low = mirrored + 1 - (_difference(backwards, mirrored - seed - period + 1, period, mirrored + 1 - start - period) + period)
        if high - low < max(LEAST_WORDS, LEAST_TURNS * period) or any(a <= low and high <= b for a, b, _ in found):
            continue
        found.append((low, high, period))
        # Multiples of the period have the same run.
        same = (periods % period == 0) & (seeds >= low) & (seeds + periods + SEED <= high)
        periods, seeds = periods[~same], seeds[~same]
    return found


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of numbers as (start, length, period), by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    _, words = np.unique(words, return_inverse=True)
    backwards, grams = words[::-1], combine(words.astype(np.uint64), SEED)
    grammar = Grammar(words.tolist())
    across: dict[int, list[tuple[int, int, int]]] = {}
    places: set[tuple[int, int, int]] = set()
    left = [(grammar.root, 0)]
    while left:
        symbol, place = left.pop()
        if grammar.size[symbol] < LEAST_WORDS:
            continue
        first, second = grammar.halves[symbol]
        start = grammar.start[symbol]
        if symbol not in across:
            across[symbol] = _crossing(words, backwards, grams, start, start + grammar.size[first], start + grammar.size[symbol])
        places.update((period, low - start + place, start - high - place) for low, high, period in across[symbol])
        left += [(first, place), (second, place + grammar.size[first])]
    runs, last = [], (0, 0)
    # By period and start, longest first: what doesn't reach beyond the runs before it is a piece of one.
    for period, low, high in sorted(places):
        if last[0] != period or -high > last[1]:
            runs.append((low, -high - low, period))
            last = (period, -high)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repeating(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches in which every window occurs twice in the same text."""
    windows = combine(hashes, WINDOW)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))[: len(windows)]
    windows = mix(windows + row * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(len(hashes) + 2, dtype=bool)
    repeated[order[1:][same] + 1] = True
    repeated[order[:-1][same] + 1] = True
    # Windows across two texts belong to none.
    for k in range(1, WINDOW):
        repeated[np.maximum(bounds[1:] - k, 0) + 1] = False
    starts, ends = np.flatnonzero(~repeated[:-1] & repeated[1:]), np.flatnonzero(repeated[:-1] & ~repeated[1:]) + WINDOW - 1
    long = ends - starts >= LEAST_WORDS
    return starts[long], ends[long]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        texts, runs = [], []
        for part in text_slices(batch["text"]):
            words = find_words(part.data, part.offsets)
            hashes = RangeHasher(part.data).hash(words.starts, words.ends)
            found: dict[int, list[tuple[int, int, int]]] = {}
            for start, end in zip(*_repeating(hashes, words.bounds), strict=True):
                row = int(np.searchsorted(words.bounds, start, side="right")) - 1
                moved = int(start - words.bounds[row])
                found.setdefault(row, []).extend((low + moved, length, period) for low, length, period in find_runs(hashes[start:end]))
            for row in range(part.rows):
                own = part.data[part.offsets[row] : part.offsets[row + 1]].tobytes().split()
                if found.get(row):
                    kept = np.ones(len(own), dtype=bool)
                    for start, length, period in found[row]:
                        kept[start + period : start + length] = False
                    own = [own[k] for k in np.flatnonzero(kept)]
                texts.append(b" ".join(own).decode())
                runs.append([dict(zip(("start", "length", "period"), x, strict=True)) for x in found.get(row, ())])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, run), pa.array(texts, pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, runs, text``.

    Words are runs without ASCII white space, numbered from 0. ``runs`` lists ``start, length, period`` of
    every run by start, then period. ``text`` has all words, joined by single spaces, but those that lie
    in a run after its first period.

    Null and blank texts have no runs and give an empty text. Repeated rows and null ids are kept.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapsed, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """``collapse_runs`` as figures: ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``.

    ``start`` to ``exponent_milli`` describe the run with the most turns, the leftmost of several, and are
    null without runs; ``exponent_milli`` counts its turns in thousandths, rounded down.
    """
    turns = F.transform("runs", lambda x: F.struct((x["length"] / x["period"]).alias("turns"), (-x["start"]).alias("start"), (-x["period"]).alias("period"), x["length"].alias("length")))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], F.concat(x["period"].cast("string"), F.lit("\n"))))
    found = collapse_runs(docs).withColumn("best", F.array_max(turns))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
