"""Licence scan: phrases and passages of licence texts found with a generalised suffix automaton.

All templates, whole licence texts and their usual notices, are held in one automaton over words.
Streaming a text through it gives, for every word, the longest run ending there that any template
contains (the matching statistics). Long runs that follow each other closely, in the text as in the
template, are chained into passages. Where passages overlap, the one with the most words wins. Only
stretches of words that some template has in a row are streamed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.textbytes import LOWER, RangeHasher, combine, find_words, text_slices

#: Short mentions; every place counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that the licences ask to be shown. The whole texts are in the folder ``licences``.
TEMPLATES = (
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    (
        "lgpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation "
        "either version 3 of the license or at your option any later version "
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose "
        "see the gnu lesser general public license for more details",
    ),
)
#: Shortest run that a chain is built from, and the words that may lie between two runs.
LEAST_RUN = 4
MOST_GAP = 6
#: A passage gives its label from this share of its template on. Of longer templates, so many words count as the whole.
LEAST_COVER = 0.5
ENOUGH_WORDS = 40

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[:0x80] = True
SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = False


class SuffixAutomaton:
    """All substrings of several word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        #: Where the words of a state end: sequence and number of words up to there.
        self.own_ends: dict[int, list[tuple[int, int]]] = {}
        for number, sequence in enumerate(sequences):
            for k, (state, _) in enumerate(self.statistics(sequence)):
                self.own_ends.setdefault(state, []).append((number, k + 1))
        self.longer: dict[int, list[int]] = {}
        for state, link in enumerate(self.link):
            self.longer.setdefault(link, []).append(state)
        self.all_ends: dict[int, list[tuple[int, int]]] = {}

    def ends(self, state: int) -> list[tuple[int, int]]:
        """All places where the words of a state end."""
        if state not in self.all_ends:
            found, left = [], [state]
            while left:
                found += self.own_ends.get(left[-1], [])
                left += self.longer.get(left.pop(), [])
            self.all_ends[state] = sorted(found)
        return self.all_ends[state]

    def _add(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` that holds exactly the words up to here; made if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and the length of the longest run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


def _plain_words(text: str) -> list[str]:
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    words = find_words(data, np.array([0, len(data)]), SEPARATORS)
    return [data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends, strict=True)]


def _whole_texts() -> list[tuple[str, str]]:
    """Name and text of every file in ``licences``."""
    found = sorted((x for x in (files("loglens.llm") / "licences").iterdir() if x.name.endswith(".txt")), key=lambda x: x.name)
    return [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in found]


class LicenceScanner:
    def __init__(self):
        whole = _whole_texts()
        templates = [*TEMPLATES, *whole]
        #: A notice is named by its label and place in ``TEMPLATES``, a whole text by its file.
        self.names = [*PHRASES, *(f"{label}-notice-{k}" for k, (label, _) in enumerate(TEMPLATES)), *(name for name, _ in whole)]
        # The label of a whole text is its name without the version.
        self.labels = [*PHRASES.values(), *(label for label, _ in TEMPLATES), *(name.split("-")[0] for name, _ in whole)]
        split = [_plain_words(text) for text in (*PHRASES, *(text for _, text in templates))]
        vocabulary = sorted({word for text in split for word in text})
        number = {word: k for k, word in enumerate(vocabulary)}
        sequences = [[number[word] for word in text] for text in split]
        self.sizes = [len(x) for x in sequences]
        self.automaton = SuffixAutomaton(sequences)
        #: Phrases that end in a state: its own and those of its suffixes.
        self.phrases: list[tuple[int, ...]] = [()] * len(self.automaton.next)
        own: dict[int, list[int]] = {}
        for k in range(len(PHRASES)):
            own.setdefault(list(self.automaton.statistics(sequences[k]))[-1][0], []).append(k)
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            self.phrases[state] = (*own.get(state, ()), *self.phrases[self.automaton.link[state]])

        data = "\n".join(vocabulary).encode()
        ends = np.cumsum([len(x.encode()) + 1 for x in vocabulary]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        hashes = RangeHasher(np.frombuffer(data, np.uint8)).hash(starts, ends)
        self.numbers = np.argsort(hashes)
        self.hashes = hashes[self.numbers]
        pairs = [combine(np.array(x, np.uint64), 2) for x in sequences[: len(PHRASES)]]
        runs = [combine(np.array(x, np.uint64), LEAST_RUN) for x in sequences[len(PHRASES) :]]
        self.rows_of_words = [(2, np.unique(np.concatenate(pairs))), (LEAST_RUN, np.unique(np.concatenate(runs)))]

    def linked(self, numbers: np.ndarray) -> np.ndarray:
        """For each word whether it may belong to the same phrase or run as the word before it."""
        found = np.zeros(len(numbers) + 1, dtype=bool)
        for width, known in self.rows_of_words:
            hashes = combine(numbers.astype(np.uint64), width)
            places = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
            for k in range(1, width):
                found[places + k] = True
        return found

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the templates; the number after the last for all others."""
        places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[places] == hashes, self.numbers[places], len(self.hashes))

    def scan(self, stretches: list[tuple[int, list[int]]]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]], float]:
        """Places of phrases (start, phrase), passages (template, start, end), and the largest covered share.

        ``stretches`` are word numbers with the place of their first word.
        """
        places: list[tuple[int, int]] = []
        runs: list[tuple[int, int, int]] = []
        for start, words in stretches:
            found = list(self.automaton.statistics(words))
            for k, (state, length) in enumerate(found):
                for phrase in self.phrases[state]:
                    if self.sizes[phrase] <= length:
                        places.append((start + k + 1 - self.sizes[phrase], phrase))
                # A run is maximal where the next word doesn't lengthen it.
                if length >= LEAST_RUN and (k + 1 == len(found) or found[k + 1][1] <= length):
                    runs.append((start + k + 1 - length, start + k + 1, state))
        chains = self._chains(runs)
        share = max((self._share(template, words) for words, template, _, _ in chains), default=0.0)
        return places, self._best([x for x in chains if self._share(x[1], x[0]) >= LEAST_COVER]), share

    def _share(self, template: int, words: int) -> float:
        return min(1.0, words / min(self.sizes[template], ENOUGH_WORDS))

    def _chains(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
        """The best chain that ends with each run: template words, template, start, end.

        Runs of a chain follow each other in the text and in the template, so no word counts twice.
        """
        chains = []
        near: dict[int, list[tuple[int, int, int, int]]] = {}
        for start, end, state in runs:
            size = end - start
            for template, place in self.automaton.ends(state):
                if template < len(PHRASES):
                    continue
                before = [x for x in near.get(template, ()) if start - x[0] <= MOST_GAP]
                words, first = size, start
                for last, last_place, last_words, last_first in before:
                    more = min(size, end - last, place - last_place)
                    if more > 0 and place - size - last_place <= MOST_GAP and last_words + more > words:
                        words, first = last_words + more, last_first
                near[template] = [*before, (end, place, words, first)]
                chains.append((words, template, first, end))
        return chains

    def _best(self, chains: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
        """Chains with the most words first, without those that lie mostly inside better ones; in order of start."""
        taken = np.zeros(max((x[3] for x in chains), default=0), dtype=bool)
        best = []
        for _, template, start, end in sorted(chains, key=lambda x: (-x[0], *x[1:])):
            if 2 * np.count_nonzero(taken[start:end]) <= end - start:
                taken[start:end] = True
                best.append((template, start, end))
        return sorted(best, key=lambda x: x[1:])


@cache
def _scanner() -> LicenceScanner:
    """One scanner for all tasks of a process."""
    return LicenceScanner()


def _scanned() -> Callable:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner()
        for batch in batches:
            rows = []
            for part in text_slices(batch["text"]):
                data = LOWER[part.data]
                words = find_words(data, part.offsets, SEPARATORS)
                numbers = scanner.known(RangeHasher(data).hash(words.starts, words.ends))
                linked = scanner.linked(numbers)
                linked[words.bounds] = False
                # A stretch begins before the first linked word and ends with the last.
                starts = np.flatnonzero(~linked[:-1] & linked[1:])
                ends = np.flatnonzero(linked[:-1] & ~linked[1:]) + 1
                bounds = np.searchsorted(starts, words.bounds)
                for row in range(part.rows):
                    first = int(words.bounds[row])
                    own = [(int(a) - first, numbers[a:b].tolist()) for a, b in zip(starts[bounds[row] : bounds[row + 1]], ends[bounds[row] : bounds[row + 1]], strict=True)]
                    places, passages, share = scanner.scan(own) if own else ([], [], 0.0)
                    base = {PHRASE_LABELS[phrase] for _, phrase in places}
                    more = {scanner.labels[template] for template, _, _ in passages}
                    score = max(0.5 * bool(places), share)
                    at = [start for start, _ in places]
                    rows.append((int(words.bounds[row + 1]) - first, len(places), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | more)), float(score), ",".join(f"{scanner.names[k]}:{start}:{end}" for k, start, end in passages)))
            if rows:
                types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "passages"])

    return scanned


PHRASE_LABELS = list(PHRASES.values())


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, passages``.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. ``n_base`` counts the
    places of the short phrases, ``first_word`` and ``last_word`` are their smallest and largest
    start, counted from 0. ``labels`` adds the licences of which the text has a passage: at least half
    of a notice, or 20 words of a longer text. ``score`` is the largest covered share, with 40 words
    of a longer text as the whole, and at least one half when a phrase was found. ``passages`` lists
    ``template:start:end`` for each passage in order of start, in words from 0, end exclusive.

    Null and empty texts have no words and no labels (empty text). Repeated rows and null ids are
    kept. Columns other than ``doc_id`` and ``text`` are not read.
    """
    columns = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, passages string"
    return docs.select("doc_id", "text").mapInArrow(_scanned(), columns)
