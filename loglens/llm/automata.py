"""Regular expressions of several rules compiled into one table-driven automaton over bytes.

Patterns know literals, ``\\xHH`` and escaped characters, classes, groups, ``|``, ``?``, ``*``, ``+`` and
``{n,}``. Each character of a pattern is a position; which positions may follow each other is all that
an automaton needs to know, and reading the relation the other way round gives the automaton of the
reversed patterns. States are sets of positions, found by subset construction and merged when no text
tells them apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A byte that no UTF-8 text has. It stands between texts and ends every match.
BREAK = 0xFF


@dataclass
class Part:
    """Positions that a piece of a pattern can begin and end with, and whether it can be empty."""

    first: int
    last: int
    empty: bool


class Positions:
    """The positions of a pattern as bits: their bytes, and which positions follow each."""

    def __init__(self, pattern: str, any_case: bool = False):
        self.pattern, self.any_case, self.at = pattern, any_case, 0
        self.accepted: list[frozenset[int]] = []
        self.after: list[int] = []
        whole = self._choice()
        if self.at < len(pattern) or whole.empty:
            raise ValueError(f"not a pattern of at least one character: {pattern}")
        self.first, self.last = whole.first, whole.last

    def _next(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def _taken(self, count: int = 1) -> str:
        self.at += count
        return self.pattern[self.at - count : self.at]

    def _choice(self) -> Part:
        found = self._sequence()
        while self._next() == "|":
            self._taken()
            other = self._sequence()
            found = Part(found.first | other.first, found.last | other.last, found.empty or other.empty)
        return found

    def _joined(self, a: Part, b: Part) -> Part:
        for k in bits(a.last):
            self.after[k] |= b.first
        return Part(a.first | (b.first if a.empty else 0), b.last | (a.last if b.empty else 0), a.empty and b.empty)

    def _sequence(self) -> Part:
        found = Part(0, 0, True)
        while self._next() not in ("", "|", ")"):
            found = self._joined(found, self._repeated())
        return found

    def _repeated(self) -> Part:
        start = self.at
        found = self._item()
        end = self.at
        if self._next() == "{":
            count = int(self.pattern[self.at + 1 : self.pattern.index(",}", self.at)])
            for _ in range(count - 1):
                self.at = start
                last = self._item()
                found = self._joined(found, last)
            self.at = self.pattern.index("}", end) + 1
            if count > 1:
                self._joined(last, last)
            else:
                self._joined(found, found)
        elif self._next() in ("?", "*", "+"):
            sign = self._taken()
            if sign != "?":
                self._joined(found, found)
            found = Part(found.first, found.last, found.empty or sign != "+")
        return found

    def _item(self) -> Part:
        if self._next() == "(":
            self._taken()
            found = self._choice()
            self._taken()
            return found
        if self._next() == "[":
            self._taken()
            chars: set[int] = set()
            while self._next() != "]":
                low = high = self._char()
                if self._next() == "-" and self.pattern[self.at + 1] != "]":
                    self._taken()
                    high = self._char()
                chars |= set(range(low, high + 1))
            self._taken()
        else:
            chars = {self._char()}
        if self.any_case:
            chars |= {ord(chr(x).swapcase()) for x in chars if chr(x).isascii() and chr(x).isalpha()}
        self.accepted.append(frozenset(chars))
        self.after.append(0)
        own = 1 << (len(self.after) - 1)
        return Part(own, own, False)

    def _char(self) -> int:
        char = self._taken()
        if char == "\\":
            char = self._taken()
            if char == "x":
                return int(self._taken(2), 16)
        return ord(char)


def bits(mask: int) -> list[int]:
    """Places of the ones in a mask."""
    return [k for k in range(mask.bit_length()) if mask >> k & 1]


@dataclass
class Automaton:
    """``moves[state * width + kind of byte]`` is the next state times ``width``; ``marks`` has the rules that a state marks."""

    kinds: np.ndarray
    width: int
    moves: np.ndarray
    marks: np.ndarray


def _merged(moves: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States that mark the same and move alike become one; the first state stays the first."""
    _, groups = np.unique(marks, return_inverse=True)
    count = 0
    while groups.max() + 1 > count:
        count = groups.max() + 1
        _, groups = np.unique(np.column_stack([groups, groups[moves]]), axis=0, return_inverse=True)
    _, firsts = np.unique(groups, return_index=True)
    order = np.argsort(firsts)
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(len(order))
    return number[groups[moves[firsts[order]]]], marks[firsts[order]]


def compile_rules(rules: list[Positions], backwards: bool) -> Automaton:
    """One automaton for all rules.

    Read forwards it follows matches that begin with the first byte, and marks where they may end. Read
    ``backwards``, from the end of a text, it marks every byte with which a match begins.
    """
    accepted = [chars for rule in rules for chars in rule.accepted]
    offsets = np.cumsum([0, *(len(rule.after) for rule in rules)]).tolist()
    after = [mask << offset for rule, offset in zip(rules, offsets, strict=False) for mask in rule.after]
    first = [rule.first << offset for rule, offset in zip(rules, offsets, strict=False)]
    last = [rule.last << offset for rule, offset in zip(rules, offsets, strict=False)]
    if backwards:
        before = [0] * len(after)
        for k, mask in enumerate(after):
            for follower in bits(mask):
                before[follower] |= 1 << k
        after, first, last = before, last, first
    begin = sum(first)

    masks = [sum(1 << k for k, chars in enumerate(accepted) if byte in chars) for byte in range(256)]
    masks[BREAK] = 0
    different = sorted(set(masks))
    kinds = np.array([different.index(x) for x in masks], dtype=np.uint8)
    number, states, moves = {(0, True): 0}, [(0, True)], []
    for state, fresh in states:
        reached = 0
        for k in bits(state):
            reached |= after[k]
        if fresh or backwards:
            reached |= begin
        row = []
        for mask in different:
            target = (reached & mask, backwards)
            if target not in number:
                number[target] = len(states)
                states.append(target)
            row.append(number[target])
        moves.append(row)
    marks = np.array([sum(1 << k for k, end in enumerate(last) if state & end) for state, _ in states], dtype=np.int64)
    table, marks = _merged(np.array(moves), marks)
    return Automaton(kinds, len(different), (table * len(different)).astype(np.int32).ravel(), marks)


#: Bytes that one lane reads.
LANE = 512


def states_after(automaton: Automaton, data: np.ndarray) -> np.ndarray:
    """The state after each byte.

    The bytes are cut into lanes that are read side by side, each from the first state. Where the lane
    before ends in another state, a lane is read again from there, until it meets the states it had.
    """
    lanes = max(1, -(-len(data) // LANE))
    kinds = np.full(lanes * LANE, automaton.kinds[BREAK], dtype=np.int32)
    kinds[: len(data)] = automaton.kinds[data]
    kinds = np.ascontiguousarray(kinds.reshape(lanes, LANE).T)
    found = np.empty((LANE, lanes), dtype=np.int32)
    state = np.zeros(lanes, dtype=np.int32)
    for k in range(LANE):
        state = automaton.moves[state + kinds[k]]
        found[k] = state
    begun = np.zeros(lanes, dtype=np.int32)
    while True:
        given = np.concatenate([begun[:1], found[-1, :-1]])
        stale = np.flatnonzero(given != begun)
        if not len(stale):
            return found.T.ravel()[: len(data)] // automaton.width
        begun = given
        state = given[stale]
        for k in range(LANE):
            state = automaton.moves[state + kinds[k, stale]]
            new = state != found[k, stale]
            if not new.all():
                stale, state = stale[new], state[new]
                if not len(stale):
                    break
            found[k, stale] = state
