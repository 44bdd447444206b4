"""Regular expressions of several rules, compiled into one table that reads each byte once.

Positions of all patterns form a nondeterministic automaton; the sets of positions that can
be live together become the states of a deterministic one, and states that no input tells
apart are merged.  Bytes that all patterns treat alike share a column of the table.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as parser
from collections.abc import Iterator
from functools import cached_property

import numpy as np

# Bytes read at once, side by side in lanes of at least so many.
_CHUNK = 4_000_000
_LANES = 4096
_LEAST_LANE = 256

_CLASSES = {sre.CATEGORY_DIGIT: b"0123456789", sre.CATEGORY_SPACE: b" \t\n\r\f\v"}


class _Positions:
    """A nondeterministic automaton over bytes, with free steps."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.free: list[list[int]] = []
        self.steps: list[tuple[int, frozenset[int], int]] = []

    def new(self, *after: int) -> int:
        self.free.append([])
        for position in after:
            self.free[position].append(len(self.free) - 1)
        return len(self.free) - 1

    def read(self, at: int, letters: set[int], fold: bool) -> int:
        if fold:
            letters = letters | {ord(c) for b in letters if b < 128 for c in (chr(b).lower(), chr(b).upper())}
        self.steps.append((at, frozenset(letters - {0}), end := self.new()))
        return end

    def add(self, pattern, at: int, fold: bool) -> int:
        """Lay out a parsed pattern from position ``at``; the position where it ends."""
        for kind, value in reversed(pattern) if self.backward else pattern:
            if kind is sre.LITERAL:
                at = self.read(at, {value}, fold)
            elif kind is sre.NOT_LITERAL:
                at = self.read(at, set(range(256)) - {value}, fold)
            elif kind is sre.ANY:
                at = self.read(at, set(range(256)) - {10}, fold)
            elif kind is sre.IN:
                at = self.read(at, _letters(value), fold)
            elif kind is sre.SUBPATTERN:
                at = self.add(value[3], at, fold or bool(value[1] & sre.SRE_FLAG_IGNORECASE))
            elif kind is sre.BRANCH:
                at = self.new(*[self.add(way, at, fold) for way in value[1]])
            elif kind is sre.MAX_REPEAT:
                at = self._repeat(*value, at, fold)
            else:
                raise ValueError(f"{kind} has no counterpart in an automaton")
        return at

    def _repeat(self, least: int, most: int, pattern, at: int, fold: bool) -> int:
        for _ in range(least):
            at = self.add(pattern, at, fold)
        if most is sre.MAXREPEAT:
            hub = self.new(at)
            self.free[self.add(pattern, hub, fold)].append(hub)
            return hub
        ends = [at]
        for _ in range(most - least):
            ends.append(at := self.add(pattern, at, fold))
        return self.new(*ends)

    def closure(self, position: int) -> int:
        """Everything that free steps reach, as bits."""
        reached, open_ = 0, [position]
        while open_:
            position = open_.pop()
            if not reached >> position & 1:
                reached |= 1 << position
                open_ += self.free[position]
        return reached


def _letters(members) -> set[int]:
    """The bytes of a character class."""
    found: set[int] = set()
    for kind, value in members:
        if kind is sre.LITERAL:
            found.add(value)
        elif kind is sre.RANGE:
            found |= set(range(value[0], min(value[1], 255) + 1))
        elif kind is sre.CATEGORY:
            found |= set(_CLASSES[value])
    return set(range(256)) - found if members[0][0] is sre.NEGATE else found


def _bits(number: int) -> Iterator[int]:
    while number:
        low = number & -number
        yield low.bit_length() - 1
        number ^= low


class Automaton:
    """Which of ``patterns`` end at each byte, as bits; with ``backward``, which start there.

    With ``anywhere`` a match may begin at any byte, otherwise only at the first one read.
    Patterns are those of ``re`` without look-around, back references and lazy or possessive
    repeats.  They see characters up to U+00FF as one byte each; a zero byte matches nothing.
    """

    def __init__(self, patterns: list[str], backward: bool = False, anywhere: bool = True):
        self.backward = backward
        positions = _Positions(backward)
        start = positions.new()
        ends = [positions.add(parser.parse(p), positions.new(start), fold=False) for p in patterns]
        sets = sorted({s for _, s, _ in positions.steps}, key=sorted)
        member = np.array([[b in s for s in sets] for b in range(256)]).reshape(256, -1)
        kinds, self.classes = np.unique(member, axis=0, return_inverse=True)
        closures = [positions.closure(p) for p in range(len(positions.free))]
        steps: list[dict[int, int]] = [{} for _ in kinds]
        for at, letters, to in positions.steps:
            for kind in np.flatnonzero(kinds[:, sets.index(letters)]):
                steps[kind][at] = steps[kind].get(at, 0) | closures[to]
        reading = sum(1 << p for p in {at for at, _, _ in positions.steps})
        final = sum(1 << p for p in ends)
        first = closures[start]
        number = {first & (reading | final): 0}
        table = []
        for state in (order := list(number)):
            row = []
            for step in steps:
                after = first if anywhere else 0
                for position in _bits(state & reading):
                    after |= step.get(position, 0)
                after &= reading | final
                if after not in number:
                    number[after] = len(number)
                    order.append(after)
                row.append(number[after])
            table.append(row)
        accepts = [sum(1 << i for i, end in enumerate(ends) if state >> end & 1) for state in order]
        self._minimise(np.array(table), np.array(accepts))

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        """Merge states by what they accept, then split them while their successors differ."""
        groups = np.unique(accepts, return_inverse=True)[1]
        while True:
            _, one, finer = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_index=True, return_inverse=True)
            if finer.max() == groups.max():
                break
            groups = finer.ravel()
        finer = finer.ravel()
        self.width = table.shape[1]
        self.accepts, self.first = accepts[one], int(finer[0])
        # States are kept as the place of their row, so that a step is one addition and one look-up.
        self.table = (finer[table[one]] * self.width).astype(np.int32).ravel()

    def hits(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of bytes where patterns end (or start), ascending, and the bits of these patterns."""
        found, state = [], self.first * self.width
        size = len(data)
        for at in range(0, size, _CHUNK):
            some = data[max(0, size - at - _CHUNK):size - at] if self.backward else data[at:at + _CHUNK]
            letters = np.frombuffer(some, np.uint8)
            states = self._states(self.classes[letters[::-1] if self.backward else letters].astype(np.int32), state)
            state = int(states[-1])
            accepted = self.accepts[states // self.width]
            places = np.flatnonzero(accepted)
            found.append((size - 1 - at - places if self.backward else at + places, accepted[places]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        offsets, bits = (np.concatenate(x) for x in zip(*found, strict=True))
        return (offsets[::-1], bits[::-1]) if self.backward else (offsets, bits)

    def _states(self, letters: np.ndarray, state: int) -> np.ndarray:
        """The state after each letter.  Lanes start as if at the beginning, then the first steps
        of each are read again from where the lane before it ended, until both ways agree."""
        long = max(_LEAST_LANE, -(-len(letters) // _LANES))
        lanes = np.zeros((-(-len(letters) // long), long), np.int32)
        lanes.ravel()[:len(letters)] = letters
        steps = np.ascontiguousarray(lanes.T)
        states = np.empty_like(steps)
        now = np.full(len(lanes), self.first * self.width, np.int32)
        for i in range(long):
            now = states[i] = self.table[now + steps[i]]
        before = np.append(state, states[-1, :-1])
        open_ = np.flatnonzero(before != self.first * self.width)
        while len(open_):
            now = before[open_]
            for i in range(long):
                now = self.table[now + steps[i, open_]]
                differs = states[i, open_] != now
                open_, now = open_[differs], now[differs]
                if not len(open_):
                    break
                states[i, open_] = now
            # Lanes that differ to their end change where the next one begins.
            open_ = open_[open_ < len(before) - 1] + 1
            before[open_] = states[-1, open_ - 1]
        return states.T.ravel()[:len(letters)]

    def longest(self, data: bytes, start: int) -> int:
        """Where the longest match that begins at ``start`` ends, or -1; for one read from its first byte."""
        table, kinds, ends = self._plain
        state, end = self.first * self.width, -1
        for at in range(start, len(data)):
            state = table[state + kinds[data[at]]]
            if ends[state] is None:
                break
            if ends[state]:
                end = at + 1
        return end

    @cached_property
    def _plain(self) -> tuple[list[int], list[int], dict[int, bool | None]]:
        """The table and the classes as lists, and whether each state accepts; None if none can follow."""
        rows = self.table.reshape(-1, self.width)
        ends = {i * self.width: None if not accepted and (row == i * self.width).all() else bool(accepted)
                for i, (row, accepted) in enumerate(zip(rows, self.accepts, strict=True))}
        return self.table.tolist(), self.classes.tolist(), ends
