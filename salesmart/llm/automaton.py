"""Several regular expressions as one deterministic automaton that reads each byte once."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from re import _constants as op
from re import _parser

import numpy as np

_ALL = (1 << 256) - 1
#: A match that has not begun yet.
_START = frozenset([-1])


@dataclass
class Pattern:
    """A regular expression as places, each of which takes one byte, and the places that may follow each one.

    Groups, alternatives, repeats, byte classes and `(?i:...)` are known; anchors, references and
    classes such as `\\d` aren't.
    """

    text: str
    takes: list[int] = field(default_factory=list)
    after: dict[int, set[int]] = field(default_factory=dict)

    def __post_init__(self):
        skippable, first, self.last = self._sequence(_parser.parse(self.text.encode()), False)
        if skippable:
            raise ValueError(f"matches an empty text: {self.text}")
        self.after[-1] = first

    def _sequence(self, nodes, ignore_case: bool) -> tuple[bool, set[int], set[int]]:
        """Whether the nodes can match nothing, and the places they can begin and end with."""
        skippable, first, last = True, set(), set()
        for node in nodes:
            can_skip, begin, end = self._node(*node, ignore_case)
            for place in last:
                self.after[place] |= begin
            first |= begin if skippable else set()
            last = last | end if can_skip else end
            skippable = skippable and can_skip
        return skippable, first, last

    def _node(self, kind, value, ignore_case: bool) -> tuple[bool, set[int], set[int]]:
        if kind is op.SUBPATTERN:
            _, added, _, nodes = value
            return self._sequence(nodes, ignore_case or bool(added & 2))
        if kind is op.BRANCH:
            parts = [self._sequence(nodes, ignore_case) for nodes in value[1]]
            return any(p[0] for p in parts), set().union(*(p[1] for p in parts)), set().union(*(p[2] for p in parts))
        if kind is op.MAX_REPEAT:
            return self._repeat(*value, ignore_case)
        place = len(self.takes)
        self.takes.append(_byte_set(kind, value, ignore_case))
        self.after[place] = set()
        return False, {place}, {place}

    def _repeat(self, least: int, most: int, nodes, ignore_case: bool) -> tuple[bool, set[int], set[int]]:
        endless = most is op.MAXREPEAT
        copies = max(least, 1) if endless else most
        parts = [self._sequence(nodes, ignore_case) for _ in range(copies)]
        if endless:
            for place in parts[-1][2]:
                self.after[place] |= parts[-1][1]
        skippable, first, last = True, set(), set()
        for i, (can_skip, begin, end) in enumerate(parts):
            can_skip = can_skip or i >= least
            for place in last:
                self.after[place] |= begin
            first |= begin if skippable else set()
            last = last | end if can_skip else end
            skippable = skippable and can_skip
        return skippable, first, last

    def step(self, places: frozenset[int], byte: int) -> frozenset[int]:
        return frozenset(q for p in places for q in self.after[p] if self.takes[q] >> byte & 1)

    def start_of(self, data: bytes, end: int, begin: int) -> int:
        """The first place, from `begin` on, at which a match that ends at `end` can start."""
        places, found = self.last, end
        for at in range(end - 1, begin - 1, -1):
            places = {p for p in places if self.takes[p] >> data[at] & 1}
            if not places:
                break
            if places & self.after[-1]:
                found = at
            places = {p for p, following in self.after.items() if following & places}
        return found


def _byte_set(kind, value, ignore_case: bool) -> int:
    """The bytes that a literal or class takes, as a bit for each."""
    if kind is op.LITERAL:
        bits = 1 << value
    elif kind is op.NOT_LITERAL:
        bits = _ALL ^ 1 << value
    elif kind is op.RANGE:
        bits = (1 << value[1] + 1) - (1 << value[0])
    elif kind is op.IN:
        negated = value[0][0] is op.NEGATE
        bits = 0
        for part in value[negated:]:
            bits |= _byte_set(*part, ignore_case)
        return bits ^ _ALL if negated else bits
    else:
        raise ValueError(f"not supported in a rule: {kind}")
    if ignore_case:
        for upper in range(65, 91):
            if bits >> upper & 1 or bits >> upper + 32 & 1:
                bits |= 1 << upper | 1 << upper + 32
    return bits


class Automaton:
    """Finds the leftmost, longest, non-overlapping matches of every pattern in one pass over the bytes.

    The states come from a subset construction over all patterns together and are then minimised.
    `table[state, byte]` is the next state. Bit `i` of `open[state]` says that the bytes read so far end
    in a match of pattern `i`. A match must stay one for as long as it can go on (as `key=[a-z]+` does and `a(bc)*`
    doesn't), for then its end is known without going back. Other patterns raise a ValueError.
    """

    def __init__(self, patterns: list[str]):
        self.patterns = [Pattern(p) for p in patterns]
        sets = sorted({t for p in self.patterns for t in p.takes})
        kinds: dict[tuple, int] = {}
        kind_of = [kinds.setdefault(tuple(s >> byte & 1 for s in sets), len(kinds)) for byte in range(256)]
        samples = [kind_of.index(k) for k in range(len(kinds))]

        begin = tuple((False, ()) for _ in self.patterns)
        numbers, rows, waiting = {begin: 0}, [], [begin]
        steps: dict[tuple, tuple] = {}
        for state in waiting:
            row = []
            for byte in samples:
                following = []
                for i, part in enumerate(state):
                    if (i, part, byte) not in steps:
                        steps[i, part, byte] = _next(self.patterns[i], *part, byte)
                    following.append(steps[i, part, byte])
                following = tuple(following)
                if following not in numbers:
                    numbers[following] = len(numbers)
                    waiting.append(following)
                row.append(numbers[following])
            rows.append(row)
        table = np.array(rows)
        opened = np.array([sum(1 << i for i, (matching, _) in enumerate(state) if matching) for state in waiting])

        same = np.unique(opened, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([same, same[table]]), axis=0, return_inverse=True)[1].reshape(-1)
            if finer.max() == same.max():
                break
            same = finer
        _, kept = np.unique(same, return_index=True)
        self.first = int(same[0])
        self.table = same[table[kept]][:, kind_of]
        self.open = opened[kept]

    @cached_property
    def begin(self) -> list:
        """The first state as a list of the states that follow each byte; its last entry says which matches are open."""
        states = [[] for _ in self.open]
        for state, row, opened in zip(states, self.table.tolist(), self.open.tolist()):
            state.extend([states[i] for i in row])
            state.append(opened)
        return states[self.first]


def _next(pattern: Pattern, matching: bool, groups: tuple, byte: int) -> tuple[bool, tuple]:
    """A pattern's part of the next state: whether a match is open, and the places of matches by their start, oldest first."""
    if matching:
        longer = pattern.step(groups[0], byte)
        if longer:
            if not longer & pattern.last:
                raise ValueError(f"a match must stay one while it goes on: {pattern.text}")
            return True, (longer,)
        groups = ()
    taken, following = set(), []
    for group in (*groups, _START):
        reached = pattern.step(group, byte) - taken
        if reached & pattern.last:
            if following or matching:
                raise ValueError(f"a match can end before it is known where it starts: {pattern.text}")
            return True, (reached,)
        if reached:
            following.append(reached)
            taken |= reached
    return False, tuple(following)
