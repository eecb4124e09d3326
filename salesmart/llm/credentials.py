"""Finding passwords, keys and tokens that were left in texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.automaton import Automaton
from salesmart.llm.columns import add_columns

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one group of it (0: of the whole match)."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add `secrets`, the places of all secrets in each whole text, by start and then by rule.

    A place is its rule's `kind` with `start` and `end` in characters, the end not included. Each rule takes its leftmost, longest
    matches that don't overlap, and then leaves out those that are too short; matches of different rules may overlap.
    All rules are compiled into one automaton, so a text's bytes are read once however many rules there are.
    Null and empty texts have no secrets. A column named `secrets` is replaced.
    """
    automaton = Automaton([r.pattern for r in rules])
    shared = documents.sparkSession.sparkContext.broadcast(automaton)

    def find(column: pa.Array) -> list:
        scan = Scanner(shared.value, rules)
        return [pa.array([scan(x) if x else [] for x in column.cast(pa.large_binary()).to_pylist()], _SPANS)]

    return add_columns(documents, "secrets array<struct<kind string, start long, end long>>", find, text)


class Scanner:
    """The rules over one text's UTF-8 bytes."""

    def __init__(self, automaton: Automaton, rules: tuple[Rule, ...]):
        self.patterns = automaton.patterns
        self.begin = automaton.begin
        self.rules = [(r, re.compile(r.pattern.encode())) for r in rules]

    def __call__(self, data: bytes) -> list[tuple[str, int, int]]:
        ends = self._ends(data)
        if not ends:
            return []
        found, done = [], [0] * len(self.rules)
        for i, end in ends:
            start = self.patterns[i].start_of(data, end, done[i])
            done[i] = end
            rule, pattern = self.rules[i]
            if len(pattern.fullmatch(data, start, end)[rule.group].decode(errors="replace")) >= rule.least:
                found.append((start, i, end))
        if not found:
            return []
        characters = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
        return [(self.rules[i][0].kind, int(characters[start]), int(characters[end])) for start, i, end in sorted(found)]

    def _ends(self, data: bytes) -> list[tuple[int, int]]:
        """The rule and end of each match, in the order of their ends."""
        ends, state, before = [], self.begin, 0
        for at, byte in enumerate(data):
            state = state[byte]
            if state[256] != before:
                ends += [(i, at) for i in _bits(before & ~state[256])]
                before = state[256]
        return ends + [(i, len(data)) for i in _bits(before)]


def _bits(number: int) -> list[int]:
    return [i for i in range(number.bit_length()) if number >> i & 1]
