"""The secret scan against plain regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from salesmart.llm.automaton import Automaton
from salesmart.llm.credentials import RULES, Rule, Scanner, find_secrets

PLAIN = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
PARTS = ["token", "secret", "passwd", "pass", "word", "api", "_", "key", "=", ":", " ", '"', "'", "AKIA", "AKI", "abc", "0123456789",
         "ABCDEF", "deadbeef", "é", "漢", ".", "toKEN", "xxx", "-", "\n", "\U0001f511"]


def plain(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(PLAIN)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_all_rules_in_one_pass_find_what_each_finds_alone():
    rng, rules = random.Random(2), RULES[:3]
    scan, found = Scanner(Automaton([r.pattern for r in rules]), rules), 0
    for _ in range(20_000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(16)))
        assert scan(text.encode()) == plain(text), text
        found += len(plain(text))
    assert found > 1000


def test_further_kinds():
    texts = {"private_key": "-----BEGIN RSA PRIVATE KEY-----", "github": "ghp_" + "aB3" * 12, "slack": "xoxb-" + "12-ab" * 4,
             "google": "AIza" + "Sy_" * 12, "web_token": "eyJh.".replace(".", "b" * 9 + ".") + "eyJzd." + "Q" * 24}
    scan = Scanner(Automaton([r.pattern for r in RULES]), RULES)
    for kind, text in texts.items():
        assert (kind, 4, 4 + len(text)) in scan(f"é a {text} b".encode()), kind
        assert kind not in {x[0] for x in scan(text[:12].encode())}


def test_secrets_of_a_table(spark):
    long = "word " * 1_000_000 + "token: abcdefghijklmn"
    rows = [(1, None), (2, ""), (3, long), (3, "é passwd='abcdefabcdef0123' x"), (None, "secret=short")]
    documents = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, secrets string")
    got = [(r["doc_id"], [tuple(s) for s in r["secrets"]]) for r in find_secrets(documents).collect()]
    assert sorted(got, key=str) == sorted([(i, plain(t or "")) for i, t in rows], key=str)
    assert find_secrets(documents.limit(0)).count() == 0


@pytest.mark.parametrize("pattern", ["a*", "ab(cd)*", "abcd|bc", r"a\d", "^a"])
def test_rules_that_need_going_back_are_refused(pattern):
    with pytest.raises(ValueError):
        Automaton([Rule("x", pattern).pattern])
