"""Conversation repair against all possible edits. The chats here are made up and damaged on purpose."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from salesmart.llm.conversations import digests, find_repairs, parse, repair

WHOLE = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def all_edits(kinds: str):
    """Every way to edit the turns that leaves a whole conversation: cost, letters and roles (None for deleted turns)."""
    choices = []
    for kind in kinds:
        more = 3 if kind.isupper() else 0
        kept = [] if kind == "-" else [(more, "K", kind.lower())] + [(3 + more, "R", r) for r in "ua"]
        choices.append([*kept, (4, "D", "")])
    between = [[(3 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]] * (len(kinds) + 1)
    steps = [x for pair in zip(between, choices) for x in pair] + between[-1:]
    for way in itertools.product(*steps):
        if WHOLE.fullmatch("".join(x[2] for x in way)):
            yield sum(x[0] for x in way), "".join(x[1] for x in way)


def test_cheapest_edits_of_short_conversations():
    for n in range(4):
        for kinds in itertools.product("suaxUA-", repeat=n):
            cell = parse("".join(kinds))
            assert min(x for x in (cell[0], cell[3]) if x) == min(all_edits("".join(kinds))), kinds


def conversation_rows() -> list[tuple]:
    rng = random.Random(3)
    texts = ["Yes.", "No!", "cut", " \n", "", None, "Why? ", "Ünd."]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]),
             rng.choice(texts)) for c in (1, 2, 3, 4, None) for _ in range(rng.randrange(1, 12))]
    return [*rows, *rows[:3], *((9, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(301))]


def test_conversations_of_a_table(spark):
    rows, want = conversation_rows(), {}
    for id in {r[0] for r in rows}:
        turns = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == id]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).digest()))
        seen, faults, kinds = set(), [], ""
        for _, role, text in turns:
            bare = text.rstrip(" \t\n\x0b\f\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults.append(fault)
            kind = role[:1] if role[:1] in ("s", "u", "a") else "x"
            kinds += "-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind
        numbers = {t for t, _, _ in turns if t is not None}
        cost, audit = min(x for x in (parse(kinds)[0], parse(kinds)[3]) if x)
        left, before, edited = iter(turns), "", []
        for edit in audit:
            _, role, text = (None, "", "") if edit == "I" else next(left)
            if edit != "D":
                edited.append((role if edit == "K" else ROLES["a" if before == "u" else "u"], text))
                before = edited[-1][0][:1]
        assert WHOLE.fullmatch("".join(r[:1] for r, _ in edited))
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        want[id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                    illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in edited).encode()).hexdigest())
    turns = spark.createDataFrame([(*r, "old") for r in rows], "conv_id long, turn int, role string, text string, digest string").repartition(4)
    found = find_repairs(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    sums = {r["conv_id"]: r["sha256"] for r in digests(repair(turns, found)).collect()}
    assert {c: (*x, sums.get(c, hashlib.sha256().hexdigest())) for c, x in got.items()} == want
    assert want[9][5:7] == (3, "K" * 301 + "I")
    empty = turns.limit(0)
    assert find_repairs(empty).count() == 0 and repair(empty, find_repairs(empty)).count() == 0
