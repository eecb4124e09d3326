"""Repairing the order of turns in conversations at the least cost.

A whole conversation is an optional system turn and then pairs of a user's and an assistant's turn, at least one;
or it has no turns. What a stretch of turns can do to a conversation is written as a grammar in Chomsky normal form. Its
symbols `(p, q)` stand for stretches that find the conversation in state `p` and leave it in state `q`:

    (p, r) -> (p, q) (q, r)        two stretches, one after the other
    (p, q) -> turn                 kept, given another role, or deleted (then p = q)
    (p, q) -> nothing              inserted turns

A cell holds the cheapest edits for each symbol over one stretch. As the first rule may cut a stretch anywhere,
the cells of longer stretches come from those of their halves, and parts of one conversation can be parsed by different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import pieces

SPACE = " \t\n\x0b\f\r"
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_LEADS_TO = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
CHANGE_ROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: Turns of a stretch whose cell is remembered.
SHORT = 8

#: Cheapest cost and edits by state before and after, in the order of `STATES`; None where no edits lead there.
Cell = tuple[tuple[int, str] | None, ...]


def _joined(one: Cell, two: Cell) -> Cell:
    """The cell of two neighbouring stretches."""
    return tuple(
        min(((a[0] + b[0], a[1] + b[1]) for q in STATES if (a := one[4 * p + q]) and (b := two[4 * q + r])), default=None)
        for p in STATES for r in STATES)


def _inserted() -> Cell:
    """The cell of a stretch without turns: what insertions alone can do, any number of them."""
    best = {(p, p): (0, "") for p in STATES}
    for _ in STATES:
        for (p, q), (cost, edits) in list(best.items()):
            for (before, role), after in _LEADS_TO.items():
                if before == q and role != "s":
                    best[p, after] = min(best.get((p, after), (cost + INSERT, edits + "I")), (cost + INSERT, edits + "I"))
    return tuple(best.get((p, q)) for p in STATES for q in STATES)


_NOTHING = _inserted()


def _turn(kind: str) -> Cell:
    """The cell of one turn: its role's initial, upper case if its text is cut short, or `-` if it must go."""
    best = {(p, p): (DELETE, "D") for p in STATES}
    if kind != "-":
        more = CUT_SHORT if kind.isupper() else 0
        for (p, role), q in _LEADS_TO.items():
            if role != "s":
                best[p, q] = (CHANGE_ROLE + more, "R")
            if role == kind.lower():
                best[p, q] = (more, "K")
    return _joined(_joined(_NOTHING, tuple(best.get((p, q)) for p in STATES for q in STATES)), _NOTHING)


@lru_cache(maxsize=50_000)
def _short(kinds: str) -> Cell:
    if len(kinds) < 2:
        return _turn(kinds) if kinds else _NOTHING
    return _joined(_short(kinds[: len(kinds) // 2]), _short(kinds[len(kinds) // 2 :]))


def parse(kinds: str) -> Cell:
    """The cell of any number of turns, from short stretches to long ones."""
    cells = [_short(kinds[i : i + SHORT]) for i in range(0, len(kinds), SHORT)] or [_NOTHING]
    while len(cells) > 1:
        cells = [_joined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


_COUNTS = ("turns", "blank", "duplicate", "truncated", "illegal", "numbers", "low", "high")
_PART = ", ".join(f"{n} long" for n in _COUNTS) + ", first string, last string, cell array<struct<cost long, edits string>>"


def find_repairs(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """For each conversation its faults, and the cheapest edits that make it a whole one.

    Turns are taken by number, nulls first; those with equal numbers by role and then by a digest of their text. A null role or text
    counts as one space. Columns: the id, `gaps` (numbers missing between the least and the greatest), `blank`, `duplicate` (role and
    text stood earlier) and `truncated` turns (the last character ends no sentence; each turn counts for its first fault only),
    `illegal` (neighbours that may not follow each other), `cost`, and `audit`, one letter for each edit in order.

    K keeps a turn for nothing, R makes it a user's or an assistant's turn (3), D deletes it (4) and I inserts an empty one (3).
    Blank and duplicate turns must go; a truncated one that stays costs 3 more. Of equally cheap edits the least string counts.

    A long conversation is divided among tasks by turn number, and texts don't leave the tasks that read them. Rows without an id form a
    conversation of their own. A table without rows has no conversations.
    """
    bare = F.rtrim("text", F.lit(SPACE))
    rows = _filled(turns, id, turn, role, text).select(
        "id", "turn", "role", "digest",
        F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn")) > 1
    judged = rows.select("id", "turn", "role", "digest", F.when(earlier & ~F.col("fault").eqNullSafe("blank"), "duplicate")
                         .otherwise(F.col("fault")).alias("fault"))
    ordered = judged.repartitionByRange("id", "turn").sortWithinPartitions("id", "turn", "role", "digest")
    parts = ordered.select("id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault").mapInArrow(
        _parse_parts, f"id {rows.schema['id'].dataType.simpleString()}, place int, {_PART}")
    together = parts.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", *_COUNTS, "first", "last", "cell"))).alias("parts"))
    result = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return together.mapInArrow(_join_parts, f"id {rows.schema['id'].dataType.simpleString()}, {result}").withColumnRenamed("id", id)


def _filled(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    filled = turns.select(F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
                          F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    return filled.withColumn("digest", F.unhex(F.md5("text")))


def _illegal(one: str, two: str) -> bool:
    return one + two not in ("su", "ua", "au")


def _parse_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation that this task has turns of: counts, turns at its ends, and the cell of the whole stretch."""
    place, now, part, kinds, rows = TaskContext.get().partitionId(), None, None, [], []

    def finished() -> dict:
        cell = [x and {"cost": x[0], "edits": x[1]} for x in parse("".join(kinds))]
        return part | {"place": place, "cell": cell}

    schema = None
    for batch in batches:
        schema = schema or pa.schema([("id", batch.schema.field(0).type), ("place", pa.int32()), *_part_fields()])
        for id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if part is None or id != now:
                if part:
                    rows.append(finished())
                now, kinds = id, []
                part = {"id": id, "turns": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "numbers": 0,
                        "low": turn, "high": None, "first": initial, "last": None}
            if part["turns"]:
                part["illegal"] += _illegal(part["last"], initial)
            if turn is not None and turn != part["high"]:
                part["numbers"] += 1
                part["low"] = turn if part["low"] is None else part["low"]
                part["high"] = turn
            part["turns"] += 1
            part["last"] = initial
            if fault:
                part[fault] += 1
            known = initial if initial in ("s", "u", "a") else "x"
            kinds.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
        if len(rows) > 1000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
    if part:
        yield pa.RecordBatch.from_pylist([*rows, finished()], schema)


def _part_fields() -> list[pa.Field]:
    counts = [pa.field(n, pa.int64()) for n in _COUNTS]
    cell = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())]))
    return [*counts, pa.field("first", pa.string()), pa.field("last", pa.string()), pa.field("cell", cell)]


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The result of each conversation from its parts, of which there is one for each task that had turns of it."""
    for batch in batches:
        rows = []
        for id, parts in zip(batch.column(0), batch.column(1)):
            parts = parts.as_py()
            cell = tuple(x and (x["cost"], x["edits"]) for x in parts[0]["cell"])
            for part in parts[1:]:
                cell = _joined(cell, tuple(x and (x["cost"], x["edits"]) for x in part["cell"]))
            cost, audit = min(x for x in (cell[START], cell[ASSISTANT]) if x)
            lows, highs = ([p[k] for p in parts if p[k] is not None] for k in ("low", "high"))
            row = {k: sum(p[k] for p in parts) for k in ("blank", "duplicate", "truncated", "illegal")}
            row["illegal"] += sum(_illegal(a["last"], b["first"]) for a, b in zip(parts, parts[1:]))
            row["gaps"] = max(highs) - min(lows) + 1 - sum(p["numbers"] for p in parts) if lows else 0
            rows.append(row | {"id": id.as_py(), "cost": cost, "audit": audit})
        counts = [pa.field(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([batch.schema.field(0), *counts, pa.field("audit", pa.string())]))


def repair(turns: DataFrame, repairs: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The turns with the edits of `find_repairs` applied: the id, `place` (from 0), `role` and `text`.

    Each conversation's turns lie in one partition, one after another and in order. They are edited as they
    pass, so a task holds a few of them at a time.
    """
    rows = _filled(turns, id, turn, role, text).select(
        "id", F.lit(1).alias("kind"), "turn", "role", "digest", "text")
    edits = repairs.select(F.col(id).alias("id"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                           F.lit("").alias("role"), F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"))
    ordered = rows.unionByName(edits).repartition("id").sortWithinPartitions("id", "kind", "turn", "role", "digest")
    return ordered.select("id", "kind", "role", "text").mapInArrow(
        _edit, f"id {rows.schema['id'].dataType.simpleString()}, place long, role string, text string").withColumnRenamed("id", id)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id, audit, at, place, before = None, "", 0, 0, ""
    for batch in pieces(batches, 3):
        edited = []

        def add(role: str, text: str) -> None:
            nonlocal place, before
            edited.append({"id": id, "place": place, "role": role, "text": text})
            place, before = place + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                add("assistant" if before == "u" else "user", "")
                at += 1

        for row_id, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == 0:
                id, audit, at, place, before = row_id, text, 0, 0, ""
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    add(role if edit == "K" else "assistant" if before == "u" else "user", text)
            insert()
        schema = pa.schema([batch.schema.field(0), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        yield pa.RecordBatch.from_pylist(edited, schema)


def digests(repaired: DataFrame, id: str = "conv_id") -> DataFrame:
    """The id and `sha256` of each conversation that `repair` returned: its turns as `role:text`, joined by newlines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, schema = None, None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("sha256", pa.string())])
            rows = []
            for row_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        rows.append({id: now, "sha256": digest.hexdigest()})
                    now, digest = row_id, sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(rows, schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{id: now, "sha256": digest.hexdigest()}], schema)

    kind = repaired.schema[id].dataType.simpleString()
    return repaired.select(id, "place", "role", "text").mapInArrow(run, f"`{id}` {kind}, sha256 string")
