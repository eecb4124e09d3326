"""Phrase mining against counting all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from salesmart.llm import phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def all_phrases(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= 50 * count[p[i : i + n]]}
        ranked = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


@pytest.mark.parametrize(("least", "longest", "top", "bits"), [(3, 3, 2000, 26), (2, 4, 15, 6)])
def test_phrases_of_each_language(spark, monkeypatch, least, longest, top, bits):
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    rng = random.Random(8)
    words = "New york City the of ça 漢字 a-b ab".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(60))) for _ in range(30)]
    rows = [(i % 25, t, ("en", "fr", None)[i % 3]) for i, t in enumerate([*texts, None, "", " .,", "one", "new york " * 300])]
    rows += [*rows[:4], (None, texts[5], "en"), (None, texts[5], "en")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, phrase int").repartition(3)
    got = phrases.find_phrases(documents, least=least, longest=longest, top=top)
    assert sorted(map(tuple, got.collect())) == all_phrases(rows, least, longest, top)
    assert phrases.find_phrases(documents.limit(0)).count() == 0


def test_phrases_are_built_where_they_were_counted():
    texts = ["one two three", "", "New  York. so new york"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * 3, "doc": [7, 8, 9]})
    counted = pa.Table.from_batches(phrases._counter(2, None)(iter([batch]))).to_pylist()
    assert sorted((r["doc"], r["place"], r["seen"]) for r in counted) == [(7, 0, 1), (7, 1, 1), (9, 0, 2), (9, 2, 1)]
    wanted = pa.array([[1 * 4 + 2, 0 * 4 + 3], [], [0 * 4 + 2]], pa.list_(pa.int64()))
    built = pa.Table.from_batches(phrases._builder(3)(iter([batch.append_column("wanted", wanted)])))
    assert built["words"].to_pylist() == ["two three", "new york", "one two three"]
