"""The text operators against brute force, on small rows with nulls, empty texts, repeats and odd characters."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import contamination, licenses, pieces, quality, repeats, similarity, token_counts, token_files, toxicity, warc
from salesmart.llm.pretokens import PretokenMemo

WORDS = "ab cd ef gh ij kl mn op qr st uv wx yz ça ñu 漢字".split()


def sentence(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + str(rng.randrange(40)) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for the tests: some share passages, some are near copies, and some are odd."""
    rng = random.Random(5)
    passage, near = sentence(rng, 20), sentence(rng, 120).split(" ")
    texts = [sentence(rng, rng.randrange(1, 90)) for _ in range(20)]
    texts += [sentence(rng, 9) + passage + sentence(rng, 9) for _ in range(4)]
    for i in range(6):
        copy = list(near)
        copy[i * 7] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0], None, None, "", " \n\t", "one", "one", "a b c d", "A B c D", "same " * 60, "same " * 61, "\x1c \x85 x", "é" * 5000]
    return [(i * 3 + 1, t, "en") for i, t in enumerate(texts)] + [(None, "row without an id " * 9, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # `n_words` clashes with a column that some operators add.
    return spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, lang string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


@pytest.fixture(scope="module")
def tokenizers_folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_repeated_passages_go(documents, rows, empty):
    first: dict[tuple, int] = {}
    last = 1 << 62
    for i, text, _ in rows:
        for k in range(len(split(text)) - 12):
            window = tuple(split(text)[k : k + 13])
            first[window] = min(first.get(window, last), last if i is None else i)
    want = {}
    for i, text, _ in rows:
        words = split(text)
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < (last if i is None else i):
                gone[k : k + 13] = [True] * 13
        want[i] = len(words), sum(gone), [w for w, g in zip(words, gone) if not g], text is None
    got = repeats.remove_repeats(documents)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], split(r["text"]), r["text"] is None) for r in got.collect()} == want
    assert sum(x[1] for x in want.values()) > 60
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_passages_go_in_bounded_memory(documents, monkeypatch):
    want = sorted(map(str, repeats.remove_repeats(documents).collect()))
    monkeypatch.setattr(repeats, "MOST_WINDOWS", 20)
    assert sorted(map(str, repeats.remove_repeats(documents).collect())) == want


def test_copies_of_a_passage_are_not_held_together(monkeypatch):
    passage = " ".join(f"w{i}" for i in range(40))
    slices = [pa.RecordBatch.from_pydict({"id": pa.array(range(i, i + 50), pa.int64()), "copy": pa.array([0] * 50, pa.int32()),
                                          "text": [passage] * 50}) for i in range(5000, 0, -50)]
    packed = list(repeats._pack(iter(slices), 13, 1))
    sent = [b for b in packed if b.column(2).null_count == 0]
    held, later = [], repeats._later
    monkeypatch.setattr(repeats, "_later", lambda one, two, id: held.append(len(id)) or later(one, two, id))
    found = pa.Table.from_batches(repeats._repeated(iter(packed), 13, 200))
    assert len(sent) == len(slices) and max(held) < 300
    assert set(found["_id"].to_pylist()) == set(range(51, 5050)) and all(found["settled"].to_pylist())


def test_similar_documents_meet(documents, rows, empty):
    sets = {}
    for i, text, _ in rows:
        words = [w.lower() for w in split(text)]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_groups(documents).collect()}
    assert got == {i: (len(s), group.get(i)) for i, s in sets.items()}
    assert max(Counter(group.values()).values()) >= 6
    kept = similarity.one_of_each_group(documents.unionByName(documents)).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(set(group.values()))
    assert similarity.similar_groups(empty).count() == 0


def test_pairs_are_narrowed_without_the_whole_sets(documents, monkeypatch):
    stored, read = similarity._stored, {}
    monkeypatch.setattr(similarity, "_stored", lambda frame, folder, name: read.update({name: frame.inputFiles()}) or stored(frame, folder, name))
    similarity.similar_groups(documents)
    assert any("/lists/" in file for file in read["between"]) and not any("/sets/" in file for file in read["between"])


@pytest.mark.parametrize("block", [3, 10_000])
def test_benchmark_passages_are_found(spark, documents, rows, empty, block):
    long = rows[20][1]
    items = [(1, " ".join(long.split()[5:25]).upper()), (2, "One"), (3, None), (4, "..."), (10, "a, b. C"), (None, "same same")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text: str | None) -> list[bytes]:
        keep = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))
        return (text or "").encode().translate(keep).split()

    want = {}
    for i, text, _ in rows:
        own, found = words(text), set()
        hit = [False] * len(own)
        for item, passage in items:
            w = words(passage)
            n = min(13, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == w[k : k + n]:
                        hit[at : at + n] = [True] * n
                        found |= {item} - {None}
        want[i] = len(own), sum(hit), sorted(found)
    got = contamination.benchmark_hits(documents, benchmark, block=block).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["hit_items"]) for r in got} == want
    assert all(sum(s["last"] - s["first"] for s in r["hit_spans"]) == r["n_hit"] for r in got)
    assert contamination.benchmark_hits(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.benchmark_hits(empty, benchmark).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(documents, rows, tokenizers_folder, name):
    path = os.path.join(tokenizers_folder, name)
    if name.endswith(".json"):
        import tokenizers

        library = tokenizers.Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        import sentencepiece

        count = lambda text, model=sentencepiece.SentencePieceProcessor(model_file=path): len(model.encode(text))
    got = token_counts.count_tokens(documents, path).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {i: count(t or "") for i, t, _ in rows}


def test_token_files_give_every_document_back(spark, documents, rows, empty, tokenizers_folder, tmp_path):
    import tokenizers

    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    files = token_files.write_token_files(documents, path, str(tmp_path / "some"), files=3)
    start, want = 0, []
    for i, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.read_token_files(spark, str(tmp_path / "some")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    last = token_files.TokenFile(str(tmp_path / "some" / files[-1]["name"]))
    assert zlib.crc32(last.ids(len(last) - 1).astype("<u4")) == want[-1][3]
    token_files.write_token_files(empty, path, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_elias_fano_returns_its_values():
    rng = np.random.default_rng(1)
    for values in ([], [0], [7, 7, 7], np.sort(rng.integers(0, 1 << 40, 3000)), np.arange(5000)):
        code = token_files.EliasFano.of(np.array(values, np.int64))
        assert code.all().tolist() == list(values)
        assert [code[i] for i in range(0, len(values), 97)] == list(values)[::97]


def test_pieces_restore_the_text(documents, rows, tokenizers_folder):
    model = os.path.join(tokenizers_folder, "piece_bpe_32k.model")
    got = pieces.decode(pieces.encode(documents, model), model).collect()
    assert {r["doc_id"]: r["decoded"] for r in got} == {i: t or "" for i, t, _ in rows}


def test_best_segmentation_by_trying_all():
    """No way to cut a text scores better. The same pieces in another order score the same, apart from rounding."""
    rng = random.Random(4)
    for _ in range(40):
        words = sorted({"".join(rng.choice("abé▁") for _ in range(rng.randrange(1, 5))) for _ in range(12)})
        scores = {w: -rng.uniform(1, 9) for w in words}
        vocabulary = pieces.Vocabulary(["<unk>", *words, *(f"<0x{b:02X}>" for b in range(256))], [0.0, *scores.values(), *[0.0] * 256],
                                       list(range(len(words) + 1, len(words) + 257)), [False, *[True] * len(words), *[False] * 256])
        segment, unknown = pieces.Segmenter(vocabulary), min(scores.values()) - pieces.UNKNOWN_PENALTY

        def ways(text: str):
            if not text:
                yield 0.0, []
            for end in range(1, len(text) + 1):
                head = text[:end]
                if head in scores or (end == 1 and head not in scores):
                    ids = [words.index(head) + 1] if head in scores else [vocabulary.bytes_at[b] for b in head.encode()]
                    yield from ((scores.get(head, unknown) + s, ids + rest) for s, rest in ways(text[end:]))

        for _ in range(10):
            text = "".join(rng.choice("abcé▁") for _ in range(rng.randrange(9)))
            tried = {tuple(ids): score for score, ids in ways(text)}
            assert tried[tuple(segment(text))] == pytest.approx(max(tried.values()))


def test_a_leading_space_leaves_words_apart():
    memo = PretokenMemo(lambda text: [text], adds_space=True)
    assert memo.of("  ab cd  ef ") == [["  ab"], ["cd"], [" ef"], [""]]
    assert memo.of("ab cd") == [["ab"], ["cd"]]


def test_archives_keep_payloads_and_come_out_the_same(spark, tmp_path):
    html = ["<p>é</p>", "<p>é</p>", "", None, "x" * 70_000, "\r\n\r\nWARC/1.1\r\n", "<p>é</p>", "y"]
    rows = [(i, f"http://a.example/{i}\n" if i % 3 else None, h) for i, h in enumerate(html, 1)] + [(None, "u", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [str(tmp_path / x) for x in "ab"]
    for folder, frame in zip(folders, (pages, pages.repartition(5))):
        warc.write_archives(frame, folder, ranges=2, file_bytes=900)
    names = sorted(os.listdir(folders[0]))
    assert len(names) > 3 and names == sorted(os.listdir(folders[1])) and not any(n.endswith(".tmp") for n in names)
    assert all(open(f"{folders[0]}/{n}", "rb").read() == open(f"{folders[1]}/{n}", "rb").read() for n in names)
    got = {r["page_id"]: r for r in warc.read_archives(spark, folders[0]).collect()}
    first: dict[str, int] = {}
    for i, _, h in rows:
        original = first.setdefault(h or "", i)
        assert got[i]["payload_digest"] == warc.payload_digest((h or "").encode())
        assert got[i]["payload_bytes"] == len((h or "").encode())
        assert got[i]["refers_to"] == (None if original == i else original)
        assert got[i]["payload"] == ((h or "").encode() if original == i else None)
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_licenses_are_found_though_changed(spark):
    texts = ["Some words.\nReleased under the  MIT license!\nMore words", None, "", "licensed under the law of the land", "word " * 500 +
             "Permission is hereby granted, free of charge, to any one person obtaining a copy of this software and associated documentation "
             "files (the 'Software'), to deal in this Software without any restriction"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(rows).collect()}
    assert [[x["name"] for x in got[i]] for i in range(5)] == [["MIT"], [], [], [], ["MIT"]]
    assert (got[0][0]["first"], got[0][0]["last"], got[0][0]["coverage"]) == (2, 7, 1.0)


def test_licenses_are_found_behind_their_common_words(spark):
    texts, before = [], []
    for _, template in licenses.TEMPLATES:
        template = template.replace("{", "").replace("}", "")
        # Not all words of a short template, as they would be the notice.
        common = [w for w, _ in Counter(template.split()).most_common(min(4, len(template.split()) - 1))]
        lead = common * 60 + ["word"] * 200
        before.append(len(re.findall("[0-9A-Za-z]+", " ".join(lead))))
        texts.append(" ".join(lead + [template] + ["word"] * 200 + common * 60))
    texts.append("4 0 0 4 0 the the under the " * 20 + "word " * 50 + "Released under the MIT License.")
    # Twice the same notice with a word changed, so no word of it is unique.
    changed = licenses.TEMPLATES[1][1].replace("compliance", "accordance").replace("{", "").replace("}", "")
    texts.append(f"{changed} {changed}")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: {x["name"]: x for x in r["licenses"]} for r in licenses.find_licenses(rows).collect()}
    for i, (name, _) in enumerate(licenses.TEMPLATES):
        assert (got[i][name]["first"] >= before[i], got[i][name]["coverage"]) == (True, 1.0), name
    assert got[len(texts) - 2]["MIT"]["coverage"] == 1.0
    assert "Apache-2.0" in got[len(texts) - 1]


def test_similar_licenses_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version. ")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
           "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
    names = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission. ")
    provided = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    want = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License (GPL), version 3.": ["GPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under the GNU Affero General Public License v3.0": ["AGPL-3.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under the Mozilla Public License, version 2.0.": ["MPL-2.0"],
        header.format("General", "2"): ["GPL-2.0"],
        header.format("General", "2") + header.format("Lesser General", "3"): ["GPL-2.0", "LGPL-3.0"],
        header.format("Lesser General", "2.1"): ["LGPL-2.1"],
        bsd + provided: ["BSD-2-Clause"],
        bsd + names + provided: ["BSD-3-Clause"],
    }
    rows = spark.createDataFrame([(t,) for t in want], "text string")
    assert {r["text"]: sorted(x["name"] for x in r["licenses"]) for r in licenses.find_licenses(rows).collect()} == want


def test_short_notices_and_identifier_lines(spark):
    want = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0"],
        "# SPDX-License-Identifier: BSD-3-Clause OR Apache-2.0": ["Apache-2.0", "BSD-3-Clause"],
        "# SPDX-License-Identifier: CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "it is licensed under GPLv3": ["GPL-3.0"],
        "under the LGPLv2.1, as before": ["LGPL-2.1"],
        "MIT License Copyright (c) 2020": ["MIT"],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": ["BSL-1.0"],
        "Studied at MIT under a licensed teacher": [],
        "SPDX-License-Identifier:": [],
    }
    rows = spark.createDataFrame([(t,) for t in want], "text string")
    assert {r["text"]: sorted(x["name"] for x in r["licenses"]) for r in licenses.find_licenses(rows).collect()} == want


def longest_common(a: list, b: list) -> int:
    """By trying every choice of words, from the fewest left out."""
    held = {tuple(x) for n in range(len(a) + 1) for x in combinations(a, n)}
    return max(n for n in range(len(b) + 1) for x in combinations(b, n) if x in held)


def test_alignment_against_all_choices():
    rng = random.Random(11)
    for i in range(300):
        kinds = 12 if i % 2 else 4
        text, template = ([rng.randrange(kinds) for _ in range(rng.randrange(9))] for _ in range(2))
        if i % 3 == 0:
            text, template = list(dict.fromkeys(text)), list(dict.fromkeys(template))
        best = longest_common(text, template)
        matched = licenses.align(text, template)
        assert all(text[a] == template[b] for a, b in matched)
        assert all(a < c and b < d for (a, b), (c, d) in zip(matched, matched[1:]))
        assert len(licenses.longest_chain(text, template)) == best >= len(matched)
        if i % 3 == 0:  # every word is an anchor
            assert len(matched) == best
    assert licenses.align([1, 2, 3, 4, 5], [4, 1, 2, 5, 3]) == [(0, 1), (1, 2), (2, 4)]
    assert licenses.align([], [1]) == []
    # Words that stand twice are aligned between the anchors.
    assert licenses.align([1, 2, 1, 3, 1], [1, 2, 1, 3, 1]) == [(i, i) for i in range(5)]


def test_rule_statistics(documents, rows):
    for r in quality.rule_statistics(documents).collect():
        text = next(t for i, t, _ in rows if i == r["doc_id"]) or ""
        words = split(text)
        at = defaultdict(list)
        for k in range(len(words) - 7):
            at[tuple(words[k : k + 8])].append(k)
        repeated = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(8)}
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(repeated))


def test_forest_finds_odd_rows():
    rng = np.random.default_rng(3)
    usual, odd = rng.normal(0, 1, (2000, 4)), rng.normal(9, 1, (60, 4))
    traits = np.concatenate([usual, odd]).astype(np.float32)
    good = np.arange(len(traits)) < 2000
    forest = quality.Forest.fit(traits[::2])
    threshold = quality.best_threshold(forest(traits[::2]), good[::2])
    kept = forest(traits[1::2]) <= threshold
    assert kept[good[1::2]].mean() > 0.98 and kept[~good[1::2]].mean() < 0.1


def test_threshold_weighs_all_labelled_documents(spark, monkeypatch):
    rng = random.Random(4)
    texts = [(i, sentence(rng, 60) if i % 5 else "#$% " * 40) for i in range(300)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "int(doc_id % 5 > 0) as quality").where("doc_id < 250")
    monkeypatch.setattr(quality, "TREES", 2)
    monkeypatch.setattr(quality, "ROWS_PER_TREE", 32)
    best, weighed = quality.best_threshold, []
    monkeypatch.setattr(quality, "best_threshold", lambda anomaly, good, rows: weighed.append((rows[good].sum(), rows[~good].sum())) or best(anomaly, good, rows))
    forest, threshold = quality.fit(documents, labels)
    assert weighed == [(200, 50)]
    kept = {r["doc_id"]: r["anomaly"] <= threshold for r in quality.judge(quality.rule_statistics(documents), forest, threshold).collect()}
    assert np.mean([kept[i] == (i % 5 > 0) for i in kept]) > 0.95
    assert quality.fit(documents, labels.limit(0)) == (None, float("inf"))


def test_toxicity_on_held_out_texts(spark, empty):
    """Insults made up for the test; a misspelt one never occurs in training."""
    rng = random.Random(2)
    texts = [(i, sentence(rng, 60) + ("grumblefuzz " if i % 2 else "") + sentence(rng, 60), i % 2) for i in range(1200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(rows.where("doc_id < 1000"), rows.select("doc_id", "toxic"))
    got = toxicity.score(rows.where("doc_id >= 1000"), model).collect()
    assert np.mean([(r["score"] >= 0.7) == r["toxic"] for r in got]) > 0.95
    odd = model(pa.array(["ab1 grumblefuz cd2", "ab1 cd2 ef3", "", None]))
    assert odd[0] > 0.5 > odd[1] and odd[2] == odd[3] < 0.7
    assert toxicity.score(empty, model).count() == 0
    unlabelled = toxicity.train(rows, rows.select("doc_id", "toxic").limit(0))
    assert {r["score"] for r in toxicity.score(rows, unlabelled).collect()} == {0.5}
