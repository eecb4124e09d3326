"""Finding license notices and license texts inside documents, also changed or rewrapped ones."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.columns import add_columns
from salesmart.llm.words import ALPHANUMERIC, Words, find_words, word_hashes

#: Share of a template's words that a text must hold in order.
COVERAGE = 0.85
#: A notice with words put in between may be so many times as long as its template.
SPREAD = 3

#: Words that may be put in between the fixed parts of a template.
BETWEEN_FIXED = 2

#: Identifier, kind, version and date of the GNU licenses.
_GNU = [
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
]
_GNU_WORDINGS = [
    "This work is licensed under the {{GNU {kind} Public License}}, {{version {version}}}.",
    "Licensed under the {{GNU {kind} Public License}}, {{version {version}}}.",
    "Licensed under the {{GNU {kind} Public License v{version}}}.",
    """This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {kind}
        Public License}} as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version.""",
    """you can redistribute it and/or modify it under the terms of the {{GNU {kind} Public License}} as published by the
        Free Software Foundation, {{version {version}}} of the License.""",
    """you can redistribute it and/or modify it under the terms of the {{GNU {kind} Public License}}, {{version {version}}},
        as published by the Free Software Foundation""",
    "{{GNU {kind} Public License Version {version}, {date}}}",
]
#: Short names of the GNU licenses whose kind they tell without doubt.
_GNU_SHORT = {"Affero General": "AGPL", "General": "GPL", "Lesser General": "LGPL"}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-SA": "Attribution-ShareAlike",
}
_BSD_BINARY = """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the """
_BSD_NAMES = """ of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
    software without specific prior written permission"""

#: Wordings by which documents state their license, by SPDX identifier. What stands in braces sets the license apart from
#: others and must be in the text word for word.
_WORDINGS = [
    ("Apache-2.0", "Licensed under the {Apache License}, {Version 2.0}."),
    ("Apache-2.0", """Licensed under the {Apache License}, {Version 2.0} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at"""),
    ("Apache-2.0", "Licensed under the {Apache License 2.0}."),
    *[("Apache-2.0", f"{{under {name}}}") for name in ("the Apache License 2.0", "the Apache 2.0 license", "Apache 2.0", "Apache-2.0")],
    ("BSD-2-Clause", "Licensed under the {BSD 2-Clause} License."),
    ("BSD-2-Clause", _BSD_BINARY + '{distribution. THIS SOFTWARE IS PROVIDED} BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'),
    ("BSD-3-Clause", "Licensed under the {BSD 3-Clause} License."),
    *[("BSD-3-Clause", f"{_BSD_BINARY}{{distribution. {number} Neither the name}}{_BSD_NAMES}") for number in ("", "3.", "(c)")],
    ("BSL-1.0", "Distributed under the {Boost Software License}, {Version 1.0}."),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        {accompanying documentation covered by this license}"""),
    ("CC0-1.0", "To the extent possible under law, the author has {waived all copyright and related} or neighboring rights to this work."),
    ("CC0-1.0", "{CC0 1.0 Universal}"),
    ("EPL-2.0", "made available under the terms of the {Eclipse Public License 2.0}"),
    ("ISC", "Licensed under the {ISC License}."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Licensed under the {MIT License}."),
    *[("MIT", f"{{{words}}}") for words in ("under the MIT License", "under MIT", "MIT Licensed", "The MIT License", "MIT License Copyright (c)")],
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction"""),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla Public License}, {Version 1.1}"),
    ("MPL-2.0", "Licensed under the {Mozilla Public License}, {version 2.0}."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License}, {v. 2.0}."),
    ("Zlib", """This software is provided {as is, without any express or implied warranty}. In no event will the authors be held liable
        for any damages arising from the use of this software."""),
    ("Unlicense", "This is free and unencumbered software {released into the public domain}."),
    *[(name, wording.format(kind=kind, version=version, date=date)) for name, kind, version, date in _GNU for wording in _GNU_WORDINGS],
    *[(name, f"{{under {the}{short}{version}}}") for name, kind, number, _ in _GNU if (short := _GNU_SHORT.get(kind))
      for the in ("", "the ") for version in (f"v{number}", f" v{number}", name[name.index("-"):])],
    *[(f"CC-{short}-4.0", f"Licensed under {{CC {short} 4.0}}.") for short in _CREATIVE_COMMONS],
    *[(f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {{{long} {version}}} {scope} License.")
      for short, long in _CREATIVE_COMMONS.items() for version, scope in (("3.0", "Unported"), ("4.0", "International"))],
    *[(f"CC-{short}-3.0", f"This work is licensed under a Creative Commons {{{long.replace('Derivatives', 'Derivs')} 3.0}} Unported License.")
      for short, long in _CREATIVE_COMMONS.items() if "ND" in short],
]
#: A line of source code that names the license, also as part of an expression such as `MIT OR Apache-2.0`.
_IDENTIFIER_LINES = ["{{SPDX-License-Identifier: {name}}}", "SPDX-License-Identifier: {{OR {name}}}", "SPDX-License-Identifier: {{AND {name}}}"]
TEMPLATES = _WORDINGS + [(name, line.format(name=name)) for name in sorted({name for name, _ in _WORDINGS}) for line in _IDENTIFIER_LINES]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Places in text and template of words that match, rising in both, by patience alignment.

    Words that stand once in the text and once in the template are anchors. The longest rising chain of them is kept, and
    the gaps between are aligned in the same way, where more words stand only once. A gap without anchors
    takes its longest common subsequence.
    """
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        first, last, start, stop = gaps.pop()
        mine, wanted = text[first:last], template[start:stop]
        anchors = [(first + i, start + j) for i, j in _rising(_unique_in_both(mine, wanted))]
        if anchors:
            edges = pairwise([(first - 1, start - 1), *anchors, (last, stop)])
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in edges if k - i > 1 and m - j > 1]
        matched += anchors or [(first + i, start + j) for i, j in longest_chain(mine, wanted)]
    return sorted(matched)


def _unique_in_both(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    times, place = Counter(text), {word: j for j, word in enumerate(template)}
    wanted = Counter(template)
    return [(i, place[word]) for i, word in enumerate(text) if times[word] == 1 and wanted[word] == 1]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of pairs that rise in both places, and of those the first to end. The pairs come by their first place."""
    lowest, chains, longest = [], [], None
    for i, j in pairs:
        pile = bisect_left(lowest, j)
        chain = (i, j, chains[pile - 1] if pile else None)
        if pile == len(lowest):
            longest = chain
        lowest[pile : pile + 1], chains[pile : pile + 1] = [j], [chain]
    return _unlink(longest)


def longest_chain(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Like `align`, but always the longest common subsequence, and of those the first to end."""
    places = defaultdict(list)
    for j in reversed(range(len(template))):
        places[template[j]].append(j)
    # By number of template words: the longest chain within them, as its last pair and the chain before it.
    length, chain = [0] * (len(template) + 1), [None] * (len(template) + 1)
    for i, word in enumerate(text):
        for j in places.get(word, ()):
            longer, link = length[j] + 1, (i, j, chain[j])
            for k in range(j + 1, len(length)):
                if length[k] >= longer:
                    break
                length[k], chain[k] = longer, link
    return _unlink(chain[-1])


def _unlink(link: tuple | None) -> list[tuple[int, int]]:
    matched = []
    while link:
        matched.append(link[:2])
        link = link[2]
    return matched[::-1]


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, coverage: float = COVERAGE,
                  text: str = "text", spread: int = SPREAD) -> DataFrame:
    """Add `licenses`: the licenses whose wording a text holds, best covered first, each with its `coverage`, the share of the
    template's words found in order, and its place as first word and the word after the last.

    Words are runs of letters and digits without ASCII case. Parts of a template in braces must stand in the text word for
    word and close together, whatever the coverage. Whole texts are searched. A notice may be `spread` times as long as its template. Of a license with several templates
    the best covered counts, the longer one if they tie. Null and empty texts have no license.
    """
    shared = documents.sparkSession.sparkContext.broadcast([(name, *x) for name, t in templates if len((x := _read(t))[0])])

    def find(column: pa.Array) -> list:
        words = find_words(column, ALPHANUMERIC, lower=True)
        return [pa.array(_find(words, word_hashes(words), shared.value, coverage, spread), pa.list_(pa.struct(
            [("name", pa.string()), ("coverage", pa.float64()), ("first", pa.int32()), ("last", pa.int32())])))]

    return add_columns(documents, "licenses array<struct<name:string,coverage:double,first:int,last:int>>", find, text)


def _read(template: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """A template's words as fingerprints, and where its fixed parts begin and end."""
    words = find_words(pa.array(re.split("[{}]", template)), ALPHANUMERIC, lower=True)
    return word_hashes(words), list(zip(words.first[1:-1:2].tolist(), words.first[2::2].tolist()))


def _find(words: Words, hashes: np.ndarray, templates: list[tuple[str, np.ndarray, list]], coverage: float,
          spread: int) -> list[list[dict]]:
    found: list[dict[str, tuple]] = [{} for _ in words.count]
    if not templates or not len(hashes):
        return [[] for _ in found]
    known = np.unique(np.concatenate([x for _, x, _ in templates]))
    kind = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    held = np.flatnonzero(known[kind] == hashes)
    kind, bounds = kind[held], np.searchsorted(held, words.first)
    amount = np.bincount(words.text_of[held] * len(known) + kind, minlength=len(found) * len(known)).reshape(len(found), -1)
    for name, template, fixed in templates:
        template = np.searchsorted(known, template)
        times = np.bincount(template, minlength=len(known))
        own = np.flatnonzero(times)
        # Only texts with enough of the template's words can cover it.
        for t in np.flatnonzero(np.minimum(amount[:, own], times[own]).sum(axis=1) / len(template) >= coverage):
            word = kind[bounds[t] : bounds[t + 1]]
            mine = times[word] > 0
            place = held[bounds[t] : bounds[t + 1]][mine] - words.first[t]
            best = _best_place(place, word[mine], template, fixed, times, coverage, spread * len(template))
            if best[0] >= coverage:
                found[t][name] = max(found[t].get(name, (0.0,)), (best[0], len(template), *best[1:]))
    return [[{"name": n, "coverage": c, "first": a, "last": b} for n, (c, _, a, b) in sorted(x.items(), key=lambda i: (-i[1][0], i[0]))]
            for x in found]


def _best_place(place: np.ndarray, word: np.ndarray, template: np.ndarray, fixed: list[tuple[int, int]], times: np.ndarray,
                coverage: float, size: int) -> tuple[float, int, int]:
    """The largest share of the template that a stretch of up to `size` words covers, and the shortest such stretch.

    `place` and `word` are the text's words that the template has too, `times` how often it has each. Every stretch that can
    reach the coverage is aligned.
    """
    # A word counts for the stretches that hold it, but not for those that hold it as often as the template does before that.
    order = np.argsort(word, kind="stable")
    before = np.arange(len(word)) - times[word[order]]
    full = (before >= 0) & (word[order][before] == word[order])
    after = np.where(full, place[order][before] + 1, 0)
    low = np.searchsorted(place, np.maximum(after, place[order] - size + 1))
    reach = np.cumsum(np.bincount(low, minlength=len(word) + 1) - np.bincount(order + 1, minlength=len(word) + 1))[:-1]
    # The first word matched stands early in the template, or too few are left.
    early = [w for i, w in enumerate(template) if (len(template) - i) / len(template) >= coverage]
    starts = np.flatnonzero((reach / len(template) >= coverage) & np.isin(word, early))
    # Words of a fixed part get numbers of their own, in the text only where the whole part stands.
    word, template, parts = word.copy(), template.copy(), [j for a, b in fixed for j in range(a, b)]
    for a, b in fixed:
        ends = max(len(word) - (b - a) + 1, 0)
        whole = place[b - a - 1 :] - place[:ends] == b - a - 1
        for j in range(a, b):
            whole &= word[j - a : ends + j - a] == template[j]
        there = np.flatnonzero(whole)
        if not len(there):
            return 0.0, 0, 0
        template[a:b] = len(times) + np.arange(a, b)
        for j in range(a, b):
            word[there + j - a] = template[j]
    best, wanted = (0, 0, 0, 0), template.tolist()
    for start in starts:
        stop = np.searchsorted(place, place[start] + size)
        matched = align(word[start:stop].tolist(), wanted)
        at = {j: place[start + i] for i, j in matched}
        if not matched or not all(j in at for j in parts) or parts and at[parts[-1]] - at[parts[0]] > parts[-1] - parts[0] + BETWEEN_FIXED:
            continue
        first, last = int(place[start + matched[0][0]]), int(place[start + matched[-1][0]]) + 1
        best = max(best, (len(matched), first - last, -first, last))
        if best[:2] == (len(template), -len(template)):
            break
    return best[0] / len(template), -best[2], best[3]
