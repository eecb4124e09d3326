"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

The most likely segmentation is found by Viterbi's method over a double-array trie of
the pieces. White space becomes a visible marker, a marker precedes every text, and a
character that no piece holds falls back to its UTF-8 bytes, so that decoding restores any text.
"""

from __future__ import annotations

import hashlib
import math
import struct
from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.columns import add_columns, lists
from salesmart.llm.pretokens import PretokenMemo
from salesmart.llm.words import ranges

MARKER = "▁"
#: How much worse than the worst piece a character is that no piece holds.
UNKNOWN_PENALTY = 10.0
#: Words that a worker remembers, about 250 bytes each.
REMEMBERED = 200_000


@dataclass
class Trie:
    """Double-array trie over bytes: from `node`, byte `b` leads to `base[node] + b + 1` if `check` there names `node`."""

    base: list[int]
    check: list[int]
    value: list[int]

    @classmethod
    def of(cls, keys: dict[bytes, int]) -> "Trie":
        words = sorted(keys)
        # Nodes other than the root lie beyond the largest step, so that no base is negative.
        taken = bytearray(b"\1" * 257)
        base, check, value = (array("i", [x] * 257) for x in (0, -1, -1))
        todo, free = [(0, 0, len(words), 0)], 257
        while todo:
            node, low, high, depth = todo.pop()
            if low < high and len(words[low]) == depth:
                value[node] = keys[words[low]]
                low += 1
            groups = []
            while low < high:
                byte, start = words[low][depth], low
                while low < high and words[low][depth] == byte:
                    low += 1
                groups.append((byte + 1, start, low))
            if not groups:
                continue
            free = taken.find(0, free) if taken.find(0, free) >= 0 else len(taken)
            # Only nodes with one branch fill the gaps; the search for several free places begins near the end.
            at = (free if len(groups) == 1 else max(free, len(taken) - 256)) - groups[0][0]
            while any(at + c < len(taken) and taken[at + c] for c, _, _ in groups):
                at += 1
            grow = at + groups[-1][0] + 1 - len(taken)
            if grow > 0:
                taken.extend(bytes(grow))
                base.extend([0] * grow)
                check.extend([-1] * grow)
                value.extend([-1] * grow)
            base[node] = at
            for code, start, end in groups:
                taken[at + code], check[at + code] = 1, node
                todo.append((at + code, start, end, depth + 1))
        return cls(base.tolist(), check.tolist(), value.tolist())


@dataclass
class Vocabulary:
    """Pieces with their log scores, and the ids that stand for single bytes."""

    pieces: list[str]
    scores: list[float]
    bytes_at: list[int]
    normal: list[bool]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Pieces of a `.model` file.

        Where the file gives ranks instead of log probabilities, as files made by merging
        pairs do, rank r scores as probability 1 / (r H), with H so that they sum to one: word
        frequencies fall roughly so.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        bytes_at = [-1] * 256
        for i in ids:
            if model.is_byte(i):
                bytes_at[int(model.id_to_piece(i)[3:5], 16)] = i
        if min(bytes_at) < 0:
            raise ValueError(f"{path} has no pieces for single bytes")
        normal = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
        scores = [model.get_score(i) for i in ids]
        known = [s for s, n in zip(scores, normal) if n]
        if all(s == int(s) for s in known):
            total = math.log(sum(1 / (1 - s) for s in known))
            scores = [-math.log(1 - s) - total if n else 0.0 for s, n in zip(scores, normal)]
        single = [struct.unpack("f", struct.pack("f", s))[0] for s in scores]
        return cls([model.id_to_piece(i) for i in ids], single, bytes_at, normal)

    def surfaces(self) -> list[bytes]:
        """What each piece stands for in a text; nothing for control pieces."""
        text = [p.replace(MARKER, " ").encode() if n else b"" for p, n in zip(self.pieces, self.normal)]
        for byte, i in enumerate(self.bytes_at):
            text[i] = bytes([byte])
        return text


class Segmenter:
    """The best segmentation of short texts."""

    def __init__(self, vocabulary: Vocabulary):
        keys = {p.encode(): i for i, (p, n) in enumerate(zip(vocabulary.pieces, vocabulary.normal)) if n}
        self.trie, self.scores, self.bytes_at = Trie.of(keys), vocabulary.scores, vocabulary.bytes_at
        self.unknown = min(vocabulary.scores[i] for i in keys.values()) - UNKNOWN_PENALTY

    def __call__(self, text: str) -> list[int]:
        """Ids of the most likely pieces; of equally likely ones, those whose last piece is longest."""
        data = text.encode()
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        size, room = len(data), len(check)
        best, piece, back = [-math.inf] * (size + 1), [-1] * (size + 1), [0] * (size + 1)
        best[0] = 0.0
        start = 0
        while start < size:
            first = data[start]
            width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            so_far, node, at, whole = best[start], 0, start, False
            while at < size:
                step = base[node] + data[at] + 1
                if step >= room or check[step] != node:
                    break
                node = step
                at += 1
                found = value[node]
                if found >= 0:
                    whole = whole or at == start + width
                    score = so_far + scores[found]
                    if score > best[at]:
                        best[at], piece[at], back[at] = score, found, start
            end = start + width
            if not whole and so_far + self.unknown > best[end]:
                best[end], piece[end], back[end] = so_far + self.unknown, -1, start
            start = end
        ids: list[int] = []
        while size:
            start = back[size]
            if piece[size] >= 0:
                ids.append(piece[size])
            else:
                ids.extend(self.bytes_at[b] for b in reversed(data[start:size]))
            size = start
        ids.reverse()
        return ids


_memos: dict[str, PretokenMemo] = {}


def _memo(vocabulary: Vocabulary) -> PretokenMemo:
    key = hashlib.sha1(repr((vocabulary.pieces, vocabulary.scores)).encode()).hexdigest()
    if key not in _memos:
        segment = Segmenter(vocabulary)
        _memos[key] = PretokenMemo(
            lambda text: array("i", segment(MARKER + text.replace(" ", MARKER))).tobytes(), adds_space=True, remembered=REMEMBERED)
    return _memos[key]


def encode(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add `piece_ids`, the most likely segmentation of each whole text. Null and empty texts have none.

    No piece goes on after the end of a word, so a worker segments a word once for as long as it remembers it.
    """
    ids = _encoder(documents.sparkSession, Vocabulary.read(model))
    return add_columns(documents, "piece_ids array<int>", lambda column: [ids(column)], text)


def decode(encoded: DataFrame, model: str, ids: str = "piece_ids") -> DataFrame:
    """Add `decoded`, the text that piece ids stand for. Bytes that form no character become replacement characters.

    A null list gives null. Texts that hold the marker character itself come back with a space in its place.
    """
    texts = _decoder(encoded.sparkSession, Vocabulary.read(model))
    return add_columns(encoded, "decoded string", lambda column: [texts(column)], ids)


def encode_checked(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add `piece_ids` and `restored`, whether they decode to the text again, in one pass; a null text counts as empty."""
    vocabulary = Vocabulary.read(model)
    ids, texts = _encoder(documents.sparkSession, vocabulary), _decoder(documents.sparkSession, vocabulary)

    def both(column: pa.Array) -> list:
        found = ids(column)
        return [found, pc.equal(texts(found), pc.fill_null(column.cast(pa.string()), ""))]

    return add_columns(documents, "piece_ids array<int>, restored boolean", both, text)


def _encoder(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[pa.Array], pa.ListArray]:
    shared = spark.sparkContext.broadcast(vocabulary)

    def ids(column: pa.Array) -> pa.ListArray:
        memo = _memo(shared.value)
        found = [b"".join(memo.of(x)) if x else b"" for x in column.to_pylist()]
        values = pa.array(np.frombuffer(b"".join(found), np.int32))
        return lists(values, np.array([len(x) // 4 for x in found], np.int64))

    return ids


def _decoder(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    surfaces = vocabulary.surfaces()
    shared = spark.sparkContext.broadcast((b"".join(surfaces), np.array([len(x) for x in surfaces])))

    def texts(column: pa.Array) -> pa.Array:
        surface, length = shared.value
        own = column.flatten().to_numpy()
        counts = np.array([len(x) if x.is_valid else 0 for x in column])
        sizes = length[own]
        data = np.frombuffer(surface, np.uint8)[ranges((np.cumsum(length) - length)[own], sizes)].tobytes()
        ends = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(counts)]]
        decoded = [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]
        return pa.array([x if v else None for x, v in zip(decoded, column.is_valid().to_pylist())], pa.string())

    return texts
