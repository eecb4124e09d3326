"""Token ids of a corpus in binary files from which any document can be read by its position.

A file holds the ids of its documents one after another, as 16-bit numbers where the
vocabulary allows and 32-bit ones otherwise. Behind them lie the documents' ends
and their ids, both in Elias-Fano code: about two bits a document plus the
logarithm of the mean gap, instead of 64 bits each.
"""

from __future__ import annotations

import json
import math
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.columns import pieces
from salesmart.llm.pretokens import pretoken_memo, tokenizer_file
from salesmart.llm.shards import committed, file_system, range_bounds, read_manifest, write_manifest

MAGIC = b"TOKIDS01"
#: Ones of the upper bits between two entries of the select table.
SELECT_EVERY = 512


@dataclass
class EliasFano:
    """A rising sequence of whole numbers from 0 on, in near-minimal space."""

    length: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    select: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(math.log2(max(1, int(values[-1]) // n)))) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, low, np.packbits(high, bitorder="little"), ones[::SELECT_EVERY].astype(np.uint32))

    def __getitem__(self, i: int) -> int:
        """One value: the select table leads to the right stretch of the upper bits."""
        at = int(self.select[i // SELECT_EVERY])
        left, byte = i % SELECT_EVERY, at // 8
        bits = int(self.high[byte]) & (0xFF << at % 8)
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        one = byte * 8 + (bits & -bits).bit_length() - 1
        places = range(i * self.low_bits, (i + 1) * self.low_bits)
        low = sum((int(self.low[p // 8]) >> p % 8 & 1) << k for k, p in enumerate(places))
        return (one - i) << self.low_bits | low

    def all(self) -> np.ndarray:
        """Every value at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.length]
        bits = np.unpackbits(self.low, count=self.length * self.low_bits, bitorder="little")
        weights = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        low = bits.reshape(self.length, self.low_bits).astype(np.int64) @ weights
        return (ones - np.arange(self.length)) << self.low_bits | low

    def parts(self) -> list[np.ndarray]:
        return [self.low, self.high, self.select]


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_token: int = 0, files: int | None = None,
                      id: str = "doc_id", text: str = "text") -> list[dict]:
    """Encode every text, add the end token, and write the ids to `folder` in rising order of document id.

    Each file takes one range of ids, and the manifest, written last, lists the files in order with
    the number of documents and tokens in each. `files` is their number; by default
    the session's number of shuffle partitions. Null and empty texts hold the end token alone. Documents
    with a null id come first; those that share an id lie in the order of their tokens.
    """
    spark = documents.sparkSession
    file = tokenizer_file(spark, tokenizer)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = range_bounds(documents, id, files)
    code = "H" if _vocabulary(file.value) <= 1 << 16 else "I"
    end = array(code, [end_token]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = pretoken_memo(file, code, lambda ids: array(code, ids).tobytes())
        for piece in pieces(batches, 1):
            name = piece.column(0)
            where = np.searchsorted(bounds, name.fill_null(np.iinfo(np.int64).min).to_numpy(), side="right")
            ids = [b"".join(memo.of(x)) + end if x else end for x in piece.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(where.astype(np.int32)), name, pa.array(ids, pa.binary())], names=["file", "id", "ids"])

    encoded = documents.select(F.col(id).cast("long"), text).mapInArrow(encode, "file int, id long, ids binary")
    ordered = (encoded.repartitionById(len(bounds) + 1, F.col("file"))
               .sortWithinPartitions("file", F.col("id").asc_nulls_first(), "ids"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        first = next(rows, None)
        if first is None:
            return
        name = f"tokens-{first[0]:06d}.bin"
        n_tokens = n_documents = n_null = 0
        ends, names = array("q"), array("q")
        with committed(f"{folder}/{name}") as out:
            for _, own, ids in _again(first, rows):
                out.write(ids)
                n_tokens += len(ids) // array(code).itemsize
                n_documents += 1
                ends.append(n_tokens)
                n_null += own is None
                if own is not None:
                    names.append(own)
            _write_tables(out, code, n_tokens, n_null, np.array(ends), np.array(names))
        yield pa.RecordBatch.from_pylist([{"name": name, "documents": n_documents, "tokens": n_tokens}])

    written = ordered.mapInArrow(write, "name string, documents long, tokens long")
    manifest = sorted(written.toArrow().to_pylist(), key=lambda x: x["name"])
    write_manifest(folder, manifest)
    return manifest


def _again(first, rest):
    yield first
    yield from rest


def _vocabulary(file: tuple[str, bytes]) -> int:
    name, content = file
    if name.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=content).get_piece_size()
    import tokenizers

    return tokenizers.Tokenizer.from_buffer(content).get_vocab_size()


def _write_tables(out, code: str, n_tokens: int, n_null: int, ends: np.ndarray, names: np.ndarray) -> None:
    """Everything behind the ids: the two sequences, a description of them, its length, and a mark."""
    base = int(names[0]) if len(names) else 0
    sequences = [EliasFano.of(ends), EliasFano.of(names - base)]
    about = {"code": code, "tokens": n_tokens, "null_ids": n_null, "first_id": base, "sequences": []}
    for x in sequences:
        for part in x.parts():
            out.write(part.tobytes())
        about["sequences"].append({"length": x.length, "low_bits": x.low_bits, "bytes": [p.nbytes for p in x.parts()]})
    text = json.dumps(about).encode()
    out.write(text + len(text).to_bytes(8, "little") + MAGIC)


class TokenFile:
    """Documents of one file, in order."""

    def __init__(self, path: str):
        store, name = file_system(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        length = int.from_bytes(tail[:8], "little")
        about = json.loads(self.file.read_at(length, size - 16 - length))
        self.dtype = np.dtype({"H": "<u2", "I": "<u4"}[about["code"]])
        at, read = about["tokens"] * self.dtype.itemsize, []
        for s in about["sequences"]:
            parts = []
            for n, kind in zip(s["bytes"], (np.uint8, np.uint8, np.uint32)):
                parts.append(np.frombuffer(self.file.read_at(n, at), kind))
                at += n
            read.append(EliasFano(s["length"], s["low_bits"], *parts))
        self.ends, self.names = read
        self.null_ids, self.first_id = about["null_ids"], about["first_id"]

    def __len__(self) -> int:
        return self.ends.length

    def ids(self, i: int) -> np.ndarray:
        """Token ids of the `i`-th document, end token included."""
        start = self.ends[i - 1] if i else 0
        return self.between(start, self.ends[i])

    def between(self, start: int, end: int) -> np.ndarray:
        size = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((end - start) * size, start * size), self.dtype)

    def documents(self, tokens: int = 1 << 22) -> Iterator[tuple[list[int | None], np.ndarray, list[np.ndarray]]]:
        """Ids, starts and token ids of the documents, read in blocks of about so many tokens."""
        ends = np.concatenate([[0], self.ends.all()])
        names = [None] * self.null_ids + (self.names.all() + self.first_id).tolist()
        i = 0
        while i < len(self):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + tokens, side="right")) - 1)
            block = self.between(int(ends[i]), int(ends[j]))
            yield names[i:j], ends[i:j], np.split(block, ends[i + 1 : j] - ends[i])
            i = j


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of a folder's files: `doc_id`, `start` (ids of all documents before it),
    `n_tokens` and `ids_crc32`, the checksum of its ids as little-endian 32-bit numbers."""
    files = read_manifest(folder)
    columns = ["doc_id", "start", "n_tokens", "ids_crc32"]
    starts = np.concatenate([[0], np.cumsum([x["tokens"] for x in files], dtype=np.int64)]).tolist()
    listed = [(f"{folder}/{x['name']}", start) for x, start in zip(files, starts)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                for names, starts, ids in TokenFile(path).documents():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.int64()), pa.array(starts + start), pa.array([len(x) for x in ids], pa.int64()),
                         pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64())], names=columns)

    table = spark.createDataFrame(listed, "path string, start long")
    return table.repartition(max(1, len(listed))).mapInArrow(read, ", ".join(f"{c} long" for c in columns))
