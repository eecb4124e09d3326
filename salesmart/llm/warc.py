"""Web pages as WARC archives that come out the same on every run."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.columns import pieces
from salesmart.llm.shards import committed, file_system, range_bounds, read_manifest, write_manifest

#: Compressed size at which a file ends and the next begins.
FILE_BYTES = 1 << 30
LEVEL = 4
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = np.iinfo(np.int64).max


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", ranges: int | None = None,
                   file_bytes: int = FILE_BYTES, revisit_bytes: int = 0, id: str = "page_id", url: str = "url",
                   payload: str = "html") -> list[dict]:
    """Write one record for each page, in order of id, to gzipped WARC files in `folder`.

    Of the pages with equal payloads of at least `revisit_bytes` bytes, the one with the smallest
    id is a response record and the others are revisits that refer to it; all other pages are responses.
    Pages are dealt out by ranges of id that depend on the ids alone, headers and digests are made
    anew, and `date` is the date of every record, so the same pages always give the same bytes. A file
    appears under its name when complete, and the manifest, written last, lists those that count.

    Null payloads are empty. A null id counts as larger than any other, and a null url is written as `about:blank`.
    Repeated rows get a record each.
    """
    spark = pages.sparkSession
    bounds = range_bounds(pages, id, ranges or int(spark.conf.get("spark.sql.shuffle.partitions")))
    page = pages.select(
        F.coalesce(F.col(id).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b"")).alias("payload"))
    digests = page.select("id", "url", F.unhex(F.sha1("payload")).alias("digest"), F.octet_length("payload").alias("bytes"))
    shared = digests.where(F.col("bytes") >= revisit_bytes)
    firsts = shared.groupBy("digest").agg(
        F.min(F.struct("id", "url")).alias("first"), F.max("id").alias("last")).where("first.id < last")
    revisits = (shared.join(firsts, "digest").where("id > first.id")
                .select("id", F.col("first.url").alias("url"), F.col("digest").alias("payload"), F.col("first.id").alias("first")))
    rows = revisits.unionByName(page.withColumn("first", F.lit(None).cast("long")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = np.searchsorted(bounds, batch.column(0).to_numpy(), side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(where), *batch.columns], names=["range", *batch.schema.names])

    dealt = rows.mapInArrow(deal, "range int, id long, url string, payload binary, first long")
    ordered = (dealt.repartitionById(len(bounds) + 1, F.col("range"))
               .sortWithinPartitions("id", F.col("first").asc_nulls_last(), "payload", "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for piece in pieces(batches, 3) for row in zip(*(c.to_pylist() for c in piece.columns)))
        first = next(rows, None)
        records = _records(chain([first], rows), date) if first else iter(())
        number, record = 0, next(records, None)
        while record is not None:
            name, size, count = f"pages-{first[0]:06d}-{number:04d}.warc.gz", 0, 0
            with committed(f"{folder}/{name}") as out:
                about = _member("warcinfo", f"<urn:x-file:{name}>", date, "application/warc-fields", b"format: WARC File Format 1.1\r\n")
                size += out.write(about)
                while record is not None and (not count or size < file_bytes):
                    size += out.write(record)
                    count += 1
                    record = next(records, None)
            number += 1
            yield pa.RecordBatch.from_pylist([{"name": name, "records": count, "bytes": size}])

    written = ordered.mapInArrow(write, "name string, records long, bytes long").toArrow().to_pylist()
    manifest = sorted(written, key=lambda x: x["name"])
    write_manifest(folder, manifest)
    return manifest


def _records(rows: Iterator[tuple], date: str) -> Iterator[bytes]:
    """Compressed records; of each id come first the digests that are revisits, then the pages."""
    for id, own in groupby(rows, key=lambda row: row[1]):
        revisits, number = {}, 0
        for _, _, url, payload, first in own:
            if first is not None:
                revisits[payload] = first, url
                continue
            digest = hashlib.sha1(payload)
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            extra = [("WARC-Target-URI", _uri(url)), ("WARC-Payload-Digest", f"sha1:{base64.b32encode(digest.digest()).decode()}")]
            kind, block = "response", http + payload
            if digest.digest() in revisits:
                earlier, earlier_url = revisits[digest.digest()]
                kind, block = "revisit", http
                extra += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _name(earlier, 0)), ("WARC-Refers-To-Target-URI", _uri(earlier_url))]
            yield _member(kind, _name(id, number), date, "application/http;msgtype=response", block, extra)
            number += 1


def _name(id: int, number: int) -> str:
    """Record id of the page's `number`-th record."""
    return f"<urn:x-page:{'none' if id == _NO_ID else id}:{number}>"


def _uri(url: str | None) -> str:
    return "".join(c if " " < c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url) if url else "about:blank"


def _member(kind: str, name: str, date: str, content: str, block: bytes, extra: list[tuple[str, str]] = []) -> bytes:
    fields = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Date", date), *extra,
              ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"), ("Content-Type", content), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of one file."""
    store, name = file_system(path)
    with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: a record is expected, not {line[:40]!r}")
            fields = {}
            while (line := file.readline()).strip():
                key, _, value = line.decode().partition(":")
                fields[key.lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each page record of a folder's files: `page_id`, `url`, `record_type`, `payload_bytes` and
    `payload_digest` of the full payload, `refers_to` (the response's page id, for revisits) and `payload` (null for
    revisits). A response whose payload doesn't fit its digest raises an error."""
    columns = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    schema = pa.schema(list(zip(columns, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()])))
    files = [(f"{folder}/{x['name']}",) for x in read_manifest(folder)]

    def page(name: str | None) -> int | None:
        return None if name is None or name.split(":")[2] == "none" else int(name.split(":")[2])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            for fields, block in read_records(path):
                if fields["warc-type"] == "warcinfo":
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                if kind == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"{path}: {fields['warc-record-id']} doesn't fit its digest")
                rows.append((page(fields["warc-record-id"]), fields["warc-target-uri"], kind,
                             int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0]), digest,
                             page(fields.get("warc-refers-to")), payload if kind == "response" else None))
                size += len(block)
                if size > 8 << 20 or len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    declared = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return spark.createDataFrame(files, "path string").repartition(max(1, len(files))).mapInArrow(read, declared)
