"""Web archives (WARC 1.1) written from and read into a table of payload chunks.

A payload is a run of rows with the record's identifier, a chunk number and at
most ``CHUNK`` bytes. Each row also carries how many bytes came so far and
their SHA-1, so no step holds a whole record: digests grow, archives are
written and archives are read chunk by chunk.

Archives are files of gzip members, one for each record. Executors write them
through PyArrow's file systems straight to the shared folder. A list of the
files that finished tasks wrote is stored beside them; readers use that list,
so files of tasks that were lost or ran twice do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
#: Compressed size from which a task starts another archive.
ARCHIVE = 1 << 30
RECORD = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk_no long, chunk binary, "
          "bytes_so_far long, digest_so_far string, last boolean")


def _base32(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _chunked(rows: DataFrame, payload: str) -> DataFrame:
    """One row for each chunk of ``payload``, in order; an empty payload is one empty chunk."""
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    chunks = F.greatest(F.ceil(F.octet_length(data) / CHUNK), F.lit(1)).cast("int")
    numbered = rows.withColumn("chunks", chunks).withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return (numbered.withColumn("chunk", F.substring(data, F.col("chunk_no") * CHUNK + 1, F.lit(CHUNK)))
            .withColumn("last", F.col("chunk_no") == F.col("chunks") - 1).drop(payload, "chunks"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha1, size = hashlib.sha1(), 0
    for batch in batches:
        ids, checks, sizes, digests = [], [], [], []
        for record, check, chunk, last in zip(*(batch.column(c) for c in ("record_id", "check", "chunk", "last")),
                                              strict=True):
            part = chunk.as_buffer()
            sha1.update(part)
            size += part.size
            if last.as_py():
                ids.append(record.as_py())
                checks.append(check.as_py())
                sizes.append(size)
                digests.append(_base32(sha1))
                sha1, size = hashlib.sha1(), 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.string()), pa.array(checks, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(digests, pa.string())], names=["record_id", "check", "size", "digest"])


def records(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html",
            min_revisit_bytes: int = 0) -> DataFrame:
    """What to write for each page: ``record_type``, ``refers_to``, ``size`` and ``digest`` beside url and payload.

    Of pages whose payloads are equal and have at least ``min_revisit_bytes``
    bytes, the one with the smallest ``page_id`` is a response and the others
    are revisits of it, without a payload. All other pages are responses. A
    page without an id is recorded under hashes of its URL and payload.
    """
    unnamed = F.concat_ws("-", F.lit("unnamed"), F.coalesce(F.md5(F.col(url).cast("string").cast("binary")), F.lit("none")),
                          F.md5(F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary")))
    page = pages.select(F.coalesce(F.col(page_id).cast("string"), unnamed).alias("record_id"),
                        F.col(url).cast("string").alias("target_uri"), F.col(payload).cast("string").alias("payload"))
    page = page.withColumn("check", F.xxhash64("payload"))
    parts = _chunked(page.select("record_id", "check", "payload"), "payload")
    sized = (parts.select("record_id", "check", "chunk", "last")
             .mapInArrow(_digests, "record_id string, check long, size long, digest string").distinct())
    named = sized.withColumn("id", F.col("record_id").try_cast(pages.schema[page_id].dataType))
    first = named.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"))
    judged = (named.join(first, "digest", "left")
              .withColumn("revisit", F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id")))
              .select("record_id", "check", "size", "digest", "revisit",
                      F.when(F.col("revisit"), F.col("first").cast("string")).alias("refers_to")))
    return page.join(judged, ["record_id", "check"]).select(
        "record_id", "target_uri", F.when(F.col("revisit"), "revisit").otherwise("response").alias("record_type"),
        "refers_to", "size", "digest", F.when(~F.col("revisit"), F.col("payload")).alias("payload"))


def _head(r: dict, date: str) -> bytes:
    """The WARC header and the HTTP header of a record."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {r['size']}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {r['record_type']}", f"WARC-Record-ID: <{RECORD}{quote(r['record_id'])}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{r['digest']}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (r['size'] if r['record_type'] == 'response' else 0)}"]
    if r["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + quote(r["target_uri"], safe="!#$%&'()*+,/:;=?@[]~"))
    if r["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{RECORD}{quote(r['refers_to'])}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*lines, "", ""]).encode() + http


def write(recorded: DataFrame, folder: str, date: str) -> None:
    """Write the rows of ``records`` as WARC files under ``folder``, dated ``date`` (ISO 8601, UTC)."""

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{base}/archives", recursive=True)
        names: list[str] = []
        out = None
        for batch in batches:
            heads = batch.drop_columns(["chunk"]).to_pylist()
            for r, chunk in zip(heads, batch.column("chunk"), strict=True):
                if r["chunk_no"] == 0:
                    if out is not None and out.tell() > ARCHIVE:
                        out.close()
                        out = None
                    if out is None:
                        names.append(f"archives/{uuid.uuid4().hex}.warc.gz")
                        out = store.open_output_stream(f"{base}/{names[-1]}", compression=None)
                    member = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(member.compress(_head(r, date)))
                out.write(member.compress(chunk.as_buffer()))
                if r["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["file"])

    _chunked(recorded, "payload").mapInArrow(archives, "file string").write.parquet(f"{folder}/files")


class _Reader:
    """Bytes of an archive's gzip members, one after another."""

    def __init__(self, stream) -> None:
        self.stream, self.packed, self.plain, self.member = stream, b"", bytearray(), None

    def more(self) -> bool:
        if not self.packed:
            self.packed = self.stream.read(CHUNK)
            if not self.packed:
                return False
        self.member = self.member or zlib.decompressobj(31)
        self.plain += self.member.decompress(self.packed, CHUNK)
        self.packed = self.member.unconsumed_tail or self.member.unused_data
        if self.member.eof:
            self.member = None
        return True

    def take(self, n: int) -> bytes:
        """The next bytes: at most ``n``, and at least one before the end."""
        while not self.plain and self.more():
            pass
        part = bytes(self.plain[:n])
        del self.plain[:n]
        return part

    def header(self) -> dict[str, str] | None:
        """The next lines up to an empty one, by name; None at the end."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self.more():
                return None
        lines = self.take(end + 4).decode().split("\r\n")
        return dict(x.split(": ", 1) for x in lines if ": " in x)


def _records_of(reader: _Reader) -> Iterator[tuple]:
    name = lambda x: unquote(x[1:-1].removeprefix(RECORD)) if x else None
    while (head := reader.header()) is not None:
        http = reader.header()
        size = int(http["Content-Length"])
        identity = (name(head["WARC-Record-ID"]), head["WARC-Type"], name(head.get("WARC-Refers-To")),
                    head.get("WARC-Target-URI"))
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if identity[1] == "revisit":
            yield (*identity, 0, None, size, digest, True)
        else:
            sha1, left, number = hashlib.sha1(), size, 0
            while left or not number:
                part = b""
                while len(part) < min(CHUNK, left):
                    more = reader.take(min(CHUNK, left) - len(part))
                    if not more:
                        raise ValueError(f"record {identity[0]} ends early")
                    part += more
                sha1.update(part)
                left -= len(part)
                yield (*identity, number, part, size - left, _base32(sha1), not left)
                number += 1
            if _base32(sha1) != digest:
                raise ValueError(f"record {identity[0]} does not have the digest in its header")
        for _ in range(4):
            reader.take(1)


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The chunks of all records under ``folder``; ``payloads=False`` checks them but leaves them out of the rows.

    In the row marked ``last``, ``bytes_so_far`` and ``digest_so_far`` are those
    of the whole payload. A revisit is one such row without a chunk, with
    the size and digest of the payload it refers to.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        types = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [x.split()[0] for x in CHUNKS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for file in batch.column("file").to_pylist():
                with store.open_input_stream(f"{base}/{file}", compression=None) as stream:
                    rows, size = [], 0
                    for row in _records_of(_Reader(stream)):
                        size += len(row[5] or b"")
                        rows.append(row if payloads else (*row[:5], None, *row[6:]))
                        if size > 8 * CHUNK or len(rows) >= 10_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    files = spark.read.schema("file string").parquet(f"{folder}/files")
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(chunks, CHUNKS)
