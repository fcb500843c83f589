"""Web archives: write records, turn whole-file gzip streams into one member per record, and read by index."""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm.storage import written
from clickscore.session import fresh_path

CHUNK = 1 << 20
#: Payload bytes after which a task starts its next archive.
ARCHIVE_BYTES = 256 << 20
LEVEL = 6
INDEX = "path string, offset long, length long, record_id string, record_type string"
GZIP = 16 + zlib.MAX_WBITS


def header_block(fields: list[tuple[str, object]], first: str) -> bytes:
    """A first line and named fields, ended by an empty line."""
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields), "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One archive record: a response with its payload, or a revisit that names the response holding it.

    A revisit keeps the response's HTTP header, and with it the payload's length.
    """
    http = header_block([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    body = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>")]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(url.splitlines())))
    fields.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    return header_block(fields, "WARC/1.1") + body + b"\r\n\r\n"


def fields_of(block: bytes) -> dict[str, str]:
    """The named fields of a header, by lower-case name."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def digest_of(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class NewFile:
    """A file that gets its name only once complete, so an attempt that is lost leaves no half archive."""

    def __init__(self, uri: str):
        self.system, self.path = fs.FileSystem.from_uri(uri)
        self.system.create_dir(posixpath.dirname(self.path), recursive=True)
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"
        self.stream, self.size = self.system.open_output_stream(self.part, compression=None), 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        self.stream.close()
        self.system.move(self.part, self.path)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, payload, refers_to) rows to archives, each one gzip stream; returns their ``path``.

    An attempt that runs twice writes archives of its own names, and only those
    of the attempt that Spark keeps are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = squeeze = path = None
        held = 0
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(i) for i in range(4)), strict=True):
                if file is None:
                    path, squeeze, held = f"{folder}/{uuid.uuid4().hex}.warc.gz", zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), 0
                    file = NewFile(path)
                body = payload.as_py()
                file.write(squeeze.compress(record(page_id.as_py(), url.as_py(), body, digest_of(body), refers_to.as_py())))
                held += len(body)
                if held >= ARCHIVE_BYTES:
                    file.write(squeeze.flush())
                    file.close()
                    file = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if file is not None:
            file.write(squeeze.flush())
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return records.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string")


def inflated(path: str) -> Iterator[bytes]:
    """The content of a gzip file in pieces, whether it has one member or many."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_stream(name, compression=None) as stream:
        unpack = zlib.decompressobj(GZIP)
        while data := stream.read(CHUNK):
            while data:
                yield unpack.decompress(data, CHUNK)
                data = unpack.unconsumed_tail
                if unpack.eof:
                    data, unpack = unpack.unused_data, zlib.decompressobj(GZIP)
        while rest := unpack.decompress(unpack.unconsumed_tail, CHUNK):
            yield rest


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """(fields, content in pieces) of each record in a stream; the content must be read before the next record."""
    held = bytearray()

    def more() -> bool:
        piece = next(pieces, None)
        held.extend(piece or b"")
        return piece is not None

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0 and more():
            pass
        if end < 0:
            if held.strip():
                raise ValueError("the archive ends within a record's header")
            return
        head = bytes(held[: end + 4])
        del held[: end + 4]
        fields = fields_of(head)

        def content(left: int = int(fields["content-length"]) + 4, head: bytes = head) -> Iterator[bytes]:
            yield head
            while left:
                if not held and not more():
                    raise ValueError("the archive ends within a record")
                piece = bytes(held[:left])
                del held[:left]
                left -= len(piece)
                yield piece

        yield fields, content()


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``path``) with one gzip member per record; returns the stored offset index.

    Each archive is inflated once as a stream, so neither an archive nor a record
    is held whole. Beside every new archive lies its index as a tab-separated file
    of the same name ending in ``.idx``. A truncated archive is an error.
    """
    columns = [c.split()[0] for c in INDEX.split(", ")]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                file, rows = NewFile(target), []
                for fields, pieces in split_records(inflated(path)):
                    start, squeeze = file.size, zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                    for piece in pieces:
                        file.write(squeeze.compress(piece))
                    file.write(squeeze.flush())
                    rows.append((target, start, file.size - start, fields.get("warc-record-id", ""), fields.get("warc-type", "")))
                file.close()
                sidecar = NewFile(f"{target}.idx")
                sidecar.write("".join("\t".join(map(str, row[1:])) + "\n" for row in rows).encode())
                sidecar.close()
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=columns)

    return written(archives.select("path").mapInArrow(rewrite, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records named by an index, each by its own offset.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to. Length
    and digest are taken from a response's payload, from a revisit's header fields.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if path != opened:
                    system, name = fs.FileSystem.from_uri(path)
                    opened, stream = path, system.open_input_file(name)
                stream.seek(offset)
                head, _, body = zlib.decompress(stream.read(length), GZIP).partition(b"\r\n\r\n")
                fields = fields_of(head)
                http, _, payload = body[: int(fields["content-length"])].partition(b"\r\n\r\n")
                kind = fields["warc-type"]
                whole = kind == "response"
                size = len(payload) if whole else int(fields_of(http)["content-length"])
                digest = digest_of(payload) if whole else fields["warc-payload-digest"].removeprefix("sha1:")
                rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), size, digest, kind, number(fields.get("warc-refers-to"))))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return index.select("path", "offset", "length").mapInArrow(fetch, schema)


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write every page to web archives, normalise them and read all records back through the index.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest page_id is stored as a response; the others are revisits that refer to
    it, as are pages without an id. A null page is an empty payload. Pages that
    repeat the kept id are responses too.
    """
    spark: SparkSession = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.length("payload") >= min_bytes).groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("kept"))
    shared = written(shared.where("n > 1").select("digest", "kept"), "shared-payloads")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to")
    records = rows.join(shared, "digest", "left").select("page_id", "url", "payload", other)
    archives = written(write_archives(records, fresh_path(spark, "llm", "streams")), "archives")
    # One row per archive: spread them, since each is a task's worth of work.
    spread = archives.repartition(max(1, archives.count()))
    return read_records(normalise(spread, fresh_path(spark, "llm", "members")))
