"""Split WARC files (ISO 28500), plain or gzipped per record, into hashed records, tolerating corrupt data."""

import base64
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from shelfpulse.llm.batches import SLICE_ROWS, Columns, map_batches
from shelfpulse.sources.files import HadoopFileSystem

READ_BYTES = 2**16
MAX_HEADER_LINES = 1000

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(_GZIP_MAGIC + rb"|WARC/\d")
_BLOCK_DIGESTS = ("sha1", "sha256", "sha512", "md5")


class Span(NamedTuple):
    """A byte range holding a record or unparseable data. A record is ``intact`` unless its digest check fails."""

    offset: int
    length: int
    readable: bool = False
    intact: bool = False
    record_id: str | None = None
    target_uri: str | None = None


class _GzipMember(io.RawIOBase):
    """Reader for the gzip member at the stream's position. A full read leaves the stream at the member's end."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                io.DEFAULT_BUFFER_SIZE
            )
            content = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise EOFError
        buffer[: len(content)] = content
        return len(content)


def _hash_next_bytes(stream: BinaryIO, length: int, algorithm: str) -> bytes:
    digest = hashlib.new(algorithm, usedforsecurity=False)
    while length:
        if not (data := stream.read(min(length, READ_BYTES))):
            raise EOFError
        digest.update(data)
        length -= len(data)
    return digest.digest()


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    if not stream.readline(READ_BYTES).startswith(b"WARC/"):
        return None
    headers = {}
    for _ in range(MAX_HEADER_LINES):
        if (line := stream.readline(READ_BYTES)) == b"\r\n":
            return headers
        name, _, value = line.decode(errors="replace").partition(":")
        headers.setdefault(name.lower(), value.strip())
    return None


def _read_record_at(stream: BinaryIO, offset: int) -> Span | None:
    stream.seek(offset)
    is_gzipped = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(offset)
    content = io.BufferedReader(_GzipMember(stream)) if is_gzipped else stream
    try:
        headers = _read_headers(content)
        if not headers or not re.fullmatch(
            "[0-9]{1,18}", headers.get("content-length", "")
        ):
            return None
        algorithm, _, expected = (
            headers.get("warc-block-digest", "").lower().replace("-", "").partition(":")
        )
        can_verify = algorithm in _BLOCK_DIGESTS
        actual = _hash_next_bytes(
            content, int(headers["content-length"]), algorithm if can_verify else "sha1"
        )
        if content.read(4) != b"\r\n\r\n":
            return None
        while is_gzipped and content.read(READ_BYTES):
            pass
    except (EOFError, zlib.error):
        return None
    intact = not can_verify or expected.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )
    identifiers = headers.get("warc-record-id"), headers.get("warc-target-uri")
    return Span(offset, stream.tell() - offset, True, intact, *identifiers)


def _find_next_record(stream: BinaryIO, offset: int, size: int) -> Span | None:
    """Return the first readable record at or after ``offset``, or None."""
    if record := _read_record_at(stream, offset):
        return record
    for start in range(offset + 1, size, READ_BYTES):
        stream.seek(start)
        for match in _RECORD_START.finditer(stream.read(READ_BYTES + len(b"WARC/"))):
            if record := _read_record_at(stream, start + match.start()):
                return record
    return None


def iter_file_spans(stream: BinaryIO, size: int) -> Iterator[Span]:
    """Yield spans that cover a file without gaps or overlaps. A gzip member with several records is one span."""
    offset = 0
    while offset < size and (record := _find_next_record(stream, offset, size)):
        if record.offset > offset:
            yield Span(offset, record.offset - offset)
        yield record
        offset = record.offset + record.length
    if offset < size:
        yield Span(offset, size - offset)


def hash_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row per WARC span under a folder: ``file``, the ``Span`` fields and the SHA-256 ``digest``.

    ``file`` is relative to the folder. Spark lists the files and partitions them by size. Tasks stream
    them through Arrow's file systems, so neither a file nor a record has to fit in memory.
    """
    hadoop_fs, hadoop_path = HadoopFileSystem(spark).locate(folder)
    root = hadoop_fs.makeQualified(hadoop_path).toString()
    files = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )

    def hash_file_spans(name: str) -> Iterator[tuple]:
        arrow_fs, base_path = fs.FileSystem.from_uri(quote(root, safe=":/@"))
        with arrow_fs.open_input_file(f"{base_path}/{name}") as input_file:
            stream = io.BufferedReader(input_file, 16 * READ_BYTES)
            for span in iter_file_spans(stream, input_file.size()):
                stream.seek(span.offset)
                yield name, *span, _hash_next_bytes(stream, span.length, "sha256")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for name in batch.column(0).to_pylist()
            for row in hash_file_spans(name)
        )
        return (list(zip(*chunk)) for chunk in itertools.batched(rows, SLICE_ROWS))

    output_schema = (
        "file string, offset bigint, length bigint, readable boolean, intact boolean,"
        " record_id string, target_uri string, digest binary"
    )
    return map_batches(
        files.select(substr("path", lit(len(root.rstrip("/")) + 2))),
        process_batches,
        output_schema,
    )
