"""Build, read and split WARC archives, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liveboard.llm.documents import map_batches, to_utf8_bytes
from liveboard.operators.joins import union_all
from liveboard.sources.files import SharedPath

_GZIP_MAGIC = b"\x1f\x8b\x08"
# The zlib wbits value that selects the gzip format.
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/\d\.\d\d?\r\n")
_MAX_RECORD_START_BYTES = 11
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_RECORD_ID = re.compile(rb"\r\nwarc-record-id:[ \t]*([^\r\n]*)", re.IGNORECASE)
_MAX_HEADER_BYTES = 1 << 20
# Archives are buffered in large blocks and parsed in small chunks.
_BUFFER_BYTES = 8 << 20
_READ_STEP_BYTES = 1 << 13


class Segment(NamedTuple):
    """A byte range of a stored archive: one record, or unreadable data if ``record_id`` is None."""

    offset: int
    length: int
    record_id: str | None
    digest: str


def build_response_record(
    key: Column, url: Column, html: Column, fetched_at: datetime
) -> Column:
    """Serialize a page as a binary WARC response record with an id derived from ``key``.

    ``fetched_at`` is in UTC. A null URL or page is treated as empty, and line breaks are stripped
    from the URL.
    """
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
    )
    block = F.concat(F.lit(http_header), to_utf8_bytes(html))
    digest = F.md5(to_utf8_bytes(key.cast("string")))
    warc_header = F.format_string(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\n"
        f"WARC-Date: {fetched_at:%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: %s\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n",
        F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        F.translate(F.coalesce(url, F.lit("")), "\r\n", ""),
        F.octet_length(F.coalesce(html, F.lit(""))) + len(http_header),
    )
    return F.concat(to_utf8_bytes(warc_header), block, F.lit(_BLANK_LINE))


def pack_archives(
    records: DataFrame, archive_bytes: int = 64 << 20, level: int = 6
) -> DataFrame:
    """Compress the ``record`` column into rows of ``archive`` (a file name) and ``content``.

    Each task rolls over to a new archive on reaching ``archive_bytes``, so no shuffle is needed.
    Archives are named by their content digest. Null records are skipped.
    """

    def finalize_archive(content: bytearray) -> Sequence:
        return [f"{sha256(content).hexdigest()[:32]}.warc.gz"], [bytes(content)]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        content = bytearray()
        for batch in batches:
            for record in batch["record"]:
                content += zlib.compress(record.as_buffer(), level, _GZIP_WBITS)
                if len(content) >= archive_bytes:
                    yield finalize_archive(content)
                    content.clear()
        if content:
            yield finalize_archive(content)

    return map_batches(
        records.select("record").dropna(),
        pack_batches,
        "archive string, content binary",
    )


def find_replicas(
    spark: SparkSession, folders: Mapping[str, str], load_content: bool = False
) -> DataFrame:
    """List the WARC files in each named folder: ``replica``, ``archive`` (relative path), ``path``.

    Tasks stream each path through PyArrow's file systems, so files may be of any size. For storage
    that only Spark can access, ``load_content`` returns each file's ``content`` instead of its
    ``path``, up to 2 GB per file.
    """

    def read_replica(name: str, folder: str) -> DataFrame:
        fs, path = SharedPath(spark, folder).hadoop()
        prefix = fs.makeQualified(path).toString().rstrip("/") + "/"
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
        )
        return reader.load(folder, "binaryFile").select(
            F.lit(name).alias("replica"),
            F.substr("path", F.lit(len(prefix) + 1)).alias("archive"),
            "content" if load_content else "path",
        )

    return union_all(read_replica(name, folder) for name, folder in folders.items())


def open_archive(source: bytes | str | None) -> BinaryIO:
    """Open an archive from its content or its Spark-style path. None opens as an empty file."""
    if not isinstance(source, str):
        return io.BytesIO(source or b"")
    fs, path = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", source), safe=":/@"))
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def segments(file: BinaryIO) -> Iterator[Segment]:
    """Split an archive into segments covering each byte once, resuming after any corrupt data."""
    size = file.seek(0, io.SEEK_END)
    last_stop = search_offset = 0
    while candidate := _find_next_record_start(file, search_offset):
        start, is_gzip = candidate
        stop, header = (_read_gzip_record if is_gzip else _read_plain_record)(
            file, start, size
        )
        search_offset = start + 1
        if id_match := _RECORD_ID.search(header):
            if last_stop < start:
                yield _segment(file, last_stop, start, None)
            yield _segment(file, start, stop, id_match[1].decode(errors="replace"))
            last_stop = search_offset = stop
    if last_stop < size or not size:
        yield _segment(file, last_stop, size, None)


def _read(file: BinaryIO, offset: int, n_bytes: int) -> bytes:
    file.seek(offset)
    return file.read(n_bytes)


def _segment(file: BinaryIO, start: int, stop: int, record_id: str | None) -> Segment:
    digest = sha256()
    for offset in range(start, stop, _READ_STEP_BYTES):
        digest.update(_read(file, offset, min(_READ_STEP_BYTES, stop - offset)))
    return Segment(start, stop - start, record_id, digest.hexdigest())


def _find_next_record_start(file: BinaryIO, offset: int) -> tuple[int, bool] | None:
    """Return the offset of the next candidate record and whether it is gzipped, or None."""
    while chunk := _read(file, offset, _READ_STEP_BYTES + _MAX_RECORD_START_BYTES):
        if match := _RECORD_START.search(chunk):
            return offset + match.start(), match[0] == _GZIP_MAGIC
        offset += min(_READ_STEP_BYTES, len(chunk))
    return None


def _read_plain_record(file: BinaryIO, start: int, size: int) -> tuple[int, bytes]:
    """Return the end offset and header of the record at ``start``, or no header if corrupt."""
    prefix = _read(file, start, _READ_STEP_BYTES)
    if _BLANK_LINE not in prefix:
        prefix = _read(file, start, _MAX_HEADER_BYTES)
    header = prefix.partition(_BLANK_LINE)[0]
    if length_match := _CONTENT_LENGTH.search(header):
        block_end = start + len(header) + len(_BLANK_LINE) + int(length_match[1])
        if block_end < size and _read(file, block_end, len(_BLANK_LINE)) == _BLANK_LINE:
            return block_end + len(_BLANK_LINE), header
    return start, b""


def _read_gzip_record(file: BinaryIO, start: int, size: int) -> tuple[int, bytes]:
    """Like ``_read_plain_record`` for a gzip member, decompressed in chunks to bound memory."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    for offset in range(start, size, _READ_STEP_BYTES):
        chunk = _read(file, offset, _READ_STEP_BYTES)
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            break
        if decompressor.eof:
            return (
                offset + len(chunk) - len(decompressor.unused_data),
                prefix.partition(_BLANK_LINE)[0],
            )
    return start, b""
