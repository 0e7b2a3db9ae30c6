"""Read and write WARC files (ISO 28500), streaming one record at a time in each task.

Executors open files through `pyarrow.fs`, so the folder must be on a supported file system that
all executors can access: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gatetally.llm.batches import map_batches
from gatetally.llm.columns import empty_if_null
from gatetally.storage.files import Folder

_HEADER_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: resource\r\n"
    "WARC-Record-ID: <urn:uuid:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "WARC-Block-Digest: sha256:%s\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Content-Length: %s\r\n\r\n"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_RECORD_START = re.compile(re.escape(_GZIP_START) + b"|" + re.escape(_PLAIN_START))
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_GZIP_WBITS = zlib.MAX_WBITS | 16
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 16
_BUFFER_BYTES = 1 << 22

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "readable": pa.bool_(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "block": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, gzip_level: int = 1
) -> int:
    """Write `pages` (`page_id`, `url`, `html`) to a new folder and return the record count.

    Each partition becomes one file of individually compressed records. Files are committed
    atomically, so tasks are safe to retry. Null HTML is written as empty and a null URL as
    `about:blank`. Duplicate rows are written separately, and other columns are not read.
    """
    target = Folder(pages.sparkSession, folder)
    if target.has("."):
        raise FileExistsError(folder)
    target.create("_STARTED", b"")
    root = target.full_path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = _resolve_filesystem(root)
        tmp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        num_written = 0
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for batch in chain([first_batch], batches):
                for record in batch["record"]:
                    stream.write(
                        zlib.compress(record.as_buffer(), gzip_level, _GZIP_WBITS)
                    )
                num_written += len(batch)
        fs.move(tmp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz")
        yield pa.record_batch({"written": [num_written]})

    records = pages.select(_record(captured_at).cast("binary").alias("record"))
    total = (
        map_batches(records, write_partition, "written long")
        .agg(F.sum("written"))
        .first()[0]
    )
    target.create("_SUCCESS", b"")
    return total or 0


def read_warc(spark: SparkSession, folder: str, with_blocks: bool = True) -> DataFrame:
    """Recursively read the records of all `.warc` and `.warc.gz` files in a folder.

    `file` is relative to the folder; `offset`, `length` and `sha256` describe the raw stored bytes.
    Malformed bytes up to the next valid record produce one row with `readable` set to false, so
    every byte belongs to exactly one row. The same applies to records that fail their integrity
    check: the gzip checksum, or the block digest if uncompressed. Each task buffers a few
    megabytes, or one record if that is larger.
    """
    root = Folder(spark, folder).full_path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(root)
        rows, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with fs.open_input_file(f"{path}/{name}") as source:
                for row in _WarcFile(source).rows():
                    rows.append(
                        row | {"file": name} | ({} if with_blocks else {"block": None})
                    )
                    buffered_bytes += row["length"] + len(rows[-1].get("block") or b"")
                    if buffered_bytes > _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    listing = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_paths = listing.select(substr("path", lit(len(root) + 2)).alias("file"))
    return map_batches(
        relative_paths, read_partition, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def _resolve_filesystem(full_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", full_path), safe="/:@"))


def _record(captured_at: datetime) -> Column:
    html = empty_if_null("html")
    url = coalesce("url", lit("about:blank"))
    for character in " \r\n":
        url = replace(url, lit(character), lit(quote(character)))
    digest = sha2(html, 256)
    id_hash = md5(concat_ws(" ", "page_id", url, digest))
    record_id = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    header = format_string(
        _HEADER_TEMPLATE, record_id, date, url, digest, octet_length(html)
    )
    return concat(header, html, lit(_BLANK_LINE.decode()))


class _WarcFile:
    """A buffered WARC reader for mostly sequential access."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._size = source, source.size()
        self._buffer, self._buffered_from = b"", 0

    def rows(self) -> Iterator[dict]:
        offset = last_record_end = 0
        while offset < self._size:
            try:
                end, fields, block = self._record_at(offset)
            except (ValueError, KeyError, zlib.error):
                offset = self._next_start(offset + 1)
                continue
            if last_record_end < offset:
                yield self._stored(last_record_end, offset) | {"readable": False}
            yield self._stored(offset, end) | {
                "readable": True,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
                "block": block,
            }
            offset = last_record_end = end
        if last_record_end < self._size:
            yield self._stored(last_record_end, self._size) | {"readable": False}

    def _record_at(self, offset: int) -> tuple[int, dict[str, str], bytes]:
        """Return the record's end offset, header fields and block. Raise if it is invalid."""
        if self._read(offset, len(_GZIP_START)) == _GZIP_START:
            end, content = self._inflated(offset)
            start, length, fields = _parse_header(content[:_MAX_HEADER_BYTES])
        else:
            start, length, fields = _parse_header(self._read(offset, _MAX_HEADER_BYTES))
            end = offset + start + length + len(_BLANK_LINE)
            if end > self._size:
                raise ValueError("the record is cut off")
            content = self._read(offset, end - offset)
            if _is_digest_mismatch(
                fields.get("warc-block-digest", ""), content[start : start + length]
            ):
                raise ValueError("the block is not the one that its header describes")
        if length < 0 or content[start + length :] != _BLANK_LINE:
            raise ValueError("the record does not end where its header says")
        return end, fields, content[start : start + length]

    def _inflated(self, offset: int) -> tuple[int, bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if offset == self._size:
                raise ValueError("the record is cut off")
            chunk = self._read(offset, _CHUNK_BYTES)
            parts.append(decompressor.decompress(chunk))
            offset += len(chunk)
        return offset - len(decompressor.unused_data), b"".join(parts)

    def _next_start(self, offset: int) -> int:
        for start in range(offset, self._size, _CHUNK_BYTES):
            if match := _RECORD_START.search(
                self._read(start, _CHUNK_BYTES + len(_PLAIN_START))
            ):
                return start + match.start()
        return self._size

    def _stored(self, start: int, end: int) -> dict:
        digest = hashlib.sha256()
        for offset in range(start, end, _BUFFER_BYTES):
            digest.update(self._read(offset, min(_BUFFER_BYTES, end - offset)))
        return {"offset": start, "length": end - start, "sha256": digest.digest()}

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset < self._buffered_from or end > self._buffered_from + len(
            self._buffer
        ):
            self._buffer = self._source.read_at(max(length, _BUFFER_BYTES), offset)
            self._buffered_from = offset
        return self._buffer[offset - self._buffered_from : end - self._buffered_from]


def _is_digest_mismatch(block_digest: str, block: bytes) -> bool:
    """Return whether the block fails its digest check. Unknown algorithms and encodings pass."""
    algorithm, _, expected = block_digest.lower().rstrip("=").partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, block).digest()
    encoded_digests = digest.hex(), b32encode(digest).decode().lower().rstrip("=")
    return any(
        len(actual) == len(expected) and actual != expected
        for actual in encoded_digests
    )


def _parse_header(content: bytes) -> tuple[int, int, dict[str, str]]:
    """Return the block offset, block length and header fields keyed by lowercase name."""
    if not _VERSION_LINE.match(content):
        raise ValueError("no record starts here")
    end = content.index(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in content[:end].decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    return end + len(_BLANK_LINE), int(fields["content-length"]), fields
