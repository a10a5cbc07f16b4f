"""Executor-side WARC file I/O. Records are streamed, so no file is fully loaded into memory."""

from __future__ import annotations

import gzip
import json
import posixpath
import re
import string
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader, BytesIO
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

from closebook.llm.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

INDEX_SUFFIX = ".index.json"
RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Header fields copied into the index, so that it can be queried without reading the archive.
_INDEXED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}


def normalise_file(source: str, target: str, level: int) -> int:
    """Recompress an archive in a single pass, with one gzip member per record, and index it.

    Returns the number of records. The index is committed last and acts as a completion marker.
    """
    n_records = 0
    with _open_input(source) as raw, _open_atomic_output(
        target + INDEX_SUFFIX
    ) as index, _open_atomic_output(target) as out:
        stream = BufferedReader(gzip.GzipFile(fileobj=raw), _CHUNK_BYTES)
        while header := _read_header(stream):
            fields, offset = _parse_header_fields(header), out.tell()
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            out.write(compressor.compress(header))
            for chunk in _read_block_chunks(stream, fields):
                out.write(compressor.compress(chunk))
            out.write(compressor.compress(RECORD_END) + compressor.flush())
            entry = {
                column: fields.get(name) for column, name in _INDEXED_HEADERS.items()
            }
            entry |= {"offset": offset, "length": out.tell() - offset}
            index.write(json.dumps(entry).encode() + b"\n")
            n_records += 1
    return n_records


def fetch_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the record header and block at each (``archive``, ``offset``, ``length``)."""
    headers, blocks, buffered_bytes = [], [], 0
    for member in _read_gzip_members(batches):
        stream = BytesIO(zlib.decompress(member, _GZIP_WBITS))
        header = _read_header(stream)
        headers.append(header)
        blocks.append(stream.read().removesuffix(RECORD_END))
        buffered_bytes += stream.tell()
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"header": headers, "block": blocks})
            headers, blocks, buffered_bytes = [], [], 0
    if headers:
        yield pa.record_batch({"header": headers, "block": blocks})


def _read_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for archive, archive_entries in groupby(entries, lambda entry: entry["archive"]):
        with _open_input(archive) as file:
            for entry in archive_entries:
                yield file.read_at(entry["length"], entry["offset"])


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(
            f"Expected the start of a WARC record, but found {line[:40]!r}."
        )
    lines = [line]
    while line not in (b"\r\n", b"\n", b""):
        if not (line := stream.readline()):
            raise ValueError("The archive ends within the header of a record.")
        lines.append(line)
    return b"".join(lines)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _read_block_chunks(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    if not fields.get("content-length", "").isdecimal():
        raise ValueError(
            f"Record {fields.get('warc-record-id')} has no valid Content-Length."
        )
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise ValueError(
                f"The archive ends within record {fields.get('warc-record-id')}."
            )
        remaining -= len(chunk)
        yield chunk


def _open_input(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success.

    A failed task leaves no visible partial file, and a retried task commits the same bytes.
    """
    fs, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.attempt-{uuid4().hex}"
    fs.create_dir(parent_dir)
    out = fs.open_output_stream(temp_path, compression=None, buffer_size=_CHUNK_BYTES)
    try:
        with out:
            yield out
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI for Arrow, which needs non-ASCII escaped and has only one S3 scheme."""
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )
