"""Executor-side I/O for export files. All further processing uses the DataFrame API."""

from __future__ import annotations

import hashlib
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIRST_LINE = re.compile(rb"[^\r\n]*")
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:(\w+):(?://([^/]*))?)?(.*)", location
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, prefix = _filesystem_cache[root]
    return filesystem, prefix.rstrip("/") + path


def list_folders(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each folder. Each ``name`` is a path suffix after ``root``."""
    filesystem, base_path = locate(root)
    for batch in batches:
        for folder in batch["name"].to_pylist():
            entries = filesystem.get_file_info(fs.FileSelector(base_path + folder))
            names = pa.array(
                [entry.path.removeprefix(base_path) for entry in entries], pa.string()
            )
            is_folder = pa.array(
                [e.type == fs.FileType.Directory for e in entries], pa.bool_()
            )
            yield pa.record_batch({"name": names, "is_folder": is_folder})


def iter_line_aligned_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield blocks of roughly ``block_bytes`` from the stream, split at line boundaries."""
    buffer = b""
    while chunk := stream.read(block_bytes):
        # Don't split on a trailing CR, which may be the first half of a CRLF.
        end = max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
        if end:
            yield buffer[:end]
        buffer = buffer[end:] + chunk
    if buffer:
        yield buffer


def _count_lines(block: bytes) -> int:
    newline_count = block.count(b"\n") + block.count(b"\r") - block.count(b"\r\n")
    return newline_count + (not block.endswith((b"\n", b"\r")))


def _inspect_file(location: str, block_bytes: int) -> dict:
    filesystem, path = locate(location)
    digest = hashlib.sha256()
    header = None
    blocks = []
    offset = 0
    line_count = 0
    with filesystem.open_input_file(path) as stream:
        for block in iter_line_aligned_blocks(stream, min(block_bytes, stream.size())):
            if header is None:
                header = _FIRST_LINE.match(block).group().decode("utf-8-sig", "replace")
            digest.update(block)
            blocks.append(
                {"offset": offset, "length": len(block), "first_line": line_count + 1}
            )
            offset += len(block)
            line_count += _count_lines(block)
    return {
        "file_hash": digest.hexdigest(),
        "byte_count": offset,
        "header_line": header,
        "total_rows": max(line_count - 1, 0),
        "blocks": blocks,
    }


def inspect_files(
    locations: pa.Array, block_bytes: int, result_type: pa.DataType
) -> pa.Array:
    """Hash each file in constant memory, recording its header and line-aligned block offsets."""
    return pa.array(
        [_inspect_file(location, block_bytes) for location in locations.to_pylist()],
        result_type,
    )


def read_blocks(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read each block into a ``text`` column, yielding batches of roughly ``batch_bytes``."""
    for batch in batches:
        texts, buffered_bytes = [], 0
        blocks = batch.select(["location", "offset", "length"]).to_pylist()
        for blocks_read, block in enumerate(blocks, start=1):
            filesystem, path = locate(block["location"])
            with filesystem.open_input_file(path) as file:
                content = file.read_at(block["length"], block["offset"])
            texts.append(content.decode(errors="replace"))
            buffered_bytes += block["length"]
            if buffered_bytes >= batch_bytes or blocks_read == len(blocks):
                batch_slice = batch.slice(blocks_read - len(texts), len(texts))
                yield batch_slice.append_column("text", pa.array(texts, pa.string()))
                texts, buffered_bytes = [], 0


def write_files(locations: pa.Array, contents: pa.Array) -> pa.Array:
    """Write each file to a hidden temp path and rename it, so readers never see a partial file."""
    for location, content in zip(locations.to_pylist(), contents):
        filesystem, path = locate(location)
        temp_path = posixpath.join(
            posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
        )
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content.as_buffer())
        filesystem.move(temp_path, path)
    return locations
