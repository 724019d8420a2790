"""Read and write WARC 1.1 archives (ISO 28500) on executors, streaming one record at a time.

Archives are accessed through ``pyarrow.fs``. Each record is a separate gzip member, as other WARC
tools expect. Each task attempt writes uniquely named files, and Spark commits only the successful
attempt's paths to the folder's manifest, so retries never duplicate or interleave records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from dishlake.frames import repartition_across_cores
from dishlake.sources.filesystem import Folder, escape_glob

# Digests are lowercase hex SHA-1. A revisit has no payload and carries its original's digest.
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "original_url": pa.string(),
        "original_date": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_READ_SCHEMA = pa.schema(
    [
        *RECORD_SCHEMA,
        ("stored_bytes", pa.int64()),
        ("path", pa.string()),
        ("position", pa.int64()),
    ]
)
# Maps columns to standard WARC header fields. WARC-Page-ID is a custom extension.
_WARC_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "page_id": "WARC-Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_MAX_BATCH_BYTES = 8 << 20
_MAX_BATCH_ROWS = 4096
_MANIFEST_NAME = "_manifest"


def write_archives(
    records: DataFrame, output_dir: str, archive_bytes: int = 1 << 30
) -> DataFrame:
    """Write records to a new folder without a shuffle, and return each archive's ``path``.

    A task rolls over to a new archive after writing ``archive_bytes``. Records are never split.
    """
    output_folder = Folder(records.sparkSession, output_dir)
    base_path = output_folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = map(_encode_record, _rows(batches))
        for first_member in members:
            path = f"{base_path}/{uuid.uuid4().hex}.warc.gz"
            _write_archive(path, chain([first_member], members), archive_bytes)
            yield pa.record_batch({"path": [path]})

    manifest = records.select(*RECORD_SCHEMA.names).mapInArrow(
        write_partition, "path string"
    )
    manifest.write.parquet(output_folder.child(_MANIFEST_NAME))
    return list_archives(records.sparkSession, output_dir)


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``path`` of each archive that ``write_archives`` has committed to a folder."""
    manifest_path = escape_glob(Folder(spark, archive_dir).child(_MANIFEST_NAME))
    return spark.read.schema("path string").parquet(manifest_path)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from each ``path``, gzipped or uncompressed.

    Each row includes that ``path``, its ``position`` in the archive and its ``stored_bytes``. A
    response's digest is recomputed from its payload, ignoring the header value. If ``payloads`` is
    false, ``payload`` is null. A corrupt archive fails the job with an error that names its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            _read_archive(row["path"]) for row in _rows(batches)
        )
        return _batches(
            record if payloads else record | {"payload": None} for record in records
        )

    return repartition_across_cores(archives.select("path")).mapInArrow(
        read_partition, from_arrow_schema(_READ_SCHEMA)
    )


def read_archives_with_updates(archives: DataFrame, updates: DataFrame) -> DataFrame:
    """Like ``read_archives``, but each update replaces the record at its path and position.

    Updates are partitioned by archive and merged in position order, so stored payloads are never
    shuffled and a task holds only one batch of records or updates at a time. Duplicate paths are
    read only once.
    """

    def apply_updates(rows: Iterator[dict]) -> Iterator[dict]:
        for path, archive_rows in groupby(rows, itemgetter("path")):
            pending_updates = (
                row for row in archive_rows if row["position"] is not None
            )
            next_update = next(pending_updates, None)
            for record in _read_archive(path):
                while next_update and next_update["position"] == record["position"]:
                    record = next_update
                    next_update = next(pending_updates, None)
                yield record

    updates_and_paths = updates.select(*_READ_SCHEMA.names).unionByName(
        archives.select("path"), allowMissingColumns=True
    )
    return (
        repartition_across_cores(updates_and_paths, "path")
        .sortWithinPartitions("path", "position")
        .mapInArrow(
            lambda batches: _batches(apply_updates(_rows(batches))),
            from_arrow_schema(_READ_SCHEMA),
        )
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append(record)
        buffered_bytes += record["stored_bytes"]
        if buffered_bytes >= _MAX_BATCH_BYTES or len(rows) >= _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve the filesystem. Hadoop paths are unescaped, so only scheme and host form the URI."""
    scheme, host, file_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.S
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), file_path
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{host or ''}/"
    )
    return filesystem, base_path.rstrip("/") + file_path


def _write_archive(path: str, members: Iterator[bytes], archive_bytes: int) -> None:
    filesystem, file_path = _locate(path)
    with filesystem.open_output_stream(file_path, compression=None) as archive:
        for member in members:
            archive.write(member)
            if archive.tell() >= archive_bytes:
                return


def _encode_record(record: Mapping) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {
        field: _UNSAFE_HEADER_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", str(record[column])
        )
        for column, field in _WARC_HEADER_NAMES.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = _format_digest(
            bytes.fromhex(record["payload_digest"])
        )
    fields["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    if record["http_head"]:
        fields["Content-Type"] = "application/http;msgtype=response"
    fields["Content-Length"] = len(block)
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_digest(header_value: str) -> str | None:
    """Normalize a base32 or hex SHA-1 digest to hex. Others can't be matched, so return None."""
    if match := re.fullmatch(
        r"sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", header_value.lower()
    ):
        return match[2] or base64.b32decode(match[1], casefold=True).hex()
    return None


def _read_archive(path: str) -> Iterator[dict]:
    filesystem, file_path = _locate(path)
    try:
        with io.BufferedReader(
            filesystem.open_input_stream(file_path), 1 << 20
        ) as archive:
            for position, (fields, block) in enumerate(_split_records(archive)):
                if fields.get("warc-type") in ("response", "revisit"):
                    yield _decode_record(fields, block) | {
                        "path": path,
                        "position": position,
                    }
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read the archive {path}: {error}") from error


def _split_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Split records by Content-Length, so a payload may safely contain WARC-like content."""
    for version_line in filter(bytes.strip, archive):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:20]!r}")
        fields = {}
        while line := archive.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.decode(errors="replace").lower()] = value.strip().decode(
                errors="replace"
            )
        length = int(fields.get("content-length", ""))
        block = archive.read(length)
        if len(block) != length:
            raise ValueError("its last record is cut short")
        yield fields, block


def _decode_record(fields: Mapping[str, str], block: bytes) -> dict:
    record = {
        column: fields.get(field.lower())
        for column, field in _WARC_HEADER_NAMES.items()
    }
    is_http = fields.get("content-type", "").startswith("application/http")
    payload_start = (
        match.end() if is_http and (match := _HEADER_TERMINATOR.search(block)) else 0
    )
    if record["record_type"] == "response":
        payload = block[payload_start:]
        digest = hashlib.sha1(payload).hexdigest()
    else:
        payload = None
        digest = _parse_digest(fields.get("warc-payload-digest", ""))
    has_page_id = re.fullmatch(r"-?[0-9]+", record["page_id"] or "")
    return record | {
        "page_id": int(record["page_id"]) if has_page_id else None,
        "payload_digest": digest,
        "http_head": block[:payload_start],
        "payload": payload,
        "stored_bytes": len(payload or b""),
    }
