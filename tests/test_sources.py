"""Tests for block-based reading of export files, scratch directories and row numbering."""

from __future__ import annotations

from itertools import accumulate, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, spark_partition_id

from dishlake.errors import ConfigurationError
from dishlake.operators.numbering import materialize_with_seq, with_running_totals
from dishlake.sources.archive import (
    EXPORT_ARCHIVE,
    inspect_archive,
    read_archived_lines,
    unpack_archive,
)
from dishlake.sources.exports import inspect_exports, list_exports, read_lines
from dishlake.sources.scratch import (
    ScratchFolder,
    require_shared_storage,
    get_shared_folder,
)
from dishlake.sources.tables import create_literal_df
from tests.sequential.lines import Export
from tests.support import assert_same_rows, create_df

# Every sequence of up to five line endings, letters and byte order marks, plus one long file.
TEXTS = [
    "".join(chars)
    for length in range(6)
    for chars in product("\r\né\ufeff", repeat=length)
]
TEXTS.append("header\r\n" + "".join(f"{n}\r\n\n" for n in range(1_500)))
EXPORTS = [
    Export({"file_id": n, "file_text": text}, []) for n, text in enumerate(TEXTS)
]


def assert_files_and_lines(files_df, lines_df) -> None:
    expected_files = [
        {
            **export.row,
            "file_hash": export.file_hash,
            "header_line": (
                export.raw_lines[0].removeprefix("\ufeff") if export.raw_lines else None
            ),
            "total_rows": len(export.raw_lines[1:]),
        }
        for export in EXPORTS
    ]
    assert_same_rows(
        files_df.select("file_id", "file_hash", "header_line", "total_rows"),
        expected_files,
    )
    expected_lines = [
        {**export.row, "line_no": line_no, "raw_line": raw_line}
        for export in EXPORTS
        for line_no, raw_line, _ in export.records()
    ]
    assert_same_rows(lines_df, expected_lines)


def test_read_lines_is_independent_of_block_size(spark, scratch):
    archive_df = create_df(spark, EXPORT_ARCHIVE, (export.row for export in EXPORTS))
    listing_df = unpack_archive(archive_df, scratch.new_path("files"), scratch)
    for block_bytes in (1, 2, 3, 1_000):
        files_df = inspect_exports(listing_df, block_bytes)
        assert_files_and_lines(files_df, read_lines(files_df, "file_id"))


def test_archived_lines_match_unpacked_files(spark):
    files_df = inspect_archive(
        create_df(spark, EXPORT_ARCHIVE, (export.row for export in EXPORTS))
    )
    assert_files_and_lines(files_df, read_archived_lines(files_df, "file_id"))


def test_large_file_is_split_across_all_cores(scratch, tmp_path):
    (tmp_path / "large.csv").write_text("header\n" + "line\n" * 20_000)
    files_df = inspect_exports(list_exports(str(tmp_path), scratch), block_bytes=1_000)
    partition_counts = (
        read_lines(files_df, "file_id").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) == 4
        and max(row["count"] for row in partition_counts) < 8_000
    )


def test_list_exports_skips_only_marker_files_and_sorts_by_path(scratch, tmp_path):
    export_names = [
        ".hidden.csv",
        "_acme/b.csv",
        "_may.csv",
        "a.csv",
        "a/b/c d.csv",
        "é.csv",
    ]
    for name in [*export_names, "_SUCCESS", "a/.c.csv.crc", "_temporary/0/part.csv"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    listing = list_exports(str(tmp_path), scratch).orderBy("file_id").collect()
    assert [row.file_path for row in listing] == [
        f"{tmp_path}/{name}" for name in export_names
    ]


def test_invalid_utf8_bytes_are_replaced(scratch, tmp_path):
    # Synthetic data that is deliberately not valid UTF-8.
    (tmp_path / "latin.csv").write_bytes(b"Caf\xe9\ncr\xeape\n")
    files_df = inspect_exports(list_exports(str(tmp_path), scratch))
    assert read_lines(files_df, "header_line").collect() == [
        ("Caf\ufffd", 2, "cr\ufffdpe")
    ]


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    shared_dir = Path(get_shared_folder(spark))
    entries_before = set(shared_dir.iterdir())
    with ScratchFolder(spark, "passing") as scratch:
        assert scratch.keep(spark.range(3), "rows").count() == 3
        assert len(set(shared_dir.iterdir()) - entries_before) == 1
    assert set(shared_dir.iterdir()) == entries_before


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_local_shared_storage_must_be_readable_by_executors(
    spark, tmp_path, monkeypatch
):
    require_shared_storage(spark, str(tmp_path / "mounted"))
    assert not list((tmp_path / "mounted").iterdir())
    unreadable_df = spark.range(1).select(raise_error("no such file"))
    monkeypatch.setattr(type(spark.read), "text", lambda *_: unreadable_df)
    with pytest.raises(ConfigurationError, match="don't share"):
        require_shared_storage(spark, str(tmp_path / "private"))


@pytest.mark.parametrize(
    ("keys", "numbers"),
    [
        ([7, 8, 10], [1, 2, 4]),
        ([-(2**63), 0, 2**63 - 2, 2**63 - 1], [1, 2, 3, 4]),
        ([], []),
    ],
)
def test_sequence_numbers_are_small_and_preserve_key_order(
    spark, scratch, keys, numbers
):
    df = create_literal_df(spark, [(key,) for key in reversed(keys)], "key bigint")
    numbered_df, _ = materialize_with_seq(df, "key", scratch)
    assert sorted(numbered_df.collect()) == list(zip(keys, numbers))


def test_running_totals_span_key_ranges_and_reset_per_group(spark):
    df = spark.range(-500, 500).withColumn("is_odd", col("id").bitwiseAND(1))
    totals_df = with_running_totals(df, "id", ["is_odd"], total=F.abs("id")).orderBy(
        "is_odd", "id"
    )
    expected = [
        *accumulate(map(abs, range(-500, 500, 2))),
        *accumulate(map(abs, range(-499, 500, 2))),
    ]
    assert [row.total for row in totals_df.collect()] == expected
