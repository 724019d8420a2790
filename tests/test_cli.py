"""End-to-end CLI tests, from an empty directory to a report. All exports are synthetic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from dishlake.cli import BAD_REQUEST, SUCCESS, main
from dishlake.sources.feeds import PLATFORM2_ORDERS


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args: object, expect: int = SUCCESS) -> str:
        assert (
            main(["--warehouse", str(tmp_path / "warehouse"), *map(str, args)])
            == expect
        )
        return "".join(capsys.readouterr())

    return run_command


def test_missing_warehouse_reports_error_without_traceback(run):
    assert run("analyse", expect=BAD_REQUEST).startswith("error: no warehouse")
