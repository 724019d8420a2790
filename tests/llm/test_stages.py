"""Test that an interrupted pipeline run resumes after the last completed stage."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from dishlake.errors import ConfigurationError
from dishlake.llm.stages import run_stages
from tests.llm.corpus import index_by_id, documents


def write_documents(spark, directory, count) -> str:
    docs = documents(spark, [(n, "made up") for n in range(count)])
    docs.write.parquet(str(directory / "documents.parquet"))
    return str(directory)


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def failing_stage(spark, docs, data_dir):
    return docs.withColumn("text", raise_error("stopped halfway").cast("string"))


def test_resume_skips_completed_stages(spark, tmp_path):
    input_dir = write_documents(spark, tmp_path, 10)
    output_dir = str(tmp_path / "out [1]")
    with pytest.raises(PySparkException, match="stopped halfway"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("low", failing_stage)],
            input_dir,
            output_dir,
        )
    retry_stages = [("even", failing_stage), ("low", make_filter_stage("doc_id < 5"))]
    even_result, low_result = run_stages(spark, retry_stages, input_dir, output_dir)
    assert (
        even_result.row_count,
        low_result.row_count,
        sorted(index_by_id(low_result.rows)),
    ) == (5, 3, [0, 2, 4])


def test_rejects_existing_output_from_different_input_or_stages(spark, tmp_path):
    first_input, second_input = (
        write_documents(spark, tmp_path / name, 0) for name in ("first", "second")
    )
    stages = [("all", make_filter_stage("true"))]
    output_dir = str(tmp_path / "out")
    assert run_stages(spark, stages, first_input, output_dir)[0].row_count == 0
    with pytest.raises(ConfigurationError):
        run_stages(spark, stages, second_input, output_dir)
    with pytest.raises(ConfigurationError):
        run_stages(
            spark, [("other", make_filter_stage("true"))], first_input, output_dir
        )
