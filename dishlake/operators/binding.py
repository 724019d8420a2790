"""Match export files to integrations and identify the files that have not been loaded yet.

Integrations are embedded in the query plan as literals, so matching is a projection and needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_max,
    col,
    count,
    create_map,
    explode,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from dishlake.frames import skew_safe_join
from dishlake.functions.expressions import json_literal, let
from dishlake.integrations.model import Integration
from dishlake.schema import CONTENT_KEY

# A file must contain strictly more than this fraction of an integration's headers to match it.
DETECTION_THRESHOLD = 0.7


def lookup_by_integration(
    integrations: Sequence[Integration],
    get_value: Callable[[Integration], Any],
    data_type: str,
) -> Column:
    """Look up a literal of type ``data_type`` by ``integration_id``; null for unknown ids."""
    values_by_id = {
        integration.integration_id: get_value(integration)
        for integration in integrations
    }
    lookup_map = json_literal(values_by_id, f"map<string,{data_type}>")
    return try_element_at(lookup_map, col("integration_id").cast("string"))


def best_header_match(
    integrations: Sequence[Integration], threshold: float = DETECTION_THRESHOLD
) -> Column:
    """Return the ``score`` and ``integration_id`` of the best match for ``headers``, or null.

    The score is the fraction of an integration's headers found in the file. Extra headers are not
    penalised, and ties are broken by the lowest id.
    """
    candidates = sorted(
        (i for i in integrations if i.headers), key=lambda i: -i.integration_id
    )
    layouts = [
        {
            "integration_id": integration.integration_id,
            "preference": rank,
            "headers": integration.headers,
        }
        for rank, integration in enumerate(candidates)
    ]

    def score_layout(layout: Column, headers: Column) -> Column:
        score = size(array_intersect(layout["headers"], headers)) / size(
            layout["headers"]
        )
        fields = (layout[name].alias(name) for name in ("preference", "integration_id"))
        return when(score > threshold, struct(score.alias("score"), *fields))

    data_type = (
        "array<struct<integration_id:bigint,preference:int,headers:array<string>>>"
    )
    layout_array = json_literal(layouts, data_type)
    return array_max(
        let(
            "headers",
            lambda headers: transform(layout_array, lambda x: score_layout(x, headers)),
        )
    )


def requested_integration_id(integrations: Sequence[Integration]) -> Column:
    """Return the id of the integration whose name equals ``requested_integration``, or null."""
    ids_by_name = {
        integration.name: integration.integration_id for integration in integrations
    }
    return try_element_at(
        json_literal(ids_by_name, "map<string,bigint>"), col("requested_integration")
    )


def has_requested_integration() -> Column:
    return col("requested_integration") != ""


def detect_integrations(
    files: DataFrame, integrations: Sequence[Integration]
) -> DataFrame:
    """Match each file to an integration by headers only, and add the best match's ``score``."""
    matched = files.withColumn("match", best_header_match(integrations))
    detected = matched.select(*files.columns, "match.integration_id", "match.score")
    return _with_integration_details(detected, integrations)


def look_up_integrations(
    files: DataFrame, integrations: Sequence[Integration]
) -> DataFrame:
    """Look up the integration for files that explicitly request one, ignoring their headers."""
    requested = files.filter(has_requested_integration()).withColumn(
        "integration_id", requested_integration_id(integrations)
    )
    return _with_integration_details(requested, integrations)


def assign_integrations(
    files: DataFrame, integrations: Sequence[Integration]
) -> DataFrame:
    """Add ``integration_id``, ``integration_name`` and ``platform_id``; null if unmatched.

    Header detection applies only to files with no requested integration. It is not a fallback
    for an unknown requested name.
    """
    detected_id = best_header_match(integrations)["integration_id"]
    integration_id = when(
        has_requested_integration(), requested_integration_id(integrations)
    ).otherwise(detected_id)
    assigned = files.withColumn(
        "integration_id", when(col("header_line").isNotNull(), integration_id)
    )
    return _with_integration_details(assigned, integrations)


def get_matched_files(
    files: DataFrame, integrations: Sequence[Integration]
) -> DataFrame:
    return assign_integrations(files, integrations).filter(
        col("integration_id").isNotNull()
    )


def get_files_to_load(matched_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the first file for each content key that is not already in the ledger."""
    first_file = F.min(struct("file_id", "file_path")).alias("first")
    return (
        matched_files.groupBy(*CONTENT_KEY)
        .agg(first_file)
        .join(ledger, CONTENT_KEY, "left_anti")
        .select("first.*", *CONTENT_KEY)
    )


def with_first_file_id(files: DataFrame) -> DataFrame:
    """Add ``first_file_id``, the id of the earliest file with the same ``file_hash``."""
    first_file_ids = files.groupBy("file_hash").agg(
        F.min("file_id").alias("first_file_id")
    )
    return skew_safe_join(files, first_file_ids, "file_hash")


def detect_header_drift(
    matched_files: DataFrame, integrations: Sequence[Integration]
) -> DataFrame:
    """Report missing and unmapped headers per integration, with affected file and line counts."""
    expected_headers = lookup_by_integration(
        integrations, lambda i: i.headers, "array<string>"
    )
    headers_by_drift_kind = create_map(
        lit("missing"),
        array_except(expected_headers, "headers"),
        lit("extra"),
        array_except("headers", expected_headers),
    )
    file_columns = ["integration_name", "file_id", "total_rows"]
    return (
        matched_files.select(
            *file_columns, explode(headers_by_drift_kind).alias("drift_kind", "drifted")
        )
        .select(*file_columns, "drift_kind", explode("drifted").alias("header"))
        .groupBy("integration_name", "drift_kind", "header")
        .agg(
            count("*").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
            F.sum("total_rows").alias("line_count"),
        )
    )


def _with_integration_details(
    files: DataFrame, integrations: Sequence[Integration]
) -> DataFrame:
    return files.withColumns(
        {
            "integration_name": lookup_by_integration(
                integrations, lambda i: i.name, "string"
            ),
            "platform_id": lookup_by_integration(
                integrations, lambda i: i.platform_id, "bigint"
            ),
        }
    )
