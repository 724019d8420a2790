"""Build actionable error details for the senders of rejected or failed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    try_element_at,
    when,
)

from dishlake.functions.csv import header_positions, select_cells
from dishlake.integrations.model import Integration
from dishlake.operators.binding import has_requested_integration, lookup_by_integration
from dishlake.operators.outcomes import FAILED, REFUSED, UNMATCHED
from dishlake.sources.exports import read_lines

PATH_TOO_LONG = "path_too_long"
UNKNOWN_INTEGRATION = "unknown_integration"
UNKNOWN_HEADERS = "unknown_headers"


def find_invalid_cells(
    failed_df: DataFrame, integrations: Sequence[Integration]
) -> DataFrame:
    """Return each failed file's first invalid ``target``, with its ``header`` and ``cell`` value.

    Loads do not retain raw text, so the block containing ``error_line`` is re-read. ``header`` and
    ``cell`` are null if no header is mapped to the target.
    """

    def get_header_by_target(integration: Integration) -> dict[str, str]:
        pairs = zip(integration.headers, (rule.target for rule in integration.rules))
        return {target: header for header, target in sorted(pairs, reverse=True)}

    first_invalid_target = nullif(regexp_extract("fault", ": ([^,]*)", 1), lit(""))
    header_by_target = lookup_by_integration(
        integrations, get_header_by_target, "map<string,string>"
    )
    blocks_up_to_error = F.filter(
        "blocks", lambda block: block["first_line"] <= col("error_line")
    )
    error_locations_df = (
        failed_df.withColumn(
            "target", coalesce(first_invalid_target, lit("restaurant_name"))
        )
        .withColumn("header", try_element_at(header_by_target, col("target")))
        .withColumn("position", header_positions("headers", array("header")))
        .withColumn("blocks", F.slice(blocks_up_to_error, -1, 1))
    )
    lines_df = read_lines(
        error_locations_df, "file_id", "error_line", "target", "header", "position"
    )
    cell = select_cells(col("raw_line"), "position")[0].alias("cell")
    return lines_df.filter("line_no = error_line").select(
        "file_id", "target", "header", cell
    )


def with_error_details(files_df: DataFrame) -> DataFrame:
    """Add ``reason``, ``seen_text`` and ``error_message`` to explain why a file was not loaded.

    ``seen_text`` is the overlong path, unknown integration name, header line, or invalid cell.
    """
    outcome = col("outcome")
    is_unknown_integration = (outcome == UNMATCHED) & has_requested_integration()
    cases = [
        (outcome == REFUSED, lit(PATH_TOO_LONG), "file_path"),
        (is_unknown_integration, lit(UNKNOWN_INTEGRATION), "requested_integration"),
        (outcome == UNMATCHED, lit(UNKNOWN_HEADERS), "header_line"),
        (outcome == FAILED, substring_index("fault", ":", 1), "cell"),
    ]
    details = coalesce(
        *(when(condition, array(reason, text)) for condition, reason, text in cases)
    )
    cell_detail = when(
        col("header").isNotNull(), format_string("('%s' is '%s')", "header", "cell")
    )
    message = when(
        outcome == FAILED,
        concat_ws(
            " ", format_string("line %d: %s", "error_line", "fault"), cell_detail
        ),
    ).when(details.isNotNull(), format_string("%s: '%s'", details[0], details[1]))
    return files_df.withColumns(
        {"reason": details[0], "seen_text": details[1], "error_message": message}
    )
