"""Edge-case tests for row validation and order statuses under built-in and custom mappings."""

from __future__ import annotations

import json
from dataclasses import replace
from decimal import Decimal

from pyspark.sql.functions import array_join

from dishlake.integrations.model import Integration, StatusRule
from dishlake.operators import staging
from dishlake.operators.binding import detect_integrations
from dishlake.operators.mapping import ColumnMapper
from dishlake.sources.tables import create_literal_df
from tests.support import records

NUMBER = {"type": "number"}


def integration(
    number: int = 1, tables=("orders", "ratings"), **column_options: dict
) -> Integration:
    """Build an integration whose source headers match their target column names."""
    mapping = {
        target: {"target": target, **options}
        for target, options in column_options.items()
    }
    return Integration.parse(
        number, f"layout {number}", 1, json.dumps(mapping), tables, True
    )


def staged(spark, config: Integration, rows: list[dict]) -> list[dict]:
    valid_defaults = {"restaurant_name": "Corner", "platform_order_id": "1"}
    data = [
        tuple((valid_defaults | row).get(header) for header in config.headers)
        for row in rows
    ]
    raw_df = create_literal_df(
        spark, data, ", ".join(f"{header} string" for header in config.headers)
    )
    mapper = ColumnMapper.of(config)
    mapped_df = mapper.map_columns(
        raw_df, {header: header for header in config.headers}
    )
    return records(staging.prepare_for_storage(staging.stage_rows(mapped_df, mapper)))


def test_validates_boundary_values(spark):
    boundary_values = {
        "order_value": (
            ["0", "-0.004", "99999999.994"],
            ["-0.005", "99999999.995", "9" * 400],
        ),
        "rating_value": (["0", "5.004"], ["5.005", "-0.01", "10"]),
        "basket_size": (["1", "2.0", "2147483647", ""], ["0", "2.5", "2147483648"]),
        "prep_time_minutes": (["0"], ["-1", "0.5"]),
        "currency_code": (["🍕🍕🍕"], ["EURO"]),
        "delivery_type": (["PICKUP", ""], ["pickup"]),
        "restaurant_name": (["é" * 255], ["é" * 256, ""]),
        "restaurant_external_id": (["x" * 100], ["x" * 101]),
        "platform_order_id": (["0" * 100], ["0" * 101]),
        "auto_accept_status": (["x" * 50], ["x" * 51]),
    }
    numeric_columns = list(boundary_values)[:4]
    config = integration(
        **{name: NUMBER if name in numeric_columns else {} for name in boundary_values}
    )
    cases = [
        ({name: value}, name if value in invalid_values else None)
        for name, (valid_values, invalid_values) in boundary_values.items()
        for value in valid_values + invalid_values
    ]
    rows, expected = zip(*cases)
    assert (
        tuple(row["faulty_columns"] for row in staged(spark, config, rows)) == expected
    )


def test_amounts_use_decimal_half_up_rounding(spark):
    config = integration(restaurant_name={}, platform_order_id={}, order_value=NUMBER)
    rows = staged(
        spark,
        config,
        [{"order_value": f"{cents / 100:.2f}5"} for cents in range(2_000)],
    )
    assert [row["order_value"] for row in rows] == [
        Decimal(n + 1) / 100 for n in range(2_000)
    ]


def test_skip_takes_precedence_and_conversion_error_is_not_a_missing_value(spark):
    prep_time_options = {"transform": "timeToMinutes", "required": True}
    config = integration(
        restaurant_name={}, platform_order_id={}, prep_time_minutes=prep_time_options
    )
    rows = [
        {"prep_time_minutes": "0"},
        {"prep_time_minutes": ""},
        {"prep_time_minutes": "soon"},
        {"prep_time_minutes": "soon", "platform_order_id": ""},
    ]
    verdicts = [row["verdict"] for row in staged(spark, config, rows)]
    assert verdicts == ["loadable", "skipped", "conversion_error", "skipped"]


def test_status_rules_reachable_only_with_custom_mapping(spark):
    config = integration(
        restaurant_name={},
        platform_order_id={},
        cancelled_by={},
        completed_flag={"type": "boolean"},
        prep_time_minutes=NUMBER,
    )
    rows = [
        {"cancelled_by": "customer", "prep_time_minutes": "1"},
        {"cancelled_by": "Customer", "completed_flag": "1"},
        {"completed_flag": "1", "prep_time_minutes": "0"},
        {},
    ]
    expected = {
        StatusRule.LABEL: [
            "CANCELLED_CUSTOMER",
            "CANCELLED_RESTAURANT",
            "COMPLETED",
            "REJECTED",
        ],
        StatusRule.PREP_TIME: ["ACCEPTED", "COMPLETED", "COMPLETED", "COMPLETED"],
        StatusRule.ALWAYS_ACCEPTED: ["ACCEPTED"] * 4,
    }
    for rule, statuses in expected.items():
        results = staged(spark, replace(config, status_rule=rule), rows)
        assert [row["order_status"] for row in results] == statuses


def test_detection_requires_over_70_percent_header_match_and_prefers_lowest_id(spark):
    ten_columns = dict.fromkeys("abcdefghij", {})
    configs = [
        integration(3, **ten_columns),
        integration(2, **ten_columns),
        integration(1),
        integration(4, z={}),
    ]
    expected = {
        "abcdefg": None,
        "abcdefgg": None,
        "abcdefgH": None,
        "hgfedcbaxy": 2,
        "abcdefghz": 4,
    }
    files_df = create_literal_df(
        spark, [(list(headers),) for headers in expected], "headers array<string>"
    )
    detected_df = detect_integrations(files_df, configs)
    assert (
        dict(detected_df.select(array_join("headers", ""), "integration_id").collect())
        == expected
    )
