"""Transform mapped rows into candidate orders and ratings, and apply row-level validation.

A staged row holds the candidate values, neither rounded nor filtered, and a ``verdict``:

``skipped``           a required value is missing; ``missing_targets`` lists the fields
``conversion_error``  a strict conversion failed; ``unreadable_targets`` lists the fields
``constraint_error``  a value violates a warehouse constraint; ``violations`` lists the columns
``loadable``          the row passed all checks
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from decimal import Decimal
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, length, lit, rint, when

from dishlake.frames import prevent_filter_pushdown, repartition_if_small, wide_select
from dishlake.functions import statuses
from dishlake.functions.conversions import ValueType
from dishlake.functions.text import empty_to_null, fill_blank
from dishlake.functions.times import with_time_of_day
from dishlake.integrations.model import Integration, FieldMapping, StatusRule
from dishlake.operators.mapping import ColumnMapper
from dishlake.schema import (
    DEFAULT_CURRENCY,
    DEFAULT_DELIVERY_TYPE,
    DEFAULT_RATING_TYPE,
    DELIVERY_TYPES,
    MAX_LENGTH,
    MAX_MONEY,
    MAX_RATING,
    MINUTE_COLUMNS,
    ORDER_STATUSES,
    ORDER_VALUE_TYPES,
    RATING_DECIMAL,
)
from dishlake.sources.feeds import Feed

SKIPPED = "skipped"
CONVERSION_ERROR = "conversion_error"
CONSTRAINT_ERROR = "constraint_error"
LOADABLE = "loadable"

IDENTITY_COLUMNS = (
    "platform_id",
    "platform_order_id",
    "restaurant_name",
    "restaurant_external_id",
)
ORDER_COLUMNS = (*IDENTITY_COLUMNS, *ORDER_VALUE_TYPES)
RATING_VALUE_COLUMNS = ("rating_value", "rating_type", "review_comment", "rating_date")
RATING_COLUMNS = (*IDENTITY_COLUMNS, *RATING_VALUE_COLUMNS)

_HALF_CENT = Decimal("0.005")
_MAX_INT = 2**31 - 1
_ORDER_NUMERIC_COLUMNS = (
    "order_value",
    "basket_size",
    "discount_amount",
    *MINUTE_COLUMNS,
)


def stage_rows(
    mapped: DataFrame, mapper: ColumnMapper, *passthrough_columns: str
) -> DataFrame:
    """Return each mapped row's ``passthrough_columns``, candidate values and verdict.

    ``is_order`` and ``is_rating`` flag which candidate records a row produces. Rows that are
    skipped or fail conversion produce neither.
    """
    base_projection, *validation_projections = _build_projections(mapper)
    columns = (value.alias(name) for name, value in base_projection.items())
    projected = wide_select(mapped, *passthrough_columns, "platform_id", *columns)
    return prevent_filter_pushdown(
        reduce(DataFrame.withColumns, validation_projections, projected)
    )


def stage_feed(
    raw_df: DataFrame, feed: Feed, integration: Integration, *passthrough_columns: str
) -> DataFrame:
    """Map and stage a raw feed, keeping ``row_seq`` and any ``passthrough_columns``."""
    mapper = ColumnMapper.of(integration)
    mapped = mapper.map_columns(
        repartition_if_small(raw_df, "row_seq"), feed.column_by_header
    )
    return stage_rows(mapped, mapper, "row_seq", *passthrough_columns)


def prepare_for_storage(staged: DataFrame) -> DataFrame:
    """Cast numeric columns to their warehouse types and add the routing flags.

    Money and ratings are rounded half away from zero. ``faulty_columns`` lists the columns that
    made a row invalid.
    """
    numeric_types = {
        **{name: ORDER_VALUE_TYPES[name] for name in _ORDER_NUMERIC_COLUMNS},
        "rating_value": RATING_DECIMAL,
    }
    invalid_columns = coalesce("violations", "unreadable_targets")
    return staged.withColumns(
        {
            **{
                name: col(name).try_cast(data_type)
                for name, data_type in numeric_types.items()
            },
            **routing_columns(),
            "faulty_columns": when(is_invalid(), invalid_columns),
        }
    ).drop(
        "missing_targets", "unreadable_targets", "violations", "is_order", "is_rating"
    )


def affects_skipping(rule: FieldMapping) -> bool:
    """Return whether a missing value for this field mapping can cause a row to be skipped."""
    return rule.required or rule.target == "platform_order_id"


def is_loadable() -> Column:
    return col("verdict") == LOADABLE


def is_invalid() -> Column:
    return col("verdict").isin(CONVERSION_ERROR, CONSTRAINT_ERROR)


def routing_columns() -> dict[str, Column]:
    """Return a flag per target table. Any loadable row with a restaurant name registers it."""
    return {
        "to_restaurants": is_loadable() & col("restaurant_name").isNotNull(),
        "to_orders": is_loadable() & col("is_order"),
        "to_ratings": is_loadable() & col("is_rating"),
    }


@lru_cache(maxsize=16)
def _build_projections(mapper: ColumnMapper) -> list[dict[str, Column]]:
    """Build the staging projections. Each depends on the columns of the previous one."""
    has_rating_fields = (
        col("rating_value").isNotNull() & col("restaurant_name").isNotNull()
    )
    is_skipped = col("missing_targets") != ""
    has_conversion_error = col("unreadable_targets") != ""
    is_candidate = ~is_skipped & ~has_conversion_error
    verdict = (
        when(is_skipped, SKIPPED)
        .when(has_conversion_error, CONVERSION_ERROR)
        .when(col("violations") != "", CONSTRAINT_ERROR)
        .otherwise(LOADABLE)
    )
    return [
        {
            **_candidate_values(mapper),
            "missing_targets": _missing_targets(mapper),
            "unreadable_targets": _unparseable_targets(mapper),
            "is_order": _targets_table(mapper, "orders"),
            "is_rating": _targets_table(mapper, "ratings"),
        },
        {
            "is_order": is_candidate & col("is_order"),
            "is_rating": is_candidate & col("is_rating") & has_rating_fields,
        },
        {"violations": when(is_candidate, _constraint_violations())},
        {"verdict": verdict},
    ]


def _candidate_values(mapper: ColumnMapper) -> dict[str, Column]:
    def text_value(target: str) -> Column:
        return mapper.value(target, ValueType.TEXT)

    nullable_text_columns = (*IDENTITY_COLUMNS[1:], "auto_accept_status")
    return {
        **{name: empty_to_null(text_value(name)) for name in nullable_text_columns},
        **{
            name: mapper.value(name, ValueType.NUMBER)
            for name in (*_ORDER_NUMERIC_COLUMNS, "rating_value")
        },
        "order_status": _order_status(mapper),
        "order_datetime": _order_datetime(mapper),
        "delivery_type": fill_blank(text_value("delivery_type"), DEFAULT_DELIVERY_TYPE),
        "currency_code": fill_blank(text_value("currency_code"), DEFAULT_CURRENCY),
        "rating_type": lit(DEFAULT_RATING_TYPE),
        "review_comment": empty_to_null(text_value("comment")),
        "rating_date": mapper.value("rating_date", ValueType.TIMESTAMP),
    }


def _status_from_label(mapper: ColumnMapper) -> Column:
    fallback = statuses.status_from_canceller(
        mapper.value("cancelled_by", ValueType.TEXT),
        mapper.value("completed_flag", ValueType.BOOLEAN),
    )
    return coalesce(
        empty_to_null(mapper.value("order_status", ValueType.TEXT)), fallback
    )


def _status_from_prep_time(mapper: ColumnMapper) -> Column:
    return statuses.status_from_prep_time(
        mapper.value("prep_time_minutes", ValueType.NUMBER)
    )


def _status_from_counters(mapper: ColumnMapper) -> Column:
    return statuses.status_from_counters(
        mapper.value("customer_cancelled_count", ValueType.NUMBER),
        mapper.value("partner_cancelled_count", ValueType.NUMBER),
        mapper.value("order_status_raw", ValueType.TEXT),
    )


_STATUS_RULES = {
    StatusRule.LABEL: _status_from_label,
    StatusRule.PREP_TIME: _status_from_prep_time,
    StatusRule.CANCELLATION_COUNTERS: _status_from_counters,
}


def _order_status(mapper: ColumnMapper) -> Column:
    status_cases = [
        when(col("integration_id") == integration.integration_id, derive_status(mapper))
        for integration in mapper.integrations
        if (derive_status := _STATUS_RULES.get(integration.status_rule))
    ]
    return coalesce(*status_cases, lit("ACCEPTED"))


def _order_datetime(mapper: ColumnMapper) -> Column:
    timestamp = mapper.value("order_datetime", ValueType.TIMESTAMP)
    if not mapper.slots_of("order_time"):
        return timestamp
    has_separate_time = _matches_integration(
        mapper, lambda integration: integration.has_separate_time
    )
    combined = with_time_of_day(timestamp, mapper.value("order_time", ValueType.TEXT))
    return when(has_separate_time, combined).otherwise(timestamp)


def _matches_integration(
    mapper: ColumnMapper, predicate: Callable[[Integration], bool]
) -> Column:
    ids = [
        integration.integration_id
        for integration in mapper.integrations
        if predicate(integration)
    ]
    return col("integration_id").isin(ids) if ids else lit(False)


def _targets_table(mapper: ColumnMapper, table: str) -> Column:
    return _matches_integration(
        mapper, lambda integration: table in integration.target_tables
    )


def _concat_matching_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the names with at least one true condition, comma-separated in code point order."""
    by_name = defaultdict(list)
    for name, condition in conditions:
        by_name[name].append(condition)
    return concat_ws(
        ",", *(when(reduce(or_, by_name[name]), name) for name in sorted(by_name))
    )


def _missing_targets(mapper: ColumnMapper) -> Column:
    """List required targets with no value. Orders need an ID even if it is mapped as optional."""
    missing_checks = [
        (slot.rule.target, slot.is_missing())
        for slot in mapper.slots
        if slot.rule.required
    ]
    is_missing_order_id = _targets_table(mapper, "orders")
    for slot in mapper.slots_of("platform_order_id"):
        is_missing_order_id &= slot.cell.isNull() | slot.is_missing()
    return _concat_matching_names(
        [*missing_checks, ("platform_order_id", is_missing_order_id)]
    )


def _unparseable_targets(mapper: ColumnMapper) -> Column:
    strict_slots = (slot for slot in mapper.slots if slot.rule.conversion.strict)
    return _concat_matching_names(
        (slot.rule.target, slot.is_error()) for slot in strict_slots
    )


def _constraint_violations() -> Column:
    """List the columns that violate warehouse constraints. Range checks apply after rounding."""
    is_order = col("is_order")
    is_rating = col("is_rating")
    has_restaurant_name = col("restaurant_name").isNotNull()
    order_violations = {
        "order_status": ~col("order_status").isin(*ORDER_STATUSES),
        "delivery_type": ~col("delivery_type").isin(*DELIVERY_TYPES),
        "order_value": _is_out_of_range("order_value", MAX_MONEY),
        "discount_amount": _is_out_of_range("discount_amount", MAX_MONEY),
        "basket_size": _is_invalid_integer("basket_size", lowest=1),
        **{name: _is_invalid_integer(name, lowest=0) for name in MINUTE_COLUMNS},
        "currency_code": _is_too_long("currency_code"),
        "auto_accept_status": _is_too_long("auto_accept_status"),
        "restaurant_name": ~has_restaurant_name,
        "platform_order_id": col("platform_order_id").isNull(),
    }
    return _concat_matching_names(
        [
            *(
                (name, is_order & is_violated)
                for name, is_violated in order_violations.items()
            ),
            ("rating_value", is_rating & _is_out_of_range("rating_value", MAX_RATING)),
            (
                "platform_order_id",
                (is_order | is_rating) & _is_too_long("platform_order_id"),
            ),
            ("restaurant_name", _is_too_long("restaurant_name")),
            (
                "restaurant_external_id",
                (is_order | has_restaurant_name)
                & _is_too_long("restaurant_external_id"),
            ),
        ]
    )


def _is_too_long(name: str) -> Column:
    return length(name) > MAX_LENGTH[name]


def _is_out_of_range(name: str, highest: Decimal) -> Column:
    """Check whether the value, rounded to two decimal places, is below 0 or above ``highest``."""
    return (col(name) <= -float(_HALF_CENT)) | (
        col(name) >= float(highest + _HALF_CENT)
    )


def _is_invalid_integer(name: str, lowest: int) -> Column:
    value = col(name)
    return ~value.between(lowest, _MAX_INT) | (value != rint(value))
