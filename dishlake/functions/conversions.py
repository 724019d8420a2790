"""Conversions available to field mappings, looked up by ``type`` or ``transform`` name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from dishlake.functions import numbers, statuses, text, times


class ValueType(Enum):
    """Conversion output types, each mapped to its Spark SQL type."""

    TEXT = "string"
    NUMBER = "double"
    BOOLEAN = "boolean"
    TIMESTAMP = "timestamp_ntz"

    @property
    def label(self) -> str:
        return self.name.lower()

    def null(self) -> Column:
        return lit(None).cast(self.value)


@dataclass(frozen=True)
class Conversion:
    """A rule that converts a trimmed cell to a typed value.

    Unparseable text converts to null. A ``strict`` conversion also treats that as an error.
    """

    kind: ValueType
    expression: Callable[..., Column]
    arguments: tuple = ()
    strict: bool = False

    def __call__(self, cell: Column) -> Column:
        return self.expression(cell, *self.arguments)

    def unless_null(self, cell: Column) -> Column:
        return when(cell.isNotNull(), self(cell))

    def rejects(self, cell: Column, value: Column) -> Column:
        """Return whether a strict conversion turned a non-empty ``cell`` into a null ``value``."""
        return (cell != "") & value.isNull() if self.strict else lit(False)


def _identity(cell: Column) -> Column:
    return cell


def _percent_or_unknown(cell: Column) -> Column:
    return coalesce(numbers.format_percent(cell), lit("unknown"))


KEEP_TEXT = Conversion(ValueType.TEXT, _identity)
OPTIONAL_TEXT = Conversion(ValueType.TEXT, text.empty_to_null)
MARKED_FLAG = Conversion(ValueType.BOOLEAN, text.equals_marker)
PERCENT_LABEL = Conversion(ValueType.TEXT, _percent_or_unknown)
DURATION = Conversion(ValueType.NUMBER, numbers.parse_duration_minutes, strict=True)
DAY_FIRST_TIMESTAMP = Conversion(
    ValueType.TIMESTAMP, times.parse_day_first_timestamp, strict=True
)

# Conversions by ``type`` name in stored field mappings. Excludes ``enum``, which needs a value list.
TYPES = {
    "string": OPTIONAL_TEXT,
    "number": Conversion(ValueType.NUMBER, numbers.parse_amount),
    "boolean": Conversion(ValueType.BOOLEAN, text.is_truthy),
    "date": Conversion(ValueType.TIMESTAMP, times.parse_timestamp),
}

# Conversions by ``transform`` name in stored field mappings.
TRANSFORMS = {
    "existsOrEmpty": KEEP_TEXT,
    "existsOrDefault": Conversion(ValueType.TEXT, text.fill_blank),
    "parseBoolean": MARKED_FLAG,
    "parsePercentage": PERCENT_LABEL,
    "timeToMinutes": DURATION,
    "parseDate": DAY_FIRST_TIMESTAMP,
    "parseDeliveryPlatform2Time": KEEP_TEXT,
    "parseDeliveryPlatform2DateTime": DAY_FIRST_TIMESTAMP,
    "deliveryType": Conversion(ValueType.TEXT, statuses.delivery_type),
    "deliveryPlatform1OrderStatus": Conversion(
        ValueType.TEXT, statuses.status_from_label
    ),
    "deliveryPlatform1Boolean": MARKED_FLAG,
    "deliveryPlatform1CancelledBy": KEEP_TEXT,
    "deliveryPlatform3OrderStatus": KEEP_TEXT,
    "deliveryPlatform2AcceptStatus": Conversion(
        ValueType.TEXT, statuses.auto_accept_status
    ),
}


def get_transform(name: str) -> Conversion:
    """Look up a transform by name. Unknown names pass the text through unchanged."""
    return TRANSFORMS.get(name, KEEP_TEXT)


def get_type_conversion(
    value_type: str | None, enum_values: Sequence[str] = ()
) -> Conversion:
    """Return the conversion for a declared type. Unknown or missing types default to text."""
    if value_type == "enum":
        return Conversion(
            ValueType.TEXT, text.normalize_enum_value, (tuple(enum_values),)
        )
    return TYPES.get(value_type, OPTIONAL_TEXT)
