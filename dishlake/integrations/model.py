"""Integration config models used to build the mapping plans."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Any

from pyspark.sql import DataFrame

from dishlake.errors import ConfigurationError
from dishlake.functions.conversions import (
    Conversion,
    ValueType,
    get_transform,
    get_type_conversion,
)
from dishlake.schema import INTEGRATIONS

# Mappings are embedded in the query plan as literals, so the integrations table must stay small.
MAX_INTEGRATIONS = 10_000


class StatusRule(Enum):
    """How order status is derived for an integration."""

    ALWAYS_ACCEPTED = auto()
    # Use the mapped status, falling back to the cancelling party and the completion flag.
    LABEL = auto()
    PREP_TIME = auto()
    CANCELLATION_COUNTERS = auto()


# The integrations table has no column for these rules, so they are keyed by built-in name.
_RULES_BY_NAME = {
    "deliveryplatform1_order_history": {"status_rule": StatusRule.LABEL},
    "deliveryplatform2_business_segments": {
        "status_rule": StatusRule.PREP_TIME,
        "has_separate_time": True,
    },
    "deliveryplatform3_total_order": {"status_rule": StatusRule.CANCELLATION_COUNTERS},
}


@dataclass(frozen=True)
class DefaultValue:
    """Default for an empty cell. The value keeps its JSON type and is not converted."""

    kind: ValueType
    value: str | float | bool | None

    @classmethod
    def from_json(cls, value: Any) -> DefaultValue:
        if isinstance(value, bool):
            return cls(ValueType.BOOLEAN, value)
        if isinstance(value, (int, float)):
            return cls(ValueType.NUMBER, float(value))
        if isinstance(value, (list, dict)):
            return cls(ValueType.TEXT, json.dumps(value))
        return cls(ValueType.TEXT, value)


@dataclass(frozen=True)
class FieldMapping:
    """Mapping from one source CSV column to one target field."""

    target: str
    conversion: Conversion
    required: bool = False
    default: DefaultValue | None = None

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> FieldMapping:
        """Parse ``{target, type?, enum_values?, transform?, required?, default?}``.

        ``transform`` takes precedence over ``type``.
        """
        if entry.get("transform"):
            conversion = get_transform(entry["transform"])
        else:
            conversion = get_type_conversion(
                entry.get("type"), entry.get("enum_values") or ()
            )
        default = (
            DefaultValue.from_json(entry["default"]) if "default" in entry else None
        )
        return cls(entry["target"], conversion, bool(entry.get("required")), default)


@dataclass(frozen=True)
class Integration:
    """One CSV format for a platform: its headers, their mapping rules and its target tables."""

    integration_id: int
    name: str
    platform_id: int
    headers: tuple[str, ...]
    rules: tuple[FieldMapping, ...]
    target_tables: tuple[str, ...]
    is_active: bool = True
    status_rule: StatusRule = StatusRule.ALWAYS_ACCEPTED
    # Whether the time of day for ``order_datetime`` is in the separate ``order_time`` field.
    has_separate_time: bool = False

    @classmethod
    def parse(
        cls,
        integration_id: int,
        name: str,
        platform_id: int,
        field_mapping: str,
        target_tables: Sequence[str],
        is_active: bool | None,
    ) -> Integration:
        """Parse a row of the integrations table, where ``field_mapping`` is a JSON string."""
        try:
            entries = json.loads(field_mapping)
            rules = tuple(map(FieldMapping.from_json, entries.values()))
        except (ValueError, KeyError, TypeError, AttributeError) as error:
            raise ConfigurationError(
                f"the field mapping of {name!r} is malformed"
            ) from error
        fields = (tuple(entries), rules, tuple(target_tables), bool(is_active))
        return cls(
            integration_id, name, platform_id, *fields, **_RULES_BY_NAME.get(name, {})
        )

    def with_rules(self, predicate: Callable[[FieldMapping], bool]) -> Integration:
        """Return a copy with only the matching rules, for jobs that need a subset of targets."""
        selected = {
            header: rule
            for header, rule in zip(self.headers, self.rules)
            if predicate(rule)
        }
        return replace(self, headers=tuple(selected), rules=tuple(selected.values()))


def collect_integrations(integrations_df: DataFrame) -> tuple[Integration, ...]:
    """Collect all integrations to the driver, sorted by ID."""
    rows = (
        integrations_df.select(*INTEGRATIONS.columns)
        .drop("created_at")
        .take(MAX_INTEGRATIONS + 1)
    )
    if len(rows) > MAX_INTEGRATIONS:
        raise ConfigurationError(
            f"more than {MAX_INTEGRATIONS} integrations are registered"
        )
    return tuple(Integration.parse(*row) for row in sorted(rows))


def collect_active_integrations(integrations_df: DataFrame) -> tuple[Integration, ...]:
    return tuple(
        integration
        for integration in collect_integrations(integrations_df)
        if integration.is_active
    )


def find_integration(integrations: Iterable[Integration], name: str) -> Integration:
    for integration in integrations:
        if integration.name == name:
            return integration
    raise ConfigurationError(f"integration {name!r} is not registered")
