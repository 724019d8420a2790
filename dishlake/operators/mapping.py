"""Map and convert cells from any mix of file layouts in a single pass.

Each distinct rule among the integrations gets a *slot* on every row, which holds the trimmed cell
and its converted value. If a row's integration lacks the rule, both are null and add negligible
overhead. A batch therefore needs one scan regardless of how many layouts it contains, and a new
layout needs only a row in the integrations table, with no code change.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)

from dishlake.frames import wide_select
from dishlake.functions.conversions import Conversion, ValueType
from dishlake.functions.csv import header_positions, select_cells
from dishlake.functions.expressions import present
from dishlake.functions.text import trim_whitespace
from dishlake.integrations.model import Integration, FieldMapping
from dishlake.operators.binding import lookup_by_integration

_ENTRIES_TYPE = (
    "array<struct<header:string,target:string,value_kind:string,text_value:string,"
    "number_value:double,boolean_value:boolean,timestamp_value:timestamp_ntz>>"
)


@dataclass
class MappingSlot:
    """A mapping rule and its source header in each integration that uses it.

    The cell is at ``cells[index]`` and the converted value at ``converted_<group>[place]``.
    """

    rule: FieldMapping
    # True if a later header in the same mapping has the same target and takes precedence.
    is_overridden: bool
    index: int
    group: int
    place: int
    header_by_integration: dict[int, str] = field(default_factory=dict)

    @cached_property
    def cell(self) -> Column:
        return expr(f"cells[{self.index}]")

    @cached_property
    def converted(self) -> Column:
        """The converted cell value, before any default is applied."""
        return expr(f"converted_{self.group}[{self.place}]")

    @property
    def kinds(self) -> list[ValueType]:
        """The possible value types. The default's type may differ from the conversion's."""
        default = self.rule.default
        possible_types = {self.rule.conversion.kind, default and default.kind}
        return [value_type for value_type in ValueType if value_type in possible_types]

    def value(self, value_type: ValueType) -> Column:
        """Return the value if it has the given type, otherwise null."""
        value = (
            self.converted
            if self.rule.conversion.kind is value_type
            else value_type.null()
        )
        default = self.rule.default
        if default and default.kind is value_type:
            return when(self.cell == "", default.value).otherwise(value)
        return value

    def is_error(self) -> Column:
        return self.rule.conversion.rejects(self.cell, self.converted)

    def is_missing(self) -> Column:
        """Check whether the value is null or empty. 0, false and errors do not count as missing."""
        missing = self.cell.isNotNull() & ~self.is_error()
        for value_type in self.kinds:
            value = self.value(value_type)
            missing &= (
                value.isNull() | (value == "")
                if value_type is ValueType.TEXT
                else value.isNull()
            )
        return missing

    def entry(self, header: Column) -> Column:
        """Return the slot as a struct with one value field per type, or null if it is unused."""
        type_labels = (when(self.value(t).isNotNull(), t.label) for t in self.kinds)
        value_kind = coalesce(
            *type_labels, when(self.is_error(), "error").otherwise("none")
        )
        entry_struct = struct(
            header.alias("header"),
            lit(self.rule.target).alias("target"),
            value_kind.alias("value_kind"),
            *(self.value(t).alias(f"{t.label}_value") for t in ValueType),
        )
        return when(self.cell.isNotNull(), entry_struct)


class ColumnMapper:
    """Builds the slots for a set of integrations, and the queries that populate and read them."""

    def __init__(self, integrations: Sequence[Integration]):
        self.integrations = tuple(integrations)
        self.slots: list[MappingSlot] = []
        self._groups: dict[Conversion, list[MappingSlot]] = {}
        shared_slots: dict[tuple[FieldMapping, int], MappingSlot] = {}
        for integration in self.integrations:
            targets = [rule.target for rule in integration.rules]
            for i, (header, rule) in enumerate(
                zip(integration.headers, integration.rules)
            ):
                num_overrides = targets[i + 1 :].count(rule.target)
                if (rule, num_overrides) not in shared_slots:
                    shared_slots[rule, num_overrides] = self._add_slot(
                        rule, is_overridden=num_overrides > 0
                    )
                shared_slots[rule, num_overrides].header_by_integration[
                    integration.integration_id
                ] = header

    @staticmethod
    @lru_cache(maxsize=16)
    def of(*integrations: Integration) -> ColumnMapper:
        """Return a cached mapper, so that a stream does not rebuild its expressions per batch."""
        return ColumnMapper(integrations)

    def map_files(
        self,
        files_df: DataFrame,
        read_lines: Callable[..., DataFrame],
        *passthrough_columns: str,
    ) -> DataFrame:
        """Read bound files with their source's ``read_lines``, and populate each line's slots.

        Headers are matched once per file; each line then selects its cells by position.
        """
        positions = header_positions("headers", self._headers())
        passthrough_columns = (
            "file_id",
            "integration_id",
            "platform_id",
            *passthrough_columns,
        )
        lines_df = read_lines(
            files_df.withColumn("positions", positions),
            *passthrough_columns,
            "positions",
        )
        cells = select_cells(col("raw_line"), "positions")
        return lines_df.withColumn("cells", cells).withColumns(self._conversions)

    def map_columns(
        self, df: DataFrame, column_by_header: Mapping[str, str]
    ) -> DataFrame:
        """Populate the slots from a single-integration table with one string column per header."""
        (integration,) = self.integrations
        headers = (
            slot.header_by_integration[integration.integration_id]
            for slot in self.slots
        )
        cells = array(*(column_by_header.get(header) or lit("") for header in headers))
        new_columns = {
            "integration_id": lit(integration.integration_id).cast("bigint"),
            "platform_id": lit(integration.platform_id).cast("bigint"),
            "cells": transform(cells.cast("array<string>"), trim_whitespace),
        }
        return df.withColumns(new_columns).withColumns(self._conversions)

    def slots_of(self, target: str) -> list[MappingSlot]:
        return [
            s for s in self.slots if s.rule.target == target and not s.is_overridden
        ]

    def value(self, target: str, value_type: ValueType) -> Column:
        """Return a target's value on a mapped row, or null if it is unmapped or of another type."""
        values = [
            slot.value(value_type)
            for slot in self.slots_of(target)
            if value_type in slot.kinds
        ]
        return coalesce(*values) if values else value_type.null()

    def value_rows(self, mapped_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Unpivot to one row per mapped row and header, with the value in its type's column."""
        entries = [slot.entry(get("headers", slot.index)) for slot in self.slots]
        # Without slots there are no entries, so use a typed null to preserve the output schema.
        entries_array = array(*entries) if entries else lit(None).cast(_ENTRIES_TYPE)
        with_headers_df = mapped_df.withColumn("headers", self._headers())
        entries_df = wide_select(
            with_headers_df, *passthrough_columns, entries_array.alias("entries")
        )
        return entries_df.select(*passthrough_columns, inline_outer("entries")).filter(
            present("header")
        )

    def _add_slot(self, rule: FieldMapping, is_overridden: bool) -> MappingSlot:
        group = self._groups.setdefault(rule.conversion, [])
        group_index = list(self._groups).index(rule.conversion)
        slot = MappingSlot(
            rule, is_overridden, len(self.slots), group_index, len(group)
        )
        self.slots.append(slot)
        group.append(slot)
        return slot

    def _headers(self) -> Column:
        """Return an array of each slot's source header for the row's integration."""

        def get_slot_headers(integration: Integration) -> list[str | None]:
            return [
                s.header_by_integration.get(integration.integration_id)
                for s in self.slots
            ]

        return lookup_by_integration(
            self.integrations, get_slot_headers, "array<string>"
        )

    @cached_property
    def _conversions(self) -> dict[str, Column]:
        """One expression per conversion, applied to the array of cells that use it.

        With one expression per slot, the query plan would grow with every integration and take
        seconds to compile.
        """
        return {
            f"converted_{group_index}": transform(
                array(*(slot.cell for slot in group)), conversion.unless_null
            )
            for group_index, (conversion, group) in enumerate(self._groups.items())
        }
