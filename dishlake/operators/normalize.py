"""Apply conversions to any table's string columns for cleaning, previewing or profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    substring_index,
)

from dishlake.frames import repartition_if_small
from dishlake.functions.conversions import Conversion, ValueType, get_transform
from dishlake.functions.numbers import format_integer
from dishlake.functions.text import trim_whitespace
from dishlake.integrations.model import Integration
from dishlake.operators.mapping import ColumnMapper
from dishlake.sources.feeds import Feed


def trim_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Trim the columns in place, replacing nulls with empty strings."""
    return df.withColumns({name: trim_whitespace(name) for name in columns})


def convert_columns(df: DataFrame, conversions: Mapping[str, Conversion]) -> DataFrame:
    """Trim and convert the columns in place. A strict conversion adds ``<column>_is_error``."""
    trimmed_df = trim_columns(df, *conversions)
    converted_df = trimmed_df.withColumns(
        {f"{n}_value": convert(col(n)) for n, convert in conversions.items()}
    )
    output_columns = {}
    for name, conversion in conversions.items():
        output_columns[name] = col(f"{name}_value")
        if conversion.strict:
            output_columns[f"{name}_is_error"] = conversion.rejects(
                col(name), output_columns[name]
            )
    return converted_df.withColumns(output_columns).drop(
        *(f"{name}_value" for name in conversions)
    )


def preview_transforms(
    df: DataFrame, columns: Sequence[str], transform_names: Sequence[str]
) -> DataFrame:
    """Return the result of each named transform for each distinct trimmed ``cell`` in the columns."""
    cell = col("cell")
    cells_df = df.select(
        explode(array(*map(trim_whitespace, columns))).alias("cell")
    ).distinct()
    conversions = list(dict.fromkeys(map(get_transform, transform_names)))
    converted_df = cells_df.withColumns(
        {f"value_{i}": convert(cell) for i, convert in enumerate(conversions)}
    )

    def build_result(name: str) -> Column:
        conversion = get_transform(name)
        value = col(f"value_{conversions.index(conversion)}")
        return struct(
            lit(name).alias("transform_name"),
            _format_as_string(value, conversion.kind).alias("result_text"),
            conversion.rejects(cell, value).alias("is_error"),
        )

    return converted_df.select(cell, inline(array(*map(build_result, transform_names))))


def profile_feed(df: DataFrame, feed: Feed, integration: Integration) -> DataFrame:
    """Count the blank, padded, silently dropped and rejected cells per column in a single scan."""
    mapper = ColumnMapper.of(integration)
    slot_by_column = {
        feed.column_by_header.get(
            slot.header_by_integration[integration.integration_id]
        ): slot
        for slot in mapper.slots
    }

    def profile_column(column: str) -> Column:
        slot = slot_by_column.get(column)
        cell = slot.cell if slot else trim_whitespace(column)
        is_populated = cell != ""
        is_error = slot.is_error() if slot else lit(False)
        is_null = slot.converted.isNull() if slot else lit(True)
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(~is_populated).alias("blank_cells"),
            count_if(is_populated & (cell != col(column))).alias("padded_cells"),
            count_if(is_populated & is_null & ~is_error).alias("lost_cells"),
            count_if(is_error).alias("error_cells"),
        )

    mapped_df = mapper.map_columns(
        repartition_if_small(df, "row_seq"), feed.column_by_header
    )
    totals_df = mapped_df.agg(
        array(*map(profile_column, feed.cell_columns)).alias("columns")
    )
    return totals_df.select(lit(feed.name).alias("table_name"), inline("columns"))


def _format_as_string(value: Column, value_type: ValueType) -> Column:
    if value_type is ValueType.NUMBER:
        return format_integer(value)
    if value_type is ValueType.TIMESTAMP:
        return substring_index(value.cast("string"), ".", 1)
    return value.cast("string")
