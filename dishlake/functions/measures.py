"""Sums, means and percentages that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from dishlake.schema import FAILED_STATUSES, MONEY_TOTAL, REJECTED_STATUSES

HIGH_RATING = 4
LOW_RATING = 2


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_failed() -> Column:
    """Return whether the order was rejected or cancelled."""
    return col("order_status").isin(*FAILED_STATUSES)


def is_unfulfilled() -> Column:
    """Like ``is_failed``, but match by prefix to include statuses not in ``FAILED_STATUSES``."""
    return col("order_status").rlike("^(?:REJECTED|CANCELLED)")


def is_rejected() -> Column:
    return col("order_status").isin(*REJECTED_STATUSES)


def is_low_rating() -> Column:
    return col("rating_value") <= LOW_RATING


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_money(value: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if there are no values."""
    return F.sum(value).cast(MONEY_TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two exact numbers with up to two decimal places. Return null on division by zero.

    Both operands are scaled to whole numbers before a single division, so equal fractions produce
    identical doubles and tie when ranked.
    """
    dividend, divisor = (
        (_to_column(operand) * 100).cast("double")
        for operand in (numerator, denominator)
    )
    return try_divide(dividend, divisor)


def mean(value: Column | str) -> Column:
    """Return the unrounded mean of non-null values; ``avg`` would round decimals to six places."""
    return safe_divide(F.sum(value), F.count(value))


def percent(count: Column | str, total: Column | str, places: int) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up, or null if ``total`` is 0."""
    scaled_count = (_to_column(count) * 100).cast("decimal(19,0)")
    percentage = try_divide(scaled_count, _to_column(total).cast("decimal(18,0)"))
    return percentage.cast(f"decimal({3 + places},{places})")
