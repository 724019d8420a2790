"""Map platform-specific values to the warehouse's statuses and delivery types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from dishlake.functions.numbers import format_percent
from dishlake.functions.text import fill_blank, normalize_enum_value
from dishlake.schema import DEFAULT_DELIVERY_TYPE, DELIVERY_TYPES


def delivery_type(text: Column) -> Column:
    return normalize_enum_value(
        text, DELIVERY_TYPES, unlisted=lit(DEFAULT_DELIVERY_TYPE)
    )


def status_from_label(label: Column) -> Column:
    """Map a DeliveryPlatform1 label to an order status. Unknown labels map to ``REJECTED``."""
    lower_label = lower(label)
    return (
        when(lower_label == "completed", "COMPLETED")
        .when(lower_label == "canceled", "REJECTED_CUSTOMER")
        .otherwise("REJECTED")
    )


def status_from_canceller(cancelled_by: Column, is_completed: Column) -> Column:
    """Derive the order status for DeliveryPlatform1 exports that have no status column."""
    return (
        when(cancelled_by == "customer", "CANCELLED_CUSTOMER")
        .when(cancelled_by != "", "CANCELLED_RESTAURANT")
        .when(is_completed, "COMPLETED")
        .otherwise("REJECTED")
    )


def status_from_prep_time(prep_minutes: Column) -> Column:
    """Derive the order status for DeliveryPlatform2, which doesn't export one.

    An order with a positive preparation time is treated as still open.
    """
    return when(prep_minutes > 0, "ACCEPTED").otherwise("COMPLETED")


def status_from_counters(
    customer_cancels: Column, restaurant_cancels: Column, label: Column
) -> Column:
    """Derive the order status for DeliveryPlatform3.

    A cancellation count of at least 1 takes precedence over the ``good`` or ``bad`` label.
    """
    lower_label = lower(label)
    return (
        when(customer_cancels >= 1, "CANCELLED_CUSTOMER")
        .when(restaurant_cancels >= 1, "CANCELLED_RESTAURANT")
        .when(lower_label == "good", "COMPLETED")
        .when(lower_label == "bad", "REJECTED")
        .otherwise("ACCEPTED")
    )


def auto_accept_status(text: Column) -> Column:
    """Map ``on`` to ``accepted``, rates to percentages and blanks to ``unknown``; keep other text."""
    enabled_status = when(lower(text) == "on", "accepted")
    return coalesce(enabled_status, format_percent(text), fill_blank(text))
