"""Raw feeds: export rows delivered as tables, already split into untrimmed string columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dishlake.errors import ConfigurationError
from dishlake.integrations import builtin
from dishlake.integrations.builtin import IntegrationDefinition
from dishlake.integrations.model import Integration
from dishlake.schema import Table, define_table


@dataclass(frozen=True, eq=False)
class Feed:
    """A raw feed for a built-in integration, with one column per header in field mapping order.

    Each row also has ``row_seq`` (its position in the load order) and ``exported_at``.
    """

    name: str
    definition: IntegrationDefinition
    cell_columns: tuple[str, ...]

    @property
    def table(self) -> Table:
        cell_types = dict.fromkeys(self.cell_columns, "string")
        return define_table(
            self.name, row_seq="bigint", exported_at="timestamp_ntz", **cell_types
        )

    @property
    def column_by_header(self) -> dict[str, str]:
        return dict(zip(self.definition.field_mapping, self.cell_columns, strict=True))

    def platform_id(self, platforms: DataFrame) -> int:
        name = self.definition.platform
        platform_row = platforms.filter(col("platform_name") == name).first()
        if platform_row is None:
            raise ConfigurationError(f"platform {name!r} is not registered")
        return platform_row.platform_id

    def integration(self, platform_id: int = 0) -> Integration:
        """Return the feed's built-in integration. Only jobs that write rows need ``platform_id``."""
        return self.definition.on_platform(platform_id)


PLATFORM1_ORDERS = Feed(
    "raw_platform1_orders",
    builtin.PLATFORM1_ORDERS,
    (
        "restaurant",
        "external_id",
        "order_ref",
        "order_status",
        "completed",
        "cancelled_by",
        "ticket_size",
        "item_count",
        "currency_code",
        "time_ordered",
        "time_to_confirm",
        "courier_waiting",
        "total_delivery_time",
        "prep_handoff_time",
        "fulfilment_type",
    ),
)

PLATFORM1_RATINGS = Feed(
    "raw_platform1_ratings",
    builtin.PLATFORM1_RATINGS,
    (
        "restaurant",
        "external_id",
        "order_ref",
        "rating_value",
        "rating_date",
        "review_comment",
    ),
)

PLATFORM2_ORDERS = Feed(
    "raw_platform2_orders",
    builtin.PLATFORM2_ORDERS,
    (
        "restaurant",
        "order_ref",
        "order_date",
        "order_minute",
        "order_value",
        "auto_accept",
        "restaurant_wait",
        "order_rating",
    ),
)

PLATFORM3_ORDERS = Feed(
    "raw_platform3_orders",
    builtin.PLATFORM3_ORDERS,
    (
        "restaurant",
        "order_ref",
        "order_status",
        "customer_cancelled",
        "partner_cancelled",
        "order_datetime",
        "order_value",
        "discount_amount",
        "basket_size",
        "delivery_collection",
        "courier_to_collected",
    ),
)

ORDER_FEEDS = (PLATFORM1_ORDERS, PLATFORM2_ORDERS, PLATFORM3_ORDERS)
FEEDS = (PLATFORM1_ORDERS, PLATFORM1_RATINGS, PLATFORM2_ORDERS, PLATFORM3_ORDERS)
