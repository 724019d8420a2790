"""Built-in platforms and CSV layouts used to seed every new warehouse."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from dishlake.integrations.model import Integration


@dataclass(frozen=True, eq=False)
class IntegrationDefinition:
    """An integration's configuration before a warehouse registers it and assigns ids."""

    name: str
    platform: str
    target_tables: list[str]
    field_mapping: dict[str, dict[str, Any]]
    is_active: bool = True

    @property
    def mapping_json(self) -> str:
        return json.dumps(self.field_mapping)

    def on_platform(self, platform_id: int) -> Integration:
        """Build an unregistered ``Integration`` for the given platform, with an id of 0."""
        return Integration.parse(
            0,
            self.name,
            platform_id,
            self.mapping_json,
            self.target_tables,
            self.is_active,
        )


def _map_to(target: str, **options: Any) -> dict[str, Any]:
    return {"target": target, **options}


def _map_to_minutes(target: str) -> dict[str, Any]:
    return _map_to(target, type="number", transform="timeToMinutes")


# Built-in platforms. Their order determines their ids.
PLATFORM_NAMES = ("DeliveryPlatform1", "DeliveryPlatform3", "DeliveryPlatform2")

# Built-in CSV layouts. Header names match the platforms' exports exactly.
PLATFORM3_ORDERS = IntegrationDefinition(
    name="deliveryplatform3_total_order",
    platform="DeliveryPlatform3",
    target_tables=["orders", "restaurants"],
    field_mapping={
        "Partner": _map_to("restaurant_name", required=True),
        "Order Id": _map_to("platform_order_id", required=True),
        "Order Status": _map_to(
            "order_status_raw", transform="deliveryPlatform3OrderStatus"
        ),
        "Total Order Status - Customer Cancelled": _map_to(
            "customer_cancelled_count", type="number"
        ),
        "Total Order Status - Partner Cancelled": _map_to(
            "partner_cancelled_count", type="number"
        ),
        "Order Datetime": _map_to("order_datetime", type="date", transform="parseDate"),
        "Total Total Order Value": _map_to("order_value", type="number"),
        "Total Applied Discount Amount": _map_to("discount_amount", type="number"),
        "Total Basket Size": _map_to("basket_size", type="number"),
        "Delivery/Collection": _map_to(
            "delivery_type",
            type="enum",
            enum_values=["Delivery", "Collection"],
            transform="deliveryType",
        ),
        "Average Courier Arrival to Collected": _map_to_minutes(
            "total_delivery_time_minutes"
        ),
    },
)

PLATFORM1_ORDERS = IntegrationDefinition(
    name="deliveryplatform1_order_history",
    platform="DeliveryPlatform1",
    target_tables=["orders", "restaurants"],
    field_mapping={
        "Restaurant": _map_to("restaurant_name", required=True),
        "External restaurant ID": _map_to("restaurant_external_id"),
        "Order ID": _map_to("platform_order_id", required=True),
        "Order status": _map_to(
            "order_status",
            type="enum",
            enum_values=["completed", "canceled"],
            transform="deliveryPlatform1OrderStatus",
            required=True,
        ),
        "Completed?": _map_to(
            "completed_flag", type="boolean", transform="deliveryPlatform1Boolean"
        ),
        "Cancelled by": _map_to(
            "cancelled_by", transform="deliveryPlatform1CancelledBy"
        ),
        "Ticket size": _map_to("order_value", type="number"),
        "Menu item count": _map_to("basket_size", type="number"),
        "Currency code": _map_to("currency_code"),
        "Time customer ordered": _map_to("order_datetime", type="date"),
        "Time to confirm": _map_to_minutes("prep_time_minutes"),
        "Courier waiting time (restaurant)": _map_to_minutes(
            "courier_wait_time_minutes"
        ),
        "Total delivery time": _map_to_minutes("total_delivery_time_minutes"),
        "Total prep & hand-off time": _map_to_minutes("restaurant_wait_time_minutes"),
        "Fulfilment Type": _map_to(
            "delivery_type",
            type="enum",
            enum_values=["Delivery", "Pickup"],
            transform="deliveryType",
        ),
    },
)

PLATFORM1_RATINGS = IntegrationDefinition(
    name="deliveryplatform1_rating",
    platform="DeliveryPlatform1",
    target_tables=["ratings"],
    field_mapping={
        "Restaurant": _map_to("restaurant_name", required=True),
        "External restaurant ID": _map_to("restaurant_external_id"),
        "Order ID": _map_to("platform_order_id", required=True),
        "Rating value": _map_to("rating_value", type="number", required=True),
        "Rating date": _map_to("rating_date", type="date"),
        "Comment": _map_to("comment"),
    },
)

PLATFORM2_ORDERS = IntegrationDefinition(
    name="deliveryplatform2_business_segments",
    platform="DeliveryPlatform2",
    target_tables=["orders", "restaurants"],
    field_mapping={
        "Partner Restaurant Name": _map_to("restaurant_name", required=True),
        "Order Order ID": _map_to("platform_order_id", required=True),
        "Common Business Segments  Order Date": _map_to("order_datetime", type="date"),
        "Common Business Segments Order Minute5 of Day": _map_to(
            "order_time", transform="parseDeliveryPlatform2Time"
        ),
        "Order Order Value": _map_to("order_value", type="number"),
        "Order Auto Accept Status": _map_to(
            "auto_accept_status", transform="deliveryPlatform2AcceptStatus"
        ),
        "Logistics Restaurant Wait Time (All Riders, mins)": _map_to_minutes(
            "restaurant_wait_time_minutes"
        ),
        "Order Rating": _map_to("rating_value", type="number"),
    },
)

# Built-in integrations. Their order determines their ids.
DEFINITIONS = (PLATFORM3_ORDERS, PLATFORM1_ORDERS, PLATFORM1_RATINGS, PLATFORM2_ORDERS)
