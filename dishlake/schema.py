"""Warehouse table schemas and allowed column values."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame

REJECTED_STATUSES = ("REJECTED", "REJECTED_CUSTOMER", "REJECTED_RESTAURANT")
CANCELLED_STATUSES = ("CANCELLED_CUSTOMER", "CANCELLED_RESTAURANT")
FAILED_STATUSES = REJECTED_STATUSES + CANCELLED_STATUSES
ORDER_STATUSES = ("ACCEPTED", *FAILED_STATUSES, "COMPLETED")
DELIVERY_TYPES = ("DELIVERY", "COLLECTION", "PICKUP", "UNKNOWN")

DEFAULT_DELIVERY_TYPE = "UNKNOWN"
DEFAULT_CURRENCY = "GBP"
DEFAULT_RATING_TYPE = "overall"

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
RATING_DECIMAL = "decimal(3,2)"
MAX_MONEY = Decimal("99999999.99")
MAX_RATING = Decimal(5)

# Maximum string length per column, in code points.
MAX_LENGTH = {
    "platform_name": 50,
    "integration_name": 100,
    "restaurant_name": 255,
    "restaurant_external_id": 100,
    "platform_order_id": 100,
    "currency_code": 3,
    "auto_accept_status": 50,
    "file_path": 500,
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, ordered Spark column types and storage layout."""

    name: str
    types: dict[str, str]
    sort_by: tuple[str, ...] = ()
    by_platform: bool = False

    def stored_by(self, *sort_by: str, platform: bool = False) -> Table:
        """Return a copy with the given file sort order, optionally partitioned by platform."""
        return replace(self, sort_by=sort_by, by_platform=platform)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match this table's schema."""
        casts = [
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in self.types.items()
        ]
        return df.selectExpr(*casts)


def define_table(name: str, /, **types: str) -> Table:
    return Table(name, types)


PLATFORMS = define_table(
    "platforms",
    platform_id="bigint",
    platform_name="string",
    created_at="timestamp_ntz",
)

INTEGRATIONS = define_table(
    "integrations",
    integration_id="bigint",
    integration_name="string",
    platform_id="bigint",
    field_mapping="string",
    target_tables="array<string>",
    is_active="boolean",
    created_at="timestamp_ntz",
)

RESTAURANTS = define_table(
    "restaurants",
    restaurant_id="bigint",
    restaurant_name="string",
    platform_id="bigint",
    external_id="string",
    created_at="timestamp_ntz",
)

ORDER_KEY = ["platform_id", "platform_order_id"]
MINUTE_COLUMNS = (
    "restaurant_wait_time_minutes",
    "total_delivery_time_minutes",
    "courier_wait_time_minutes",
    "prep_time_minutes",
)
# Order attributes that come from an export, excluding the order key and the restaurant.
ORDER_VALUE_TYPES = {
    "order_status": "string",
    "delivery_type": "string",
    "order_value": MONEY,
    "basket_size": "int",
    "discount_amount": MONEY,
    "order_datetime": "timestamp_ntz",
    **dict.fromkeys(MINUTE_COLUMNS, "int"),
    "currency_code": "string",
    "auto_accept_status": "string",
}
ORDERS = define_table(
    "delivery_orders",
    order_id="bigint",
    platform_id="bigint",
    platform_order_id="string",
    restaurant_id="bigint",
    **ORDER_VALUE_TYPES,
    created_at="timestamp_ntz",
).stored_by("order_datetime", platform=True)

RATING_KEY = ["platform_id", "platform_order_id", "rating_type"]
RATINGS = define_table(
    "ratings",
    rating_id="bigint",
    restaurant_id="bigint",
    platform_id="bigint",
    platform_order_id="string",
    rating_value=RATING_DECIMAL,
    rating_type="string",
    review_comment="string",
    rating_date="timestamp_ntz",
    created_at="timestamp_ntz",
).stored_by("rating_date", platform=True)

JOB_COUNTERS = ("total_rows", "processed_rows", "inserted_rows", "error_rows")
JOBS = define_table(
    "ingestion_jobs",
    job_id="bigint",
    integration_id="bigint",
    file_path="string",
    job_status="string",
    **dict.fromkeys(JOB_COUNTERS, "int"),
    error_message="string",
    started_at="timestamp_ntz",
    completed_at="timestamp_ntz",
)

CONTENT_KEY = ["integration_id", "file_hash"]
FILE_LEDGER = define_table(
    "data_source_files",
    source_file_id="bigint",
    integration_id="bigint",
    file_path="string",
    file_hash="string",
    total_rows="int",
    job_id="bigint",
    processed_at="timestamp_ntz",
)

WAREHOUSE_TABLES = (
    PLATFORMS,
    INTEGRATIONS,
    RESTAURANTS,
    ORDERS,
    RATINGS,
    JOBS,
    FILE_LEDGER,
)
