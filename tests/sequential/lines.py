"""Reference parsing and validation of export files and lines, before any warehouse lookups."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from itertools import zip_longest

from dishlake.schema import MINUTE_COLUMNS
from dishlake.sources.feeds import Feed
from tests.sequential.cells import InvalidValue, with_time_of_day, convert, trim

KINDS = {
    str: "text",
    float: "number",
    int: "number",
    bool: "boolean",
    datetime: "timestamp",
    type(None): "none",
    type: "error",
}


def split_cells(line: str) -> list[str]:
    """Split a CSV line into trimmed cells. Splitting on quotes puts quoted text at odd indices."""
    segments = line.split('"')
    cells = [""]
    for index, segment in enumerate(segments):
        if index % 2:
            cells[-1] += segment
        elif not segment and 0 < index < len(segments) - 1:
            cells[-1] += '"'
        else:
            first, *rest = segment.split(",")
            cells[-1:] = [cells[-1] + first, *rest]
    return [trim(cell) for cell in cells]


def round_to_cents(number: float | None) -> Decimal | None:
    if number is None:
        return None
    amount = Decimal(repr(number))
    return (
        amount
        if abs(amount) > 10**15
        else amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


class Line:
    """A single record converted using an integration's field mapping."""

    def __init__(self, record: dict[str, str], integration: dict, **origin: object):
        self.integration = integration
        self.origin = origin
        self.entries = integration["entries"]
        self.by_header = {
            h: convert(record.get(h, ""), entry) for h, entry in self.entries.items()
        }
        self.values = {
            self.entries[h]["target"]: value for h, value in self.by_header.items()
        }

    def get(self, target: str, kind: str):
        value = self.values.get(target)
        if KINDS[type(value)] != kind or value == "":
            return None
        return float(value) if kind == "number" else value

    @cached_property
    def missing(self) -> list[str]:
        required_fields = [
            (e["target"], self.by_header[h])
            for h, e in self.entries.items()
            if e.get("required")
        ]
        if "orders" in self.integration["target_tables"]:
            required_fields.append(
                ("platform_order_id", self.values.get("platform_order_id"))
            )
        return sorted(
            {
                target
                for target, value in required_fields
                if value is None or value == ""
            }
        )

    @cached_property
    def is_readable(self) -> bool:
        return not self.missing and InvalidValue not in self.by_header.values()

    @cached_property
    def identity(self) -> dict:
        key_fields = ("platform_order_id", "restaurant_name", "restaurant_external_id")
        key_values = {target: self.get(target, "text") for target in key_fields}
        return {"platform_id": self.integration["platform_id"], **key_values}

    @cached_property
    def order(self) -> dict | None:
        if not self.is_readable or "orders" not in self.integration["target_tables"]:
            return None
        order_datetime = self.get("order_datetime", "timestamp")
        if (
            self.integration["integration_name"]
            == "deliveryplatform2_business_segments"
        ):
            order_datetime = with_time_of_day(
                order_datetime, self.get("order_time", "text")
            )
        numeric_fields = (
            "order_value",
            "basket_size",
            "discount_amount",
            *MINUTE_COLUMNS,
        )
        return {
            **self.identity,
            **{target: self.get(target, "number") for target in numeric_fields},
            "order_status": self.status,
            "order_datetime": order_datetime,
            "delivery_type": self.get("delivery_type", "text") or "UNKNOWN",
            "currency_code": self.get("currency_code", "text") or "GBP",
            "auto_accept_status": self.get("auto_accept_status", "text"),
        }

    @cached_property
    def status(self) -> str:
        """The order status from the integration's first matching rule, defaulting to ACCEPTED."""

        def get_number_or_zero(target: str) -> float:
            return self.get(target, "number") or 0

        mapped_status = self.get("order_status", "text")
        cancelled_by = self.get("cancelled_by", "text")
        raw_status = (self.get("order_status_raw", "text") or "").lower()
        rules_by_integration = {
            "deliveryplatform1_order_history": [
                (mapped_status, mapped_status),
                ("CANCELLED_CUSTOMER", cancelled_by == "customer"),
                ("CANCELLED_RESTAURANT", cancelled_by),
                ("COMPLETED", self.get("completed_flag", "boolean")),
                ("REJECTED", True),
            ],
            "deliveryplatform2_business_segments": [
                ("COMPLETED", get_number_or_zero("prep_time_minutes") <= 0)
            ],
            "deliveryplatform3_total_order": [
                (
                    "CANCELLED_CUSTOMER",
                    get_number_or_zero("customer_cancelled_count") >= 1,
                ),
                (
                    "CANCELLED_RESTAURANT",
                    get_number_or_zero("partner_cancelled_count") >= 1,
                ),
                ("COMPLETED", raw_status == "good"),
                ("REJECTED", raw_status == "bad"),
            ],
        }
        rules = rules_by_integration.get(self.integration["integration_name"], [])
        return next((status for status, condition in rules if condition), "ACCEPTED")

    @cached_property
    def rating(self) -> dict | None:
        rating_value = self.get("rating_value", "number")
        is_rating_source = (
            self.is_readable and "ratings" in self.integration["target_tables"]
        )
        if (
            not is_rating_source
            or rating_value is None
            or not self.identity["restaurant_name"]
        ):
            return None
        return {
            **self.identity,
            "rating_value": rating_value,
            "rating_type": "overall",
            "review_comment": self.get("comment", "text"),
            "rating_date": self.get("rating_date", "timestamp"),
        }

    @cached_property
    def violations(self) -> list[str]:
        if not self.is_readable:
            return []
        restaurant = self.identity if self.identity["restaurant_name"] else {}
        values = (
            restaurant
            | {"platform_order_id": None}
            | (self.order or {})
            | (self.rating or {})
        )
        invalid_columns = {
            c
            for c in _VALIDATORS
            if values.get(c) is not None and not _VALIDATORS[c](values[c])
        }
        if self.order:
            invalid_columns |= {
                c for c in ("restaurant_name", "platform_order_id") if values[c] is None
            }
        return sorted(invalid_columns)

    @cached_property
    def verdict(self) -> str:
        if not self.is_readable:
            return "skipped" if self.missing else "conversion_error"
        return "constraint_error" if self.violations else "loadable"


def _is_valid_money(number: float) -> bool:
    return 0 <= round_to_cents(number) <= Decimal("99999999.99")


def _is_valid_count(number: float) -> bool:
    return 0 <= number < 2**31 and number.is_integer()


_VALIDATORS = {
    "order_value": _is_valid_money,
    "discount_amount": _is_valid_money,
    "basket_size": lambda number: number >= 1 and _is_valid_count(number),
    **dict.fromkeys(MINUTE_COLUMNS, _is_valid_count),
    "rating_value": lambda number: 0 <= round_to_cents(number) <= 5,
    "delivery_type": ("DELIVERY", "COLLECTION", "PICKUP", "UNKNOWN").__contains__,
    "restaurant_name": lambda text: len(text) <= 255,
    "restaurant_external_id": lambda text: len(text) <= 100,
    "platform_order_id": lambda text: len(text) <= 100,
    "currency_code": lambda text: len(text) <= 3,
    "auto_accept_status": lambda text: len(text) <= 50,
}


def parse_feed_lines(
    rows: list[dict], feed: Feed, integrations: list[dict]
) -> Iterator[Line]:
    (integration,) = (
        i for i in integrations if i["integration_name"] == feed.definition.name
    )
    for row in rows:
        record = {
            h: trim(row[c]) for h, c in zip(integration["entries"], feed.cell_columns)
        }
        yield Line(record, integration, row_seq=row["row_seq"])


@dataclass
class Export:
    """An archived export file and the candidate integrations for parsing it."""

    row: dict
    integrations: list[dict]

    @cached_property
    def raw_lines(self) -> list[str]:
        lines = re.split("\r\n|\r|\n", self.row["file_text"])
        return lines if lines[-1] else lines[:-1]

    @cached_property
    def headers(self) -> list[str]:
        return split_cells(self.raw_lines[0]) if self.raw_lines else []

    @cached_property
    def file_hash(self) -> str:
        return hashlib.sha256(self.row["file_text"].encode()).hexdigest()

    @cached_property
    def detected(self) -> dict | None:
        candidates = [
            {
                **candidate,
                "score": len(candidate["entries"].keys() & self.headers)
                / len(candidate["entries"]),
            }
            for candidate in self.integrations
            if candidate["is_active"] and candidate["entries"]
        ]
        matches = [candidate for candidate in candidates if candidate["score"] > 0.7]
        return min(
            matches,
            key=lambda candidate: (-candidate["score"], candidate["integration_id"]),
            default=None,
        )

    @cached_property
    def integration(self) -> dict | None:
        if not self.raw_lines:
            return None
        active_by_name = {
            i["integration_name"]: i for i in self.integrations if i["is_active"]
        }
        requested_name = self.row["requested_integration"]
        return active_by_name.get(requested_name) if requested_name else self.detected

    def records(self) -> Iterator[tuple[int, str, dict[str, str]]]:
        for line_no, raw_line in enumerate(self.raw_lines[1:], start=2):
            cells = split_cells(raw_line)[: len(self.headers)]
            yield line_no, raw_line, dict(
                zip_longest(self.headers, cells, fillvalue="")
            )

    @cached_property
    def lines(self) -> list[Line]:
        if not self.integration:
            return []
        return [
            Line(
                record,
                self.integration,
                file_id=self.row["file_id"],
                line_no=line_no,
                raw_line=raw_line,
            )
            for line_no, raw_line, record in self.records()
        ]
