"""A small edge-case dataset. All names, comments and malformed cells are synthetic.

Names, external IDs and order IDs are sampled from small pools, so renames, conflicts, duplicates
and ties are common. IDs are sparse and large, and some foreign keys have no matching row.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import datetime

from dishlake.integrations.builtin import DEFINITIONS, IntegrationDefinition

PLATFORM_IDS = {
    "DeliveryPlatform1": 2**33,
    "DeliveryPlatform3": 7,
    "DeliveryPlatform2": -3,
    "Émpty 🍽": 9,
}
NAMES = [
    "Wok, Roll",
    'The "Other" Pan',
    "Miller's",
    "miller's",
    "ΟΔΟΣ  Grill",
    "οδος grill",
    "麺 🍜",
]
NAMES += [f"Stall {number}" for number in range(12)]
# The date range starting here includes the DST gap in the test session's time zone.
START = datetime(2025, 3, 8, 2, 30)

_VALID_CELLS = {
    "number": ["1", "2", " 3\u00a0", "4.", "£5", "x1y", "", "n/a"],
    "money": [
        "6.005",
        "£2,140.75",
        "14,90",
        "0",
        "-0.004",
        ".75",
        "(8.50)",
        "1.005",
        "",
        "--4",
    ],
    "date": [
        "2025-03-09 02:30:00",
        "2025-03-09T23:59:59.9999-01:30",
        "3/10/2025 1:05",
        "8/3/2025",
        "",
        "2025-03-16",
    ],
    "minutes": ["7.4 min", "04:15", "0:0:30", "--:--", "1e1", "2.5", "-0", ""],
    "word": [
        "completed",
        "CANCELED",
        "Good",
        "bad",
        "1",
        "On",
        "0.145",
        "customer",
        "26:80",
        "",
        "NULL",
    ],
    "delivery_type": ["delivery", "PICKUP", "Collection", ""],
    "currency_code": ["EUR", "", "🍕🍕🍕"],
    "comment": ['Cold, and "late"', "", "  padded\u3000", "é" * 300],
}
_INVALID_CELLS = [
    "-1",
    "2.5",
    "99999999.995",
    "0:1:2:3",
    "soon",
    "31/04/2025 12:10:00",
    "x" * 256,
    None,
]

_CUSTOM_DEFINITION = IntegrationDefinition(
    "till_roll",
    "DeliveryPlatform1",
    ["ratings", "orders"],
    {
        "Old name": {"target": "restaurant_name"},
        "Site.name": {"target": "restaurant_name", "default": "Stall 0"},
        "`Code`": {"target": "restaurant_external_id", "transform": "noSuchTransform"},
        "No.": {"target": "platform_order_id"},
        "Stars": {
            "target": "rating_value",
            "type": "number",
            "default": 0,
            "required": True,
        },
        "Dishes": {"target": "basket_size", "type": "number", "default": "1"},
        "Via": {
            "target": "delivery_type",
            "type": "enum",
            "enum_values": ["DELIVERY", "PICKUP", "COLLECTION"],
        },
        "Paid": {"target": "is_paid", "type": "boolean", "required": True},
        "Note": {"target": "comment", "transform": "existsOrDefault", "default": None},
    },
)
_ANONYMOUS_DEFINITION = IntegrationDefinition(
    "comment_box",
    "DeliveryPlatform2",
    ["ratings"],
    {
        "Place": {"target": "restaurant_name"},
        "Score": {"target": "rating_value", "type": "number"},
    },
)
_LAYOUTS = [
    *DEFINITIONS,
    _CUSTOM_DEFINITION,
    _ANONYMOUS_DEFINITION,
    IntegrationDefinition(
        "comment_box_twin", "DeliveryPlatform3", [], _ANONYMOUS_DEFINITION.field_mapping
    ),
    IntegrationDefinition("unmapped", "DeliveryPlatform3", ["orders"], {}),
    IntegrationDefinition(
        "retired", "DeliveryPlatform3", ["orders"], {"Place": {"target": "x"}}, False
    ),
]
