"""In-memory reference warehouse that loads lines one at a time."""

from __future__ import annotations
from collections.abc import Iterable

from dishlake.schema import FILE_LEDGER, INTEGRATIONS, ORDERS, RATINGS, RESTAURANTS
from tests.sequential.lines import Line


class Restaurants:
    """Restaurant names and external IDs by platform, stored in parallel lists and scanned in order."""

    def __init__(self, stored_rows: Iterable[dict] = ()):
        self.stored_ids = [row["restaurant_id"] for row in stored_rows]
        self.names = [
            (row["platform_id"], row["restaurant_name"]) for row in stored_rows
        ]
        self.external_ids = [
            (row["platform_id"], row["external_id"]) for row in stored_rows
        ]

    def copy(self) -> Restaurants:
        clone = Restaurants()
        clone.names, clone.external_ids = list(self.names), list(self.external_ids)
        return clone

    def resolve(
        self, platform_id: int, name: str, external_id: str | None
    ) -> tuple[str, int | None]:
        """Upsert a restaurant and return the action taken and its list index (None on conflict)."""
        name_index = _find_index(self.names, (platform_id, name))
        external_id_index = (
            _find_index(self.external_ids, (platform_id, external_id))
            if external_id
            else None
        )
        matched_indices = {name_index, external_id_index} - {None}
        if len(matched_indices) == 2:
            return "name_conflict", None
        if not matched_indices:
            self.names.append((platform_id, name))
            self.external_ids.append((platform_id, external_id))
            return "inserted", len(self.names) - 1
        (index,) = matched_indices
        self.names[index] = (platform_id, name)
        self.external_ids[index] = (
            platform_id,
            external_id or self.external_ids[index][1],
        )
        return "by_name" if external_id_index is None else "by_external_id", index

    def describe(self, index: int) -> dict:
        was_stored = index < len(self.stored_ids)
        return {
            "platform_id": self.names[index][0],
            "restaurant_name": self.names[index][1],
            "external_id": self.external_ids[index][1],
            "stored_restaurant_id": self.stored_ids[index] if was_stored else None,
        }


def _find_index(values: list, key: tuple) -> int | None:
    try:
        return values.index(key)
    except ValueError:
        return None


def _restaurant_identity(line: Line) -> tuple:
    return tuple(
        map(
            line.identity.get,
            ("platform_id", "restaurant_name", "restaurant_external_id"),
        )
    )


def _validate_and_resolve_restaurant(
    line: Line, restaurants: Restaurants
) -> tuple[str | None, int | None]:
    """Validate a non-skipped line, upsert its restaurant and return (error, restaurant index)."""
    if line.verdict != "loadable":
        return line.verdict, None
    if not line.identity["restaurant_name"]:
        return None, None
    action, index = restaurants.resolve(*_restaurant_identity(line))
    return (action if index is None else None), index
