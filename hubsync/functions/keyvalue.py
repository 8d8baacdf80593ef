"""Row-level expressions that read and build the hub's key/value lists, avoiding a pivot shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from hubsync.functions.sql import literal


@dataclass(frozen=True)
class KeyValueList:
    """A column of type ``array<struct<KEY string, value string>>``; null is treated as empty.

    ``keys_backwards`` optionally names a column with ``backwards`` precomputed for repeated lookups.
    """

    column: str
    key: str
    keys_backwards: str | None = None

    @property
    def backwards(self) -> str:
        """The keys in reverse order."""
        return self.keys_backwards or f"reverse({self.column}.{self.key})"

    def last(self, key: str) -> str:
        """Return the value of the last entry matching the key expression, even if it is null."""
        position = f"array_position({self.backwards}, {key})"
        return (
            f"get({self.column}, size({self.column}) - CAST({position} AS INT)).value"
        )

    def first(self, key: str) -> str:
        """Return the value of the first entry matching the key expression."""
        position = f"array_position({self.column}.{self.key}, {key})"
        return f"get({self.column}, CAST({position} AS INT) - 1).value"

    def has_repeats(self) -> str:
        """Check whether the list has duplicate keys."""
        return f"(size(array_distinct({self.column}.{self.key})) < size({self.column}))"

    def filled(self) -> str:
        """Keep the last entry per key, then drop entries with a null key or value.

        The position lookup only runs on lists with duplicate keys.
        """
        not_null = f"entry.{self.key} IS NOT NULL AND entry.value IS NOT NULL"
        reverse_position = f"array_position({self.backwards}, entry.{self.key})"
        is_last = f"place + {reverse_position} = size({self.column})"
        return f"""IF({self.has_repeats()},
            filter({self.column}, (entry, place) -> {not_null} AND {is_last}),
            filter(coalesce({self.column}, array()), entry -> {not_null}))"""

    def to_columns(self, ids: Mapping[str, str]) -> list[str]:
        """Return an aliased expression for each column's id, using the last matching entry.

        Unmapped ids are ignored.
        """
        return [f"{self.last(literal(key))} AS {column}" for column, key in ids.items()]

    def from_columns(self, ids: Mapping[str, str]) -> str:
        """Build a list of each expression's string value keyed by id, in order and omitting nulls."""
        entries = ", ".join(
            f"named_struct('{self.key}', {literal(key)}, 'value', CAST({value} AS STRING))"
            for value, key in ids.items()
        )
        return f"filter(array({entries}), entry -> entry.value IS NOT NULL)"

    def overlay(self, existing: str, updates: str, replaced_keys: str) -> str:
        """Remove ``replaced_keys`` from the ``existing`` list and append ``updates``."""
        is_retained = f"array_contains({replaced_keys}, entry.{self.key}) IS NOT TRUE"
        return f"concat(filter(coalesce({existing}, array()), entry -> {is_retained}), {updates})"


ATTRIBUTE_LIST = KeyValueList("attributes", "attribute")
DATA_VALUE_LIST = KeyValueList("data_values", "data_element")
