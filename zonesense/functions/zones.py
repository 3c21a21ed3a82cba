"""SQL expressions for validating and parsing zone ids."""

from __future__ import annotations

# GIS tools assign this id to land and water outside every zone.
OUTSIDE_ZONE_ID = 0


def is_valid_zone(zone_id: str = "gnd_id") -> str:
    """Check whether the id refers to a real zone rather than ``OUTSIDE_ZONE_ID``."""
    return f"({zone_id} != {OUTSIDE_ZONE_ID})"


def province(zone_id: str = "gnd_id") -> str:
    """Return the province code, the id's first character. It has at most 11 values: ten digits and the minus sign."""
    return f"left(string({zone_id}), 1)"
