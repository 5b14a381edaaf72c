"""Place expressions: array elements by position and region labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACES = "includes.places"
# Region label: the text after the last comma followed by one white-space character and
# an ASCII word character, else the whole name when it starts with a word character.
REGION_AFTER_COMMA = r"(?s)\A.*,\s(\w.*)\z"
REGION_WHOLE = r"(?s)\A(\w.*)\z"


def place_at(position: int, field: str, places: Column | str = PLACES) -> Column:
    """``field`` of the 1-based ``position`` element of a place array; null when the
    array is null, shorter, or the element is null (never an error)."""
    arr = F.col(places) if isinstance(places, str) else places
    return F.try_element_at(arr, F.lit(position)).getField(field)


def first_place(field: str) -> Column:
    return place_at(1, field)


def is_geotagged() -> Column:
    """A post is geotagged when it carries an expanded place array (an empty one too)."""
    return F.col(PLACES).isNotNull()


def region(full_name: Column | str) -> Column:
    name = F.col(full_name) if isinstance(full_name, str) else full_name
    return F.coalesce(
        F.nullif(F.regexp_extract(name, REGION_AFTER_COMMA, 1), F.lit("")),
        F.nullif(F.regexp_extract(name, REGION_WHOLE, 1), F.lit("")),
    )
