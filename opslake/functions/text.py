"""String cleaning and code-to-label lookups."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters. Spark's built-in trim only removes plain spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_null_or_empty(text: Column | str) -> Column:
    """Check whether the text is null or empty."""
    return coalesce_empty(text) == ""


def isin_ignore_case(text: Column | str, *values: str) -> Column:
    """Check whether the text equals any of the values, ignoring case."""
    return F.lower(text).isin([value.lower() for value in values])


def contains_any(text: Column, substrings: tuple[str, ...]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    condition = text.contains(substrings[0])
    for substring in substrings[1:]:
        condition |= text.contains(substring)
    return condition


def lookup_label(code: Column | str, labels: Mapping[object, object]) -> Column:
    """Map a code to its label, or null if the code is unmapped."""
    return F.try_element_at(F.create_map(*map(F.lit, chain(*labels.items()))), code)
