"""Array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_empty_array(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching the predicate, or null if none matches."""
    return F.get(F.filter(items, predicate), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark does not eliminate common subexpressions inside higher-order functions, so the value
    would otherwise be recomputed for every reference and every array element.
    """
    return F.get(F.transform(F.array(value), func), 0)
