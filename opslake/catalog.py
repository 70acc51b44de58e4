"""Registry of all jobs and reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from opslake.plans import (
    api_loads,
    audits,
    dashboards,
    file_loads,
    predictions,
    publishing,
    refresh,
    reports,
)
from opslake.streaming import alerts, consumers, detections

MODULES = (
    api_loads,
    file_loads,
    refresh,
    publishing,
    consumers,
    alerts,
    detections,
    reports,
    audits,
    dashboards,
    predictions,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``MODULES`` that return a DataFrame, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation == "DataFrame"
    }
