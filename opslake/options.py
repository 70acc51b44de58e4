"""Defaults and validation for shared job parameters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from typing import TypeVar

T = TypeVar("T")

# Default as-of timestamp for reports. It is fixed so that results never depend on when a report
# runs. The CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)


def select_entries(
    available: Mapping[str, T], names: str | Iterable[str] | None
) -> dict[str, T]:
    """Return the named entries in ``available`` order, or all entries if ``names`` is ``None``."""
    if names is None:
        return dict(available)
    requested = {names} if isinstance(names, str) else set(names)
    if not requested or requested - set(available):
        raise ValueError(
            f"choose among {', '.join(available)}; got {sorted(requested)}"
        )
    return {name: entry for name, entry in available.items() if name in requested}
