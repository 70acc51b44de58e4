"""Persistent catalog views for reporting that reflect the latest loads and the current time.

A catalog stores only SQL text, so ``live_views.sql`` defines the reports in Spark SQL on top of
one base view per table. The store repoints each base view at its files after every completed
write. The views are evaluated at query time and are available to any session on the same catalog.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from opslake.functions.times import MICROS_PER_DAY, to_utc
from opslake.plans.estate import TABLES
from opslake.sources.store import Store

DEFAULT_DATABASE = "opslake"

_LOOKBACK_DAYS = (3, 7, 30, 90)


def create(
    store: Store, database: str = DEFAULT_DATABASE, as_of: datetime | None = None
) -> None:
    """Register the store's tables and all reporting views in the database as a one-time setup.

    Tables that have not been loaded yet are empty. See ``set_as_of`` for ``as_of``.
    """
    store.expose(database, TABLES)
    set_as_of(store.spark, as_of, database)
    time_exprs = {"now": "as_of", "today": "today"}
    for days in _LOOKBACK_DAYS:
        micros = days * MICROS_PER_DAY
        time_exprs[f"days_ago_{days}"] = (
            f"timestamp_micros(unix_micros(as_of) - {micros})"
        )
    subqueries = {
        name: f"(SELECT {time_exprs[name]} FROM `{database}`.report_clock)"
        for name in time_exprs
    }
    template = Template(Path(__file__).with_suffix(".sql").read_text(encoding="utf-8"))
    script = template.substitute(subqueries, db=f"`{database}`")
    for statement in filter(str.strip, script.split(";")):
        store.spark.sql(statement)


def set_as_of(
    spark: SparkSession, as_of: datetime | None, database: str = DEFAULT_DATABASE
) -> None:
    """Set the views' reference time to a fixed timestamp, or to query time if ``None``."""
    as_of_expr = (
        "current_timestamp()"
        if as_of is None
        else f"TIMESTAMP '{to_utc(as_of).isoformat()}'"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.report_clock AS SELECT {as_of_expr} AS as_of, "
        f"date_from_unix_date(int(floor(unix_seconds({as_of_expr}) / 86400))) AS today"
    )
