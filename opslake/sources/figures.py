"""Logging and persistence of job run metrics."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from opslake.sources import files
from opslake.sources.store import Store

log = logging.getLogger(__name__)


def record_metrics(store: Store, subject: str, metrics: Mapping[str, int]) -> None:
    """Log the metrics for a job or table and write them to the store."""
    log.info(
        "%s: %s",
        subject,
        ", ".join(f"{value} {name}" for name, value in metrics.items()),
    )
    now = datetime.now(timezone.utc).isoformat()
    lines = [
        json.dumps(
            {"reported_at": now, "subject": subject, "figure": name, "value": value}
        )
        for name, value in metrics.items()
    ]
    files.write_new_file(
        store.spark, f"{store.root}/figures/{uuid.uuid4().hex}.json", "\n".join(lines)
    )


def read_metrics(store: Store) -> DataFrame:
    """Read all metrics recorded in the store."""
    schema = "reported_at timestamp, subject string, figure string, value bigint"
    return store.spark.read.schema(schema).json(f"{store.root}/figures")
