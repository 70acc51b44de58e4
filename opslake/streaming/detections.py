"""Streaming ingestion of threat reports into deduplicated detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import merge, threats
from opslake.operators.rejects import filter_valid
from opslake.plans.loading import LandingLike, StoreLike, resolve_locations, quarantine
from opslake.session import cached
from opslake.sources import xml_reports
from opslake.sources.landing import THREAT_REPORTS
from opslake.streaming.runner import run_stream
from opslake.tables import DISTINCT_DETECTIONS


def stream_threat_detections(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Ingest reports as they arrive, deduplicating detections and counting their occurrences.

    Weekly reports overlap and can arrive months late, so the stored table serves as the
    deduplication state and there is no watermark to drop late data.
    """
    landing, store = resolve_locations(spark, landing, store)
    table = DISTINCT_DETECTIONS

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid_df = filter_valid(batch).withColumn("times_listed", F.lit(1))
            store.upsert(
                table,
                merge.collapse_changes(valid_df, table, threats.REPORT_ORDER),
                batch_id,
            )
            quarantine(store, table.name, batch, ["report_id"])

    reports = xml_reports.parse_reports(landing.stream(THREAT_REPORTS))
    run_stream(
        threats.extract_detection_records(reports),
        store,
        table.name,
        apply_batch,
        follow,
    )
    store.ensure(table)
    output_columns = [
        "account",
        "device_name",
        "detected_at",
        "detected_object",
        "file_path",
    ]
    return store.read(table).select(
        *threats.REPORT_ORDER, *output_columns, "times_listed"
    )
