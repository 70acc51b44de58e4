"""Jobs that load asset workbooks, threat reports and endpoint devices into their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake import tables
from opslake.operators import asset_sheets, assets, joins, threats
from opslake.operators.rejects import filter_valid
from opslake.plans import changes
from opslake.plans.loading import (
    LandingLike,
    StoreLike,
    resolve_locations,
    quarantine,
    upsert,
)
from opslake.session import cached, reliable_checkpoint, run_concurrently
from opslake.sources import landing as feeds
from opslake.sources import workbooks, xml_reports
from opslake.sources.figures import record_metrics
from opslake.sources.landing import Landing
from opslake.sources.store import Store


def scan_asset_workbooks(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Parse .xlsx files into checkpointed sheet rows and quarantine unreadable files."""
    landing, store = resolve_locations(spark, landing, store)
    sheet_rows = reliable_checkpoint(
        workbooks.parse_workbooks(landing.read(feeds.ASSET_WORKBOOKS))
    )
    quarantine(store, "asset_workbooks", sheet_rows, ["workbook"])
    return filter_valid(sheet_rows).drop("reason", "payload")


def laptop_sheet_records(spark: SparkSession, landing: LandingLike) -> DataFrame:
    """Return all laptop sheet rows normalised to a common schema, before deduplication."""
    return asset_sheets.parse_laptops(
        Landing.at(spark, landing).read(feeds.ASSET_SHEET_ROWS)
    )


def load_asset_register(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Overwrite the laptop register and its per-stage counts from the offices' sheets."""
    landing, store = resolve_locations(spark, landing, store)
    return _overwrite_laptops(store, landing.read(feeds.ASSET_SHEET_ROWS))


def load_other_assets(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Overwrite the non-laptop assets table and its per-type counts."""
    landing, store = resolve_locations(spark, landing, store)
    return _overwrite_other_assets(store, landing.read(feeds.ASSET_SHEET_ROWS))


def load_asset_workbooks(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Overwrite both asset tables directly from .xlsx files and return the laptop register."""
    landing, store = resolve_locations(spark, landing, store)
    sheet_rows = scan_asset_workbooks(spark, landing, store)
    laptops, _ = run_concurrently(
        spark,
        [
            lambda: _overwrite_laptops(store, sheet_rows),
            lambda: _overwrite_other_assets(store, sheet_rows),
        ],
    )
    return laptops


def _overwrite_laptops(store: Store, sheet_rows: DataFrame) -> DataFrame:
    row_count = store.replace(
        tables.LAPTOPS, asset_sheets.build_laptop_register(sheet_rows)
    )
    laptops = store.read(tables.LAPTOPS)
    store.replace(tables.LAPTOPS_PER_STAGE, assets.laptops_per_stage(laptops))
    record_metrics(store, tables.LAPTOPS.name, {"rows": row_count})
    return laptops


def _overwrite_other_assets(store: Store, sheet_rows: DataFrame) -> DataFrame:
    row_count = store.replace(
        tables.OTHER_ASSETS, asset_sheets.parse_other_assets(sheet_rows)
    )
    other_assets = store.read(tables.OTHER_ASSETS)
    store.replace(tables.ASSETS_PER_TYPE, assets.assets_per_type(other_assets))
    record_metrics(store, tables.OTHER_ASSETS.name, {"rows": row_count})
    return other_assets


def load_endpoint_devices(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Overwrite the devices table with the security console's current snapshot."""
    landing, store = resolve_locations(spark, landing, store)
    row_count = store.replace(tables.DEVICES, landing.read(feeds.ENDPOINT_DEVICES))
    record_metrics(store, tables.DEVICES.name, {"rows": row_count})
    return store.read(tables.DEVICES)


def scan_threat_reports(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Parse threat reports into checkpointed sheet rows and quarantine unreadable reports."""
    landing, store = resolve_locations(spark, landing, store)
    sheet_rows = reliable_checkpoint(
        xml_reports.explode_report_rows(changes.read_threat_reports(landing))
    )
    quarantine(store, "threat_reports", sheet_rows, ["report_id"])
    return filter_valid(sheet_rows).drop("reason", "payload")


def threat_report_headers(spark: SparkSession, landing: LandingLike) -> DataFrame:
    """Return the sheet and header row that the loaders would use for each threat report."""
    return threats.detect_report_headers(
        changes.read_threat_reports(Landing.at(spark, landing))
    )


def load_threat_summary(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Upsert the reports' summary sheets, keeping the latest counts for each account."""
    landing, store = resolve_locations(spark, landing, store)
    change_set = changes.threat_summary(landing)
    with cached(change_set.records) as records:
        upsert(store, change_set.table, change_set.reduced())
        quarantine(store, change_set.table.name, records, ["report_id"])
    return store.read(change_set.table)


def load_threat_events(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Incrementally append detections from reports that are not yet in the table.

    Detections are not deduplicated across reports: each report's copy is stored.
    """
    landing, store = resolve_locations(spark, landing, store)
    table = tables.THREAT_EVENTS
    reports = landing.read(feeds.THREAT_REPORTS)
    if store.exists(table):
        reports = joins.anti_join(reports, "report_id", store.read(table), "report_id")
    with cached(
        threats.extract_detection_records(xml_reports.parse_reports(reports))
    ) as records:
        appended_count = store.append(table, filter_valid(records))
        quarantine(store, table.name, records, ["report_id"])
    record_metrics(store, table.name, {"appended": appended_count})
    return store.read(table)
