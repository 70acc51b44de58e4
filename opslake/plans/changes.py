"""Build the change set for each keyed table from the raw feeds in the landing zone.

Loads persist these changes. Reports that run directly on a landing folder merge them on read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake import tables
from opslake.functions import names
from opslake.operators import (
    access,
    directory,
    helpdesk,
    licenses,
    merge,
    monitoring,
    threats,
)
from opslake.operators.directory import BASE_DN, EXPORT_ORDER_COLUMNS
from opslake.operators.pages import (
    PAGE_ORDER,
    extract_helpdesk_records,
    extract_odata_records,
    extract_rpc_records,
)
from opslake.operators.rejects import filter_valid
from opslake.sources import landing as feeds
from opslake.sources import xml_reports
from opslake.sources.landing import Landing
from opslake.tables import Table


@dataclass(frozen=True)
class ChangeSet:
    """A batch of change records to merge into a table.

    Attributes:
        table: The target table.
        records: Flattened records, including any flagged as rejected.
        order: The columns that determine the order in which changes are applied.
        look_up: Adds lookup columns from another feed. Runs after the merge, on far fewer rows.
    """

    table: Table
    records: DataFrame
    order: tuple[str, ...]
    look_up: Callable[[DataFrame], DataFrame] = lambda df: df

    def reduced(self) -> DataFrame:
        """Collapse the valid records to one row per key, ready to upsert into a store."""
        return self.look_up(
            merge.collapse_changes(filter_valid(self.records), self.table, self.order)
        )

    def state(self, lookups: bool = True) -> DataFrame:
        """Return the result of applying these changes to an empty table."""
        merged = merge.current_state(filter_valid(self.records), self.table, self.order)
        return self.look_up(merged) if lookups else merged


def users(landing: Landing, base_dn: str = BASE_DN) -> ChangeSet:
    """Build the change set for directory user exports."""
    records = directory.user_records(landing.read(feeds.DIRECTORY_ENTRIES), base_dn)
    return ChangeSet(tables.USERS, records, EXPORT_ORDER_COLUMNS)


def user_profiles(landing: Landing, base_dn: str = BASE_DN) -> ChangeSet:
    """Build the change set for user profiles. Each export overwrites the entire profile."""
    derived_columns = {
        "username": F.lower("sam_account"),
        "group_names": F.transform("member_of_dns", names.common_name),
    }
    records = users(landing, base_dn).records.withColumns(derived_columns)
    return ChangeSet(
        tables.USER_PROFILES, filter_valid(records).drop("reason"), EXPORT_ORDER_COLUMNS
    )


def computers(landing: Landing, base_dn: str = BASE_DN) -> ChangeSet:
    """Build the change set for directory computer exports."""
    records = directory.computer_records(landing.read(feeds.DIRECTORY_ENTRIES), base_dn)
    return ChangeSet(tables.COMPUTERS, records, EXPORT_ORDER_COLUMNS)


def groups(landing: Landing, base_dn: str = BASE_DN) -> ChangeSet:
    """Build the change set for directory group exports."""
    records = directory.group_records(landing.read(feeds.DIRECTORY_ENTRIES), base_dn)
    return ChangeSet(tables.GROUPS, records, EXPORT_ORDER_COLUMNS)


def group_entries(landing: Landing, base_dn: str = BASE_DN) -> ChangeSet:
    """Build the change set for directory groups keyed by DN, including unnamed groups."""
    records = groups(landing, base_dn).records.withColumn(
        "group_dn", F.lower("distinguished_name")
    )
    return ChangeSet(tables.GROUP_ENTRIES, records.drop("reason"), EXPORT_ORDER_COLUMNS)


def ous(landing: Landing, base_dn: str = BASE_DN) -> ChangeSet:
    """Build the change set for organisational unit exports."""
    records = directory.ou_records(landing.read(feeds.DIRECTORY_ENTRIES), base_dn)
    return ChangeSet(tables.OUS, records, EXPORT_ORDER_COLUMNS)


def roles(landing: Landing, keep_raw: bool = False) -> ChangeSet:
    """Build the change set for CRM roles."""
    records = extract_odata_records(
        landing.read(feeds.ODATA_PAGES), "roles", keep_raw=keep_raw
    )
    return ChangeSet(tables.ROLES, access.parse_roles(records), PAGE_ORDER)


def role_assignments(landing: Landing) -> ChangeSet:
    """Build the change set for CRM role assignments."""
    records = extract_odata_records(landing.read(feeds.ODATA_PAGES), "systemuserroles")
    return ChangeSet(
        tables.ROLE_ASSIGNMENTS, access.parse_assignments(records), PAGE_ORDER
    )


def skus(landing: Landing) -> ChangeSet:
    """Build the change set for subscribed SKUs, enriched with SKU names."""
    records = extract_odata_records(landing.read(feeds.ODATA_PAGES), "subscribedSkus")
    return ChangeSet(
        tables.SKUS,
        licenses.parse_skus(records),
        PAGE_ORDER,
        lambda df: licenses.with_sku_names(df, landing.read(feeds.SKU_NAMES)),
    )


def user_licenses(landing: Landing, direct: bool = False) -> ChangeSet:
    """Build the change set for cloud account licences, enriched with licence names.

    The ``direct`` load parses account snapshots slightly differently, and takes precedence when
    both loads have processed the same snapshot.
    """
    flatten = licenses.licensed_records if direct else licenses.license_records
    return ChangeSet(
        tables.USER_LICENSES,
        flatten(landing.read(feeds.CLOUD_USERS)).withColumn(
            "direct", F.lit(int(direct))
        ),
        ("fetched_at", "direct"),
        lambda df: licenses.with_license_names(df, landing.read(feeds.SKU_NAMES)),
    )


def account_pulls(landing: Landing) -> ChangeSet:
    """Build the change set for cloud account snapshots, each with its assigned SKU IDs."""
    snapshots = landing.read(feeds.CLOUD_USERS).withColumn(
        "sku_ids", licenses.assigned_sku_ids()
    )
    return ChangeSet(tables.ACCOUNT_PULLS, snapshots, ("fetched_at",))


def tickets(landing: Landing, keep_raw: bool = False) -> ChangeSet:
    """Build the change set for helpdesk tickets."""
    records = extract_helpdesk_records(
        landing.read(feeds.TICKET_PAGES), keep_raw=keep_raw
    )
    return ChangeSet(tables.TICKETS, helpdesk.parse_tickets(records), PAGE_ORDER)


def triggers(landing: Landing) -> ChangeSet:
    """Build the change set for the monitoring triggers that problems reference."""
    records = extract_rpc_records(landing.read(feeds.RPC_PAGES), "trigger.get")
    return ChangeSet(tables.TRIGGERS, monitoring.flatten_triggers(records), PAGE_ORDER)


def problems(landing: Landing) -> ChangeSet:
    """Build the change set for polled problems, enriched with triggers from the same folder."""

    def enrich_with_triggers(df: DataFrame) -> DataFrame:
        return monitoring.with_trigger(
            df, monitoring.trigger_lookup(triggers(landing).state())
        )

    records = monitoring.parse_problem_polls(landing.read(feeds.MONITOR_PROBLEMS))
    return ChangeSet(
        tables.PROBLEMS, records, monitoring.POLL_ORDER, enrich_with_triggers
    )


def hosts(landing: Landing) -> ChangeSet:
    """Build the change set for monitored hosts."""
    records = extract_rpc_records(landing.read(feeds.RPC_PAGES), "host.get")
    return ChangeSet(tables.HOSTS, monitoring.flatten_hosts(records), PAGE_ORDER)


def read_threat_reports(landing: Landing) -> DataFrame:
    """Read the threat reports and parse them into worksheets."""
    return xml_reports.parse_reports(landing.read(feeds.THREAT_REPORTS))


def threat_summary(landing: Landing) -> ChangeSet:
    """Build the change set for the summary worksheets of threat reports."""
    records = threats.extract_summary_records(read_threat_reports(landing))
    return ChangeSet(tables.THREAT_SUMMARY, records, threats.REPORT_ORDER)
