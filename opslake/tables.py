"""Stored table definitions: schemas, primary keys and merge policies."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field


def parse_column_types(ddl: str) -> dict[str, str]:
    """Parse ``"name type, name type"`` into a dict. Nested types must have no space after commas."""
    return dict(
        column_def.split(maxsplit=1)
        for column_def in re.split(r",\s+", ddl.strip())
        if column_def
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table and its merge policy.

    Attributes:
        name: Folder name in a store, and the table name exposed to SQL users.
        columns: DDL for the columns returned by the table's load.
        extras: DDL for additional stored columns, such as raw payloads and the ingestion time.
        keys: Primary key columns. A table without keys can only be appended to or overwritten.
        updated: Columns that take their value from a key's latest change, including nulls. All
            other columns keep the value from its first change. ``None`` means all except ``kept``.
        kept: Columns excluded from updates when ``updated`` is ``None``.
        summed: Counter columns, summed across a key's changes.
        defaults: Default values for columns missing from incoming rows or an older table.
        placeholder_key: A key column that is null in placeholder rows. A placeholder is dropped
            once a real row exists for the remaining key columns.
        looked_up: Columns populated from a lookup feed.
        fallbacks: Columns used to populate ``looked_up`` when the lookup feed has no value.
        deleted_when: A condition that marks a row as a tombstone. Tombstones are hidden from reads
            and purged with their history at the next snapshot, so changes must arrive in order.
        clustered_by: Columns that compaction sorts each file by, to enable data skipping.
    """

    name: str
    columns: str
    extras: str = ""
    keys: tuple[str, ...] = ()
    updated: tuple[str, ...] | None = None
    kept: tuple[str, ...] = ()
    summed: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    placeholder_key: str | None = None
    looked_up: tuple[str, ...] = ()
    fallbacks: tuple[str, ...] = ()
    deleted_when: str | None = None
    clustered_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The data type of every stored column, in schema order."""
        return parse_column_types(self.columns) | parse_column_types(self.extras)

    @property
    def names(self) -> list[str]:
        """The column names declared in ``columns``."""
        return list(parse_column_types(self.columns))

    def updates(self, column: str) -> bool:
        """Return whether a later change overwrites the column."""
        if self.updated is None:
            return column not in self.kept
        return column in self.updated or column == "ingested_at"


USERS = Table(
    "ad_users",
    """sam_account string, upn string, email string, display_name string, first_name string,
    last_name string, department string, title string, company string, office string,
    phone string, mobile string, description string, manager_dn string, manager_cn string,
    member_of_dns array<string>, ou string, object_sid string, enabled boolean,
    locked_out boolean, pwd_no_expire boolean, is_service_account boolean, created timestamp,
    modified timestamp, last_logon timestamp, pwd_last_set timestamp, distinguished_name string""",
    extras="ingested_at timestamp",
    keys=("sam_account",),
    updated=(
        "email",
        "display_name",
        "department",
        "title",
        "enabled",
        "locked_out",
        "last_logon",
        "modified",
        "is_service_account",
    ),
    defaults={"is_service_account": False},
)

# The latest export of each account with all columns updated, keyed by lowercase account name.
USER_PROFILES = Table(
    "ad_user_profiles",
    """username string, sam_account string, display_name string, distinguished_name string,
    upn string, email string, department string, title string, manager_cn string,
    last_logon timestamp, enabled boolean, pwd_no_expire boolean, group_names array<string>""",
    keys=("username",),
)

COMPUTERS = Table(
    "ad_computers",
    """computer_name string, dns_hostname string, os string, os_version string,
    description string, location string, ou string, distinguished_name string, enabled boolean,
    created timestamp, last_logon timestamp""",
    extras="modified timestamp, ingested_at timestamp",
    keys=("computer_name",),
    updated=("os", "os_version", "enabled", "last_logon", "modified"),
)

GROUPS = Table(
    "ad_groups",
    """group_name string, group_type string, description string, member_count int,
    parent_groups array<string>, ou string, distinguished_name string""",
    extras="member_dns array<string>, member_names array<string>, ingested_at timestamp",
    keys=("group_name",),
    updated=("group_type", "member_count", "member_dns"),
)

# The latest export of each group, keyed by lowercase DN so groups with the same name don't collide.
GROUP_ENTRIES = Table(
    "ad_group_entries",
    "group_dn string, group_name string, description string, member_dns array<string>",
    keys=("group_dn",),
)

OUS = Table(
    "ad_ous",
    """distinguished_name string, ou_name string, description string, depth int,
    parent_dn string, path string, created timestamp""",
    extras="ingested_at timestamp",
    keys=("distinguished_name",),
    updated=("ou_name", "description"),
)

ROLES = Table(
    "dynamics_roles",
    """role_id string, role_name string, business_unit string, is_managed boolean,
    is_customizable boolean, parent_role_id string, is_inherited boolean, created_on timestamp""",
    extras="raw_payload string, ingested_at timestamp",
    keys=("role_id",),
    kept=("is_inherited", "created_on"),
    defaults={"is_inherited": False},
)

ROLE_ASSIGNMENTS = Table(
    "dynamics_user_roles",
    """user_id string, role_id string, user_upn string, user_name string, full_name string,
    role_name string, business_unit string, assigned_on timestamp""",
    extras="ingested_at timestamp",
    keys=("user_id", "role_id"),
)

SKUS = Table(
    "ms365_license_skus",
    """sku_id string, sku_part_number string, friendly_name string, capability_status string,
    consumed_units int, enabled_units int, suspended_units int, warning_units int,
    available_units int, utilization_pct decimal(12,2), service_plans array<string>""",
    extras="ingested_at timestamp",
    keys=("sku_id",),
    looked_up=("friendly_name",),
    fallbacks=("sku_part_number",),
)

USER_LICENSES = Table(
    "ms365_user_licenses",
    """user_id string, sku_id string, upn string, email string, display_name string,
    department string, job_title string, account_enabled boolean, friendly_name string,
    created_datetime timestamp""",
    extras="disabled_plans array<string>, ingested_at timestamp",
    keys=("user_id", "sku_id"),
    kept=("upn", "created_datetime"),
    placeholder_key="sku_id",
    looked_up=("friendly_name",),
)

# The SKUs listed in each fetch of a cloud account, used to detect licenses removed since then.
ACCOUNT_PULLS = Table(
    "ms365_account_pulls",
    "user_id string, fetched_at timestamp, sku_ids array<string>",
    keys=("user_id", "fetched_at"),
)

TICKETS = Table(
    "sdp_tickets",
    """ticket_id bigint, subject string, status string, priority string, urgency string,
    impact string, category string, subcategory string, support_group string, technician string,
    requester string, requester_email string, site string, department string, mode string,
    created_time timestamp, due_by_time timestamp, resolved_time timestamp,
    closed_time timestamp, first_response_time timestamp, is_overdue boolean,
    is_first_response_overdue boolean, sla_violated boolean""",
    extras="source_raw string, ingested_at timestamp",
    keys=("ticket_id",),
    kept=("created_time",),
    clustered_by=("status", "created_time"),
)

PROBLEMS = Table(
    "zabbix_problems",
    """problem_id bigint, trigger_id string, host_name string, host_technical string,
    host_group string, severity string, severity_level int, problem_name string, status string,
    acknowledged boolean, suppressed boolean, clock timestamp, recovered_at timestamp,
    duration_seconds bigint, tags array<struct<tag:string,value:string>>, ack_count int""",
    extras="host_id string, reported_name string, raw_payload string, ingested_at timestamp",
    keys=("problem_id",),
    updated=("status", "acknowledged", "recovered_at", "duration_seconds"),
    looked_up=("host_name", "host_technical", "host_group", "problem_name"),
    fallbacks=("reported_name",),
    clustered_by=("status", "clock"),
)

TRIGGERS = Table(
    "zabbix_triggers",
    """trigger_id string, description string, host_id string, host_name string,
    host_technical string, host_group string, last_host_id string, last_host_technical string""",
    keys=("trigger_id",),
)

HOSTS = Table(
    "zabbix_hosts",
    """host_id string, hostname string, display_name string, host_group string, status string,
    available string, ip_address string, dns string, os string, hardware string, location string,
    in_maintenance boolean, error string, last_seen_at timestamp""",
    extras="host_groups string, templates string",
    keys=("host_id",),
    updated=("status", "available", "last_seen_at"),
)

LAPTOPS = Table(
    "assets_laptops",
    """workbook string, sheet string, row_no int, asset_tag string, computer_name string,
    brand string, model string, serial_number string, assigned_to string, assigned_email string,
    department string, site string, status string, lifecycle_stage string, purchase_date date,
    production_year int, delivery_date date, warranty_expiry date, notes string""",
)

OTHER_ASSETS = Table(
    "assets_other",
    """workbook string, sheet string, row_no int, asset_id string, asset_type string,
    manufacturer string, model string, serial_no string, location string""",
)

DEVICES = Table(
    "kaspersky_devices",
    """device_id string, device_name string, os_name string, os_version string,
    ip_address string, domain_name string, group_name string, agent_version string,
    last_visible timestamp, last_scan timestamp, av_bases_date timestamp,
    protection_status string, real_time_protection boolean, threats_detected int,
    threats_cured int, threats_quarantined int, encryption_status string, patch_status string,
    vulnerabilities_count int, is_managed boolean""",
)

THREAT_SUMMARY = Table(
    "kaspersky_threat_summary",
    """account string, username string, dangerous_objects int, devices_infected int,
    groups_infected int, threats_detected int, first_blocked_at timestamp,
    last_blocked_at timestamp""",
    keys=("account",),
)

_DETECTION = """account string, username string, group_name string, device_name string,
    detected_at timestamp, detected_object string, file_path string, object_type string,
    action_detail string, application string, version_number string, last_visible timestamp,
    last_connected_to_srv timestamp, ip_address string, open_alert string, ipv6_address string"""

THREAT_EVENTS = Table(
    "kaspersky_threat_events", f"report_id bigint, row_no int, {_DETECTION}"
)

DISTINCT_DETECTIONS = Table(
    "distinct_detections",
    f"report_id bigint, row_no int, {_DETECTION}, times_listed bigint",
    keys=tuple(parse_column_types(_DETECTION)),
    updated=(),
    summed=("times_listed",),
)

DISASTER_OUTBOX = Table(
    "disaster_outbox",
    """problem_id bigint, host_name string, problem_name string, started_at timestamp,
    published_at timestamp""",
    keys=("problem_id",),
    updated=(),
)

ACTIVE_ALERTS = Table(
    "active_alerts",
    """problem_id bigint, host_technical string, severity_level int, acknowledged boolean,
    clock timestamp""",
    extras="resolved boolean",
    keys=("problem_id",),
    defaults={"resolved": False},
    deleted_when="resolved",
    clustered_by=("host_technical",),
)

ACTIVE_ALERT_COUNTS = Table(
    "active_alert_counts",
    """host_technical string, active_alerts bigint, unacknowledged_alerts bigint,
    max_severity_level int, oldest_started_at timestamp""",
    keys=("host_technical",),
    deleted_when="active_alerts = 0",
)

ACCEPTED_MESSAGES = Table(
    "accepted_messages",
    """topic string, partition_no int, msg_offset bigint, published_at timestamp,
    msg_key binary, msg_value binary""",
    keys=("topic", "partition_no", "msg_offset"),
)

RUN_LOG = Table(
    "run_log",
    """run_name string, status string, tickets_written bigint, skus_written bigint,
    licenses_written bigint, records_written bigint, error_message string""",
    extras="run_id string, started_at timestamp, finished_at timestamp",
)

OU_TREE = Table(
    "reports/ou_tree",
    "depth int, path string, ou_name string, description string, distinguished_name string",
)

LAPTOPS_PER_STAGE = Table(
    "reports/laptops_per_stage", "lifecycle_stage string, item_count bigint"
)

ASSETS_PER_TYPE = Table(
    "reports/assets_per_type", "asset_type string, item_count bigint"
)


def quarantine_table(job_name: str) -> Table:
    """Return the table for a job's rejected input: feed position, reason and raw payload."""
    return Table(
        f"quarantine/{job_name}",
        "origin string, reason string, payload string",
        keys=("origin",),
    )


def dead_letter_table(subscription: str) -> Table:
    """Return the table for a consumer's rejected messages, including their original bytes."""
    return Table(
        f"quarantine/{subscription}",
        "topic string, partition_no int, msg_offset bigint, reason string, msg_value binary",
        keys=("topic", "partition_no", "msg_offset"),
    )


def audit_sample_table(check_name: str) -> Table:
    """Return the table for an audit check's first findings, each stored as a JSON object."""
    return Table(f"audit/{check_name}", "position int, finding string")
