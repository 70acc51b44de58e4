"""Cross-source audit checks for records that are missing or inconsistent between systems."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.operators import access, identity, joins, kpis
from opslake.operators.frames import union_all
from opslake.operators.monitoring import DISASTER, HIGH, SEVERITY_LABELS


def license_gap(employees: DataFrame) -> DataFrame:
    """Return enabled employees from ``identity.employees`` who have no cloud licence."""
    unlicensed = employees.filter(F.col("ad_enabled") & (F.col("license_count") == 0))
    return unlicensed.select(
        "sam_account", "display_name", "canonical_email", "department"
    )


def shadow_devices(hosts: DataFrame, computers: DataFrame) -> DataFrame:
    """Return monitored hosts with no directory computer of the same name (case-insensitive)."""
    unmatched = joins.anti_join(
        hosts, F.lower("hostname"), computers, F.lower("computer_name")
    )
    return unmatched.select(
        "host_id", "hostname", "ip_address", "status", "last_seen_at"
    )


def stale_tickets(tickets: DataFrame, users: DataFrame, limit: int = 50) -> DataFrame:
    """Return the ``limit`` newest tickets whose requester email matches no account.

    Tickets with a null ``created_time`` sort first.
    """
    tickets_with_email = tickets.filter(F.col("requester_email").isNotNull())
    return (
        joins.anti_join(
            tickets_with_email, F.lower("requester_email"), users, F.lower("email")
        )
        .select("ticket_id", "subject", "requester_email", "status", "created_time")
        .orderBy(F.desc_nulls_first("created_time"), "ticket_id")
        .limit(limit)
    )


def severe_alerts(problems: DataFrame) -> DataFrame:
    """Filter the output of ``monitoring.active_problems`` to the two highest severities."""
    return problems.filter(
        F.col("severity").isin(SEVERITY_LABELS[HIGH], SEVERITY_LABELS[DISASTER])
    ).select(
        "problem_id",
        "host_id",
        "host_name",
        "problem_name",
        "severity",
        (F.col("age_seconds") / 60).alias("duration_minutes"),
        "acknowledged",
    )


def offboarding_gaps(
    users: DataFrame,
    licenses: DataFrame,
    assignments: DataFrame,
    roles: DataFrame,
    laptops: DataFrame,
) -> DataFrame:
    """Return licences, roles and laptops assigned to an email with no enabled account."""

    def to_holdings(
        df: DataFrame, kind: str, email_col: str, id_col: str, name_col: str
    ) -> DataFrame:
        user_id = (
            F.col("user_id") if "user_id" in df.columns else F.lit(None).cast("string")
        )
        projected = df.select(
            F.lit(kind), F.lower(email_col), user_id, id_col, name_col
        )
        return projected.toDF(
            "holding_type", "address", "user_id", "item_id", "item_name"
        )

    role_lookup = joins.build_lookup(roles, "role_id", known_as=F.min("role_name"))
    assigned_roles = joins.join_lookup(assignments, "role_id", role_lookup)
    assigned_licenses = licenses.dropna(subset="sku_id")
    holdings = union_all(
        [
            to_holdings(
                assigned_licenses, "license", "email", "sku_id", "friendly_name"
            ),
            to_holdings(assigned_roles, "crm_role", "user_upn", "role_id", "known_as"),
            to_holdings(laptops, "laptop", "assigned_email", "asset_tag", "model"),
        ]
    )
    owner_lookup = joins.build_lookup(
        users,
        identity.canonical_email(),
        cleared=F.max("enabled"),
        owner=F.min(F.struct("sam_account", "last_logon")),
    )
    finding = F.when(F.col("owner").isNull(), "unknown_owner").otherwise(
        "disabled_owner"
    )
    return (
        joins.join_lookup(
            holdings.filter(F.col("address") != ""), "address", owner_lookup
        )
        .filter("cleared IS NOT TRUE")
        .select(*holdings.columns, finding.alias("finding"), "owner.*")
    )


def accounts_needing_review(
    users: DataFrame,
    employee_master: DataFrame,
    assignments: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return accounts flagged for access review, each with all applicable ``reasons``."""
    no_laptop = identity.filter_without_laptop(employee_master).select(
        "sam_account", F.lit(True).alias("bare")
    )
    over_privileged = joins.semi_join(
        assignments, "user_id", access.over_privileged(assignments), "user_id"
    )
    privileged_lookup = joins.build_lookup(
        over_privileged, F.lower("user_upn"), privileged=F.lit(True)
    )
    accounts = users.join(no_laptop, "sam_account", "left")
    accounts = joins.join_lookup(
        accounts, identity.canonical_email(), privileged_lookup
    )

    conditions = {
        "no_laptop": F.col("bare"),
        "over_privileged": F.col("privileged"),
        "service": F.col("is_service_account"),
        "stale": kpis.is_stale_account(as_of),
    }
    reasons = F.array_compact(
        F.array(*(F.when(cond, reason) for reason, cond in conditions.items()))
    )
    return accounts.filter(F.size(reasons) > 0).select(
        "sam_account", "display_name", "department", "enabled", reasons.alias("reasons")
    )
