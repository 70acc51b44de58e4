"""Reports on identities, licences, roles, laptops, tickets, monitoring and endpoints.

Each report takes a ``source``: a store, a landing folder or supplied DataFrames; see
``Estate``. The transformation logic is in the operator that each report calls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import (
    access,
    assets,
    endpoints,
    helpdesk,
    hierarchy,
    identity,
    licenses,
    monitoring,
    star,
    threats,
)
from opslake.operators.directory import BASE_DN
from opslake.operators.frames import create_literal_df
from opslake.options import DEFAULT_AS_OF
from opslake.plans import changes
from opslake.plans.estate import Estate, Source
from opslake.sources.landing import Landing
from opslake.tables import (
    ACCOUNT_PULLS,
    COMPUTERS,
    DEVICES,
    GROUP_ENTRIES,
    GROUPS,
    HOSTS,
    LAPTOPS,
    OTHER_ASSETS,
    OUS,
    PROBLEMS,
    ROLE_ASSIGNMENTS,
    ROLES,
    SKUS,
    THREAT_EVENTS,
    THREAT_SUMMARY,
    TICKETS,
    USER_LICENSES,
    USER_PROFILES,
    USERS,
    Table,
)

Names = Sequence[str] | DataFrame


def employee_master(
    spark: SparkSession, source: Source, *, match: str = "name"
) -> DataFrame:
    """Return one record per employee: directory account, cloud identity, licences and laptop."""
    provider = Estate(spark, source)
    return identity.employee_master(
        provider[USERS], provider.licenses, provider[LAPTOPS], match
    )


def identity_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return users who are enabled in the directory but missing from the cloud, and vice versa."""
    provider = Estate(spark, source)
    return identity.identity_gap(provider[USERS], provider.licenses)


def identity_sync_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sync status between each user's directory account and cloud account."""
    provider = Estate(spark, source)
    return identity.identity_sync_status(provider[USERS], provider.licenses)


def service_account_activity(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify service accounts by time since last logon."""
    return identity.service_account_activity(Estate(spark, source)[USERS], as_of)


def users_no_laptop(
    spark: SparkSession, source: Source, *, require_cloud_account: bool = False
) -> DataFrame:
    """Return users with no matching laptop, excluding those whose cloud account is disabled."""
    return identity.users_no_laptop(
        Estate(spark, source).employee_master, require_cloud_account
    )


def cloud_users_no_laptop(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with an enabled cloud account and no matching laptop."""
    return users_no_laptop(spark, source, require_cloud_account=True)


def suspect_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return likely service or orphan accounts with the reason each was flagged."""
    return identity.suspect_accounts(Estate(spark, source)[USERS])


def user_profiles(
    spark: SparkSession,
    source: Source,
    *,
    accounts: Sequence[str] | None = None,
    base_dn: str = BASE_DN,
) -> DataFrame:
    """Return the latest directory profiles for ``accounts`` (default: all in threat reports)."""
    if accounts:
        target_accounts = create_literal_df(
            spark, "username string", [{"username": a.lower()} for a in accounts]
        )
    else:
        target_accounts = Estate(spark, source)[THREAT_SUMMARY]
    profiles = _read_directory_table(
        spark, source, USER_PROFILES, changes.user_profiles, base_dn
    )
    return identity.user_profiles(target_accounts, profiles)


def group_members(
    spark: SparkSession, source: Source, *, base_dn: str = BASE_DN
) -> DataFrame:
    """Return the direct members of each directory group as of its latest export."""
    entries = _read_directory_table(
        spark, source, GROUP_ENTRIES, changes.group_entries, base_dn
    )
    return hierarchy.group_members(entries)


def transitive_members(
    spark: SparkSession,
    source: Source,
    *,
    groups: Names | None = None,
    base_dn: str = BASE_DN,
) -> DataFrame:
    """Return the direct and nested members of ``groups`` (default: all directory groups)."""
    entries = _read_directory_table(
        spark, source, GROUP_ENTRIES, changes.group_entries, base_dn
    )
    selected_groups = (
        None
        if groups is None
        else hierarchy.find_groups_by_name(entries, _names_to_df(spark, groups))
    )
    return hierarchy.transitive_members(
        hierarchy.group_members(entries), selected_groups
    )


def group_rosters(
    spark: SparkSession, source: Source, *, groups: Names | None = None
) -> DataFrame:
    """Return users who are direct or nested members of ``groups`` (default: all security groups).

    ``groups`` is a list of names or a DataFrame with the names in its first column.
    """
    provider = Estate(spark, source).sharing(GROUP_ENTRIES)
    if groups is None:
        groups = (
            provider[GROUPS]
            .filter("endswith(group_type, 'Security')")
            .select("group_name")
        )
    return hierarchy.group_rosters(
        provider[GROUP_ENTRIES], _names_to_df(spark, groups), provider[USERS]
    )


def _names_to_df(spark: SparkSession, names: Names) -> DataFrame:
    if isinstance(names, DataFrame):
        return names
    return spark.range(1).select(F.explode(F.lit(list(names)).cast("array<string>")))


def _read_directory_table(
    spark: SparkSession,
    source: Source,
    table: Table,
    changes_of: Callable[[Landing, str], changes.ChangeSet],
    base_dn: str,
) -> DataFrame:
    """Read a directory table. Only raw exports use ``base_dn``; a store applied its own on load."""
    if isinstance(source, (str, Landing)):
        return changes_of(Landing.at(spark, source), base_dn).state()
    return Estate(spark, source)[table]


def ou_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Return the organisational unit hierarchy by level."""
    return hierarchy.ou_tree(Estate(spark, source)[OUS])


def ou_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts directly in each organisational unit and in its whole subtree."""
    provider = Estate(spark, source)
    return hierarchy.ou_headcount(provider[OUS], provider[USERS])


def manager_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's level, top manager and reports, flagging management cycles."""
    return hierarchy.manager_chains(Estate(spark, source)[USERS])


def license_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise units, licensed users and departments for each subscribed SKU."""
    provider = Estate(spark, source)
    return licenses.license_summary(provider[SKUS], provider.licenses)


def revoked_licenses(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored licences absent from the account's latest snapshot. Loads never delete them."""
    provider = Estate(spark, source)
    return licenses.revoked_licenses(provider[USER_LICENSES], provider[ACCOUNT_PULLS])


def license_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Count licensed users by department and SKU."""
    provider = Estate(spark, source)
    return licenses.license_by_department(provider[SKUS], provider.licenses)


def department_license_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return licensed user counts as a dense department-by-SKU matrix."""
    return licenses.department_license_matrix(license_by_department(spark, source))


def approx_license_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct licensed users by department, by SKU, by both and overall."""
    return licenses.approx_license_reach(Estate(spark, source).licenses)


def role_user_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count users by CRM role name and business unit."""
    provider = Estate(spark, source)
    return access.role_user_counts(provider[ROLES], provider[ROLE_ASSIGNMENTS])


def orphan_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return CRM roles with no assigned users."""
    provider = Estate(spark, source)
    return access.orphan_roles(provider[ROLES], provider[ROLE_ASSIGNMENTS])


def users_excessive_roles(
    spark: SparkSession, source: Source, *, allowance: int = access.MAX_ROLES_PER_USER
) -> DataFrame:
    """Return CRM users with more than ``allowance`` roles."""
    return access.users_excessive_roles(
        Estate(spark, source)[ROLE_ASSIGNMENTS], allowance
    )


def role_count_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of role counts per CRM user."""
    return access.role_count_histogram(Estate(spark, source)[ROLE_ASSIGNMENTS])


def department_role_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Count users by CRM role name and department."""
    provider = Estate(spark, source)
    return access.department_role_heatmap(
        provider[ROLE_ASSIGNMENTS], provider[ROLES], provider.employees
    )


def role_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each CRM role's root role and the user count across all roles sharing that root."""
    provider = Estate(spark, source)
    return access.role_lineage(provider[ROLES], provider[ROLE_ASSIGNMENTS])


def laptops_summary(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count laptops and expired or expiring warranties by department, site, status and brand."""
    return assets.laptops_summary(Estate(spark, source)[LAPTOPS], as_of)


def laptops_unassigned(spark: SparkSession, source: Source) -> DataFrame:
    """Return laptops that are in stock and unassigned."""
    return assets.laptops_unassigned(Estate(spark, source)[LAPTOPS])


def asset_directory_match(spark: SparkSession, source: Source) -> DataFrame:
    """Join each laptop to the directory computers whose names match its asset tag."""
    provider = Estate(spark, source)
    return assets.asset_directory_match(provider[LAPTOPS], provider[COMPUTERS])


def asset_stage_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count laptops by lifecycle stage and other assets by type."""
    provider = Estate(spark, source)
    return assets.asset_stage_counts(provider[LAPTOPS], provider[OTHER_ASSETS])


def asset_age_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Count laptops by age bucket."""
    return assets.asset_age_risk(Estate(spark, source)[LAPTOPS])


def monthly_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Count laptop deliveries by month."""
    return assets.monthly_deliveries(Estate(spark, source)[LAPTOPS])


def assets_by_department_site(
    spark: SparkSession, source: Source, *, sites: Sequence[str] = assets.SITES
) -> DataFrame:
    """Cross-tabulate laptops by department and site."""
    return assets.assets_by_department_site(Estate(spark, source)[LAPTOPS], sites)


def top_models(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the ``k`` most common laptop models."""
    return assets.top_models(Estate(spark, source)[LAPTOPS], k)


def recent_deliveries(spark: SparkSession, source: Source, *, k: int = 20) -> DataFrame:
    """Return the ``k`` most recent laptop deliveries."""
    return assets.recent_deliveries(Estate(spark, source)[LAPTOPS], k)


def ticket_daily_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count tickets by creation date, status, priority and category."""
    return helpdesk.ticket_daily_volume(Estate(spark, source)[TICKETS])


def sla_by_technician(spark: SparkSession, source: Source) -> DataFrame:
    """Compute SLA compliance and mean resolution hours by technician and support group."""
    return helpdesk.sla_by_technician(Estate(spark, source)[TICKETS])


def open_ticket_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count open and overdue tickets by category, priority, support group and technician."""
    return helpdesk.open_ticket_backlog(Estate(spark, source)[TICKETS])


def approx_resolution_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and tail percentiles of resolution hours by priority and category."""
    return helpdesk.approx_resolution_percentiles(Estate(spark, source)[TICKETS])


def active_problem_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count acknowledged and unacknowledged active problems by severity and host group."""
    return monitoring.count_active_problems(Estate(spark, source)[PROBLEMS])


def active_problems(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return active monitoring problems with their age, host group and host address."""
    provider = Estate(spark, source)
    return monitoring.active_problems(provider[PROBLEMS], provider[HOSTS], as_of)


def problem_trend(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Compute the count and mean duration of recent monitoring problems by day and severity."""
    return monitoring.problem_trend(
        Estate(spark, source).unenriched(PROBLEMS), as_of, days
    )


def ticket_alert_correlation(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
    fill_days: bool = False,
) -> DataFrame:
    """Return recent daily counts of new tickets and alerts, with the critical device count."""
    provider = Estate(spark, source)
    return monitoring.ticket_alert_correlation(
        provider[TICKETS],
        provider.unenriched(PROBLEMS),
        provider[DEVICES],
        as_of,
        days,
        fill_days,
    )


def endpoint_overview(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise endpoint protection for managed devices by group and status."""
    return endpoints.endpoint_overview(Estate(spark, source)[DEVICES], as_of)


def threat_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Count threat detections by day."""
    return threats.threat_timeline(Estate(spark, source)[THREAT_EVENTS])


def employee_footprint(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each employee's licences, laptops, CRM roles, tickets and threat detections."""
    provider = Estate(spark, source)
    fact_tables = (USER_LICENSES, LAPTOPS, ROLE_ASSIGNMENTS, TICKETS, THREAT_EVENTS)
    return star.employee_footprint(
        provider.employees, *(provider[table] for table in fact_tables)
    )


def device_security_posture(spark: SparkSession, source: Source) -> DataFrame:
    """Return each directory computer's asset tag, protection, monitoring, alerts and detections."""
    provider = Estate(spark, source)
    fact_tables = (LAPTOPS, DEVICES, HOSTS, PROBLEMS, THREAT_EVENTS)
    return star.device_security_posture(
        provider[COMPUTERS], *(provider[table] for table in fact_tables)
    )
