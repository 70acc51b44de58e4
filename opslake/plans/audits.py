"""Cross-system audit checks, and a runner that counts and samples their findings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.functions.json_fields import to_json_object
from opslake.operators import audit, endpoints
from opslake.operators.frames import create_literal_df
from opslake.options import DEFAULT_AS_OF, select_entries
from opslake.plans import reports
from opslake.plans.estate import EMPLOYEES, ColumnsByTable, Estate, Source
from opslake.plans.loading import StoreLike
from opslake.session import reliable_checkpoint, run_concurrently
from opslake.sources.store import Store
from opslake.tables import (
    COMPUTERS,
    DEVICES,
    HOSTS,
    LAPTOPS,
    ROLE_ASSIGNMENTS,
    ROLES,
    TICKETS,
    USER_LICENSES,
    USERS,
    audit_sample_table,
)

log = logging.getLogger(__name__)

SAMPLE_SIZE = 20

# Columns that the seven checks and their samples need from the shared tables.
_AUDITED_COLUMNS: ColumnsByTable = {
    USERS: """sam_account upn email display_name department manager_dn ou enabled
        is_service_account last_logon""".split(),
    USER_LICENSES: "user_id sku_id email display_name department account_enabled".split(),
    EMPLOYEES: """sam_account canonical_email display_name department ad_ou ad_enabled
        entra_enabled license_count""".split(),
    HOSTS: "host_id hostname host_group status ip_address last_seen_at".split(),
}


def check_license_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return enabled employees who have no cloud licence."""
    return audit.license_gap(Estate(spark, source).employees)


def check_shadow_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return monitored hosts that have no computer record in the directory."""
    provider = Estate(spark, source)
    return audit.shadow_devices(provider[HOSTS], provider[COMPUTERS])


def check_stale_tickets(
    spark: SparkSession, source: Source, *, k: int = 50
) -> DataFrame:
    """Return the ``k`` most recent tickets whose requester is not in the directory."""
    provider = Estate(spark, source)
    return audit.stale_tickets(provider[TICKETS], provider[USERS], k)


def check_active_alerts(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return active problems of high or disaster severity, with their duration."""
    return audit.severe_alerts(reports.active_problems(spark, source, as_of=as_of))


def check_av_coverage(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return directory computers whose antivirus is missing or has outdated signatures."""
    provider = Estate(spark, source)
    return endpoints.antivirus_gaps(provider[COMPUTERS], provider[DEVICES], as_of)


def accounts_needing_review(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return directory accounts flagged for access review, with all applicable reasons."""
    provider = Estate(spark, source).sharing(USERS)
    return audit.accounts_needing_review(
        provider[USERS], provider.employee_master, provider[ROLE_ASSIGNMENTS], as_of
    )


def offboarding_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return licences, CRM roles and laptops still assigned to disabled or missing accounts."""
    provider = Estate(spark, source).sharing(USER_LICENSES)
    revoked = reports.revoked_licenses(spark, provider)
    active_licenses = provider[USER_LICENSES].join(
        revoked, list(USER_LICENSES.keys), "left_anti"
    )
    other_dfs = (provider[table] for table in (ROLE_ASSIGNMENTS, ROLES, LAPTOPS))
    return audit.offboarding_gaps(provider[USERS], active_licenses, *other_dfs)


def audit_summary(
    spark: SparkSession,
    source: Source,
    store: StoreLike = None,
    *,
    only: Iterable[str] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run all seven checks, or those in ``only``, counting and sampling the findings of each.

    A check that raises an error reports a count of -1 and does not stop the others. Samples are
    written to ``store``, which defaults to the store being audited.
    """
    store = Store.at(spark, store or (source if isinstance(source, Store) else None))
    department_order = [
        F.asc_nulls_last("department"),
        F.asc_nulls_last("display_name"),
    ]
    checks = {
        "license_gap": (check_license_gap, department_order),
        "ad_entra_gap": (
            reports.identity_gap,
            ["gap_type", F.asc_nulls_last("display_name")],
        ),
        "no_laptop": (reports.users_no_laptop, department_order),
        "shadow_devices": (check_shadow_devices, [F.asc_nulls_last("hostname")]),
        "stale_tickets": (check_stale_tickets, [F.desc_nulls_first("created_time")]),
        "active_alerts": (
            partial(check_active_alerts, as_of=as_of),
            [F.desc("duration_minutes")],
        ),
        "service_accounts": (
            reports.suspect_accounts,
            [F.asc_nulls_last("display_name")],
        ),
    }
    provider = Estate(spark, source).sharing(
        USERS, USER_LICENSES, HOSTS, columns=_AUDITED_COLUMNS
    )
    tasks = [
        partial(_run_check, store, name, partial(check_fn, spark, provider), order)
        for name, (check_fn, order) in select_entries(checks, only).items()
    ]
    results = run_concurrently(spark, tasks)
    return create_literal_df(
        spark, "check_name string, finding_count bigint, status string", results
    )


def _run_check(
    store: Store, name: str, find: Callable[[], DataFrame], order: list[Column | str]
) -> dict[str, object]:
    try:
        count = _count_and_sample(store, name, find(), order)
    except Exception:
        log.exception("check %s could not run", name)
        return {"check_name": name, "finding_count": -1, "status": "error"}
    log.info("check %s: %d findings", name, count)
    return {
        "check_name": name,
        "finding_count": count,
        "status": "findings" if count else "clean",
    }


def _count_and_sample(
    store: Store, name: str, findings: DataFrame, order: list[Column | str]
) -> int:
    """Count the findings and store the top rows by ``order``, using other columns to break ties."""
    findings = reliable_checkpoint(findings)
    top_findings = findings.orderBy(*order, *findings.columns).limit(SAMPLE_SIZE)
    # A top-k result is a single sorted partition, so the generated IDs are consecutive from 0.
    position = F.monotonically_increasing_id() + 1
    sample = top_findings.select(
        position.alias("position"), to_json_object("*").alias("finding")
    )
    store.replace(audit_sample_table(name), sample)
    return findings.count()
