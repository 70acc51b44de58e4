"""Registration of tables and reports as Spark SQL temporary views."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from operator import getitem

from pyspark.sql import DataFrame, SparkSession

from opslake.options import DEFAULT_AS_OF, select_entries
from opslake.plans import reports
from opslake.plans.estate import TABLES, Estate, Source
from opslake.sources.store import MissingTable

log = logging.getLogger(__name__)

REPORTS = {
    "vw_employee_master": reports.employee_master,
    "vw_ad_entra_gap": reports.identity_gap,
    "vw_identity_sync_status": reports.identity_sync_status,
    "vw_service_accounts": reports.suspect_accounts,
    "vw_service_account_activity": reports.service_account_activity,
    "vw_users_no_laptop": reports.users_no_laptop,
    "vw_license_summary": reports.license_summary,
    "vw_license_by_department": reports.license_by_department,
    "vw_role_user_counts": reports.role_user_counts,
    "vw_orphan_roles": reports.orphan_roles,
    "vw_users_excessive_roles": reports.users_excessive_roles,
    "vw_laptops_summary": reports.laptops_summary,
    "vw_laptops_unassigned": reports.laptops_unassigned,
    "vw_asset_ad_match": reports.asset_directory_match,
    "vw_sdp_daily_volume": reports.ticket_daily_volume,
    "vw_sdp_sla_by_technician": reports.sla_by_technician,
    "vw_sdp_open_tickets": reports.open_ticket_backlog,
    "vw_zabbix_active_problems": reports.active_problems,
    "vw_zabbix_active_problem_counts": reports.active_problem_counts,
    "vw_zabbix_problem_trend": reports.problem_trend,
    "vw_kaspersky_overview": reports.endpoint_overview,
    "vw_ticket_alert_correlation": reports.ticket_alert_correlation,
}


def register_views(
    spark: SparkSession,
    source: Source,
    *,
    only: Iterable[str] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> None:
    """Register all tables and reports as temporary views. ``only`` limits which reports are added.

    The views are session-scoped and pinned to the current state of the source, so multiple queries
    see a consistent snapshot. See ``live_views`` for views that reflect later loads. A view is
    skipped if it depends on a table that is missing from the store.
    """
    provider = Estate(spark, source)
    for table in TABLES:
        _register_view(spark, table.name, partial(getitem, provider, table))
    for name, report in select_entries(REPORTS, only).items():
        report_kwargs = (
            {"as_of": as_of} if "as_of" in inspect.signature(report).parameters else {}
        )
        _register_view(spark, name, partial(report, spark, provider, **report_kwargs))


def _register_view(
    spark: SparkSession, name: str, build_df: Callable[[], DataFrame]
) -> None:
    try:
        build_df().createOrReplaceTempView(name)
    except MissingTable as error:
        log.warning("%s is not registered: %s", name, error)
        spark.catalog.dropTempView(name)
