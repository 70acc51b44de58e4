"""Dashboard KPIs, defined as named aggregates that can be evaluated overall or by any column.

Measures follow BI tool semantics rather than SQL semantics: string comparisons are
case-insensitive, a null flag is false, and a null date is older than any cutoff. Reports in other
modules follow SQL semantics, so a measure and its matching report may differ on rows with nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions import times
from opslake.functions.numbers import coalesce_zero, percent
from opslake.functions.text import isin_ignore_case
from opslake.operators import access, assets, identity, joins, monitoring
from opslake.operators.endpoints import SCAN_DAYS, SIGNATURE_DAYS
from opslake.operators.frames import count_by, named, combine_aggregates

Measures = Mapping[str, Column]

STALE_ACCOUNT_DAYS = 90


class Threshold(NamedTuple):
    """The status to report when a measure is ``below``, ``above`` or ``within`` an inclusive range."""

    low: float
    high: float
    below: str
    above: str
    within: str = "yellow"


# Status thresholds for the headline KPIs.
THRESHOLDS = {
    "utilization_pct": Threshold(85, 95, below="green", above="red"),
    "coverage_pct": Threshold(85, 95, below="red", above="green"),
    "host_availability_pct": Threshold(90, 98, below="red", above="green"),
    "sla_compliance_pct": Threshold(80, 90, below="red", above="green"),
    "disaster_alerts": Threshold(0, 0, below="green", above="red", within="green"),
    "unprotected_devices": Threshold(1, 5, below="green", above="red"),
    "identity_gaps": Threshold(1, 10, below="green", above="red"),
    "stale_accounts": Threshold(1, 20, below="green", above="red"),
    "refresh_urgency_pct": Threshold(10, 25, below="green", above="red"),
}


def evaluate(df: DataFrame, measures: Measures, by: Sequence[str] = ()) -> DataFrame:
    """Compute the measures in a single aggregation, optionally grouped by the ``by`` columns."""
    return df.groupBy(*by).agg(*named(measures))


class Breakdown:
    """Aggregates measures from several tables, optionally grouped ``by`` one dimension's columns."""

    _GROUP = "_group"

    def __init__(self, dimension: DataFrame, by: Sequence[str]) -> None:
        self._dimension, self._by = dimension, by
        self.key = [self._GROUP] if by else []

    def own(self, df: DataFrame) -> DataFrame:
        """Add the grouping key, if any, to rows from the dimension table itself."""
        return df.withColumn(self._GROUP, F.struct(*self._by)) if self._by else df

    def linked(self, facts: DataFrame, fact_key: str, dimension_key: str) -> DataFrame:
        """Join facts to dimension groups case-insensitively, giving one row per fact and group."""
        if not self._by:
            return facts
        groups = self.own(self._dimension).select(
            F.lower(dimension_key).alias(joins.JOIN_KEY), self._GROUP
        )
        return joins.join_lookup(facts, F.lower(fact_key), groups.distinct(), "inner")

    def evaluate(self, *inputs: tuple[DataFrame, Measures]) -> DataFrame:
        """Compute all measures per group. Missing values default to zero, except for averages."""
        groups = (
            [self.own(self._dimension).select(*self.key).distinct()] if self._by else []
        )
        df = combine_aggregates(
            [*(evaluate(*pair, self.key) for pair in inputs), *groups], self.key
        )
        names = df.drop(*self.key).columns
        values = [
            name if name.startswith("avg_") else coalesce_zero(name).alias(name)
            for name in names
        ]
        return df.select(*(f"{group}.*" for group in self.key), *values)


def _count_matching(column: str, *values: str) -> Column:
    return F.count_if(isin_ignore_case(column, *values))


def _is_not_true(column: str) -> Column:
    return ~F.col(column).eqNullSafe(True)


def _is_null_or_older_than(column: str, as_of: datetime, days: int) -> Column:
    return F.col(column).isNull() | (
        F.col(column) < times.days_before(times.start_of_day(as_of), days)
    )


def _is_active_employee() -> Column:
    return F.col("enabled") & _is_not_true("is_service_account")


def is_stale_account(as_of: datetime) -> Column:
    """Check whether an active employee has no logon within the last ``STALE_ACCOUNT_DAYS`` days."""
    return _is_active_employee() & _is_null_or_older_than(
        "last_logon", as_of, STALE_ACCOUNT_DAYS
    )


def laptop_measures(sites: Sequence[str] = assets.SITES) -> Measures:
    """Return laptop counts by lifecycle stage, age band and site, plus refresh urgency."""
    delivered = _count_matching("status", "On Hand")
    critical = F.count_if(assets.age_band() == "Critical")
    return {
        "delivered": delivered,
        "stock_ready": _count_matching("status", "Stock Ready"),
        "under_maintenance": _count_matching(
            "lifecycle_stage", "Maintenance", "External Maintenance"
        ),
        "scrapped": _count_matching("lifecycle_stage", "Scrapped"),
        "donated": _count_matching("lifecycle_stage", "Donated"),
        "critical_age": critical,
        "aging": F.count_if(assets.age_band() == "Aging"),
        "active_age": F.count_if(assets.age_band() == "Active"),
        **{f"{site.lower()}_laptops": _count_matching("site", site) for site in sites},
        "refresh_urgency_pct": percent(critical, delivered),
    }


def device_measures(as_of: datetime) -> Measures:
    """Return measures for device protection, signature age, scans, threats and vulnerabilities."""
    protected = _count_matching("protection_status", "OK")
    return {
        "unprotected_devices": _count_matching("protection_status", "Unprotected"),
        "critical_devices": _count_matching("protection_status", "Critical"),
        "warning_devices": _count_matching("protection_status", "Warning"),
        "protected_devices": protected,
        "coverage_pct": percent(protected, F.count("*")),
        "outdated_bases": F.count_if(
            _is_null_or_older_than("av_bases_date", as_of, SIGNATURE_DAYS)
        ),
        "not_scanned_7d": F.count_if(
            _is_null_or_older_than("last_scan", as_of, SCAN_DAYS)
        ),
        "total_threats": coalesce_zero(F.sum("threats_detected")),
        "total_vulnerabilities": coalesce_zero(F.sum("vulnerabilities_count")),
        "rtp_disabled": F.count_if(_is_not_true("real_time_protection")),
    }


def problem_measures(as_of: datetime) -> Measures:
    """Return active alert counts and average alert age, measured in hour boundaries crossed."""
    is_active = isin_ignore_case("status", monitoring.ACTIVE)
    severity = F.col("severity_level")
    age_hours = times.hour_boundaries_between("clock", times.timestamp_literal(as_of))
    return {
        "active_alerts": F.count_if(is_active),
        "disaster_alerts": F.count_if(is_active & (severity == monitoring.DISASTER)),
        "high_alerts": F.count_if(is_active & (severity == monitoring.HIGH)),
        "unacknowledged_alerts": F.count_if(is_active & _is_not_true("acknowledged")),
        "avg_alert_age_hours": F.avg(F.when(is_active, age_hours)),
    }


def host_measures() -> Measures:
    """Return host availability measures. Hosts in an unknown state lower the percentage."""
    available = _count_matching("available", "Available")
    return {
        "hosts_available": available,
        "hosts_unavailable": _count_matching("available", "Unavailable"),
        "host_availability_pct": percent(available, F.count("*")),
    }


def sku_measures() -> Measures:
    """Return purchased, consumed and available license units, as reported by the vendor."""
    purchased = coalesce_zero(F.sum("enabled_units"))
    consumed = coalesce_zero(F.sum("consumed_units"))
    available = coalesce_zero(F.sum("available_units"))
    return {
        "purchased": purchased,
        "consumed": consumed,
        "available": available,
        "utilization_pct": percent(consumed, purchased),
        "waste_pct": percent(available, purchased),
    }


def user_measures(as_of: datetime) -> Measures:
    """Return directory account counts by type and the number of cloud sync gaps.

    Evaluate these on the output of ``identity.with_unsynced_count``.
    """
    return {
        "active_employees": F.count_if(_is_active_employee()),
        "service_accounts": F.count_if("is_service_account"),
        "disabled_accounts": F.count_if(_is_not_true("enabled")),
        "stale_accounts": F.count_if(is_stale_account(as_of)),
        "pwd_never_expires": F.count_if(
            F.col("pwd_no_expire") & _is_not_true("is_service_account")
        ),
        "identity_gaps": coalesce_zero(F.sum("unsynced")),
    }


def ticket_measures(as_of: datetime) -> Measures:
    """Return open and overdue counts, SLA compliance, resolution time and this month's volume."""
    is_open = isin_ignore_case("status", "Open")
    month_start = times.to_utc(as_of).date().replace(day=1)

    def count_this_month(column: str) -> Column:
        return F.count_if(F.trunc(times.utc_date(column), "month") == month_start)

    return {
        "open_tickets": F.count_if(is_open),
        "overdue_tickets": F.count_if(is_open & F.col("is_overdue")),
        "sla_compliance_pct": percent(
            F.count_if(_is_not_true("sla_violated")), F.count("*")
        ),
        "avg_resolution_hours": F.avg(
            times.hour_boundaries_between("created_time", "resolved_time")
        ),
        "tickets_this_month": count_this_month("created_time"),
        "closed_this_month": count_this_month("closed_time"),
    }


def monitoring_kpis(
    problems: DataFrame, hosts: DataFrame, as_of: datetime, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the problem and host measures, optionally grouped ``by`` host columns."""
    breakdown = Breakdown(hosts, by)
    # Only active problems contribute to the measures, so filter before joining to hosts.
    active_problems = problems.filter(isin_ignore_case("status", monitoring.ACTIVE))
    alerts = breakdown.linked(active_problems, "host_technical", "hostname")
    kpis = breakdown.evaluate(
        (alerts, problem_measures(as_of)), (breakdown.own(hosts), host_measures())
    )
    return kpis.select(*kpis.drop("avg_alert_age_hours").columns, "avg_alert_age_hours")


def holder_kpis(
    licenses: DataFrame, employees: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count unlicensed and multi-licensed users, optionally grouped ``by`` employee columns."""
    breakdown = Breakdown(employees, by)
    unlicensed_count = F.count_if(
        F.col("entra_enabled") & (F.col("license_count") == 0)
    )
    multi_licensed = count_by(licenses, ["email"], "held").filter(F.col("held") >= 2)
    return breakdown.evaluate(
        (breakdown.own(employees), {"unlicensed_active_users": unlicensed_count}),
        (
            breakdown.linked(multi_licensed, "email", "canonical_email"),
            {"multi_licensed_users": F.count("*")},
        ),
    )


def license_kpis(
    skus: DataFrame, licenses: DataFrame, employees: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute SKU measures ``by`` SKU columns, holder measures by others, or both if ungrouped."""
    if not by:
        return combine_aggregates(
            [evaluate(skus, sku_measures()), holder_kpis(licenses, employees)]
        )
    if set(by) <= set(skus.columns):
        return evaluate(skus, sku_measures(), by)
    return holder_kpis(licenses, employees, by)


def directory_kpis(
    users: DataFrame,
    licenses: DataFrame,
    master: DataFrame,
    as_of: datetime,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute account measures and count users without a laptop, optionally ``by`` account columns."""
    without_laptop = identity.filter_without_laptop(master).select(
        "sam_account", F.lit(True).alias("bare")
    )
    accounts = identity.with_unsynced_count(users, licenses).join(
        without_laptop, "sam_account", "left"
    )
    return evaluate(
        accounts, {**user_measures(as_of), "users_without_laptop": F.count("bare")}, by
    )


def governance_kpis(
    roles: DataFrame, assignments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count unassigned roles and over-privileged users, optionally grouped ``by`` role columns.

    When grouped, only the roles in each group count towards a user's role limit.
    """
    breakdown = Breakdown(roles, by)
    orphan_roles = breakdown.own(
        joins.anti_join(roles, "role_id", assignments, "role_id")
    )
    linked_assignments = breakdown.linked(assignments, "role_id", "role_id")
    role_counts = count_by(linked_assignments, [*breakdown.key, "user_id"], "held")
    return breakdown.evaluate(
        (orphan_roles, {"orphan_role_count": F.count("*")}),
        (
            role_counts,
            {
                "over_privileged_users": F.count_if(
                    F.col("held") > access.MAX_ROLES_PER_USER
                )
            },
        ),
    )


def directory_stats(users: DataFrame, computers: DataFrame) -> DataFrame:
    """Return a single row of totals for sanity-checking a directory load."""
    user_counts = {
        "users": F.count("*"),
        "service_accounts": F.count_if("is_service_account"),
        "disabled_users": F.count_if(_is_not_true("enabled")),
    }
    computer_counts = {
        "computers": F.count("*"),
        "enabled_computers": F.count_if("enabled"),
    }
    return combine_aggregates(
        [evaluate(users, user_counts), evaluate(computers, computer_counts)]
    )


def kpi_status(
    kpis: DataFrame, thresholds: Mapping[str, Threshold] = THRESHOLDS
) -> DataFrame:
    """Unpivot a row of KPIs into one row per measure in ``thresholds``, with its status color."""

    def build_status_struct(measure: str, threshold: Threshold) -> Column:
        value = F.col(measure).cast("double")
        status = F.when(value < threshold.low, threshold.below).when(
            value > threshold.high, threshold.above
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            value.alias("measure_value"),
            status.otherwise(threshold.within).alias("status"),
        )

    return kpis.select(
        F.inline(F.array(*(build_status_struct(*item) for item in thresholds.items())))
    )
