"""Dashboard datasets: KPI measures, status ratings, filtered views and chart data.

Measures can be grouped ``by`` any columns of their own table or of its related dimension table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import assets, identity, kpis, star
from opslake.operators.frames import named, combine_aggregates, union_all
from opslake.options import DEFAULT_AS_OF, select_entries
from opslake.plans.estate import EMPLOYEES, ColumnsByTable, Estate, Source
from opslake.tables import (
    COMPUTERS,
    DEVICES,
    HOSTS,
    LAPTOPS,
    OTHER_ASSETS,
    PROBLEMS,
    ROLE_ASSIGNMENTS,
    ROLES,
    SKUS,
    TICKETS,
    USER_LICENSES,
    USERS,
)

# Equality filters on the star schema's dimensions, as {dimension: {column: value}}.
Filters = Mapping[str, Mapping[str, object]]

DEFAULT_FILTERS: Filters = {
    "employees": {"department": "Engineering"},
    "skus": {"capability_status": "Enabled"},
    "roles": {"is_managed": True},
    "computers": {"enabled": True},
    "hosts": {"status": "Monitored"},
}

# The dashboard's standard breakdowns, mapped to their qualified column names.
NAMED_DIMENSIONS = {
    "host_group": "hosts.host_group",
    "product": "skus.friendly_name",
    "employee_department": "employees.department",
    "account_department": "users.department",
    "business_unit": "roles.business_unit",
}

# Columns that the measures need from the tables shared between breakdowns.
_MEASURED_COLUMNS: ColumnsByTable = {
    USERS: """sam_account upn email display_name department enabled pwd_no_expire
        is_service_account last_logon""".split(),
    USER_LICENSES: "user_id sku_id email department account_enabled".split(),
    EMPLOYEES: """sam_account canonical_email display_name department entra_enabled
        license_count""".split(),
    HOSTS: ["hostname", "available"],
    ROLES: ["role_id"],
}
_SHARED_SUBJECTS = {
    "users": USERS,
    "employees": EMPLOYEES,
    "hosts": HOSTS,
    "roles": ROLES,
}

_FACT_TABLES = {
    "licenses": USER_LICENSES,
    "tickets": TICKETS,
    "assignments": ROLE_ASSIGNMENTS,
    "laptops": LAPTOPS,
    "users": USERS,
    "devices": DEVICES,
    "problems": PROBLEMS,
}
_DIMENSION_TABLES = {
    "skus": SKUS,
    "roles": ROLES,
    "computers": COMPUTERS,
    "hosts": HOSTS,
}


def asset_kpis(
    spark: SparkSession, source: Source, *, by: Sequence[str] = ()
) -> DataFrame:
    """Compute laptop KPIs: lifecycle stages, age bands, sites and replacement urgency."""
    return kpis.evaluate(Estate(spark, source)[LAPTOPS], kpis.laptop_measures(), by)


def endpoint_kpis(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute endpoint KPIs: protection, signature age, scans, threats and vulnerabilities."""
    return kpis.evaluate(
        Estate(spark, source)[DEVICES], kpis.device_measures(as_of), by
    )


def monitoring_kpis(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute active alert, alert age and availability KPIs, optionally ``by`` host columns."""
    provider = Estate(spark, source)
    problems = provider[PROBLEMS] if by else provider.unenriched(PROBLEMS)
    return kpis.monitoring_kpis(problems, provider[HOSTS], as_of, by)


def license_kpis(
    spark: SparkSession, source: Source, *, by: Sequence[str] = ()
) -> DataFrame:
    """Compute licence KPIs: purchased, used and wasted units, and users with zero or several.

    Grouping ``by`` SKU columns returns the unit measures; employee columns, the user counts.
    """
    provider = Estate(spark, source)
    skus = (
        provider[SKUS] if set(by) & set(SKUS.looked_up) else provider.unenriched(SKUS)
    )
    return kpis.license_kpis(skus, provider.licenses, provider.employees, by)


def directory_kpis(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute identity KPIs: account types, cloud sync gaps and employees without a laptop."""
    provider = Estate(spark, source).sharing(USERS, USER_LICENSES)
    return kpis.directory_kpis(
        provider[USERS], provider.licenses, provider.employee_master, as_of, by
    )


def ticket_kpis(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute helpdesk KPIs: backlog, SLA compliance, resolution hours and this month's volume."""
    return kpis.evaluate(
        Estate(spark, source)[TICKETS], kpis.ticket_measures(as_of), by
    )


def governance_kpis(
    spark: SparkSession, source: Source, *, by: Sequence[str] = ()
) -> DataFrame:
    """Compute unassigned role and over-privileged user KPIs, optionally ``by`` role columns."""
    provider = Estate(spark, source)
    return kpis.governance_kpis(provider[ROLES], provider[ROLE_ASSIGNMENTS], by)


def kpis_by_dimension(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = tuple(NAMED_DIMENSIONS),
    measures: Sequence[str] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return measures broken down by dimension, in long format for drill-down.

    Each entry of ``by`` is a ``NAMED_DIMENSIONS`` key or a column such as ``hosts.location``. There
    is one row per dimension value and applicable measure, restricted to ``measures`` if given.
    """
    columns = _required_columns(by)
    provider = Estate(spark, source).sharing(
        USERS, USER_LICENSES, HOSTS, ROLES, columns=columns
    )
    kpi_builders = {
        "hosts": partial(monitoring_kpis, as_of=as_of),
        "skus": license_kpis,
        "employees": license_kpis,
        "users": partial(directory_kpis, as_of=as_of),
        "roles": governance_kpis,
        "laptops": asset_kpis,
        "devices": partial(endpoint_kpis, as_of=as_of),
        "tickets": partial(ticket_kpis, as_of=as_of),
    }
    long_dfs = []
    missing_measures = set(measures or ())
    for dimension in dict.fromkeys(by):
        table_name, _, column = NAMED_DIMENSIONS.get(dimension, dimension).partition(
            "."
        )
        wide_df = select_entries(kpi_builders, table_name)[table_name](
            spark, provider, by=[column]
        )
        measure_names = [
            name for name in wide_df.columns[1:] if measures is None or name in measures
        ]
        missing_measures -= set(measure_names)
        if measure_names:
            id_columns = {
                "dimension": F.lit(dimension),
                "dimension_value": F.col(column).cast("string"),
            }
            values_df = wide_df.select(
                *named(id_columns),
                *(F.col(name).cast("double") for name in measure_names),
            )
            long_dfs.append(
                values_df.unpivot(
                    list(id_columns), measure_names, "measure", "measure_value"
                )
            )
    if missing_measures or not long_dfs:
        raise ValueError(
            f"none of the dimensions {list(by)} has the measures {sorted(missing_measures)}"
        )
    # Coalesce to limit overhead: the result is small, but each task reports the whole plan's metrics.
    return union_all(long_dfs).coalesce(spark.sparkContext.defaultParallelism)


def _required_columns(by: Sequence[str]) -> ColumnsByTable:
    """Return the shared-table columns needed by the measures and the given dimensions."""
    columns = dict(_MEASURED_COLUMNS)
    for dimension in by:
        table_name, _, column = (
            NAMED_DIMENSIONS.get(dimension, dimension).lower().partition(".")
        )
        table = _SHARED_SUBJECTS.get(table_name)
        if table and column not in columns[table]:
            columns[table] = [*columns[table], column]
            if table == EMPLOYEES:
                # An employee column may be derived from any user or licence column.
                license_columns = [
                    name for name in USER_LICENSES.names if name != "friendly_name"
                ]
                columns |= {USERS: USERS.names, USER_LICENSES: license_columns}
    return columns


def directory_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Totals of users, service accounts, disabled users, computers and enabled computers."""
    provider = Estate(spark, source)
    return kpis.directory_stats(provider[USERS], provider[COMPUTERS])


def kpi_status(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rate the nine headline KPIs as green, yellow or red."""
    provider = Estate(spark, source)
    availability = kpis.evaluate(provider[HOSTS], kpis.host_measures())
    return kpis.kpi_status(
        combine_aggregates([*_build_headline_kpis(provider, as_of), availability])
    )


def executive_overview(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the executive page's seven KPI cards as a single row."""
    return combine_aggregates(
        _build_headline_kpis(Estate(spark, source), as_of)
    ).select(
        "active_employees",
        "open_tickets",
        "unprotected_devices",
        "active_alerts",
        F.col("utilization_pct").alias("license_utilization_pct"),
        F.col("delivered").alias("laptops_delivered"),
        "identity_gaps",
    )


def _build_headline_kpis(provider: Estate, as_of: datetime) -> list[DataFrame]:
    """Build a single-row aggregate per subject area. Spark prunes any unselected measures."""
    accounts = identity.with_unsynced_count(provider[USERS], provider.licenses)
    return [
        kpis.evaluate(accounts, kpis.user_measures(as_of)),
        kpis.evaluate(provider[TICKETS], kpis.ticket_measures(as_of)),
        kpis.evaluate(provider[DEVICES], kpis.device_measures(as_of)),
        kpis.evaluate(provider.unenriched(PROBLEMS), kpis.problem_measures(as_of)),
        kpis.evaluate(provider.unenriched(SKUS), kpis.sku_measures()),
        kpis.evaluate(provider[LAPTOPS], kpis.laptop_measures()),
    ]


def kpis_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate headcount, licences, tickets, roles and laptops by department."""
    provider = Estate(spark, source)
    facts = (provider[table] for table in (TICKETS, ROLE_ASSIGNMENTS, LAPTOPS))
    return star.kpis_by_department(provider.employees, provider.licenses, *facts)


def department_headcount(spark: SparkSession, source: Source) -> DataFrame:
    """Count enabled employees per department."""
    return star.department_headcount(Estate(spark, source).employees)


def slice_model(
    spark: SparkSession, source: Source, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Count the rows of each fact table that match the dashboard filters.

    Use ``sliced_tables`` to get the rows themselves.
    """
    provider = Estate(spark, source).sharing(USERS, USER_LICENSES)
    facts = {
        name: provider.licenses if table is USER_LICENSES else provider[table]
        for name, table in _FACT_TABLES.items()
    }
    return star.count_filtered_facts(facts, _filter_dimensions(provider, filters))


def sliced_tables(
    spark: SparkSession, source: Source, *, filters: Filters = DEFAULT_FILTERS
) -> Estate:
    """Return a filtered source for any report. Tables outside the star schema are unchanged."""
    provider = Estate(spark, source)
    facts = {name: provider[table] for name, table in _FACT_TABLES.items()}
    filtered_facts = star.filter_facts(facts, _filter_dimensions(provider, filters))
    dimensions = {
        table: star.filter_dimension(provider[table], filters.get(name, {}))
        for name, table in _DIMENSION_TABLES.items()
    }
    facts = {table: filtered_facts[name] for name, table in _FACT_TABLES.items()}
    return provider.replacing(spark, dimensions | facts)


def _filter_dimensions(provider: Estate, filters: Filters) -> dict[str, DataFrame]:
    """Return the matching rows of each dimension named in ``filters``."""

    def get_dimension(name: str) -> DataFrame:
        if name == "employees":
            return provider.employees
        table = _DIMENSION_TABLES[name]
        needs_lookup = any(column in table.looked_up for column in filters[name])
        return provider[table] if needs_lookup else provider.unenriched(table)

    dimension_names = select_entries(star.DIMENSION_KEYS, filters) if filters else ()
    return {
        name: star.filter_dimension(get_dimension(name), filters[name])
        for name in dimension_names
    }


def dashboard_distributions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the counts and shares for the donut and bar charts, in long format."""
    provider = Estate(spark, source)
    laptop_charts = {
        "brand": F.col("brand"),
        "lifecycle_stage": F.col("lifecycle_stage"),
        "age_band": assets.age_band(),
    }
    account_status = F.when(F.col("enabled"), "Enabled").otherwise("Disabled")
    return star.compute_distributions(
        [
            (provider[LAPTOPS], laptop_charts),
            (provider[OTHER_ASSETS], {"asset_type": F.col("asset_type")}),
            (provider[USERS], {"account_status": account_status}),
            (provider[TICKETS], {"ticket_category": F.col("category")}),
            (provider[HOSTS], {"host_availability": F.col("available")}),
            (provider[DEVICES], {"protection_status": F.col("protection_status")}),
        ]
    )
