"""Star schema that links the fact tables from every feed to employee and computer dimensions.

Each fact table is aggregated before it is joined to another, to avoid join fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.arrays import coalesce_empty_array
from opslake.functions.numbers import coalesce_zero, percent
from opslake.functions.text import isin_ignore_case
from opslake.operators import assets, identity, joins, monitoring
from opslake.operators.frames import count_by, named, union_all

# The key column of each dimension table.
DIMENSION_KEYS = {
    "employees": "canonical_email",
    "skus": "sku_id",
    "roles": "role_id",
    "computers": "computer_name",
    "hosts": "hostname",
}

# The schema's ten relationships, as fact table -> {dimension: foreign key column}.
FACT_FOREIGN_KEYS = {
    "licenses": {"employees": "email", "skus": "sku_id"},
    "tickets": {"employees": "requester_email"},
    "assignments": {"employees": "user_upn", "roles": "role_id"},
    "laptops": {"employees": "assigned_email", "computers": "asset_tag"},
    "users": {"employees": "email"},
    "devices": {"computers": "device_name"},
    "problems": {"hosts": "host_technical"},
}


def filter_dimension(dimension: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Filter a dimension by column values. String comparisons are case-insensitive."""
    for column, value in filters.items():
        condition = (
            isin_ignore_case(column, value)
            if isinstance(value, str)
            else F.col(column) == value
        )
        dimension = dimension.filter(condition)
    return dimension


def filter_facts(
    facts: Mapping[str, DataFrame], filtered_dims: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Filter each fact table to the rows whose foreign keys match the filtered dimensions.

    Filters propagate only from dimensions to facts. Keys are compared case-insensitively. A
    dimension that is absent from ``filtered_dims`` applies no filter.
    """
    return {
        name: _with_visible_flag(name, df, filtered_dims)
        .filter("visible")
        .drop("visible")
        for name, df in facts.items()
    }


def count_filtered_facts(
    facts: Mapping[str, DataFrame], filtered_dims: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each fact table's total rows and the rows that ``filter_facts`` keeps."""
    return union_all(
        _with_visible_flag(name, df, filtered_dims).agg(
            F.lit(name).alias("fact_table"),
            F.count("*").alias("total_rows"),
            F.count_if("visible").alias("visible_rows"),
        )
        for name, df in facts.items()
    )


def _with_visible_flag(
    fact_name: str, df: DataFrame, filtered_dims: Mapping[str, DataFrame]
) -> DataFrame:
    related_dims = [
        dimension
        for dimension in FACT_FOREIGN_KEYS[fact_name]
        if dimension in filtered_dims
    ]
    is_visible = F.lit(True)
    flagged = df
    for dimension in related_dims:
        flag_col = f"reaches_{dimension}"
        join_key = F.lower(DIMENSION_KEYS[dimension])
        lookup = joins.build_lookup(
            filtered_dims[dimension], join_key, **{flag_col: F.lit(True)}
        )
        flagged = joins.join_lookup(
            flagged, F.lower(FACT_FOREIGN_KEYS[fact_name][dimension]), lookup
        )
        is_visible &= F.col(flag_col).isNotNull()
    return flagged.select(*df.columns, is_visible.alias("visible"))


def kpis_by_department(
    employees: DataFrame,
    licenses: DataFrame,
    tickets: DataFrame,
    assignments: DataFrame,
    laptops: DataFrame,
) -> DataFrame:
    """Aggregate headcount, license, ticket, role and laptop KPIs by department."""

    def select_flags(df: DataFrame, email_col: str, **flags: Column) -> DataFrame:
        return df.select(F.lower(email_col).alias("address"), *named(flags))

    always_true = F.lit(True)
    facts = union_all(
        [
            select_flags(licenses, "email", licenses=F.col("sku_id").isNotNull()),
            select_flags(
                tickets,
                "requester_email",
                tickets=always_true,
                open_tickets=isin_ignore_case("status", "Open"),
                within_sla=~F.col("sla_violated").eqNullSafe(True),
            ),
            select_flags(assignments, "user_upn", role_assignments=always_true),
            select_flags(laptops, "assigned_email", laptops=always_true),
        ]
    )
    metric_cols = facts.drop("address").columns
    counts_by_email = joins.build_lookup(
        facts, "address", **{name: F.count_if(name) for name in metric_cols}
    )
    employee_counts = identity.department_by_email(employees).join(
        counts_by_email, joins.JOIN_KEY
    )
    totals = (
        union_all([employees.select("department", "ad_enabled"), employee_counts])
        .groupBy("department")
        .agg(
            F.count_if("ad_enabled").alias("headcount"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in metric_cols),
        )
    )
    compliance_pct = percent(F.col("within_sla"), F.col("tickets"))
    return totals.withColumn("within_sla", compliance_pct).withColumnRenamed(
        "within_sla", "sla_compliance_pct"
    )


def department_headcount(employees: DataFrame) -> DataFrame:
    """Count the enabled employees in each department."""
    return count_by(employees.filter("ad_enabled"), ["department"], "headcount")


def employee_footprint(
    employees: DataFrame,
    licenses: DataFrame,
    laptops: DataFrame,
    assignments: DataFrame,
    tickets: DataFrame,
    detections: DataFrame,
) -> DataFrame:
    """Summarize each employee's licenses, laptops, roles, tickets and threat detections.

    Resources are filtered to employee email addresses before being collected into arrays, so a
    skewed key such as a stock room address with a third of all laptops never builds a huge array.
    """
    resources = union_all(
        [
            licenses.filter(F.col("sku_id").isNotNull()).select(
                F.lower("email").alias("address"), "friendly_name"
            ),
            laptops.select(F.lower("assigned_email").alias("address"), "asset_tag"),
            assignments.select(F.lower("user_upn").alias("address"), "role_id"),
        ]
    )
    resource_lookup = joins.build_lookup(
        joins.semi_join(resources, "address", employees, "canonical_email").distinct(),
        "address",
        license_names=F.array_sort(F.collect_list("friendly_name")),
        laptop_tags=F.array_sort(F.collect_list("asset_tag")),
        role_count=F.count("role_id"),
    )
    ticket_lookup = joins.build_lookup(
        tickets,
        F.lower("requester_email"),
        ticket_count=F.count("*"),
        last_ticket_at=F.max("created_time"),
    )
    detection_lookup = joins.build_lookup(
        detections, "username", detection_count=F.count("*")
    )

    footprint = joins.join_lookup(
        employees,
        "canonical_email",
        resource_lookup.join(ticket_lookup, joins.JOIN_KEY, "full"),
    )
    return joins.join_lookup(
        footprint, F.lower("sam_account"), detection_lookup
    ).select(
        "sam_account",
        "canonical_email",
        "department",
        "ad_enabled",
        coalesce_empty_array("license_names").alias("license_names"),
        coalesce_empty_array("laptop_tags").alias("laptop_tags"),
        coalesce_zero("role_count").alias("role_count"),
        coalesce_zero("ticket_count").alias("ticket_count"),
        "last_ticket_at",
        coalesce_zero("detection_count").alias("detection_count"),
    )


def device_security_posture(
    computers: DataFrame,
    laptops: DataFrame,
    devices: DataFrame,
    hosts: DataFrame,
    problems: DataFrame,
    detections: DataFrame,
) -> DataFrame:
    """Enrich each directory computer with asset, protection, monitoring and detection data.

    All sources are unioned and aggregated by computer name, then joined once. If several devices
    share a name, the most recently seen one supplies the protection status.
    """
    last_visible = F.col("last_visible")
    recency = F.struct(
        last_visible.isNull().alias("never_seen"),
        (-F.unix_micros(last_visible)).alias("age"),
        "device_id",
    )

    def select_with_key(
        df: DataFrame, name_col: str, *columns: Column | str
    ) -> DataFrame:
        return df.select(F.lower(name_col).alias("name"), *columns)

    source_records = union_all(
        [
            laptops.select(
                F.explode(assets.candidate_computer_names()).alias("name"), "asset_tag"
            ),
            select_with_key(
                devices, "device_name", "protection_status", recency.alias("recency")
            ),
            select_with_key(hosts, "hostname", "host_id"),
            select_with_key(
                problems.filter(monitoring.is_active()),
                "host_technical",
                "problem_id",
                "severity_level",
            ),
            select_with_key(detections, "device_name", "report_id"),
        ]
    )
    posture_lookup = joins.build_lookup(
        source_records,
        "name",
        asset_tag=F.min("asset_tag"),
        protection_status=F.min_by("protection_status", "recency"),
        hosts=F.count("host_id"),
        active_alerts=F.count("problem_id"),
        max_severity_level=F.max("severity_level"),
        detection_count=F.count("report_id"),
    )
    return joins.join_lookup(
        computers, F.lower("computer_name"), posture_lookup
    ).select(
        "computer_name",
        "enabled",
        "asset_tag",
        "protection_status",
        (coalesce_zero("hosts") > 0).alias("in_monitoring"),
        coalesce_zero("active_alerts").alias("active_alerts"),
        "max_severity_level",
        coalesce_zero("detection_count").alias("detection_count"),
    )


def compute_distributions(
    sources: Sequence[tuple[DataFrame, Mapping[str, Column]]],
) -> DataFrame:
    """Compute the count and percentage share of each label in each chart.

    Each source pairs a DataFrame with its charts' label expressions and is scanned once for all
    of them.
    """

    def unpivot_labels(df: DataFrame, charts: Mapping[str, Column]) -> DataFrame:
        return df.select(*named(charts)).unpivot([], list(charts), "chart", "label")

    chart_labels = union_all(unpivot_labels(*source) for source in sources)
    counts = count_by(chart_labels, ["chart", "label"], "item_count")
    totals = counts.groupBy("chart").agg(F.sum("item_count").alias("total"))
    share_pct = percent(F.col("item_count"), F.col("total")).alias("share_pct")
    # Safe to broadcast: the totals have only one row per requested chart.
    return counts.join(F.broadcast(totals), "chart").select(*counts.columns, share_pct)
