"""CRM security roles: flatten API records and report on role assignments."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.json_fields import extract_field
from opslake.functions.numbers import coalesce_zero
from opslake.functions.text import is_null_or_empty
from opslake.operators import graphs, joins
from opslake.operators.frames import count_by
from opslake.operators.identity import department_by_email
from opslake.operators.rejects import mark_rejected

# Users with more roles than this are considered over-privileged.
MAX_ROLES_PER_USER = 5


@cache
def role_fields() -> dict[str, Column]:
    """Return the flattened columns of a role ``record``, with ids in their original case."""
    record = F.col("record")
    return {
        "role_id": extract_field(record, "roleid"),
        "role_name": extract_field(record, "name"),
        "business_unit": extract_field(record, "_businessunitid_value"),
        "is_managed": extract_field(record, "ismanaged", "boolean"),
        "is_customizable": F.coalesce(
            extract_field(record, "iscustomizable.Value", "boolean"),
            extract_field(record, "iscustomizable", "boolean"),
        ),
        "parent_role_id": extract_field(record, "_parentroleid_value"),
        "ingested_at": F.col("fetched_at"),
    }


@cache
def assignment_fields() -> dict[str, Column]:
    """Return the flattened columns of a user-role ``record``, with ids in their original case."""
    record = F.col("record")
    optional_fields = (
        "user_upn",
        "user_name",
        "full_name",
        "role_name",
        "business_unit",
    )
    return {
        "user_id": extract_field(record, "systemuserid"),
        "role_id": extract_field(record, "roleid"),
        **{name: extract_field(record, name) for name in optional_fields},
        "assigned_on": extract_field(record, "assigned_on", "timestamp"),
        "ingested_at": F.col("fetched_at"),
    }


def parse_roles(records: DataFrame) -> DataFrame:
    """Parse role records and lowercase their ids. Mark rows missing an id or name as rejected."""
    roles = _lowercase_columns(
        records.withColumns(role_fields()), "role_id", "business_unit", "parent_role_id"
    ).withColumnRenamed("raw", "raw_payload")
    return mark_rejected(
        roles,
        is_null_or_empty("role_id") | is_null_or_empty("role_name"),
        "missing_field",
    )


def parse_assignments(records: DataFrame) -> DataFrame:
    """Parse user-role records and lowercase their ids. Mark rows missing an id as rejected."""
    assignments = _lowercase_columns(
        records.withColumns(assignment_fields()), "user_id", "role_id"
    )
    return mark_rejected(
        assignments,
        is_null_or_empty("user_id") | is_null_or_empty("role_id"),
        "missing_field",
    )


def _lowercase_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.lower(name) for name in columns})


def role_user_counts(roles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count distinct users per role name and business unit. Unassigned roles get a count of 0."""
    group_columns = ["role_name", "business_unit", "is_inherited"]
    user_roles = assignments.select("user_id", F.col("role_id").alias("held"))
    role_users = joins.inner_join(user_roles, "held", roles, "role_id").select(
        *group_columns, "user_id"
    )
    return (
        role_users.unionByName(roles.select(*group_columns), allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(F.count_distinct("user_id").alias("user_count"))
        .select("role_name", "business_unit", "user_count", "is_inherited")
    )


def orphan_roles(roles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return roles that are not directly assigned to any user."""
    unassigned = joins.anti_join(roles, "role_id", assignments, "role_id")
    return unassigned.select("role_id", "role_name", "business_unit", "created_on")


def users_excessive_roles(
    assignments: DataFrame, max_roles: int = MAX_ROLES_PER_USER
) -> DataFrame:
    """Return users with more than ``max_roles`` roles, grouped by id, names and business unit."""
    group_columns = ["user_id", "user_name", "full_name", "business_unit"]
    return count_by(assignments, group_columns, "role_count").filter(
        F.col("role_count") > max_roles
    )


def over_privileged(
    assignments: DataFrame, max_roles: int = MAX_ROLES_PER_USER
) -> DataFrame:
    """Return users with more than ``max_roles`` roles, grouped by user id only."""
    return count_by(assignments, ["user_id"], "role_count").filter(
        F.col("role_count") > max_roles
    )


def role_count_histogram(assignments: DataFrame) -> DataFrame:
    """Count users by their number of assigned roles."""
    return count_by(
        count_by(assignments, ["user_id"], "role_count"), ["role_count"], "user_count"
    )


def department_role_heatmap(
    assignments: DataFrame, roles: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count distinct users per department and role name, matching users to employees by email."""
    user_roles = assignments.select(
        "user_id", "user_upn", F.col("role_id").alias("held")
    )
    with_role = joins.inner_join(user_roles, "held", roles, "role_id")
    with_department = joins.join_lookup(
        with_role, F.lower("user_upn"), department_by_email(employees), "inner"
    )
    return with_department.groupBy("department", "role_name").agg(
        F.count_distinct("user_id").alias("user_count")
    )


def role_lineage(roles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each role's root, depth and the distinct user count of all roles with that root.

    A role with an unknown parent is a root. A role whose ancestry leads into a cycle has no root.
    """
    parent_lookup = joins.build_lookup(roles, "role_id", parent=F.col("role_id"))
    edges = joins.join_lookup(roles, "parent_role_id", parent_lookup).withColumnRenamed(
        "role_id", "node"
    )
    lineage = graphs.find_roots(edges)
    role_users = joins.inner_join(assignments, "role_id", lineage, "node")
    user_counts_by_root = joins.build_lookup(
        role_users, "root", users=F.count_distinct("user_id")
    )
    with_lineage = roles.join(lineage.withColumnRenamed("node", "role_id"), "role_id")
    return joins.join_lookup(with_lineage, "root", user_counts_by_root).select(
        "role_id",
        "role_name",
        F.col("root").alias("root_role_id"),
        "depth",
        F.when(F.col("root").isNotNull(), coalesce_zero("users")).alias("family_users"),
    )
