"""Directory hierarchies: nested groups, OU trees and manager chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions import names
from opslake.functions.numbers import coalesce_zero
from opslake.operators import graphs, joins
from opslake.operators.frames import count_by, union_all
from opslake.session import reliable_checkpoint
from opslake.tables import OU_TREE


def group_members(groups: DataFrame) -> DataFrame:
    """Return the direct members of each group, given the latest entry per group.

    Groups and members are keyed by lower-case DN because group names are not unique.
    """
    member_dns = F.array_distinct(F.transform("member_dns", lambda dn: F.lower(dn)))
    edges = groups.select("group_dn", F.explode(member_dns).alias("member_dn"))
    group_lookup = groups.select(
        F.col("group_dn").alias(joins.JOIN_KEY), F.lit(True).alias("known")
    )
    return joins.join_lookup(
        edges.filter(F.col("member_dn") != ""), "member_dn", group_lookup
    ).select(
        "group_dn",
        "member_dn",
        names.common_name(F.col("member_dn")).alias("member_cn"),
        F.col("known").isNotNull().alias("is_group"),
    )


def transitive_members(
    members: DataFrame, selected_groups: DataFrame | None = None
) -> DataFrame:
    """Return the direct and nested members of each group, given the output of ``group_members``.

    If ``selected_groups`` is given, only the groups in its ``group_dn`` column are resolved. Only
    the small set of group-to-group edges is traversed; users are joined once, at the end.
    """
    edges = members.select("group_dn", "member_dn", "is_group")
    # A large group is exploded from a single row, which skews its partition. Repartition before
    # the join multiplies its members by its parent groups.
    direct_members = reliable_checkpoint(edges.repartition("group_dn", "member_dn"))
    group_edges = direct_members.filter("is_group").select(
        F.col("group_dn").alias("source"), F.col("member_dn").alias("target")
    )
    selected_members, sources = direct_members, None
    if selected_groups is not None:
        selected_members = joins.semi_join(
            direct_members, "group_dn", selected_groups, "group_dn"
        )
        sources = selected_groups.select(F.col("group_dn").alias("source"))
    paths = graphs.shortest_paths(group_edges, sources)
    nested_members = joins.inner_join(
        direct_members, "group_dn", paths, "target"
    ).select(
        F.col("source").alias("group_dn"),
        "member_dn",
        "is_group",
        (F.col("depth") + 1).alias("depth"),
    )
    return (
        union_all([selected_members.withColumn("depth", F.lit(1)), nested_members])
        .groupBy("group_dn", "member_dn")
        .agg(F.min("depth").alias("depth"), F.max("is_group").alias("is_group"))
    )


def find_groups_by_name(groups: DataFrame, group_names: DataFrame) -> DataFrame:
    """Left join the distinct names in the first column of ``group_names`` to the matching groups.

    Names are matched case-insensitively and returned in lower case as ``requested_name``.
    """
    requested_names = group_names.select(
        F.lower(group_names[0]).alias("requested_name")
    ).distinct()
    group_details = groups.select("group_name", "group_dn", "description")
    joined = joins.left_outer_join(
        requested_names, "requested_name", group_details, F.lower("group_name")
    )
    return joined.drop("group_name")


def group_rosters(
    groups: DataFrame, group_names: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the direct and nested members of the named groups, with their account details.

    Names are resolved by ``find_groups_by_name``. Empty groups and unmatched names each produce
    one row with null member columns.
    """
    selected_groups = reliable_checkpoint(find_groups_by_name(groups, group_names))
    members = transitive_members(group_members(groups), selected_groups)
    members = members.withColumnRenamed("group_dn", "within")
    account_cols = ("sam_account", "display_name", "email", "enabled")
    min_account = F.min(F.struct(*account_cols))
    account_lookup = joins.build_lookup(
        users, F.lower("distinguished_name"), account=min_account
    )
    members = joins.join_lookup(members, "member_dn", account_lookup)
    return joins.left_outer_join(selected_groups, "group_dn", members, "within").select(
        *selected_groups.columns,
        "member_dn",
        "depth",
        "is_group",
        *(f"account.{c}" for c in account_cols),
    )


def ou_tree(ous: DataFrame) -> DataFrame:
    """Return the OUs ordered by depth, then by path."""
    return ous.select(*OU_TREE.names).orderBy("depth", "path", "distinguished_name")


def ou_headcount(ous: DataFrame, users: DataFrame) -> DataFrame:
    """Count the accounts directly in each OU and in its whole subtree.

    Accounts are pre-aggregated per container, so only the counts are rolled up to ancestors.
    """
    parent_dn = names.parent_dn(F.lower("distinguished_name")).alias("home")
    container_counts = count_by(users, [parent_dn], "accounts")
    ancestor_counts = container_counts.withColumn(
        "container", F.explode(names.dn_and_ancestors(F.col("home")))
    )
    totals = joins.build_lookup(
        ancestor_counts,
        "container",
        direct=F.sum(F.when(F.col("container") == F.col("home"), F.col("accounts"))),
        subtree=F.sum("accounts"),
    )
    return joins.join_lookup(ous, F.lower("distinguished_name"), totals).select(
        "distinguished_name",
        "ou_name",
        "depth",
        "path",
        coalesce_zero("direct").alias("direct_users"),
        coalesce_zero("subtree").alias("subtree_users"),
    )


def manager_chains(users: DataFrame) -> DataFrame:
    """Return each account's manager, top-level manager, depth and report counts, flagging cycles."""
    manager_lookup = joins.build_lookup(
        users, F.lower("distinguished_name"), parent=F.min("sam_account")
    )
    edges = joins.join_lookup(users, F.lower("manager_dn"), manager_lookup)
    edges = reliable_checkpoint(
        edges.select(F.col("sam_account").alias("node"), "parent")
    )
    report_counts = count_by(edges, [F.col("parent").alias("node")], "reports")
    joined = edges.join(graphs.find_roots(edges), "node").join(
        report_counts, "node", "left"
    )
    return joined.select(
        F.col("node").alias("sam_account"),
        F.col("parent").alias("manager_account"),
        F.col("root").alias("top_account"),
        "depth",
        F.col("root").isNull().alias("cyclic"),
        coalesce_zero("reports").alias("direct_reports"),
        F.col("descendants").alias("total_reports"),
    )
