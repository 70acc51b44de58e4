"""Reconcile identities across the directory, the cloud tenant and the laptop register.

The join key is the canonical email: the lower-case email, falling back to the sign-in name (UPN).
"""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.numbers import coalesce_zero
from opslake.functions.text import is_null_or_empty
from opslake.functions.times import days_before
from opslake.operators import joins
from opslake.operators.text_match import min_value_by_substring
from opslake.tables import USER_PROFILES

SYNCED = "Synced"


def canonical_email() -> Column:
    """Return the join key that matches a directory account to other systems."""
    return F.lower(F.coalesce("email", "upn"))


def person_accounts(users: DataFrame) -> DataFrame:
    """The accounts that are no service accounts, with their ``canonical_email``."""
    return users.filter("NOT is_service_account").withColumn(
        "canonical_email", canonical_email()
    )


def employees(users: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return one row per person with their directory account, cloud identity and licence count."""
    cloud_account = F.struct(
        "upn", "display_name", "account_enabled", "department", "job_title"
    )
    cloud_lookup = joins.build_lookup(
        licenses,
        F.lower("email"),
        cloud=F.min_by(cloud_account, F.struct("user_id", "sku_id")),
        # A distinct count would shuffle the accounts twice, so deduplicate SKUs with collect_set.
        skus=F.size(F.collect_set("sku_id")).cast("bigint"),
    )
    return joins.join_lookup(
        person_accounts(users), "canonical_email", cloud_lookup
    ).select(
        "sam_account",
        "upn",
        "canonical_email",
        "display_name",
        "first_name",
        "last_name",
        F.coalesce("department", "cloud.department").alias("department"),
        F.coalesce("title", "cloud.job_title").alias("job_title"),
        F.col("ou").alias("ad_ou"),
        F.col("enabled").alias("ad_enabled"),
        "locked_out",
        "is_service_account",
        F.col("last_logon").alias("ad_last_logon"),
        "pwd_last_set",
        F.col("cloud.upn").alias("entra_upn"),
        F.col("cloud.display_name").alias("entra_display_name"),
        F.col("cloud.account_enabled").alias("entra_enabled"),
        coalesce_zero("skus").alias("license_count"),
    )


def employee_master(
    users: DataFrame,
    licenses: DataFrame,
    laptops: DataFrame,
    match: Literal["name", "email"] = "name",
    staff: DataFrame | None = None,
) -> DataFrame:
    """Return ``employees`` with the minimum tag of each person's laptops as ``laptop_asset_tag``.

    Most registers record the assignee only as free text, so by default a laptop matches when that
    text contains the first word of the person's display name (case-insensitive). This can produce
    false positives: 'Ann Lee' matches 'Joanna Ray'. Use ``match="email"`` to join on the register's
    email instead. Pass a precomputed ``employees`` result as ``staff`` to reuse it.
    """
    if match == "name":
        join_key = F.substring_index(F.lower("display_name"), " ", 1)
        name_matches = min_value_by_substring(
            users.select(join_key.alias("word")),
            laptops.select(
                F.lower("assigned_to").alias("text"), F.col("asset_tag").alias("value")
            ),
        )
        tag_lookup = joins.build_lookup(
            name_matches, "word", laptop_asset_tag=F.min("value")
        )
    elif match == "email":
        join_key = F.col("canonical_email")
        tag_lookup = joins.build_lookup(
            laptops, F.lower("assigned_email"), laptop_asset_tag=F.min("asset_tag")
        )
    else:
        raise ValueError(f"laptops are matched by 'name' or 'email', not by {match!r}")
    return joins.join_lookup(
        employees(users, licenses) if staff is None else staff, join_key, tag_lookup
    )


def filter_without_laptop(
    master_df: DataFrame, require_cloud_account: bool = False
) -> DataFrame:
    """Filter ``employee_master`` to people without a laptop, excluding disabled cloud accounts."""
    is_active = F.coalesce("entra_enabled", F.lit(not require_cloud_account))
    return master_df.filter(F.col("laptop_asset_tag").isNull() & is_active)


def users_no_laptop(
    master_df: DataFrame, require_cloud_account: bool = False
) -> DataFrame:
    """Select identity and organisation columns from the result of ``filter_without_laptop``."""
    return filter_without_laptop(master_df, require_cloud_account).select(
        "canonical_email",
        "display_name",
        "department",
        "ad_ou",
        "entra_enabled",
        "license_count",
    )


def department_by_email(staff: DataFrame) -> DataFrame:
    """Build an email-to-department lookup, using the minimum ``sam_account`` for shared emails."""
    return joins.build_lookup(
        staff, "canonical_email", department=F.min_by("department", "sam_account")
    )


def identity_gap(users: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return enabled people missing from the cloud and enabled licence rows missing from AD."""
    cloud_email = F.lower("email")
    directory_only = joins.anti_join(
        person_accounts(users).filter("enabled"),
        "canonical_email",
        licenses,
        cloud_email,
    )
    cloud_only = joins.anti_join(
        licenses.filter("account_enabled"), cloud_email, users, canonical_email()
    )

    def label_gaps(df: DataFrame, email: Column, gap_type: str) -> DataFrame:
        gap_type_col = F.lit(gap_type).alias("gap_type")
        return df.select(
            "display_name", email.alias("email"), "department", gap_type_col
        )

    return label_gaps(
        directory_only, F.coalesce("email", "upn"), "In AD, not in Entra"
    ).unionByName(label_gaps(cloud_only, F.col("email"), "In Entra, not in AD"))


def sync_status() -> Column:
    """Derive the sync status from ``enabled``, ``entra_enabled`` and ``in_cloud``.

    A null ``in_cloud`` means that no cloud account matched.
    """
    return (
        F.when(F.col("in_cloud").isNull(), "AD-only — missing in Entra")
        .when(~F.col("enabled"), "Disabled in AD")
        .when(~F.col("entra_enabled"), "Disabled in Entra")
        .otherwise(SYNCED)
    )


def identity_sync_status(users: DataFrame, licenses: DataFrame) -> DataFrame:
    """Left join each person to their licence rows and label each row with its ``sync_status``."""
    cloud_accounts = licenses.select(
        F.lower("email").alias("in_cloud"),
        F.col("upn").alias("entra_upn"),
        F.col("display_name").alias("entra_display_name"),
        F.col("account_enabled").alias("entra_enabled"),
    )
    return joins.left_outer_join(
        person_accounts(users), "canonical_email", cloud_accounts, "in_cloud"
    ).select(
        "sam_account",
        F.col("display_name").alias("ad_display_name"),
        F.col("email").alias("ad_email"),
        F.col("enabled").alias("ad_enabled"),
        "ou",
        "department",
        "entra_upn",
        "entra_display_name",
        "entra_enabled",
        sync_status().alias("sync_status"),
    )


def with_unsynced_count(users: DataFrame, licenses: DataFrame) -> DataFrame:
    """Add ``unsynced``, the number of an account's ``identity_sync_status`` rows that are not synced.

    The count comes from pre-aggregated licences, so those rows are never materialised.
    """
    cloud_lookup = joins.build_lookup(
        licenses,
        F.lower("email"),
        cloud_rows=F.count("*"),
        disabled_rows=F.count_if(~F.col("account_enabled")),
    )
    unsynced_count = (
        F.when(F.col("cloud_rows").isNull(), 1)
        .when(~F.col("enabled"), F.col("cloud_rows"))
        .otherwise(F.col("disabled_rows"))
    )
    unsynced_count = F.when(~F.col("is_service_account"), unsynced_count).alias(
        "unsynced"
    )
    return joins.join_lookup(users, canonical_email(), cloud_lookup).select(
        *users.columns, unsynced_count
    )


def service_account_activity(users: DataFrame, as_of: datetime) -> DataFrame:
    """Classify service accounts by last logon. Accounts that never logged on count as active."""
    last_logon = F.col("last_logon")
    activity_status = (
        F.when(last_logon < days_before(as_of, 90), "Stale (>90d)")
        .when(last_logon < days_before(as_of, 30), "Inactive (>30d)")
        .otherwise("Active")
    )
    return users.filter("is_service_account").select(
        "sam_account",
        "display_name",
        "description",
        "ou",
        "enabled",
        "last_logon",
        "pwd_last_set",
        "pwd_no_expire",
        activity_status.alias("activity_status"),
    )


def suspect_accounts(users: DataFrame) -> DataFrame:
    """Return likely non-human accounts, each with the first reason that applies."""
    reason = (
        F.when(is_null_or_empty("email"), "No email")
        .when(is_null_or_empty("manager_dn"), "No manager")
        .when(F.col("is_service_account"), "Flagged as service account")
    )
    output_cols = [
        "sam_account",
        "display_name",
        "upn",
        "department",
        "enabled",
        "last_logon",
    ]
    return users.filter(reason.isNotNull()).select(*output_cols, reason.alias("reason"))


def user_profiles(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Look up the latest directory export for each lower-case ``username`` in ``accounts``."""
    joined = accounts.select("username").distinct().join(profiles, "username", "left")
    is_found = F.col("sam_account").isNotNull().alias("found")
    return joined.select("username", is_found, *USER_PROFILES.names[1:])
