"""Cloud license transformations: subscribed products (SKUs), assignments and usage reports."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.arrays import coalesce_empty_array
from opslake.functions.json_fields import extract_field, extract_from_each
from opslake.functions.numbers import exact_ratio, coalesce_zero
from opslake.functions.text import is_null_or_empty, coalesce_empty
from opslake.operators import joins
from opslake.operators.frames import count_by
from opslake.operators.rejects import mark_rejected

NO_LICENSE = "No License"

# HyperLogLog sketches with 2**15 buckets have a standard error of 0.6 percent.
_SKETCH_BITS = 15


@cache
def sku_fields() -> dict[str, Column]:
    """Return the expressions that flatten a SKU ``record``. Missing unit counts default to 0."""
    record = F.col("record")
    consumed = coalesce_zero(extract_field(record, "consumedUnits", "int"))
    enabled = coalesce_zero(extract_field(record, "prepaidUnits.enabled", "int"))
    utilization = exact_ratio(consumed.cast("bigint") * 100, enabled, places=2)
    return {
        "sku_id": extract_field(record, "skuId"),
        "sku_part_number": extract_field(record, "skuPartNumber"),
        "capability_status": extract_field(record, "capabilityStatus"),
        "consumed_units": consumed,
        "enabled_units": enabled,
        "suspended_units": coalesce_zero(
            extract_field(record, "prepaidUnits.suspended", "int")
        ),
        "warning_units": coalesce_zero(
            extract_field(record, "prepaidUnits.warning", "int")
        ),
        "available_units": F.try_subtract(enabled, consumed),
        "utilization_pct": F.when(enabled > 0, utilization)
        .otherwise(0)
        .cast("decimal(12,2)"),
        "service_plans": extract_from_each(record, "servicePlans", "servicePlanName"),
        "ingested_at": F.col("fetched_at"),
    }


def parse_skus(records: DataFrame) -> DataFrame:
    """Flatten each SKU record, marking those without an ID as rejected."""
    return mark_rejected(
        records.withColumns(sku_fields()), is_null_or_empty("sku_id"), "missing_field"
    )


def with_sku_names(skus: DataFrame, sku_names: DataFrame) -> DataFrame:
    """Add each SKU's ``friendly_name``, falling back to its part number."""
    return _with_friendly_name(skus, sku_names, F.col("sku_part_number"))


def with_license_names(licenses: DataFrame, sku_names: DataFrame) -> DataFrame:
    """Add each license's ``friendly_name``, falling back to its SKU ID, then ``NO_LICENSE``."""
    return _with_friendly_name(
        licenses, sku_names, F.coalesce("sku_id", F.lit(NO_LICENSE))
    )


def _with_friendly_name(
    df: DataFrame, sku_names: DataFrame, fallback: Column
) -> DataFrame:
    name_lookup = joins.build_lookup(
        sku_names, "sku_id", friendly_name=F.min("friendly_name")
    )
    return joins.join_lookup(
        df.drop("friendly_name"), "sku_id", name_lookup
    ).withColumn("friendly_name", F.coalesce("friendly_name", fallback))


def assigned_sku_ids() -> Column:
    """Return the distinct, non-empty SKU IDs assigned to a cloud account."""
    sku_ids = F.coalesce("assigned_licenses.sku_id", F.array())
    return F.array_except(sku_ids, F.array(F.lit(""), F.lit(None)))


def license_records(accounts: DataFrame) -> DataFrame:
    """Return one row per account and SKU. Unlicensed accounts get one row with a null SKU.

    This placeholder row keeps unlicensed accounts visible as cloud users.
    """
    entry_index = (
        F.array_position("assigned_licenses.sku_id", F.col("sku_id")).cast("int") - 1
    )
    assignments = accounts.withColumn(
        "sku_id", F.explode_outer(assigned_sku_ids())
    ).withColumn(
        "disabled_plans", F.get("assigned_licenses.disabled_plans", entry_index)
    )
    return _with_account_fields(assignments, unlicensed=F.col("sku_id").isNull())


def licensed_records(accounts: DataFrame) -> DataFrame:
    """Return ``license_records`` without placeholder rows, replacing null emails with ''."""
    licensed = license_records(accounts).filter(F.col("sku_id").isNotNull())
    return licensed.withColumn("email", coalesce_empty("email"))


def explode_licenses(accounts: DataFrame, sku_names: DataFrame) -> DataFrame:
    """Explode each account's license array into one row per entry, with its friendly name.

    Duplicate and empty SKU IDs are kept. An empty array yields one row with a null ``record_no``.
    """
    entries = accounts.select(
        "*", F.posexplode_outer("assigned_licenses").alias("index", "entry")
    )
    entries = entries.select("*", "entry.*", (F.col("index") + 1).alias("record_no"))
    unlicensed = F.col("record_no").isNull()
    fallback_name = F.when(unlicensed, NO_LICENSE).otherwise(F.col("sku_id"))
    return _with_friendly_name(
        _with_account_fields(entries, unlicensed), sku_names, fallback_name
    )


def with_placeholders(licenses: DataFrame) -> DataFrame:
    """Normalize ``explode_licenses`` output for storage: rows without a SKU become placeholders."""
    placeholder = {
        "sku_id": F.lit(None),
        "friendly_name": F.lit(NO_LICENSE),
        "upn": F.lower("upn"),
    }
    return licenses.withColumns(
        {
            name: F.when(is_null_or_empty("sku_id"), value).otherwise(F.col(name))
            for name, value in placeholder.items()
        }
    )


def _with_account_fields(df: DataFrame, unlicensed: Column) -> DataFrame:
    upn = F.col("user_principal_name")
    return df.withColumns(
        {
            "upn": F.when(unlicensed, F.lower(upn)).otherwise(upn),
            "email": F.lower(upn),
            "account_enabled": F.coalesce("account_enabled", F.lit(True)),
            "disabled_plans": coalesce_empty_array("disabled_plans"),
            "ingested_at": F.col("fetched_at"),
        }
    )


def revoked_licenses(licenses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return licenses missing from their account's latest snapshot, and when each was last held."""
    assignments = snapshots.select(
        "user_id", "fetched_at", F.explode("sku_ids").alias("sku_id")
    )
    last_held = assignments.groupBy("user_id", "sku_id").agg(
        F.max("fetched_at").alias("last_held_at")
    )
    fetch_times = snapshots.select(F.col("user_id").alias("account"), "fetched_at")
    revoked = (
        joins.inner_join(last_held, "user_id", fetch_times, "account")
        .filter(F.col("fetched_at") > F.col("last_held_at"))
        .groupBy("user_id", "sku_id", "last_held_at")
        .agg(F.min("fetched_at").alias("missing_since"))
    )
    output_columns = [
        "user_id",
        "sku_id",
        "friendly_name",
        "email",
        "display_name",
        "department",
    ]
    return licenses.select(*output_columns).join(revoked, ["user_id", "sku_id"])


def license_summary(skus: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return each subscribed SKU's unit counts and the number of users and departments using it."""
    # There is one row per user and SKU, so summing row counts gives the distinct user count.
    by_department = count_by(licenses, ["sku_id", "department"], "users")
    usage_lookup = joins.build_lookup(
        by_department, "sku_id", users=F.sum("users"), departments=F.count("department")
    )
    return joins.join_lookup(skus, "sku_id", usage_lookup).select(
        "sku_id",
        "friendly_name",
        "sku_part_number",
        "consumed_units",
        "enabled_units",
        "available_units",
        "utilization_pct",
        "suspended_units",
        "capability_status",
        coalesce_zero("users").alias("assigned_users"),
        coalesce_zero("departments").alias("departments_using"),
    )


def license_by_department(skus: DataFrame, licenses: DataFrame) -> DataFrame:
    """Count distinct users per department and subscribed product name."""
    assignments = licenses.filter(F.col("department") != "").select(
        "user_id", "sku_id", "department"
    )
    name_lookup = joins.build_lookup(
        skus, "sku_id", friendly_name=F.min("friendly_name")
    )
    return (
        joins.join_lookup(assignments, "sku_id", name_lookup, "inner")
        .groupBy("department", "friendly_name")
        .agg(F.count_distinct("user_id").alias("user_count"))
    )


def department_license_matrix(by_department: DataFrame) -> DataFrame:
    """Pivot ``license_by_department`` into one row per department with an array of product counts.

    Row size is bounded by the number of subscribed products, which does not grow with headcount.
    """
    name = F.col("friendly_name")
    product_key = F.struct(name.isNull().alias("unnamed"), name)
    all_products = by_department.agg(F.array_sort(F.collect_set(product_key))).scalar()
    department_counts = by_department.groupBy("department").agg(
        F.map_from_entries(F.collect_list(F.struct(product_key, "user_count"))).alias(
            "counts"
        ),
        F.sum("user_count").alias("total"),
    )

    def build_cell(product: Column) -> Column:
        count = coalesce_zero(F.try_element_at("counts", product))
        return F.struct(
            product["friendly_name"].alias("friendly_name"), count.alias("user_count")
        )

    return department_counts.withColumn("catalogue", all_products).select(
        "department", F.transform("catalogue", build_cell).alias("products"), "total"
    )


def approx_license_reach(licenses: DataFrame) -> DataFrame:
    """Count licensed users over a cube of department and SKU, where null means 'all'.

    Per-SKU counts are exact because each user has one row per SKU. Counts across SKUs are
    estimated from merged HyperLogLog sketches, which avoids shuffling user IDs.
    """
    assignments = licenses.filter(
        F.col("sku_id").isNotNull() & (F.col("department") != "")
    )
    sketches = assignments.groupBy("department", "sku_id").agg(
        F.count("*").alias("assignments"),
        F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS).alias("users"),
    )
    cube = sketches.cube("department", "sku_id").agg(
        F.sum("assignments").alias("assignment_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("estimate"),
    )
    user_count = F.least(
        "assignment_count", F.when(F.col("sku_id").isNull(), F.col("estimate"))
    )
    return cube.select(
        "department", "sku_id", "assignment_count", user_count.alias("approx_users")
    )
