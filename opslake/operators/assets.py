"""Reports on the laptop register and other equipment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.text import isin_ignore_case, is_null_or_empty
from opslake.functions.times import to_utc
from opslake.operators import joins
from opslake.operators.frames import count_by, union_all

# Sites that are reported individually on dashboards.
SITES = ("Egypt", "KSA")

# Statuses of laptops awaiting assignment.
STOCK_STATUSES = ("In Stock", "Stock", "Stock Ready", "Stock Not Ready")

# Maximum production year for each age band. Newer laptops have no band.
AGE_BANDS = {"Critical": 2020, "Aging": 2022, "Active": 2024}


def age_band() -> Column:
    """Return a laptop's band from ``AGE_BANDS``, or null if none applies."""
    year = F.col("production_year")
    return F.coalesce(
        *(F.when(year <= max_year, band) for band, max_year in AGE_BANDS.items())
    )


def laptops_summary(laptops: DataFrame, as_of: datetime) -> DataFrame:
    """Count laptops and expired or expiring warranties by department, site, status and brand."""
    today = to_utc(as_of).date()
    expiry = F.col("warranty_expiry")
    return laptops.groupBy("department", "site", "status", "brand").agg(
        F.count("*").alias("device_count"),
        F.count_if(expiry < today).alias("expired_warranty"),
        F.count_if(expiry.between(today, today + timedelta(days=90))).alias(
            "expiring_90d"
        ),
    )


def laptops_unassigned(laptops: DataFrame) -> DataFrame:
    """Return in-stock laptops that are not assigned to anyone."""
    return laptops.filter(
        is_null_or_empty("assigned_to") & F.col("status").isin(*STOCK_STATUSES)
    )


def candidate_computer_names() -> Column:
    """Return a laptop's distinct candidate names: its lowercase tag with and without hyphens."""
    tag = F.lower("asset_tag")
    return F.array_distinct(F.array(tag, F.replace(tag, F.lit("-"))))


def asset_directory_match(laptops: DataFrame, computers: DataFrame) -> DataFrame:
    """Left join laptops to the directory computers matching their ``candidate_computer_names``."""
    ad_columns = ("computer_name", "os", "os_version", "enabled", "last_logon", "ou")
    directory = computers.select(
        *(F.col(name).alias(f"ad_{name}") for name in ad_columns)
    )
    ad_name = F.lower("ad_computer_name")

    candidates = laptops.withColumn("candidate", F.explode(candidate_computer_names()))
    matched = joins.inner_join(candidates, "candidate", directory, ad_name)
    unmatched = laptops
    for index in (1, -1):
        name = F.element_at(candidate_computer_names(), index)
        unmatched = joins.anti_join(unmatched, name, directory, ad_name)

    status = (
        F.when(F.col("ad_computer_name").isNull(), "No AD record")
        .when(~F.col("ad_enabled"), "Disabled in AD")
        .otherwise("Matched")
    )
    return union_all([matched, unmatched]).select(
        "workbook",
        "sheet",
        "row_no",
        "asset_tag",
        "brand",
        "model",
        "assigned_to",
        F.col("department").alias("asset_dept"),
        F.col("site").alias("asset_site"),
        *directory.columns,
        status.alias("match_status"),
    )


def laptops_per_stage(laptops: DataFrame) -> DataFrame:
    """Count laptops by lifecycle stage."""
    return count_by(laptops, ["lifecycle_stage"], "item_count")


def assets_per_type(other_assets: DataFrame) -> DataFrame:
    """Count non-laptop assets by type."""
    return count_by(other_assets, ["asset_type"], "item_count")


def asset_stage_counts(laptops: DataFrame, other_assets: DataFrame) -> DataFrame:
    """Union ``laptops_per_stage`` and ``assets_per_type``, labelled by register."""
    counts_by_register = {
        "laptops": laptops_per_stage(laptops),
        "other": assets_per_type(other_assets),
    }
    return union_all(
        counts.toDF("label", "item_count").select(F.lit(name).alias("register"), "*")
        for name, counts in counts_by_register.items()
    )


def asset_age_risk(laptops: DataFrame) -> DataFrame:
    """Count laptops by age band."""
    return count_by(laptops, [age_band().alias("age_band")], "laptop_count")


def monthly_deliveries(laptops: DataFrame) -> DataFrame:
    """Count laptop deliveries by calendar month."""
    month = F.trunc("delivery_date", "month").alias("delivery_month")
    return count_by(
        laptops.filter(F.col("delivery_date").isNotNull()), [month], "laptop_count"
    )


def assets_by_department_site(
    laptops: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """Count laptops by department, with columns for each listed site, other sites and no site."""
    return laptops.groupBy("department").agg(
        *(
            F.count_if(isin_ignore_case("site", site)).alias(site.lower())
            for site in sites
        ),
        F.count_if(~isin_ignore_case("site", *sites)).alias("other_sites"),
        F.count_if(F.col("site").isNull()).alias("no_site"),
        F.count("*").alias("laptop_count"),
    )


def top_models(laptops: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` most common models, breaking ties by name."""
    counts = count_by(
        laptops.filter(F.col("model").isNotNull()), ["model"], "laptop_count"
    )
    sort_key = F.struct(
        (-F.col("laptop_count")).alias("rarity"), "model", "laptop_count"
    )
    top_k_df = (
        counts.orderBy(sort_key)
        .limit(k)
        .agg(F.array_sort(F.collect_list(sort_key)).alias("top"))
    )
    return top_k_df.select(F.posexplode("top").alias("index", "entry")).select(
        (F.col("index") + 1).alias("model_rank"), "entry.model", "entry.laptop_count"
    )


def recent_deliveries(laptops: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most recent deliveries, breaking ties by workbook and row number."""
    output_columns = [
        "asset_tag",
        "brand",
        "model",
        "assigned_to",
        "department",
        "site",
        "delivery_date",
    ]
    return (
        laptops.filter(F.col("delivery_date").isNotNull())
        .select("workbook", "row_no", *output_columns)
        .orderBy(F.desc("delivery_date"), "workbook", "row_no")
        .limit(k)
    )
