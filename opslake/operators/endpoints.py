"""Endpoint protection reports on device status in the security console."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.numbers import coalesce_zero
from opslake.functions.times import days_before
from opslake.operators import joins

# Days after which a scan is overdue and antivirus signatures are outdated.
SCAN_DAYS, SIGNATURE_DAYS = 7, 3


def endpoint_overview(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate managed devices by group and protection status.

    Null scan and signature dates do not count as overdue or outdated.
    """
    is_scan_overdue = F.col("last_scan") < days_before(as_of, SCAN_DAYS)
    has_outdated_signatures = F.col("av_bases_date") < days_before(
        as_of, SIGNATURE_DAYS
    )
    return (
        devices.filter("is_managed")
        .groupBy("group_name", "protection_status")
        .agg(
            F.count("*").alias("device_count"),
            F.sum("threats_detected").alias("total_threats"),
            F.sum("vulnerabilities_count").alias("total_vulnerabilities"),
            F.count_if(~F.col("real_time_protection").eqNullSafe(True)).alias(
                "rt_protection_off"
            ),
            F.count_if(is_scan_overdue).alias("not_scanned_7d"),
            F.count_if(has_outdated_signatures).alias("outdated_bases"),
        )
    )


def antivirus_gaps(
    computers: DataFrame, devices: DataFrame, as_of: datetime
) -> DataFrame:
    """Return computers that are missing from the console or whose latest signatures are outdated."""
    device_lookup = joins.build_lookup(
        devices,
        F.lower("device_name"),
        devices=F.count("*"),
        av_bases_date=F.max("av_bases_date"),
    )
    finding = F.when(F.col("devices").isNull(), "missing").when(
        F.col("av_bases_date") < days_before(as_of, SIGNATURE_DAYS), "outdated"
    )
    joined = joins.join_lookup(computers, F.lower("computer_name"), device_lookup)
    return joined.filter(finding.isNotNull()).select(
        "computer_name",
        "enabled",
        coalesce_zero("devices").alias("device_count"),
        "av_bases_date",
        finding.alias("finding"),
    )
