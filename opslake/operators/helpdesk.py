"""Flatten helpdesk API tickets and build volume, backlog and SLA reports."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions import times
from opslake.functions.json_fields import extract_field, extract_flag, extract_label
from opslake.functions.numbers import exact_ratio
from opslake.operators.frames import count_by
from opslake.operators.rejects import mark_rejected

# Mappings from output column to source field in the raw ticket.
LABEL_FIELDS = {
    "status": "status",
    "priority": "priority",
    "urgency": "urgency",
    "impact": "impact",
    "category": "category",
    "subcategory": "subcategory",
    "support_group": "group",
    "technician": "technician",
    "requester": "requester",
    "site": "site",
    "department": "department",
    "mode": "mode",
}
TIMESTAMP_FIELDS = {
    "created_time": "created_time",
    "due_by_time": "due_by_time",
    "resolved_time": "resolved_time",
    "closed_time": "closed_time",
    "first_response_time": "first_response_due_by_time",
}

# Statuses that exclude a ticket from the backlog.
FINISHED_STATUSES = ("Closed", "Resolved", "Cancelled")


@cache
def ticket_fields() -> dict[str, Column]:
    """Return the column expressions that flatten a ticket ``record``."""
    record = F.col("record")

    def extract_timestamp(field: str) -> Column:
        return times.from_epoch(
            extract_field(record, f"{field}.value", "bigint"), times.MICROS_PER_MILLI
        )

    return {
        "ticket_id": extract_field(record, "id", "bigint"),
        "subject": extract_field(record, "subject"),
        **{
            column: extract_label(record, field)
            for column, field in LABEL_FIELDS.items()
        },
        "requester_email": extract_field(record, "requester.email_id"),
        **{
            column: extract_timestamp(field)
            for column, field in TIMESTAMP_FIELDS.items()
        },
        "is_overdue": extract_flag(record, "is_overdue"),
        "is_first_response_overdue": extract_flag(record, "is_first_response_overdue"),
        # The helpdesk has no separate SLA flag, so an overdue ticket counts as a violation.
        "sla_violated": extract_flag(record, "is_overdue"),
        "source_raw": F.col("raw"),
        "ingested_at": F.col("fetched_at"),
    }


def parse_tickets(records: DataFrame) -> DataFrame:
    """Flatten ticket records, marking those without a valid 64-bit ID as rejected."""
    return mark_rejected(
        records.withColumns(ticket_fields()), F.col("ticket_id").isNull(), "bad_id"
    )


def ticket_daily_volume(tickets: DataFrame) -> DataFrame:
    """Count tickets by UTC creation date, status, priority and category."""
    ticket_date = times.utc_date("created_time").alias("ticket_date")
    dated_tickets = tickets.filter(F.col("created_time").isNotNull())
    return count_by(
        dated_tickets, [ticket_date, "status", "priority", "category"], "ticket_count"
    )


def sla_by_technician(tickets: DataFrame) -> DataFrame:
    """Compute SLA compliance and mean resolution hours by technician and support group.

    A ticket with a null ``sla_violated`` counts towards the total, but not as met or violated.
    """
    resolution_micros = times.micros_between("created_time", "resolved_time")
    assigned_tickets = tickets.filter(F.col("technician").isNotNull())
    totals = assigned_tickets.groupBy("technician", "support_group").agg(
        F.count("*").alias("total_tickets"),
        F.count_if("sla_violated").alias("sla_violated"),
        F.count_if(~F.col("sla_violated")).alias("sla_met"),
        F.sum(resolution_micros.cast("decimal(20,0)")).alias("micros"),
        F.count(resolution_micros).cast("decimal(20,0)").alias("resolved"),
    )
    ratios = {
        "sla_pct": exact_ratio(
            F.col("sla_met") * 100, F.col("total_tickets"), places=2
        ),
        "avg_resolution_hours": F.when(
            F.col("resolved") > 0,
            exact_ratio(
                F.col("micros"), F.col("resolved") * times.MICROS_PER_HOUR, places=2
            ),
        ),
    }
    return totals.withColumns(ratios).drop("micros", "resolved")


def open_ticket_backlog(tickets: DataFrame) -> DataFrame:
    """Count open and overdue tickets by category, priority, support group and technician."""
    return (
        tickets.filter(~F.col("status").isin(*FINISHED_STATUSES))
        .groupBy("category", "priority", "support_group", "technician")
        .agg(
            F.count("*").alias("open_count"),
            F.count_if("is_overdue").alias("overdue_count"),
        )
    )


def approx_resolution_percentiles(
    tickets: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 resolution hours, with a rank error of at most ``1 / accuracy``."""
    resolution_hours = (
        times.micros_between("created_time", "resolved_time") / times.MICROS_PER_HOUR
    )
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        resolution_hours, [p / 100 for p in percentiles], accuracy
    )
    return (
        tickets.filter(resolution_hours.isNotNull())
        .groupBy("priority", "category")
        .agg(
            F.count("*").alias("ticket_count"),
            *(
                estimates[index].alias(f"p{p}_hours")
                for index, p in enumerate(percentiles)
            ),
        )
    )
