"""Infrastructure monitoring transforms for problems, triggers, hosts and active problem reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions import times
from opslake.functions.arrays import coalesce_empty_array
from opslake.functions.json_fields import extract_field, extract_from_each
from opslake.functions.numbers import exact_ratio, floor_divide, coalesce_zero
from opslake.functions.text import (
    is_null_or_empty,
    lookup_label,
    null_if_empty,
    coalesce_empty,
)
from opslake.operators import joins
from opslake.operators.frames import named, union_all
from opslake.operators.merge import get_latest_records
from opslake.operators.pages import PAGE_ORDER
from opslake.operators.rejects import mark_rejected

POLL_ORDER = ("fetched_at",)
ACTIVE = "PROBLEM"
RESOLVED = "RESOLVED"
UNKNOWN = "Unknown"

# The monitoring system's codes for problem severity and host availability.
SEVERITY_LABELS = {
    0: "Not classified",
    1: "Information",
    2: "Warning",
    3: "Average",
    4: "High",
    5: "Disaster",
}
HIGH, DISASTER = 4, 5
AVAILABILITY_LABELS = {"1": "Available", "2": "Unavailable"}

# Trigger fields used to enrich problems.
TRIGGER_FIELDS = ("description", "host_id", "host_name", "host_technical", "host_group")


def is_active() -> Column:
    """Return a condition that is true for unresolved problems."""
    return F.col("status") == ACTIVE


def parse_problem_polls(polls: DataFrame) -> DataFrame:
    """Parse each problem poll into a typed row. ``with_trigger`` adds the host and problem name."""
    return polls.select("fetched_at", *_poll_columns())


@cache
def _poll_columns() -> list[Column]:
    def parse_epoch(name: str) -> Column:
        return times.from_epoch(F.col(name).try_cast("bigint"), times.MICROS_PER_SECOND)

    def parse_positive_epoch(name: str) -> Column:
        return F.when(F.col(name).try_cast("bigint") > 0, parse_epoch(name))

    level = coalesce_zero(F.col("severity").try_cast("int"))
    columns = {
        "problem_id": F.col("eventid"),
        "trigger_id": F.col("objectid"),
        "severity": F.coalesce(lookup_label(level, SEVERITY_LABELS), F.lit(UNKNOWN)),
        "severity_level": level,
        "status": F.when(coalesce_empty("r_eventid").isin("", "0"), ACTIVE).otherwise(
            RESOLVED
        ),
        "acknowledged": F.col("acknowledged").eqNullSafe("1"),
        "suppressed": F.col("suppressed").eqNullSafe("1"),
        "clock": parse_positive_epoch("clock"),
        "stated_clock": parse_epoch("clock"),
        "recovered_at": parse_positive_epoch("r_clock"),
        "duration_seconds": F.unix_seconds(parse_positive_epoch("r_clock"))
        - F.unix_seconds(parse_positive_epoch("clock")),
        "reported_name": F.col("name"),
        "tags": coalesce_empty_array("tags"),
        "ack_count": coalesce_zero(F.array_size("acknowledges.clock")),
        "ingested_at": F.col("fetched_at"),
    }
    return named(columns)


@cache
def _trigger_columns() -> list[Column]:
    record = F.col("record")
    last_host = F.try_element_at(
        extract_field(record, "hosts", "array<variant>"), F.lit(-1)
    )
    columns = {
        "trigger_id": extract_field(record, "triggerid"),
        "description": extract_field(record, "description"),
        "host_id": extract_field(record, "hosts[0].hostid"),
        "host_name": extract_field(record, "hosts[0].name"),
        "host_technical": extract_field(record, "hosts[0].host"),
        "host_group": extract_field(record, "groups[0].name"),
        "last_host_id": extract_field(last_host, "hostid"),
        "last_host_technical": extract_field(last_host, "host"),
        "payload": F.when(F.col("reason").isNotNull(), F.col("payload")),
    }
    return named(columns)


def flatten_triggers(records: DataFrame) -> DataFrame:
    """Flatten each trigger record into a row that includes its first and last host."""
    return records.select(*PAGE_ORDER, "reason", *_trigger_columns())


def trigger_lookup(
    triggers: DataFrame, fields: Sequence[str] = TRIGGER_FIELDS
) -> DataFrame:
    """Build a lookup from trigger ID to a ``trigger`` struct. Expects one row per trigger."""
    trigger = F.struct(*fields)
    return triggers.select(
        F.col("trigger_id").alias(joins.JOIN_KEY), trigger.alias("trigger")
    )


def last_host_lookup(triggers: DataFrame) -> DataFrame:
    """Build a ``trigger_lookup`` that uses the last host's technical name and a null description.

    Used by the direct load, which keeps each problem's reported name.
    """
    columns = {
        "description": F.lit(None).cast("string"),
        "host_id": F.col("last_host_id"),
        "host_name": F.col("last_host_technical"),
        "host_technical": F.col("last_host_technical"),
    }
    return trigger_lookup(triggers.withColumns(columns))


def with_trigger(problems: DataFrame, triggers: DataFrame) -> DataFrame:
    """Enrich each problem with its trigger's host and group, and name it after the trigger.

    Only host columns present in the lookup are added. Unknown host names and groups default to ''.
    """
    name_fields = ("host_name", "host_technical", "host_group")
    host_columns = {
        "host_id": F.col("trigger.host_id"),
        **{c: coalesce_empty(f"trigger.{c}") for c in name_fields},
    }
    lookup_fields = triggers.schema["trigger"].dataType.names
    columns = {
        name: value for name, value in host_columns.items() if name in lookup_fields
    }
    if "reported_name" in problems.columns:
        columns["problem_name"] = F.coalesce("trigger.description", "reported_name")
    return (
        joins.join_lookup(problems, "trigger_id", triggers)
        .withColumns(columns)
        .drop("trigger")
    )


def parse_direct_problem_polls(polls: DataFrame) -> DataFrame:
    """Parse problem polls for the direct load.

    Unlike ``parse_problem_polls``, a null name becomes '' and any non-zero start time is accepted.
    """
    start_time = F.when(F.unix_seconds("stated_clock") != 0, F.col("stated_clock"))
    name = coalesce_empty("reported_name")
    return parse_problem_polls(polls).withColumns(
        {"reported_name": name, "clock": start_time}
    )


def get_recent_problems(
    records: DataFrame, as_of: datetime, days: int, limit: int | None
) -> DataFrame:
    """Return the latest poll of each problem that started in the last ``days`` days.

    If ``limit`` is set, keep only that many problems, in descending ID order.
    """
    latest = get_latest_records(records, ["problem_id"], POLL_ORDER)
    recent = latest.filter(F.col("clock") >= times.days_before(as_of, days))
    return recent.orderBy(F.desc("problem_id")).limit(limit) if limit else recent


@cache
def host_fields() -> dict[str, Column]:
    """Return the column expressions that flatten a host ``record``."""
    record = F.col("record")

    def extract_text(path: str) -> Column:
        return coalesce_empty(extract_field(record, path))

    return {
        "host_id": extract_field(record, "hostid"),
        "hostname": extract_field(record, "host"),
        "display_name": extract_field(record, "name"),
        "host_group": extract_text("groups[0].name"),
        "status": F.when(extract_text("status") == "0", "Monitored").otherwise(
            "Unmonitored"
        ),
        "available": F.coalesce(
            lookup_label(extract_text("available"), AVAILABILITY_LABELS), F.lit(UNKNOWN)
        ),
        "ip_address": extract_text("interfaces[0].ip"),
        "dns": extract_text("interfaces[0].dns"),
        "os": F.coalesce(
            null_if_empty(extract_text("inventory.os_full")),
            extract_text("inventory.os"),
        ),
        "hardware": extract_text("inventory.hardware"),
        "location": extract_text("inventory.location"),
        "in_maintenance": extract_text("maintenance_status") == "1",
        "error": extract_text("error"),
        "last_seen_at": F.col("fetched_at"),
        "host_groups": F.array_join(extract_from_each(record, "groups", "name"), ", "),
        "templates": F.array_join(
            extract_from_each(record, "parentTemplates", "name"), ", "
        ),
    }


def flatten_hosts(records: DataFrame) -> DataFrame:
    """Flatten each host record into a row, marking those without an ID as rejected."""
    return mark_rejected(
        records.withColumns(host_fields()), is_null_or_empty("host_id"), "missing_field"
    )


def with_direct_status(hosts: DataFrame) -> DataFrame:
    """Map the status of flattened hosts to the direct load's Enabled/Disabled labels."""
    status = F.when(F.col("status") == "Monitored", "Enabled").otherwise("Disabled")
    return hosts.withColumn("status", status)


def count_active_problems(problems: DataFrame) -> DataFrame:
    """Count total, acknowledged and unacknowledged active problems by severity and host group."""
    return (
        problems.filter(is_active())
        .groupBy("severity", "severity_level", "host_group")
        .agg(
            F.count("*").alias("problem_count"),
            F.count_if("acknowledged").alias("acknowledged_count"),
            F.count_if(~F.col("acknowledged")).alias("unacknowledged_count"),
        )
    )


def active_problems(
    problems: DataFrame, hosts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return active problems with their age, left joined to every host with a matching hostname."""
    active_problems = problems.filter(is_active()).drop("host_id", "host_group")
    host_details = hosts.select("hostname", "host_id", "host_group", "ip_address")
    join_key = F.coalesce(null_if_empty(F.col("host_technical")), "host_name")
    age_seconds = floor_divide(
        times.micros_between("clock", times.timestamp_literal(as_of)),
        times.MICROS_PER_SECOND,
    )
    return joins.left_outer_join(
        active_problems, join_key, host_details, "hostname"
    ).select(
        "problem_id",
        "host_id",
        "host_name",
        "host_group",
        "ip_address",
        "severity",
        "severity_level",
        "problem_name",
        "acknowledged",
        "suppressed",
        F.col("clock").alias("started_at"),
        age_seconds.alias("age_seconds"),
        exact_ratio(age_seconds, F.lit(3600), places=1).alias("age_hours"),
    )


def count_alerts_by_host(active_problems: DataFrame) -> DataFrame:
    """Aggregate active problem counts, maximum severity and earliest start time per host.

    A placeholder row with only a host is not counted, but ensures that the host appears in the
    output even if its counts are zero.
    """
    return active_problems.groupBy("host_technical").agg(
        F.count("problem_id").alias("active_alerts"),
        F.count_if(~F.col("acknowledged")).alias("unacknowledged_alerts"),
        F.max("severity_level").alias("max_severity_level"),
        F.min("clock").alias("oldest_started_at"),
    )


def problem_trend(problems: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Return the count and mean duration of recent problems by UTC start date and severity."""
    return (
        problems.filter(F.col("clock") >= times.days_before(as_of, days))
        .groupBy(times.utc_date("clock").alias("alert_date"), "severity")
        .agg(
            F.count("*").alias("problem_count"),
            (F.avg("duration_seconds") / 3600).alias("avg_duration_hours"),
        )
    )


def ticket_alert_correlation(
    tickets: DataFrame,
    problems: DataFrame,
    devices: DataFrame,
    as_of: datetime,
    days: int = 30,
    fill_days: bool = False,
) -> DataFrame:
    """Return recent daily ticket and alert counts, with the current number of critical devices.

    On the cutoff date, all of the day's alerts are counted if any ticket is at or after the
    cutoff, and vice versa. Alerts on days without tickets are grouped into one row with a null
    day, unless ``fill_days`` is set, which gives each such day its own row. Both inputs are
    aggregated by day; individual tickets are never joined to alerts.
    """
    cutoff = times.days_before(as_of, days)
    cutoff_day_start = times.days_before(times.start_of_day(as_of), days)
    events = union_all(
        df.select(timestamp_col).filter(F.col(timestamp_col) >= cutoff_day_start)
        for df, timestamp_col in ((tickets, "created_time"), (problems, "clock"))
    )
    day = times.utc_date(F.coalesce("created_time", "clock"))
    daily_counts = (
        events.groupBy(day.alias("day"))
        .agg(
            F.count("created_time").alias("tickets"),
            F.count_if(F.col("created_time") >= cutoff).alias("recent_tickets"),
            F.count("clock").alias("alerts"),
            F.count_if(F.col("clock") >= cutoff).alias("recent_alerts"),
        )
        .filter("recent_tickets > 0 OR recent_alerts > 0")
    )

    def sum_counts(metric: str, other_metric: str) -> Column:
        full_day_count = F.when(F.col(f"recent_{other_metric}") > 0, F.col(metric))
        return F.sum(full_day_count.otherwise(F.col(f"recent_{metric}")))

    critical_count = devices.filter(F.col("protection_status") == "Critical").agg(
        F.count("*")
    )
    return (
        daily_counts.groupBy(
            F.when((F.col("tickets") > 0) | fill_days, F.col("day")).alias("day")
        )
        .agg(
            sum_counts("tickets", "alerts").alias("tickets_created"),
            sum_counts("alerts", "tickets").alias("alerts"),
        )
        .withColumn("critical_devices", critical_count.scalar())
    )
