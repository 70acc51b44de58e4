"""Topic definitions and mappings from message fields to table columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from opslake import tables
from opslake.tables import Table


@dataclass(frozen=True, eq=False)
class Topic:
    """A topic in which each message holds one complete table record as a JSON object.

    Attributes:
        name: The topic name.
        table: The target table, which also defines the field types.
        required: Required non-key columns. A message missing any of them is rejected.
        renamed: Maps column names to message field names where they differ.
        lower_cased: Case-insensitive columns, normalized to lowercase.
        false_if_absent: Boolean columns that default to false when missing from a message.
        stamp_field: The message field that holds the ``ingested_at`` timestamp.
        source_order: Names and types of the fields that give a record's position in its source.
            If set, messages are applied in that order, with offsets as the tiebreaker.
    """

    name: str
    table: Table
    required: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)
    lower_cased: tuple[str, ...] = ()
    false_if_absent: tuple[str, ...] = ()
    stamp_field: str = "_ingested_at"
    source_order: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """The data type of every column that a message can contain."""
        return self.table.types | dict(self.source_order)

    def field_of(self, column: str) -> str:
        """Return the message field name for a table column."""
        return (
            self.stamp_field
            if column == "ingested_at"
            else self.renamed.get(column, column)
        )


USERS = Topic("ad.users.raw", tables.USERS)
COMPUTERS = Topic("ad.computers.raw", tables.COMPUTERS)
GROUPS = Topic("ad.groups.raw", tables.GROUPS)
OUS = Topic("ad.ous.raw", tables.OUS)
ROLES = Topic(
    "dynamics.roles.raw",
    tables.ROLES,
    required=("role_name",),
    renamed={"role_name": "name"},
    lower_cased=("role_id", "parent_role_id"),
    false_if_absent=("is_inherited",),
    stamp_field="ingested_at",
)
ROLE_ASSIGNMENTS = Topic(
    "dynamics.userroles.raw",
    tables.ROLE_ASSIGNMENTS,
    lower_cased=("user_id", "role_id"),
    stamp_field="ingested_at",
)
TICKETS = Topic(
    "sdp.tickets.raw",
    tables.TICKETS,
    renamed={"support_group": "group"},
    false_if_absent=("is_overdue", "is_first_response_overdue", "sla_violated"),
)
PROBLEMS = Topic(
    "zabbix.problems.raw", tables.PROBLEMS, renamed={"trigger_id": "object_id"}
)
HOSTS = Topic("zabbix.hosts.raw", tables.HOSTS)
SKUS = Topic(
    "ms365.licenses.skus.raw",
    tables.SKUS,
    source_order={"page_id": "bigint", "record_no": "int"},
)
USER_LICENSES = Topic(
    "ms365.licenses.users.raw",
    tables.USER_LICENSES,
    source_order={"ingested_at": "timestamp"},
)

DIRECTORY_TOPICS = {
    "users": USERS,
    "groups": GROUPS,
    "ous": OUS,
    "computers": COMPUTERS,
}
CRM_TOPICS = {"roles": ROLES, "userroles": ROLE_ASSIGNMENTS}
MONITORING_TOPICS = {"problems": PROBLEMS, "hosts": HOSTS}
LICENSE_TOPICS = {"skus": SKUS, "users": USER_LICENSES}

# These topics also have external producers, so their messages are audited.
CONSUMED_TOPICS = (
    *DIRECTORY_TOPICS.values(),
    *CRM_TOPICS.values(),
    TICKETS,
    *MONITORING_TOPICS.values(),
)
