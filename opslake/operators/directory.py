"""Flatten directory exports into users, computers, groups and organisational units (OUs).

Every flattened row keeps its entry's ``exported_at`` and ``distinguished_name``, which identify
the export and define its sort order.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions import names, times
from opslake.functions.arrays import coalesce_empty_array
from opslake.functions.numbers import coalesce_zero
from opslake.functions.text import contains_any, lookup_label, null_if_empty
from opslake.operators.frames import named
from opslake.operators.rejects import mark_rejected

BASE_DN = "DC=corp,DC=example"
EXPORT_ORDER_COLUMNS = ("exported_at", "distinguished_name")

# Bit flags of the user_account_control attribute.
DISABLED = 0x2
LOCKED_OUT = 0x10
PASSWORD_NEVER_EXPIRES = 0x10000

# Codes of the group_type attribute. Security groups have the sign bit set.
GROUP_TYPES = {
    2: "Global Distribution",
    4: "Domain Local Distribution",
    8: "Universal Distribution",
    -2147483646: "Global Security",
    -2147483644: "Domain Local Security",
    -2147483640: "Universal Security",
}

# Substrings that identify a service account by its DN, account name or description.
SERVICE_CONTAINERS = ("OU=ServiceAccounts", "OU=Service Accounts")
SERVICE_NAME_HINT = "svc"
SERVICE_DESCRIPTION_HINT = "service"


def user_records(entries: DataFrame, base_dn: str = BASE_DN) -> DataFrame:
    """Return one typed row per user entry, marking rows without an account name as rejected."""
    users = _flatten_entries(entries, "user", base_dn, _user_columns())
    return mark_rejected(users, F.col("sam_account").isNull(), "missing_name")


def computer_records(entries: DataFrame, base_dn: str = BASE_DN) -> DataFrame:
    """Return one typed row per computer entry, marking rows without a name as rejected."""
    computers = _flatten_entries(entries, "computer", base_dn, _computer_columns())
    return mark_rejected(computers, F.col("computer_name").isNull(), "missing_name")


def group_records(entries: DataFrame, base_dn: str = BASE_DN) -> DataFrame:
    """Return one typed row per group entry, marking rows without a name as rejected."""
    groups = _flatten_entries(entries, "group", base_dn, _group_columns())
    return mark_rejected(groups, F.col("group_name").isNull(), "missing_name")


def ou_records(entries: DataFrame, base_dn: str = BASE_DN) -> DataFrame:
    """Return one typed row per OU entry, including its depth, parent DN and path."""
    return _flatten_entries(entries, "organizationalUnit", base_dn, _ou_columns())


def _flatten_entries(
    entries: DataFrame, object_class: str, base_dn: str, columns: list[Column]
) -> DataFrame:
    in_domain = F.lower("dn").endswith(f",{base_dn.lower()}")
    return entries.filter(
        F.array_contains("object_class", object_class) & in_domain
    ).select(
        F.col("dn").alias("distinguished_name"),
        "exported_at",
        *columns,
        F.col("exported_at").alias("ingested_at"),
    )


def _first_value(attribute: str) -> Column:
    return null_if_empty(F.get(attribute, 0))


def _has_uac_flag(flag: int) -> Column:
    return (
        coalesce_zero(
            _first_value("user_account_control").try_cast("bigint")
        ).bitwiseAND(flag)
        != 0
    )


def _is_service_account() -> Column:
    matches_hint = (
        contains_any(F.col("dn"), SERVICE_CONTAINERS)
        | F.lower(_first_value("sam_account_name")).contains(SERVICE_NAME_HINT)
        | F.lower(_first_value("description")).contains(SERVICE_DESCRIPTION_HINT)
    )
    return F.coalesce(matches_hint, F.lit(False))


@cache
def _user_columns() -> list[Column]:
    columns = {
        "sam_account": _first_value("sam_account_name"),
        "upn": _first_value("user_principal_name"),
        "email": F.lower(
            F.coalesce(_first_value("mail"), _first_value("user_principal_name"))
        ),
        "display_name": _first_value("display_name"),
        "first_name": _first_value("given_name"),
        "last_name": _first_value("sn"),
        "department": _first_value("department"),
        "title": _first_value("title"),
        "company": _first_value("company"),
        "office": _first_value("office"),
        "phone": _first_value("telephone_number"),
        "mobile": _first_value("mobile"),
        "description": _first_value("description"),
        "manager_dn": _first_value("manager"),
        "manager_cn": names.common_name(_first_value("manager")),
        "member_of_dns": coalesce_empty_array("member_of"),
        "ou": names.innermost_ou(F.col("dn")),
        "object_sid": names.sid_text(F.col("object_sid")),
        "enabled": ~_has_uac_flag(DISABLED),
        "locked_out": _has_uac_flag(LOCKED_OUT),
        "pwd_no_expire": _has_uac_flag(PASSWORD_NEVER_EXPIRES),
        "is_service_account": _is_service_account(),
        "created": times.from_generalized_time(_first_value("when_created")),
        "modified": times.from_generalized_time(_first_value("when_changed")),
        "last_logon": times.from_ticks(_first_value("last_logon_timestamp")),
        "pwd_last_set": times.from_ticks(_first_value("pwd_last_set")),
    }
    return named(columns)


@cache
def _computer_columns() -> list[Column]:
    columns = {
        "computer_name": _first_value("cn"),
        "dns_hostname": _first_value("dns_host_name"),
        "os": _first_value("operating_system"),
        "os_version": _first_value("operating_system_version"),
        "description": _first_value("description"),
        "location": _first_value("location"),
        "ou": names.innermost_ou(F.col("dn")),
        "enabled": ~_has_uac_flag(DISABLED),
        "created": times.from_generalized_time(_first_value("when_created")),
        "modified": times.from_generalized_time(_first_value("when_changed")),
        "last_logon": times.from_ticks(_first_value("last_logon_timestamp")),
    }
    return named(columns)


@cache
def _group_columns() -> list[Column]:
    type_code = coalesce_zero(_first_value("group_type").try_cast("bigint"))
    members = coalesce_empty_array("member")
    columns = {
        "group_name": _first_value("cn"),
        "group_type": F.coalesce(
            lookup_label(type_code, GROUP_TYPES), type_code.cast("string")
        ),
        "description": _first_value("description"),
        "member_count": F.size(members),
        "member_dns": members,
        "member_names": F.transform(members, names.common_name),
        "parent_groups": F.transform(
            coalesce_empty_array("member_of"), names.common_name
        ),
        "ou": names.innermost_ou(F.col("dn")),
    }
    return named(columns)


@cache
def _ou_columns() -> list[Column]:
    dn = F.col("dn")
    columns = {
        "ou_name": _first_value("ou"),
        "description": _first_value("description"),
        "depth": F.regexp_count(F.upper(dn), F.lit("OU=")),
        "parent_dn": names.parent_dn(dn),
        "path": F.array_join(F.reverse(names.rdn_values(dn, "OU")), " > "),
        "created": times.from_generalized_time(_first_value("when_created")),
    }
    return named(columns)
