"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from opslake.functions import json_fields, names, numbers, text, times
from tests.helpers import assert_rows, at, make_df


def assert_maps(spark, function, cases: dict, input_type: str = "string"):
    df = make_df(spark, f"given {input_type}", [{"given": value} for value in cases])
    assert_rows(
        df.withColumn("got", function(F.col("given"))), "given got", list(cases.items())
    )


def test_decodes_binary_sids(spark):
    builtin_sid = bytes.fromhex("01020000000000052000000020020000")
    cases = {
        builtin_sid: "S-1-5-32-544",
        bytes.fromhex("0101ffffffffffffffffffff"): "S-1-281474976710655-4294967295",
        bytes.fromhex("0100000000000005"): "S-1-5",
        builtin_sid[:-1]: None,
        builtin_sid + b"\0": None,
        b"\x01": None,
        b"": None,
        None: None,
    }
    assert_maps(spark, names.sid_text, cases, "binary")


def test_parses_distinguished_names(spark):
    def parse_dn(dn):
        return F.array(
            names.common_name(dn), names.innermost_ou(dn), names.parent_dn(dn)
        )

    long_name = "x" * 50_000
    cases = {
        r"CN=Lee\, Ann,ou=R\,D,OU=Staff": (r"Lee\, Ann", r"R\,D", r"ou=R\,D,OU=Staff"),
        r"CN=a\,OU=b,DC=c": (r"a\,OU=b", None, "DC=c"),
        "XOU=a,cn=b": ("b", None, "cn=b"),
        "no name": ("no name", None, None),
        f"CN={long_name},OU=": (long_name, "", "OU="),
        None: (None, None, None),
    }
    assert_maps(spark, parse_dn, cases)


def test_parses_filetime_ticks(spark):
    cases = {
        "133485408000000019": at("2024-01-01 00:00:00.000001"),
        "1": at("1601-01-01"),
        "2650467743999999999": at("9999-12-31 23:59:59.999999"),
        **dict.fromkeys(
            ["2650467744000000000", str(2**63 - 1), str(2**64), "0", "-1", "x", None]
        ),
    }
    assert_maps(spark, times.from_ticks, cases)


def test_parses_ldap_generalized_time(spark):
    cases = {
        "20240131093000.0Z": at("2024-01-31 09:30"),
        "20240131093000+0200": at("2024-01-31 07:30"),
        **dict.fromkeys(["20240231093000.0Z", "2024", "", None]),
    }
    assert_maps(spark, times.from_generalized_time, cases)


def test_parses_iso_timestamps(spark):
    cases = {
        "2024-01-31T09:30:00": at("2024-01-31 09:30"),
        "2024-01-31 09:30:00.1234567Z": at("2024-01-31 09:30:00.123456"),
        "2024-01-31T09:30+02:00": at("2024-01-31 07:30"),
        "2024-01-31 09:30:00-0130": at("2024-01-31 11:00"),
        "2024-01-31": at("2024-01-31"),
        **dict.fromkeys(["2024-02-30T00:00:00", "2024", "now", "09:30:00", "", None]),
    }
    assert_maps(spark, times.from_iso, cases)


def test_parses_report_timestamps(spark):
    expected = at("2024-02-01 09:05:07")
    cases = {
        **dict.fromkeys(
            ["2024-02-01 09:05:07", "2024-02-01T09:05:07", "1/2/2024 9:5:7"], expected
        ),
        **dict.fromkeys(
            ["2024-02-01T09:05:07.5", "2024-02-01", "1/13/2024 9:5:7", None]
        ),
    }
    assert_maps(spark, times.from_report_time, cases)


def test_parses_spreadsheet_dates(spark):
    valid_inputs = [
        "2024-02-01",
        "2024-02-01 23:59:59",
        "2024-02-01T08:00",
        "2/1/2024",
        "45323",
    ]
    cases = {
        **dict.fromkeys(valid_inputs, date(2024, 2, 1)),
        **dict.fromkeys(
            ["2023-02-29", "13/1/2024", "4532", "2024-02-01 or so", "TBD", None]
        ),
    }
    assert_maps(spark, times.from_sheet_date, cases)


def test_floors_days_and_hours_before_and_after_epoch(spark):
    def date_and_hours_to_epoch(timestamp):
        epoch = F.lit(at("1970-01-01"))
        return F.struct(
            times.utc_date(timestamp), times.hour_boundaries_between(timestamp, epoch)
        )

    cases = {
        at("1969-12-31 23:59:59.5"): (date(1969, 12, 31), 1),
        at("1970-01-01 00:59"): (date(1970, 1, 1), 0),
        at("1970-01-01 23:00"): (date(1970, 1, 1), -23),
    }
    assert_maps(spark, date_and_hours_to_epoch, cases, "timestamp")


def test_exact_ratio_rounds_correctly_near_midpoint(spark):
    midpoint = 5 * 10**15
    cases = {
        midpoint: Decimal("0.01"),
        midpoint - 1: Decimal("0.00"),
        -midpoint: Decimal("-0.01"),
        1 - midpoint: Decimal("0.00"),
        None: None,
    }
    assert_maps(
        spark, lambda col: numbers.exact_ratio(col, F.lit(10**18), 2), cases, "bigint"
    )


def test_strips_ascii_and_unicode_whitespace(spark):
    cases = {"\t a  b\r\n": "a  b", "\N{NO-BREAK SPACE}x\N{EM SPACE}": "x", " ": ""}
    assert_maps(spark, text.stripped, cases)


def test_extracts_labels_from_json(spark):
    cases = {
        '{"f": {"name": "Open", "id": "1"}}': "Open",
        '{"f": {"name": "", "display_value": "Shown"}}': "Shown",
        '{"f": {"name": null, "id": 7}}': "7",
        '{"f": "{not an object}"}': "{not an object}",
        '{"f": ""}': "",
        **dict.fromkeys(['{"f": {}}', '{"f": null}', '{"f": []}', "{}", "5"]),
    }
    assert_maps(
        spark, lambda col: json_fields.extract_label(F.parse_json(col), "f"), cases
    )


def test_extract_flag_distinguishes_missing_from_null(spark):
    cases = {
        "{}": False,
        '{"f": null}': None,
        '{"f": true}': True,
        '{"f": "junk"}': None,
    }
    assert_maps(
        spark, lambda col: json_fields.extract_flag(F.parse_json(col), "f"), cases
    )
