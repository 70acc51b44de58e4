"""Tests for parsing and loading threat reports with different layouts."""

from pathlib import Path

from opslake import tables
from opslake.plans import file_loads
from opslake.sources.landing import THREAT_REPORTS
from opslake.streaming.detections import stream_threat_detections
from tests.documents import make_xml_report
from tests.helpers import assert_rows, at, write_feed


def write_report_feed(folder, *bodies, first_id=1):
    numbered_bodies = enumerate(bodies, start=first_id)
    write_feed(
        folder,
        THREAT_REPORTS,
        [{"report_id": n, "body": body} for n, body in numbered_bodies],
    )


def test_parsed_cells_keep_their_column_positions(spark, folder):
    sparse_row = (
        '<Row><Cell><Data>a</Data></Cell><Cell ss:Index="4"><Data>d</Data></Cell>'
        '<Cell><Data>e</Data></Cell><Cell ss:Index="9"/></Row>'
    )
    styled_row = (
        '<Row><Cell><ss:Data>x <B>y</B><Font Size="1"> z</Font></ss:Data></Cell></Row>'
    )
    cdata_row = "<Row><Cell><Data><![CDATA[a<B>b</B>c]]></Data></Cell></Row>"
    rows = [
        [],
        [None, " \n"],
        sparse_row,
        [" <B> & \n", None, "null", None],
        styled_row,
        cdata_row,
    ]
    body = make_xml_report(("Empty", []), (" Two ", rows))
    write_report_feed(folder, f"\N{BYTE ORDER MARK}{body}<!-- end -->")
    assert_rows(
        file_loads.scan_threat_reports(spark, folder),
        "sheet_no sheet row_no cells",
        [
            (2, " Two ", 3, ["a", None, None, "d", "e"]),
            (2, " Two ", 4, ["<B> &", None, "null"]),
            (2, " Two ", 5, ["x y z"]),
            (2, " Two ", 6, ["a<B>b</B>c"]),
        ],
    )


def test_malformed_reports_yield_no_rows_and_are_quarantined(spark, folder, store):
    valid_xml = make_xml_report(("S", [["a"], ["b"]]), ("T", [["c"]])).rstrip()
    # Synthetic reports, deliberately corrupted: truncated at every position, or with invalid markup.
    malformed = [valid_xml[:length] for length in range(len(valid_xml))]
    malformed += [
        None,
        valid_xml + "x",
        valid_xml + valid_xml,
        valid_xml.replace("</Row>", "", 1),
        "<html></html>",
    ]
    malformed += [
        valid_xml.replace(">b<", ">&nope;<"),
        valid_xml.replace(">b<", ">\x01<"),
    ]
    malformed += [
        valid_xml.replace(">b<", f">{markup}<")
        for markup in ("x <B>y", "<B><I>y</B></I>")
    ]
    malformed.append(valid_xml.replace("<Cell>", '<Cell ss:Index="20000">', 1))
    write_report_feed(folder, valid_xml, *malformed)
    assert_rows(
        file_loads.scan_threat_reports(spark, folder, store), "report_id", [(1,)] * 3
    )
    assert store.read(tables.quarantine_table("threat_reports")).count() == len(
        malformed
    )


def test_headers_are_detected_by_keyword_shape_or_position(spark, folder):
    title_row = ["Weekly REPORT", "from", "to"]
    write_report_feed(
        folder,
        make_xml_report(
            ("Details", [title_row, ["a", "b", "c"], [None, "DEVICE"]]),
            ("Summary", [title_row]),
        ),
        make_xml_report(("One", [title_row, [None, "Who", "What", "When"]])),
        make_xml_report(
            ("Summary", [["host"]]),
            ("Details", []),
            ("Summary", [[], ["Computer", "x"]]),
        ),
    )
    assert_rows(
        file_loads.threat_report_headers(spark, folder),
        "report_id sheet_role sheet_no header_row_no found_by headers",
        [
            (1, "details", 1, 3, "keyword", ["", "device"]),
            (1, "summary", 2, 1, "first_row", ["weekly report", "from", "to"]),
            (2, "summary", 1, 2, "shape", ["", "who", "what", "when"]),
            (3, "summary", 3, 2, "keyword", ["computer", "x"]),
        ],
    )


def test_latest_summary_determines_counts(spark, folder, store):
    header = ["Dangerous objects", "Account", "Devices infected", "Last blocked"]
    account_rows = [
        header,
        ["7", r"CORP\Ann", "2", "2/1/2024 3:4:5"],
        ["1", None],
        ["3", r"A\B\C"],
    ]
    device_rows = [["Device", "Count"], ["LT-1", "1,200"], [r"CORP\Ann", "99"]]
    write_report_feed(folder, make_xml_report(("Summary", account_rows)), first_id=5)
    file_loads.load_threat_summary(spark, folder, store)

    write_report_feed(
        f"{folder}/late",
        make_xml_report(("Summary", device_rows)),
        make_xml_report(("Summary", [header])),
    )
    assert_rows(
        file_loads.load_threat_summary(spark, f"{folder}/late", store),
        "username dangerous_objects devices_infected last_blocked_at",
        [
            ("ann", 7, 2, at("2024-01-02 03:04:05")),
            (r"b\c", 3, 0, None),
            ("lt-1", 0, 1, None),
        ],
    )
    quarantine_df = store.read(tables.quarantine_table(tables.THREAT_SUMMARY.name))
    assert_rows(quarantine_df, "origin reason", [('{"report_id":2}', "no_records")])


def test_events_are_appended_once_per_report(spark, folder, store):
    device_report = make_xml_report(
        ("Details", [["Host", "Path"], ["LT-1", "p"], ["LT-1", "p"]])
    )
    account_report = make_xml_report(
        ("Details", [["Account", "Device"], [None, "LT-2"], ["bo", "LT-3"]])
    )
    write_report_feed(folder, device_report)
    file_loads.load_threat_events(spark, folder, store)
    write_report_feed(folder, account_report, first_id=2)
    assert_rows(
        file_loads.load_threat_events(spark, folder, store),
        "report_id account device_name file_path",
        [(1, "LT-1", "LT-1", "p"), (1, "LT-1", "LT-1", "p"), (2, "bo", "LT-3", None)],
    )


def test_raw_xml_files_can_be_loaded_instead_of_feed(spark, folder, store):
    for name in ("åsa", "bo"):
        report_xml = make_xml_report(("Details", [["Account"], [name], ["both"]]))
        Path(folder, f"{len(name)}.xml").write_text(report_xml, encoding="utf-8")
        events_df = file_loads.load_threat_events(spark, f"{folder}/*.xml", store)
        detections_df = stream_threat_detections(spark, f"{folder}/*.xml", store)
    assert_rows(events_df, "account", [("åsa",), ("bo",), ("both",), ("both",)])
    assert_rows(
        detections_df, "account times_listed", [("åsa", 1), ("bo", 1), ("both", 2)]
    )
