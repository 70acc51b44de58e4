"""Builders for small synthetic workbooks and threat reports, plus a naive XLSX parser."""

import html
import io
import re
import zipfile
from xml.sax.saxutils import escape, quoteattr

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOC_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_SPREADSHEET_NS = "urn:schemas-microsoft-com:office:spreadsheet"


def make_xlsx_from_xml(
    sheets: dict[str, str], shared_strings_xml: str | None = None
) -> bytes:
    """Build a workbook from each sheet's row XML. Sheet files are numbered in reverse tab order."""
    file_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>'
        for name, n in file_numbers.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="r{n}" Type="{_DOC_RELS_NS}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in file_numbers.values()
    )
    parts = {
        f"xl/worksheets/sheet{file_numbers[name]}.xml": (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        for name, rows_xml in sheets.items()
    }
    if shared_strings_xml is not None:
        rels_xml += f'<Relationship Id="s" Type="{_DOC_RELS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
        parts["xl/strings.xml"] = f'<sst xmlns="{_MAIN_NS}">{shared_strings_xml}</sst>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOC_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_xlsx(sheets: dict[str, dict[int, list]]) -> bytes:
    """Build a workbook with inline strings from ``{sheet_name: {row_no: cells}}``."""

    def render_row(row_no: int, cells: list) -> str:
        non_empty_cells = [
            (chr(ord("A") + index), text) for index, text in enumerate(cells) if text
        ]
        cells_xml = "".join(
            f'<c r="{column}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column, text in non_empty_cells
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    return make_xlsx_from_xml(
        {
            name: "".join(render_row(*row) for row in rows.items())
            for name, rows in sheets.items()
        }
    )


def parse_xlsx_with_regex(content: bytes | None) -> list[tuple]:
    """Return a workbook's non-empty rows. Supports only simple XML and at most 26 columns."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = re.findall(
        "(?s)<si>.*?</si>", parts.get("xl/sharedStrings.xml", "")
    )
    rel_targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    sheets = re.findall('<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
    rows = []
    for sheet_no, (name, rel_id) in enumerate(sheets, start=1):
        sheet_xml = parts[f"xl/{rel_targets[rel_id]}"]
        for row_no, row_xml in re.findall(r'(?s)<row r="(\d+)">(.*?)</row>', sheet_xml):
            cells = [None] * 26
            for column, type_attr, value in re.findall(
                r'(?s)<c r="([A-Z])\d+"(.*?)>(.*?)</c>', row_xml
            ):
                value_xml = (
                    shared_strings[int(extract_text(value))]
                    if type_attr == ' t="s"'
                    else value
                )
                cells[ord(column) - ord("A")] = extract_text(value_xml) or None
            while cells and cells[-1] is None:
                cells.pop()
            if cells:
                rows.append((extract_text(name), sheet_no, int(row_no), cells))
    return rows


def make_xml_report(*sheets: tuple[str, list]) -> str:
    """Build a SpreadsheetML report from named sheets. Each row is a list of values or raw XML."""

    def render_row(row: list | str) -> str:
        if isinstance(row, str):
            return row
        cells = (
            f"<Cell><Data>{escape(text)}</Data></Cell>" if text else "<Cell/>"
            for text in row
        )
        return f"<Row>{''.join(cells)}</Row>"

    body = "".join(
        f"<Worksheet ss:Name={quoteattr(name)}><Table>{''.join(map(render_row, rows))}</Table>"
        "</Worksheet>"
        for name, rows in sheets
    )
    root_tag = f'<Workbook xmlns="{_SPREADSHEET_NS}" xmlns:ss="{_SPREADSHEET_NS}">'
    return f'<?xml version="1.0"?>\n{root_tag}{body}</Workbook>\n'
