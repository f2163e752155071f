"""A builder for synthetic xlsx files and a minimal reference parser."""

import html
import io
import re
import zipfile
from dataclasses import dataclass
from string import ascii_uppercase

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]


@dataclass
class RawCell:
    """A cell specified as the raw XML that follows its cell reference attribute."""

    xml: str


def make_workbook(sheets, shared=True, replace=None, is_1904=False):
    """Build xlsx bytes from ``{sheet name: rows}``. Sheet files are numbered in reverse order."""
    shared_strings = []
    parts = {}
    sheets_xml = ""
    rels_xml = ""
    for index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        body = "".join(
            _build_row_xml(row_no, row, shared_strings if shared else None)
            for row_no, row in enumerate(rows, 1)
        )
        parts[f"xl/{target}"] = _build_part_xml(
            "worksheet", _MAIN_NS, f"<sheetData>{body}</sheetData>"
        )
        sheets_xml += (
            f'<sheet name="{html.escape(name)}" sheetId="{index + 7}" r:id="s{index}"/>'
        )
        rels_xml += _build_relationship_xml(f"s{index}", "worksheet", target)
    if shared:
        parts["xl/sharedStrings.xml"] = _build_part_xml(
            "sst", _MAIN_NS, "".join(shared_strings)
        )
        rels_xml += _build_relationship_xml(
            "strings", "sharedStrings", "/xl/sharedStrings.xml"
        )
    root_rel_xml = _build_relationship_xml("book", "officeDocument", "xl/workbook.xml")
    parts["_rels/.rels"] = _build_part_xml(
        "Relationships", _PACKAGE_RELS_NS, root_rel_xml
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_part_xml(
        "Relationships", _PACKAGE_RELS_NS, rels_xml
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{int(is_1904)}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in (parts | (replace or {})).items():
            archive.writestr(path, text)
    return buffer.getvalue()


def parse_reference_cells(content):
    """Yield ``(sheet_no, sheet_name, row_no, col_no, kind, text)`` per cell, using regexes."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    targets = dict(
        re.findall(r'Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    sheets = re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
    for sheet_no, (name, rel_id) in enumerate(sheets, 1):
        sheet_xml = parts["xl/" + targets[rel_id].removeprefix("/xl/")]
        cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.DOTALL
        )
        for column, row_no, attributes, inner_xml in cells:
            raw_value = "".join(re.findall("<v>(.*?)</v>", inner_xml))
            if 't="b"' in attributes:
                kind = "boolean"
                text = "true" if raw_value == "1" else "false"
            elif 't="' in attributes:
                text_xml = (
                    shared_strings[int(raw_value)]
                    if 't="s"' in attributes
                    else inner_xml
                )
                kind = "text"
                text = html.unescape(re.sub("<.*?>", "", text_xml))
            else:
                kind, text = "number", raw_value
            yield sheet_no, html.unescape(name), int(row_no), _COLUMN_LETTERS.index(
                column
            ) + 1, kind, text


def _build_part_xml(tag, namespace, content):
    return f'<{tag} xmlns="{namespace}">{content}</{tag}>'


def _build_relationship_xml(rel_id, rel_type, target):
    return f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'


def _build_row_xml(row_no, values, shared_strings):
    cells = "".join(
        f'<c r="{column}{row_no}"{_build_cell_xml(value, shared_strings)}</c>'
        for column, value in zip(_COLUMN_LETTERS, values)
        if value is not None
    )
    return f'<row r="{row_no}">{cells}</row>' if cells else ""


def _build_cell_xml(value, shared_strings):
    if isinstance(value, RawCell):
        return value.xml
    if isinstance(value, bool):
        return f' t="b"><v>{int(value)}</v>'
    if not isinstance(value, str):
        return f"><v>{value}</v>"
    text_xml = f'<t xml:space="preserve">{html.escape(value)}</t>'
    if shared_strings is None:
        return f' t="inlineStr"><is>{text_xml}</is>'
    shared_strings.append(f"<si>{text_xml}</si>")
    return f' t="s"><v>{len(shared_strings) - 1}</v>'
