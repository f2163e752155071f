"""Decode xlsx files into rows of raw cell text inside a Spark task.

Spark has no xlsx data source, so this is the only step that needs Python. Headers, types, dates
and all other processing are handled by Spark in ``workbooks``.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa

_CELL_TYPE = pa.struct([("kind", pa.string()), ("text", pa.string())])
SHEET_ROWS_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet_name", pa.string()),
        ("is_1904", pa.bool_()),
        ("row_no", pa.int64()),
        ("cells", pa.map_(pa.int32(), _CELL_TYPE)),
        ("problem", pa.string()),
    ]
)

_ROWS_PER_BATCH = 10_000
_XML_CHUNK_BYTES = 16 << 10
_UTF16_ESCAPE_PATTERN = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def decode_batches(
    batches: Iterator[pa.RecordBatch], sheet: int | str | None
) -> Iterator[pa.RecordBatch]:
    """Decode ``(source_file, content)`` rows into batches with ``SHEET_ROWS_SCHEMA``.

    Decoding is all-or-nothing per file. An empty or unreadable file yields a single placeholder
    row, with any error message in ``problem``.
    """
    for batch in batches:
        for source_file, content in zip(
            batch["source_file"].to_pylist(), batch["content"]
        ):
            try:
                decoded, error_message = (
                    list(_iter_workbook_batches(source_file, content.as_py(), sheet)),
                    None,
                )
            except _CORRUPT_FILE_ERRORS as error:
                decoded, error_message = [], f"{type(error).__name__}: {error}"
            placeholder_row = {"source_file": source_file, "problem": error_message}
            yield from decoded or [
                pa.RecordBatch.from_pylist([placeholder_row], SHEET_ROWS_SCHEMA)
            ]


def _iter_workbook_batches(
    source_file: str, content: bytes | None, wanted: int | str | None
) -> Iterator[pa.RecordBatch]:
    with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        shared_strings = [
            _parse_rich_text(element)
            for rel_type, part in relationships.values()
            if rel_type == "sharedStrings"
            for element in _iter_elements(archive, part, "si")
        ]
        date1904_flags = [
            props.get("date1904")
            for props in _iter_elements(archive, workbook_part, "workbookPr")
        ]
        is_1904, sheet_found = "1" in date1904_flags or "true" in date1904_flags, False
        for sheet_no, sheet in enumerate(
            _iter_elements(archive, workbook_part, "sheet"), start=1
        ):
            attributes = {_get_local_name(name): value for name, value in sheet.items()}
            if wanted in (None, sheet_no, attributes["name"]):
                sheet_found = True
                _, part = relationships[attributes["id"]]
                sheet_metadata = (source_file, sheet_no, attributes["name"], is_1904)
                for row_nos, cells in _iter_sheet_batches(
                    archive, part, shared_strings
                ):
                    scalars = map(pa.scalar, sheet_metadata, SHEET_ROWS_SCHEMA.types)
                    columns = [pa.repeat(scalar, len(cells)) for scalar in scalars]
                    columns += [row_nos, cells, pa.nulls(len(cells), pa.string())]
                    yield pa.record_batch(columns, schema=SHEET_ROWS_SCHEMA)
        if not sheet_found:
            raise LookupError("no sheets" if wanted is None else f"no sheet {wanted!r}")


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the relationships of ``part`` as ``{id: (type, target_path)}``."""
    directory, filename = posixpath.split(part)
    rels_path = posixpath.join(directory, "_rels", f"{filename}.rels")
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(directory, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_elements(archive, rels_path, "Relationship")
    }


def _iter_sheet_batches(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple]:
    """Yield a sheet's ``row_no`` and ``cells`` arrays in batches."""
    rows = _iter_row_elements(archive, part)
    row_no = 0
    for first_row in rows:
        namespace = first_row.tag.removesuffix("row")
        cell_tag = namespace + "c"
        row_nos, offsets, col_nos, values = [], [0], [], []
        for row in chain([first_row], islice(rows, _ROWS_PER_BATCH - 1)):
            row_no, col_no = int(row.get("r", row_no + 1)), 0
            cells = {}
            for cell in row.findall(cell_tag):
                address = cell.get("r")
                col_no = (
                    _parse_column_number(address.rstrip("0123456789"))
                    if address
                    else col_no + 1
                )
                if value := _parse_cell_value(cell, namespace, shared_strings):
                    cells[col_no] = value
            if cells:
                col_nos += cells
                values += cells.values()
                row_nos.append(row_no)
                offsets.append(len(col_nos))
        if row_nos:
            field_arrays = [
                pa.array([value[i] for value in values], pa.string()) for i in (0, 1)
            ]
            cell_structs = pa.StructArray.from_arrays(
                field_arrays, fields=list(_CELL_TYPE)
            )
            keys = pa.array(col_nos, pa.int32())
            yield pa.array(row_nos, pa.int64()), pa.MapArray.from_arrays(
                offsets, keys, cell_structs
            )


def _iter_row_elements(
    archive: zipfile.ZipFile, part: str
) -> Iterator[ElementTree.Element]:
    """Yield a sheet's rows from an incrementally built tree, avoiding per-element Python overhead."""
    builder = ElementTree.TreeBuilder()
    tree = builder.start("tree", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_XML_CHUNK_BYTES):
            parser.feed(chunk)
            for sheet_data in tree.iterfind("*/{*}sheetData"):
                rows = sheet_data.findall(
                    sheet_data.tag.removesuffix("sheetData") + "row"
                )
                yield from rows[:-1]
                sheet_data[:] = rows[-1:]
    parser.close()
    yield from tree.iterfind(".//{*}row")


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> tuple | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline_string = cell.find(namespace + "is")
        return (
            None if inline_string is None else ("text", _parse_rich_text(inline_string))
        )
    raw_value = cell.findtext(namespace + "v")
    if raw_value is None or (not raw_value and cell_type != "str"):
        return None
    if cell_type == "s":
        return "text", shared_strings[int(raw_value)]
    if cell_type == "b":
        return "boolean", "true" if raw_value.strip() in ("1", "true") else "false"
    return (
        ("number", raw_value.strip())
        if cell_type == "n"
        else ("text", _unescape(raw_value))
    )


def _parse_rich_text(element: ElementTree.Element) -> str:
    """Concatenate a string element's plain text and rich text runs, ignoring phonetic hints."""
    if len(element) == 1 and element[0].tag == element.tag[:-2] + "t":
        return _unescape(element[0].text or "")
    namespace = element.tag.removesuffix(_get_local_name(element.tag))
    nodes = [element, *element.findall(namespace + "r")]
    return "".join(_unescape(node.findtext(namespace + "t", "")) for node in nodes)


def _unescape(text: str) -> str:
    """Decode ``_x000D_``-style escapes, used for UTF-16 code units that XML can't represent."""
    if "_x" not in text:
        return text
    return _UTF16_ESCAPE_PATTERN.sub(
        lambda match: bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        ),
        text,
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, local_name: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements with the given local name, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _get_local_name(element.tag) == local_name:
                yield element
                element.clear()


def _get_local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
