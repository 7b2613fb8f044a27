"""Minimal spreadsheet (XLSX) workbook codec for plain cell values.

Spark has no spreadsheet source or sink, so workbooks are produced and read
inside executor tasks with ``zipfile`` and XML.  Only what reports need is
supported: text and numeric cells, a header row, several sheets.  Sheets
are streamed row by row, so a task holds one batch of rows at a time, never
a whole workbook.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

# Data rows per sheet: the sheet row limit (1,048,576) minus the header row.
SHEET_DATA_ROWS = 1_048_575

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Signs that XML can't hold are written as _xHHHH_, and so is the underscore of text that looks like it.
_ESCAPED = re.compile("_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
_XML_INVALID = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def column_letters(index: int) -> str:
    """0 → A, 25 → Z, 26 → AA."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _unescaped(text: str) -> str:
    return _ESCAPE.sub(lambda code: chr(int(code[1], 16)), text)


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and value == value:
        return f'<c r="{ref}"><v>{value}</v></c>'
    text = _ESCAPED.sub("_x005F_", str(value))
    text = _XML_INVALID.sub(lambda sign: f"_x{ord(sign[0]):04X}_", text)
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def _row_xml(number: int, values: Iterable) -> str:
    cells = "".join(_cell(f"{column_letters(i)}{number}", v) for i, v in enumerate(values))
    return f'<row r="{number}">{cells}</row>'


class WorkbookWriter:
    """Stream rows into a workbook; starts a new sheet past the row limit."""

    def __init__(self, stream, header: list[str], sheet_rows: int = SHEET_DATA_ROWS):
        self._zip = zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED)
        self._header = header
        self._sheet_rows = sheet_rows
        self._sheets = 0
        self._sheet = None
        self._in_sheet = 0
        self.rows = 0
        self._open_sheet()

    def _open_sheet(self) -> None:
        self._close_sheet()
        self._sheets += 1
        self._sheet = self._zip.open(f"xl/worksheets/sheet{self._sheets}.xml", "w", force_zip64=True)
        self._sheet.write(
            (f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             f'<worksheet xmlns="{_MAIN_NS}"><sheetData>' + _row_xml(1, self._header)).encode("utf-8")
        )
        self._in_sheet = 0

    def _close_sheet(self) -> None:
        if self._sheet is not None:
            self._sheet.write(b"</sheetData></worksheet>")
            self._sheet.close()
            self._sheet = None

    def write_rows(self, rows: Iterable[Iterable]) -> None:
        parts = []
        for row in rows:
            if self._in_sheet == self._sheet_rows:
                self._sheet.write("".join(parts).encode("utf-8"))
                parts = []
                self._open_sheet()
            self._in_sheet += 1
            self.rows += 1
            parts.append(_row_xml(self._in_sheet + 1, row))
        if parts:
            self._sheet.write("".join(parts).encode("utf-8"))

    def close(self) -> None:
        self._close_sheet()
        sheets = "".join(
            f'<sheet name="Sheet{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, self._sheets + 1)
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{_REL_NS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, self._sheets + 1)
        )
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/'
            f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, self._sheets + 1)
        )
        z = self._zip
        z.writestr("[Content_Types].xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            f'{overrides}</Types>'))
        z.writestr("_rels/.rels", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_PKG_REL_NS}">'
            f'<Relationship Id="rId1" Type="{_REL_NS}/officeDocument" Target="xl/workbook.xml"/>'
            '</Relationships>'))
        z.writestr("xl/workbook.xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_REL_NS}"><sheets>{sheets}</sheets></workbook>'))
        z.writestr("xl/_rels/workbook.xml.rels", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_PKG_REL_NS}">{rels}</Relationships>'))
        z.close()

    @property
    def sheets(self) -> int:
        return self._sheets


# ------------------------------------------------------------------------ reading

def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _first_sheet_name(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{{{_MAIN_NS}}}sheets/{{{_MAIN_NS}}}sheet")
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_unescaped("".join(t.text or "" for t in si.iter(f"{{{_MAIN_NS}}}t"))) for si in root]


def first_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of a workbook's first sheet as lists of text cells (empty cells are None)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    with z.open(_first_sheet_name(z)) as sheet:
        for _, el in ET.iterparse(sheet, events=("end",)):
            if el.tag != f"{{{_MAIN_NS}}}row":
                continue
            cells: dict[int, str | None] = {}
            for pos, c in enumerate(el.findall(f"{{{_MAIN_NS}}}c")):
                ref = c.get("r")
                idx = _column_index(ref) if ref else pos
                kind = c.get("t")
                if kind == "inlineStr":
                    value = _unescaped("".join(t.text or "" for t in c.iter(f"{{{_MAIN_NS}}}t")))
                else:
                    v = c.find(f"{{{_MAIN_NS}}}v")
                    value = None if v is None else v.text
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                cells[idx] = value if value != "" else None
            el.clear()
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]
