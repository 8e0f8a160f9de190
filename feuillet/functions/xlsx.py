"""Encode and decode the sign-in workbook (Office Open XML, one worksheet).

A per-file helper used inside Spark tasks.  The writer stores every value as
an inline string and fixes ZIP timestamps, so rendering the same sheet twice
gives the same bytes.  The reader accepts shared, inline and rich-text strings
and skipped cells, as spreadsheet programs write them when people re-save a
file, and refuses archives whose unpacked size exceeds a cap.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Sequence
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

SHEET_TITLE = "Émargement"
HEADER_ROW = 5
FIRST_STUDENT_ROW = 6
N_COLUMNS = 8
# Column widths A to H.
COLUMN_WIDTHS = (14, 18, 14, 16, 10, 10, 22, 28)
# By default a workbook may unpack to 64 MiB or, if that is more, to 200 times its
# own size, so that a sheet of any length can be read: sheets unpack to about ten
# times theirs.
ALWAYS_UNPACKED = 64 << 20
MAX_UNPACK_RATIO = 200

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_FIXED_TIME = (1980, 1, 1, 0, 0, 0)
_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "</Types>")
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>")
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}">'
    f'<sheets><sheet name="{SHEET_TITLE}" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
    "</Relationships>")
# Styles: 0 default; 1 banner (bold 12, left, centred vertically); 2 header
# (bold white on blue, centred, wrapped, thin grey border); 3 student cell
# (centred vertically, wrapped, thin grey border).
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<styleSheet xmlns="{_MAIN}">'
    '<fonts count="3"><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="12"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font></fonts>'
    '<fills count="3"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill>'
    '<fill><patternFill patternType="solid"><fgColor rgb="FF4472C4"/><bgColor rgb="FF4472C4"/>'
    "</patternFill></fill></fills>"
    '<borders count="2"><border><left/><right/><top/><bottom/><diagonal/></border>'
    '<border><left style="thin"><color rgb="FF999999"/></left><right style="thin"><color rgb="FF999999"/></right>'
    '<top style="thin"><color rgb="FF999999"/></top><bottom style="thin"><color rgb="FF999999"/></bottom>'
    "<diagonal/></border></borders>"
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="4"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="0" fontId="1" fillId="0" borderId="0" xfId="0" applyFont="1" applyAlignment="1">'
    '<alignment horizontal="left" vertical="center"/></xf>'
    '<xf numFmtId="0" fontId="2" fillId="2" borderId="1" xfId="0" applyFont="1" applyFill="1" applyBorder="1" applyAlignment="1">'
    '<alignment horizontal="center" vertical="center" wrapText="1"/></xf>'
    '<xf numFmtId="0" fontId="0" fillId="0" borderId="1" xfId="0" applyBorder="1" applyAlignment="1">'
    '<alignment vertical="center" wrapText="1"/></xf></cellXfs>'
    '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
    "</styleSheet>")
HEADER = ("Numero_et", "Nom", "Prénom", "Filière", "Niveau", "Présent (O/N)", "Signature",
          "Remarque")
_LETTERS = "ABCDEFGH"


def _cell(ref: str, value: str, style: int) -> str:
    # A bare carriage return would be read back as a line feed.
    text = escape(_ILLEGAL_XML.sub("", value), {"\r": "&#13;"})
    return (f'<c r="{ref}" s="{style}" t="inlineStr"><is><t xml:space="preserve">{text}</t>'
            "</is></c>")


def _empty_cell(ref: str, style: int) -> str:
    return f'<c r="{ref}" s="{style}"/>'


def sheet_xml_parts(banner: Sequence[str], students: Iterable[Sequence[str | None]]) -> Iterable[str]:
    """Worksheet XML in pieces: banner rows 1-3, header row 5, one student per row from 6."""
    cols = "".join(f'<col min="{i}" max="{i}" width="{w}" customWidth="1"/>'
                   for i, w in enumerate(COLUMN_WIDTHS, start=1))
    yield ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
           f'<worksheet xmlns="{_MAIN}"><cols>{cols}</cols><sheetData>')
    for i, line in enumerate(banner, start=1):
        height = ' ht="22" customHeight="1"' if i == 1 else ""
        yield f'<row r="{i}"{height}>{_cell(f"A{i}", line, 1)}</row>'
    yield (f'<row r="{HEADER_ROW}">'
           + "".join(_cell(f"{_LETTERS[j]}{HEADER_ROW}", h, 2) for j, h in enumerate(HEADER))
           + "</row>")
    r = FIRST_STUDENT_ROW
    for values in students:
        cells = []
        for j in range(N_COLUMNS):
            v = values[j] if j < len(values) else None
            ref = f"{_LETTERS[j]}{r}"
            cells.append(_cell(ref, v, 3) if v else _empty_cell(ref, 3))
        yield f'<row r="{r}">{"".join(cells)}</row>'
        r += 1
    yield ('</sheetData><mergeCells count="3"><mergeCell ref="A1:H1"/><mergeCell ref="A2:H2"/>'
           '<mergeCell ref="A3:H3"/></mergeCells></worksheet>')


def write_workbook(banner: Sequence[str], students: Iterable[Sequence[str | None]]) -> bytes:
    """Bytes of the sign-in workbook; identical input gives identical bytes."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        def put(name: str, data: bytes) -> None:
            info = zipfile.ZipInfo(name, date_time=_FIXED_TIME)
            info.compress_type = zipfile.ZIP_DEFLATED
            zf.writestr(info, data)
        put("[Content_Types].xml", _CONTENT_TYPES.encode())
        put("_rels/.rels", _ROOT_RELS.encode())
        put("xl/workbook.xml", _WORKBOOK.encode())
        put("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS.encode())
        put("xl/styles.xml", _STYLES.encode())
        put("xl/worksheets/sheet1.xml",
            "".join(sheet_xml_parts(banner, students)).encode("utf-8"))
    return buf.getvalue()


class Unreadable(Exception):
    """The bytes are not a workbook this reader can open."""


def _read_member(zf: zipfile.ZipFile, name: str, budget: list[int]) -> bytes:
    with zf.open(name) as fh:
        data = fh.read(budget[0] + 1)
    budget[0] -= len(data)
    if budget[0] < 0:
        raise Unreadable("unpacked size above the cap")
    return data


def _text_of(elem: ET.Element) -> str:
    """Text of a string item: plain <t>, or the <t> of each rich-text run <r>;
    phonetic runs are left out."""
    parts = []
    for child in elem:
        tag = child.tag.rsplit("}", 1)[-1]
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            t = child.find(f"{{{_MAIN}}}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _first_sheet_path(zf: zipfile.ZipFile, names: set[str], budget: list[int]) -> str:
    try:
        wb = ET.fromstring(_read_member(zf, "xl/workbook.xml", budget))
        rels = ET.fromstring(_read_member(zf, "xl/_rels/workbook.xml.rels", budget))
    except (KeyError, ET.ParseError) as exc:
        raise Unreadable(str(exc)) from exc
    sheet = wb.find(f"{{{_MAIN}}}sheets/{{{_MAIN}}}sheet")
    if sheet is None:
        raise Unreadable("no worksheet")
    rid = sheet.get(f"{{{_REL}}}id")
    for rel in rels.findall(f"{{{_PKG_REL}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            if path in names:
                return path
    raise Unreadable("worksheet part missing")


def _shared_strings(zf: zipfile.ZipFile, names: set[str], budget: list[int]) -> list[str]:
    if "xl/sharedStrings.xml" not in names:
        return []
    root = ET.fromstring(_read_member(zf, "xl/sharedStrings.xml", budget))
    return [_text_of(si) for si in root.findall(f"{{{_MAIN}}}si")]


def _column_index(ref: str) -> tuple[int, int | None]:
    letters = "".join(ch for ch in ref if ch.isalpha())
    digits = "".join(ch for ch in ref if ch.isdigit())
    col = 0
    for ch in letters.upper():
        col = col * 26 + (ord(ch) - 64)
    return col, (int(digits) if digits else None)


def read_cells(data: bytes, max_unpacked: int | None = None) -> dict[int, dict[int, str]]:
    """Text of every cell of the first worksheet, as {row: {column: text}} (1-based).

    ``max_unpacked`` bounds the bytes of the parts that are read.  A damaged file
    can fail at any step of unpacking or parsing; each failure is ``Unreadable``.
    """
    if max_unpacked is None:
        max_unpacked = max(ALWAYS_UNPACKED, MAX_UNPACK_RATIO * len(data))
    try:
        return _read_cells(data, max_unpacked)
    except Unreadable:
        raise
    except Exception as exc:
        raise Unreadable(str(exc)) from exc


def _read_cells(data: bytes, max_unpacked: int) -> dict[int, dict[int, str]]:
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        names = set(zf.namelist())
        budget = [max_unpacked]
        sheet_path = _first_sheet_path(zf, names, budget)
        shared = _shared_strings(zf, names, budget)
        root = ET.fromstring(_read_member(zf, sheet_path, budget))
    rows: dict[int, dict[int, str]] = {}
    data_el = root.find(f"{{{_MAIN}}}sheetData")
    if data_el is None:
        return rows
    last_row = 0
    for row in data_el.findall(f"{{{_MAIN}}}row"):
        r_attr = row.get("r")
        r = int(r_attr) if r_attr and r_attr.isdigit() else last_row + 1
        last_row = r
        cells = rows.setdefault(r, {})
        last_col = 0
        for c in row.findall(f"{{{_MAIN}}}c"):
            ref = c.get("r")
            col = _column_index(ref)[0] if ref else last_col + 1
            last_col = col
            kind = c.get("t")
            if kind == "inlineStr":
                is_el = c.find(f"{{{_MAIN}}}is")
                text = _text_of(is_el) if is_el is not None else ""
            else:
                v = c.find(f"{{{_MAIN}}}v")
                raw = v.text if v is not None and v.text is not None else ""
                if kind == "s":
                    try:
                        text = shared[int(raw)]
                    except (ValueError, IndexError):
                        text = ""
                else:
                    text = raw
            cells[col] = text
    return rows


def sheet_headings(data: bytes, max_unpacked: int | None = None) -> tuple[str, str]:
    """Text of the first two heading lines (A1 and A2) of a readable sheet."""
    rows = read_cells(data, max_unpacked)
    return rows.get(1, {}).get(1, ""), rows.get(2, {}).get(1, "")


def decode_sheet(data: bytes, max_unpacked: int | None = None):
    """Read a returned sheet.

    Returns (readable, has_lines, lines): readable is False unless the bytes are
    a workbook whose first worksheet has the exact header in A5:H5; has_lines
    tells whether any row below the header has a non-empty cell; lines lists
    (row, [A..H text or None]) for rows from 6 whose cells A to H are not all
    empty.
    """
    try:
        rows = read_cells(data, max_unpacked)
    except Unreadable:
        return False, False, []
    header = rows.get(HEADER_ROW, {})
    if tuple(header.get(j, "") for j in range(1, N_COLUMNS + 1)) != HEADER:
        return False, False, []
    has_lines = False
    lines = []
    for r in sorted(rows):
        if r <= HEADER_ROW:
            continue
        cells = rows[r]
        if any(v != "" for v in cells.values()):
            has_lines = True
        values = [cells.get(j) or None for j in range(1, N_COLUMNS + 1)]
        if r >= FIRST_STUDENT_ROW and any(v is not None for v in values):
            lines.append((r, values))
    return True, has_lines, lines
