"""The workbook codec: round trips, re-saved files and refusals."""

from __future__ import annotations

import io
import zipfile

from feuillet.functions import xlsx

BANNER = ["Cours : Spark & Big Data", "Section : A  |  Date : 2026-04-06  |  Session : apres-midi",
          "Créneau : 13:00–16:00  (13h00–16h00)  |  Enseignant : Youssef EL AMRANI"]
# Made-up students for the test.
STUDENTS = [["E0001", "AHMED", "Sara", "Informatique", "L1"],
            ["E0002", "BOUKHALI", "Omar <&> \"x\"", "Informatique", "L1"],
            ["E0005", "EL IDRISSI", "Aya 😀", "Data", "L3"]]


def test_round_trip_gives_the_cells_back():
    data = xlsx.write_workbook(BANNER, STUDENTS)
    cells = xlsx.read_cells(data)
    assert [cells[r][1] for r in (1, 2, 3)] == BANNER
    assert 4 not in cells
    assert tuple(cells[5][c] for c in range(1, 9)) == xlsx.HEADER
    for i, student in enumerate(STUDENTS):
        row = cells[6 + i]
        assert [row.get(c) for c in range(1, 6)] == student
        assert all(row.get(c, "") == "" for c in (6, 7, 8))
    ok, has_lines, lines = xlsx.decode_sheet(data)
    assert ok and has_lines and [r for r, _ in lines] == [6, 7, 8]


def test_same_input_same_bytes():
    assert xlsx.write_workbook(BANNER, STUDENTS) == xlsx.write_workbook(BANNER, STUDENTS)


def _package(sheet_xml: str, shared: str | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("[Content_Types].xml", "<Types/>")
        zf.writestr("xl/workbook.xml",
                    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    '<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId7" Type="worksheet" Target="worksheets/other.xml"/>'
                    "</Relationships>")
        zf.writestr("xl/worksheets/other.xml", sheet_xml)
        if shared is not None:
            zf.writestr("xl/sharedStrings.xml", shared)
    return buf.getvalue()


def test_shared_rich_and_skipped_cells():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    header = "".join(f'<c r="{"ABCDEFGH"[i]}5" t="s"><v>{i}</v></c>' for i in range(8))
    shared = (f"<sst {ns}>" + "".join(f"<si><t>{h}</t></si>" for h in xlsx.HEADER)
              + "<si><r><t>E00</t></r><r><t>09</t></r><rPh><t>x</t></rPh></si></sst>")
    sheet = (f"<worksheet {ns}><sheetData><row r=\"5\">{header}</row>"
             '<row r="7"><c r="A7" t="s"><v>8</v></c><c r="F7" t="inlineStr"><is><t>O</t></is></c>'
             '<c r="H7"><v>12</v></c></row><row r="9"><c r="C9" t="s"><v>3</v></c></row>'
             "</sheetData></worksheet>")
    ok, has_lines, lines = xlsx.decode_sheet(_package(sheet, shared))
    assert ok and has_lines
    assert lines[0] == (7, ["E0009", None, None, None, None, "O", None, "12"])
    assert lines[1] == (9, [None, None, "Filière", None, None, None, None, None])


def test_refusals():
    assert xlsx.decode_sheet(b"") == (False, False, [])
    assert xlsx.decode_sheet(b"\x00" * 100) == (False, False, [])
    truncated = xlsx.write_workbook(BANNER, STUDENTS)[:300]
    assert xlsx.decode_sheet(truncated)[0] is False
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    header = list(xlsx.HEADER[:-1]) + ["Remarks"]
    cells = "".join(f'<c r="{"ABCDEFGH"[i]}5" t="inlineStr"><is><t>{h}</t></is></c>'
                    for i, h in enumerate(header))
    row = '<row r="6"><c r="A6" t="inlineStr"><is><t>E1</t></is></c></row>'
    other_header = _package(f"<worksheet {ns}><sheetData><row r=\"5\">{cells}</row>{row}"
                            "</sheetData></worksheet>")
    assert xlsx.decode_sheet(other_header)[0] is False
    no_student = xlsx.write_workbook(BANNER, [])
    assert xlsx.decode_sheet(no_student) == (True, False, [])


def test_unpacked_size_cap():
    big = xlsx.write_workbook(BANNER, [["E", "N" * 5000, "P", "F", "L"]] * 400)
    assert xlsx.decode_sheet(big, max_unpacked=100_000)[0] is False
    assert xlsx.decode_sheet(big)[0] is True


def test_no_damage_raises():
    """Files with one changed byte, or an odd declared encoding, are read or reported, never an error."""
    data = xlsx.write_workbook(BANNER, STUDENTS)
    for at in range(0, len(data), 3):
        damaged = bytearray(data)
        damaged[at] ^= 0x55
        assert xlsx.decode_sheet(bytes(damaged))[0] in (True, False)
    for encoding in ("big5", "no-such-encoding"):
        out = io.BytesIO()
        with zipfile.ZipFile(io.BytesIO(data)) as old, zipfile.ZipFile(out, "w") as new:
            for name in old.namelist():
                new.writestr(name, old.read(name).replace(b"UTF-8", encoding.encode()))
        assert xlsx.decode_sheet(out.getvalue())[0] is False


def test_line_ends_come_back_as_written():
    # Made-up cells: a bare carriage return, a line feed and both.
    cells = ["a\rb", "c\nd", "e\r\nf", "g", "h", None, None, None]
    _, _, lines = xlsx.decode_sheet(xlsx.write_workbook(["", "", ""], [cells]))
    assert [list(values)[:3] for _, values in lines] == [cells[:3]]
