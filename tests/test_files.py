"""Landed spreadsheets, archives and payload files."""

import datetime as dt
import io
import zipfile

import pytest

from panelkit.plans import clean
from panelkit.sources import files
from panelkit.sources.files import date_text, read_archives, read_payloads, read_workbooks, shows_date
from panelkit.sources.payloads import payload_records

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(month_cell: str, from_1904: str = "0") -> bytes:
    """A made-up price-index sheet with one series and one data row."""
    text = '<c r="{}" t="inlineStr"><is><t>{}</t></is></c>'
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><workbookPr date1904="{from_1904}"/>'
                           '<sheets><sheet name="index" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="mmm\\-yy"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml":
            f'<worksheet {MAIN}><sheetData><row r="4">{text.format("A4", "Month")}{text.format("B4", "Pacific")}'
            f'</row><row r="5">{month_cell}<c r="B5"><v>39448</v></c></row></sheetData></worksheet>'}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, body in parts.items():
            zf.writestr(name, body)
    return out.getvalue()


def test_day_counts_of_both_date_systems():
    assert date_text("1", False) == "1900-01-01"
    assert date_text("61", False) == "1900-03-01"
    assert date_text("39448", False) == "2008-01-01"
    assert date_text("37986", True) == "2008-01-01"
    assert date_text("39448.5", False) == "2008-01-01 12:00:00"


@pytest.mark.parametrize("code, date", [
    ("yyyy-mm-dd", True), ("mmm", True), ("[$-409]d\\-mmm;@", True), ("General", False), ("0.00", False),
    ("h:mm:ss", False), ('0 "days"', False), ("[Red]0.0", False)])
def test_formats_that_show_a_date(code, date):
    assert shows_date(code) is date


def test_price_index_from_date_cells(spark, tmp_path):
    (tmp_path / "old.xlsx").write_bytes(_workbook('<c r="A5" s="1"><v>39462</v></c>'))
    (tmp_path / "new.xlsx").write_bytes(_workbook('<c r="A5" s="1"><v>38000</v></c>', "1"))
    got = {tuple(r) for r in clean.price_index_files(spark, str(tmp_path)).collect()}
    assert got == {(b, dt.date(2008, 1, 1), "Pacific", 39448.0) for b in ("old.xlsx", "new.xlsx")}


def test_plain_number_is_no_month(spark, tmp_path):
    plain = _workbook('<c r="A5"><v>39448</v></c>')
    (tmp_path / "plain.xlsx").write_bytes(plain)
    assert [r.cells for r in read_workbooks(spark, str(tmp_path)).collect()][1] == ["39448", "39448"]
    with pytest.raises(Exception, match="not a month"):
        clean.price_index_files(spark, str(tmp_path)).collect()


def test_sheets_and_members_are_read_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BATCH_CHARS", 50)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
        zf.writestr(zipfile.ZipInfo("x/one.csv", (2024, 5, 6, 7, 8, 10)), "é,1\r\n\n" + "line\n" * 40 + "last")
        zf.writestr(zipfile.ZipInfo("two.csv", (2024, 5, 6, 7, 8, 10)), "")
    rows = read_archives(spark, str(tmp_path))
    assert rows.rdd.getNumPartitions() == 2
    got = sorted(rows.collect(), key=lambda r: r.line_no)
    assert [r.line for r in got] == ["é,1", "", *["line"] * 40, "last"]
    assert {(r.archive, r.member, r.landed_at) for r in got} == {("a.zip", "x/one.csv", dt.datetime(2024, 5, 6, 7, 8, 10))}
    reader = files.MemberReader({"path": str(tmp_path), "glob": "*.zip"}, files.SURVEY_LINES)
    assert len(list(reader.read(reader.partitions()[0]))) > 3


def test_a_cut_off_or_missing_archive_fails_by_name(spark, tmp_path):
    with pytest.raises(Exception, match="no file"):
        read_archives(spark, str(tmp_path)).collect()
    with zipfile.ZipFile(tmp_path / "whole.zip", "w") as zf:
        zf.writestr("m.csv", "line\n" * 1000)
    (tmp_path / "part.zip").write_bytes((tmp_path / "whole.zip").read_bytes()[:900])
    with pytest.raises(Exception, match="part.zip is cut off"):
        read_archives(spark, str(tmp_path)).collect()


def _payload(folder, name, body):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(body)


def test_payload_files_name_their_dataset_and_year(spark, tmp_path):
    _payload(tmp_path, "api v+1/households/2011/state.json", '[["NAME", "n"],\n["Ohio", null], ["Iowa", "2"]]')
    got = {tuple(r) for r in payload_records(read_payloads(spark, str(tmp_path))).collect()}
    at = ("api v+1/households/2011/state.json", "households", 2011)
    assert got == {(*at, 1, "NAME", "Ohio"), (*at, 1, "n", None), (*at, 2, "NAME", "Iowa"), (*at, 2, "n", "2")}


@pytest.mark.parametrize("body", ['[["NAME", "n"], ["Ohio", "1"], ["Io', "", '{"a": 1}', '[["NAME"], ["Ohio"]] [["x'])
def test_a_cut_off_payload_fails_by_name(spark, tmp_path, body):
    _payload(tmp_path, "households/2012/state.json", body)
    with pytest.raises(Exception, match="households/2012/state.json"):
        payload_records(read_payloads(spark, str(tmp_path))).collect()


def test_a_payload_without_dataset_and_year_fails_by_name(spark, tmp_path):
    _payload(tmp_path, "state.json", '[["NAME"], ["Ohio"]]')
    with pytest.raises(Exception, match="payload state.json"):
        read_payloads(spark, str(tmp_path)).collect()
