"""Report sinks: encoding, empty reports, format checks, workbooks and resuming."""

from __future__ import annotations

import glob
import os

import pytest

from rosterlens.plans import audit as A
from rosterlens.plans.inputs import AuditInputs
from rosterlens.reports.writers import ReportWriter, materialise_workbooks, normalise_format
from rosterlens.sources.workbooks import read_workbooks
from tests.rows import catalogue, codebook, event, subject, timetable


def _local(path: str) -> str:
    return path.replace("file:", "", 1) if path.startswith("file:") else path


def _csv_bytes(folder: str) -> bytes:
    parts = sorted(glob.glob(os.path.join(_local(folder), "part-*.csv")))
    return b"".join(open(p, "rb").read() for p in parts)


def test_format_names_are_case_and_dot_insensitive():
    assert normalise_format(".CSV") == "csv"
    assert normalise_format("xlsx") == "xlsx"
    with pytest.raises(ValueError):
        normalise_format("json")


def test_windows_1250_bytes_and_unencodable_report(spark, scratch):
    ok = spark.createDataFrame([("ř", " kept ", "", None, [11, None, 12])],
                               "a string, b string, c string, d string, ids array<bigint>")
    bad = spark.createDataFrame([("ñ",)], "a string")  # made up: a character outside Windows-1250
    writer = ReportWriter(spark, scratch, "csv", encoding="windows-1250")
    done = writer.write("good", ok)
    assert done.written and done.rows == 1
    data = _csv_bytes(f"{scratch}/good")
    assert b"\xf8" in data and b" kept " in data and b';"";;' in data and b"11,,12" in data
    failed = writer.write("bad", bad)
    assert not failed.written and "bad" in failed.error
    assert not os.path.exists(_local(f"{scratch}/bad"))
    assert len(glob.glob(_local(f"{scratch}/**/part-*"), recursive=True, include_hidden=True)) == len(glob.glob(_local(f"{scratch}/good/part-*")))


def test_empty_report_keeps_its_header(spark, scratch):
    empty = spark.createDataFrame([], "department string, code string")
    ReportWriter(spark, scratch, "csv").write("empty", empty)
    assert _csv_bytes(f"{scratch}/empty").startswith(b"department;code")


def test_workbooks_round_trip_and_split_sheets(spark, scratch):
    from rosterlens.reports.writers import materialise_workbooks

    rows = [(f"K{i % 2}", f"C{i}", None if i == 3 else str(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "department string, code string, note string")
    manifest = materialise_workbooks(df, scratch, "r", sheet_rows=2).collect()
    assert sorted((m["department"], m["rows"], m["sheets"]) for m in manifest) == [("K0", 4, 2), ("K1", 3, 2)]
    back = read_workbooks(spark, scratch, ["department", "code", "note"]).collect()
    firsts = sorted(tuple(r) for r in back)
    assert ("K0", "C0", "0") in firsts and ("K1", "C3", None) in firsts
    assert len(firsts) == 4


def test_workbooks_longer_than_a_batch_lose_no_row(spark, scratch, monkeypatch):
    monkeypatch.setattr("rosterlens.sources.workbooks.ROWS_AT_ONCE", 3)
    materialise_workbooks(spark.range(10).selectExpr("'K' department", "id"), scratch, "ids").collect()
    assert sorted(int(r.id) for r in read_workbooks(spark, scratch, ["id"]).collect()) == list(range(10))


def test_workbooks_keep_every_digit_and_sign(spark, scratch):
    rows = [("K", 9007199254740993, "a\x01b"), ("K", None, "_x0041_"), ("K", 100041, None)]
    df = spark.createDataFrame(rows, "department string, id bigint, note string")
    materialise_workbooks(df, scratch, "ids").collect()
    back = read_workbooks(spark, scratch, ["department", "id", "note"]).select("id", "note").collect()
    assert sorted(map(tuple, back), key=str) == sorted(
        [("9007199254740993", "a\x01b"), (None, "_x0041_"), ("100041", None)], key=str)


def test_unknown_rule_fails_before_writing(spark, scratch):
    i = AuditInputs(catalogue(spark, subject()), timetable(spark, event()), codebook(spark))
    with pytest.raises(ValueError):
        A.run_audit(i, scratch, "csv", rules=["bez_garanta", "no_such_rule"])
    assert not os.path.exists(_local(scratch))


def test_a_report_of_another_format_or_encoding_is_not_complete(spark, scratch):
    from rosterlens.reports.writers import ReportWriter

    ReportWriter(spark, scratch, "csv", encoding="UTF-8").write("one", spark.range(3).toDF("id"))
    assert ReportWriter(spark, scratch, "csv", encoding="utf-8").complete_rows("one") == 3
    assert ReportWriter(spark, scratch, "csv", encoding="windows-1250").complete_rows("one") is None
    assert ReportWriter(spark, scratch, "xlsx").complete_rows("one") is None


def test_resume_keeps_complete_reports_and_rewrites_the_rest(spark, scratch):
    i = AuditInputs(catalogue(spark, subject()), timetable(spark, event()), codebook(spark))
    A.run_audit(i, scratch, "csv", rules=A.REPORTS[:3])
    # A made-up partial report, as an interrupted writer would leave it.
    os.makedirs(_local(f"{scratch}/{A.REPORTS[3]}"))
    open(_local(f"{scratch}/{A.REPORTS[3]}/part-00000.csv"), "w").write("department;co")
    first = A.run_audit(i, scratch, "csv", resume=True)
    assert [r["rewritten"] for r in first] == [False] * 3 + [True] * 10
    again = A.run_audit(i, scratch, "csv", resume=True)
    assert not any(r["rewritten"] for r in again)
    visible = sorted(n for n in os.listdir(_local(scratch)) if not n.startswith("_"))
    assert visible == sorted(A.REPORTS)


def test_reader_handles_shared_strings_reordered_headers_and_extra_sheets(spark, scratch):
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    folder = scratch.replace("file:", "", 1)
    os.makedirs(folder)
    # A made-up export: shared strings, header columns out of order, an empty cell, a junk sheet.
    strings = ["code", "department", "ALG", "KX", "GEO", "junk"]
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    sheet1 = (f'<worksheet xmlns="{main}"><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
              '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" t="s"><v>3</v></c></row>'
              '<row r="3"><c r="A3" t="s"><v>4</v></c></row>'
              '</sheetData></worksheet>')
    sheet2 = f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="s"><v>5</v></c></row></sheetData></worksheet>'
    with zipfile.ZipFile(f"{folder}/export.xlsx", "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Junk" sheetId="2" r:id="rId8"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   f'<Relationship Id="rId8" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/>'
                   f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="/xl/worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
    rows = read_workbooks(spark, scratch, ["department", "code", "title"]).collect()
    assert sorted((tuple(r) for r in rows), key=lambda t: t[1]) == [("KX", "ALG", None), (None, "GEO", None)]
