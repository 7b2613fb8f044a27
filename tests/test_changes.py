"""States in time, change notices, roster corrections and reports in reading order, on hand-made rows."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rosterlens.plans import audit as A
from rosterlens.plans import changes as C
from rosterlens.reports.ordered import write_in_order
from rosterlens.reports.writers import ReportWriter
from tests.rows import T0, catalogue, codebook, event, subject, timetable

LATER, LAST = T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=9)


def test_findings_between_two_instants(spark):
    cat = catalogue(spark,
                    subject(guarantor_ids=None, lecture_ids="1", lecture_load="2"),
                    subject(guarantor_ids="1", lecture_ids=None, lecture_load="2", fetched_at=LATER),
                    subject(code="GEO", guarantor_ids=None, fetched_at=LATER))
    tt = timetable(spark, event(teacher_ids="1"), event(event_id=2, code="GEO", teacher_ids="1", event_type="Ku", fetched_at=LAST))
    names = codebook(spark, (1, "A"))

    def states(before, after=None):
        rows = A.audit_progress(cat, tt, names, before, after).collect()
        return {(r["rule"], r["code"]): r["status"] for r in rows}

    got = states(T0)
    assert got["bez_garanta", "ALG"] == "resolved" and got["chybi_prednasejici", "ALG"] == "new"
    assert got["bez_garanta", "GEO"] == "new"  # its first event was fetched last
    assert ("bez_garanta", "GEO") not in states(T0, LATER)
    same = states(LATER, LATER)
    assert same and set(same.values()) == {"open"}


def test_scopes_see_their_own_rows_and_default_the_year(spark, monkeypatch):
    cat = catalogue(spark, *[subject(department=d, year=y, guarantor_ids=None) for d in ("KX", "KY") for y in ("2023", "2024")])
    tt = timetable(spark, *[event(event_id=i, department=d, year=y, teacher_ids="7") for i, (d, y) in enumerate(
        (d, y) for d in ("KX", "KY") for y in ("2023", "2024"))])
    monkeypatch.setattr(A, "current_academic_year", lambda: F.lit("2023"))
    links = spark.createDataFrame([(7, "KY", "ALG", "2023")], "teacher_id bigint, department string, code string, year string")
    found = A.scoped_findings({"katedra": "KX", "teacher": [7]}, cat, tt, codebook(spark, (7, "A")), teacher_subjects=links).collect()
    missing = {(r["scope"], r["department"], r["year"]) for r in found if r["rule"] == "bez_garanta"}
    assert missing == {("department", "KX", "2023"), ("teacher", "KY", "2023")}
    branches = spark.createDataFrame([(1, 2)], "programme_id bigint, branch_id bigint")
    plan = spark.createDataFrame([(2, "KX", "ALG", "2023", "B")], "branch_id bigint, department string, code string, year string, importance string")
    rows, events = A.scope("programme", 1, cat, tt, branches=branches, branch_subjects=plan)
    assert [r["year"] for r in rows.collect()] == ["2023"] and events.count() == 1
    for scopes in ({}, {"teacher": []}, {"building": ["X"]}):
        with pytest.raises(ValueError):
            A.scoped_findings(scopes, cat, tt, codebook(spark))


def test_each_teacher_is_told_each_change(spark):
    first = event(room="A", teacher_ids="1, x", cancelled="")
    rows = timetable(
        spark,
        event(room="A", teacher_ids="1, x", cancelled="", fetched_at=LAST),  # back to the first state
        first, first, event(room="Z", teacher_ids="9", source_feed="teacher"),  # the same fetch through another feed
        event(room=None, teacher_ids="2,1", cancelled="", fetched_at=LATER),
        event(event_id=2, teacher_ids=None), event(event_id=2, teacher_ids="?", fetched_at=LATER))
    got = sorted((tuple(r) for r in C.change_notices(rows.repartition(3)).collect()), key=str)
    away = [(t, 1, LATER, f, a, b) for t in (1, 2) for f, a, b in (("room", "A", None), ("teacher_ids", "1, x", "2,1"))]
    back = [(t, 1, LAST, f, b, a) for t, _, _, f, a, b in away]
    assert got == sorted([*away, *back, (None, 2, LATER, "teacher_ids", None, "?")], key=str)


def test_corrected_rosters_name_the_scheduled_teachers(spark):
    cat = catalogue(
        spark,
        subject(lecture_ids="1", lecture_names="'A'", exercise_ids="5", exercise_names="'E'", seminar_ids=" 2,1, 1", seminar_names="'B', 'A'"),
        subject(lecture_ids=None, lecture_names="", semester="LS", fetched_at=LATER), subject(code="GEO", lecture_ids="4"))
    tt = timetable(
        spark, event(teacher_ids="3,x, 2", teacher_names_shares="'C' (50), 'X' (0), 'D' (50)"), event(event_id=2, teacher_ids="1,2", event_type="Se"),
        event(event_id=3, code="GEO", teacher_ids="1", cancelled="A"), event(event_id=4, teacher_ids=None, event_type="Cv"))
    rosters = C.scheduled_rosters(tt, codebook(spark, (1, "A"), (2, " B, O'X ")))
    assert [tuple(r) for r in C.proposed_rosters(cat, rosters).collect()] == [("KX", "ALG", "2024", "lecture", [1], [2, 3])]
    fixed = C.corrected_catalogue(cat, rosters)
    assert fixed.schema == cat.schema and C.proposed_rosters(fixed, rosters).count() == 0
    rows = {(r["code"], r["semester"]): r for r in fixed.collect()}
    for semester in ("ZS", "LS"):
        assert (rows["ALG", semester]["lecture_ids"], rows["ALG", semester]["lecture_names"]) == ("2, 3", "'B, O’X', 'C'")
    assert (rows["ALG", "ZS"]["exercise_ids"], rows["ALG", "ZS"]["seminar_ids"], rows["GEO", "ZS"]["lecture_ids"]) == ("5", " 2,1, 1", "4")


def test_files_taken_by_name_give_the_report_in_order(spark, scratch):
    codes = ["b", "B", "a", "10", "9", "a ", "č", "b"] * 30
    rows = spark.createDataFrame([(f"K{i % 7}", c, i) for i, c in enumerate(codes)], "department string, code string, n int").repartition(5)
    writer = ReportWriter(spark, scratch, "csv", encoding="UTF-8")
    for report, order in (("bez_garanta", lambda r: (f"{r[0]}/{r[1]}", r[0])), ("cviceni_bez_cvicich", lambda r: (r[1], r[0]))):
        lines = write_in_order(writer, report, rows, ",", f"{scratch}/lines/{report}").orderBy("line").collect()
        files = sorted(Path(f"{scratch.removeprefix('file:')}/{report}").glob("part-*.csv"))
        read = [row for f in files for row in list(csv.reader(f.open(), delimiter=";"))[1:]]
        assert len(files) > 1 and sorted(r[2] for r in read) == sorted(str(i) for i in range(len(codes)))
        assert [r[:2] for r in read] == [[r["department"], r["code"]] for r in lines] == [list(r[:2]) for r in sorted(map(tuple, read), key=order)]
        assert [r["line"] for r in lines] == list(range(1, len(codes) + 1))
    assert write_in_order(writer, "vice_garantu", rows.limit(0), ",", f"{scratch}/lines/none").count() == 0
    header = [f.read_text() for f in Path(f"{scratch.removeprefix('file:')}/vice_garantu").glob("part-*.csv")]
    assert header == ["department;code;n\n"]
