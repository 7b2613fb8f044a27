"""Audit rules on small hand-built rows covering the null and key traps."""

from __future__ import annotations

from rosterlens.plans import audit as A
from rosterlens.plans import rules as R
from rosterlens.plans.inputs import AuditInputs, scheduled_sets
from rosterlens.schemas import EXERCISE, LECTURE, SEMINAR
from tests.rows import catalogue, codebook, event, subject, timetable


def _inputs(spark, subjects, events, teachers=((11, "Teacher Eleven"),)):
    return AuditInputs(catalogue(spark, *subjects), timetable(spark, *events), codebook(spark, *teachers))


def _codes(df):
    return sorted(r["code"] for r in df.collect())


def test_subject_without_event_is_not_active(spark):
    i = _inputs(spark, [subject(code="IDLE")], [event(code="ALG")])
    assert R.no_guarantor(i.active).count() == 0


def test_null_rosters_contain_nobody(spark):
    s = subject(guarantor_ids="11", lecture_load="2", lecture_unit="HOD/TYD", exercise_load="0",
                seminar_load="0")
    i = _inputs(spark, [s], [event()])
    assert R.missing_roster(i.active, LECTURE).count() == 1
    assert R.guarantor_not_teaching(i.active).count() == 1
    rows = R.guarantor_not_lecturing(i.active).collect()
    assert [r["offending_guarantor_ids"] for r in rows] == [[11]]


def test_semester_unit_counts_for_lecturing_but_not_weekly_teaching(spark):
    s = subject(guarantor_ids="11", lecture_load="2", lecture_unit="HOD/SEM", exercise_load="2",
                exercise_unit="HOD/SEM", seminar_load="0", seminar_unit="HOD/SEM")
    i = _inputs(spark, [s], [event()])
    assert R.missing_roster(i.active, LECTURE).count() == 1
    assert R.guarantor_not_lecturing(i.active).count() == 1
    assert R.guarantor_not_teaching(i.active).count() == 0


def test_null_load_never_qualifies(spark):
    i = _inputs(spark, [subject(lecture_load=None), subject(code="B", lecture_load="x")],
                [event(), event(code="B")])
    assert R.missing_roster(i.active, LECTURE).count() == 0


def test_two_guarantors_one_lecturing(spark):
    s = subject(guarantor_ids="11, 12", lecture_ids="11", lecture_load="2", lecture_unit="HOD/TYD")
    i = _inputs(spark, [s], [event()])
    several = R.several_guarantors(i.active).collect()
    assert [r["guarantor_count"] for r in several] == [2]
    assert [r["offending_guarantor_ids"] for r in R.guarantor_not_lecturing(i.active).collect()] == [[12]]


def test_semester_copies_repeat_in_reports_but_not_in_syllabus(spark):
    a = subject(semester="ZS", seminar_load="2", seminar_unit="HOD/TYD")
    b = subject(semester="LS", seminar_load="2", seminar_unit="HOD/TYD")
    i = _inputs(spark, [a, b, a], [event()])
    assert R.missing_roster(i.active, SEMINAR).count() == 2
    assert i.syllabus.count() == 1


def test_syllabus_takes_earliest_fetch_then_text_order(spark):
    import datetime as dt

    early = subject(title="B title", fetched_at=dt.datetime(2024, 1, 1))
    late = subject(title="A title", fetched_at=dt.datetime(2024, 2, 1))
    tie = subject(title=None, fetched_at=dt.datetime(2024, 1, 1))
    i = _inputs(spark, [late, early, tie], [event()])
    assert [r["title"] for r in i.syllabus.collect()] == [None]


def test_unscheduled_lecturer_and_the_include_option(spark):
    s1 = subject(code="A", lecture_ids="11, 12")
    s2 = subject(code="B", lecture_ids="11")
    events = [event(code="A", teacher_ids="11"), event(event_id=2, code="B", event_type="Cv", teacher_ids="11")]
    i = _inputs(spark, [s1, s2], events)
    sets = scheduled_sets(i.timetable)
    default = R.unscheduled_members(i.syllabus, sets, i.names, LECTURE).collect()
    assert [(r["code"], r["teacher_id"]) for r in default] == [("A", 12)]
    wider = R.unscheduled_members(i.syllabus, sets, i.names, LECTURE, include_unscheduled=True)
    assert sorted((r["code"], r["teacher_id"]) for r in wider.collect()) == [("A", 12), ("B", 11)]


def test_teacherless_event_counts_as_scheduled_but_names_nobody(spark):
    i = _inputs(spark, [subject(exercise_ids="11")], [event(event_type="Cv", teacher_ids="")])
    rows = R.unscheduled_members(i.syllabus, scheduled_sets(i.timetable), i.names, EXERCISE).collect()
    assert [(r["teacher_id"], r["scheduled_ids"], r["teacher_name"]) for r in rows] == [(11, [], "Teacher Eleven")]


def test_off_syllabus_null_teacher_and_unknown_name(spark):
    events = [event(teacher_ids=None), event(event_id=2, teacher_ids="99", time_from="10:00")]
    i = _inputs(spark, [subject(lecture_ids="11")], events)
    rows = R.unlisted_teachers(i.timetable, i.syllabus, i.names, LECTURE).collect()
    assert sorted((r["teacher_id"] or 0, r["teacher_name"]) for r in rows) == [(0, None), (99, None)]


def test_off_syllabus_orphan_codes_and_strict_key(spark):
    subjects = [subject(department="KY", code="OTHER", lecture_ids="11")]
    events = [event(code="NOWHERE", teacher_ids="11"), event(event_id=2, code="OTHER", teacher_ids="12")]
    i = _inputs(spark, subjects, events)
    default = R.unlisted_teachers(i.timetable, i.syllabus, i.names, LECTURE).collect()
    assert [(r["code"], r["syllabus_department"]) for r in default] == [("NOWHERE", None)]
    strict = R.unlisted_teachers(i.timetable, i.syllabus, i.names, LECTURE, strict_key=True)
    assert _codes(strict) == ["NOWHERE", "OTHER"]


def test_clean_list_keeps_subjects_flagged_only_by_guarantor_lecturing(spark):
    s = subject(guarantor_ids="11", lecture_ids="12", lecture_load="2", lecture_unit="HOD/SEM",
                exercise_load="0", seminar_load="0")
    i = _inputs(spark, [s], [event(teacher_ids="12")], teachers=((11, "G"), (12, "L")))
    assert R.guarantor_not_lecturing(i.active).count() == 1
    assert A.clean_subjects(i).count() == 1


def test_findings_equal_the_union_of_reports(spark, data_dir):
    from rosterlens.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/odd")
    i = AuditInputs(t.catalogue, t.timetable, t.teacher_codebook)
    counts = {r["report"]: r["rows"] for r in A.finding_counts(i).collect()}
    for report in A.REPORTS:
        assert counts[report] == R.rule_report(i, report).count(), report


def test_role_conflict_needs_non_empty_equal_names(spark):
    same = subject(lecture_names="'A'", seminar_names="'A'", lecture_load="1", seminar_load="1")
    empty = subject(code="E", lecture_names="", seminar_names="", lecture_load="1", seminar_load="1")
    i = _inputs(spark, [same, empty], [event(), event(code="E")])
    assert _codes(R.role_conflict(i.active)) == ["ALG"]


def test_clean_and_flagged_keys_partition_the_subject_keys(spark, data_dir):
    from pyspark.sql import functions as F

    from rosterlens.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/odd")
    i = AuditInputs(t.catalogue, t.timetable, t.teacher_codebook)
    keys = t.catalogue.select("department", "code", "year").distinct()
    clean = A.clean_subjects(i).select("department", "code", "year")
    flagged = (A.findings_table(i, A.DEFAULT_CLEAN_RULES).select("department", "code", "year").distinct()
               .join(keys, ["department", "code", "year"], "left_semi"))
    assert clean.join(flagged, ["department", "code", "year"], "left_semi").count() == 0
    both = clean.unionByName(flagged)
    assert both.count() == keys.count()
    assert both.exceptAll(keys).count() == 0 and keys.exceptAll(both).count() == 0
    assert clean.filter(F.col("code").isNull()).count() == 0
