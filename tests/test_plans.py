"""Plan shape: rules stay on the JVM, never pair every row, and push filters to the scan."""

from __future__ import annotations

import os

import pytest

from rosterlens import jobs

RULES = [
    "subjects_without_guarantor", "subjects_with_several_guarantors", "missing_lecturer",
    "missing_exercise_teacher", "missing_seminar_leader", "guarantor_not_teaching", "guarantor_not_lecturing",
    "lecturers_without_lectures", "exercise_teachers_without_exercises", "seminar_leaders_without_seminars",
    "lectures_by_unlisted_teachers", "exercises_by_unlisted_teachers", "seminars_by_unlisted_teachers",
    "findings_table", "finding_counts", "clean_subjects",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RULES)
def test_rule_plans_have_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_timetable_side_of_active_rows_reads_only_the_key(spark, data_dir):
    plan = _plan(jobs.missing_lecturer(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<department:string,code:string,year:string>" in plan
    assert "PushedFilters: [IsNotNull(department), IsNotNull(code), IsNotNull(year)]" in plan


def test_event_type_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.lectures_by_unlisted_teachers(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(event_type,Př)" in plan


def test_rule_filter_is_evaluated_at_the_catalogue_scan(spark, data_dir):
    import json

    df = jobs.missing_lecturer(spark, f"{data_dir}/sf0.001")
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    kinds = [n["class"].rsplit(".", 1)[-1] for n in nodes]
    scans = [i for i, n in enumerate(nodes) if kinds[i] == "LogicalRelation" and "lecture_load" in json.dumps(n)]
    assert scans
    for i in scans:
        assert kinds[i - 1] == "Filter" and "lecture_load" in json.dumps(nodes[i - 1])
        assert "Aggregate" in kinds[:i - 1]


def test_shared_audit_inputs_parse_the_timetable_once(spark, data_dir):
    from rosterlens.plans.inputs import AuditInputs
    from rosterlens.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.001")
    inputs = AuditInputs(t.catalogue, t.timetable, t.teacher_codebook, persist=True)
    try:
        inputs.materialise()
        plan = _plan(inputs.scheduled)
        assert "InMemoryTableScan" in plan
        assert "teacher_ids" not in plan.split("InMemoryTableScan", 1)[0]
    finally:
        inputs.release()


def test_an_audit_parses_the_catalogue_once(spark, monkeypatch):
    from rosterlens.plans import inputs
    from rosterlens.sources.tables import Tables

    for part in ("sf0.001", "odd"):
        t = Tables(spark, f"{os.environ['TEST_DATA_DIR']}/{part}")
        plain = inputs.AuditInputs(t.catalogue, t.timetable, t.teacher_codebook)
        expected = plain.active, plain.syllabus
        parses, parse = [], inputs.with_parsed_ids
        monkeypatch.setattr(inputs, "with_parsed_ids", lambda df, *rest: parses.append(1) or parse(df, *rest))
        shared = inputs.AuditInputs(t.catalogue, t.timetable, t.teacher_codebook, persist=True)
        for one, other in zip(expected, (shared.active, shared.syllabus), strict=True):
            assert one.dtypes == other.dtypes
            assert one.count() == other.count() and one.exceptAll(other).isEmpty()
        assert len(parses) == 1
        shared.release()
        monkeypatch.undo()
