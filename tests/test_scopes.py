"""Audit scopes: departments, faculties, teachers, programmes and the dispatcher."""

from __future__ import annotations

import pytest

from rosterlens.plans import audit as A
from rosterlens.schemas import BRANCH_SUBJECTS, BRANCHES, TEACHER_SUBJECTS, WORKPLACES
from tests.rows import catalogue, event, frame, subject, timetable


def test_faculties_sharing_a_department_count_it_once(spark):
    wp = frame(spark, WORKPLACES, [
        {"workplace_code": "F1", "workplace_type": "F"}, {"workplace_code": "F2", "workplace_type": "F"},
        {"workplace_code": "KX", "workplace_type": "K", "parent_code": "F1"},
        {"workplace_code": "KX", "workplace_type": "K", "parent_code": "F2"},
        {"workplace_code": "KY", "workplace_type": "K", "parent_code": "F2"},
    ])
    cat, tt = A.faculty_scope(catalogue(spark, subject()), timetable(spark, event()), wp, ["F1", "F2"])
    assert cat.count() == 1 and tt.count() == 1
    assert sorted(r[0] for r in A.faculty_departments(wp, "F2").collect()) == ["KX", "KY"]
    assert A.faculty_departments(wp, []).count() == 0


def test_single_string_department_is_one_key(spark):
    cat, _ = A.department_scope(catalogue(spark, subject(department="KX"), subject(department="K")),
                                timetable(spark, event()), "KX")
    assert [r["department"] for r in cat.collect()] == ["KX"]


def test_teachers_sharing_a_subject_bring_it_once(spark):
    links = frame(spark, TEACHER_SUBJECTS, [
        {"teacher_id": 11, "department": "KX", "code": "ALG", "year": "2024"},
        {"teacher_id": 12, "department": "KX", "code": "ALG", "year": "2024"},
    ])
    events = timetable(spark, event(teacher_ids="11"), event(event_id=2, teacher_ids="13"),
                       event(event_id=3, teacher_ids="12, 11"))
    cat, tt = A.teacher_scope(catalogue(spark, subject()), events, links, [11, 12])
    assert cat.count() == 1
    assert sorted(r["event_id"] for r in tt.collect()) == [1, 3]


def test_programme_division_and_empty_branch(spark):
    branches = frame(spark, BRANCHES, [{"branch_id": 1, "programme_id": 7}, {"branch_id": 2, "programme_id": 7}])
    plan = frame(spark, BRANCH_SUBJECTS, [
        {"branch_id": 1, "department": "KX", "code": c, "year": "2024", "importance": "B"} for c in ("A", "B")
    ] + [
        {"branch_id": 2, "department": "KX", "code": c, "year": "2024", "importance": "B"} for c in ("B", "C")
    ])
    common = A.programme_common_subjects(branches, plan).collect()
    assert [(r["programme_id"], r["code"]) for r in common] == [(7, "B")]
    with_empty = branches.unionByName(frame(spark, BRANCHES, [{"branch_id": 3, "programme_id": 7}]))
    assert A.programme_common_subjects(with_empty, plan).count() == 0


def test_dispatch_rejects_empty_targets_and_unknown_kinds(spark):
    cat, tt = catalogue(spark, subject()), timetable(spark, event())
    with pytest.raises(ValueError):
        A.scope("department", [], cat, tt, year="2024")
    with pytest.raises(ValueError):
        A.scope("building", "X", cat, tt, year="2024")
    c2, t2 = A.scope("katedra", "KX", cat, tt, year="2024")
    assert c2.count() == 1 and t2.count() == 1
