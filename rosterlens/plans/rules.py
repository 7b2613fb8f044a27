"""The audit rules: declared staffing (the catalogue) against the timetable.

Rules over *active rows* look at one catalogue row at a time and never
shuffle beyond building the active rows.  Rules comparing rosters with the
timetable join the syllabus (one row per subject key) with per-subject
scheduled sets or with distinct assignments.  Roles are data: each rule
family is written once and parameterised by a :class:`Role`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import contains, has_load, members_not_in
from rosterlens.plans.inputs import AuditInputs, assignments
from rosterlens.schemas import (
    LECTURE,
    NO_GUARANTOR,
    ROLES,
    SEVERAL_GUARANTORS,
    GUARANTOR_NOT_LECTURING,
    GUARANTOR_NOT_TEACHING,
    SUBJECT_KEY,
    WEEKLY_UNIT,
    Role,
)

UNLISTED_KEY = [
    "department", "code", "teacher_id", "event_type", "year",
    "date_from", "date_to", "time_from", "time_to",
]


# ---------------------------------------------------------------- active-row rules

def no_guarantor(active: DataFrame) -> DataFrame:
    """Active rows without any parsed guarantor (report bez_garanta)."""
    return active.filter(F.col("guarantor_ids").isNull()).select(
        *SUBJECT_KEY, "semester", "title", "long_title", "guarantor_names", "guarantor_shares"
    )


def several_guarantors(active: DataFrame) -> DataFrame:
    """Active rows listing more than one guarantor, with the count (report vice_garantu).

    Null elements and repeated ids count, as the list length does.
    """
    return active.filter(F.size("guarantor_ids") > 1).select(
        *SUBJECT_KEY, "guarantor_ids", "guarantor_names",
        F.size("guarantor_ids").cast("int").alias("guarantor_count"),
    )


def missing_roster(active: DataFrame, role: Role) -> DataFrame:
    """Active rows whose role carries load (any unit) but whose roster is null."""
    return active.filter(has_load(role.load) & F.col(role.ids).isNull()).select(
        *SUBJECT_KEY, role.names, role.ids, role.load, role.unit
    )


def guarantor_not_teaching(active: DataFrame) -> DataFrame:
    """Guarantors on none of the three rosters, for rows with weekly teaching.

    Report predmety_kde_garant_neuci: one row per offending subject row; the
    offending guarantors are an in-row array filter, so there is no explode,
    regroup or join back.
    """
    weekly = F.lit(False)
    for r in ROLES:
        weekly = weekly | (has_load(r.load) & F.coalesce(F.col(r.unit) == WEEKLY_UNIT, F.lit(False)))
    offending = members_not_in("guarantor_ids", *[r.ids for r in ROLES])
    return (
        active.filter(weekly)
        .withColumn("offending_guarantor_ids", offending)
        .filter(F.size("offending_guarantor_ids") > 0)
        .select(
            "offending_guarantor_ids", *SUBJECT_KEY, *[r.ids for r in ROLES],
            *[c for r in ROLES for c in (r.load, r.unit)],
        )
    )


def guarantor_not_lecturing(active: DataFrame) -> DataFrame:
    """Guarantors missing from the lecture roster of rows with lecture load (report garant_neprednasi)."""
    offending = members_not_in("guarantor_ids", LECTURE.ids)
    return (
        active.filter(has_load(LECTURE.load))
        .withColumn("offending_guarantor_ids", offending)
        .filter(F.size("offending_guarantor_ids") > 0)
        .select("offending_guarantor_ids", *SUBJECT_KEY, LECTURE.ids, LECTURE.load)
    )


def role_conflict(active: DataFrame) -> DataFrame:
    """Seminar names equal to lecture or exercise names while seminars and lectures carry load."""
    sem = F.col("seminar_names")
    same = F.coalesce(sem == F.col("lecture_names"), F.lit(False)) | F.coalesce(
        sem == F.col("exercise_names"), F.lit(False)
    )
    cond = has_load("seminar_load") & has_load("lecture_load") & sem.isNotNull() & (sem != "") & same
    return active.filter(cond).select(
        *SUBJECT_KEY, "semester", "lecture_names", "exercise_names", "seminar_names"
    )


def guarantor_name_mismatch(active: DataFrame) -> DataFrame:
    """Guarantor names text differing from roster names texts (exact; a null never differs).

    Check ``any_role``: some role has load and the guarantor text differs
    from all three roster texts.  Check ``lecture``: lectures have load and
    the guarantor text differs from the lecturer text.
    """
    g = F.col("guarantor_names")

    def differs(c: str):
        return F.coalesce(g != F.col(c), F.lit(False))

    any_load = has_load("lecture_load") | has_load("exercise_load") | has_load("seminar_load")
    any_role = any_load & differs("lecture_names") & differs("exercise_names") & differs("seminar_names")
    lecture = has_load("lecture_load") & differs("lecture_names")
    checks = F.filter(
        F.array(F.when(any_role, F.lit("any_role")), F.when(lecture, F.lit("lecture"))),
        lambda x: x.isNotNull(),
    )
    return active.select(
        F.explode(checks).alias("check"), *SUBJECT_KEY, "semester", "guarantor_names", "lecture_names"
    )


def roster_member_with_zero_load(active: DataFrame) -> DataFrame:
    """Roster members of roles whose load reads as 0, one row per element (repeats kept)."""
    per_role = [
        active.filter(F.col(r.load) == 0).select(
            F.lit(r.name).alias("role"), *SUBJECT_KEY, "semester",
            F.explode(r.ids).alias("teacher_id"),
        )
        for r in ROLES
    ]
    out = per_role[0]
    for df in per_role[1:]:
        out = out.unionByName(df)
    return out.filter(F.col("teacher_id").isNotNull())


# ------------------------------------------------------- roster versus timetable

def unscheduled_members(
    syllabus: DataFrame, scheduled: DataFrame, names: DataFrame, role: Role,
    include_unscheduled: bool = False,
) -> DataFrame:
    """Roster members who teach no event of the role's type in that subject.

    ``scheduled`` holds (department, code, year, event_type, scheduled_ids).
    Without ``include_unscheduled`` a subject with no event of the type is
    skipped, as in the audit's default; a teacherless event still counts.
    """
    sets = scheduled.filter(F.col("event_type") == role.event_type).select(*SUBJECT_KEY, "scheduled_ids")
    how = "left" if include_unscheduled else "inner"
    joined = syllabus.select(*SUBJECT_KEY, role.names, role.ids).join(sets, SUBJECT_KEY, how)
    members = joined.select(
        *SUBJECT_KEY, role.names, role.ids,
        F.coalesce("scheduled_ids", F.array().cast("array<bigint>")).alias("scheduled_ids"),
        F.explode(role.ids).alias("teacher_id"),
    )
    missing = members.filter(
        F.col("teacher_id").isNotNull() & ~contains("scheduled_ids", "teacher_id")
    )
    return missing.join(names, "teacher_id", "left").select(
        *SUBJECT_KEY, role.names, role.ids, "scheduled_ids", "teacher_id", "teacher_name"
    )


def unlisted_assignments(timetable: DataFrame, event_types: list[str]) -> DataFrame:
    """Distinct (event key, teacher) assignments of the given types; one pass for all roles."""
    return (
        assignments(timetable.filter(F.col("event_type").isin(event_types)))
        .select(*UNLISTED_KEY)
        .distinct()
    )


def unlisted_teachers(
    timetable: DataFrame, syllabus: DataFrame, names: DataFrame, role: Role,
    strict_key: bool = False, distinct_assignments: DataFrame | None = None,
) -> DataFrame:
    """Distinct assignments of the role's type whose teacher is not on the matched roster.

    The match is on code and year, preferring the same department: it is a
    join on the full subject key plus an existence test of the code in the
    year, so a code shared by many departments never fans out.  An event
    whose code exists only in other departments is dropped unless
    ``strict_key``; one whose code exists nowhere is reported unmatched.
    A null roster contains nobody, and a teacherless event is reported.
    ``distinct_assignments`` may carry prebuilt assignments of several types.
    """
    if distinct_assignments is None:
        asg = unlisted_assignments(timetable, [role.event_type])
    else:
        asg = distinct_assignments.filter(F.col("event_type") == role.event_type)
    syl = syllabus.select(
        F.col("department").alias("syllabus_department"),
        F.col("code").alias("__syllabus_code"),
        F.col("year").alias("__syllabus_year"),
        "title", role.names, role.ids,
    )
    known_codes = syllabus.select("code", "year").distinct().withColumn("__code_known", F.lit(True))
    matched = asg.join(
        syl,
        (F.col("department") == F.col("syllabus_department"))
        & (F.col("code") == F.col("__syllabus_code"))
        & (F.col("year") == F.col("__syllabus_year")),
        "left",
    ).drop("__syllabus_code", "__syllabus_year")
    matched = matched.join(known_codes, ["code", "year"], "left")
    same_department = F.col("syllabus_department").isNotNull()
    code_unknown = F.col("__code_known").isNull()
    keep = same_department | code_unknown | F.lit(strict_key)
    offending = F.col("teacher_id").isNull() | ~contains(role.ids, "teacher_id")
    return matched.filter(keep & offending).join(names, "teacher_id", "left").select(
        *UNLISTED_KEY, "syllabus_department", "title", role.names, role.ids, "teacher_name"
    )


def idle_roster_teachers(syllabus: DataFrame, timetable: DataFrame, names: DataFrame,
                         dated_only: bool = False) -> DataFrame:
    """Roster members, per role, who appear in no timetable row at all.

    The busy set is reduced to distinct teacher ids before the anti join,
    so a teacher with many events costs one row.  ``dated_only`` counts only
    events with a start date as teaching.
    """
    busy = assignments(timetable, dated_only).select("teacher_id").filter(F.col("teacher_id").isNotNull()).distinct()
    stacked = None
    for r in ROLES:
        part = syllabus.select(
            F.lit(r.name).alias("role"), *SUBJECT_KEY, "title", F.explode(r.ids).alias("teacher_id")
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    members = stacked.filter(F.col("teacher_id").isNotNull())
    idle = members.join(busy, "teacher_id", "left_anti")
    return idle.join(names, "teacher_id", "left").select(
        "role", *SUBJECT_KEY, "title", "teacher_id", "teacher_name"
    )


# ------------------------------------------------------------------ rule registry

def rule_report(inputs: AuditInputs, report: str, include_unscheduled: bool = False,
                strict_key: bool = False) -> DataFrame:
    """The rows of one of the thirteen reports, by report name."""
    if report == NO_GUARANTOR:
        return no_guarantor(inputs.active)
    if report == SEVERAL_GUARANTORS:
        return several_guarantors(inputs.active)
    if report == GUARANTOR_NOT_TEACHING:
        return guarantor_not_teaching(inputs.active)
    if report == GUARANTOR_NOT_LECTURING:
        return guarantor_not_lecturing(inputs.active)
    for r in ROLES:
        if report == r.missing_report:
            return missing_roster(inputs.active, r)
        if report == r.unscheduled_report:
            return unscheduled_members(inputs.syllabus, inputs.scheduled, inputs.names, r,
                                       include_unscheduled)
        if report == r.unlisted_report:
            return unlisted_teachers(inputs.timetable, inputs.syllabus, inputs.names, r, strict_key,
                                     inputs.unlisted if inputs.shares_work else None)
    raise ValueError(f"unknown report {report!r}")


# ------------------------------------------------------- all rules in one pass

def _weekly_teaching():
    weekly = F.lit(False)
    for r in ROLES:
        weekly = weekly | (has_load(r.load) & F.coalesce(F.col(r.unit) == WEEKLY_UNIT, F.lit(False)))
    return weekly


def fired_active_rules(active: DataFrame) -> DataFrame:
    """The seven active-row rules evaluated together: one row per (active row, rule it trips).

    Columns: report, department, code, year, role, teacher_ids (the
    offending guarantors of the two guarantor rules, else null).  The input
    keeps its multiplicity, so counting rows per report gives report sizes.
    """
    no_ids = F.lit(None).cast("array<bigint>")
    no_role = F.lit(None).cast("string")

    def fired(cond, report, role, teachers):
        return F.when(cond, F.struct(F.lit(report).alias("report"), role.alias("role"),
                                     teachers.alias("teacher_ids")))

    off_teaching = members_not_in("guarantor_ids", *[r.ids for r in ROLES])
    off_lecturing = members_not_in("guarantor_ids", LECTURE.ids)
    checks = [
        fired(F.col("guarantor_ids").isNull(), NO_GUARANTOR, no_role, no_ids),
        fired(F.coalesce(F.size("guarantor_ids") > 1, F.lit(False)), SEVERAL_GUARANTORS, no_role, no_ids),
        *[fired(has_load(r.load) & F.col(r.ids).isNull(), r.missing_report, F.lit(r.name), no_ids) for r in ROLES],
        fired(_weekly_teaching() & F.coalesce(F.size(off_teaching) > 0, F.lit(False)), GUARANTOR_NOT_TEACHING,
              no_role, off_teaching),
        fired(has_load(LECTURE.load) & F.coalesce(F.size(off_lecturing) > 0, F.lit(False)),
              GUARANTOR_NOT_LECTURING, F.lit(LECTURE.name), off_lecturing),
    ]
    return active.select(
        *SUBJECT_KEY, F.inline(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    ).select("report", *SUBJECT_KEY, "role", "teacher_ids")


def stacked_roles(syllabus: DataFrame) -> DataFrame:
    """The syllabus with one row per role: (key, role, event_type, roster ids)."""
    parts = None
    for r in ROLES:
        part = syllabus.select(*SUBJECT_KEY, F.lit(r.name).alias("role"), F.lit(r.event_type).alias("event_type"),
                               F.lit(r.unscheduled_report).alias("report"), F.col(r.ids).alias("ids"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def unscheduled_all_roles(syllabus: DataFrame, scheduled: DataFrame) -> DataFrame:
    """The three unscheduled-roster rules together: one row per roster element missing from its scheduled set."""
    joined = stacked_roles(syllabus).join(scheduled, [*SUBJECT_KEY, "event_type"])
    members = joined.select("report", *SUBJECT_KEY, "role", "scheduled_ids", F.explode("ids").alias("teacher_id"))
    return members.filter(F.col("teacher_id").isNotNull() & ~contains("scheduled_ids", "teacher_id")).select(
        "report", *SUBJECT_KEY, "role", "teacher_id"
    )


def unlisted_all_roles(distinct_assignments: DataFrame, syllabus: DataFrame) -> DataFrame:
    """The three off-syllabus rules together: offending distinct assignments of all types, one syllabus join."""
    syl = syllabus.select(
        F.col("department").alias("syllabus_department"), F.col("code").alias("__syllabus_code"),
        F.col("year").alias("__syllabus_year"), *[r.ids for r in ROLES],
    )
    known_codes = syllabus.select("code", "year").distinct().withColumn("__code_known", F.lit(True))
    matched = distinct_assignments.join(
        syl,
        (F.col("department") == F.col("syllabus_department")) & (F.col("code") == F.col("__syllabus_code"))
        & (F.col("year") == F.col("__syllabus_year")),
        "left",
    ).join(known_codes, ["code", "year"], "left")
    roster = F.coalesce(*[F.when(F.col("event_type") == r.event_type, F.col(r.ids)) for r in ROLES])
    report = F.coalesce(*[F.when(F.col("event_type") == r.event_type, F.lit(r.unlisted_report)) for r in ROLES])
    role = F.coalesce(*[F.when(F.col("event_type") == r.event_type, F.lit(r.name)) for r in ROLES])
    keep = F.col("syllabus_department").isNotNull() | F.col("__code_known").isNull()
    offending = F.col("teacher_id").isNull() | ~contains(roster, "teacher_id")
    return matched.filter(keep & offending).select(
        report.alias("report"), *SUBJECT_KEY, role.alias("role"), "teacher_id"
    )
