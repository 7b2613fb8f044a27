"""Table schemas, the role table and the report registry.

Every table is read with an explicit ``StructType`` so that no scan infers
types and every text column stays text (codes keep leading zeros, loads and
ids stay as the feed sent them until they are parsed on purpose).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TIMETABLE_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", L), ("title", S), ("department", S), ("code", S), ("status", S),
    ("main_teacher_id", L), ("teacher_first_name", S), ("teacher_last_name", S),
    ("teacher_title_before", S), ("teacher_title_after", S), ("teacher_share", S),
    ("year", S), ("building", S), ("room", S), ("room_capacity", S), ("planned_size", S),
    ("enrolled", S), ("event_kind", S), ("event_type", S), ("semester", S), ("day", S),
    ("day_short", S), ("language", S), ("hour_from", S), ("hour_to", S),
    ("teaching_hours", S), ("time_from", S), ("time_to", S), ("week_from", S),
    ("week_to", S), ("week_kind", S), ("date_from", S), ("date_to", S),
    ("study_groups", S), ("event_origin", S), ("teacher_ids", S), ("teacher_names", S),
    ("teacher_names_shares", S), ("teacher_surnames", S), ("scheduler_note", S),
    ("referenced_id", S), ("cancelled", S), ("owner", S), ("source_feed", S),
    ("fetched_at", T.TimestampType()),
]
TIMETABLE = _struct(TIMETABLE_FIELDS)

CATALOGUE_FIELDS: list[tuple[str, T.DataType]] = [
    ("department", S), ("code", S), ("year", S), ("semester", S), ("title", S),
    ("long_title", S), ("guarantor_names", S), ("guarantor_shares", S),
    ("guarantor_ids", S), ("lecture_names", S), ("lecture_ids", S), ("lecture_load", S),
    ("lecture_unit", S), ("exercise_names", S), ("exercise_ids", S), ("exercise_load", S),
    ("exercise_unit", S), ("seminar_names", S), ("seminar_ids", S), ("seminar_load", S),
    ("seminar_unit", S), ("combined_form_hours", S), ("student_count", S),
    ("enrolled_a", S), ("enrolled_b", S), ("enrolled_c", S),
    ("fetched_at", T.TimestampType()),
]
CATALOGUE = _struct(CATALOGUE_FIELDS)

TEACHER_CODEBOOK = _struct([
    ("teacher_id", L), ("name", S), ("home_department", S), ("employed", S),
])

TEACHER_SUBJECTS = _struct([
    ("teacher_id", L), ("code", S), ("title", S), ("department", S), ("year", S),
    ("guarantor", S), ("guarantor_share", S), ("lecturer", S), ("lecturer_share", S),
    ("exercise", S), ("exercise_share", S), ("seminar", S), ("seminar_share", S),
    ("examiner", S),
])

WORKPLACES = _struct([
    ("workplace_code", S), ("workplace_type", S), ("parent_code", S), ("name", S),
    ("name_en", S), ("valid", S),
])

PROGRAMMES = _struct([
    ("programme_id", L), ("name", S), ("name_en", S), ("programme_type", S),
    ("study_form", S), ("faculty", S), ("programme_code", S), ("valid", S),
])

BRANCHES = _struct([
    ("branch_id", L), ("programme_id", L), ("branch_code", S), ("name", S),
])

BRANCH_SUBJECTS = _struct([
    ("branch_id", L), ("department", S), ("code", S), ("year", S), ("importance", S),
])

ACCREDITATION = _struct([
    ("department", S), ("code", S), ("year", S), ("title", S), ("guarantor_ids", S),
    ("lecture_ids", S), ("lecture_load", S), ("lecture_unit", S),
    ("exercise_ids", S), ("exercise_load", S), ("exercise_unit", S),
    ("seminar_ids", S), ("seminar_load", S), ("seminar_unit", S),
])

TABLES: dict[str, T.StructType] = {
    "timetable": TIMETABLE,
    "catalogue": CATALOGUE,
    "teacher_codebook": TEACHER_CODEBOOK,
    "teacher_subjects": TEACHER_SUBJECTS,
    "workplaces": WORKPLACES,
    "programmes": PROGRAMMES,
    "branches": BRANCHES,
    "branch_subjects": BRANCH_SUBJECTS,
    "accreditation": ACCREDITATION,
}

SUBJECT_KEY = ["department", "code", "year"]
ID_COLUMNS = ["guarantor_ids", "lecture_ids", "exercise_ids", "seminar_ids"]


@dataclass(frozen=True)
class Role:
    """One teaching role of a subject and the timetable event type that serves it."""

    name: str
    event_type: str
    missing_report: str
    unscheduled_report: str
    unlisted_report: str

    @property
    def ids(self) -> str:
        return f"{self.name}_ids"

    @property
    def names(self) -> str:
        return f"{self.name}_names"

    @property
    def load(self) -> str:
        return f"{self.name}_load"

    @property
    def unit(self) -> str:
        return f"{self.name}_unit"


# The three roles, their timetable event types ('Př' lecture, 'Cv' exercise,
# 'Se' seminar) and the report names the audit uses for each role's checks.
LECTURE = Role("lecture", "Př", "chybi_prednasejici", "prednasejici_bez_prednasek",
               "prednasky_bez_prednasejicich")
EXERCISE = Role("exercise", "Cv", "chybi_cvicici", "cvicici_bez_cviceni",
                "cviceni_bez_cvicich")
SEMINAR = Role("seminar", "Se", "chybi_seminarici", "seminarici_bez_seminare",
               "seminare_bez_seminaricich")
ROLES = (LECTURE, EXERCISE, SEMINAR)

WEEKLY_UNIT = "HOD/TYD"

# The thirteen audit reports, in the order the audit writes them.
NO_GUARANTOR = "bez_garanta"
SEVERAL_GUARANTORS = "vice_garantu"
GUARANTOR_NOT_TEACHING = "predmety_kde_garant_neuci"
GUARANTOR_NOT_LECTURING = "garant_neprednasi"
REPORTS = (
    NO_GUARANTOR,
    SEVERAL_GUARANTORS,
    LECTURE.missing_report,
    EXERCISE.missing_report,
    SEMINAR.missing_report,
    GUARANTOR_NOT_TEACHING,
    GUARANTOR_NOT_LECTURING,
    LECTURE.unscheduled_report,
    EXERCISE.unscheduled_report,
    SEMINAR.unscheduled_report,
    LECTURE.unlisted_report,
    EXERCISE.unlisted_report,
    SEMINAR.unlisted_report,
)
UNLISTED_REPORTS = tuple(r.unlisted_report for r in ROLES)
# Reports computed from active catalogue rows alone (no timetable join beyond activity).
ACTIVE_ROW_REPORTS = REPORTS[:7]
