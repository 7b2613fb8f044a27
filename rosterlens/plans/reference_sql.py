"""Reference SQL (DuckDB dialect) stating what the audit queries return.

Each constant is one self-contained query over views named after the
tables (``catalogue``, ``timetable``, ``teacher_codebook`` ...).  They are
written in explode-and-join form rather than with the array functions the
Spark plans use, so a test comparing the two checks the array logic
independently.  They exist for testing and are never executed by a job.
"""

from __future__ import annotations

from rosterlens.schemas import TIMETABLE_FIELDS, UNLISTED_REPORTS

# White space stripped from id tokens, as a regex class (same set as the jobs).
_WS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def int_text(x: str) -> str:
    """SQL reading one text value as an integer, null when it is not one."""
    return f"(CASE WHEN regexp_matches({_strip(x)}, '^[+-]?[0-9]+$') THEN TRY_CAST({_strip(x)} AS BIGINT) END)"


def id_list(col: str) -> str:
    """SQL parsing comma-separated id text into a list (null when no element is an integer)."""
    tokens = f"list_transform(string_split({col}, ','), lambda tok: {int_text('tok')})"
    return f"(CASE WHEN len(list_filter({tokens}, lambda v: v IS NOT NULL)) > 0 THEN {tokens} END)"


_CATALOGUE_TIE_ORDER = ", ".join(
    f"{c} NULLS FIRST" for c in [
        "fetched_at", "semester", "title", "long_title", "guarantor_names", "guarantor_shares",
        "guarantor_ids", "lecture_names", "lecture_ids", "lecture_load", "lecture_unit",
        "exercise_names", "exercise_ids", "exercise_load", "exercise_unit", "seminar_names",
        "seminar_ids", "seminar_load", "seminar_unit", "combined_form_hours", "student_count",
        "enrolled_a", "enrolled_b", "enrolled_c",
    ]
)

SYLLABUS_CTE = f"""
syllabus_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY department, code, year ORDER BY {_CATALOGUE_TIE_ORDER}) AS rn
    FROM catalogue
    WHERE department IS NOT NULL AND code IS NOT NULL AND year IS NOT NULL
  ) WHERE rn = 1
),
syllabus AS (
  SELECT * REPLACE (
    {id_list('guarantor_ids')} AS guarantor_ids,
    {id_list('lecture_ids')} AS lecture_ids,
    {id_list('exercise_ids')} AS exercise_ids,
    {id_list('seminar_ids')} AS seminar_ids)
  FROM syllabus_raw
)"""

ACTIVE_CTE = f"""
active_raw AS (
  SELECT DISTINCT c.* FROM catalogue c
  WHERE EXISTS (SELECT 1 FROM timetable t
                WHERE t.department = c.department AND t.code = c.code AND t.year = c.year)
),
active AS (
  SELECT * REPLACE (
    {id_list('guarantor_ids')} AS guarantor_ids,
    {id_list('lecture_ids')} AS lecture_ids,
    {id_list('exercise_ids')} AS exercise_ids,
    {id_list('seminar_ids')} AS seminar_ids,
    {int_text('lecture_load')} AS lecture_load,
    {int_text('exercise_load')} AS exercise_load,
    {int_text('seminar_load')} AS seminar_load)
  FROM active_raw
)"""

ASSIGNMENTS_CTE = f"""
assignments AS (
  SELECT event_id, department, code, year, event_type, date_from, date_to, time_from, time_to,
         UNNEST(coalesce(parsed, [NULL::BIGINT])) AS teacher_id
  FROM (SELECT *, {id_list('teacher_ids')} AS parsed FROM timetable)
)"""

ACTIVE_SUBJECTS_SQL = f"WITH {ACTIVE_CTE.strip()} SELECT * FROM active_raw"

SYLLABUS_SQL = f"""WITH {SYLLABUS_CTE.strip()}
SELECT department, code, year, title, lecture_names, lecture_ids, exercise_names, exercise_ids,
       seminar_names, seminar_ids FROM syllabus"""

TEACHER_ASSIGNMENTS_SQL = f"WITH {ASSIGNMENTS_CTE.strip()} SELECT * FROM assignments"

SCHEDULED_TEACHER_SETS_SQL = f"""WITH {ASSIGNMENTS_CTE.strip()}
SELECT department, code, year, event_type,
       coalesce(list_sort(list_distinct(list(teacher_id) FILTER (WHERE teacher_id IS NOT NULL))),
                []::BIGINT[]) AS scheduled_ids
FROM assignments GROUP BY department, code, year, event_type"""

SUBJECTS_WITHOUT_GUARANTOR_SQL = f"""WITH {ACTIVE_CTE.strip()}
SELECT department, code, year, semester, title, long_title, guarantor_names, guarantor_shares
FROM active WHERE guarantor_ids IS NULL"""

SUBJECTS_WITH_SEVERAL_GUARANTORS_SQL = f"""WITH {ACTIVE_CTE.strip()}
SELECT department, code, year, guarantor_ids, guarantor_names, CAST(len(guarantor_ids) AS INTEGER) AS guarantor_count
FROM active WHERE len(guarantor_ids) > 1"""


def _missing_roster_sql(role: str) -> str:
    return f"""WITH {ACTIVE_CTE.strip()}
SELECT department, code, year, {role}_names, {role}_ids, {role}_load, {role}_unit
FROM active WHERE {role}_load IS NOT NULL AND {role}_load <> 0 AND {role}_ids IS NULL"""


MISSING_LECTURER_SQL = _missing_roster_sql("lecture")
MISSING_EXERCISE_TEACHER_SQL = _missing_roster_sql("exercise")
MISSING_SEMINAR_LEADER_SQL = _missing_roster_sql("seminar")

# Offending guarantors are found by unnesting the guarantor list with its
# positions and testing each against the unnested rosters.
_ACTIVE_NUMBERED = """
numbered AS (SELECT row_number() OVER () AS row_no, * FROM active),
guarantors AS (
  SELECT row_no, pos, g FROM (
    SELECT row_no, UNNEST(guarantor_ids) AS g, UNNEST(generate_series(1, len(guarantor_ids))) AS pos
    FROM numbered)
  WHERE g IS NOT NULL
)"""

GUARANTOR_NOT_TEACHING_SQL = f"""WITH {ACTIVE_CTE.strip()}, {_ACTIVE_NUMBERED.strip()},
qualifying AS (
  SELECT * FROM numbered WHERE
    (lecture_load IS NOT NULL AND lecture_load <> 0 AND lecture_unit = 'HOD/TYD') OR
    (exercise_load IS NOT NULL AND exercise_load <> 0 AND exercise_unit = 'HOD/TYD') OR
    (seminar_load IS NOT NULL AND seminar_load <> 0 AND seminar_unit = 'HOD/TYD')
),
offenders AS (
  SELECT g.row_no, list(g.g ORDER BY g.pos) AS offending
  FROM guarantors g JOIN qualifying q ON q.row_no = g.row_no
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT UNNEST(q.lecture_ids) AS m UNION ALL SELECT UNNEST(q.exercise_ids)
                                   UNION ALL SELECT UNNEST(q.seminar_ids)) r WHERE r.m = g.g)
  GROUP BY g.row_no
)
SELECT o.offending AS offending_guarantor_ids, q.department, q.code, q.year, q.lecture_ids, q.exercise_ids,
       q.seminar_ids, q.lecture_load, q.lecture_unit, q.exercise_load, q.exercise_unit, q.seminar_load,
       q.seminar_unit
FROM offenders o JOIN qualifying q ON q.row_no = o.row_no"""

GUARANTOR_NOT_LECTURING_SQL = f"""WITH {ACTIVE_CTE.strip()}, {_ACTIVE_NUMBERED.strip()},
qualifying AS (SELECT * FROM numbered WHERE lecture_load IS NOT NULL AND lecture_load <> 0),
offenders AS (
  SELECT g.row_no, list(g.g ORDER BY g.pos) AS offending
  FROM guarantors g JOIN qualifying q ON q.row_no = g.row_no
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT UNNEST(q.lecture_ids) AS m) r WHERE r.m = g.g)
  GROUP BY g.row_no
)
SELECT o.offending AS offending_guarantor_ids, q.department, q.code, q.year, q.lecture_ids, q.lecture_load
FROM offenders o JOIN qualifying q ON q.row_no = o.row_no"""


def _unscheduled_sql(role: str, event_type: str, include_unscheduled: bool = False) -> str:
    has_events = "" if include_unscheduled else (
        "AND EXISTS (SELECT 1 FROM timetable t WHERE t.department = m.department AND t.code = m.code "
        f"AND t.year = m.year AND t.event_type = '{event_type}')"
    )
    return f"""WITH {SYLLABUS_CTE.strip()}, {ASSIGNMENTS_CTE.strip()},
typed AS (SELECT * FROM assignments WHERE event_type = '{event_type}'),
sets AS (
  SELECT department, code, year,
         list_sort(list_distinct(list(teacher_id) FILTER (WHERE teacher_id IS NOT NULL))) AS ids
  FROM typed GROUP BY department, code, year
),
members AS (
  SELECT department, code, year, {role}_names, {role}_ids, UNNEST({role}_ids) AS teacher_id FROM syllabus
)
SELECT m.department, m.code, m.year, m.{role}_names, m.{role}_ids,
       coalesce(s.ids, []::BIGINT[]) AS scheduled_ids, m.teacher_id, cb.name AS teacher_name
FROM members m
LEFT JOIN sets s ON s.department = m.department AND s.code = m.code AND s.year = m.year
LEFT JOIN teacher_codebook cb ON cb.teacher_id = m.teacher_id
WHERE m.teacher_id IS NOT NULL {has_events}
  AND NOT EXISTS (SELECT 1 FROM typed a WHERE a.department = m.department AND a.code = m.code
                  AND a.year = m.year AND a.teacher_id = m.teacher_id)"""


LECTURERS_WITHOUT_LECTURES_SQL = _unscheduled_sql("lecture", "Př")
EXERCISE_TEACHERS_WITHOUT_EXERCISES_SQL = _unscheduled_sql("exercise", "Cv")
SEMINAR_LEADERS_WITHOUT_SEMINARS_SQL = _unscheduled_sql("seminar", "Se")


def _unlisted_sql(role: str, event_type: str, strict_key: bool = False) -> str:
    keep = "TRUE" if strict_key else (
        "(s.department IS NOT NULL OR NOT EXISTS "
        "(SELECT 1 FROM syllabus s2 WHERE s2.code = a.code AND s2.year = a.year))"
    )
    return f"""WITH {SYLLABUS_CTE.strip()}, {ASSIGNMENTS_CTE.strip()},
typed AS (
  SELECT DISTINCT department, code, teacher_id, event_type, year, date_from, date_to, time_from, time_to
  FROM assignments WHERE event_type = '{event_type}'
)
SELECT a.department, a.code, a.teacher_id, a.event_type, a.year, a.date_from, a.date_to, a.time_from,
       a.time_to, s.department AS syllabus_department, s.title, s.{role}_names, s.{role}_ids,
       cb.name AS teacher_name
FROM typed a
LEFT JOIN syllabus s ON s.department = a.department AND s.code = a.code AND s.year = a.year
LEFT JOIN teacher_codebook cb ON cb.teacher_id = a.teacher_id
WHERE {keep}
  AND (a.teacher_id IS NULL OR NOT EXISTS (SELECT 1 FROM (SELECT UNNEST(s.{role}_ids) AS m) r
                                           WHERE r.m = a.teacher_id))"""


LECTURES_BY_UNLISTED_TEACHERS_SQL = _unlisted_sql("lecture", "Př")
EXERCISES_BY_UNLISTED_TEACHERS_SQL = _unlisted_sql("exercise", "Cv")
SEMINARS_BY_UNLISTED_TEACHERS_SQL = _unlisted_sql("seminar", "Se")

IDLE_ROSTER_TEACHERS_SQL = f"""WITH {SYLLABUS_CTE.strip()}, {ASSIGNMENTS_CTE.strip()},
members AS (
  SELECT 'lecture' AS role, department, code, year, title, UNNEST(lecture_ids) AS teacher_id FROM syllabus
  UNION ALL
  SELECT 'exercise', department, code, year, title, UNNEST(exercise_ids) FROM syllabus
  UNION ALL
  SELECT 'seminar', department, code, year, title, UNNEST(seminar_ids) FROM syllabus
)
SELECT m.role, m.department, m.code, m.year, m.title, m.teacher_id, cb.name AS teacher_name
FROM members m LEFT JOIN teacher_codebook cb ON cb.teacher_id = m.teacher_id
WHERE m.teacher_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM assignments a WHERE a.teacher_id = m.teacher_id)"""

ROLE_CONFLICT_SQL = f"""WITH {ACTIVE_CTE.strip()}
SELECT department, code, year, semester, lecture_names, exercise_names, seminar_names FROM active
WHERE seminar_load IS NOT NULL AND seminar_load <> 0 AND lecture_load IS NOT NULL AND lecture_load <> 0
  AND seminar_names IS NOT NULL AND seminar_names <> ''
  AND (seminar_names = lecture_names OR seminar_names = exercise_names)"""

GUARANTOR_NAME_MISMATCH_SQL = f"""WITH {ACTIVE_CTE.strip()},
flags AS (
  SELECT *,
    coalesce(lecture_load <> 0, FALSE) AS l_load,
    coalesce(exercise_load <> 0, FALSE) AS e_load,
    coalesce(seminar_load <> 0, FALSE) AS s_load,
    coalesce(guarantor_names <> lecture_names, FALSE) AS d_l,
    coalesce(guarantor_names <> exercise_names, FALSE) AS d_e,
    coalesce(guarantor_names <> seminar_names, FALSE) AS d_s
  FROM active
)
SELECT 'any_role' AS "check", department, code, year, semester, guarantor_names, lecture_names FROM flags
WHERE (l_load OR e_load OR s_load) AND d_l AND d_e AND d_s
UNION ALL
SELECT 'lecture', department, code, year, semester, guarantor_names, lecture_names FROM flags
WHERE l_load AND d_l"""

ROSTER_MEMBER_WITH_ZERO_LOAD_SQL = f"""WITH {ACTIVE_CTE.strip()},
members AS (
  SELECT 'lecture' AS role, department, code, year, semester, UNNEST(lecture_ids) AS teacher_id
  FROM active WHERE lecture_load = 0
  UNION ALL
  SELECT 'exercise', department, code, year, semester, UNNEST(exercise_ids) FROM active WHERE exercise_load = 0
  UNION ALL
  SELECT 'seminar', department, code, year, semester, UNNEST(seminar_ids) FROM active WHERE seminar_load = 0
)
SELECT * FROM members WHERE teacher_id IS NOT NULL"""

PROGRAMME_COMMON_SUBJECTS_SQL = """WITH
b AS (SELECT DISTINCT programme_id, branch_id FROM branches),
nb AS (SELECT programme_id, count(*) AS n, min(branch_id) AS lowest FROM b GROUP BY programme_id),
plan AS (SELECT branch_id, department, code, year FROM branch_subjects WHERE importance = 'B'),
presence AS (
  SELECT b.programme_id, p.year, p.code, count(DISTINCT p.branch_id) AS present
  FROM plan p JOIN b ON b.branch_id = p.branch_id GROUP BY 1, 2, 3
)
SELECT DISTINCT nb.programme_id, p.year, p.department, p.code
FROM plan p JOIN nb ON nb.lowest = p.branch_id
JOIN presence pr ON pr.programme_id = nb.programme_id AND pr.year = p.year AND pr.code = p.code
WHERE pr.present = nb.n"""

FACULTY_DEPARTMENTS_SQL = """SELECT DISTINCT workplace_code FROM workplaces
WHERE workplace_type = 'K' AND parent_code IN ('FPV', 'FEK', 'FHS')"""


# ------------------------------------------------------------ profiling

def _columns(fields) -> list[str]:
    return [n for n, _ in fields]


def _null_profile_sql() -> str:
    from rosterlens.schemas import CATALOGUE_FIELDS, TIMETABLE_FIELDS

    parts = []
    for table, fields in (("catalogue", CATALOGUE_FIELDS), ("timetable", TIMETABLE_FIELDS)):
        for c in _columns(fields):
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) - count({c}) AS null_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

EVENT_TYPES_IN_USE_SQL = "SELECT event_type, count(*) AS rows FROM timetable GROUP BY event_type"

ACADEMIC_YEAR_OF_FETCH_SQL = """SELECT CAST(year(fetched_at AT TIME ZONE 'UTC') - CASE WHEN month(fetched_at AT TIME ZONE 'UTC') < 8
       THEN 1 ELSE 0 END AS INTEGER) AS academic_year, count(*) AS rows
FROM timetable GROUP BY 1"""

ORPHAN_EVENTS_SQL = """WITH keys AS (SELECT department, code, year, count(*) AS rows FROM timetable GROUP BY 1, 2, 3),
missing AS (
  SELECT * FROM keys k WHERE NOT EXISTS (SELECT 1 FROM catalogue c
    WHERE c.department = k.department AND c.code = k.code AND c.year = k.year)
),
elsewhere AS (
  SELECT code, year, list_sort(list(DISTINCT department)) AS deps FROM catalogue
  WHERE department IS NOT NULL GROUP BY code, year
)
SELECT m.department, m.code, m.year,
       CASE WHEN e.deps IS NULL THEN 'unknown_code' ELSE 'other_department' END AS kind,
       coalesce(e.deps, []::VARCHAR[]) AS other_departments, m.rows
FROM missing m LEFT JOIN elsewhere e ON e.code = m.code AND e.year = m.year"""

CROSS_DEPARTMENT_CODES_SQL = """SELECT code, year, list_sort(list(DISTINCT department)) AS departments,
       CAST(count(DISTINCT department) AS INTEGER) AS department_count
FROM catalogue WHERE department IS NOT NULL GROUP BY code, year HAVING count(DISTINCT department) >= 2"""


def _repeated_keys_sql() -> str:
    from rosterlens.schemas import CATALOGUE_FIELDS

    rest = [c for c in _columns(CATALOGUE_FIELDS) if c not in ("department", "code", "year")]
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in rest
    )
    return f"""SELECT department, code, year, count(*) AS versions,
       list_filter([{flags}], lambda x: x IS NOT NULL) AS differing_columns
FROM (SELECT DISTINCT * FROM catalogue) GROUP BY department, code, year HAVING count(*) >= 2"""


REPEATED_CATALOGUE_KEYS_SQL = _repeated_keys_sql()

CODEBOOK_COVERAGE_GAPS_SQL = f"""WITH
cat AS (SELECT row_number() OVER () AS r, {id_list('guarantor_ids')} AS a, {id_list('lecture_ids')} AS b,
               {id_list('exercise_ids')} AS c, {id_list('seminar_ids')} AS d FROM catalogue),
cat_ids AS (
  SELECT r, UNNEST(a) AS t FROM cat UNION SELECT r, UNNEST(b) FROM cat
  UNION SELECT r, UNNEST(c) FROM cat UNION SELECT r, UNNEST(d) FROM cat
),
tt AS (SELECT row_number() OVER () AS r, {id_list('teacher_ids')} AS a, main_teacher_id FROM timetable),
tt_ids AS (SELECT r, UNNEST(a) AS t FROM tt UNION SELECT r, main_teacher_id FROM tt),
cat_counts AS (SELECT t AS teacher_id, count(*) AS n FROM cat_ids WHERE t IS NOT NULL GROUP BY t),
tt_counts AS (SELECT t AS teacher_id, count(*) AS n FROM tt_ids WHERE t IS NOT NULL GROUP BY t),
used AS (SELECT teacher_id FROM cat_counts UNION SELECT teacher_id FROM tt_counts)
SELECT u.teacher_id, coalesce(c.n, 0) AS catalogue_rows, coalesce(t.n, 0) AS timetable_rows
FROM used u LEFT JOIN cat_counts c USING (teacher_id) LEFT JOIN tt_counts t USING (teacher_id)
WHERE u.teacher_id NOT IN (SELECT teacher_id FROM teacher_codebook WHERE teacher_id IS NOT NULL)"""

FEED_QUALITY_REPORT_SQL = f"""WITH
tt AS (SELECT *, {id_list('teacher_ids')} AS ids FROM timetable),
tt_flags AS (
  SELECT coalesce(list_bool_or(list_transform(ids, lambda v: v IS NULL)), FALSE) AS bad,
         ids IS NULL AS no_teacher,
         EXISTS (SELECT 1 FROM (SELECT UNNEST(ids) AS v) x WHERE x.v IS NOT NULL
                 AND x.v NOT IN (SELECT teacher_id FROM teacher_codebook WHERE teacher_id IS NOT NULL)) AS unknown,
         NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.department = tt.department AND c.code = tt.code
                     AND c.year = tt.year) AS no_subject,
         (date_from IS NULL OR date_from = '') AS undated
  FROM tt
),
cat AS (
  SELECT {id_list('guarantor_ids')} AS g, {id_list('lecture_ids')} AS l, {id_list('exercise_ids')} AS e,
         {id_list('seminar_ids')} AS s, lecture_load, exercise_load, seminar_load,
         {int_text('lecture_load')} AS ll, {int_text('exercise_load')} AS el, {int_text('seminar_load')} AS sl
  FROM catalogue
),
cat_flags AS (
  SELECT coalesce(list_bool_or(list_transform(g, lambda v: v IS NULL)), FALSE)
      OR coalesce(list_bool_or(list_transform(l, lambda v: v IS NULL)), FALSE)
      OR coalesce(list_bool_or(list_transform(e, lambda v: v IS NULL)), FALSE)
      OR coalesce(list_bool_or(list_transform(s, lambda v: v IS NULL)), FALSE) AS bad,
         (lecture_load IS NOT NULL AND ll IS NULL) OR (exercise_load IS NOT NULL AND el IS NULL)
      OR (seminar_load IS NOT NULL AND sl IS NULL) AS bad_load,
         (coalesce(ll <> 0, FALSE) AND l IS NULL) OR (coalesce(el <> 0, FALSE) AND e IS NULL)
      OR (coalesce(sl <> 0, FALSE) AND s IS NULL) AS without_roster
  FROM cat
)
SELECT 'timetable' AS table_name, 'bad_id_token' AS problem, count(*) FILTER (WHERE bad) AS rows FROM tt_flags
UNION ALL SELECT 'timetable', 'no_teacher', count(*) FILTER (WHERE no_teacher) FROM tt_flags
UNION ALL SELECT 'timetable', 'unknown_teacher', count(*) FILTER (WHERE unknown) FROM tt_flags
UNION ALL SELECT 'timetable', 'no_subject', count(*) FILTER (WHERE no_subject) FROM tt_flags
UNION ALL SELECT 'timetable', 'undated', count(*) FILTER (WHERE undated) FROM tt_flags
UNION ALL SELECT 'catalogue', 'bad_id_token', count(*) FILTER (WHERE bad) FROM cat_flags
UNION ALL SELECT 'catalogue', 'bad_load', count(*) FILTER (WHERE bad_load) FROM cat_flags
UNION ALL SELECT 'catalogue', 'load_without_roster', count(*) FILTER (WHERE without_roster) FROM cat_flags"""


# ------------------------------------------------------- normalise and land

def _normalise_timetable_sql() -> str:
    from rosterlens.schemas import TIMETABLE_FIELDS

    cols = [c for c in _columns(TIMETABLE_FIELDS) if c != "semester"]
    select = ", ".join(f"{id_list('teacher_ids')} AS teacher_ids" if c == "teacher_ids" else c for c in cols)
    return f"SELECT {select}, department || '/' || code AS subject_key FROM timetable"


NORMALISE_TIMETABLE_SQL = _normalise_timetable_sql()

PARSE_ID_LISTS_SQL = f"""SELECT raw_text, {id_list('raw_text')} AS ids
FROM (SELECT DISTINCT teacher_ids AS raw_text FROM timetable WHERE teacher_ids IS NOT NULL)"""

VOLATILE_COLUMN_DEDUPE_SQL = """SELECT * EXCLUDE (student_count, enrolled_a, enrolled_b, enrolled_c)
FROM (SELECT DISTINCT * EXCLUDE (semester, fetched_at) FROM catalogue)"""

UNIQUE_CODE_SUBJECTS_SQL = """SELECT c.* FROM catalogue c
JOIN (SELECT code, year FROM catalogue GROUP BY code, year HAVING count(*) = 1) u
  ON u.code = c.code AND u.year = c.year"""

MERGE_TIMETABLE_REFETCH_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC NULLS LAST,
         (source_feed = 'department') DESC NULLS LAST) AS rn FROM timetable
) WHERE rn = 1"""

MERGE_CATALOGUE_REFETCH_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY department, code, year, semester ORDER BY fetched_at DESC NULLS LAST,
    title NULLS FIRST, long_title NULLS FIRST, guarantor_names NULLS FIRST, guarantor_shares NULLS FIRST,
    guarantor_ids NULLS FIRST, lecture_names NULLS FIRST, lecture_ids NULLS FIRST, lecture_load NULLS FIRST,
    lecture_unit NULLS FIRST, exercise_names NULLS FIRST, exercise_ids NULLS FIRST, exercise_load NULLS FIRST,
    exercise_unit NULLS FIRST, seminar_names NULLS FIRST, seminar_ids NULLS FIRST, seminar_load NULLS FIRST,
    seminar_unit NULLS FIRST, combined_form_hours NULLS FIRST, student_count NULLS FIRST,
    enrolled_a NULLS FIRST, enrolled_b NULLS FIRST, enrolled_c NULLS FIRST) AS rn
  FROM catalogue
  WHERE department IS NOT NULL AND code IS NOT NULL AND year IS NOT NULL AND semester IS NOT NULL
) WHERE rn = 1"""

ROSTER_WITH_NAMES_SQL = f"""WITH {SYLLABUS_CTE.strip()},
roles AS (
  SELECT department, code, year, title, 'lecture' AS role, lecture_ids AS ids, lecture_names AS names FROM syllabus
  UNION ALL SELECT department, code, year, title, 'exercise', exercise_ids, exercise_names FROM syllabus
  UNION ALL SELECT department, code, year, title, 'seminar', seminar_ids, seminar_names FROM syllabus
),
named AS (
  SELECT *, coalesce(ids, []::BIGINT[]) AS id_list,
         list_transform(coalesce(regexp_extract_all(names, '''([^'']*)''', 1), []::VARCHAR[]),
                        lambda n: regexp_replace(n, '^([^,]*),', '\\1')) AS name_list
  FROM roles
)
SELECT department, code, year, title, role, CAST(p AS INTEGER) AS position, id_list[p] AS teacher_id,
       name_list[p] AS name
FROM (SELECT *, UNNEST(generate_series(1, greatest(len(id_list), len(name_list)))) AS p FROM named
      WHERE greatest(len(id_list), len(name_list)) > 0)"""

TEACHER_DIRECTORY_SQL = "SELECT teacher_id, name, name || ' (' || CAST(teacher_id AS VARCHAR) || ')' AS label FROM teacher_codebook"

PROGRAMME_SEARCH_SQL = """SELECT programme_id,
  CASE WHEN name_en IS NOT NULL AND length(name_en) > 0 THEN name_en ELSE name END || ' - ' ||
  substring(programme_type, 1, 1) || ',' || substring(study_form, 1, 1) || ',' || faculty || ',' || programme_code AS label
FROM programmes"""

WORKPLACE_LIST_SQL = "SELECT DISTINCT workplace_code FROM workplaces WHERE workplace_type = 'K'"


# ------------------------------------------------------------ analytics

TEACHER_SUBJECT_TYPE_MATRIX_SQL = f"""WITH x AS (
  SELECT event_id, department, code, year, event_type, UNNEST({id_list('teacher_ids')}) AS teacher_id FROM timetable
)
SELECT teacher_id, department, code, year, event_type, count(DISTINCT event_id) AS events, count(*) AS rows
FROM x WHERE teacher_id IS NOT NULL GROUP BY teacher_id, department, code, year, event_type"""

GUARANTOR_AMONG_SCHEDULED_SQL = f"""WITH {SYLLABUS_CTE.strip()},
g AS (SELECT department, code, year, list_filter(guarantor_ids, lambda v: v IS NOT NULL) AS guarantor_ids
      FROM syllabus WHERE len(list_filter(guarantor_ids, lambda v: v IS NOT NULL)) > 0),
x AS (SELECT department, code, year, UNNEST(coalesce({id_list('teacher_ids')}, [NULL::BIGINT])) AS t FROM timetable),
s AS (SELECT department, code, year,
             coalesce(list_sort(list(DISTINCT t) FILTER (WHERE t IS NOT NULL)), []::BIGINT[]) AS scheduled_ids
      FROM x GROUP BY 1, 2, 3)
SELECT g.department, g.code, g.year, g.guarantor_ids, s.scheduled_ids
FROM g JOIN s ON s.department = g.department AND s.code = g.code AND s.year = g.year
WHERE NOT EXISTS (SELECT 1 FROM (SELECT UNNEST(g.guarantor_ids) AS v) u
                  WHERE EXISTS (SELECT 1 FROM x WHERE x.department = g.department AND x.code = g.code
                                AND x.year = g.year AND x.t = u.v))"""

TEACHER_WORKLOAD_SUMMARY_SQL = f"""WITH {SYLLABUS_CTE.strip()},
declared AS (
  SELECT teacher_id, year, count(DISTINCT (department, code)) AS declared_subjects FROM (
    SELECT department, code, year, UNNEST(lecture_ids) AS teacher_id FROM syllabus
    UNION ALL SELECT department, code, year, UNNEST(exercise_ids) FROM syllabus
    UNION ALL SELECT department, code, year, UNNEST(seminar_ids) FROM syllabus
  ) WHERE teacher_id IS NOT NULL GROUP BY teacher_id, year
),
ev AS (
  SELECT teacher_id, year,
         count(DISTINCT event_id) FILTER (WHERE event_type = 'Př') AS lectures,
         count(DISTINCT event_id) FILTER (WHERE event_type = 'Cv') AS exercises,
         count(DISTINCT event_id) FILTER (WHERE event_type = 'Se') AS seminars
  FROM (SELECT event_id, year, event_type, UNNEST({id_list('teacher_ids')}) AS teacher_id FROM timetable
        WHERE event_type IN ('Př', 'Cv', 'Se'))
  WHERE teacher_id IS NOT NULL GROUP BY teacher_id, year
)
SELECT coalesce(d.teacher_id, e.teacher_id) AS teacher_id, coalesce(d.year, e.year) AS year, cb.name AS teacher_name,
       coalesce(d.declared_subjects, 0) AS declared_subjects, coalesce(e.lectures, 0) AS lectures,
       coalesce(e.exercises, 0) AS exercises, coalesce(e.seminars, 0) AS seminars
FROM declared d FULL JOIN ev e ON e.teacher_id = d.teacher_id AND e.year = d.year
LEFT JOIN teacher_codebook cb ON cb.teacher_id = coalesce(d.teacher_id, e.teacher_id)"""


# ------------------------------------------------- findings over all reports

def _report_sqls() -> list[tuple[str, str, str | None]]:
    """(report name, report SQL, role) for the thirteen reports at default options."""
    return [
        ("bez_garanta", SUBJECTS_WITHOUT_GUARANTOR_SQL, None),
        ("vice_garantu", SUBJECTS_WITH_SEVERAL_GUARANTORS_SQL, None),
        ("chybi_prednasejici", MISSING_LECTURER_SQL, "lecture"),
        ("chybi_cvicici", MISSING_EXERCISE_TEACHER_SQL, "exercise"),
        ("chybi_seminarici", MISSING_SEMINAR_LEADER_SQL, "seminar"),
        ("predmety_kde_garant_neuci", GUARANTOR_NOT_TEACHING_SQL, None),
        ("garant_neprednasi", GUARANTOR_NOT_LECTURING_SQL, "lecture"),
        ("prednasejici_bez_prednasek", LECTURERS_WITHOUT_LECTURES_SQL, "lecture"),
        ("cvicici_bez_cviceni", EXERCISE_TEACHERS_WITHOUT_EXERCISES_SQL, "exercise"),
        ("seminarici_bez_seminare", SEMINAR_LEADERS_WITHOUT_SEMINARS_SQL, "seminar"),
        ("prednasky_bez_prednasejicich", LECTURES_BY_UNLISTED_TEACHERS_SQL, "lecture"),
        ("cviceni_bez_cvicich", EXERCISES_BY_UNLISTED_TEACHERS_SQL, "exercise"),
        ("seminare_bez_seminaricich", SEMINARS_BY_UNLISTED_TEACHERS_SQL, "seminar"),
    ]


# Reports naming one teacher per row (roster versus timetable).
_TEACHER_REPORTS = {
    "prednasejici_bez_prednasek", "cvicici_bez_cviceni", "seminarici_bez_seminare",
    "prednasky_bez_prednasejicich", "cviceni_bez_cvicich", "seminare_bez_seminaricich",
}


def _findings_sql(reports: set[str] | None = None) -> str:
    parts = []
    for name, sql, role in _report_sqls():
        if reports is not None and name not in reports:
            continue
        role_sql = f"'{role}'" if role else "NULL::VARCHAR"
        if name in ("predmety_kde_garant_neuci", "garant_neprednasi"):
            teacher = "UNNEST(offending_guarantor_ids)"
        elif name in _TEACHER_REPORTS:
            teacher = "teacher_id"
        else:
            teacher = "NULL::BIGINT"
        parts.append(f"SELECT '{name}' AS rule, department, code, year, {role_sql} AS role, "
                     f"{teacher} AS teacher_id FROM ({sql}) AS r_{name}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


FINDINGS_TABLE_SQL = _findings_sql()

FINDING_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql}) AS r_{name}" for name, sql, _ in _report_sqls()]
    + [f"SELECT 'active_subjects', count(*) FROM ({ACTIVE_SUBJECTS_SQL}) AS a",
       "SELECT 'catalogue_rows', count(*) FROM (SELECT DISTINCT * FROM catalogue) AS c"]
)

_CLEAN_RULES = {n for n, _, _ in _report_sqls()} - {"predmety_kde_garant_neuci", "garant_neprednasi"}

CLEAN_SUBJECTS_SQL = f"""WITH {SYLLABUS_CTE.strip()},
flagged AS (SELECT DISTINCT department, code, year FROM ({_findings_sql(_CLEAN_RULES)}) AS f)
SELECT s.department, s.code, s.year, s.title FROM syllabus s
WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.department = s.department AND f.code = s.code
                  AND f.year = s.year)"""

TEACHER_FINDINGS_DIGEST_SQL = f"""SELECT f.teacher_id, f.rule, cb.name AS teacher_name, count(*) AS findings
FROM ({FINDINGS_TABLE_SQL}) AS f LEFT JOIN teacher_codebook cb ON cb.teacher_id = f.teacher_id
WHERE f.teacher_id IS NOT NULL GROUP BY f.teacher_id, f.rule, cb.name"""


# ----------------------------------------------------------- audits and scopes

def _scoped(sql: str, catalogue_where: str, timetable_where: str) -> str:
    """Run ``sql`` over catalogue and timetable restricted by the given conditions."""
    return (f"WITH catalogue AS (SELECT * FROM main.catalogue WHERE {catalogue_where}), "
            f"timetable AS (SELECT * FROM main.timetable WHERE {timetable_where}) "
            f"SELECT * FROM ({sql}) AS scoped")


def _audit_counts_sql(reports: list[str] | None = None) -> str:
    chosen = [(n, s) for n, s, _ in _report_sqls() if reports is None or n in reports]
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS report, count(*) AS rows FROM ({s}) AS r_{n}" for n, s in chosen)


FULL_AUDIT_SQL = _audit_counts_sql()
AUDIT_SELECTED_RULES_SQL = _audit_counts_sql(["bez_garanta", "chybi_cvicici", "garant_neprednasi",
                                              "cviceni_bez_cvicich"])
DEPARTMENT_SCOPE_AUDIT_SQL = _scoped(FULL_AUDIT_SQL, "department IN ('KVP')", "department IN ('KVP')")

_FACULTY_DEPARTMENTS = ("department IN (SELECT workplace_code FROM workplaces WHERE workplace_type = 'K' "
                        "AND parent_code IN ('FPV', 'FEK', 'FHS'))")
FACULTY_SCOPE_AUDIT_SQL = _scoped(FULL_AUDIT_SQL, _FACULTY_DEPARTMENTS, _FACULTY_DEPARTMENTS)

TEACHER_SCOPE_AUDIT_SQL = _scoped(
    FULL_AUDIT_SQL,
    "EXISTS (SELECT 1 FROM teacher_subjects ts WHERE ts.teacher_id IN (1007, 100041, 100092) "
    "AND ts.department = main.catalogue.department AND ts.code = main.catalogue.code "
    "AND ts.year = main.catalogue.year)",
    f"len(list_filter(coalesce({id_list('teacher_ids')}, []::BIGINT[]), "
    "lambda v: v IN (1007, 100041, 100092))) > 0",
)

_PROGRAMME_COMMON = (f"(SELECT * FROM ({PROGRAMME_COMMON_SUBJECTS_SQL}) AS pc "
                     "WHERE pc.programme_id IN (1000, 1001, 1002) AND pc.year = '2024')")
PROGRAMME_SCOPE_AUDIT_SQL = _scoped(
    FULL_AUDIT_SQL,
    f"year = '2024' AND (department, code) IN (SELECT (department, code) FROM {_PROGRAMME_COMMON})",
    "year = '2024' AND department IN (SELECT c.department FROM main.catalogue c WHERE c.year = '2024' AND "
    f"(c.department, c.code) IN (SELECT (department, code) FROM {_PROGRAMME_COMMON})) "
    f"AND code IN (SELECT code FROM {_PROGRAMME_COMMON})",
)

DEPARTMENT_SCORECARD_SQL = f"""WITH
report_rows AS (
  {" UNION ALL ".join(f"SELECT '{n}' AS report, department, year FROM ({s}) AS r_{n}" for n, s, _ in _report_sqls())}
),
per_report AS (SELECT department, year, report, count(*) AS rows FROM report_rows GROUP BY 1, 2, 3),
subjects AS (SELECT department, year, count(*) AS subjects FROM (SELECT DISTINCT department, code, year FROM catalogue)
             GROUP BY 1, 2),
clean AS (SELECT department, year, count(*) AS clean FROM ({CLEAN_SUBJECTS_SQL}) AS c GROUP BY 1, 2),
grid AS (
  {" UNION ALL ".join(f"SELECT department, year, subjects, '{n}' AS report FROM subjects" for n, _, _ in _report_sqls())}
)
SELECT s.department, s.year, s.report, coalesce(p.rows, 0) AS rows, s.subjects, coalesce(c.clean, 0) AS clean,
       CAST(coalesce(c.clean, 0) AS DOUBLE) / s.subjects AS clean_share
FROM grid s
LEFT JOIN per_report p ON p.department IS NOT DISTINCT FROM s.department AND p.year IS NOT DISTINCT FROM s.year
  AND p.report = s.report
LEFT JOIN clean c ON c.department IS NOT DISTINCT FROM s.department AND c.year IS NOT DISTINCT FROM s.year"""


# ------------------------------------------------------------ exports

REPORT_PREVIEW_SQL = f"""SELECT * FROM ({MISSING_EXERCISE_TEACHER_SQL}) AS r
ORDER BY department NULLS FIRST, code NULLS FIRST, year NULLS FIRST, exercise_names NULLS FIRST,
         CAST(exercise_ids AS VARCHAR) NULLS FIRST, CAST(exercise_load AS VARCHAR) NULLS FIRST,
         exercise_unit NULLS FIRST
LIMIT 5"""


def _list_text(col: str) -> str:
    return f"array_to_string(list_transform({col}, lambda x: coalesce(CAST(x AS VARCHAR), '')), ',')"


FLATTEN_FOR_EXPORT_SQL = f"""SELECT {_list_text('offending_guarantor_ids')} AS offending_guarantor_ids, department, code,
       year, {_list_text('lecture_ids')} AS lecture_ids, lecture_load
FROM ({GUARANTOR_NOT_LECTURING_SQL}) AS r"""


def _normalise_catalogue_sql() -> str:
    from rosterlens.schemas import CATALOGUE_FIELDS

    cols = []
    for c in _columns(CATALOGUE_FIELDS):
        if c in ("guarantor_ids", "lecture_ids", "exercise_ids", "seminar_ids", "combined_form_hours"):
            cols.append(f"{id_list('c.' + c)} AS {c}")
        elif c.endswith("_load"):
            cols.append(f"{c[0]}l.v AS {c}")
        else:
            cols.append(f"c.{c}")
    lateral = "".join(
        f", LATERAL (SELECT UNNEST(coalesce({id_list('c.' + r + '_load')}, [NULL::BIGINT])) AS v) AS {r[0]}l"
        for r in ("lecture", "exercise", "seminar")
    )
    return f"SELECT {', '.join(cols)}, c.department || '/' || c.code AS subject_key FROM catalogue c{lateral}"


NORMALISE_CATALOGUE_SQL = _normalise_catalogue_sql()

LAND_SNAPSHOT_TABLES_SQL = """SELECT 'catalogue' AS table_name, year, department, count(*) AS rows
FROM catalogue GROUP BY year, department
UNION ALL
SELECT 'timetable', year, department, count(*) FROM timetable GROUP BY year, department"""

WRITE_REPORT_SET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS report, '{n}_audit.csv' AS path, count(*) AS rows FROM ({s}) AS r_{n}"
    for n, s, _ in _report_sqls()
)

EXPORT_REPORTS_XLSX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS report, department, count(*) AS rows FROM ({s}) AS r_{n} GROUP BY department"
    for n, s, _ in _report_sqls()
)


def _export_csv_sql() -> str:
    from rosterlens.reports.writers import unencodable_pattern

    bad = unencodable_pattern("windows-1250")
    parts = []
    for n, s, _ in _report_sqls():
        parts.append(
            f"SELECT '{n}' AS report, count(*) AS rows, "
            f"NOT coalesce(bool_or(regexp_matches(CAST(r_{n} AS VARCHAR), '{bad}')), FALSE) "
            f"AS written FROM ({s}) AS r_{n}"
        )
    return "\nUNION ALL\n".join(parts)


EXPORT_REPORTS_CSV_SQL = _export_csv_sql()


# ------------------------------------------------------------ streams (final state)

STREAMING_TIMETABLE_UPSERT_SQL = MERGE_TIMETABLE_REFETCH_SQL

STREAMING_UNLISTED_TEACHER_ALERTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS report, department, code, teacher_id, event_type, year, date_from, date_to, time_from, "
    f"time_to, syllabus_department, teacher_name FROM ({s}) AS r_{n}"
    for n, s in (("prednasky_bez_prednasejicich", LECTURES_BY_UNLISTED_TEACHERS_SQL),
                 ("cviceni_bez_cvicich", EXERCISES_BY_UNLISTED_TEACHERS_SQL),
                 ("seminare_bez_seminaricich", SEMINARS_BY_UNLISTED_TEACHERS_SQL))
)

STREAMING_DEPARTMENT_EVENT_COUNTS_SQL = f"""SELECT department, year, event_type, count(*) AS events
FROM ({MERGE_TIMETABLE_REFETCH_SQL}) AS cur
WHERE cancelled IS DISTINCT FROM 'A'
GROUP BY department, year, event_type"""


# ------------------------------------------------------------ revisions and records

def _set_sql(col: str) -> str:
    return (f"array_to_string(list_sort(list_distinct(list_filter(coalesce({col}, []::BIGINT[]), "
            f"lambda v: v IS NOT NULL))), ',')")


_REVISION_VALUES = f"""values_ AS (
  SELECT department, code, year, TRY_CAST(year AS BIGINT) AS y, title AS v_title,
         {_set_sql('guarantor_ids')} AS v_guarantor_ids, {_set_sql('lecture_ids')} AS v_lecture_ids,
         {_set_sql('exercise_ids')} AS v_exercise_ids, {_set_sql('seminar_ids')} AS v_seminar_ids,
         CAST({int_text('lecture_load')} AS VARCHAR) AS v_lecture_load,
         CAST({int_text('exercise_load')} AS VARCHAR) AS v_exercise_load,
         CAST({int_text('seminar_load')} AS VARCHAR) AS v_seminar_load
  FROM syllabus WHERE regexp_matches(year, '^[+-]?[0-9]+$')
)"""

_REVISION_FIELDS = ("title", "guarantor_ids", "lecture_ids", "exercise_ids", "seminar_ids",
                    "lecture_load", "exercise_load", "seminar_load")

YEAR_ON_YEAR_REVISIONS_SQL = f"""WITH {SYLLABUS_CTE.strip()}, {_REVISION_VALUES},
years AS (SELECT DISTINCT y, year FROM values_),
pairs AS (SELECT a.y AS y0, a.year AS from_year, b.year AS to_year FROM years a JOIN years b ON b.y = a.y + 1),
old AS (SELECT v.*, p.from_year, p.to_year FROM values_ v JOIN pairs p ON v.y = p.y0),
new AS (SELECT v.*, p.from_year, p.to_year FROM values_ v JOIN pairs p ON v.y = p.y0 + 1)
{" UNION ALL ".join(
    f"SELECT o.department, o.code, o.from_year, o.to_year, '{f}' AS field, o.v_{f} AS old_value, n.v_{f} AS new_value "
    f"FROM old o JOIN new n ON n.department = o.department AND n.code = o.code AND n.from_year = o.from_year "
    f"WHERE o.v_{f} IS DISTINCT FROM n.v_{f}"
    for f in _REVISION_FIELDS)}
UNION ALL
SELECT n.department, n.code, n.from_year, n.to_year, 'added', NULL, NULL FROM new n
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.department = n.department AND o.code = n.code
                  AND o.from_year = n.from_year)
UNION ALL
SELECT o.department, o.code, o.from_year, o.to_year, 'removed', NULL, NULL FROM old o
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.department = o.department AND n.code = o.code
                  AND n.from_year = o.from_year)"""


def _latest_catalogue_cte() -> str:
    order = _CATALOGUE_TIE_ORDER.replace("fetched_at NULLS FIRST", "fetched_at DESC NULLS LAST", 1)
    return f"""latest_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY department, code, year ORDER BY {order}) AS rn FROM catalogue
    WHERE department IS NOT NULL AND code IS NOT NULL AND year IS NOT NULL) WHERE rn = 1
)"""


def _staffing(src: str, name: str) -> str:
    return f"""{name} AS (
  SELECT department, code, year,
         {_set_sql(id_list('guarantor_ids'))} AS guarantor_ids, {_set_sql(id_list('lecture_ids'))} AS lecture_ids,
         {_set_sql(id_list('exercise_ids'))} AS exercise_ids, {_set_sql(id_list('seminar_ids'))} AS seminar_ids,
         CAST({int_text('lecture_load')} AS VARCHAR) AS lecture_load,
         CAST({int_text('exercise_load')} AS VARCHAR) AS exercise_load,
         CAST({int_text('seminar_load')} AS VARCHAR) AS seminar_load,
         lecture_unit, exercise_unit, seminar_unit
  FROM {src}
)"""


_STAFFING_FIELDS = ("guarantor_ids", "lecture_ids", "exercise_ids", "seminar_ids", "lecture_load",
                    "exercise_load", "seminar_load", "lecture_unit", "exercise_unit", "seminar_unit")

ACCREDITATION_COMPARISON_SQL = f"""WITH {_latest_catalogue_cte()},
{_staffing('accreditation', 'every_record')}, {_staffing('latest_raw', 'current_')},
distinct_records AS (SELECT DISTINCT * FROM every_record WHERE department IS NOT NULL AND code IS NOT NULL AND year IS NOT NULL),
record_ AS (SELECT * FROM distinct_records QUALIFY count(*) OVER (PARTITION BY department, code, year) = 1)
{" UNION ALL ".join(
    f"SELECT r.department, r.code, r.year, '{f}' AS field, r.{f} AS record_value, c.{f} AS current_value "
    f"FROM record_ r JOIN current_ c ON c.department = r.department AND c.code = r.code AND c.year = r.year "
    f"WHERE r.{f} IS DISTINCT FROM c.{f}"
    for f in _STAFFING_FIELDS)}
UNION ALL
SELECT department, code, year, 'no_record', NULL, NULL FROM current_ ANTI JOIN distinct_records USING (department, code, year)
UNION ALL
SELECT DISTINCT department, code, year, 'not_in_catalogue', NULL, NULL FROM distinct_records ANTI JOIN current_ USING (department, code, year)
UNION ALL
SELECT department, code, year, 'conflicting_records', NULL, NULL FROM distinct_records GROUP BY department, code, year HAVING count(*) > 1"""


_FIRST_VERSIONS_CTE = f"""first_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY department, code, year ORDER BY {_CATALOGUE_TIE_ORDER}) AS rn FROM catalogue
  ) WHERE rn = 1
)"""

UNSCHEDULED_TEACHING_SQL = f"""WITH {_FIRST_VERSIONS_CTE},
live AS (SELECT * FROM ({MERGE_TIMETABLE_REFETCH_SQL}) WHERE cancelled IS DISTINCT FROM 'A'),
declared AS (
""" + "\n  UNION ALL ".join(
    f"SELECT department, code, year, '{role}' AS role, '{kind}' AS kind, {int_text(role + '_load')} AS load, {role}_unit AS unit FROM first_versions"
    for role, kind in (("lecture", "Př"), ("exercise", "Cv"), ("seminar", "Se"))
) + """
)
SELECT department, code, year, role, load, unit,
  (SELECT count(*) FROM live l WHERE l.department = d.department AND l.code = d.code AND l.year = d.year) AS other_events
FROM declared d
WHERE load <> 0 AND NOT EXISTS (
  SELECT 1 FROM live l WHERE l.department = d.department AND l.code = d.code AND l.year = d.year AND l.event_type = d.kind)"""

DOUBLE_BOOKED_SLOTS_SQL = f"""WITH events AS (
  SELECT event_id, week_kind, room, {id_list('teacher_ids')} AS ids, {int_text('hour_from')} AS h1, {int_text('hour_to')} AS h2,
    CAST(try_strptime(date_from, '%d.%m.%Y') AS DATE) AS d1, CAST(try_strptime(date_to, '%d.%m.%Y') AS DATE) AS d2,
    CASE day_short WHEN 'Po' THEN 1 WHEN 'Út' THEN 2 WHEN 'St' THEN 3 WHEN 'Čt' THEN 4 WHEN 'Pá' THEN 5 END AS weekday
  FROM ({MERGE_TIMETABLE_REFETCH_SQL}) WHERE cancelled IS DISTINCT FROM 'A'
),
days AS (SELECT *, CAST(unnest(generate_series(d1, d2, INTERVAL 1 DAY)) AS DATE) AS date FROM events),
slots AS (
  SELECT *, CAST(unnest(generate_series(h1, h2)) AS INTEGER) AS hour FROM days
  WHERE isodow(date) = weekday AND NOT coalesce(week_kind = 'Sudý' AND week(date) % 2 = 1, false)
    AND NOT coalesce(week_kind = 'Lichý' AND week(date) % 2 = 0, false)
),
taken AS (
  SELECT 'room' AS resource_type, room AS resource, date, hour, event_id FROM slots WHERE room <> ''
  UNION
  SELECT 'teacher', CAST(id AS VARCHAR), date, hour, event_id FROM (SELECT *, unnest(ids) AS id FROM slots) WHERE id IS NOT NULL
)
SELECT resource_type, resource, date, hour, list(event_id ORDER BY event_id) AS event_ids
FROM taken WHERE event_id IS NOT NULL GROUP BY resource_type, resource, date, hour HAVING count(*) > 1"""

ROSTER_SHARE_CONSISTENCY_SQL = f"""WITH {_FIRST_VERSIONS_CTE},
rosters AS (
""" + "\n  UNION ALL ".join(
    f"SELECT department, code, year, '{role}' AS role, unnest({id_list(role + '_ids')}) AS teacher_id FROM first_versions"
    for role in ("guarantor", "lecture", "exercise", "seminar")
) + """
),
links AS (
""" + "\n  UNION ALL ".join(
    f"SELECT teacher_id, department, code, year, '{role}' AS role, coalesce({flag} = 'ANO', false) AS flagged, {flag}_share AS share FROM teacher_subjects"
    for role, flag in (("guarantor", "guarantor"), ("lecture", "lecturer"), ("exercise", "exercise"), ("seminar", "seminar"))
) + """
),
compared AS (
  SELECT l.*, EXISTS (SELECT 1 FROM rosters r WHERE r.teacher_id = l.teacher_id AND r.department = l.department
                      AND r.code = l.code AND r.year = l.year AND r.role = l.role) AS listed,
    EXISTS (SELECT 1 FROM first_versions f WHERE f.department = l.department AND f.code = l.code AND f.year = l.year) AS known
  FROM links l
)
SELECT teacher_id, department, code, year, role, 'share_without_flag' AS problem FROM compared WHERE NOT flagged AND share <> ''
UNION SELECT teacher_id, department, code, year, role, 'flag_without_roster' FROM compared WHERE flagged AND known AND NOT listed
UNION SELECT teacher_id, department, code, year, role, 'roster_without_flag' FROM compared WHERE NOT flagged AND listed
UNION SELECT teacher_id, department, code, year, role, 'roster_without_link' FROM rosters r
WHERE role <> 'guarantor' AND teacher_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM links l WHERE l.teacher_id = r.teacher_id AND l.department = r.department AND l.code = r.code AND l.year = r.year)"""


# ----------------------------------------------------------- states, changes and order

def _scope_findings(scope: str, catalogue_where: str, timetable_where: str) -> str:
    return f"SELECT '{scope}' AS scope, * FROM ({_scoped(FINDINGS_TABLE_SQL, catalogue_where, timetable_where)}) AS {scope}_findings"


_ONE_FACULTY = _FACULTY_DEPARTMENTS.replace("'FPV', 'FEK', 'FHS'", "'FPV'")
_ONE_PROGRAMME = f"(SELECT department, code FROM ({PROGRAMME_COMMON_SUBJECTS_SQL}) AS pc WHERE programme_id = 1000 AND year = '2024')"
SCOPE_AUDIT_FINDINGS_SQL = "\nUNION ALL\n".join((
    _scope_findings("department", "year = '2024' AND department = 'KVP'", "year = '2024' AND department = 'KVP'"),
    _scope_findings("faculty", f"year = '2024' AND {_ONE_FACULTY}", f"year = '2024' AND {_ONE_FACULTY}"),
    _scope_findings(
        "teacher",
        "year = '2024' AND (department, code) IN (SELECT (department, code) FROM teacher_subjects WHERE teacher_id = 1007 AND year = '2024')",
        f"year = '2024' AND coalesce(list_contains({id_list('teacher_ids')}, 1007), false)"),
    _scope_findings(
        "programme",
        f"year = '2024' AND (department, code) IN (SELECT (department, code) FROM {_ONE_PROGRAMME})",
        "year = '2024' AND department IN (SELECT c.department FROM main.catalogue c WHERE c.year = '2024' AND "
        f"(c.department, c.code) IN (SELECT (department, code) FROM {_ONE_PROGRAMME})) AND code IN (SELECT code FROM {_ONE_PROGRAMME})"),
))


def _findings_until(condition: str) -> str:
    fetched = {t: f"(SELECT * FROM main.{t} WHERE {condition})" for t in ("catalogue", "timetable")}
    return (f"WITH catalogue AS (WITH catalogue AS {fetched['catalogue']} {MERGE_CATALOGUE_REFETCH_SQL}), "
            f"timetable AS (WITH timetable AS {fetched['timetable']} {MERGE_TIMETABLE_REFETCH_SQL}) SELECT * FROM ({FINDINGS_TABLE_SQL}) AS f")


AUDIT_PROGRESS_SQL = f"""WITH states AS (
  SELECT *, 1 AS state FROM ({_findings_until("fetched_at <= TIMESTAMPTZ '2024-09-05 00:00:00+00'")}) AS earlier
  UNION ALL SELECT *, 2 FROM ({_findings_until("fetched_at IS NOT NULL")}) AS later
)
SELECT rule, department, code, year, role, teacher_id, CASE sum(state) WHEN 1 THEN 'resolved' WHEN 2 THEN 'new' ELSE 'open' END AS status
FROM states GROUP BY ALL"""

_NOTICE_FIELDS = [n for n in _columns(TIMETABLE_FIELDS) if n not in ("event_id", "fetched_at", "source_feed")]
TIMETABLE_CHANGE_NOTICES_SQL = f"""WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at) AS version FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, fetched_at ORDER BY source_feed) AS rn FROM timetable) WHERE rn = 1
),
pairs AS (
  SELECT b AS now, a AS before, list_distinct(list_filter(list_concat({id_list('a.teacher_ids')}, {id_list('b.teacher_ids')}), lambda i: i IS NOT NULL)) AS told
  FROM versions a JOIN versions b ON a.event_id = b.event_id AND b.version = a.version + 1
),
changes AS (
""" + "\n  UNION ALL ".join(
    f"SELECT told, now.event_id AS event_id, now.fetched_at AS changed_at, '{c}' AS field, CAST(before.{c} AS VARCHAR) AS old_value, "
    f"CAST(now.{c} AS VARCHAR) AS new_value FROM pairs WHERE before.{c} IS DISTINCT FROM now.{c}" for c in _NOTICE_FIELDS
) + """
)
SELECT unnest(CASE WHEN len(told) > 0 THEN told ELSE [NULL] END) AS teacher_id, event_id, changed_at, field, old_value, new_value FROM changes"""

ROSTER_CORRECTIONS_SQL = f"""WITH {_FIRST_VERSIONS_CTE},
live AS (SELECT *, {id_list('teacher_ids')} AS ids FROM ({MERGE_TIMETABLE_REFETCH_SQL}) WHERE cancelled IS DISTINCT FROM 'A'),
scheduled AS (
  SELECT department, code, year, event_type, list_sort(list(DISTINCT id)) AS ids
  FROM (SELECT *, unnest(ids) AS id FROM live) WHERE id IS NOT NULL GROUP BY 1, 2, 3, 4
),
declared AS (
""" + "\n  UNION ALL ".join(
    f"SELECT department, code, year, '{role}' AS role, '{kind}' AS kind, "
    f"coalesce(list_sort(list_distinct(list_filter({id_list(role + '_ids')}, lambda i: i IS NOT NULL))), []) AS ids FROM first_versions"
    for role, kind in (("lecture", "Př"), ("exercise", "Cv"), ("seminar", "Se"))
) + """
)
SELECT d.department, d.code, d.year, d.role, d.ids AS declared_ids, s.ids AS proposed_ids
FROM declared d JOIN scheduled s ON s.department = d.department AND s.code = d.code AND s.year = d.year AND s.event_type = d.kind
WHERE d.ids <> s.ids"""

KEY_TEXT = "department || '/' || code"
SORTED_AUDIT_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS report, row_number() OVER (ORDER BY {'code' if n in UNLISTED_REPORTS else KEY_TEXT}, department) AS line, "
    f"department, code FROM ({s}) AS r_{n}" for n, s, _ in _report_sqls())
