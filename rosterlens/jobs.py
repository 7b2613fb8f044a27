"""Entry points: each job reads the tables of one folder and returns a DataFrame.

Every function takes ``(spark, folder)`` plus keyword parameters with
defaults, so a scheduler (or the command line, see ``python -m rosterlens``)
can run any of them by name.  Jobs that write files put them below the
session's shared checkpoint folder unless an output folder is given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rosterlens.plans import audit as A
from rosterlens.plans import rules as R
from rosterlens.plans.inputs import AuditInputs
from rosterlens.plans.inputs import active_rows as _active_rows
from rosterlens.plans.inputs import assignments as _assignments
from rosterlens.plans.inputs import scheduled_sets as _scheduled_sets
from rosterlens.plans.inputs import syllabus as _syllabus
from rosterlens.schemas import EXERCISE, LECTURE, SEMINAR
from rosterlens.session import new_run_folder
from rosterlens.sources.tables import Tables


_log = logging.getLogger("rosterlens")


def _inputs(spark: SparkSession, folder: str, persist: bool = False) -> AuditInputs:
    t = Tables(spark, folder)
    return AuditInputs(t.catalogue, t.timetable, t.teacher_codebook, persist=persist)


def _out(spark: SparkSession, output: str | None, purpose: str) -> str:
    return output or new_run_folder(spark, purpose)


# ------------------------------------------------------------ derived inputs

def active_subjects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _active_rows(t.catalogue, t.timetable)


def syllabus(spark: SparkSession, folder: str) -> DataFrame:
    return _syllabus(Tables(spark, folder).catalogue).select(
        "department", "code", "year", "title", "lecture_names", "lecture_ids",
        "exercise_names", "exercise_ids", "seminar_names", "seminar_ids",
    )


def teacher_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return _assignments(Tables(spark, folder).timetable)


def scheduled_teacher_sets(spark: SparkSession, folder: str) -> DataFrame:
    return _scheduled_sets(Tables(spark, folder).timetable)


# ------------------------------------------------------------- the 13 rules

def subjects_without_guarantor(spark: SparkSession, folder: str) -> DataFrame:
    return R.no_guarantor(_inputs(spark, folder).active)


def subjects_with_several_guarantors(spark: SparkSession, folder: str) -> DataFrame:
    return R.several_guarantors(_inputs(spark, folder).active)


def missing_lecturer(spark: SparkSession, folder: str) -> DataFrame:
    return R.missing_roster(_inputs(spark, folder).active, LECTURE)


def missing_exercise_teacher(spark: SparkSession, folder: str) -> DataFrame:
    return R.missing_roster(_inputs(spark, folder).active, EXERCISE)


def missing_seminar_leader(spark: SparkSession, folder: str) -> DataFrame:
    return R.missing_roster(_inputs(spark, folder).active, SEMINAR)


def guarantor_not_teaching(spark: SparkSession, folder: str) -> DataFrame:
    return R.guarantor_not_teaching(_inputs(spark, folder).active)


def guarantor_not_lecturing(spark: SparkSession, folder: str) -> DataFrame:
    return R.guarantor_not_lecturing(_inputs(spark, folder).active)


def _unscheduled(spark, folder, role, include_unscheduled):
    i = _inputs(spark, folder)
    return R.unscheduled_members(i.syllabus, _scheduled_sets(i.timetable, [role.event_type]), i.names,
                                 role, include_unscheduled)


def lecturers_without_lectures(spark: SparkSession, folder: str, include_unscheduled: bool = False) -> DataFrame:
    return _unscheduled(spark, folder, LECTURE, include_unscheduled)


def exercise_teachers_without_exercises(spark: SparkSession, folder: str,
                                        include_unscheduled: bool = False) -> DataFrame:
    return _unscheduled(spark, folder, EXERCISE, include_unscheduled)


def seminar_leaders_without_seminars(spark: SparkSession, folder: str,
                                     include_unscheduled: bool = False) -> DataFrame:
    return _unscheduled(spark, folder, SEMINAR, include_unscheduled)


def _unlisted(spark, folder, role, strict_key):
    i = _inputs(spark, folder)
    return R.unlisted_teachers(i.timetable, i.syllabus, i.names, role, strict_key)


def lectures_by_unlisted_teachers(spark: SparkSession, folder: str, strict_key: bool = False) -> DataFrame:
    return _unlisted(spark, folder, LECTURE, strict_key)


def exercises_by_unlisted_teachers(spark: SparkSession, folder: str, strict_key: bool = False) -> DataFrame:
    return _unlisted(spark, folder, EXERCISE, strict_key)


def seminars_by_unlisted_teachers(spark: SparkSession, folder: str, strict_key: bool = False) -> DataFrame:
    return _unlisted(spark, folder, SEMINAR, strict_key)


# ------------------------------------------------------ older-generation checks

def role_conflict(spark: SparkSession, folder: str) -> DataFrame:
    return R.role_conflict(_inputs(spark, folder).active)


def guarantor_name_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return R.guarantor_name_mismatch(_inputs(spark, folder).active)


def roster_member_with_zero_load(spark: SparkSession, folder: str) -> DataFrame:
    return R.roster_member_with_zero_load(_inputs(spark, folder).active)


def idle_roster_teachers(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return R.idle_roster_teachers(i.syllabus, i.timetable, i.names)


# ---------------------------------------------------------------- the audit

def full_audit(spark: SparkSession, folder: str, output: str | None = None,
               file_format: str = "csv") -> DataFrame:
    """Write the thirteen reports; returns (report, rows)."""
    fmt = A.normalise_format(file_format)
    out = _out(spark, output, "audit")
    return A.counts_frame(spark, A.run_audit(_inputs(spark, folder, persist=True), out, fmt))


def audit_selected_rules(spark: SparkSession, folder: str,
                         rules=("bez_garanta", "chybi_cvicici", "garant_neprednasi", "cviceni_bez_cvicich"),
                         output: str | None = None, file_format: str = "csv") -> DataFrame:
    """Write only the selected reports; an unknown rule name fails before writing."""
    selected = A.validate_rules(rules)
    out = _out(spark, output, "audit")
    return A.counts_frame(spark, A.run_audit(_inputs(spark, folder, persist=True), out, file_format, selected))


def resume_audit(spark: SparkSession, folder: str, output: str, file_format: str = "csv") -> DataFrame:
    """Finish an interrupted audit in ``output``: keep complete reports, write the rest.

    Returns (report, rows, rewritten).
    """
    results = A.run_audit(_inputs(spark, folder, persist=True), output, file_format, resume=True)
    return A.counts_frame(spark, results, with_rewritten=True)


def department_scope_audit(spark: SparkSession, folder: str, departments=("KVP",),
                           output: str | None = None, file_format: str = "csv") -> DataFrame:
    t = Tables(spark, folder)
    cat, tt = A.department_scope(t.catalogue, t.timetable, departments)
    return A.audit_counts(spark, cat, tt, t.teacher_codebook, _out(spark, output, "audit"), file_format)


def faculty_scope_audit(spark: SparkSession, folder: str, faculties=("FPV", "FEK", "FHS"),
                        output: str | None = None, file_format: str = "csv") -> DataFrame:
    t = Tables(spark, folder)
    cat, tt = A.faculty_scope(t.catalogue, t.timetable, t.workplaces, faculties)
    return A.audit_counts(spark, cat, tt, t.teacher_codebook, _out(spark, output, "audit"), file_format)


def teacher_scope_audit(spark: SparkSession, folder: str, teacher_ids=(1007, 100041, 100092),
                        output: str | None = None, file_format: str = "csv") -> DataFrame:
    t = Tables(spark, folder)
    cat, tt = A.teacher_scope(t.catalogue, t.timetable, t.teacher_subjects, teacher_ids)
    return A.audit_counts(spark, cat, tt, t.teacher_codebook, _out(spark, output, "audit"), file_format)


def programme_scope_audit(spark: SparkSession, folder: str, programme_ids=(1000, 1001, 1002),
                          year: str = "2024", output: str | None = None, file_format: str = "csv") -> DataFrame:
    t = Tables(spark, folder)
    cat, tt = A.programme_scope(t.catalogue, t.timetable, t.branches, t.branch_subjects, programme_ids, year)
    return A.audit_counts(spark, cat, tt, t.teacher_codebook, _out(spark, output, "audit"), file_format)


def findings_table(spark: SparkSession, folder: str) -> DataFrame:
    return A.findings_table(_inputs(spark, folder))


def scope_audit_findings(spark: SparkSession, folder: str, scopes: dict[str, list] | None = None, year: str | None = "2024") -> DataFrame:
    """Findings of audits scoped to departments, faculties, teachers or programmes; no year means the current academic one."""
    t = Tables(spark, folder)
    scopes = scopes or {"department": ["KVP"], "faculty": ["FPV"], "teacher": [1007], "programme": [1000]}
    return A.scoped_findings(scopes, t.catalogue, t.timetable, t.teacher_codebook, year=year, workplaces=t.workplaces,
                             teacher_subjects=t.teacher_subjects, branches=t.branches, branch_subjects=t.branch_subjects)


def audit_progress(spark: SparkSession, folder: str, before: str = "2024-09-05T00:00:00Z", after: str | None = None) -> DataFrame:
    """Which findings are new, resolved or still open since an instant; ``after`` defaults to the latest fetch."""
    from datetime import datetime

    t = Tables(spark, folder)
    instants = [None if i is None else datetime.fromisoformat(i) for i in (before, after)]
    return A.audit_progress(t.catalogue, t.timetable, t.teacher_codebook, *instants)


def timetable_change_notices(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in each teacher's events from one fetch to the next."""
    from rosterlens.plans.changes import change_notices

    return change_notices(Tables(spark, folder).timetable)


def roster_corrections(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the catalogue with the scheduled teachers as rosters, and list the rosters that change."""
    from rosterlens.plans import changes as C

    t = Tables(spark, folder)
    rosters = C.scheduled_rosters(t.timetable, t.teacher_codebook)
    C.corrected_catalogue(t.catalogue, rosters).write.mode("errorifexists").parquet(_out(spark, output, "catalogue-corrected"))
    return C.proposed_rosters(t.catalogue, rosters)


def clean_subjects(spark: SparkSession, folder: str, rules=A.DEFAULT_CLEAN_RULES) -> DataFrame:
    return A.clean_subjects(_inputs(spark, folder), rules)


def finding_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.finding_counts(_inputs(spark, folder))


def department_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return A.department_scorecard(_inputs(spark, folder))


def teacher_findings_digest(spark: SparkSession, folder: str) -> DataFrame:
    return A.teacher_findings_digest(_inputs(spark, folder))


def programme_common_subjects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.programme_common_subjects(t.branches, t.branch_subjects)


def faculty_departments(spark: SparkSession, folder: str, faculties=("FPV", "FEK", "FHS")) -> DataFrame:
    return A.faculty_departments(Tables(spark, folder).workplaces, faculties)


# ------------------------------------------------------------- exports

def export_reports_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the thirteen reports as ``;`` CSV in Windows-1250; (report, rows, written).

    A report holding a character the encoding cannot represent is not
    written (no partial file is left) and the others still are.
    """
    from rosterlens.reports.writers import ReportWriter

    out = _out(spark, output, "reports")
    inputs = _inputs(spark, folder, persist=True)
    writer = ReportWriter(spark, out, "csv")
    rows = []
    try:
        for report in A.REPORTS:
            done = writer.write(report, R.rule_report(inputs, report), A.separator_of(report))
            if not done.written:
                _log.error(done.error)
            rows.append((report, done.rows, done.written))
    finally:
        inputs.release()
    return spark.createDataFrame(rows, "report string, rows bigint, written boolean")


def sorted_audit_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the thirteen reports as CSV in reading order; (report, line, department, code) for every line."""
    from rosterlens.reports.ordered import write_in_order
    from rosterlens.reports.writers import ReportWriter

    out = _out(spark, output, "reports-in-order")
    inputs = _inputs(spark, folder, persist=True)
    writer = ReportWriter(spark, out, "csv", encoding="UTF-8")
    lines = None
    try:
        inputs.materialise()
        for report in A.REPORTS:
            part = write_in_order(writer, report, R.rule_report(inputs, report), A.separator_of(report), f"{out}/_lines/{report}")
            lines = part if lines is None else lines.unionByName(part)
    finally:
        inputs.release()
    return lines


def export_reports_xlsx(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One workbook per report and department; (report, department, rows) per workbook."""
    from pyspark.sql import functions as F

    from rosterlens.reports.files import Files
    from rosterlens.reports.writers import flatten_lists, materialise_workbooks

    out = _out(spark, output, "workbooks")
    files = Files(spark)
    inputs = _inputs(spark, folder, persist=True)
    manifests = []
    try:
        for report in A.REPORTS:
            flat = flatten_lists(R.rule_report(inputs, report), A.separator_of(report))
            staging = files.staging_folder(out, report)
            materialise_workbooks(flat, staging, report)
            files.mkdirs(out)
            files.rename(staging, f"{out}/{report}")
            manifests.append(
                spark.read.parquet(f"{out}/{report}/_manifest").select(
                    F.lit(report).alias("report"), "department", "rows"
                )
            )
    finally:
        inputs.release()
    result = manifests[0]
    for m in manifests[1:]:
        result = result.unionByName(m)
    return result


def write_report_set(spark: SparkSession, folder: str, file_format: str = "csv", suffix: str = "audit",
                     output: str | None = None) -> DataFrame:
    """Write each report to ``<report>_<suffix>.<format>``; (report, path, rows)."""
    from rosterlens.reports.writers import normalise_format

    fmt = normalise_format(file_format)
    out = _out(spark, output, "reports")
    results = A.run_audit(_inputs(spark, folder, persist=True), out, fmt, suffix=suffix)
    return spark.createDataFrame([(r["report"], r["path"], r["rows"]) for r in results],
                                 "report string, path string, rows bigint")


def flatten_for_export(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.reports.writers import flatten_lists

    return flatten_lists(R.guarantor_not_lecturing(_inputs(spark, folder).active), ",")


def report_preview(spark: SparkSession, folder: str, report: str = "chybi_cvicici", n: int = 5) -> DataFrame:
    """First ``n`` rows of a report ordered by key, then every other column as text (nulls first)."""
    from pyspark.sql import functions as F

    df = R.rule_report(_inputs(spark, folder), A.validate_rules([report])[0])
    first = ["department", "code", "year"]
    order = [F.col(c).asc_nulls_first() for c in first] + [
        F.col(f"`{c}`").cast("string").asc_nulls_first() for c in df.columns if c not in first
    ]
    return df.orderBy(*order).limit(n)


# ------------------------------------------------------------ profiling

def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import profiling as P

    t = Tables(spark, folder)
    return P.null_profile(t.catalogue, t.timetable)


def event_types_in_use(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import profiling as P

    return P.event_types_in_use(Tables(spark, folder).timetable)


def academic_year_of_fetch(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import profiling as P

    return P.academic_year_of_fetch(Tables(spark, folder).timetable)


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import profiling as P

    t = Tables(spark, folder)
    return P.orphan_events(t.catalogue, t.timetable)


def cross_department_codes(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import profiling as P

    return P.cross_department_codes(Tables(spark, folder).catalogue)


def repeated_catalogue_keys(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import profiling as P

    return P.repeated_catalogue_keys(Tables(spark, folder).catalogue)


def codebook_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import profiling as P

    t = Tables(spark, folder)
    return P.codebook_coverage_gaps(t.catalogue, t.timetable, t.teacher_codebook)


def feed_quality_report(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Rows per feed problem; rows with unparsable id text are copied to quarantine tables."""
    from rosterlens.plans import profiling as P

    t = Tables(spark, folder)
    side = _out(spark, quarantine, "quarantine")
    P.timetable_bad_token_rows(t.timetable).write.mode("errorifexists").parquet(f"{side}/timetable")
    P.catalogue_bad_token_rows(t.catalogue).write.mode("errorifexists").parquet(f"{side}/catalogue")
    return P.feed_quality_counts(t.catalogue, t.timetable, t.teacher_codebook)


# ------------------------------------------------------------ analytics

def teacher_subject_type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    return N.teacher_subject_type_matrix(Tables(spark, folder).timetable)


def guarantor_among_scheduled(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    t = Tables(spark, folder)
    return N.guarantor_among_scheduled(t.catalogue, t.timetable)


def teacher_workload_summary(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    t = Tables(spark, folder)
    return N.teacher_workload_summary(t.catalogue, t.timetable, t.teacher_codebook)


def year_on_year_revisions(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    return N.year_on_year_revisions(Tables(spark, folder).catalogue)


def approx_distinct_teachers(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    return N.approx_distinct_teachers(Tables(spark, folder).timetable)


def teacher_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    return N.teacher_load_quantiles(Tables(spark, folder).timetable)


def unscheduled_teaching(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    t = Tables(spark, folder)
    return N.unscheduled_teaching(t.catalogue, t.timetable)


def roster_share_consistency(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    t = Tables(spark, folder)
    return N.roster_share_consistency(t.teacher_subjects, t.catalogue)


def coteaching_groups(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    t = Tables(spark, folder)
    return N.coteaching_groups(t.catalogue, t.timetable)


def suggest_teacher_for_unstaffed(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import analytics as N

    t = Tables(spark, folder)
    return N.suggest_teacher_for_unstaffed(t.catalogue, t.timetable, t.teacher_subjects)


# ------------------------------------------------------- normalise and land

def normalise_timetable(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import landing as G

    return G.normalise_timetable(Tables(spark, folder).timetable)


def normalise_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import landing as G

    return G.normalise_catalogue(Tables(spark, folder).catalogue)


def parse_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import landing as G

    return G.parse_id_lists(Tables(spark, folder).timetable)


def roster_with_names(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import landing as G

    return G.roster_with_names(Tables(spark, folder).catalogue)


def volatile_column_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import landing as G

    return G.volatile_column_dedupe(Tables(spark, folder).catalogue)


def unique_code_subjects(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import landing as G

    return G.unique_code_subjects(Tables(spark, folder).catalogue)


def land_snapshot_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write catalogue and timetable partitioned by year and department; rows per partition."""
    from rosterlens.plans import landing as G

    t = Tables(spark, folder)
    out = _out(spark, output, "landed")
    cat, tt = t.catalogue, t.timetable
    G.land_partitioned(cat, f"{out}/catalogue")
    G.land_partitioned(tt, f"{out}/timetable")
    return G.partition_counts(cat, "catalogue").unionByName(G.partition_counts(tt, "timetable"))


def merge_timetable_refetch(spark: SparkSession, folder: str, current: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Upsert the fetched timetable rows into the current timetable (``current`` when given)."""
    from rosterlens.plans import landing as G
    from rosterlens.schemas import TIMETABLE

    batch = Tables(spark, folder).timetable
    base = spark.read.schema(TIMETABLE).parquet(current) if current else None
    out = _out(spark, output, "timetable-current")
    G.merge_timetable(base, batch).write.mode("errorifexists").parquet(out)
    return spark.read.schema(TIMETABLE).parquet(out)


def merge_catalogue_refetch(spark: SparkSession, folder: str, current: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Upsert fetched catalogue rows; rows with a null key part go to ``<output>_rejected``."""
    from rosterlens.plans import landing as G
    from rosterlens.schemas import CATALOGUE

    batch = Tables(spark, folder).catalogue
    base = spark.read.schema(CATALOGUE).parquet(current) if current else None
    out = _out(spark, output, "catalogue-current")
    G.rejected_catalogue_rows(batch).write.mode("errorifexists").parquet(f"{out}_rejected")
    G.merge_catalogue(base, batch).write.mode("errorifexists").parquet(out)
    return spark.read.schema(CATALOGUE).parquet(out)


# ------------------------------------------------------------ directories

def teacher_directory(spark: SparkSession, folder: str) -> DataFrame:
    from rosterlens.plans import directory as D

    return D.teacher_directory(Tables(spark, folder).teacher_codebook)


def programme_search(spark: SparkSession, folder: str, faculties=(), forms=(), types=()) -> DataFrame:
    from rosterlens.plans import directory as D

    return D.programme_search(Tables(spark, folder).programmes, faculties, forms, types)


def workplace_list(spark: SparkSession, folder: str, kind: str = "K") -> DataFrame:
    from rosterlens.plans import directory as D

    return D.workplace_list(Tables(spark, folder).workplaces, kind)


# ------------------------------------------------------------- streaming

def _stream_folders(spark: SparkSession, output: str | None, purpose: str) -> tuple[str, str]:
    out = _out(spark, output, purpose)
    return f"{out}/table", f"{out}/checkpoint"


def streaming_timetable_upsert(spark: SparkSession, folder: str, output: str | None = None,
                               table_name: str = "timetable.parquet") -> DataFrame:
    """Run the upsert stream over the fetched timetable files until caught up.

    Returns the current timetable, written as a snapshot table below the
    output folder after the stream has caught up.
    """
    import uuid

    from rosterlens.streaming import timetable as S

    table, checkpoint = _stream_folders(spark, output, "timetable-stream")
    S.start_upsert(S.read_timetable_stream(spark, f"{folder}/{table_name}"), table, checkpoint).awaitTermination()
    snapshot = f"{table.rsplit('/', 1)[0]}/current/{uuid.uuid4().hex[:12]}"
    return S.snapshot_current(spark, table, snapshot)


def streaming_unlisted_teacher_alerts(spark: SparkSession, folder: str, output: str | None = None,
                                      table_name: str = "timetable.parquet") -> DataFrame:
    """Run the alert stream until caught up; the alert table."""
    from rosterlens.streaming import timetable as S

    t = Tables(spark, folder)
    table, checkpoint = _stream_folders(spark, output, "alert-stream")
    alerts = S.unlisted_alerts(S.read_timetable_stream(spark, f"{folder}/{table_name}"), _syllabus(t.catalogue),
                               t.teacher_codebook)
    S.start_unlisted_alerts(alerts, table, checkpoint).awaitTermination()
    return spark.read.parquet(table).select(*S.ALERT_COLUMNS)


def streaming_department_event_counts(spark: SparkSession, folder: str, output: str | None = None,
                                      table_name: str = "timetable.parquet") -> DataFrame:
    """Run the live-count stream until caught up; current counts per department, year and type."""
    from rosterlens.streaming import timetable as S

    table, checkpoint = _stream_folders(spark, output, "count-stream")
    changes = S.department_count_changes(S.read_timetable_stream(spark, f"{folder}/{table_name}"))
    S.start_department_counts(changes, table, checkpoint).awaitTermination()
    return S.department_event_counts(spark, table)


# ------------------------------------------------------------ ingestion

def ingest_timetable_csv(spark: SparkSession, csv_folder: str, output: str | None = None) -> DataFrame:
    """Land timetable feed exports (``;`` CSV with header) as a typed table; text kept exactly."""
    from rosterlens.schemas import TIMETABLE
    from rosterlens.sources.csvfeeds import land, read_feed_csv

    return land(spark, read_feed_csv(spark, csv_folder, TIMETABLE), _out(spark, output, "landed-timetable"))


def ingest_catalogue_csv(spark: SparkSession, csv_folder: str, output: str | None = None) -> DataFrame:
    """Land subject feed exports (``;`` CSV with header); '' and null stay distinct."""
    from rosterlens.schemas import CATALOGUE
    from rosterlens.sources.csvfeeds import land, read_feed_csv

    return land(spark, read_feed_csv(spark, csv_folder, CATALOGUE), _out(spark, output, "landed-catalogue"))


def ingest_teacher_codebook(spark: SparkSession, csv_folder: str, output: str | None = None) -> DataFrame:
    """Land the codebook export (``,`` CSV) and expose id, name and label."""
    from rosterlens.sources.csvfeeds import CODEBOOK_CSV_SCHEMA, land, read_feed_csv, teacher_labels

    landed = land(spark, read_feed_csv(spark, csv_folder, CODEBOOK_CSV_SCHEMA, sep=","),
                  _out(spark, output, "landed-codebook"))
    return teacher_labels(landed)


def ingest_workbook_exports(spark: SparkSession, workbook_folder: str) -> DataFrame:
    """Text rows of the first sheet of every workbook in the folder, catalogue columns."""
    from rosterlens.schemas import CATALOGUE_FIELDS
    from rosterlens.sources.workbooks import read_workbooks

    return read_workbooks(spark, workbook_folder, [n for n, _ in CATALOGUE_FIELDS])


def fetch_keyed_feeds(spark: SparkSession, folder: str, service: dict[str, str], year: str, language: str = "cs",
                      output: str | None = None) -> DataFrame:
    """Fetch and keep the feeds that are asked key by key: a year's events, subjects, taught subjects and branches.

    Keys come from the codebooks in ``folder``. The responses stay below
    ``output``; returns (feed, request_key, rows) for every request made.
    """
    from pyspark.sql import functions as F

    from rosterlens.plans.fetching import key_table, land_responses, listed_keys
    from rosterlens.sources.feeds import FEEDS

    t, out = Tables(spark, folder), _out(spark, output, "responses")
    tables = {n: getattr(t, n) for n in ("workplaces", "teacher_codebook", "programmes", "branches")}
    counts = None
    for endpoint in ("getRozvrhByKatedra", "getPredmetyByKatedraFullInfo", "getPredmetyByUcitel", "getPredmetyByOborFullInfo",
                     "getOboryStudijnihoProgramu"):
        kind = FEEDS[endpoint].kind
        rows = land_responses(spark, service, FEEDS[endpoint], listed_keys(tables, kind), out, year, language).groupBy("request_key").count()
        part = key_table(tables, kind).join(rows, "request_key", "left").select(
            F.lit(endpoint).alias("feed"), "request_key", F.coalesce("count", F.lit(0)).alias("rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def fetch_and_land_feeds(spark: SparkSession, service: dict[str, str], year: str, language: str = "cs",
                         keys: dict[str, list[str]] | None = None, output: str | None = None) -> DataFrame:
    """Fetch an academic year through all feeds, land the eight tables, and profile every column that the service sent."""
    from rosterlens.plans.fetching import land_feeds
    from rosterlens.plans.profiling import column_profile
    from rosterlens.sources.feeds import FETCH_COLUMNS

    return column_profile(land_feeds(spark, service, _out(spark, output, "fetched"), year, language, keys), FETCH_COLUMNS)


def conform_feed_batches(spark: SparkSession, base: DataFrame, *batches: DataFrame) -> DataFrame:
    """Append fetched feed batches to ``base``, conformed to its types."""
    from rosterlens.plans import landing as G

    return G.conform_append(base, *batches)


def accreditation_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Current declared staffing against what the accreditation office holds."""
    from rosterlens.plans import analytics as N

    t = Tables(spark, folder)
    return N.accreditation_comparison(t.catalogue, t.accreditation)


def double_booked_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Teachers and rooms booked for several events in the same hour."""
    from rosterlens.plans import analytics as N

    return N.double_booked_slots(Tables(spark, folder).timetable)
