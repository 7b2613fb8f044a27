"""The full audit and what is built from its findings.

``run_audit`` writes each selected report exactly once and returns the row
counts; the shared inputs (parsed active rows, syllabus, scheduled sets,
role assignments) are derived once per audit.  ``findings_table`` turns the
thirteen reports into one long table, from which clean subjects, counts,
department scorecards and teacher digests are single aggregations.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.operators import distinct_keys, having_key_in
from rosterlens.plans.inputs import AuditInputs, active_rows
from rosterlens.plans.landing import latest_catalogue, latest_timetable
from rosterlens.plans.rules import rule_report
from rosterlens.reports.writers import ReportWriter, normalise_format
from rosterlens.schemas import (
    GUARANTOR_NOT_LECTURING,
    GUARANTOR_NOT_TEACHING,
    REPORTS,
    SUBJECT_KEY,
    UNLISTED_REPORTS,
)

COUNTS_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("rows", T.LongType()),
])
RESTART_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("rewritten", T.BooleanType()),
])
DEFAULT_CLEAN_RULES = tuple(r for r in REPORTS if r not in (GUARANTOR_NOT_TEACHING, GUARANTOR_NOT_LECTURING))


def validate_rules(rules: Iterable[str] | None) -> list[str]:
    """Selected report names in audit order; an unknown name fails before anything runs."""
    if rules is None:
        return list(REPORTS)
    if isinstance(rules, str):
        rules = [rules]
    chosen = set(rules)
    unknown = sorted(chosen - set(REPORTS))
    if unknown:
        raise ValueError(f"unknown audit rules: {', '.join(unknown)}")
    return [r for r in REPORTS if r in chosen]


def separator_of(report: str) -> str:
    """List separator of a report when exported: ', ' in the off-syllabus reports."""
    return ", " if report in UNLISTED_REPORTS else ","


def run_audit(
    inputs: AuditInputs,
    folder: str,
    file_format: str = "csv",
    rules: Iterable[str] | None = None,
    suffix: str | None = None,
    resume: bool = False,
    encoding: str = "UTF-8",
    parallel_reports: int = 4,
) -> list[dict]:
    """Write the selected reports below ``folder``; returns one dict per report, in audit order.

    The format and the rule names are validated before anything is
    written.  With ``resume`` a report already complete in the folder is kept
    and only missing or incomplete reports are written again.  CSV reports
    are UTF-8 unless another ``encoding`` is asked for (the Windows-1250
    export is :func:`rosterlens.jobs.export_reports_csv`).

    The shared inputs are materialised once; the reports are then written
    as concurrent Spark jobs (``parallel_reports`` at a time), each exactly
    once, so small reports do not leave the cluster idle.
    """
    from concurrent.futures import ThreadPoolExecutor

    selected = validate_rules(rules)
    fmt = normalise_format(file_format)
    spark = inputs.catalogue.sparkSession
    writer = ReportWriter(spark, folder, fmt, suffix, encoding=encoding)
    kept: dict[str, int] = {}
    if resume:
        for report in selected:
            rows = writer.complete_rows(report)
            if rows is not None:
                kept[report] = rows
    todo = [r for r in selected if r not in kept]

    def write(report: str):
        done = writer.write(report, rule_report(inputs, report), separator_of(report))
        if not done.written:
            raise RuntimeError(done.error)
        return done

    results = []
    try:
        if todo:
            inputs.materialise(todo)
        with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
            written = dict(zip(todo, pool.map(write, todo)))
        for report in selected:
            if report in kept:
                results.append({"report": report, "rows": kept[report], "rewritten": False,
                                "path": writer.relative_name(report), "written": True})
            else:
                done = written[report]
                results.append({"report": report, "rows": done.rows, "rewritten": True,
                                "path": done.path, "written": True})
    finally:
        inputs.release()
    return results


def counts_frame(spark: SparkSession, results: list[dict], with_rewritten: bool = False) -> DataFrame:
    """The per-report outcome as a small DataFrame (one row per report)."""
    if with_rewritten:
        rows = [(r["report"], int(r["rows"]), bool(r["rewritten"])) for r in results]
        return spark.createDataFrame(rows, RESTART_SCHEMA)
    return spark.createDataFrame([(r["report"], int(r["rows"])) for r in results], COUNTS_SCHEMA)


def audit_counts(spark: SparkSession, catalogue: DataFrame, timetable: DataFrame, codebook: DataFrame,
                 folder: str, file_format: str = "csv", rules: Iterable[str] | None = None) -> DataFrame:
    """Run an audit over the given (possibly scoped) inputs; (report, rows) per written report."""
    inputs = AuditInputs(catalogue, timetable, codebook, persist=True)
    return counts_frame(spark, run_audit(inputs, folder, file_format, rules))


# ------------------------------------------------------------------ findings

def report_rows(inputs: AuditInputs) -> DataFrame:
    """One row per row of each of the thirteen reports (default options).

    Columns: report, department, code, year, role, teacher_ids (list) or
    teacher_id.  Built from three passes, not thirteen: the active-row
    rules together over one semi join, the roster rules over one stacked
    syllabus join, and the off-syllabus rules over one assignment pass.
    """
    from rosterlens.plans.rules import fired_active_rules, unlisted_all_roles, unscheduled_all_roles

    active = fired_active_rules(inputs.active).select(
        "report", *SUBJECT_KEY, "role", F.col("teacher_ids")
    )
    listed = unscheduled_all_roles(inputs.syllabus, inputs.scheduled).select(
        "report", *SUBJECT_KEY, "role", F.array("teacher_id").alias("teacher_ids")
    )
    unlisted = unlisted_all_roles(inputs.unlisted, inputs.syllabus).select(
        "report", *SUBJECT_KEY, "role", F.array("teacher_id").alias("teacher_ids")
    )
    return active.unionByName(listed).unionByName(unlisted)


def findings_table(inputs: AuditInputs, rules: Iterable[str] | None = None) -> DataFrame:
    """Every finding of the selected reports as (rule, department, code, year, role, teacher_id).

    The guarantor reports give one row per offending guarantor; roster
    reports name the teacher; off-syllabus reports use the event's subject.
    Distinct over all six columns.
    """
    selected = validate_rules(rules)
    rows = report_rows(inputs).filter(F.col("report").isin(selected))
    return rows.select(
        F.col("report").alias("rule"), *SUBJECT_KEY, "role", F.explode_outer("teacher_ids").alias("teacher_id")
    ).distinct()


def clean_subjects(inputs: AuditInputs, rules: Iterable[str] | None = DEFAULT_CLEAN_RULES) -> DataFrame:
    """Subject keys with no finding of the given rules (report bez_problemu).

    One anti join against the distinct finding keys; the title is the
    syllabus title (earliest-fetched row).
    """
    flagged = distinct_keys(findings_table(inputs, rules), SUBJECT_KEY)
    return inputs.syllabus.select(*SUBJECT_KEY, "title").join(flagged, SUBJECT_KEY, "left_anti")


def finding_counts(inputs: AuditInputs) -> DataFrame:
    """Rows per report (zero when empty) plus active subjects and distinct catalogue rows.

    Report sizes come from one grouped count over :func:`report_rows`; the
    thirteen names are a fixed list joined on, so empty reports count zero.
    """
    spark = inputs.catalogue.sparkSession
    names = spark.createDataFrame([(r,) for r in REPORTS], "report string")
    per_report = report_rows(inputs).groupBy("report").agg(F.count(F.lit(1)).alias("rows"))
    counted = F.broadcast(names).join(per_report, "report", "left").select(
        "report", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    active = active_rows(inputs.catalogue, inputs.timetable).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("active_subjects").alias("report"), "rows"
    )
    catalogue_rows = inputs.catalogue.distinct().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("catalogue_rows").alias("report"), "rows"
    )
    return counted.unionByName(active).unionByName(catalogue_rows)


def department_scorecard(inputs: AuditInputs) -> DataFrame:
    """Per catalogue department, year and report: finding rows, subjects, clean subjects, clean share."""
    per_report = report_rows(inputs).groupBy("department", "year", "report").agg(F.count(F.lit(1)).alias("rows"))
    subjects = (
        inputs.catalogue.select(*SUBJECT_KEY).distinct()
        .groupBy("department", "year").agg(F.count(F.lit(1)).alias("subjects"))
    )
    clean = clean_subjects(inputs).groupBy("department", "year").agg(F.count(F.lit(1)).alias("clean"))
    grid = subjects.select(
        "department", "year", "subjects", F.explode(F.array(*[F.lit(r) for r in REPORTS])).alias("report")
    )
    return (
        grid.join(per_report, ["department", "year", "report"], "left")
        .join(clean, ["department", "year"], "left")
        .select(
            "department", "year", "report",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.col("subjects").cast("bigint").alias("subjects"),
            F.coalesce("clean", F.lit(0)).cast("bigint").alias("clean"),
            (F.coalesce("clean", F.lit(0)) / F.col("subjects")).cast("double").alias("clean_share"),
        )
    )


def teacher_findings_digest(inputs: AuditInputs) -> DataFrame:
    """Per teacher and rule, the number of distinct findings naming them, with the codebook name."""
    named = findings_table(inputs).filter(F.col("teacher_id").isNotNull())
    counted = named.groupBy("teacher_id", "rule").agg(F.count(F.lit(1)).alias("findings"))
    return counted.join(inputs.names, "teacher_id", "left").select(
        "teacher_id", "rule", "teacher_name", "findings"
    )


# -------------------------------------------------------------------- scopes

def as_key_list(keys) -> list:
    """A single string is one key; None and an empty list give no keys."""
    if keys is None:
        return []
    if isinstance(keys, (str, int)):
        return [keys]
    return list(keys)


def department_scope(catalogue: DataFrame, timetable: DataFrame, departments) -> tuple[DataFrame, DataFrame]:
    """Catalogue and timetable rows of the listed departments (exact match)."""
    keys = as_key_list(departments)
    cond = F.col("department").isin(keys) if keys else F.lit(False)
    return catalogue.filter(cond), timetable.filter(cond)


def faculty_departments(workplaces: DataFrame, faculties) -> DataFrame:
    """Distinct department codes under the listed faculties."""
    keys = as_key_list(faculties)
    cond = F.col("parent_code").isin(keys) if keys else F.lit(False)
    return (
        workplaces.filter((F.col("workplace_type") == "K") & cond)
        .select("workplace_code").distinct()
    )


def faculty_scope(catalogue: DataFrame, timetable: DataFrame, workplaces: DataFrame,
                  faculties) -> tuple[DataFrame, DataFrame]:
    """Catalogue and timetable rows of every department under the listed faculties.

    The department list stays a DataFrame (semi join), so no catalogue row
    enters twice even when a department sits under two chosen faculties.
    """
    deps = faculty_departments(workplaces, faculties).withColumnRenamed("workplace_code", "department")
    return (catalogue.join(deps, "department", "left_semi"),
            timetable.join(deps, "department", "left_semi"))


def teacher_scope(catalogue: DataFrame, timetable: DataFrame, teacher_subjects: DataFrame,
                  teacher_ids) -> tuple[DataFrame, DataFrame]:
    """Events listing one of the teachers; catalogue rows of subjects linked to them.

    Colleagues' events are absent, so roster members may be reported as
    unscheduled in this scope.
    """
    from rosterlens.functions import parse_id_text

    ids = [int(i) for i in as_key_list(teacher_ids)]
    if not ids:
        return catalogue.filter(F.lit(False)), timetable.filter(F.lit(False))
    wanted = F.array(*[F.lit(i).cast("bigint") for i in ids])
    events = timetable.filter(F.coalesce(F.arrays_overlap(parse_id_text("teacher_ids"), wanted), F.lit(False)))
    links = teacher_subjects.filter(F.col("teacher_id").isin(ids))
    subjects = having_key_in(catalogue, links, SUBJECT_KEY)
    return subjects, events


def programme_common_subjects(branches: DataFrame, branch_subjects: DataFrame,
                              importance: str = "B") -> DataFrame:
    """Per programme and year, the (department, code) rows common to all its branches.

    Relational division on the code alone: a code counts when it occurs in
    every branch of the programme for that year.  Rows come from the
    programme's lowest branch id.  A programme without branches has none.
    """
    b = branches.select("programme_id", "branch_id").distinct()
    per_programme = b.groupBy("programme_id").agg(
        F.count(F.lit(1)).alias("branches"), F.min("branch_id").alias("lowest_branch")
    )
    plan = branch_subjects.filter(F.col("importance") == importance).select(
        "branch_id", "department", "code", "year"
    )
    presence = (
        plan.join(b, "branch_id")
        .groupBy("programme_id", "year", "code")
        .agg(F.countDistinct("branch_id").alias("present"))
    )
    common = presence.join(per_programme, "programme_id").filter(
        F.col("present") == F.col("branches")
    ).select("programme_id", "year", "code")
    lowest_rows = plan.join(
        per_programme.select("programme_id", F.col("lowest_branch").alias("branch_id")), "branch_id"
    ).select("programme_id", "year", "department", "code").distinct()
    return lowest_rows.join(common, ["programme_id", "year", "code"], "left_semi").select(
        "programme_id", "year", "department", "code"
    )


def programme_scope(catalogue: DataFrame, timetable: DataFrame, branches: DataFrame,
                    branch_subjects: DataFrame, programme_ids, year: str | F.Column) -> tuple[DataFrame, DataFrame]:
    """Subjects common to all branches of the listed programmes in a year, and their events."""
    ids = [int(i) for i in as_key_list(programme_ids)]
    if not ids:
        return catalogue.filter(F.lit(False)), timetable.filter(F.lit(False))
    common = programme_common_subjects(
        branches.filter(F.col("programme_id").isin(ids)), branch_subjects
    ).filter(F.col("year") == year)
    subjects = catalogue.filter(F.col("year") == year).join(
        common.select("department", "code").distinct(), ["department", "code"], "left_semi"
    )
    scope_departments = subjects.select("department").distinct()
    common_codes = common.select("code").distinct()
    events = (
        timetable.filter(F.col("year") == year)
        .join(scope_departments, "department", "left_semi")
        .join(common_codes, "code", "left_semi")
    )
    return subjects, events


SCOPE_KINDS = {
    "department": "department", "katedra": "department",
    "faculty": "faculty", "fakulta": "faculty",
    "teacher": "teacher", "ucitel": "teacher",
    "programme": "programme", "studijni_program": "programme",
}


def current_academic_year() -> F.Column:
    """The academic year of the current instant, as text (the year turns on 1 August)."""
    from rosterlens.functions import academic_year

    return academic_year(F.current_timestamp()).cast("string")


def scope(kind: str, target, catalogue: DataFrame, timetable: DataFrame, *, workplaces: DataFrame | None = None,
          teacher_subjects: DataFrame | None = None, branches: DataFrame | None = None,
          branch_subjects: DataFrame | None = None, year: str | None = None,
          language: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Pick the scope's catalogue and timetable rows: department, faculty, teacher or programme.

    An empty target is rejected; a single string is one key.  Without a
    year, the current academic year is used (evaluated on the cluster, not
    the driver); ``language`` restricts the timetable's teaching language.
    """
    kind_name = SCOPE_KINDS.get(str(kind).lower())
    if kind_name is None:
        raise ValueError(f"unknown scope kind {kind!r}")
    keys = as_key_list(target)
    if not keys:
        raise ValueError("an audit scope needs at least one target")
    year_col = F.lit(year) if year is not None else current_academic_year()
    cat = catalogue.filter(F.col("year") == year_col)
    tt = timetable.filter(F.col("year") == year_col)
    if language is not None:
        tt = tt.filter(F.col("language") == language)
    if kind_name == "department":
        return department_scope(cat, tt, keys)
    if kind_name == "faculty":
        return faculty_scope(cat, tt, workplaces, keys)
    if kind_name == "teacher":
        return teacher_scope(cat, tt, teacher_subjects, keys)
    return programme_scope(cat, tt, branches, branch_subjects, keys, year_col)


def scoped_findings(scopes: Mapping[str, Iterable], catalogue: DataFrame, timetable: DataFrame, codebook: DataFrame, *,
                    year: str | None = None, **tables: DataFrame) -> DataFrame:
    """Findings of one audit per scope (kind -> keys), all in one pass over the rules.

    ``tables`` are those that :func:`scope` needs. The scope travels within
    the year, which is part of every key that the rules group or join by; so
    each audit sees its own rows only, and a row may take part in several.
    """
    parts: list[DataFrame] | None = None
    for kind, keys in scopes.items():
        own = scope(kind, keys, catalogue, timetable, year=year, **tables)
        own = [df.withColumn("year", F.concat(F.lit(f"{SCOPE_KINDS[kind.lower()]}/"), "year")) for df in own]
        parts = own if parts is None else [a.unionByName(b) for a, b in zip(parts, own, strict=True)]
    if parts is None:
        raise ValueError("an audit needs at least one scope")
    both = F.split("year", "/", 2)
    found = findings_table(AuditInputs(*parts, codebook))
    return found.withColumns({"scope": both[0], "year": both[1]}).select("scope", *found.columns)


def audit_progress(catalogue: DataFrame, timetable: DataFrame, codebook: DataFrame, before, after=None) -> DataFrame:
    """Findings at two instants, each marked ``new``, ``resolved`` or ``open``.

    The tables are rebuilt as they stood: of the rows fetched until then, the
    latest of each subject and event. Without ``after``, all fetched rows count.
    """
    def findings(until, mark: int) -> DataFrame:
        fetched = F.col("fetched_at").isNotNull() if until is None else F.col("fetched_at") <= F.lit(until)
        inputs = AuditInputs(latest_catalogue(catalogue.filter(fetched)), latest_timetable(timetable.filter(fetched)), codebook)
        return findings_table(inputs).withColumn("state", F.lit(mark))

    both = findings(before, 1).unionByName(findings(after, 2))
    status = F.element_at(F.array(F.lit("resolved"), F.lit("new"), F.lit("open")), F.sum("state").cast("int"))
    return both.groupBy(*[c for c in both.columns if c != "state"]).agg(status.alias("status"))
