"""Derived inputs of the audit: active rows, syllabus, assignments, scheduled sets.

Each is a plain lazy DataFrame.  ``AuditInputs`` builds them from a
catalogue, a timetable and a teacher codebook, and can persist the ones that
several reports share so that one audit derives each input once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import dated, parse_int_text, with_parsed_ids
from rosterlens.operators import first_per_key, having_key_in
from rosterlens.schemas import ID_COLUMNS, ROLES, SUBJECT_KEY

ASSIGNMENT_COLUMNS = [
    "event_id", "department", "code", "year", "event_type",
    "date_from", "date_to", "time_from", "time_to",
]


def parse_catalogue(df: DataFrame) -> DataFrame:
    """Catalogue rows with the four id lists parsed and the three loads read as integers."""
    loads = {r.load: parse_int_text(r.load) for r in ROLES}
    return with_parsed_ids(df, ID_COLUMNS).withColumns(loads)


def with_parsed_copies(catalogue: DataFrame) -> DataFrame:
    """Raw catalogue rows with the parsed id lists and loads beside their texts, as ``__parsed_<column>``."""
    loads = {_parsed(r.load): parse_int_text(r.load) for r in ROLES}
    return with_parsed_ids(catalogue, ID_COLUMNS, {c: _parsed(c) for c in ID_COLUMNS}).withColumns(loads)


def _parsed(column: str) -> str:
    return f"__parsed_{column}"


def _take_parsed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Put the parsed copies of ``columns`` in the place of their texts and drop all copies."""
    return df.select(*[F.col(_parsed(c) if c in columns else c).alias(c) for c in df.columns if not c.startswith(_parsed(""))])


def active_rows(catalogue: DataFrame, timetable: DataFrame) -> DataFrame:
    """Distinct catalogue rows whose (department, code, year) occurs in the timetable.

    Rows are raw (text) catalogue rows; rows equal in every column count
    once.  The timetable side is reduced to its distinct keys before the
    semi join, so the shuffle carries keys, not events.
    """
    return having_key_in(catalogue, timetable, SUBJECT_KEY).distinct()


def first_versions(catalogue: DataFrame) -> DataFrame:
    """One raw catalogue row per subject key: the earliest fetch.

    Rows with a null key part are dropped; ties on ``fetched_at`` are broken
    by the remaining columns as text, nulls first.
    """
    keyed = catalogue.filter(
        F.col("department").isNotNull() & F.col("code").isNotNull() & F.col("year").isNotNull()
    )
    return first_per_key(keyed, SUBJECT_KEY, ["fetched_at"], [c for c in keyed.columns if c.startswith(_parsed(""))])


def syllabus(catalogue: DataFrame) -> DataFrame:
    """One row per subject key: its earliest-fetched catalogue row, rosters parsed."""
    return with_parsed_ids(first_versions(catalogue), ID_COLUMNS)


def assignments(timetable: DataFrame, dated_only: bool = False) -> DataFrame:
    """One row per timetable row and parsed teacher; a teacherless row keeps one null teacher.

    ``dated_only`` keeps only events with a start date (off by default).
    """
    if dated_only:
        timetable = timetable.filter(dated("date_from"))
    parsed = with_parsed_ids(timetable.select(*ASSIGNMENT_COLUMNS, "teacher_ids"), ["teacher_ids"])
    return parsed.select(*ASSIGNMENT_COLUMNS, F.explode_outer("teacher_ids").alias("teacher_id"))


def scheduled_sets(timetable: DataFrame, event_types: list[str] | None = None) -> DataFrame:
    """Distinct non-null teacher ids per (department, code, year, event_type), ascending.

    Aggregated map-side first; the set of a subject is bounded by the
    teachers of that subject, not by its number of events.
    """
    tt = timetable
    if event_types is not None:
        tt = tt.filter(F.col("event_type").isin(event_types))
    parsed = with_parsed_ids(tt.select(*SUBJECT_KEY, "event_type", "teacher_ids"), ["teacher_ids"])
    exploded = parsed.select(*SUBJECT_KEY, "event_type", F.explode_outer("teacher_ids").alias("teacher_id"))
    return exploded.groupBy(*SUBJECT_KEY, "event_type").agg(
        F.array_sort(F.collect_set("teacher_id")).alias("scheduled_ids")
    )


def teacher_names(codebook: DataFrame) -> DataFrame:
    """Codebook id → name as stored, for the name lookups of the reports."""
    return codebook.select("teacher_id", F.col("name").alias("teacher_name"))


class AuditInputs:
    """The three audit inputs and everything derived from them, built once.

    ``persist=True`` keeps the shared derived frames (parsed catalogue, active
    rows, syllabus, scheduled sets) in executor memory and disk for the duration
    of an audit; a lost executor recomputes its blocks from lineage.  Without
    it, rows are parsed after they are chosen, so that filters reach the scan.
    """

    def __init__(self, catalogue: DataFrame, timetable: DataFrame, codebook: DataFrame,
                 persist: bool = False):
        self.catalogue = catalogue
        self.timetable = timetable
        self.codebook = codebook
        self._persist = persist
        self._cache: dict[str, DataFrame] = {}

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            df = build()
            if self._persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cache[name] = df
        return self._cache[name]

    @property
    def parsed(self) -> DataFrame:
        """The catalogue with parsed copies, from which a persisting audit takes active rows and syllabus."""
        return self._keep("parsed", lambda: with_parsed_copies(self.catalogue))

    @property
    def active(self) -> DataFrame:
        """Parsed active rows (distinct by their raw texts, multiplicity kept)."""
        if not self._persist:
            return self._keep("active", lambda: parse_catalogue(active_rows(self.catalogue, self.timetable)))
        columns = [*ID_COLUMNS, *[r.load for r in ROLES]]
        return self._keep("active", lambda: _take_parsed(active_rows(self.parsed, self.timetable), columns))

    @property
    def syllabus(self) -> DataFrame:
        """One row per subject key, with parsed rosters and the loads as text."""
        if not self._persist:
            return self._keep("syllabus", lambda: syllabus(self.catalogue))
        return self._keep("syllabus", lambda: _take_parsed(first_versions(self.parsed), list(ID_COLUMNS)))

    @property
    def scheduled(self) -> DataFrame:
        """Scheduled sets per subject and role type.

        Aggregated from the distinct role assignments (a teacherless event
        keeps its null-teacher row, so every subject and type is present),
        so the rules that need both share one scan and parse of the
        timetable's id text.
        """
        return self._keep("scheduled", lambda: self.unlisted.groupBy(*SUBJECT_KEY, "event_type").agg(
            F.array_sort(F.collect_set("teacher_id")).alias("scheduled_ids")
        ))

    @property
    def names(self) -> DataFrame:
        return teacher_names(self.codebook)

    @property
    def shares_work(self) -> bool:
        """True when derived frames are kept for reuse by several reports."""
        return self._persist

    @property
    def unlisted(self) -> DataFrame:
        """Distinct assignments of the three role types, for the off-syllabus reports."""
        from rosterlens.plans.rules import unlisted_assignments

        return self._keep(
            "unlisted", lambda: unlisted_assignments(self.timetable, [r.event_type for r in ROLES])
        )

    def materialise(self, reports=None) -> None:
        """Compute and keep the shared frames the given reports need, once, before they run."""
        if not self._persist:
            return
        from rosterlens.schemas import ACTIVE_ROW_REPORTS, REPORTS

        reports = set(REPORTS if reports is None else reports)
        active_reports = set(ACTIVE_ROW_REPORTS)
        needed = []
        if reports & active_reports:
            needed.append(self.active)
        if reports - active_reports:
            needed += [self.syllabus, self.unlisted, self.scheduled]
        for df in needed:
            df.write.format("noop").mode("overwrite").save()

    def release(self) -> None:
        for df in self._cache.values():
            if self._persist:
                df.unpersist()
        self._cache.clear()
