"""What changed in the timetable, and what should change in the catalogue because of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions import parse_id_text, sorted_distinct_ids, with_parsed_ids
from rosterlens.plans.inputs import syllabus, teacher_names
from rosterlens.plans.landing import latest_timetable
from rosterlens.schemas import ROLES, SUBJECT_KEY

VERSION = ("event_id", "fetched_at", "source_feed")


def _ids(c: Column | str) -> Column:
    return F.coalesce(c, F.array().cast("array<bigint>"))


def change_notices(timetable: DataFrame) -> DataFrame:
    """One row for each teacher, event version and column that differs from the event's version before.

    A version is what one fetch brought; where several feeds delivered the
    event then, the first feed by name counts. Teachers of either version are
    told; an event without any gives a row without a teacher. Only events
    fetched at several instants have anything to compare, so only their rows
    are shuffled.
    """
    fields = [c for c in timetable.columns if c not in VERSION]
    again = timetable.groupBy("event_id").agg(F.min("fetched_at").alias("__first"), F.max("fetched_at").alias("__last")).filter("__first < __last")
    rows = timetable.join(again.select("event_id"), "event_id", "left_semi")
    row = F.struct("source_feed", *[F.col(c).cast("string").alias(c) for c in fields])
    versions = rows.groupBy("event_id", "fetched_at").agg(F.min(row).alias("now"))
    before = F.lag("now").over(Window.partitionBy("event_id").orderBy("fetched_at"))
    changes = F.array_compact(F.array(*[
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.struct(
            F.lit(c).alias("field"), F.col(f"before.{c}").alias("old_value"), F.col(f"now.{c}").alias("new_value")))
        for c in fields
    ]))
    told = sorted_distinct_ids(F.concat(_ids(parse_id_text("before.teacher_ids")), _ids(parse_id_text("now.teacher_ids"))))
    changed = versions.withColumn("before", before).filter("before is not null").select(
        "event_id", F.col("fetched_at").alias("changed_at"), told.alias("told"), F.inline(changes))
    return changed.select(F.explode_outer("told").alias("teacher_id"), "event_id", "changed_at", "field", "old_value", "new_value")


def scheduled_rosters(timetable: DataFrame, codebook: DataFrame) -> DataFrame:
    """Per subject and role, the teachers of its live events as (id, name), ascending by id.

    Live events are the latest fetched ones that aren't cancelled. Names come
    from the codebook, for teachers missing there from the timetable, else the
    id stands in. Roles without a scheduled teacher are empty lists.
    """
    columns = [*SUBJECT_KEY, "event_type"]
    live = latest_timetable(timetable.select("event_id", "fetched_at", "source_feed", "cancelled", *columns, "teacher_ids", "teacher_names_shares"))
    live = with_parsed_ids(live.filter(~F.col("cancelled").eqNullSafe("A")), ["teacher_ids"])
    named = F.arrays_zip(F.col("teacher_ids"), F.regexp_extract_all("teacher_names_shares", F.lit("'([^']*)'"), 1).alias("names"))
    taught = live.select(*columns, F.explode(named).alias("t")).filter("t.teacher_ids is not null").groupBy(
        *columns, F.col("t.teacher_ids").alias("teacher_id")).agg(F.max("t.names").alias("said"))
    name = F.replace(F.trim(F.coalesce("teacher_name", "said", F.col("teacher_id").cast("string"))), F.lit("'"), F.lit("’"))
    teacher = F.struct("teacher_id", name.alias("name"))
    return taught.join(teacher_names(codebook), "teacher_id", "left").groupBy(*SUBJECT_KEY).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("event_type") == r.event_type, teacher))).alias(f"__{r.name}") for r in ROLES])


def proposed_rosters(catalogue: DataFrame, rosters: DataFrame) -> DataFrame:
    """Subjects and roles whose declared roster differs from the scheduled teachers (see :func:`scheduled_rosters`)."""
    roles = F.array(*[
        F.struct(F.lit(r.name).alias("role"), sorted_distinct_ids(_ids(r.ids)).alias("declared_ids"), F.col(f"__{r.name}.teacher_id").alias("proposed_ids"))
        for r in ROLES
    ])
    compared = syllabus(catalogue).join(rosters, SUBJECT_KEY).select(*SUBJECT_KEY, F.inline(roles))
    return compared.filter((F.size("proposed_ids") > 0) & (F.col("declared_ids") != F.col("proposed_ids")))


def corrected_catalogue(catalogue: DataFrame, rosters: DataFrame) -> DataFrame:
    """The catalogue with the scheduled teachers as rosters; a row that already names the same people keeps its text."""
    joined = catalogue.join(rosters, SUBJECT_KEY, "left")
    new = {}
    for r in ROLES:
        own = F.col(f"__{r.name}")
        differs = (F.size(own) > 0) & (sorted_distinct_ids(_ids(parse_id_text(r.ids))) != own["teacher_id"])
        differs = F.coalesce(differs, F.lit(False))
        new[r.ids] = F.when(differs, F.array_join(own["teacher_id"].cast("array<string>"), ", ")).otherwise(F.col(r.ids))
        names = F.transform(own["name"], lambda n: F.concat(F.lit("'"), n, F.lit("'")))
        new[r.names] = F.when(differs, F.array_join(names, ", ")).otherwise(F.col(r.names))
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in catalogue.columns])
