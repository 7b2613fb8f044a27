"""Normalisation, deduplication, merges and partitioned landing of the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import quoted_names, subject_key, with_parsed_ids
from rosterlens.operators import first_per_key, unique_in_group
from rosterlens.plans.inputs import syllabus as build_syllabus
from rosterlens.schemas import ID_COLUMNS, ROLES, SUBJECT_KEY

CATALOGUE_KEY = ["department", "code", "year", "semester"]


def normalise_timetable(timetable: DataFrame) -> DataFrame:
    """Drop the semester, parse teacher ids into a list, add ``department/code``."""
    parsed = with_parsed_ids(timetable.drop("semester"), ["teacher_ids"])
    return parsed.withColumn("subject_key", subject_key())


def normalise_catalogue(catalogue: DataFrame) -> DataFrame:
    """Parse rosters and combined-form hours; expand load lists to scalar rows; add the key.

    A load list of k elements gives k rows (every combination across the
    three loads); a null load list keeps one row with a null load.
    """
    lists = [*ID_COLUMNS, "combined_form_hours"]
    load_names = {r.load: f"__list_{r.load}" for r in ROLES}
    parsed = with_parsed_ids(with_parsed_ids(catalogue, lists), list(load_names), load_names)
    for r in ROLES:
        parsed = parsed.withColumn(r.load, F.explode_outer(f"__list_{r.load}")).drop(f"__list_{r.load}")
    return parsed.select(*catalogue.columns).withColumn("subject_key", subject_key())


def parse_id_lists(timetable: DataFrame) -> DataFrame:
    """Each distinct non-null teacher id text with its parsed list."""
    texts = timetable.select(F.col("teacher_ids").alias("raw_text")).filter(F.col("raw_text").isNotNull()).distinct()
    return with_parsed_ids(texts, ["raw_text"], {"raw_text": "ids"})


def roster_with_names(catalogue: DataFrame) -> DataFrame:
    """Roster ids paired by position with the quoted names, per syllabus row and role."""
    syl = build_syllabus(catalogue)
    parts = None
    for r in ROLES:
        ids = F.coalesce(F.col(r.ids), F.array().cast("array<bigint>"))
        names = F.coalesce(quoted_names(r.names), F.array().cast("array<string>"))
        part = syl.select(
            *SUBJECT_KEY, "title", F.lit(r.name).alias("role"),
            F.posexplode(F.arrays_zip(ids.alias("teacher_id"), names.alias("name"))).alias("pos", "pair"),
        ).select(
            *SUBJECT_KEY, "title", "role", (F.col("pos") + 1).cast("int").alias("position"),
            F.col("pair.teacher_id").alias("teacher_id"), F.col("pair.name").alias("name"),
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def volatile_column_dedupe(catalogue: DataFrame) -> DataFrame:
    """Drop semester and fetch time, deduplicate, then drop the enrolment columns."""
    return (
        catalogue.drop("semester", "fetched_at").distinct()
        .drop("student_count", "enrolled_a", "enrolled_b", "enrolled_c")
    )


def unique_code_subjects(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows whose code occurs in no other row of the same year."""
    return unique_in_group(catalogue, ["code", "year"]).select(*catalogue.columns)


def latest_timetable(rows: DataFrame) -> DataFrame:
    """One row per event: the latest ``fetched_at``; on a tie the department feed wins.

    A grouped ``max`` over a struct, so late-arriving older rows never win
    and the result does not depend on arrival order or batching.
    """
    ordered = F.struct(
        F.col("fetched_at").alias("__at"),
        (F.col("source_feed") == "department").alias("__dept"),
        *[F.col(c).alias(c) for c in rows.columns],
    )
    best = rows.groupBy("event_id").agg(F.max(ordered).alias("__best"))
    return best.select(*[F.col("__best")[c].alias(c) for c in rows.columns])


def merge_timetable(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of fetched timetable rows into the current timetable."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_timetable(rows)


def latest_catalogue(rows: DataFrame) -> DataFrame:
    """One row per (department, code, year, semester): latest fetch, ties by the rest as text."""
    keyed = rows
    for c in CATALOGUE_KEY:
        keyed = keyed.filter(F.col(c).isNotNull())
    ranked = keyed.withColumns({
        "__untimed": F.col("fetched_at").isNull(),
        "__age": -F.unix_micros("fetched_at"),
    })
    first = first_per_key(ranked, CATALOGUE_KEY, ["__untimed", "__age"])
    return first.select(*rows.columns)


def rejected_catalogue_rows(rows: DataFrame) -> DataFrame:
    """Catalogue rows with a null key column, kept apart instead of merged."""
    cond = F.lit(False)
    for c in CATALOGUE_KEY:
        cond = cond | F.col(c).isNull()
    return rows.filter(cond)


def merge_catalogue(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if current is None else current.unionByName(batch)
    return latest_catalogue(rows)


def partition_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per (year, department) partition of a landed table."""
    return df.groupBy("year", "department").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "year", "department", "rows"
    )


def land_partitioned(df: DataFrame, path: str) -> None:
    """Write a table partitioned by year and department, replacing only the partitions present.

    The table keeps all its columns as data. The folders are named by copies of
    year and department with a letter before them, so that empty text and null
    stay apart. Rows are clustered with a rebalance hint: each task writes few
    folders while adaptive execution splits a hot department over several tasks.
    """
    parts = {f"{c}_part": F.concat(F.lit("v"), F.col(c)) for c in ("year", "department")}
    (df.withColumns(parts).hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def mismatched_columns(base_schema, batch_schema) -> dict[str, list[str]]:
    """Columns of ``batch_schema`` whose type differs from the base column of the same name.

    Returns base type (as a simple string) -> column names; it reads schemas
    only, no data.
    """
    base = {f.name: f.dataType for f in base_schema.fields}
    out: dict[str, list[str]] = {}
    for f in batch_schema.fields:
        if f.name in base and base[f.name] != f.dataType:
            out.setdefault(base[f.name].simpleString(), []).append(f.name)
    return out


def null_out(df: DataFrame, columns) -> DataFrame:
    """Zero-length text becomes null in the given columns; white space is kept."""
    return df.withColumns({c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in columns})


def _conformed(source, f) -> Column:
    """A batch column as the base column ``f``; null where it can't be read."""
    c = F.col(f"`{f.name}`")
    if source == f.dataType:
        return c
    return (F.nullif(c, F.lit("")) if source.simpleString() == "string" else c).try_cast(f.dataType)


def unreadable(base_schema, batch: DataFrame) -> Column:
    """Whether a row of ``batch`` holds a value, other than empty text, that its base column can't take."""
    have = {f.name: f.dataType for f in batch.schema.fields}
    bad = F.lit(False)
    for f in base_schema.fields:
        if f.name in have and have[f.name] != f.dataType:
            c = F.col(f"`{f.name}`")
            bad = bad | (c.isNotNull() & (c.cast("string") != "") & _conformed(have[f.name], f).isNull())
    return bad


def conform_batch(base_schema, batch: DataFrame) -> DataFrame:
    """Shape a fetched batch like the base table before appending it.

    Columns are matched by name; those that the batch lacks are null. Where
    types differ, empty text becomes null and other values are cast. Nothing
    is lost in silence: a column that the base lacks is an error, and so is a
    value that can't be cast, when it is read. Take such rows out first with
    :func:`unreadable` to keep them apart.
    """
    have = {f.name: f.dataType for f in batch.schema.fields}
    unknown = sorted(set(have) - set(base_schema.names))
    if unknown:
        raise ValueError(f"the base table has no column {', '.join(unknown)}")
    cols = []
    for f in base_schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        value = _conformed(have[f.name], f)
        if have[f.name] != f.dataType:
            text = F.col(f"`{f.name}`").cast("string")
            said = F.concat(F.lit(f"column {f.name} can't take the value "), text)
            value = F.when((text != "") & value.isNull(), F.raise_error(said).cast(f.dataType)).otherwise(value)
        cols.append(value.alias(f.name))
    return batch.select(*cols)


def conform_append(base: DataFrame, *batches: DataFrame) -> DataFrame:
    """Append fetched batches to the base table after conforming each to its types."""
    out = base
    for b in batches:
        out = out.unionByName(conform_batch(base.schema, b))
    return out
