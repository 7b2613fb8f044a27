"""Lookup lists used to pick audit targets: teachers, programmes, workplaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.sources.csvfeeds import teacher_labels


def teacher_directory(codebook: DataFrame) -> DataFrame:
    """Teachers with a ``name (id)`` label; names are shown exactly as stored."""
    return teacher_labels(codebook)


def optional_in(column: str, values) -> F.Column:
    """``column IN values``, or no filter at all when the list is empty."""
    values = [] if values is None else ([values] if isinstance(values, str) else list(values))
    return F.col(column).isin(values) if values else F.lit(True)


def programme_search(programmes: DataFrame, faculties=(), forms=(), types=()) -> DataFrame:
    """Programmes passing the optional filters, labelled for selection.

    ``<English name, else name> - <type initial>,<form initial>,<faculty>,<code>``;
    the label is null when any part is null.
    """
    name_en = F.col("name_en")
    shown = F.when(name_en.isNotNull() & (F.length(name_en) > 0), name_en).otherwise(F.col("name"))
    label = F.concat(
        shown, F.lit(" - "), F.substring("programme_type", 1, 1), F.lit(","),
        F.substring("study_form", 1, 1), F.lit(","), F.col("faculty"), F.lit(","), F.col("programme_code"),
    )
    cond = optional_in("faculty", faculties) & optional_in("study_form", forms) & optional_in("programme_type", types)
    return programmes.filter(cond).select("programme_id", label.alias("label"))


def workplace_list(workplaces: DataFrame, kind: str = "F") -> DataFrame:
    """Distinct codes of all faculties (``F``) or all departments (``K``)."""
    return workplaces.filter(F.col("workplace_type") == kind).select("workplace_code").distinct()
