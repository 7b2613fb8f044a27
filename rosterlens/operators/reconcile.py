"""Generic reconciliation operators.

They take key and column names as arguments and know nothing about courses,
so the audit rules can be written once and reused for every role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], derived: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the least by ``order_by``, ties broken by the other columns.

    The tie-break compares the remaining columns in table order as text by
    code point, nulls first, so the choice is deterministic whatever the
    input order or partitioning.  It is a grouped ``min`` over a struct, so
    Spark combines map-side before the shuffle instead of sorting every row
    of a key in one task.  ``derived`` columns follow from the others, so
    they come along without being compared as text.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    types = dict(df.dtypes)
    tie: list[Column] = []
    carried: list[Column] = []
    for c in rest:
        if c in derived:
            carried.append(F.col(c).alias(c))
        elif types[c] == "string":
            tie.append(F.col(c).alias(c))
        else:
            tie.append(F.col(c).cast("string").alias(f"__text_{c}"))
            carried.append(F.col(c).alias(c))
    packed = F.struct(*[F.col(c).alias(c) for c in order_by], *tie, *carried)
    first = df.groupBy(*keys).agg(F.min(packed).alias("__first"))
    return first.select(*[F.col(c) if c in keys else F.col("__first")[c].alias(c) for c in df.columns])


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples; a grouped projection Spark pre-aggregates map-side."""
    return df.select(*keys).distinct()


def having_key_in(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (exact match; a null part matches nothing)."""
    return df.join(distinct_keys(other, keys), list(keys), "left_semi")


def unique_in_group(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Keep every row of the groups holding exactly one row; drop whole larger groups."""
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") == 1)
    return df.join(counts.select(*group), list(group), "left_semi")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column with its null count, from a single aggregation pass."""
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count"))
             for c in df.columns]
    return agg.select(F.inline(F.array(*pairs))).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count"
    )


def field_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], fields: Sequence[str],
                  old_name: str = "old_value", new_name: str = "new_value") -> DataFrame:
    """Per key present in both frames, one row per field whose text value differs (null equals null).

    ``old`` and ``new`` carry the key columns and each field already
    rendered as text.  The comparison is one join and an ``inline`` of the
    changed fields, not one join per field.
    """
    keys = list(keys)
    a = old.select(*keys, *[F.col(f).alias(f"__old_{f}") for f in fields])
    b = new.select(*keys, *[F.col(f).alias(f"__new_{f}") for f in fields])
    both = a.join(b, keys)
    changes = F.array(*[
        F.when(~F.col(f"__old_{f}").eqNullSafe(F.col(f"__new_{f}")), F.struct(
            F.lit(f).alias("field"), F.col(f"__old_{f}").alias(old_name), F.col(f"__new_{f}").alias(new_name)
        ))
        for f in fields
    ])
    return both.select(*keys, F.inline(F.filter(changes, lambda x: x.isNotNull())))
