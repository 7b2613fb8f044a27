"""Scalar and array column expressions (id-list parsing, membership, rendering)."""

from rosterlens.functions.columns import (
    academic_year,
    contains,
    dated,
    has_load,
    join_list,
    members_not_in,
    parse_id_text,
    parse_int_text,
    quoted_names,
    scalar_to_list,
    sorted_distinct_ids,
    strip_white_space,
    subject_key,
    with_parsed_ids,
)

__all__ = [
    "academic_year",
    "contains",
    "dated",
    "has_load",
    "join_list",
    "members_not_in",
    "parse_id_text",
    "parse_int_text",
    "quoted_names",
    "scalar_to_list",
    "sorted_distinct_ids",
    "strip_white_space",
    "subject_key",
    "with_parsed_ids",
]
