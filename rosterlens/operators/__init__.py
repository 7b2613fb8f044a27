"""Generic, domain-free DataFrame operators used by the audit plans."""

from rosterlens.operators.reconcile import (
    distinct_keys,
    field_changes,
    first_per_key,
    having_key_in,
    null_counts,
    unique_in_group,
)

__all__ = [
    "distinct_keys",
    "field_changes",
    "first_per_key",
    "having_key_in",
    "null_counts",
    "unique_in_group",
]
