"""Generic table operators built from Spark built-ins."""

from branchwise.operators.ordinal import attach_offsets, global_positions, with_row_index
from branchwise.operators.relational import (
    count_by_key,
    drop_columns,
    keep_first,
    null_safe_join,
    require_columns,
    sort_by_key,
)

__all__ = [
    "attach_offsets",
    "count_by_key",
    "drop_columns",
    "global_positions",
    "keep_first",
    "null_safe_join",
    "require_columns",
    "sort_by_key",
    "with_row_index",
]
