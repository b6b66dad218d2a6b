"""Column expressions shared by the jobs: key hashing, row checks, verdicts."""

from voxscreen.functions.checks import (
    all_non_null,
    all_present,
    first_nan_column,
    first_null_column,
    invalid_columns,
    null_count,
    upload_status,
    verdict,
    is_accepted,
)
from voxscreen.functions.keys import key_hash, keyed_fold, keyed_side

__all__ = [
    "all_non_null",
    "all_present",
    "first_nan_column",
    "first_null_column",
    "null_count",
    "invalid_columns",
    "is_accepted",
    "key_hash",
    "keyed_fold",
    "keyed_side",
    "upload_status",
    "verdict",
]
