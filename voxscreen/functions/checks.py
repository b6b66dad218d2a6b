"""Row checks and labels expressed as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxscreen.functions.sqltext import double_array, string_lit


def all_present(cols: Sequence[str]) -> Column:
    """True when every column is non-null and not NaN.

    One higher-order function over an array keeps the expression small for
    hundreds of columns, where a chain of ANDs makes planning slow.
    """
    return F.expr(f"forall({double_array(cols)}, x -> x IS NOT NULL AND NOT isnan(x))")


def all_non_null(cols: Sequence[str]) -> Column:
    """True when every column is non-null (NaN allowed)."""
    return F.expr(f"forall({double_array(cols)}, x -> x IS NOT NULL)")


def _names(cols: Sequence[str]) -> str:
    return "array(" + ", ".join(string_lit(c) for c in cols) + ")"


def invalid_columns(cols: Sequence[str]) -> Column:
    """Array of the names of null or NaN columns, in the given order."""
    flagged = (f"transform({double_array(cols)}, (x, i) -> "
               f"CASE WHEN x IS NULL OR isnan(x) THEN element_at({_names(cols)}, i + 1) END)")
    return F.expr(f"filter({flagged}, y -> y IS NOT NULL)")


def _first(cols: Sequence[str], test: str) -> Column:
    position = f"array_position(transform({double_array(cols)}, x -> {test}), true)"
    return F.expr(f"CASE WHEN {position} > 0 THEN element_at({_names(cols)}, CAST({position} AS INT)) END")


def first_null_column(cols: Sequence[str]) -> Column:
    """Name of the first null column in the given order, else null."""
    return _first(cols, "x IS NULL")


def first_nan_column(cols: Sequence[str]) -> Column:
    """Name of the first NaN column in the given order, else null."""
    return _first(cols, "isnan(x)")


def null_count(cols: Sequence[str]) -> Column:
    """How many of the columns are null, as an int."""
    return F.expr(f"size(filter({double_array(cols)}, x -> x IS NULL))")


def upload_status(file_name: Column | str) -> Column:
    """Status of a submitted file by the intake checks, applied in order.

    'no_file' when no file was attached, 'empty_name' for an empty name,
    'wrong_type' unless the name ends with '.csv' exactly (case-sensitive,
    nothing trimmed), otherwise 'accepted'.  The name is only ever data.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return (F.when(name.isNull(), F.lit("no_file"))
            .when(name == F.lit(""), F.lit("empty_name"))
            .when(~name.endswith(".csv"), F.lit("wrong_type"))
            .otherwise(F.lit("accepted")))


def is_accepted(file_name: Column | str) -> Column:
    """True exactly when `upload_status` is 'accepted'."""
    return upload_status(file_name) == F.lit("accepted")


def verdict(prediction: Column | str) -> Column:
    """'negative' for 0.0, 'positive' for 1.0, null for anything else."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return (F.when(p == 0.0, F.lit("negative"))
            .when(p == 1.0, F.lit("positive"))
            .otherwise(F.lit(None).cast("string")))
