"""Column layout of the recording tables.

The labelled table holds identifying and descriptive columns, the feature
columns (gender followed by the speech measurements in file order) and the
integer diagnosis `class`.  Landed upload lines hold the same feature columns
without `class`, keyed by (upload_id, row_no).  Feature lists are always
derived from a table's own schema so the code does not depend on one export
layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LABEL = "class"
RECORDING_KEY = "recording_id"
SUBJECT_KEY = "subject_id"
# Columns of the labelled table that identify or describe a recording and
# therefore never enter a model.
DESCRIPTIVE_COLUMNS = ("recording_id", "subject_id", "recording_site", "recorded_at")
LINE_KEY = ("upload_id", "row_no")
# The first feature is the speaker's gender; the rest are measurements.
GENDER = "gender"


def resolve_column(df: DataFrame, name: str) -> str:
    """Return the table's spelling of `name`, matched without regard to case."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ValueError(f"column {name!r} not found")
    if len(matches) > 1 and name in matches:
        return name
    return matches[0]


def features_except(df: DataFrame, label: str = LABEL,
                    exclude: tuple[str, ...] | list[str] = DESCRIPTIVE_COLUMNS) -> list[str]:
    """Every column except the label and the excluded ones, in table order.

    The label is matched case-insensitively and must exist; an excluded name
    listed twice is excluded once.
    """
    label_name = resolve_column(df, label)
    dropped = {label_name.lower()} | {e.lower() for e in exclude}
    return [c for c in df.columns if c.lower() not in dropped]


def measurement_columns(features: list[str]) -> list[str]:
    """The measurement part of a feature list (everything after gender)."""
    return [c for c in features if c != GENDER]
