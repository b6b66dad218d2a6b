"""SQL text for expressions over hundreds of columns.

Building one `Column` per feature costs several Py4J round trips each, which
for 753 features takes seconds before Spark plans anything.  The same
expression written as SQL text is parsed once on the JVM side.  These helpers
quote identifiers and literals so any column name or value is safe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_lit(value: str) -> str:
    """A string as a SQL literal, with quotes and backslashes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_lit(value: float) -> str:
    """A double as an exact SQL literal (shortest round-trip form)."""
    x = float(value)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    text = repr(x)
    if x < 0:
        return f"({text}D)"
    return f"{text}D"


def as_double(name: str) -> str:
    return f"CAST({ident(name)} AS DOUBLE)"


def double_array(cols: Sequence[str]) -> str:
    """array(cast(c1 as double), ...) over the columns, in order."""
    return "array(" + ", ".join(as_double(c) for c in cols) + ")"


def double_array_of(values: Sequence[float]) -> str:
    """A literal array of doubles."""
    return "array(" + ", ".join(double_lit(v) for v in values) + ")"
