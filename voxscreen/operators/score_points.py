"""Small summaries of scored rows that can be added to one another.

A summary lists some scores of a group with the class-1 and class-0 rows that
each stands for.  Scores are merged only while they hold at most one part in
`PARTS` of either class, so an AUC from summaries differs from the exact one by
at most 2 / PARTS however many summaries it spans, and not at all when each
class has at most PARTS rows.  Any union of summaries is a summary again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxscreen.operators.running import running_totals

PARTS = 2000
COUNTS = ("n_pos", "n_neg")


def condense(points: DataFrame, group: Sequence[str], parts: int = PARTS) -> DataFrame:
    """At most about 2 * `parts` rows (*group, score, n_pos, n_neg) per group.

    `points` has the same columns, in any number of rows per score: counted
    scores, or summaries of several batches to be made one.  It is read more
    than once, so it should be a stored table.
    """
    once = points.groupBy(*group, "score").agg(*[F.sum(c).alias(c) for c in COUNTS])
    placed = running_totals(once, group, "score", COUNTS)
    slices = [F.floor(F.col(f"{c}_before") / F.greatest(F.col(f"{c}_total"), F.lit(1)) * parts).alias(f"_{c}") for c in COUNTS]
    # only the last score of a slice can reach beyond it, so that one stands for all
    return (placed.groupBy(*group, *slices).agg(F.max("score").alias("score"), *[F.sum(c).alias(c) for c in COUNTS])
            .select(*group, "score", *COUNTS))
