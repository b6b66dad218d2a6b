"""Held-out measures of binary classifiers as DataFrame aggregates.

Every measure is computed from one *score histogram*: a single pass over the
scored rows groups them by (group, score) and counts positives, negatives,
confusion cells and the summed log loss.  The histogram has at most one row
per distinct score, so AUC, ROC points, weighted F1, accuracy and log loss all
read the scored rows once, with partial aggregation before the shuffle.

Semantics:

* AUC is P(s+ > s-) + 1/2 P(s+ = s-) over (class-1, class-0) row pairs, the
  exact trapezoid area over all distinct scores; 1.0 with no class-0 rows and
  0.0 with no class-1 rows.
* Weighted F1 is sum over c in {0, 1} of (n_c / n) * 2TP_c / (2TP_c + FP_c +
  FN_c), a term being 0 when its denominator is 0; predictions other than 0
  and 1 count as misses for both classes.
* Log loss is the mean of -ln(p) with p, the probability of the true class,
  clipped to [1e-15, 1 - 1e-15].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxscreen import workspace
from voxscreen.operators.running import running_totals

EPSILON = 1e-15
COUNTS = ("n_pos", "n_neg", "tp", "fp", "tn", "fn", "other_pos", "other_neg", "loss_sum")


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Rows whose label is 0 or 1; unlabelled and odd labels are left out."""
    return df.where(F.col(label).isin(0, 1))


def _clipped_true_probability(label: Column, probability: Column) -> Column:
    p = F.when(label == 1, probability).otherwise(F.lit(1.0) - probability)
    return F.least(F.greatest(p, F.lit(EPSILON)), F.lit(1.0 - EPSILON))


def score_histogram(df: DataFrame, group: Sequence[str], label: str, score: str,
                    probability: str | None = None, prediction: str | None = None,
                    materialize: bool = True) -> DataFrame:
    """One row per (group, score) with the counts every measure needs.

    Only rows with label 0 or 1 are counted.  Columns: the group columns,
    `score`, n_pos, n_neg, tp, fp, tn, fn, other_pos, other_neg (class 1 or 0
    rows whose prediction is neither 0 nor 1) and loss_sum.

    Several measures read the histogram; with `materialize` it is written
    once to the session's checkpoint folder (a reliable checkpoint), so the
    scored rows are read in exactly one pass and a lost executor does not
    send every reader back to them.
    """
    hist = labelled(df, label).groupBy(*group, F.col(score).alias("score")).agg(*_counts(label, probability, prediction))
    if materialize:
        workspace.root(df.sparkSession)
        hist = hist.checkpoint(eager=True)
    return hist


def class_counts(df: DataFrame, group: Sequence[str], label: str, probability: str, prediction: str) -> DataFrame:
    """One row per group with the counts of `score_histogram`, for measures that
    don't depend on the order of scores; rows are summed before the shuffle."""
    return labelled(df, label).groupBy(*group).agg(*_counts(label, probability, prediction))


def _counts(label: str, probability: str | None, prediction: str | None) -> list[Column]:
    y = F.col(label).cast("int")
    pred = F.col(prediction).cast("double") if prediction else F.lit(None).cast("double")
    prob = F.col(probability).cast("double") if probability else F.lit(None).cast("double")
    odd = ~pred.isin(0.0, 1.0) | pred.isNull()
    return [F.count_if(y == 1).alias("n_pos"),
            F.count_if(y == 0).alias("n_neg"),
            F.count_if((y == 1) & (pred == 1.0)).alias("tp"),
            F.count_if((y == 0) & (pred == 1.0)).alias("fp"),
            F.count_if((y == 0) & (pred == 0.0)).alias("tn"),
            F.count_if((y == 1) & (pred == 0.0)).alias("fn"),
            F.count_if((y == 1) & odd).alias("other_pos"),
            F.count_if((y == 0) & odd).alias("other_neg"),
            F.sum(-F.log(_clipped_true_probability(y, prob))).alias("loss_sum")]


def _auc_from(pairs: Column, n_pos: Column, n_neg: Column) -> Column:
    return (F.when(n_neg == 0, F.lit(1.0))
            .when(n_pos == 0, F.lit(0.0))
            .otherwise(pairs / (n_pos.cast("double") * n_neg.cast("double"))))


def auc_by_group(hist: DataFrame, group: Sequence[str]) -> DataFrame:
    """Exact AUC per group from a score histogram: group, n_pos, n_neg, auc."""
    ranked = running_totals(hist, group, "score", ["n_neg"])
    return (ranked.groupBy(*group)
            .agg(F.sum("n_pos").alias("n_pos"),
                 F.sum("n_neg").alias("n_neg"),
                 F.sum(F.col("n_pos") * (F.col("n_neg_before") + F.col("n_neg") * 0.5)).alias("_pairs"))
            .select(*group, "n_pos", "n_neg",
                    _auc_from(F.col("_pairs"), F.col("n_pos"), F.col("n_neg")).alias("auc")))


def roc_points(hist: DataFrame, group: Sequence[str]) -> DataFrame:
    """One ROC point per group and distinct score t: shares of class-1 (tpr)
    and class-0 (fpr) rows scoring at least t; null when that class is absent."""
    ranked = running_totals(hist, group, "score", ["n_pos", "n_neg"])
    pos_ge = F.col("n_pos_total") - F.col("n_pos_before")
    neg_ge = F.col("n_neg_total") - F.col("n_neg_before")
    return ranked.select(
        *group, F.col("score").cast("double").alias("threshold"),
        F.when(F.col("n_pos_total") > 0, pos_ge / F.col("n_pos_total")).alias("tpr"),
        F.when(F.col("n_neg_total") > 0, neg_ge / F.col("n_neg_total")).alias("fpr"))


def binned_auc_by_group(hist: DataFrame, group: Sequence[str], num_bins: int = 1000) -> DataFrame:
    """AUC from a ROC curve down-sampled to about `num_bins` points per group.

    Distinct scores, taken from the highest, are merged in runs of
    floor(D / num_bins) consecutive thresholds (D distinct scores); with fewer
    than 2 * num_bins distinct scores nothing is merged and the area is exact.
    The per-bin table has at most about 2 * num_bins rows per group, so its
    window is bounded.
    """
    counted = hist.withColumn("_one", F.lit(1))
    ranked = running_totals(counted, group, "score", ["_one"])
    grouping = F.floor(F.col("_one_total") / num_bins)
    rank_desc = F.col("_one_total") - 1 - F.col("_one_before")
    binned = ranked.withColumn("_bin", F.when(grouping < 2, rank_desc).otherwise(F.floor(rank_desc / grouping)))
    bins = binned.groupBy(*group, "_bin").agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))
    w = Window.partitionBy(*group).orderBy("_bin")
    whole = Window.partitionBy(*group)
    curve = (bins
             .withColumn("_tp", F.sum("n_pos").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_fp", F.sum("n_neg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_P", F.sum("n_pos").over(whole))
             .withColumn("_N", F.sum("n_neg").over(whole)))
    curve = (curve
             .withColumn("_tpr", F.col("_tp") / F.col("_P"))
             .withColumn("_fpr", F.col("_fp") / F.col("_N"))
             .withColumn("_tpr0", F.coalesce(F.lag("_tpr").over(w), F.lit(0.0)))
             .withColumn("_fpr0", F.coalesce(F.lag("_fpr").over(w), F.lit(0.0))))
    return (curve.groupBy(*group)
            .agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"),
                 F.sum((F.col("_fpr") - F.col("_fpr0")) * (F.col("_tpr") + F.col("_tpr0")) / 2).alias("auc"))
            .where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)))


def _f1_term(tp: Column, fp: Column, fn: Column) -> Column:
    denom = 2 * tp + fp + fn
    return F.when(denom > 0, 2 * tp / denom).otherwise(F.lit(0.0))


def summary_by_group(hist: DataFrame, group: Sequence[str]) -> DataFrame:
    """Counts, accuracy, weighted F1 and log loss per group from a histogram."""
    sums = hist.groupBy(*group).agg(*[F.sum(c).alias(c) for c in COUNTS])
    n = F.col("n_pos") + F.col("n_neg")
    f1_pos = _f1_term(F.col("tp"), F.col("fp"), F.col("fn") + F.col("other_pos"))
    f1_neg = _f1_term(F.col("tn"), F.col("fn"), F.col("fp") + F.col("other_neg"))
    return sums.select(
        *group, n.cast("bigint").alias("n"),
        *[F.col(c) for c in COUNTS],
        ((F.col("n_pos") / n) * f1_pos + (F.col("n_neg") / n) * f1_neg).alias("f1"),
        ((F.col("tp") + F.col("tn")) / n).alias("accuracy"),
        (F.col("loss_sum") / n).alias("log_loss"))


def binary_report(scored: DataFrame, group: Sequence[str], label: str, score: str,
                  probability: str, prediction: str) -> DataFrame:
    """n, auc, f1, accuracy and log_loss per group, from one pass over `scored`
    (the histogram is materialized once and read by both the AUC and the
    counts)."""
    hist = score_histogram(scored, group, label, score, probability, prediction)
    auc = auc_by_group(hist, group).select(*group, "auc")
    summary = summary_by_group(hist, group)
    return (summary.join(auc, list(group))
            .where(F.col("n") > 0)
            .select(*group, "n", "auc", "f1", "accuracy", "log_loss"))


def add_group(df: DataFrame, name: str = "_all") -> DataFrame:
    """Add a constant grouping column for measures over a whole table."""
    return df.withColumn(name, F.lit(0))
