"""Answers of the saved logistic model, explained and bounded.

The model's log-odds are a sum over the features (`operators/linear.py`), so
each feature's part in an answer is exact, and so is the range of answers that
missing measurements leave open.  Lines are scored where they lie; only keys
and results are shuffled, to drop repeated deliveries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxscreen.columns import LINE_KEY
from voxscreen.functions.checks import all_present
from voxscreen.functions.sqltext import double_array_of, double_lit, string_lit
from voxscreen.operators.linear import FeatureRange, LinearModel, effects, feature_range, fold, probability
from voxscreen.plans.training import family_model, training_side
from voxscreen.sources.tables import read_table

EXPLAINED = "upload_id bigint, row_no int, probability double, margin double, base double, effects array<double>, top_feature string"
BOUNDED = "upload_id bigint, row_no int, n_missing int, probability double, lowest double, highest double, verdict string"


def explained(lines: DataFrame, model: LinearModel, ranges: FeatureRange) -> DataFrame:
    """Per line with all features: key, probability, margin, the margin of an
    average recording (`base`), each feature's effect on the margin in the
    model's order, and the first feature with the greatest effect."""
    names = "array(" + ", ".join(string_lit(c) for c in model.features) + ")"
    greatest = "array_position(transform(effects, x -> abs(x)), array_max(transform(effects, x -> abs(x))))"
    scored = lines.where(all_present(model.features)).select(*LINE_KEY, model.margin().alias("margin"), effects(model, ranges.mean).alias("effects"))
    return (scored.dropDuplicates(list(LINE_KEY))
            .select(*LINE_KEY, probability(F.col("margin")).alias("probability"), "margin", F.lit(model.margin_of(ranges.mean)).alias("base"), "effects",
                    F.expr(f"element_at({names}, cast({greatest} as int))").alias("top_feature")))


def bounded(lines: DataFrame, model: LinearModel, ranges: FeatureRange) -> DataFrame:
    """Per line that lacks a feature: key, how many, the probability with means
    in their place, and the least and greatest one that values within `ranges`
    allow.  There is a verdict only where all of these agree."""
    ends = np.stack([(ranges.low - ranges.mean) * model.weights, (ranges.high - ranges.mean) * model.weights])

    def with_missing(at: np.ndarray) -> str:
        """The margin if each missing feature has the given effect."""
        base = double_lit(model.margin_of(ranges.mean))
        return f"aggregate(zip_with(effects, {double_array_of(at)}, (x, e) -> coalesce(x, e)), {base}, (done, x) -> done + x)"

    found = lines.where(~all_present(model.features)).select(*LINE_KEY, effects(model, ranges.mean).alias("effects"))
    found = found.withColumn("effects", F.expr("transform(effects, x -> nanvl(x, NULL))")).dropDuplicates(list(LINE_KEY))
    return found.select(
        *LINE_KEY, F.expr("size(filter(effects, x -> x is null))").alias("n_missing"),
        *[probability(F.expr(with_missing(at))).alias(name) for name, at in (
            ("probability", np.zeros(len(model.weights))), ("lowest", ends.min(axis=0)), ("highest", ends.max(axis=0)))],
    ).withColumn("verdict", F.when(F.col("lowest") > 0.5, "positive").when(F.col("highest") <= 0.5, "negative"))


def _saved(spark: SparkSession, folder: str) -> tuple[LinearModel, FeatureRange] | None:
    model = fold(family_model(spark, folder, "logistic"))
    return model and (model, feature_range(training_side(spark, folder)))


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each measurement moved the saved model's answer for every
    scorable landed line away from that for an average training recording."""
    saved = _saved(spark, folder)
    return explained(read_table(spark, folder, "upload_rows"), *saved) if saved else spark.createDataFrame([], EXPLAINED)


def score_incomplete_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Answers for landed lines that lack measurements, with the range of
    answers that these could lead to."""
    saved = _saved(spark, folder)
    return bounded(read_table(spark, folder, "upload_rows"), *saved) if saved else spark.createDataFrame([], BOUNDED)
