"""Screening models whose answer is linear in the measurements.

Scaling, principal components and logistic regression are linear one after the
other, so a fitted chain of them comes down to one weight per feature.  A line
is then scored by one product per feature instead of one per feature and
component, and what each feature adds to the answer can be told exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import MinMaxScalerModel, PCAModel, VectorAssembler, VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxscreen.functions.sqltext import as_double, double_array_of, double_lit, ident

#: Terms added up in one compiled expression; their sums are then added.
TERMS = 32


@dataclass(frozen=True)
class LinearModel:
    """The margin (log-odds of class 1) is `constant` plus the sum over all
    features of weight * (value - start)."""

    features: list[str]
    weights: np.ndarray
    starts: np.ndarray
    constant: float

    def margin(self) -> Column:
        """The margin of a row with all features; null if one is missing."""
        terms = [f"({as_double(c)} - {double_lit(s)}) * {double_lit(w)}" for c, w, s in zip(self.features, self.weights, self.starts)]
        sums = [" + ".join(terms[k : k + TERMS]) for k in range(0, len(terms), TERMS)]
        return F.expr(f"aggregate(array({', '.join(sums)}), {double_lit(self.constant)}, (done, x) -> done + x)")

    def margin_of_cells(self, cells: str) -> Column:
        """The margin of a row whose feature values are in one array column."""
        moved = f"zip_with({ident(cells)}, {double_array_of(self.starts)}, (x, s) -> x - s)"
        weighted = f"zip_with({moved}, {double_array_of(self.weights)}, (x, w) -> x * w)"
        return F.expr(f"aggregate({weighted}, {double_lit(self.constant)}, (done, x) -> done + x)")

    def margin_of(self, values: np.ndarray) -> float:
        """The margin of one row of feature values."""
        return float(self.constant + (self.weights * (values - self.starts)).sum())


def probability(margin: Column) -> Column:
    """The class-1 probability for a margin."""
    return 1 / (1 + F.exp(-margin))


def fold(model: PipelineModel | None) -> LinearModel | None:
    """The one linear model that a saved chain amounts to; None if a stage is
    not linear or the classifier isn't a binary logistic regression."""
    if model is None or not isinstance(model.stages[-1], LogisticRegressionModel) or model.stages[-1].numClasses != 2:
        return None
    weights, constant = model.stages[-1].coefficients.toArray(), float(model.stages[-1].intercept)
    starts = np.zeros(len(weights))
    for stage in reversed(model.stages[:-1]):
        if isinstance(stage, VectorAssembler):
            return LinearModel(stage.getInputCols(), weights, starts, constant)
        if starts.any():  # two scalings in one chain
            return None
        if isinstance(stage, VectorSlicer):
            taken = stage.getIndices()
            # the stage before tells how long its vector is; what it can't tell counts as left out
            whole = np.zeros(max(taken) + 1)
            np.add.at(whole, taken, weights)
            weights, starts = whole, np.zeros(len(whole))
        elif isinstance(stage, PCAModel):
            axes = stage.pc.toArray()
            weights = axes[:, : len(weights)] @ weights
            starts = np.zeros(len(weights))
        elif isinstance(stage, MinMaxScalerModel):
            low, high = stage.originalMin.toArray(), stage.originalMax.toArray()
            least, width = stage.getMin(), stage.getMax() - stage.getMin()
            constant_feature = high == low
            constant += float((weights * np.where(constant_feature, least + width / 2, least)).sum())
            weights = np.where(constant_feature, 0.0, weights * width / np.where(constant_feature, 1.0, high - low))
            starts = low
        else:
            return None
    return None


@dataclass(frozen=True)
class FeatureRange:
    """Mean, least and greatest value of each feature over some rows."""

    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray


def feature_range(rows: DataFrame, vector_col: str = "features") -> FeatureRange:
    """The range of a vector column's elements, in one distributed aggregate."""
    found = rows.select(Summarizer.metrics("mean", "min", "max").summary(F.col(vector_col)).alias("s")).select("s.*").first()
    return FeatureRange(*(np.asarray(found[name].toArray(), float) for name in ("mean", "min", "max")))


def effects(model: LinearModel, means: Sequence[float]) -> Column:
    """Per feature, the margin less what it would be with that feature at its mean."""
    return F.expr("array(" + ", ".join(
        f"({as_double(c)} - {double_lit(m)}) * {double_lit(w)}" for c, m, w in zip(model.features, means, model.weights)) + ")")
