"""Fitting principal axes.

The covariance matrix is summed up by the executors; its size is set by the
number of features alone.  NumPy finds its axes.  MLlib's own PCA takes them
from a singular value decomposition which, without a native LAPACK, takes
seconds and can return a minor axis in the place of a major one.  The result is
a stock `PCAModel`, so saved chains load anywhere.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame


def principal_axes(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k axes of greatest variance as columns, and each one's share of all
    variance.  Each axis's element of largest magnitude is positive."""
    variances, axes = np.linalg.eigh(covariance)
    axes = axes[:, ::-1][:, :k]
    largest = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    variances = np.maximum(variances[::-1], 0)
    return axes * np.where(largest < 0, -1.0, 1.0), variances[:k] / (variances.sum() or 1.0)


def fit_pca(rows: DataFrame, k: int, input_col: str = "scaled", output_col: str = "components") -> PCAModel:
    """Fit k principal axes of a vector column; fails if it has fewer elements."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(input_col), input_col)
    covariance = RowMatrix(vectors).computeCovariance().toArray()
    if k > len(covariance):
        raise ValueError(f"{k} components of {len(covariance)} features")
    axes, shares = principal_axes(covariance, k)
    fitted = JavaWrapper._new_java_obj("org.apache.spark.ml.feature.PCAModel", f"PCA_{uuid.uuid4().hex[:12]}",
                                       DenseMatrix(*axes.shape, axes.ravel(order="F")), DenseVector(shares))
    model = PCAModel(fitted)
    model.set(model.k, k)
    return model.setInputCol(input_col).setOutputCol(output_col)


def fit_with_pca(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit a pipeline whose PCA stages are fitted by `fit_pca`."""
    fitted = []
    for stage in pipeline.getStages():
        if isinstance(stage, PCA):
            stage = fit_pca(rows, stage.getK(), stage.getInputCol(), stage.getOutputCol())
        elif hasattr(stage, "fit"):
            stage = stage.fit(rows)
        fitted.append(stage)
        rows = stage.transform(rows)
    return PipelineModel(stages=fitted)
