"""Choosing features that tell much about the diagnosis and little twice."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession

from voxscreen import workspace
from voxscreen.plans.common import small_frame, voice, voice_features
from voxscreen.plans.training import training_side
from voxscreen.sources.sinks import write_parquet

#: Length of a chosen list, and how far two scores may differ and still be tied.
CHOSEN = 103
TIE = 1e-9


def correlations(rows: DataFrame) -> np.ndarray:
    """Absolute Pearson correlations of the elements of `features` and, as the
    last one, `label`; 0 where one is constant.  The executors sum up a matrix
    whose size is set by the number of features."""
    scaled = MinMaxScaler(inputCol="features", outputCol="scaled").fit(rows).transform(rows)  # units have no say
    both = VectorAssembler(inputCols=["scaled", "label"], outputCol="both").transform(scaled).select("both")
    covariance = RowMatrix(MLUtils.convertVectorColumnsFromML(both, "both")).computeCovariance().toArray()
    spread = np.sqrt(np.diag(covariance))
    spread[spread < 1e-12] = np.inf
    return np.abs(covariance / np.outer(spread, spread))


def choose(r: np.ndarray, most: int = CHOSEN) -> list[tuple[int, float, float]]:
    """(feature, relevance, score) in order of choice.  The next feature has the
    greatest relevance, its correlation with the label, less its mean
    correlation with those chosen before; of tied ones it is the first."""
    relevance, between = r[-1, :-1], r[:-1, :-1]
    left, overlap, chosen = np.diag(between) > 0, np.zeros(len(relevance)), []
    while left.any() and len(chosen) < most:
        score = np.where(left, relevance - overlap / max(1, len(chosen)), -np.inf)
        best = int(np.flatnonzero(score >= score.max() - TIE)[0])
        chosen.append((best, float(relevance[best]), float(score[best])))
        left[best] = False
        overlap += between[best]
    return chosen


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """An ordered list of features chosen on the training side: position,
    feature_name, relevance and score.  It is also written as a feature list
    (list_name, position, feature_name), as exports and training take them."""
    names, rows = voice_features(voice(spark, folder)), training_side(spark, folder)
    found = [] if rows.limit(2).count() < 2 else choose(correlations(rows))
    chosen = small_frame(spark, [[k, names[i], relevance, score] for k, (i, relevance, score) in enumerate(found, 1)],
                         "position int, feature_name string, relevance double, score double")
    write_parquet(chosen.selectExpr("'selected' AS list_name", "position", "feature_name"), f"{workspace.new_run_dir(spark, 'select_features')}/feature_list")
    return chosen
