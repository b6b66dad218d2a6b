"""How rows reach the classifiers.  The rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from voxscreen.operators.training import Candidate, binary_label, cross_validate, fit_chain, fit_on_all


@pytest.fixture()
def rows(spark):
    made = spark.range(0, 300, 1, 30).withColumn("class", F.col("id") % 2)
    values = F.array(*[F.rand(k) + F.col("class") * k / 4 for k in range(4)])
    return made.select(binary_label("class"), (F.col("id") % 3).alias("fold"), array_to_vector(values).alias("features")).cache()


@pytest.fixture()
def fitted_on(monkeypatch):
    """(partitions, whether they are stored) of the rows of each fit."""
    seen = []
    for kind in (GBTClassifier, RandomForestClassifier):
        def fit(self, rows, params=None, original=kind.fit):
            seen.append((rows.rdd.getNumPartitions(), rows.storageLevel.useMemory))
            return original(self, rows)
        monkeypatch.setattr(kind, "fit", fit)
    return seen


BOOSTED = Candidate(1, "boosted", 2, max_iter=2, max_depth=2)


def test_validation_fits_boosted_trees_on_few_partitions(rows, fitted_on):
    scores = cross_validate(rows, [BOOSTED], parallelism=1)
    assert [n for n, _ in fitted_on] == [1, 1, 1] and all(s.auc > 0.6 for s in scores)


def test_chain_fits_boosted_trees_on_few_partitions(rows, fitted_on):
    assert fit_chain(BOOSTED, rows).stages[-1].getNumTrees == 2
    assert [n for n, _ in fitted_on] == [1]


def test_chain_stores_the_components(rows, fitted_on):
    fit_chain(Candidate(1, "forest", 2, max_depth=2, num_trees=2), rows)
    assert fitted_on == [(30, True)]


def test_refit_fits_boosted_trees_on_few_partitions(rows, fitted_on):
    fit_on_all(BOOSTED, rows)
    fit_on_all(BOOSTED, rows, k_fit=3)
    assert [n for n, _ in fitted_on] == [1, 1]
