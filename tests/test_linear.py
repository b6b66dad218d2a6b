"""The folded linear model against the chain it comes from, and its explanations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.conftest import data_dir
from voxscreen.columns import LINE_KEY
from voxscreen.functions.checks import all_present
from voxscreen.operators.linear import FeatureRange, fold
from voxscreen.plans import explaining, training, uploads
from voxscreen.plans.common import voice, voice_features


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def model(spark, folder):
    return training.family_model(spark, folder, "logistic")


def by_line(df):
    return {(r.upload_id, r.row_no): r for r in df.collect()}


def test_one_sum_scores_like_the_chain(spark, folder, model):
    features = voice_features(voice(spark, folder))
    lines = spark.read.parquet(f"{folder}/upload_rows.parquet").where(all_present(features))
    chain = by_line(model.transform(lines).select(*LINE_KEY, vector_to_array("probability")[1].alias("p"), "prediction"))
    one = by_line(uploads.batch_score(spark, folder))
    assert set(one) == set(chain) and len(one) > 20
    assert all(abs(one[k].probability - chain[k].p) < 1e-9 and one[k].prediction == chain[k].prediction for k in chain)


def test_effects_add_up_and_are_exact(spark, folder, model):
    found = by_line(explaining.explain_scores(spark, folder))
    scores = by_line(uploads.batch_score(spark, folder))
    features = voice_features(voice(spark, folder))
    assert set(found) == set(scores) and len({r.base for r in found.values()}) == 1
    for key, r in found.items():
        assert r.probability == pytest.approx(scores[key].probability, abs=1e-12)
        assert r.margin == pytest.approx(np.log(r.probability / (1 - r.probability)), rel=1e-6, abs=1e-6)
        assert r.base + sum(r.effects) == pytest.approx(r.margin, rel=1e-6, abs=1e-6)
        assert r.effects[features.index("tqwt_217")] == 0  # the same in all recordings
        assert r.top_feature == features[int(np.argmax(np.abs(r.effects)))]
    # with its top feature at the mean, a line is answered as the effect says
    means = dict(zip(features, explaining.feature_range(training.training_side(spark, folder)).mean))
    (upload, row), first = next(iter(found.items()))
    line = spark.read.parquet(f"{folder}/upload_rows.parquet").where(f"upload_id = {upload} and row_no = {row}").limit(1)
    changed = model.transform(line.withColumn(first.top_feature, F.lit(float(means[first.top_feature])))).select(vector_to_array("rawPrediction")[1]).first()[0]
    assert first.margin - changed == pytest.approx(max(first.effects, key=abs), rel=1e-6)


def test_incomplete_lines_are_bounded(spark, folder, model):
    linear = fold(model)
    ranges = explaining.feature_range(training.training_side(spark, folder))
    found = by_line(explaining.score_incomplete_lines(spark, folder))
    lines = {}
    for r in spark.read.parquet(f"{folder}/upload_rows.parquet").collect():
        values = np.array([np.nan if r[c] is None else r[c] for c in linear.features], float)
        if np.isnan(values).any():
            lines[r.upload_id, r.row_no] = values
    assert set(found) == set(lines) and lines
    for key, values in lines.items():
        gone, r = np.isnan(values), found[key]
        best = np.where(linear.weights > 0, ranges.high, ranges.low)
        worst = np.where(linear.weights > 0, ranges.low, ranges.high)
        want = [1 / (1 + np.exp(-linear.margin_of(np.where(gone, fill, values)))) for fill in (worst, ranges.mean, best)]
        assert [r.lowest, r.probability, r.highest] == pytest.approx(want, abs=1e-9)
        assert r.n_missing == gone.sum() and r.lowest <= r.probability <= r.highest
        assert r.verdict == ("positive" if r.lowest > 0.5 else "negative" if r.highest <= 0.5 else None)


def test_missing_values_can_leave_the_answer_open(spark):
    from voxscreen.operators.linear import LinearModel

    model = LinearModel(["a", "b"], np.array([1.0, 0.0]), np.zeros(2), -1.0)
    ranges = FeatureRange(np.array([2.0, 5.0]), np.array([0.0, 5.0]), np.array([3.0, 5.0]))
    rows = [(1, 1, None, 1.0), (1, 2, 4.0, None), (1, 2, 4.0, None), (1, 3, float("nan"), None), (1, 4, 1.0, 1.0)]
    found = by_line(explaining.bounded(spark.createDataFrame(rows, "upload_id long, row_no int, a double, b double"), model, ranges))
    assert {k[1]: (r.n_missing, r.verdict, r.lowest == r.highest) for k, r in found.items()} == {1: (1, None, False), 2: (1, "positive", True), 3: (2, None, False)}


def test_fits_read_blocks_of_equal_size(spark):
    """Whatever the layout of the labelled table, all fits read 128 blocks."""
    rows = training.training_rows(spark, data_dir("sf0.1"))
    sizes = [r["count"] for r in rows.groupBy(F.col("_metadata.file_name")).count().collect()]
    assert len(sizes) == 128 and max(sizes) - min(sizes) <= 2
    assert sum(sizes) == sum(training.train_logistic(spark, data_dir("sf0.1")).first()[:2])
