"""Feature operators against small goldens and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from voxscreen.functions.checks import all_present
from voxscreen.operators import features as feat
from voxscreen.plans import features as plans
from voxscreen.plans.common import voice, voice_features


def test_scaling_golden(spark):
    fit = spark.createDataFrame([(0.0, 5.0, 1.0), (10.0, 5.0, float("nan")), (4.0, 5.0, 3.0)], "a double, b double, c double")
    bounds = feat.fitted_bounds(fit, ["a", "b", "c"])
    new = spark.createDataFrame([(1, 20.0, 9.0, float("nan")), (2, -5.0, 5.0, 2.0)], "k int, a double, b double, c double")
    got = {r["k"]: r["s"] for r in new.select("k", feat.scaled_array(["a", "b", "c"], bounds).alias("s")).collect()}
    assert got[1][:2] == [2.0, 0.5] and math.isnan(got[1][2])
    assert got[2] == [-0.5, 0.5, 0.5]


def test_bounds_ignore_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (3.0, None)], "a double, b double")
    table = {r["feature_name"]: r for r in feat.bounds_table(df, ["a", "b"]).collect()}
    assert (table["a"]["min_value"], table["a"]["max_value"], table["a"]["n_valid"]) == (1.0, 3.0, 2)
    assert table["b"]["min_value"] is None and table["b"]["n_valid"] == 0


def test_pca_uncentred_projection_and_sign(spark):
    df = spark.createDataFrame([([10.0, 10.0],), ([11.0, 11.0],), ([12.0, 12.0],)], "a array<double>")
    vec = df.select(array_to_vector("a").alias("features"))
    model = PCA(k=1, inputCol="features", outputCol="components").fit(vec)
    signs = feat.axis_signs(model.pc.toArray())
    point = spark.createDataFrame([([11.0, 11.0],)], "a array<double>").select(array_to_vector("a").alias("features"))
    value = model.transform(point).select(feat.signed_components("components", signs).alias("c")).first()["c"][0]
    assert value == pytest.approx(15.5563, abs=1e-4)


def test_pca_too_many_components_raises(spark):
    vec = spark.createDataFrame([([1.0, 2.0],), ([2.0, 1.0],)], "a array<double>").select(
        array_to_vector("a").alias("features"))
    with pytest.raises(Exception):
        PCA(k=3, inputCol="features", outputCol="c").fit(vec)


def test_category_ranks_and_indicators(spark):
    fit = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "s string")
    labels = feat.category_labels(fit, "s")
    assert labels == ["b", "a", "c"]
    new = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "z"), (5, None)], "k int, s string")
    out = new.select("k", feat.index_column("s", labels).alias("i")) \
             .select("k", "i", feat.one_hot("i", len(labels)).alias("v")).orderBy("k").collect()
    assert [r["i"] for r in out] == [0.0, 1.0, 2.0, 3.0, 3.0]
    assert [r["v"] for r in out] == [[1.0, 0, 0], [0, 1.0, 0], [0, 0, 1.0], [0, 0, 0], [0, 0, 0]]


def test_category_ties_by_code_point(spark):
    # Made-up site names: equal counts, upper case sorts before lower case.
    fit = spark.createDataFrame([("b",), ("B",), ("a ",), ("a",)], "s string")
    assert feat.category_labels(fit, "s") == ["B", "a", "a ", "b"]


def test_degree_two_terms(spark):
    df = spark.createDataFrame([(2.0, 3.0, 5.0)], "x double, y double, z double")
    assert df.select(F.array(*feat.degree2_terms(["x", "y", "z"]))).first()[0] == [2, 4, 3, 6, 9, 5, 10, 15, 25]


def test_pca_loadings_match_numpy(spark, sf001):
    df = voice(spark, sf001)
    features = voice_features(df)
    rows = np.array([r["a"] for r in df.where(all_present(features))
                     .select(feat.double_array(features).alias("a")).collect()])
    lo, hi = rows.min(axis=0), rows.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)
    scaled = np.where(hi > lo, (rows - lo) / span, 0.5)
    values, vectors = np.linalg.eigh(np.cov(scaled, rowvar=False))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    vectors = vectors * feat.axis_signs(vectors)
    got = plans.pca_loadings(spark, sf001).toPandas()
    explained = plans.pca_fit(spark, sf001).toPandas().sort_values("component")["explained"].to_numpy()
    np.testing.assert_allclose(explained[:10], (values / values.sum())[:10], atol=1e-9)
    for comp in range(1, 6):
        mine = got[got.component == comp].sort_values("position")["loading"].to_numpy()
        np.testing.assert_allclose(mine, vectors[:, comp - 1], atol=1e-6)


def test_upload_drift_brute_force(spark, sf001):
    df = voice(spark, sf001)
    features = voice_features(df)
    bounds = {r["feature_name"]: (r["min_value"], r["max_value"]) for r in feat.bounds_table(df, features).collect()}
    lines = spark.read.parquet(sf001 + "/upload_rows.parquet").where(all_present(features)) \
        .dropDuplicates(["upload_id", "row_no"]).select(feat.double_array(features).alias("x")).collect()
    got = {r["feature_name"]: (r["n_lines"], r["n_below"], r["n_above"])
           for r in plans.upload_drift(spark, sf001).collect()}
    for i, name in enumerate(features):
        lo, hi = bounds[name]
        below = sum(1 for r in lines if r["x"][i] < lo)
        above = sum(1 for r in lines if r["x"][i] > hi)
        assert got[name] == (len(lines), below, above)


def test_axes_are_those_of_greatest_variance(spark):
    """As a decomposition of the centred rows gives them, in order."""
    import numpy as np
    from pyspark.ml.linalg import Vectors

    from voxscreen.operators.pca import fit_pca

    dice = np.random.default_rng(8)
    rows = dice.normal(size=(300, 5)) @ dice.normal(size=(5, 40)) + 0.1 * dice.normal(size=(300, 40))
    model = fit_pca(spark.createDataFrame([(Vectors.dense(r),) for r in rows], ["scaled"]), 8)
    _, sizes, axes = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
    assert np.allclose(np.abs((model.pc.toArray() * axes[:8].T).sum(axis=0)), 1)
    assert np.allclose(model.explainedVariance.toArray(), (sizes**2 / (sizes**2).sum())[:8])
    assert model.getK() == 8 and model.pc.toArray()[np.abs(model.pc.toArray()).argmax(axis=0), range(8)].min() > 0
