"""Measures against hand-computed values and brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from voxscreen.operators import metrics
from voxscreen.operators.running import running_totals

# (probability, label) pairs; predictions are probability > 0.5.
GOLDEN = [(0.9, 1), (0.6, 1), (0.6, 0), (0.4, 1), (0.2, 0)]


def _scored(spark, rows, group="m"):
    data = [(group, p, lab, p, 1.0 if p > 0.5 else 0.0) for p, lab in rows]
    return spark.createDataFrame(data, "g string, score double, label int, probability double, prediction double")


def test_report_goldens(spark):
    r = metrics.binary_report(_scored(spark, GOLDEN), ["g"], "label", "score", "probability",
                              "prediction").first()
    assert r["n"] == 5
    assert r["auc"] == pytest.approx(0.75)
    assert r["f1"] == pytest.approx(0.6)
    assert r["accuracy"] == pytest.approx(0.6)
    assert r["log_loss"] == pytest.approx(0.534382, abs=1e-6)


def test_auc_one_class(spark):
    negatives = [(p, lab) for p, lab in GOLDEN if lab == 0]
    positives = [(p, lab) for p, lab in GOLDEN if lab == 1]
    df = _scored(spark, negatives, "neg").unionByName(_scored(spark, positives, "pos"))
    hist = metrics.score_histogram(df, ["g"], "label", "score")
    got = {r["g"]: r["auc"] for r in metrics.auc_by_group(hist, ["g"]).collect()}
    assert got == {"neg": 0.0, "pos": 1.0}


def _pairwise_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_auc_equals_pairwise_with_ties(spark, slices):
    rnd = random.Random(7)
    rows = [(round(rnd.random(), 1), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame([("m", s, y) for s, y in rows], "g string, score double, label int")
    hist = metrics.score_histogram(df, ["g"], "label", "score")
    ranked = running_totals(hist, ["g"], "score", ["n_neg"], slices=slices)
    pairs = ranked.select(F.sum(F.col("n_pos") * (F.col("n_neg_before") + F.col("n_neg") * 0.5))).first()[0]
    n_pos = sum(y for _, y in rows)
    assert pairs / (n_pos * (len(rows) - n_pos)) == pytest.approx(_pairwise_auc(rows))
    assert metrics.auc_by_group(hist, ["g"]).first()["auc"] == pytest.approx(_pairwise_auc(rows))


def test_running_totals_brute_force(spark):
    rnd = random.Random(3)
    rows = [(g, x, rnd.randint(0, 5)) for g in ("a", "b") for x in rnd.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "g string, x int, v int")
    out = {(r["g"], r["x"]): (r["v_before"], r["v_total"])
           for r in running_totals(df, ["g"], "x", ["v"], slices=5).collect()}
    for g, x, _ in rows:
        before = sum(v for g2, x2, v in rows if g2 == g and x2 < x)
        total = sum(v for g2, _, v in rows if g2 == g)
        assert out[(g, x)] == (before, total)


def test_roc_points(spark):
    hist = metrics.score_histogram(_scored(spark, GOLDEN), ["g"], "label", "score")
    pts = {r["threshold"]: (r["tpr"], r["fpr"]) for r in metrics.roc_points(hist, ["g"]).collect()}
    assert pts[0.9] == (pytest.approx(1 / 3), 0.0)
    assert pts[0.6] == (pytest.approx(2 / 3), 0.5)
    assert pts[0.2] == (1.0, 1.0)


def test_binned_auc_close_to_exact(spark):
    rnd = random.Random(11)
    rows = [(rnd.random(), int(rnd.random() < 0.4)) for _ in range(5000)]
    df = spark.createDataFrame([("m", s, y) for s, y in rows], "g string, score double, label int")
    hist = metrics.score_histogram(df, ["g"], "label", "score")
    exact = metrics.auc_by_group(hist, ["g"]).first()["auc"]
    binned = metrics.binned_auc_by_group(hist, ["g"], num_bins=1000).first()["auc"]
    assert abs(binned - exact) <= 0.005
    small = metrics.binned_auc_by_group(metrics.score_histogram(_scored(spark, GOLDEN), ["g"], "label", "score"),
                                        ["g"]).first()["auc"]
    assert small == pytest.approx(0.75)


def test_odd_predictions_count_as_misses(spark):
    # Made-up rows: a prediction of 2.0 is neither class.
    df = spark.createDataFrame([("m", 0.7, 1, 0.7, 2.0), ("m", 0.3, 0, 0.3, 0.0)],
                               "g string, score double, label int, probability double, prediction double")
    r = metrics.summary_by_group(metrics.score_histogram(df, ["g"], "label", "score", "probability",
                                                         "prediction"), ["g"]).first()
    assert (r["tp"], r["tn"], r["other_pos"]) == (0, 1, 1)
    assert r["accuracy"] == pytest.approx(0.5)
    # class 1: F1 0 (its one row is missed); class 0: F1 1; each weighs one half.
    assert r["f1"] == pytest.approx(0.5)
