"""Streaming jobs equal their batch counterparts, also across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from voxscreen.plans.uploads import score_lines
from voxscreen.streaming import jobs

T0 = dt.datetime(2026, 1, 1)
UPLOAD_SCHEMA = "upload_id bigint, file_name string, submitted_at timestamp_ntz, size_bytes bigint"
PRED_SCHEMA = "upload_id bigint, row_no int, prediction double, scored_at timestamp_ntz"
LINE_SCHEMA = "upload_id bigint, row_no int, arrived_at timestamp_ntz, gender int, m1 double, m2 double"


def _drop(spark, rows, schema, folder, k):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "landing", f"chunk_{k}"))


def test_intake_check_across_restarts(spark, scratch_dir):
    # Made-up submissions, arriving in two drops with a run after each.
    first = [(1, "a.csv", T0, 1), (2, None, T0, None), (3, "b.CSV", T0, 3)]
    second = [(4, "", T0, 4), (5, "../c.csv", T0, 5)]
    out, ckpt, land = (os.path.join(scratch_dir, n) for n in ("out", "ckpt", "landing"))
    schema = spark.createDataFrame([], UPLOAD_SCHEMA).schema
    _drop(spark, first, UPLOAD_SCHEMA, scratch_dir, 0)
    jobs.run_intake_check(spark, land + "/*", schema, out, ckpt)
    jobs.run_intake_check(spark, land + "/*", schema, out, ckpt)
    _drop(spark, second, UPLOAD_SCHEMA, scratch_dir, 1)
    jobs.run_intake_check(spark, land + "/*", schema, out, ckpt)
    got = sorted((r["upload_id"], r["status"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, "accepted"), (2, "no_file"), (3, "wrong_type"), (4, "empty_name"), (5, "accepted")]


def test_first_row_verdicts_late_lines_and_repeats(spark, scratch_dir):
    out, ckpt, land = (os.path.join(scratch_dir, n) for n in ("out", "ckpt", "landing"))
    schema = spark.createDataFrame([], PRED_SCHEMA).schema
    _drop(spark, [(1, 3, 1.0, T0), (1, 4, 0.0, T0), (2, 1, None, T0)], PRED_SCHEMA, scratch_dir, 0)
    jobs.run_first_row_verdicts(spark, land + "/*", schema, out, ckpt)
    before = {r["upload_id"]: (r["first_row_no"], r["verdict"], r["n_lines"])
              for r in jobs.current_first_row_verdicts(spark, out).collect()}
    assert before == {1: (3, "positive", 2), 2: (1, None, 1)}
    _drop(spark, [(1, 2, 0.0, T0), (1, 3, 1.0, T0), (2, 1, None, T0)], PRED_SCHEMA, scratch_dir, 1)
    jobs.run_first_row_verdicts(spark, land + "/*", schema, out, ckpt)
    after = {r["upload_id"]: (r["first_row_no"], r["verdict"], r["n_lines"])
             for r in jobs.current_first_row_verdicts(spark, out).collect()}
    assert after == {1: (2, "negative", 3), 2: (1, None, 1)}


def test_land_lines_once_and_quarantine(spark, scratch_dir):
    uploads = spark.createDataFrame([(1, "a.csv", T0, 1), (2, "b.txt", T0, 1)], UPLOAD_SCHEMA)
    land, ok, bad, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "ok", "bad", "ckpt"))
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    line = (1, 1, T0, 0, 1.0, None)
    _drop(spark, [line, (2, 1, T0, 1, 1.0, 2.0), (3, 1, T0, 1, 1.0, 2.0)], LINE_SCHEMA, scratch_dir, 0)
    jobs.run_land_lines(spark, land + "/*", schema, uploads, ok, bad, ckpt)
    _drop(spark, [line, (1, 2, T0 + dt.timedelta(days=3), 1, 5.0, 6.0)], LINE_SCHEMA, scratch_dir, 1)
    jobs.run_land_lines(spark, land + "/*", schema, uploads, ok, bad, ckpt)
    landed = sorted((r["upload_id"], r["row_no"], r["n_null"]) for r in jobs.landed_lines(spark, ok, ["m1", "m2"]).collect())
    assert landed == [(1, 1, 1), (1, 2, 0)]
    assert sorted((r["upload_id"], r["status"]) for r in spark.read.parquet(bad).collect()) == [
        (2, "wrong_type"), (3, "unknown")]


def _model(spark):
    train = spark.createDataFrame([(0, 0.0, 0.0, 0.0), (1, 1.0, 1.0, 1.0), (0, 0.2, 0.1, 0.0), (1, 0.9, 0.8, 1.0)],
                                  "gender int, m1 double, m2 double, label double")
    stages = [VectorAssembler(inputCols=["gender", "m1", "m2"], outputCol="features"),
              LogisticRegression(maxIter=20, regParam=0.1)]
    return Pipeline(stages=stages).fit(train)


def test_scoring_streams_equal_batch(spark, scratch_dir):
    model = _model(spark)
    uploads = spark.createDataFrame([(1, "a.csv", T0, 1), (2, "b.csv", T0, 1), (3, None, T0, 1)], UPLOAD_SCHEMA)
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    p = {n: os.path.join(scratch_dir, n) for n in ("landing", "scores", "verdicts", "c1", "c2")}
    first = [(1, 2, T0, 1, 0.9, 0.9), (2, 1, T0, 0, None, 0.1), (3, 1, T0, 1, 1.0, 1.0)]
    late = [(1, 1, T0, 0, 0.1, 0.0), (1, 2, T0, 1, 0.9, 0.9), (2, 2, T0, 0, 0.1, 0.1)]
    for k, rows in enumerate([first, late]):
        _drop(spark, rows, LINE_SCHEMA, scratch_dir, k)
        jobs.run_score_uploads(spark, p["landing"] + "/*", schema, uploads, model, ["gender", "m1", "m2"],
                               p["scores"], p["c1"])
        jobs.run_upload_verdicts(spark, p["landing"] + "/*", schema, uploads, model, ["gender", "m1", "m2"],
                                 p["verdicts"], p["c2"])
    scores = {(r["upload_id"], r["row_no"]): r["probability"] for r in spark.read.parquet(p["scores"]).collect()}
    lines = spark.createDataFrame(first + late, LINE_SCHEMA).dropDuplicates(["upload_id", "row_no"])
    usable = lines.where("upload_id IN (1, 2) AND m1 IS NOT NULL")
    batch = {(r["upload_id"], r["row_no"]): r["probability"] for r in score_lines(model, usable).collect()}
    chain = {(r["upload_id"], r["row_no"]): r["probability"][1] for r in model.transform(usable).collect()}
    assert batch == pytest.approx(chain, abs=1e-12)
    assert scores == batch
    verdicts = {r["upload_id"]: (r["first_row_no"], r["probability"], r["verdict"])
                for r in jobs.current_upload_verdicts(spark, p["verdicts"]).collect()}
    assert set(verdicts) == {1, 2}
    assert verdicts[1][0] == 1 and verdicts[1][1] == batch[(1, 1)]
    assert verdicts[1][2] == ("positive" if batch[(1, 1)] > 0.5 else "negative")
    assert verdicts[2] == (1, None, None)
