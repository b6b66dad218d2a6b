"""Training from CSV text, and JSON answers for uploaded files."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from tests.conftest import data_dir
from voxscreen.operators.training import Candidate
from voxscreen.plans import files, training
from voxscreen.plans.common import voice, voice_features
from voxscreen.plans.csv_training import train_csv

SMALL = Candidate(1, "logistic", 4, max_iter=20, reg_param=0.1)


def recordings(spark, count=600):
    """Made-up recordings whose class follows from two of four measurements."""
    rows = spark.range(count).selectExpr("id recording_id", *[f"xxhash64(id, {k}) % 1000 / 1000 m{k}" for k in range(4)], "'x' recording_site")
    return rows.selectExpr("*", "cast(m1 + m2 > 0 as int) Class")


def test_column_order_does_not_matter(spark, scratch_dir):
    table, reports = recordings(spark), []
    for k, columns in enumerate([table.columns, table.columns[::-1]]):
        table.select(columns).repartition(3).write.option("header", True).csv(f"{scratch_dir}/csv{k}")
        reports.append(train_csv(spark, f"{scratch_dir}/csv{k}", f"{scratch_dir}/out{k}", settings=SMALL).first())
    assert tuple(reports[0]) == pytest.approx(tuple(reports[1]), abs=1e-6)
    assert reports[0].n_train + reports[0].n_test == 600 and reports[0].test_auc > 0.9 and reports[0].cv_auc > 0.9
    model = PipelineModel.load(f"{scratch_dir}/out0/model")
    assert model.transform(table).where("prediction = Class").count() > 540
    with pytest.raises(AnalysisException):
        train_csv(spark, f"{scratch_dir}/csv0", f"{scratch_dir}/out0", settings=SMALL)


def test_unusable_rows_are_set_aside(spark, scratch_dir):
    # Made-up damage: empty, odd and missing cells.
    good = [f"{r.recording_id},{r.m0},{r.m1},{r.Class}" for r in recordings(spark, 90).collect()]
    bad = ["900,,0.5,1", "901,0.1,NaN,0", "902,n/a,0.2,1", "903,0.1,0.2,", "904,0.1,0.2,2"]
    spark.createDataFrame([("\n".join(["recording_id,m0,m1,CLASS", *good, *bad]),)], "value string").coalesce(1).write.text(f"{scratch_dir}/csv")
    report = train_csv(spark, f"{scratch_dir}/csv", f"{scratch_dir}/out", settings=Candidate(1, "logistic", 2, max_iter=5, reg_param=0.1)).first()
    assert report.n_train + report.n_test == 90
    found = dict(spark.read.parquet(f"{scratch_dir}/out/unusable").collect())
    assert found == {900: "not a number: m0", 901: "not a number: m1", 902: "not a number: m0", 903: "no label", 904: "no label"}


def test_full_recordings_train_a_useful_model(spark, scratch_dir):
    table = voice(spark, data_dir("sf0.1"))
    table.write.option("header", True).csv(f"{scratch_dir}/csv")
    report = train_csv(spark, f"{scratch_dir}/csv", f"{scratch_dir}/out").first()
    want = training.train_logistic(spark, data_dir("sf0.1")).first()
    assert report[:2] == want[:2] and report.test_auc >= 0.75
    assert tuple(report) == pytest.approx(tuple(want), abs=1e-3)


def test_records_of_csv_files(spark, sf001):
    model, features = training.family_model(spark, sf001, "logistic"), voice_features(voice(spark, sf001))
    line = voice(spark, sf001).where("class = 1").dropna().limit(1)
    values = line.select(features).first()
    header, cells = ",".join(f'"{c}"' for c in features), ",".join(map(repr, values))
    # Made-up files: a byte-order mark, a nameless and a repeated column, text in a cell, a short line.
    texts = {1: f"﻿{header},,note,note,prediction\r\n{cells},7,\"a, \"\"b\"\"\",second,9\r\n\r\n{cells}\r\n", 2: f"{header}\n{'n/a' + cells[cells.index(','):]}",
             3: "gender\n1", 4: "", 5: None, 6: f"{header}\n1,2"}
    table = spark.createDataFrame(list(texts.items()), "upload_id long, content string")
    found = {(r.upload_id, r.row_no): json.loads(r.record) for r in files.answered_records(model, table, features, "upload_id").collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 1), (6, 1)}
    own = dict(zip(features, map(float, values)))
    want = model.transform(line).select(vector_to_array("probability").alias("p"), "prediction").first()
    full = found[1, 1]
    assert full.pop("probability") == pytest.approx(want.p, abs=1e-9) and full.pop("prediction") == want.prediction
    assert full == own | {f"_c{len(features)}": 7.0, "note": 'a, "b"'}
    assert found[1, 2].keys() == own.keys() | {"probability", "prediction"}
    assert found[2, 1] == own | {features[0]: "n/a"} and found[6, 1] == {features[0]: 1.0, features[1]: 2.0}
