"""Scoring of uploaded CSV texts.  All file contents are made up for the tests."""

from __future__ import annotations

import pytest

from voxscreen import workspace
from voxscreen.plans import files, uploads
from voxscreen.plans.common import voice, voice_features
from voxscreen.plans.training import family_model
from voxscreen.sources.csv_texts import file_lines, landed_texts

TEXTS = {
    1: "a,b\n1,2\n\n3,4\n",
    2: '﻿"b",x,"a"\r\n"2",text,"1"\r\n4,,3',
    3: "b,a\r2,1\r4,3\r",
    4: None,
    5: "\n \n",
    6: "a,c\n1,2\n",
    7: "a,b\n1,\n3,4\n5\nnan,1\n",
    8: "a,b\n",
}


def test_layouts_do_not_matter(spark):
    table = spark.createDataFrame(list(TEXTS.items()), "upload_id long, content string")
    rows = file_lines(table, ["a", "b"], "upload_id").collect()
    found = {i: [(r["row_no"], r["cells"]) for r in rows if r["upload_id"] == i] for i in TEXTS}
    assert found[1] == found[2] == found[3] == [(1, [1.0, 2.0]), (2, [3.0, 4.0])]
    assert found[7] == [(1, None), (2, [3.0, 4.0]), (3, None), (4, None)]
    assert all(found[i] == [(0, None)] for i in (4, 5, 6, 8))
    status = {r["upload_id"]: (r["status"], r["n_lines"]) for r in rows}
    assert status == {1: ("read", 2), 2: ("read", 2), 3: ("read", 2), 4: ("empty", 0), 5: ("empty", 0),
                      6: ("missing_column", 1), 7: ("read", 4), 8: ("read", 0)}
    first = file_lines(table, ["a", "b"], "upload_id", first_only=True).collect()
    assert len(first) == len(TEXTS) and all(r["row_no"] <= 1 for r in first)


def test_files_get_the_verdict_of_their_lines(spark, sf001):
    """Lines written as CSV to a landing folder are scored as they are from the table."""
    features = voice_features(voice(spark, sf001))
    expected = {r["upload_id"]: r for r in uploads.score_upload_verdicts(spark, sf001).where("first_row_no is not null").limit(3).collect()}
    run = workspace.new_run_dir(spark, "csv_files_test")
    lines = spark.read.parquet(f"{sf001}/upload_rows.parquet")
    for upload, r in expected.items():
        one = lines.where((lines.upload_id == upload) & (lines.row_no == r["first_row_no"])).limit(1)
        one.select(*reversed(features)).coalesce(1).write.option("header", True).csv(f"{run}/landing/upload={upload}")
    texts = landed_texts(spark, f"{run}/landing/*").cache()
    assert texts.count() == len(expected)
    found = files.file_verdicts(family_model(spark, sf001, "logistic"), texts, features, "file_name", f"{run}/out").collect()
    assert sorted(str(r["verdict"]) for r in found) == sorted(str(r["verdict"]) for r in expected.values())
    assert sorted(r["probability"] or 0 for r in found) == pytest.approx(sorted(r["probability"] or 0 for r in expected.values()))


def test_every_accepted_file_has_a_row(spark, sf001):
    rows = files.score_csv_files(spark, sf001).collect()
    assert rows and len({r["upload_id"] for r in rows}) == len(rows)
    assert {r["status"] for r in rows} <= {"read", "empty", "missing_column"}
    assert any(r["verdict"] for r in rows)
    assert all((r["verdict"] is None) == (r["probability"] is None) for r in rows)
    assert all(r["verdict"] is None for r in rows if r["status"] != "read")
