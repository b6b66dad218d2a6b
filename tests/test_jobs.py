"""Laws the jobs promise, checked on the small tables."""

from __future__ import annotations

import json

from voxscreen import workspace
from voxscreen.functions.checks import is_accepted
from voxscreen.plans import evaluation, features, splits, uploads


def test_verdicts_follow_probability(spark, sf001):
    rows = uploads.score_upload_verdicts(spark, sf001).collect()
    accepted = {r["upload_id"] for r in spark.read.parquet(sf001 + "/uploads.parquet")
                .where(is_accepted("file_name")).collect()}
    assert {r["upload_id"] for r in rows} == accepted
    for r in rows:
        if r["probability"] is None:
            assert r["verdict"] is None
        else:
            assert r["verdict"] == ("positive" if r["probability"] > 0.5 else "negative")
        if r["n_lines"] == 0:
            assert r["first_row_no"] is None


def test_stored_split_tables(spark, sf001):
    sides = splits.write_split(spark.read.parquet(sf001 + "/voice_train.parquet"),
                               workspace.new_run_dir(spark, "test_split") + "/recordings")
    train, test = spark.read.parquet(sides["train"]), spark.read.parquet(sides["test"])
    everything = spark.read.parquet(sf001 + "/voice_train.parquet")
    assert train.count() + test.count() == everything.count()
    assert not train.select("recording_id").intersect(test.select("recording_id")).count()
    assert set(everything.columns) | {"label"} == set(train.columns)


def test_export_writes_vectors(spark, sf001):
    out = features.export_components(spark, sf001)
    assert len(out.first()["components"]) == 78
    folder = out.inputFiles()[0].rsplit("/", 1)[0]
    table = spark.read.parquet(folder)
    source = spark.read.parquet(sf001 + "/voice_train.parquet")
    assert set(table.columns) == set(source.columns) | {"features", "scaled", "components"}
    assert table.count() == out.count() <= source.count()


def test_json_records_leave_out_nulls(spark, sf001):
    rows = evaluation.scored_json_records(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(sf001 + "/test_scores.parquet").count()
    for r in rows:
        record = json.loads(r["record"])
        assert record["recording_id"] == r["recording_id"]
        assert set(record) <= {"recording_id", "model_name", "class", "score", "probability", "prediction"}
        assert all(v is not None for v in record.values())


def test_upload_records_hold_every_column(spark, sf001):
    rows = uploads.score_upload_records(spark, sf001).collect()
    assert rows
    for r in rows[:10]:
        record = json.loads(r["record"])
        assert (record["upload_id"], record["row_no"]) == (r["upload_id"], r["row_no"])
        assert len(record["probability"]) == 2
        assert abs(sum(record["probability"]) - 1.0) < 1e-9
        assert record["prediction"] == (1.0 if record["probability"][1] > 0.5 else 0.0)
        assert "ppe" in record and "tqwt_432" in record


def test_intake_counts(spark, sf001):
    got = {r["upload_id"]: r for r in uploads.intake_uploads(spark, sf001).collect()}
    lines = spark.read.parquet(sf001 + "/upload_rows.parquet")
    distinct = lines.select("upload_id", "row_no").distinct().groupBy("upload_id").count().collect()
    for r in distinct:
        if r["upload_id"] in got:
            assert got[r["upload_id"]]["n_lines"] == r["count"]
    assert all(v["n_scorable"] <= v["n_lines"] for v in got.values())
    assert spark.read.parquet(sf001 + "/uploads.parquet").count() == len(got)


def test_random_split_sizes(spark, sf001):
    sides = {r["split"]: r["n_rows"] for r in splits.random_split(spark, sf001).collect()}
    n = spark.read.parquet(sf001 + "/voice_train.parquet").count()
    assert sides["train"] + sides["test"] == n
    assert abs(sides["test"] - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1


def test_rebalance(spark, sf001):
    r = splits.rebalance_report(spark, sf001).first()
    assert (r["n_partitions"], r["n_rows"]) == (128, spark.read.parquet(sf001 + "/voice_train.parquet").count())


def test_minmax_scale_rules(spark, sf001):
    scaled = features.minmax_scale(spark, sf001)
    keys = scaled.select("upload_id", "row_no")
    assert keys.count() == keys.distinct().count()
    constant = [r["feature_name"] for r in features.constant_features(spark, sf001).collect()]
    names = features.features_except_label(spark, sf001).orderBy("position").collect()
    positions = [r["position"] for r in names if r["column_name"] in constant]
    for row in scaled.collect():
        for p in positions:
            value = row["scaled"][p - 1]
            assert value == 0.5 or value != value
