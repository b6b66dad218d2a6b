"""Verdicts for uploaded CSV files, from their text to the saved model's answer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxscreen import workspace
from voxscreen.functions.checks import is_accepted
from voxscreen.functions.sqltext import ident
from voxscreen.operators.linear import fold, probability
from voxscreen.plans.common import voice, voice_features
from voxscreen.plans.training import family_model
from voxscreen.sources.csv_texts import file_lines, file_records
from voxscreen.sources.sinks import write_parquet, write_records
from voxscreen.sources.tables import read_table

UPLOAD = "upload_id"


def score_cells(model, lines: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    """(key, row_no, probability) of the lines whose `cells` hold all features."""
    ready = lines.where(F.col("cells").isNotNull())
    if model is None:
        return ready.select(key, "row_no", F.lit(None).cast("double").alias("probability"))
    wide = ready.selectExpr(ident(key), "row_no", *[f"cells[{i}] AS {ident(c)}" for i, c in enumerate(features)])
    return model.transform(wide).select(key, "row_no", vector_to_array("probability")[1].alias("probability"))


def file_verdicts(model, files: DataFrame, features: Sequence[str], key: str, target: str) -> DataFrame:
    """Per file of `files` (key, content): status, n_lines, and the probability
    and verdict of its first data line.

    Works for a table of texts and for a landing folder (`landed_texts`).
    Each text is parsed once; <target>/quarantine lists the files that are
    empty or lack a column, with the reason.
    """
    write_parquet(file_lines(files, features, key, first_only=True), f"{target}/first_lines")
    first = files.sparkSession.read.parquet(f"{target}/first_lines").dropDuplicates([key])
    write_parquet(first.where("status != 'read'").select(key, "status"), f"{target}/quarantine")
    scored = score_cells(model, first, features, key).drop("row_no")
    answer = F.when(F.col("probability") > 0.5, "positive").when(F.col("probability") <= 0.5, "negative")
    return first.join(scored, key, "left").select(key, "status", "n_lines", "probability", answer.alias("verdict"))


def _accepted_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Accepted uploads (id, file_name) and their CSV texts."""
    accepted = read_table(spark, folder, "uploads").where(is_accepted("file_name")).select(UPLOAD, "file_name").distinct()
    return accepted, read_table(spark, folder, "upload_files").join(accepted, UPLOAD, "left_semi")


def answered_records(model, files: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    """(key, row_no, record): every line of `files` (key, content) as a JSON
    object of its own cells.  If all features are numbers, it also has the
    probabilities of both classes and the prediction of `model`, a chain that
    ends in logistic regression; without a model no line has them."""
    lines = file_records(files, features, key, reserved=("probability", "prediction"))
    linear = fold(model)
    if linear is None:
        return lines.drop("cells")
    assert linear.features == list(features)
    answered = lines.withColumn("p", probability(linear.margin_of_cells("cells")))
    answer = F.to_json(F.struct(F.array(1 - F.col("p"), F.col("p")).alias("probability"), (F.col("p") > 0.5).cast("double").alias("prediction")))
    both = F.concat(F.expr("left(record, length(record) - 1)"), F.lit(", "), F.expr("substring(answer, 2)"))
    return answered.withColumn("answer", answer).select(key, "row_no", F.when(F.col("p").isNull(), F.col("record")).otherwise(both).alias("record"))


def score_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every line of the accepted CSV files as a JSON record, written as
    line-delimited text by the executors."""
    _, files = _accepted_files(spark, folder)
    found = answered_records(family_model(spark, folder, "logistic"), files, voice_features(voice(spark, folder)), UPLOAD)
    return write_records(found, workspace.new_run_dir(spark, "score_csv_records"))


def score_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check, read and score the CSV text of every accepted upload."""
    features = voice_features(voice(spark, folder))
    accepted, files = _accepted_files(spark, folder)
    found = file_verdicts(family_model(spark, folder, "logistic"), files, features, UPLOAD,
                          workspace.new_run_dir(spark, "score_csv_files"))
    return accepted.join(found, UPLOAD).select(UPLOAD, "file_name", "status", "n_lines", "probability", "verdict")
