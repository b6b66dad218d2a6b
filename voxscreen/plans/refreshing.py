"""Retraining the model in service when new recordings have come in.

The new model is saved on its own, measured beside the one in service on the
same held-out rows, and released only if it is no worse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxscreen import workspace
from voxscreen.columns import LINE_KEY
from voxscreen.functions.checks import all_present, is_accepted, verdict
from voxscreen.operators.linear import fold, probability
from voxscreen.operators.training import Candidate, fit_chain, holdout_auc, scoring_model
from voxscreen.plans.common import small_frame, voice, voice_features
from voxscreen.plans.training import logistic_settings, training_rows
from voxscreen.sources.models import load_model, model_in_service, release_model, save_model
from voxscreen.sources.sinks import write_parquet
from voxscreen.sources.tables import read_table

#: Recordings from this day on are the new ones.
NEW_SINCE = "2026-06-01"


@dataclass(frozen=True)
class Refreshed:
    """The model in service before, the new one, their held-out AUCs, and
    whether the new one took over.  What could not be fitted or measured is None."""

    old: PipelineModel | None
    new: PipelineModel | None
    old_auc: float | None
    new_auc: float | None
    published: bool


def train_model(rows: DataFrame, features: list[str], settings: Candidate, path: str) -> PipelineModel | None:
    """Fit a scoring model on assembled rows and save it at `path`, where
    nothing may be yet; None without rows."""
    if rows.isEmpty():
        return None
    save_model(scoring_model(features, fit_chain(settings, rows)), path)
    return load_model(path)


def refresh(service: str, rows: DataFrame, test: DataFrame, features: list[str], settings: Candidate, path: str) -> Refreshed:
    """Train on `rows`, save at `path`, and release in the `service` folder if
    the AUC on `test` is at least that of the model in service.

    A model that can't be compared isn't released: the one in service stays
    when there are no rows to train or test on.
    """
    spark = rows.sparkSession
    current = model_in_service(spark, service)
    old = load_model(current) if current else None
    new = train_model(rows, features, settings, path)
    # `test` is assembled already, so the first stage is left out
    old_auc, new_auc = (holdout_auc(m and PipelineModel(stages=m.stages[1:]), test) for m in (old, new))
    published = old_auc is not None and new_auc is not None and new_auc >= old_auc
    if published:
        release_model(spark, service, path)
    return Refreshed(old, new, old_auc, new_auc, published)


def first_line_verdicts(lines: DataFrame, uploads: DataFrame, features: list[str], old: PipelineModel | None, new: PipelineModel | None) -> DataFrame:
    """(upload_id, old_verdict, new_verdict) of every accepted upload whose
    first line has all features; both models read each line once."""
    def answer(model: PipelineModel | None) -> Column:
        linear = fold(model)
        return F.lit(None).cast("string") if linear is None else verdict((probability(linear.margin()) > 0.5).cast("double"))

    accepted = uploads.where(is_accepted("file_name")).select("upload_id")
    first = lines.select(*LINE_KEY).join(accepted, "upload_id", "left_semi").groupBy("upload_id").agg(F.min("row_no").alias("row_no"))
    return (lines.join(first, list(LINE_KEY), "left_semi").where(all_present(features))
            .select("upload_id", answer(old).alias("old_verdict"), answer(new).alias("new_verdict")).dropDuplicates(["upload_id"]))


def refresh_model(spark: SparkSession, folder: str) -> DataFrame:
    """Put the logistic model of the recordings before NEW_SINCE into service,
    refresh it with all recordings, and count the uploads that the two answer
    differently; these are written to a table with both verdicts."""
    run = workspace.new_run_dir(spark, "refresh_model")
    features, settings = voice_features(voice(spark, folder)), logistic_settings(spark, folder)
    data = training_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = data.where("side = 'train'"), data.where("side = 'test'")
        earlier = train.where(F.col("recorded_at") < F.lit(NEW_SINCE).cast("timestamp_ntz"))
        if train_model(earlier, features, settings, f"{run}/models/earlier") is not None:
            release_model(spark, f"{run}/service", f"{run}/models/earlier")
        done = refresh(f"{run}/service", train, test, features, settings, f"{run}/models/refreshed")
        counts = [earlier.count(), train.count(), test.count()]
    finally:
        data.unpersist()
    answers = first_line_verdicts(read_table(spark, folder, "upload_rows"), read_table(spark, folder, "uploads"), features, done.old, done.new)
    write_parquet(answers, f"{run}/first_lines")
    answers = spark.read.schema(answers.schema).parquet(f"{run}/first_lines")
    changed = answers.where("old_verdict <> new_verdict")
    write_parquet(changed, f"{run}/changed_uploads")
    return small_frame(spark, [[*counts, done.old_auc, done.new_auc, done.published, answers.count(), changed.count()]],
                       "n_old bigint, n_new bigint, n_test bigint, old_auc double, new_auc double, published boolean, n_uploads bigint, n_changed bigint")
