"""Training the logistic screening model from an exported CSV file.

The header line alone tells the columns, so types are declared and the text is
never read to infer them.  Usable rows are parsed once and stored in blocks of
equal size, which all fits read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxscreen.columns import LABEL, RECORDING_KEY, features_except, resolve_column
from voxscreen.functions.checks import all_present, invalid_columns
from voxscreen.functions.sqltext import ident
from voxscreen.operators.training import PRESETS, Candidate, cross_validate, holdout_auc, mean_scores, refit, scoring_model, training_frame
from voxscreen.plans.common import parallelism, small_frame
from voxscreen.plans.splits import rebalance
from voxscreen.sources.csv import read_csv
from voxscreen.sources.models import save_model
from voxscreen.sources.sinks import write_parquet


def read_recordings(spark: SparkSession, path: str, features: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Labelled recordings from CSV text with a header, and their features.

    The label is the column named `class` in any case.  The features are the
    given columns, or else all but the label and the descriptive ones; they are
    put in alphabetical order, so the order of the file's columns has no say.
    Cells that aren't numbers read as null.
    """
    header = spark.read.option("header", True).csv(path)
    label = resolve_column(header, LABEL)
    features = sorted(features_except(header) if features is None else features)
    kinds = {RECORDING_KEY: "bigint", label: "double"} | dict.fromkeys(features, "double")
    declared = ", ".join(f"{ident(c)} {kinds.get(c, 'string')}" for c in header.columns)
    rows = read_csv(spark, path, declared)
    return rows.select(RECORDING_KEY, F.col(label).alias(LABEL), *features), features


def train_csv(spark: SparkSession, path: str, target: str, features: Sequence[str] | None = None, settings: Candidate = PRESETS[0]) -> DataFrame:
    """Train on the CSV file at `path` and report n_train, n_test, cv_auc and
    test_auc in one row.

    <target>/model gets the fitted chain, <target>/rows the usable rows as
    fitted and <target>/unusable the others with the reason; the job fails if
    there is something already.  Without usable training rows there is no
    model, and the AUCs are null.
    """
    rows, features = read_recordings(spark, path, features)
    write_parquet(rebalance(training_frame(rows, features)), f"{target}/rows")
    reason = F.when(F.col(LABEL).isin(0, 1), F.concat(F.lit("not a number: "), F.array_join(invalid_columns(features), ","))).otherwise("no label")
    bad = ~F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False)) | ~all_present(features)
    write_parquet(rows.where(bad).select(RECORDING_KEY, reason.alias("reason")), f"{target}/unusable")
    data = spark.read.parquet(f"{target}/rows").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = (data.where(F.col("side") == side) for side in ("train", "test"))
        scores, full = cross_validate(train, [settings], parallelism=parallelism(spark), with_full=True)
        fitted = refit(settings, full, train)
        report = [train.count(), test.count(), mean_scores(scores)[settings.candidate_id], holdout_auc(fitted, test)]
    finally:
        data.unpersist()
    if fitted is not None:
        save_model(scoring_model(features, fitted), f"{target}/model")
    return small_frame(spark, [report], "n_train bigint, n_test bigint, cv_auc double, test_auc double")
