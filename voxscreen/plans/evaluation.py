"""Held-out evaluation: measures of stored model scores and of saved models.

Stored scores (`test_scores`) carry, per model and held-out recording, the
raw class-1 score, the class-1 probability and the prediction.  Every measure
reads them once through a score histogram (`voxscreen.operators.metrics`).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxscreen import workspace
from voxscreen.columns import LABEL, RECORDING_KEY
from voxscreen.functions.checks import all_present
from voxscreen.functions.keys import keyed_side
from voxscreen.operators import metrics
from voxscreen.operators.score_points import condense
from voxscreen.operators.training import FAMILIES
from voxscreen.plans.common import small_frame, voice, voice_features
from voxscreen.plans.splits import stored_split
from voxscreen.plans.training import family_model
from voxscreen.sources.sinks import write_parquet, write_records
from voxscreen.sources.tables import read_table

MODEL = "model_name"


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_scores")


def _histogram(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.score_histogram(_scores(spark, folder), [MODEL], LABEL, "score", "probability", "prediction")


def _class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.class_counts(_scores(spark, folder), [MODEL], LABEL, "probability", "prediction")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of each model's raw score over labelled held-out rows."""
    return metrics.auc_by_group(_histogram(spark, folder), [MODEL])


def score_summaries(scores: DataFrame, recordings: DataFrame) -> DataFrame:
    """Per model and month of recording a small summary of its labelled scores:
    (model_name, month, score, n_pos, n_neg); see `voxscreen.operators.score_points`."""
    months = recordings.groupBy(RECORDING_KEY).agg(F.date_format(F.min("recorded_at"), "yyyy-MM").alias("month"))
    counted = metrics.score_histogram(scores.join(months, RECORDING_KEY), [MODEL, "month"], LABEL, "score")
    return condense(counted.select(MODEL, "month", "score", "n_pos", "n_neg"), [MODEL, "month"])


def auc_by_month(summaries: DataFrame) -> DataFrame:
    """AUC of each model in each month and over all months up to it, from
    stored summaries alone.  Months are 'YYYY-MM', so they sort as text."""
    ends = summaries.select(MODEL, F.col("month").alias("end")).distinct()
    spans = summaries.join(ends, MODEL).where("month <= end").groupBy(MODEL, "end", "score")
    to_date = spans.agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg")).withColumnRenamed("end", "month")
    both = summaries.withColumn("whole", F.lit(False)).unionByName(to_date.withColumn("whole", F.lit(True)))
    found = metrics.auc_by_group(both.groupBy(MODEL, "month", "whole", "score").agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg")),
                                 [MODEL, "month", "whole"]).withColumn("n", F.col("n_pos") + F.col("n_neg"))

    def pick(column: str, whole: bool) -> Column:
        return F.max(F.when(F.col("whole") == whole, F.col(column)))

    return found.groupBy(MODEL, "month").agg(pick("n", False).alias("n"), pick("n", True).alias("n_to_date"),
                                             pick("auc", False).alias("auc"), pick("auc", True).alias("auc_to_date"))


def auc_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved model's AUC by month of recording and to date.  The scores are
    read once, into a stored summary per model and month; a later batch adds
    its own summaries, and no earlier score is read again."""
    path = f"{workspace.new_run_dir(spark, 'auc_over_time')}/summaries"
    found = score_summaries(_scores(spark, folder), voice(spark, folder))
    write_parquet(found, path)
    return auc_by_month(spark.read.schema(found.schema).parquet(path))


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Class-share weighted F1 of each model's predictions."""
    return metrics.summary_by_group(_class_counts(spark, folder), [MODEL]).select(MODEL, "n", "f1")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled held-out rows each model predicts correctly."""
    return metrics.summary_by_group(_class_counts(spark, folder), [MODEL]).select(MODEL, "n", "accuracy")


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean negative log probability of the true class, clipped."""
    return metrics.summary_by_group(_class_counts(spark, folder), [MODEL]).select(MODEL, "n", "log_loss")


def metrics_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, weighted F1, accuracy and log loss per model from one pass."""
    return metrics.binary_report(_scores(spark, folder), [MODEL], LABEL, "score", "probability", "prediction")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """True and false positives and negatives per model, plus rows whose
    prediction is neither 0 nor 1."""
    return (metrics.summary_by_group(_class_counts(spark, folder), [MODEL])
            .select(MODEL, "tp", "fp", "tn", "fn",
                    (F.col("other_pos") + F.col("other_neg")).alias("other")))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One ROC point per model and distinct score threshold."""
    return metrics.roc_points(_histogram(spark, folder), [MODEL])


def binned_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC from each model's ROC curve down-sampled to about 1000 points."""
    return metrics.binned_auc_by_group(_histogram(spark, folder), [MODEL], num_bins=1000)


def scored_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored score row as one JSON object (null fields left out),
    built on the executors and written as line-delimited text."""
    rows = _scores(spark, folder)
    record = F.to_json(F.struct(RECORDING_KEY, MODEL, LABEL, "score", "probability", "prediction"))
    out = rows.select(RECORDING_KEY, MODEL, record.alias("record"))
    return write_records(out, workspace.new_run_dir(spark, "scored_json_records"))


def _scored_rows(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        F.col(LABEL).alias("label"),
        vector_to_array("rawPrediction")[1].alias("score"),
        vector_to_array("probability")[1].alias("probability"),
        "prediction")


def evaluate_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored held-out table with the saved logistic model (no
    refit) and report n, weighted F1, accuracy and log loss from one scoring."""
    test = stored_split(spark, folder).where("split = 'test'")
    features = voice_features(voice(spark, folder))
    usable = test.where(F.col(LABEL).isin(0, 1) & all_present(features))
    model = family_model(spark, folder, "logistic")
    empty = small_frame(spark, [[0, None, None, None]], "n bigint, f1 double, accuracy double, log_loss double")
    if model is None:
        return empty
    scored = metrics.add_group(_scored_rows(model, usable))
    hist = metrics.score_histogram(scored, ["_all"], "label", "score", "probability", "prediction")
    rows = metrics.summary_by_group(hist, ["_all"]).select("n", "f1", "accuracy", "log_loss").collect()
    return small_frame(spark, rows, "n bigint, f1 double, accuracy double, log_loss double") if rows else empty


def evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """All four measures of each saved family on the same held-out rows;
    the three scorings are read in one pass through one histogram."""
    df = voice(spark, folder)
    features = voice_features(df)
    held_out = df.where(keyed_side(RECORDING_KEY) == "test") \
                 .where(F.col(LABEL).isin(0, 1) & all_present(features))
    scored = None
    missing = []
    for fam in FAMILIES:
        model = family_model(spark, folder, fam)
        if model is None:
            missing.append(fam)
            continue
        part = _scored_rows(model, held_out).withColumn("family", F.lit(fam))
        scored = part if scored is None else scored.unionByName(part)
    schema = "family string, n bigint, auc double, f1 double, accuracy double, log_loss double"
    absent = small_frame(spark, [[fam, 0, None, None, None, None] for fam in missing], schema)
    if scored is None:
        return absent
    report = metrics.binary_report(scored, ["family"], "label", "score", "probability", "prediction")
    return report.unionByName(absent)



def calibration_by_model(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Per model and probability bin (tenths of [0, 1]), the number of
    labelled held-out rows, their mean predicted probability and the share
    that is truly positive.  A calibrated model has the two close in every
    bin; a screening threshold at 0.5 relies on it."""
    rows = metrics.labelled(_scores(spark, folder), LABEL)
    bin_no = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return (rows.groupBy(MODEL, bin_no.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("probability").alias("mean_probability"),
                 F.avg(F.col(LABEL).cast("double")).alias("positive_rate")))


# Reference SQL (DuckDB) stating the same results over the tables, used by
# the tests to check the jobs above.  AUC is written as the brute-force share
# of (class-1, class-0) pairs ordered correctly, ties counting half.

LABELLED_SCORES_SQL = "SELECT * FROM test_scores WHERE class IN (0, 1)"

PAIRWISE_AUC_SQL = f"""
WITH r AS ({LABELLED_SCORES_SQL}),
c AS (SELECT model_name, count(*) FILTER (WHERE class = 1) AS n_pos,
             count(*) FILTER (WHERE class = 0) AS n_neg FROM r GROUP BY model_name),
w AS (SELECT a.model_name,
             sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS wins
      FROM r a JOIN r b ON a.model_name = b.model_name AND a.class = 1 AND b.class = 0
      GROUP BY a.model_name)
SELECT c.model_name, c.n_pos, c.n_neg,
       CASE WHEN c.n_neg = 0 THEN 1.0 WHEN c.n_pos = 0 THEN 0.0
            ELSE w.wins / (c.n_pos * c.n_neg) END AS auc
FROM c LEFT JOIN w USING (model_name)
"""

CLASS_MEASURES_SQL = f"""
WITH r AS ({LABELLED_SCORES_SQL}),
c AS (SELECT model_name, count(*) AS n,
             count(*) FILTER (WHERE class = 1) AS n1, count(*) FILTER (WHERE class = 0) AS n0,
             count(*) FILTER (WHERE class = 1 AND prediction = 1.0) AS tp1,
             count(*) FILTER (WHERE class <> 1 AND prediction = 1.0) AS fp1,
             count(*) FILTER (WHERE class = 1 AND prediction IS DISTINCT FROM 1.0) AS fn1,
             count(*) FILTER (WHERE class = 0 AND prediction = 0.0) AS tp0,
             count(*) FILTER (WHERE class <> 0 AND prediction = 0.0) AS fp0,
             count(*) FILTER (WHERE class = 0 AND prediction IS DISTINCT FROM 0.0) AS fn0,
             avg(CASE WHEN prediction = class THEN 1.0 ELSE 0.0 END) AS accuracy,
             avg(-ln(least(greatest(CASE WHEN class = 1 THEN probability ELSE 1 - probability END,
                                    1e-15), 1 - 1e-15))) AS log_loss
      FROM r GROUP BY model_name)
SELECT model_name, n,
       n1::DOUBLE / n * CASE WHEN 2 * tp1 + fp1 + fn1 > 0 THEN 2.0 * tp1 / (2 * tp1 + fp1 + fn1) ELSE 0 END
     + n0::DOUBLE / n * CASE WHEN 2 * tp0 + fp0 + fn0 > 0 THEN 2.0 * tp0 / (2 * tp0 + fp0 + fn0) ELSE 0 END AS f1,
       accuracy, log_loss
FROM c
"""

WEIGHTED_F1_SQL = f"SELECT model_name, n, f1 FROM ({CLASS_MEASURES_SQL})"
ACCURACY_SQL = f"SELECT model_name, n, accuracy FROM ({CLASS_MEASURES_SQL})"
LOG_LOSS_SQL = f"SELECT model_name, n, log_loss FROM ({CLASS_MEASURES_SQL})"

MEASURES_BY_MODEL_SQL = f"""
SELECT m.model_name, m.n, a.auc, m.f1, m.accuracy, m.log_loss
FROM ({CLASS_MEASURES_SQL}) m JOIN ({PAIRWISE_AUC_SQL}) a USING (model_name)
"""

CONFUSION_COUNTS_SQL = f"""
SELECT model_name,
       count(*) FILTER (WHERE class = 1 AND prediction = 1.0) AS tp,
       count(*) FILTER (WHERE class = 0 AND prediction = 1.0) AS fp,
       count(*) FILTER (WHERE class = 0 AND prediction = 0.0) AS tn,
       count(*) FILTER (WHERE class = 1 AND prediction = 0.0) AS fn,
       count(*) FILTER (WHERE prediction IS NULL OR prediction NOT IN (0.0, 1.0)) AS other
FROM ({LABELLED_SCORES_SQL}) GROUP BY model_name
"""

ROC_POINTS_SQL = f"""
WITH r AS ({LABELLED_SCORES_SQL}),
c AS (SELECT model_name, count(*) FILTER (WHERE class = 1) AS n_pos,
             count(*) FILTER (WHERE class = 0) AS n_neg FROM r GROUP BY model_name),
t AS (SELECT DISTINCT model_name, score FROM r)
SELECT t.model_name, t.score AS threshold,
       CASE WHEN c.n_pos > 0 THEN (SELECT count(*) FROM r WHERE r.model_name = t.model_name
                                     AND r.class = 1 AND r.score >= t.score)::DOUBLE / c.n_pos END AS tpr,
       CASE WHEN c.n_neg > 0 THEN (SELECT count(*) FROM r WHERE r.model_name = t.model_name
                                     AND r.class = 0 AND r.score >= t.score)::DOUBLE / c.n_neg END AS fpr
FROM t JOIN c USING (model_name)
"""

CALIBRATION_SQL = f"""
SELECT model_name, least(floor(probability * 10), 9)::INTEGER AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg(class::DOUBLE) AS positive_rate
FROM ({LABELLED_SCORES_SQL}) GROUP BY ALL
"""
