"""Intake and scoring of uploaded files.

Submissions are judged by name only (`upload_status`); a name is data and is
never turned into a path.  Landed lines are keyed by (upload_id, row_no);
repeated deliveries are copies and count once.  A file's verdict is that of
its first line, as the screening service answers one upload, computed here
for every upload at once.  The saved logistic model is loaded once per job.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxscreen import workspace
from voxscreen.columns import LABEL, LINE_KEY
from voxscreen.functions.checks import all_present, is_accepted, upload_status, verdict
from voxscreen.functions.sqltext import ident
from voxscreen.operators.linear import fold, probability
from voxscreen.operators.rows import one_per_key
from voxscreen.plans.common import voice, voice_features
from voxscreen.plans.features import LANDED_CELLS_SQL
from voxscreen.plans.training import family_model
from voxscreen.sources.sinks import write_parquet, write_records
from voxscreen.sources.tables import read_table

UPLOAD = "upload_id"


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "uploads")


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return _uploads(spark, folder).where(is_accepted("file_name"))


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored line predictions, one per (upload_id, row_no)."""
    return read_table(spark, folder, "row_predictions").dropDuplicates(list(LINE_KEY))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_rows")


def _features(spark: SparkSession, folder: str) -> list[str]:
    return voice_features(voice(spark, folder))


SCORED_SCHEMA = "upload_id bigint, row_no int, probability double, prediction double"


def score_lines(model, lines: DataFrame) -> DataFrame:
    """Apply a fitted scoring model: key, class-1 probability, prediction.
    A linear chain is applied as one sum over the features.  Without a model
    (nothing to train on) no line is scored."""
    if model is None:
        return lines.sparkSession.createDataFrame([], SCORED_SCHEMA)
    if (linear := fold(model)) is not None:
        scored = lines.select(*LINE_KEY, probability(linear.margin()).alias("probability"))
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
    return model.transform(lines).select(
        *LINE_KEY, vector_to_array("probability")[1].alias("probability"), "prediction")


def submission_check(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every submission: no_file, empty_name, wrong_type or accepted."""
    return _uploads(spark, folder).select(UPLOAD, upload_status("file_name").alias("status"))


def verdict_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored line prediction with its verdict (negative, positive, none)."""
    return _predictions(spark, folder).select(*LINE_KEY, "prediction", verdict("prediction").alias("verdict"))


def first_row_verdicts(predictions: DataFrame) -> DataFrame:
    """Per upload: first_row_no, that line's prediction and verdict, and the
    number of distinct lines.  `predictions` has one row per line.  The
    smallest (row_no, prediction) struct is kept by partial aggregation, so a
    hot upload is combined inside each task."""
    first = F.min(F.struct("row_no", "prediction"))
    return (predictions.groupBy(UPLOAD)
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_lines"))
            .select(UPLOAD, F.col("_first.row_no").alias("first_row_no"),
                    F.col("_first.prediction").alias("prediction"),
                    verdict("_first.prediction").alias("verdict"), "n_lines"))


def first_row_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload's verdict from its first predicted line (null or odd
    predictions are not replaced by a later line's)."""
    return first_row_verdicts(_predictions(spark, folder))


def prediction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted upload: landed lines, lines with a stored prediction,
    lines with a usable (0 or 1) prediction and predictions without a line."""
    lines = _lines(spark, folder).select(*LINE_KEY).distinct().withColumn("_line", F.lit(True))
    preds = _predictions(spark, folder).select(*LINE_KEY, "prediction").withColumn("_pred", F.lit(True))
    both = lines.join(preds, list(LINE_KEY), "full_outer")
    counts = both.groupBy(UPLOAD).agg(
        F.count_if(F.col("_line")).alias("n_lines"),
        F.count_if(F.col("_line") & F.col("_pred")).alias("n_predicted"),
        F.count_if(F.col("_line") & F.col("prediction").isin(0.0, 1.0)).alias("n_usable"),
        F.count_if(F.col("_pred") & F.col("_line").isNull()).alias("n_orphan"))
    return (_accepted(spark, folder).select(UPLOAD).join(counts, UPLOAD, "left")
            .select(UPLOAD, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("n_lines", "n_predicted", "n_usable", "n_orphan")]))


def first_row_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose usable line predictions disagree, with the first usable
    line's prediction, the class counts and the share of lines that differ."""
    usable = _predictions(spark, folder).where(F.col("prediction").isin(0.0, 1.0))
    per = usable.groupBy(UPLOAD).agg(
        F.min(F.struct("row_no", "prediction")).alias("_first"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
        F.count_if(F.col("prediction") == 0.0).alias("n_negative"))
    first = F.col("_first.prediction")
    n = F.col("n_positive") + F.col("n_negative")
    return (per.where((F.col("n_positive") > 0) & (F.col("n_negative") > 0))
            .select(UPLOAD, first.alias("first_prediction"), "n_positive", "n_negative",
                    (F.when(first == 1.0, F.col("n_negative")).otherwise(F.col("n_positive")) / n)
                    .alias("share_disagree")))


def person_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One answer per person: the class that most of their usable line
    predictions name over all uploads, null on a tie."""
    usable = _predictions(spark, folder).where(F.col("prediction").isin(0.0, 1.0)).select(*LINE_KEY, "prediction")
    lines = (_lines(spark, folder).where("subject_id is not null").select(*LINE_KEY, "subject_id")
             .join(usable, list(LINE_KEY)).dropDuplicates(list(LINE_KEY)))
    # First per upload, so a person with very many lines is summed up in parts.
    each = lines.groupBy("subject_id", UPLOAD).agg(F.count_if(F.col("prediction") == 1.0).alias("positive"),
                                                   F.count_if(F.col("prediction") == 0.0).alias("negative"))
    per = each.groupBy("subject_id").agg(F.count("*").alias("n_uploads"), F.sum("positive").alias("n_positive"),
                                         F.sum("negative").alias("n_negative"))
    more = F.col("n_positive") - F.col("n_negative")
    return per.withColumn("verdict", F.when(more > 0, "positive").when(more < 0, "negative"))


def field_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of scoring: how many people with a known diagnosis uploaded how
    many lines, and the mean share of right answers over the people of either
    class.  A person whose recordings carry both diagnoses has none.  Lines are
    counted per person first, so everyone weighs the same."""
    known = (voice(spark, folder).where(F.col(LABEL).isin(0, 1)).groupBy("subject_id")
             .agg(F.min(LABEL).alias("known"), F.max(LABEL).alias("_most")).where("known = _most").drop("_most"))
    answers = _predictions(spark, folder).where(F.col("prediction").isin(0.0, 1.0))
    lines = answers.join(_lines(spark, folder).select(*LINE_KEY, "subject_id").dropDuplicates(list(LINE_KEY)), list(LINE_KEY))
    each = (lines.groupBy(F.date_format("scored_at", "yyyy-MM").alias("month"), "subject_id")
            .agg(F.count("*").alias("n"), F.avg("prediction").alias("positive")).join(known, "subject_id"))
    return each.groupBy("month").agg(
        F.count("*").alias("n_people"), F.sum("n").alias("n_lines"), F.avg(F.when(F.col("known") == 1, F.col("positive"))).alias("sensitivity"),
        F.avg(F.when(F.col("known") == 0, 1 - F.col("positive"))).alias("specificity"))


def predictions_by_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """For every accepted file name the predictions, in line order, of the upload
    last saved under it, and how many earlier ones that upload replaced."""
    names = (_accepted(spark, folder).groupBy("file_name")
             .agg(F.max(F.struct("submitted_at", UPLOAD))[UPLOAD].alias(UPLOAD), (F.count_distinct(UPLOAD) - 1).alias("n_replaced")))
    lists = (_predictions(spark, folder).join(names.select(UPLOAD), UPLOAD, "left_semi").groupBy(UPLOAD)
             .agg(F.sort_array(F.collect_list(F.struct("row_no", "prediction")))["prediction"].alias("predictions")))
    return (names.join(lists, UPLOAD, "left")
            .select("file_name", UPLOAD, "n_replaced", F.coalesce("predictions", F.array().cast("array<double>")).alias("predictions")))


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every scorable landed line (any upload status) with the saved
    logistic model; unscorable lines are written to a quarantine table."""
    features = _features(spark, folder)
    lines = _lines(spark, folder)
    ok = all_present(features)
    write_parquet(lines.where(~ok).select(*LINE_KEY).distinct(),
                  f"{workspace.new_run_dir(spark, 'batch_score')}/unscorable")
    # Copies of a line score identically, so copies are dropped after
    # scoring, on three narrow columns instead of hundreds.
    return score_lines(family_model(spark, folder, "logistic"), lines.where(ok)).dropDuplicates(list(LINE_KEY))


def score_upload_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted upload: its name, line count, first line, and that line's
    probability and verdict from the saved model (null when the first line
    cannot be scored).  Only first lines are scored."""
    features = _features(spark, folder)
    accepted = _accepted(spark, folder).select(UPLOAD, "file_name")
    keys = _lines(spark, folder).select(*LINE_KEY).join(accepted.select(UPLOAD), UPLOAD, "left_semi")
    per_upload = (keys.distinct().groupBy(UPLOAD)
                  .agg(F.count(F.lit(1)).alias("n_lines"), F.min("row_no").alias("first_row_no")))
    first_lines = (_lines(spark, folder).join(per_upload.select(UPLOAD, F.col("first_row_no").alias("row_no")),
                              list(LINE_KEY), "left_semi")
                   .where(all_present(features)))
    scored = (score_lines(family_model(spark, folder, "logistic"), first_lines)
              .dropDuplicates(list(LINE_KEY)).drop("row_no"))
    return (accepted.join(per_upload, UPLOAD, "left").join(scored, UPLOAD, "left")
            .select(UPLOAD, "file_name", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    "first_row_no", "probability",
                    F.when(F.col("prediction") == 1.0, "positive")
                    .when(F.col("prediction") == 0.0, "negative").alias("verdict")))


def score_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every scorable distinct line of accepted uploads as a JSON record of
    all its columns plus the class probabilities and prediction, built on
    the executors and written as line-delimited text."""
    features = _features(spark, folder)
    lines = one_per_key(_lines(spark, folder).join(_accepted(spark, folder).select(UPLOAD), UPLOAD, "left_semi")
                        .where(all_present(features)), LINE_KEY)
    columns = lines.columns
    model = family_model(spark, folder, "logistic")
    if model is None:
        return spark.createDataFrame([], "upload_id bigint, row_no int, record string")
    scored = (model.transform(lines)
              .withColumn("_probability", vector_to_array("probability")))
    fields = ", ".join([ident(c) for c in columns] + ["_probability AS probability", "prediction"])
    out = scored.select(*LINE_KEY, F.expr(f"to_json(struct({fields}))").alias("record"))
    return write_records(out, workspace.new_run_dir(spark, "score_upload_records"))


def intake_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every submission with its distinct and scorable line counts.

    One pass over the landed lines writes each distinct line once, tagged
    with its upload's status and whether it is scorable, partitioned by
    outcome: <run>/lines/outcome=landing holds the lines of accepted
    uploads, <run>/lines/outcome=quarantine those of rejected or unknown
    ones.  The counts read back only the key, status and scorable columns
    of that table.
    """
    features = _features(spark, folder)
    uploads = _uploads(spark, folder).select(UPLOAD, upload_status("file_name").alias("status"))
    lines = one_per_key(_lines(spark, folder), LINE_KEY)
    tagged = (lines.join(uploads, UPLOAD, "left")
              .withColumn("status", F.coalesce("status", F.lit("unknown")))
              .withColumn("scorable", all_present(features))
              .withColumn("outcome", F.when(F.col("status") == "accepted", F.lit("landing"))
                          .otherwise(F.lit("quarantine"))))
    target = f"{workspace.new_run_dir(spark, 'intake_uploads')}/lines"
    write_parquet(tagged, target, partition_by=["outcome"])
    counts = (spark.read.schema(tagged.schema).parquet(target).groupBy(UPLOAD)
              .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("scorable").alias("n_scorable")))
    return (uploads.join(counts, UPLOAD, "left")
            .select(UPLOAD, "status", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("n_scorable", F.lit(0)).cast("bigint").alias("n_scorable")))


# Reference SQL (DuckDB) stating the same results over the tables, used by
# the tests to check the jobs above.

ACCEPTED_UPLOADS_SQL = (
    "SELECT upload_id, file_name FROM uploads "
    "WHERE file_name IS NOT NULL AND file_name <> '' AND ends_with(file_name, '.csv')")

SUBMISSION_STATUS_SQL = """
SELECT upload_id,
       CASE WHEN file_name IS NULL THEN 'no_file'
            WHEN file_name = '' THEN 'empty_name'
            WHEN NOT ends_with(file_name, '.csv') THEN 'wrong_type'
            ELSE 'accepted' END AS status
FROM uploads
"""

LINE_VERDICTS_SQL = """
SELECT DISTINCT upload_id, row_no, prediction,
       CASE WHEN prediction = 0.0 THEN 'negative' WHEN prediction = 1.0 THEN 'positive' END AS verdict
FROM row_predictions
"""

FIRST_ROW_VERDICTS_SQL = """
WITH p AS (SELECT DISTINCT upload_id, row_no, prediction FROM row_predictions),
f AS (SELECT upload_id, min(row_no) AS first_row_no, count(*) AS n_lines FROM p GROUP BY upload_id)
SELECT f.upload_id, f.first_row_no, p.prediction,
       CASE WHEN p.prediction = 0.0 THEN 'negative' WHEN p.prediction = 1.0 THEN 'positive' END AS verdict,
       f.n_lines
FROM f JOIN p ON p.upload_id = f.upload_id AND p.row_no = f.first_row_no
"""

PERSON_VERDICTS_SQL = """
WITH l AS (SELECT DISTINCT upload_id, row_no, subject_id FROM upload_rows WHERE subject_id IS NOT NULL),
p AS (SELECT DISTINCT upload_id, row_no, prediction FROM row_predictions WHERE prediction IN (0.0, 1.0)),
s AS (SELECT subject_id, count(DISTINCT upload_id) AS n_uploads, count(*) FILTER (WHERE prediction = 1.0) AS n_positive,
             count(*) FILTER (WHERE prediction = 0.0) AS n_negative
      FROM l JOIN p USING (upload_id, row_no) GROUP BY subject_id)
SELECT *, CASE WHEN n_positive > n_negative THEN 'positive' WHEN n_negative > n_positive THEN 'negative' END AS verdict FROM s
"""

PREDICTIONS_BY_NAME_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM uploads WHERE upload_id IN (SELECT upload_id FROM ({ACCEPTED_UPLOADS_SQL}))),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY submitted_at DESC NULLS LAST, upload_id DESC) AS place,
             count(*) OVER (PARTITION BY file_name) - 1 AS n_replaced FROM u),
p AS (SELECT upload_id, list(prediction ORDER BY row_no) AS predictions
      FROM (SELECT DISTINCT upload_id, row_no, prediction FROM row_predictions) GROUP BY upload_id)
SELECT file_name, upload_id, n_replaced, coalesce(predictions, []) AS predictions
FROM r LEFT JOIN p USING (upload_id) WHERE place = 1
"""

PREDICTION_COVERAGE_SQL = f"""
WITH acc AS ({ACCEPTED_UPLOADS_SQL}),
l AS (SELECT DISTINCT upload_id, row_no FROM upload_rows),
p AS (SELECT DISTINCT upload_id, row_no, prediction FROM row_predictions),
lp AS (SELECT l.upload_id, p.prediction, p.row_no IS NOT NULL AS has_p
       FROM l LEFT JOIN p ON l.upload_id = p.upload_id AND l.row_no = p.row_no),
orphans AS (SELECT p.upload_id FROM p LEFT JOIN l ON l.upload_id = p.upload_id AND l.row_no = p.row_no
            WHERE l.row_no IS NULL)
SELECT acc.upload_id,
       (SELECT count(*) FROM lp WHERE lp.upload_id = acc.upload_id) AS n_lines,
       (SELECT count(*) FROM lp WHERE lp.upload_id = acc.upload_id AND has_p) AS n_predicted,
       (SELECT count(*) FROM lp WHERE lp.upload_id = acc.upload_id AND prediction IN (0.0, 1.0)) AS n_usable,
       (SELECT count(*) FROM orphans o WHERE o.upload_id = acc.upload_id) AS n_orphan
FROM acc
"""

FIRST_ROW_DISAGREEMENT_SQL = """
WITH p AS (SELECT DISTINCT upload_id, row_no, prediction FROM row_predictions WHERE prediction IN (0.0, 1.0)),
g AS (SELECT upload_id, arg_min(prediction, row_no) AS first_prediction,
             count(*) FILTER (WHERE prediction = 1.0) AS n_positive,
             count(*) FILTER (WHERE prediction = 0.0) AS n_negative
      FROM p GROUP BY upload_id)
SELECT upload_id, first_prediction, n_positive, n_negative,
       (CASE WHEN first_prediction = 1.0 THEN n_negative ELSE n_positive END)::DOUBLE
         / (n_positive + n_negative) AS share_disagree
FROM g WHERE n_positive > 0 AND n_negative > 0
"""

INTAKE_COUNTS_SQL = f"""
WITH bad AS (SELECT DISTINCT upload_id, row_no FROM ({LANDED_CELLS_SQL}) WHERE x IS NULL OR isnan(x)),
l AS (SELECT DISTINCT upload_id, row_no FROM upload_rows),
c AS (SELECT l.upload_id, count(*) AS n_lines, count(*) FILTER (WHERE bad.row_no IS NULL) AS n_scorable
      FROM l LEFT JOIN bad ON bad.upload_id = l.upload_id AND bad.row_no = l.row_no
      GROUP BY l.upload_id)
SELECT s.upload_id, s.status, coalesce(c.n_lines, 0) AS n_lines, coalesce(c.n_scorable, 0) AS n_scorable
FROM ({SUBMISSION_STATUS_SQL}) s LEFT JOIN c ON c.upload_id = s.upload_id
"""

FIELD_ACCURACY_SQL = """
WITH d AS (SELECT subject_id, min(class) AS class FROM voice_train WHERE class IN (0, 1) GROUP BY 1 HAVING min(class) = max(class)),
l AS (SELECT DISTINCT upload_id, row_no, subject_id FROM upload_rows),
p AS (SELECT DISTINCT upload_id, row_no, prediction, scored_at FROM row_predictions WHERE prediction IN (0.0, 1.0)),
s AS (SELECT strftime(scored_at, '%Y-%m') AS month, subject_id, class, count(*) AS n, avg((prediction = class)::INT) AS share
      FROM p JOIN l USING (upload_id, row_no) JOIN d USING (subject_id) GROUP BY ALL)
SELECT month, count(*) AS n_people, sum(n)::BIGINT AS n_lines, avg(share) FILTER (WHERE class = 1) AS sensitivity,
       avg(share) FILTER (WHERE class = 0) AS specificity
FROM s GROUP BY month
"""
