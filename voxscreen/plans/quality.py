"""Data-quality jobs: audits of empty and NaN cells, quarantine of unusable
recordings, repeated lines, label conflicts and hand-edited rows.

Every aggregate is keyed so that a hot speaker or a hot upload is combined
inside each task before the shuffle (partial aggregation); nothing joins a
large table on a key that one speaker can dominate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxscreen import workspace
from voxscreen.columns import LABEL, LINE_KEY, RECORDING_KEY, SUBJECT_KEY
from voxscreen.functions.checks import all_present, first_nan_column, first_null_column
from voxscreen.functions.keys import keyed_side
from voxscreen.functions.sqltext import string_lit
from voxscreen.operators.features import double_array
from voxscreen.operators.rows import one_per_key
from voxscreen.plans.common import small_frame, voice, voice_features
from voxscreen.plans.features import LANDED_CELLS_SQL, VOICE_CELLS_SQL
from voxscreen.sources.sinks import write_parquet
from voxscreen.sources.tables import read_table


def cell_audit(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """table_name, column_name, n_null, n_nan for columns with at least one
    empty or NaN cell, every row counted.  Cells are unpivoted and counted by
    position, one output row per column and task before the shuffle."""
    names = F.expr("array(" + ", ".join(string_lit(c) for c in cols) + ")")
    return (df.select(F.posexplode(double_array(cols)).alias("position", "value"))
            .groupBy("position")
            .agg(F.count_if(F.col("value").isNull()).alias("n_null"),
                 F.count_if(F.isnan("value")).alias("n_nan"))
            .where((F.col("n_null") > 0) | (F.col("n_nan") > 0))
            .select(F.lit(table_name).alias("table_name"),
                    F.element_at(names, F.col("position") + 1).alias("column_name"),
                    "n_null", "n_nan"))


def measurement_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Empty and NaN cells of gender and the measurements, per column, in the
    labelled table and in the landed lines."""
    df = voice(spark, folder)
    features = voice_features(df)
    lines = read_table(spark, folder, "upload_rows")
    return cell_audit(df, "voice_train", features).unionByName(cell_audit(lines, "upload_rows", features))


def _reason(features: list[str]) -> tuple:
    y = F.col(LABEL)
    null_col = first_null_column(features)
    nan_col = first_nan_column(features)
    reason = (F.when(y.isNull(), F.lit("missing_label"))
              .when(~y.isin(0, 1), F.lit("bad_label"))
              .when(null_col.isNotNull(), F.lit("null_feature"))
              .when(nan_col.isNotNull(), F.lit("nan_feature")))
    column = (F.when(y.isNull() | ~y.isin(0, 1), F.lit(None).cast("string"))
              .otherwise(F.coalesce(null_col, nan_col)))
    return reason, column


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Recordings unusable for training with the first reason (missing_label,
    bad_label, null_feature, nan_feature) and the first offending column.

    One pass writes both tables, partitioned by outcome:
    <run>/recordings/outcome=quarantine (failing rows with reason and column)
    and <run>/recordings/outcome=clean (passing rows, reason columns null).
    """
    df = voice(spark, folder)
    features = voice_features(df)
    reason, column = _reason(features)
    checked = (one_per_key(df, [RECORDING_KEY])
               .withColumn("reason", reason).withColumn("column_name", column)
               .withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")))
    target = f"{workspace.new_run_dir(spark, 'quarantine_invalid_rows')}/recordings"
    write_parquet(checked, target, partition_by=["outcome"])
    return (spark.read.schema(checked.schema).parquet(target).where(F.col("outcome") == "quarantine")
            .select(RECORDING_KEY, "reason", "column_name"))


def dedupe_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per recording with its speaker and number of copies; the
    deduplicated table, all columns, is written alongside."""
    df = voice(spark, folder)
    write_parquet(one_per_key(df, [RECORDING_KEY]),
                  f"{workspace.new_run_dir(spark, 'dedupe_recordings')}/recordings")
    return df.groupBy(RECORDING_KEY).agg(F.first(SUBJECT_KEY).alias(SUBJECT_KEY),
                                         F.count(F.lit(1)).alias("n_copies"))


def subject_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Speakers with labelled recordings of both classes, with the counts
    and the minority class (null on a tie)."""
    recs = (voice(spark, folder).where(F.col(LABEL).isin(0, 1))
            .select(RECORDING_KEY, SUBJECT_KEY, LABEL).dropDuplicates([RECORDING_KEY]))
    counts = recs.groupBy(SUBJECT_KEY).agg(F.count_if(F.col(LABEL) == 1).alias("n_pos"),
                                           F.count_if(F.col(LABEL) == 0).alias("n_neg"))
    return (counts.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
            .select(SUBJECT_KEY, "n_pos", "n_neg",
                    F.when(F.col("n_pos") < F.col("n_neg"), F.lit(1))
                    .when(F.col("n_neg") < F.col("n_pos"), F.lit(0))
                    .otherwise(F.lit(None)).cast("int").alias("minority")))


def split_leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    """How the keyed recording split lets speakers straddle both sides.

    Per-speaker side counts come from one partial aggregation, so the hot
    speaker is never joined back to its rows."""
    df = voice(spark, folder).withColumn("side", keyed_side(RECORDING_KEY))
    per_rec = df.groupBy(RECORDING_KEY).agg(F.min("side").alias("lo"), F.max("side").alias("hi"))
    shared_recordings = per_rec.where(F.col("lo") != F.col("hi")).select(
        F.count(F.lit(1)).alias("shared_recordings"))
    per_subject = df.groupBy(SUBJECT_KEY).agg(
        F.count_if(F.col("side") == "test").alias("test_rows"),
        F.count_if(F.col("side") == "train").alias("train_rows"))
    subjects = per_subject.select(
        F.count_if((F.col("test_rows") > 0) & (F.col("train_rows") > 0)).alias("shared_subjects"),
        F.coalesce(F.sum(F.when(F.col("train_rows") > 0, F.col("test_rows"))), F.lit(0))
        .cast("bigint").alias("test_rows_shared"),
        F.coalesce(F.sum("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"))
    a = shared_recordings.first()
    b = subjects.first()
    return small_frame(spark, [[a["shared_recordings"], b["shared_subjects"], b["test_rows_shared"],
                                b["test_rows"]]],
                       "shared_recordings bigint, shared_subjects bigint, test_rows_shared bigint, "
                       "test_rows bigint")


def class_balance_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class (null its own group) on each side of the keyed split,
    with the share of that side."""
    counts = (voice(spark, folder)
              .groupBy(keyed_side(RECORDING_KEY).alias("split"), F.col(LABEL).alias("class"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    side = Window.partitionBy("split")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(side))


def _hand_edited(df: DataFrame) -> "F.Column":
    return ((F.col("ppe") == 1.0) & (F.col("dfa") == 1.0) & (F.col("rpde") == 1.0)
            & (F.col("num_pulses") == 1))


def hand_edited_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose ppe, dfa and rpde are all exactly 1.0 and num_pulses is 1,
    counted with repeats and by distinct key, per table."""
    def count(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        hits = df.where(_hand_edited(df)).select(*keys)
        per_key = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
        return per_key.select(F.lit(name).alias("table_name"),
                              F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
                              F.count(F.lit(1)).alias("n_keys"))
    return count(voice(spark, folder), "voice_train", [RECORDING_KEY]).unionByName(
        count(read_table(spark, folder, "upload_rows"), "upload_rows", list(LINE_KEY)))


def usable_recordings(df: DataFrame) -> DataFrame:
    """Rows fit for training: class 0 or 1, no null or NaN feature."""
    return df.where(F.col(LABEL).isin(0, 1) & all_present(voice_features(df)))


# Reference SQL (DuckDB) stating the same results over the tables, used by
# the tests to check the jobs above.  KEY_HASH_0 is h(0, recording_id).

KEY_HASH_0 = "('0x' || substr(md5('0:' || recording_id::VARCHAR), 1, 8))::BIGINT"

RECORDING_COPIES_SQL = """
SELECT recording_id, any_value(subject_id) AS subject_id, count(*) AS n_copies
FROM voice_train GROUP BY recording_id
"""

SUBJECT_LABEL_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT recording_id, subject_id, class FROM voice_train WHERE class IN (0, 1)),
g AS (SELECT subject_id, count(*) FILTER (WHERE class = 1) AS n_pos,
             count(*) FILTER (WHERE class = 0) AS n_neg FROM r GROUP BY subject_id)
SELECT subject_id, n_pos, n_neg,
       CASE WHEN n_pos < n_neg THEN 1 WHEN n_neg < n_pos THEN 0 END AS minority
FROM g WHERE n_pos > 0 AND n_neg > 0
"""

SPLIT_LEAKAGE_SQL = f"""
WITH s AS (SELECT recording_id, subject_id,
                  CASE WHEN {KEY_HASH_0} % 100 >= 80 THEN 'test' ELSE 'train' END AS side
           FROM voice_train),
subj AS (SELECT subject_id, count(*) FILTER (WHERE side = 'test') AS test_rows,
                count(*) FILTER (WHERE side = 'train') AS train_rows FROM s GROUP BY subject_id)
SELECT (SELECT count(*) FROM (SELECT recording_id FROM s GROUP BY recording_id
                              HAVING count(DISTINCT side) > 1)) AS shared_recordings,
       (SELECT count(*) FROM subj WHERE test_rows > 0 AND train_rows > 0) AS shared_subjects,
       (SELECT coalesce(sum(test_rows), 0) FROM subj WHERE train_rows > 0) AS test_rows_shared,
       (SELECT count(*) FROM s WHERE side = 'test') AS test_rows
"""

CLASS_BALANCE_SQL = f"""
WITH s AS (SELECT CASE WHEN {KEY_HASH_0} % 100 >= 80 THEN 'test' ELSE 'train' END AS split, class
           FROM voice_train),
g AS (SELECT split, class, count(*) AS n_rows FROM s GROUP BY split, class)
SELECT split, class, n_rows, n_rows::DOUBLE / sum(n_rows) OVER (PARTITION BY split) AS share FROM g
"""

HAND_EDITED_SQL = """
SELECT 'voice_train' AS table_name, count(*) AS n_rows, count(DISTINCT recording_id) AS n_keys
FROM voice_train WHERE ppe = 1.0 AND dfa = 1.0 AND rpde = 1.0 AND num_pulses = 1
UNION ALL
SELECT 'upload_rows', count(*), count(DISTINCT (upload_id, row_no))
FROM upload_rows WHERE ppe = 1.0 AND dfa = 1.0 AND rpde = 1.0 AND num_pulses = 1
"""

MEASUREMENT_NULLS_SQL = f"""
WITH c AS (SELECT 'voice_train' AS table_name, feature_name, x FROM ({VOICE_CELLS_SQL})
           UNION ALL
           SELECT 'upload_rows' AS table_name, feature_name, x FROM ({LANDED_CELLS_SQL}))
SELECT table_name, column_name, n_null, n_nan
FROM (SELECT table_name, feature_name AS column_name,
             count(*) FILTER (WHERE x IS NULL) AS n_null,
             count(*) FILTER (WHERE isnan(x)) AS n_nan
      FROM c GROUP BY table_name, feature_name)
WHERE n_null + n_nan > 0
"""

INVALID_RECORDINGS_SQL = f"""
WITH r AS (SELECT recording_id, any_value(class) AS class,
                  arg_min(feature_name, position) FILTER (WHERE x IS NULL) AS first_null,
                  arg_min(feature_name, position) FILTER (WHERE isnan(x)) AS first_nan
           FROM ({VOICE_CELLS_SQL}) GROUP BY recording_id),
checked AS (
  SELECT recording_id,
         CASE WHEN class IS NULL THEN 'missing_label'
              WHEN class NOT IN (0, 1) THEN 'bad_label'
              WHEN first_null IS NOT NULL THEN 'null_feature'
              WHEN first_nan IS NOT NULL THEN 'nan_feature' END AS reason,
         CASE WHEN class IS NULL OR class NOT IN (0, 1) THEN NULL
              ELSE coalesce(first_null, first_nan) END AS column_name
  FROM r)
SELECT recording_id, reason, column_name FROM checked WHERE reason IS NOT NULL
"""
