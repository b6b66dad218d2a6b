"""Continuous intake, landing and scoring of uploads with Structured Streaming.

Every job reads a landing folder of Parquet files as a stream under a
declared schema (no inference per file), keeps its progress in a checkpoint
folder, and runs with `trigger(availableNow=True)`: each run processes what
has arrived and stops, and the next run resumes from the checkpoint, so a
stop, a crash or a lost executor neither loses nor repeats input.

Outputs are written per micro-batch into `<table>/_batch=<id>` with
overwrite, so replaying a batch after a failure rewrites the same files
(idempotent), and readers see each batch once.

Per-upload results that change as lines arrive (a file's first line, its line
count) are updated in place (`streaming/verdict_table.py`): there is one stored
row per upload after every batch, and a late line with a smaller row_no
replaces the verdict.

One upload may bring a large share of all lines.  Joins with the uploads table
therefore deal each upload's lines to several tasks (`of_uploads`).

Repeated deliveries are removed with streaming `dropDuplicates` on the line
key, whose state (one key per line, hash-partitioned over the shuffle
partitions) survives restarts through the checkpoint.  On a large cluster,
use the RocksDB state store provider so that state lives off-heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxscreen.columns import LINE_KEY
from voxscreen.functions.checks import all_present, is_accepted, null_count, upload_status, verdict
from voxscreen.plans.files import score_cells
from voxscreen.plans.uploads import score_lines
from voxscreen.sources.csv_texts import file_lines
from voxscreen.streaming.verdict_table import read_current, upsert

UPLOAD = "upload_id"
#: Tasks that the lines of one upload are dealt to in a join.
SHARES = 32
FIRST_PREDICTION = "upload_id bigint, first struct<row_no: int, prediction: double>, n_lines bigint"
FIRST_VERDICT = "upload_id bigint, first struct<row_no: int, probability: double, prediction: double>"


def of_uploads(lines: DataFrame, uploads: DataFrame, how: str = "inner") -> DataFrame:
    """`lines` with the columns of their upload in `uploads` (one narrow row
    each); each upload's lines are dealt to SHARES tasks by their row number."""
    lines = lines.withColumn("_share", F.pmod(F.xxhash64("row_no"), F.lit(SHARES)).cast("int"))
    copies = uploads.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return lines.join(copies, [UPLOAD, "_share"], how).drop("_share")


def _source(spark: SparkSession, folder: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _batch_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/_batch={batch_id}")
    return write


def read_batches(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All rows written by a streaming job into `table` (empty if none yet)."""
    try:
        return spark.read.parquet(table).drop("_batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# --- intake -----------------------------------------------------------------

def run_intake_check(spark: SparkSession, source: str, schema: StructType, output: str,
                     checkpoint: str, max_files: int | None = None) -> None:
    """Append the status of each submission as it arrives (Parquet file sink,
    exactly once through its own log)."""
    stream = _source(spark, source, schema, max_files)
    statuses = stream.select(UPLOAD, upload_status("file_name").alias("status"), "submitted_at")
    _run(statuses.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def run_land_lines(spark: SparkSession, source: str, schema: StructType, uploads: DataFrame,
                   landing: str, quarantine: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Land one copy of each line as it arrives, however late: lines of
    accepted uploads go to `landing` with all columns, others to
    `quarantine` with the upload's status ('unknown' when not submitted)."""
    status = uploads.select(UPLOAD, upload_status("file_name").alias("status"))
    lines = _source(spark, source, schema, max_files).dropDuplicates(list(LINE_KEY))

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = of_uploads(batch, status, "left").withColumn("status", F.coalesce("status", F.lit("unknown")))
        tagged.where(F.col("status") == "accepted").drop("status") \
            .write.mode("overwrite").parquet(f"{landing}/_batch={batch_id}")
        tagged.where(F.col("status") != "accepted") \
            .write.mode("overwrite").parquet(f"{quarantine}/_batch={batch_id}")

    _run(lines.writeStream.foreachBatch(write), checkpoint)


def landed_lines(spark: SparkSession, landing: str, measurements: Sequence[str]) -> DataFrame:
    """upload_id, row_no, arrived_at and the number of null measurements of
    every landed line."""
    rows = spark.read.parquet(landing)
    return rows.select(*LINE_KEY, "arrived_at", null_count(measurements).alias("n_null"))


# --- first-line verdicts of stored predictions ------------------------------

def run_first_row_verdicts(spark: SparkSession, source: str, schema: StructType, table: str,
                           checkpoint: str, max_files: int | None = None) -> None:
    """Keep each upload's first predicted line current as predictions stream
    in, in any order and with repeats.  Each batch merges the smallest
    (row_no, prediction) and the number of new distinct lines of its uploads
    into the stored rows."""
    lines = _source(spark, source, schema, max_files).dropDuplicates(list(LINE_KEY))
    merge = ["min(first) AS first", "sum(n_lines) AS n_lines"]

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(UPLOAD, F.struct("row_no", "prediction").alias("first"), F.lit(1).cast("bigint").alias("n_lines"))
        upsert(new, table, batch_id, UPLOAD, merge)

    _run(lines.writeStream.foreachBatch(write), checkpoint)


def current_first_row_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """The verdict table: per upload, first_row_no, its prediction and verdict,
    and the number of distinct lines."""
    return read_current(spark, table, FIRST_PREDICTION).select(
        UPLOAD, F.col("first.row_no").alias("first_row_no"), F.col("first.prediction").alias("prediction"),
        verdict("first.prediction").alias("verdict"), "n_lines")


# --- scoring ----------------------------------------------------------------

def run_score_uploads(spark: SparkSession, source: str, schema: StructType, uploads: DataFrame,
                      model, features: Sequence[str], output: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Score each distinct scorable line of an accepted upload once, as it
    lands, with a model loaded once for the run; append key, class-1
    probability and prediction.  Without a model the run takes no input, so a
    later run with one scores all lines; read results with `read_batches`."""
    if model is None:
        return
    accepted = uploads.where(is_accepted("file_name")).select(UPLOAD)
    lines = _source(spark, source, schema, max_files).dropDuplicates(list(LINE_KEY))

    def write(batch: DataFrame, batch_id: int) -> None:
        ready = of_uploads(batch.where(all_present(features)), accepted, "left_semi")
        (score_lines(model, ready)
         .write.mode("overwrite").parquet(f"{output}/_batch={batch_id}"))

    _run(lines.writeStream.foreachBatch(write), checkpoint)


def run_score_files(spark: SparkSession, source: str, schema: StructType, uploads: DataFrame,
                    model, features: Sequence[str], table: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Score every line of accepted CSV files (upload_id, content) as they
    arrive, each file once.  Under `table`, lines/ holds the parsed lines,
    scores/ one row per line (null when a cell isn't a finite number) and
    quarantine/ the unreadable files with the reason.  Without a model the
    run takes no input."""
    if model is None:
        return
    accepted = uploads.where(is_accepted("file_name")).select(UPLOAD)
    files = _source(spark, source, schema, max_files).dropDuplicates([UPLOAD])

    def write(batch: DataFrame, batch_id: int) -> None:
        mine = batch.join(accepted, UPLOAD, "left_semi")
        parsed = f"{table}/lines/_batch={batch_id}"
        file_lines(mine, features, UPLOAD).write.mode("overwrite").parquet(parsed)
        lines = batch.sparkSession.read.parquet(parsed)
        (lines.where("status != 'read'").select(UPLOAD, "status")
         .write.mode("overwrite").parquet(f"{table}/quarantine/_batch={batch_id}"))
        (lines.where("row_no > 0").select(*LINE_KEY)
         .join(score_cells(model, lines, features, UPLOAD), list(LINE_KEY), "left")
         .withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
         .write.mode("overwrite").parquet(f"{table}/scores/_batch={batch_id}"))

    _run(files.writeStream.foreachBatch(write), checkpoint)


def run_upload_verdicts(spark: SparkSession, source: str, schema: StructType, uploads: DataFrame,
                        model, features: Sequence[str], table: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Keep each accepted upload's first-line verdict current as lines land.
    Each batch takes, per upload, its smallest new row_no, scores only that line
    (null when it has a null or NaN feature) and merges it into the stored rows,
    so an earlier line that lands late takes over.  Without a model the run
    takes no input."""
    if model is None:
        return
    accepted = uploads.where(is_accepted("file_name")).select(UPLOAD)
    lines = _source(spark, source, schema, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        # a first line is one row of its upload, so these joins have no hot keys
        firsts = batch.groupBy(UPLOAD).agg(F.min("row_no").alias("row_no")).join(accepted, UPLOAD, "left_semi")
        first_lines = batch.join(firsts, list(LINE_KEY), "left_semi")
        ok = all_present(features)
        scored = score_lines(model, first_lines.where(ok))
        unscored = first_lines.where(~ok).select(*LINE_KEY, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("double").alias("prediction"))
        new = scored.unionByName(unscored).select(UPLOAD, F.struct("row_no", "probability", "prediction").alias("first"))
        upsert(new, table, batch_id, UPLOAD, ["min(first) AS first"])

    _run(lines.writeStream.foreachBatch(write), checkpoint)


def current_upload_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """Per accepted upload with a landed line: first_row_no, that line's
    probability and verdict ('positive' exactly when predicted 1)."""
    p = F.col("first.prediction")
    return read_current(spark, table, FIRST_VERDICT).select(
        UPLOAD, F.col("first.row_no").alias("first_row_no"), F.col("first.probability").alias("probability"),
        F.when(p == 1.0, "positive").when(p == 0.0, "negative").alias("verdict"))
