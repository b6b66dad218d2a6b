"""Splitting and partitioning jobs.

Splits that must be reproducible hash a key (`voxscreen.functions.keys`), so
a row's side depends on nothing but its key: not on partitioning, order or
the number of executors.  `random_split` keeps the seeded random split for
comparison; its membership depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxscreen import workspace
from voxscreen.columns import LABEL, RECORDING_KEY, SUBJECT_KEY
from voxscreen.functions.keys import keyed_fold, keyed_side
from voxscreen.plans.common import small_frame, voice, voice_path
from voxscreen.sources.sinks import write_once, write_parquet

REBALANCE_PARTITIONS = 128


def rebalance(df: DataFrame, partitions: int = REBALANCE_PARTITIONS) -> DataFrame:
    """Spread rows round-robin over exactly `partitions` partitions, by row
    and not by key, so a hot speaker is not concentrated in one task."""
    return df.repartition(partitions)


def rebalance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Partition count and row count of the rebalanced labelled table."""
    spread = rebalance(voice(spark, folder))
    return small_frame(spark, [[spread.rdd.getNumPartitions(), spread.count()]],
                       "n_partitions int, n_rows bigint")


def subject_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each speaker's side ('test' when h(0, subject_id) mod 100 >= 80) and
    number of distinct recordings; a speaker never straddles the split."""
    recs = voice(spark, folder).select(RECORDING_KEY, SUBJECT_KEY).dropDuplicates([RECORDING_KEY])
    return (recs.groupBy(SUBJECT_KEY).agg(F.count(F.lit(1)).alias("n_recordings"))
            .select(SUBJECT_KEY, keyed_side(SUBJECT_KEY).alias("split"), "n_recordings"))


def random_split(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Seeded 80/20 random split of all rows; row counts per side.  Sides are
    drawn once and stored with every input column, one folder per side."""
    drawn = voice(spark, folder).withColumn("split", F.when(F.rand(seed) < 0.8, "train").otherwise("test"))
    target = f"{workspace.new_run_dir(spark, 'random_split')}/recordings"
    write_parquet(drawn, target, partition_by=["split"])
    sizes = dict(spark.read.schema(drawn.schema).parquet(target).groupBy("split").count().collect())
    return small_frame(spark, [[side, sizes.get(side, 0)] for side in ("train", "test")], "split string, n_rows bigint")


def fold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Validation fold h(1, recording_id) mod 3 of each training-side recording."""
    df = voice(spark, folder).where(keyed_side(RECORDING_KEY) == "train")
    return df.select(RECORDING_KEY).distinct().select(RECORDING_KEY, keyed_fold(RECORDING_KEY).alias("fold"))


def split_table(df: DataFrame) -> DataFrame:
    """Every row with its keyed side and the class as a double label."""
    return df.withColumn("label", F.col(LABEL).cast("double")).withColumn("split", keyed_side(RECORDING_KEY))


def write_split(df: DataFrame, path: str, overwrite: bool = False) -> dict[str, str]:
    """Write both sides in one pass as Parquet tables <path>/split=train and
    <path>/split=test, all input columns plus label; fails if `path` exists
    unless `overwrite`."""
    write_parquet(split_table(df), path, overwrite=overwrite, partition_by=["split"])
    return {"train": f"{path}/split=train", "test": f"{path}/split=test"}


def stored_split(spark: SparkSession, folder: str) -> DataFrame:
    """The stored split of this version of the labelled table, partitioned by
    side; it is written when there is none yet."""
    base = f"{workspace.root(spark)}/splits/{workspace.table_key(spark, voice_path(folder))}"
    return write_once(split_table(voice(spark, folder)), base, partition_by=["split"])


def materialize_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training and held-out sides as two stored tables and return
    recording_id, split and label for every input row."""
    return stored_split(spark, folder).select(RECORDING_KEY, "split", "label")


# Reference SQL (DuckDB) stating the same results over the tables, used by
# the tests to check the jobs above.  h(s, k) is the first 8 hex digits of
# md5('<s>:<k>') read as an unsigned number.

SUBJECT_SIDES_SQL = """
SELECT subject_id,
       CASE WHEN ('0x' || substr(md5('0:' || subject_id::VARCHAR), 1, 8))::BIGINT % 100 >= 80
            THEN 'test' ELSE 'train' END AS split,
       count(DISTINCT recording_id) AS n_recordings
FROM voice_train GROUP BY subject_id
"""

TRAINING_FOLDS_SQL = """
SELECT DISTINCT recording_id,
       (('0x' || substr(md5('1:' || recording_id::VARCHAR), 1, 8))::BIGINT % 3)::INTEGER AS fold
FROM voice_train
WHERE ('0x' || substr(md5('0:' || recording_id::VARCHAR), 1, 8))::BIGINT % 100 < 80
"""

KEYED_SPLIT_SQL = """
SELECT recording_id,
       CASE WHEN ('0x' || substr(md5('0:' || recording_id::VARCHAR), 1, 8))::BIGINT % 100 >= 80
            THEN 'test' ELSE 'train' END AS split,
       class::DOUBLE AS label
FROM voice_train
"""
