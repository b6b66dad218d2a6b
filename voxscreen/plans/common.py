"""Shared pieces of the jobs: table access, feature lists and small results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voxscreen.columns import features_except
from voxscreen.sources.tables import read_table, table_path


def voice(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled recordings."""
    return read_table(spark, folder, "voice_train")


def voice_path(folder: str) -> str:
    return table_path(folder, "voice_train")


def voice_features(df: DataFrame) -> list[str]:
    """Gender and the measurements, in table order (see `features_except`)."""
    return features_except(df)


def small_frame(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A DataFrame from a handful of driver-side result rows (model-sized)."""
    return spark.createDataFrame([tuple(r) for r in rows], schema=schema)


def parallelism(spark: SparkSession) -> int:
    """How many independent fits to run at once: the cluster's task slots."""
    return max(1, spark.sparkContext.defaultParallelism)
