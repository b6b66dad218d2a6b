"""Named Parquet tables inside one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` (columnar, with filter and column pushdown)."""
    return spark.read.parquet(table_path(folder, name))
