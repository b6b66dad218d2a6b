"""Writing results: Parquet tables and line-delimited text.

Writes fail when the target exists unless `overwrite=True`, so a second run
never silently replaces an earlier result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, overwrite: bool = False,
                  partition_by: Sequence[str] = ()) -> str:
    """Write `df` as a Parquet table at `path`; error if it exists unless asked."""
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_records(df: DataFrame, path: str) -> DataFrame:
    """Write `df` once to <path>/table, its column `record` from there as text to
    <path>/records, and return what was written."""
    write_parquet(df, f"{path}/table")
    written = df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")
    write_lines(written, "record", f"{path}/records")
    return written


def write_lines(df: DataFrame, column: str, path: str, overwrite: bool = False) -> str:
    """Write one string column as line-delimited text, one file per task."""
    (df.select(column).write.mode("overwrite" if overwrite else "errorifexists").text(path))
    return path


def write_once(df: DataFrame, base: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """The table kept under `base`; it is written from `df` if there is none yet.

    A table counts only once its path is noted in the list of finished ones, so
    a write that broke off is never read.
    """
    spark = df.sparkSession
    try:
        path = spark.read.schema("path string").parquet(f"{base}/finished").agg(F.min("path")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        path = None
    if path is None:
        path = write_parquet(df, f"{base}/{uuid.uuid4().hex}", partition_by=partition_by)
        spark.createDataFrame([(path,)], "path string").write.mode("append").parquet(f"{base}/finished")
    return spark.read.schema(df.schema).parquet(path)
