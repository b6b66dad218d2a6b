"""Saving, loading and finding fitted models.

Models are stock MLlib `PipelineModel` directories, so a plain
`PipelineModel.load(path)` reads them.  A save refuses to replace an existing
model unless asked.

The registry keeps, per training table and family, the model a training job
published, so scoring and evaluation jobs load the same fitted chain instead
of refitting.  When nothing was published yet, the registry trains the
family's preset once and publishes it.

A service folder names the model that answers now.  Models are saved elsewhere
and never changed; a release adds one row with the model's path to the folder's
list, so readers find the old model or the new one, never a part of either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from voxscreen import __version__, workspace

RELEASE_SCHEMA = "number bigint, path string"


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save a fitted chain; fails if `path` exists unless `overwrite`."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a fitted chain saved by `save_model` (or any MLlib pipeline)."""
    return PipelineModel.load(path)


def registry_path(spark: SparkSession, train_table: str, family: str) -> str:
    """Where the published `family` model trained from `train_table` lives."""
    key = workspace.table_key(spark, train_table)
    return f"{workspace.root(spark)}/models/v{__version__}/{key}/{family}"


def published_model(spark: SparkSession, train_table: str, family: str,
                    train: Callable[[], PipelineModel | None]) -> PipelineModel | None:
    """Load the published model, training and publishing it first if absent.
    None when there is nothing to train on."""
    path = registry_path(spark, train_table, family)
    if model_exists(spark, path):
        try:
            return load_model(path)
        except Exception:
            pass
    model = train()
    if model is None:
        return None
    publish(model, path)
    return load_model(path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a saved model's metadata is at `path`; resolving the path
    lists files on the driver and runs no job."""
    try:
        spark.read.text(f"{path}/metadata")
        return True
    except AnalysisException:
        return False


def publish(model: PipelineModel, path: str) -> None:
    """Save to the registry unless another run already published there.
    The first publisher wins; a run that loses a race to the same path
    checks that the winner's model loads."""
    if model_exists(SparkSession.active(), path):
        return
    try:
        save_model(model, path)
    except Exception:
        load_model(path)


def model_in_service(spark: SparkSession, service: str) -> str | None:
    """Path of the model last released in the `service` folder, if any."""
    release = _last_release(spark, service)
    return release and release["path"]


def release_model(spark: SparkSession, service: str, path: str) -> None:
    """Put the model saved at `path` into service, in one step."""
    release = _last_release(spark, service)
    row = ((release["number"] if release else 0) + 1, path)
    spark.createDataFrame([row], RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{service}/releases")


def _last_release(spark: SparkSession, service: str):
    try:
        releases = spark.read.schema(RELEASE_SCHEMA).parquet(f"{service}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return releases.agg(F.max(F.struct("number", "path")).alias("last")).first()["last"]
