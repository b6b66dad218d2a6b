"""Where jobs keep the files they produce.

Models, stored splits, quarantine tables and stream checkpoints live under the
shared folder the cluster names in `spark.checkpoint.dir`.  Only a local
session without that setting gets a private temporary folder, so tests and
one-machine runs work without configuration.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_PACKAGE_DIR = "voxscreen"


def root(spark: SparkSession) -> str:
    """The shared folder for outputs, kept across sessions.

    It is the folder the cluster names in `spark.checkpoint.dir`, so models
    published by one job are found by the next.  The session's checkpoint
    folder (used by `DataFrame.checkpoint`) is set too if it is not yet.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return f"{configured.rstrip('/')}/{_PACKAGE_DIR}"
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="voxscreen-"))
    return f"{sc.getCheckpointDir().rstrip('/')}/{_PACKAGE_DIR}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`; nothing exists there yet."""
    return f"{root(spark)}/runs/{job}/{uuid.uuid4().hex}"


def table_key(spark: SparkSession, path: str) -> str:
    """A short digest naming the content of the table at `path`.

    It changes when any data file's name, length or modification time does, so
    results derived from an older version, replaced in place or not, are not
    picked up by mistake.  The files are listed and summed up by Spark; their
    contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(each)).first()
    return hashlib.sha1(f"{path}\n{count}\n{total}".encode()).hexdigest()[:16]
