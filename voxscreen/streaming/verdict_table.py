"""Tables that a stream updates in place: one stored row per key.

Rows lie in buckets by a hash of their key.  A batch reads the buckets that its
updates touch, merges the updates into them and writes them anew under the
batch's number; then it notes which version of every bucket is current.  A
batch that is replayed starts from what held before it and writes the same
again, and readers see the buckets of one batch or of the next, never a mixture.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a new table.  A batch that touches all keys rewrites all of them.
BUCKETS = 64
#: Of so many tasks, one writes into a given bucket. More would leave fewer files, but less even tasks.
TASKS_PER_FILE = 8


def _current(spark: SparkSession, table: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each bucket, as noted before a batch."""
    try:
        notes = spark.read.schema("bucket int, version long, noted long").parquet(f"{table}/current")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if before is not None:
        notes = notes.where(F.col("noted") < before)
    latest = notes.agg(F.max("noted")).first()[0]
    return {} if latest is None else {r.bucket: r.version for r in notes.where(F.col("noted") == latest).collect()}


def _read(spark: SparkSession, table: str, versions: dict[int, int], schema) -> DataFrame:
    """The rows of the given versions of buckets."""
    paths = [f"{table}/rows/{version}/bucket={bucket}" for bucket, version in versions.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(updates: DataFrame, table: str, batch_id: int, key: str, merge: list[str], buckets: int = BUCKETS) -> None:
    """Merge `updates`, rows of the stored form, into a table.

    `merge` holds one aggregate, as SQL, for each column but the key; they must give the
    same result whatever order rows are merged in.  Stored and new rows of a key
    are summed up before they are shuffled, so a key with very many updates is no
    burden to one task.  Batches are numbered upwards.
    """
    spark = updates.sparkSession
    new = updates.groupBy(key).agg(*map(F.expr, merge))
    write = f"{table}/updates/{batch_id}"
    new.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).write.mode("overwrite").parquet(write)
    new = spark.read.parquet(write)
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    known = _current(spark, table, batch_id)
    stored = _read(spark, table, {b: known[b] for b in touched if b in known}, updates.schema)
    # By now a key has two rows at most. They are dealt by bucket, as every task writes a file for each bucket it has rows of.
    shares = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // TASKS_PER_FILE)
    rows = (stored.unionByName(new.drop("bucket"))
            .withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
            .withColumn("_share", F.pmod(F.hash(key), F.lit(shares))))
    (rows.repartition("bucket", "_share").groupBy("bucket", "_share", key).agg(*map(F.expr, merge)).drop("_share")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/rows/{batch_id}"))
    notes = list((known | dict.fromkeys(touched, batch_id)).items())
    spark.createDataFrame(notes, "bucket int, version long").coalesce(1).write.mode("overwrite").parquet(f"{table}/current/noted={batch_id}")


def read_current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The stored rows as the last finished batch left them; none before the first."""
    return _read(spark, table, _current(spark, table), spark.createDataFrame([], schema).schema)
