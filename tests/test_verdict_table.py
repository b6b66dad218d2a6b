"""Tables updated in place by a stream, and joins with one hot upload."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voxscreen.streaming.jobs import of_uploads
from voxscreen.streaming.verdict_table import read_current, upsert

SCHEMA = "upload_id long, first int, n long"
MERGE = ["min(first) AS first", "sum(n) AS n"]


def stored(spark, table):
    return sorted(map(tuple, read_current(spark, table, SCHEMA).collect()))


def test_one_row_per_key_also_after_a_replay(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    assert stored(spark, table) == []
    first = spark.createDataFrame([(k, 5, 1) for k in range(40)] + [(1, 7, 1)], SCHEMA)
    upsert(first, table, 0, "upload_id", MERGE, buckets=8)
    late = spark.createDataFrame([(1, 2, 1), (1, 9, 1), (77, 4, 1)], SCHEMA)
    for _ in range(2):  # the second time as after a failure
        upsert(late, table, 1, "upload_id", MERGE, buckets=8)
        assert stored(spark, table) == sorted([(k, 5, 1) for k in range(40) if k != 1] + [(1, 2, 4), (77, 4, 1)])
    upsert(late.limit(0), table, 2, "upload_id", MERGE, buckets=8)
    assert len(stored(spark, table)) == 41
    # only the buckets of the two keys were written anew
    rewritten = spark.read.parquet(f"{table}/rows/1")
    assert rewritten.select("bucket").distinct().count() <= 2 < 8


@pytest.fixture()
def shuffled(spark):
    """Joins by a shuffle into as many partitions as set."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_of_a_hot_upload_are_spread(spark, shuffled):
    lines = spark.range(3000).selectExpr("if(id % 3 = 0, id, 1) upload_id", "cast(id as int) row_no")
    uploads = spark.range(0, 3000, 3).selectExpr("id upload_id").unionByName(spark.createDataFrame([(1,)], "upload_id long"))
    joined = of_uploads(lines, uploads)
    sizes = [r["count"] for r in joined.where("upload_id = 1").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and joined.count() == 3000
    assert len(sizes) == 8 and max(sizes) < 1000


def test_few_files_are_written_for_each_bucket(spark, scratch_dir, shuffled):
    table = f"{scratch_dir}/table"
    rows = [(k, k % 7, 1) for k in range(500)] + [(None, 3, 1), (None, None, 1), (4, None, 1)]
    for batch in range(2):
        upsert(spark.createDataFrame(rows, SCHEMA), table, batch, "upload_id", MERGE, buckets=8)
        assert len(spark.read.parquet(f"{table}/rows/{batch}").inputFiles()) == 8
    got = {r["upload_id"]: (r["first"], r["n"]) for r in read_current(spark, table, SCHEMA).collect()}
    assert got == {k: (k % 7, 2) for k in range(500)} | {None: (3, 4), 4: (4, 4)}
