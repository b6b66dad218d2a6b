"""Plan shapes that keep the jobs scalable: no single-task windows over
growing data, partial aggregation before shuffles, pruned scans, and one
read of scored rows for all measures."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from voxscreen.operators.running import running_totals
from voxscreen.plans import evaluation, uploads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_sums_never_use_one_partition(spark):
    df = spark.range(5000).select((F.col("id") % 2).alias("g"), F.col("id").alias("x"), F.lit(1).alias("v"))
    plan = _plan(running_totals(df, ["g"], "x", ["v"]))
    assert "SinglePartition" not in plan


def test_hot_group_prefix_sums_are_exact(spark):
    # One group holds most of the rows.
    rnd = random.Random(5)
    rows = [("hot", x, rnd.randint(0, 3)) for x in range(3000)] + [("cold", x, 1) for x in range(20)]
    df = spark.createDataFrame(rows, "g string, x int, v int")
    out = {(r["g"], r["x"]): r["v_before"] for r in running_totals(df, ["g"], "x", ["v"], slices=16).collect()}
    running = 0
    for g, x, v in rows[:3000]:
        assert out[(g, x)] == running
        running += v


def test_first_line_verdicts_aggregate_partially(spark):
    # One upload holds a third of the lines.
    rows = [(1, n, float(n % 2)) for n in range(1, 301)] + [(k, 1, 1.0) for k in range(2, 602)]
    df = spark.createDataFrame(rows, "upload_id bigint, row_no int, prediction double")
    out = uploads.first_row_verdicts(df)
    plan = _plan(out)
    assert "partial_min" in plan and "Window" not in plan
    hot = out.where("upload_id = 1").first()
    assert (hot["first_row_no"], hot["prediction"], hot["n_lines"]) == (1, 1.0, 300)


def test_scans_are_pruned(spark, sf001):
    plan = _plan(uploads.submission_check(spark, sf001))
    assert "ReadSchema: struct<upload_id:bigint,file_name:string>" in plan


def test_measures_read_scored_rows_once(spark, sf001):
    plan = _plan(evaluation.metrics_by_model(spark, sf001))
    assert "FileScan" not in plan
