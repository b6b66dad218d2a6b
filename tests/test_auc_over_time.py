"""AUC by month from summaries against counting all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tests.conftest import data_dir
from voxscreen.operators.metrics import auc_by_group
from voxscreen.operators.score_points import condense
from voxscreen.plans import evaluation


def pairs_auc(y, s):
    above, below = s[y == 1], np.sort(s[y == 0])
    if not len(below) or not len(above):
        return float(not len(below))
    return float((np.searchsorted(below, above) + np.searchsorted(below, above, "right")).sum() / 2 / len(above) / len(below))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_months_match_all_pairs(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder).sql("""
        SELECT model_name, strftime(r.at, '%Y-%m') AS month, class, score FROM test_scores
        JOIN (SELECT recording_id, min(recorded_at) AS at FROM voice_train GROUP BY 1) r USING (recording_id) WHERE class IN (0, 1)""").df()
    found = evaluation.auc_over_time(spark, folder).collect()
    assert len(found) == len(rows[["model_name", "month"]].drop_duplicates()) > 3
    for r in found:
        model = rows[rows.model_name == r.model_name]
        own, so_far = model[model.month == r.month], model[model.month <= r.month]
        assert (r.n, r.n_to_date) == (len(own), len(so_far))
        assert r.auc == pytest.approx(pairs_auc(own["class"].to_numpy(), own.score.to_numpy()), abs=1e-12)
        assert r.auc_to_date == pytest.approx(pairs_auc(so_far["class"].to_numpy(), so_far.score.to_numpy()), abs=1e-12)


def test_summaries_are_small_and_add_up(spark, scratch_dir):
    # made-up scores: one value holds a third of the rows, and the classes differ in number
    rows = (spark.range(200_000).select((F.col("id") % 4).alias("batch"), (F.rand(3) < 0.1).cast("int").alias("y"), F.randn(4).alias("x"), F.rand(5).alias("u"))
            .select("batch", "y", F.when(F.col("u") < 0.33, 0.5).otherwise(F.col("x") + F.col("y")).alias("score")))
    rows.write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    points = rows.select("batch", "score", F.col("y").cast("long").alias("n_pos"), (1 - F.col("y")).cast("long").alias("n_neg"))
    condense(points, ["batch"], 500).write.parquet(f"{scratch_dir}/batches")
    batches = spark.read.parquet(f"{scratch_dir}/batches")
    assert all(r["count"] <= 1002 for r in batches.groupBy("batch").count().collect())
    seen = rows.toPandas()
    exact = pairs_auc(seen.y.to_numpy(), seen.score.to_numpy())
    one = condense(batches.withColumn("all", F.lit(0)), ["all"], 500)
    assert one.count() <= 1002
    for summary in (batches.withColumn("all", F.lit(0)).groupBy("all", "score").agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg")), one):
        found = auc_by_group(summary, ["all"]).first()
        assert found.n_pos + found.n_neg == 200_000 and abs(found.auc - exact) < 0.002
