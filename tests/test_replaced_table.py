"""Stored results belong to one version of a table."""

from __future__ import annotations

from voxscreen.workspace import table_key


def test_key_changes_when_a_file_is_replaced_in_place(spark, scratch_dir):
    path = f"{scratch_dir}/t.parquet"
    spark.range(5).toPandas().to_parquet(path)
    before = table_key(spark, path)
    assert table_key(spark, path) == before
    spark.range(50).toPandas().to_parquet(path)
    assert table_key(spark, path) != before
