"""CSV reads: inferred types, landing folders bound by header name, line
numbering across file splits, header checks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from voxscreen.sources import csv as csvs


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_inferred_types_golden(spark, scratch_dir):
    _write(scratch_dir, "t.csv", "a,b,c,\n1,-5000000000,1.5E-05,0\n")
    types = {r["column_name"]: r["inferred_type"] for r in
             csvs.describe_types(spark, csvs.read_csv(spark, scratch_dir)).collect()}
    assert types == {"a": "int", "b": "bigint", "c": "double", "_c3": "int"}


def test_explicit_schema_skips_inference(spark, scratch_dir):
    _write(scratch_dir, "t.csv", "a,b\n1,2\n")
    df = csvs.read_csv(spark, scratch_dir, schema="a double, b double")
    assert df.first() == (1.0, 2.0)


def test_landing_binds_by_name(spark, scratch_dir):
    # Made-up uploads: reordered columns, a blank trailing column, an empty
    # cell, whole numbers, a header-only file, a file missing a column and a
    # text file that must be ignored.
    _write(scratch_dir, "1.csv", "g,x,y\n0,1.5,2\n1,3,4.25\n")
    _write(scratch_dir, "2.csv", "g,y,x,\n1,20,10,0\n0,,11,\n")
    _write(scratch_dir, "3.csv", "g,x,y\n")
    _write(scratch_dir, "4.csv", "g,x\n1,2\n")
    _write(scratch_dir, "5.txt", "g,x,y\n9,9,9\n")
    lines, rejected = csvs.read_landing(spark, scratch_dir, ["g", "x", "y"])
    got = {(r["file_name"], r["row_no"]): (r["g"], r["x"], r["y"]) for r in lines.collect()}
    assert got == {("1.csv", 1): (0.0, 1.5, 2.0), ("1.csv", 2): (1.0, 3.0, 4.25),
                   ("2.csv", 1): (1.0, 10.0, 20.0), ("2.csv", 2): (0.0, 11.0, None)}
    assert [tuple(r) for r in rejected.collect()] == [("4.csv", "y")]


def test_landing_quotes_and_unparsable_cells(spark, scratch_dir):
    # Made-up uploads: a quoted text column holding the separator, a cell
    # that is not a number, short and long lines, and three layouts.
    _write(scratch_dir, "a.csv", 'note,g,x,y\n"left, right",1,2,3\n"plain",0,abc,4\n')
    _write(scratch_dir, "b.csv", "y,x,g\n5,6\n7,8,1,99\n")
    _write(scratch_dir, "c.csv", "x,y,g,extra\n1e3,-2.5,0,z\n")
    lines, rejected = csvs.read_landing(spark, scratch_dir, ["g", "x", "y"])
    got = {(r["file_name"], r["row_no"]): (r["g"], r["x"], r["y"]) for r in lines.collect()}
    assert got == {("a.csv", 1): (1.0, 2.0, 3.0), ("a.csv", 2): (0.0, None, 4.0),
                   ("b.csv", 1): (None, 6.0, 5.0), ("b.csv", 2): (1.0, 8.0, 7.0),
                   ("c.csv", 1): (0.0, 1000.0, -2.5)}
    assert rejected.count() == 0


def test_landing_reads_staged_text_once(spark, scratch_dir):
    for i in range(4):
        _write(scratch_dir, f"{i}.csv", "g,x\n1,2\n" if i % 2 else "x,g\n2,1\n\n2,1\n")
    lines, _ = csvs.read_landing(spark, scratch_dir, ["g", "x"])
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("value:string") == 1 and "hashpartitioning" not in plan
    # a blank line is a line without values
    assert sorted(tuple(r)[1:] for r in lines.collect() if r["file_name"] == "0.csv") == [(1, 1.0, 2.0), (2, None, None), (3, 1.0, 2.0)]


def test_landing_of_split_and_of_no_files(spark, scratch_dir):
    lines, rejected = csvs.read_landing(spark, scratch_dir, ["n"])
    assert lines.count() == rejected.count() == 0
    for name, header in (("a", "n,pad"), ("b", "pad,n"), ("c", "pad,m")):
        body = (f"{i},{'x' * 50}" if name == "a" else f"{'x' * 50},{i}" for i in range(1, 1001))
        _write(scratch_dir, f"{name}.csv", "\n".join([header, *body]) + "\n")
    _write(scratch_dir, "empty.csv", "")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines, rejected = csvs.read_landing(spark, scratch_dir, ["n"])
        assert sorted(map(tuple, lines.collect())) == [(f, i, float(i)) for f in ("a.csv", "b.csv") for i in range(1, 1001)]
        assert [tuple(r) for r in rejected.collect()] == [("c.csv", "n")]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_across_splits(spark, scratch_dir):
    body = "".join(f"{i},{'x' * 50}\n" for i in range(1, 5001))
    _write(scratch_dir, "big.csv", "n,pad\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = csvs.scan_lines(spark, scratch_dir)
        assert lines.rdd.getNumPartitions() > 5
        bad = lines.where(F.col("line_no") > 0).where(
            F.split("value", ",")[0].cast("int") != F.col("line_no")).count()
        assert bad == 0
        assert lines.where(F.col("line_no") == 0).first()["value"] == "n,pad"
        headers = [tuple(r) for r in csvs.scan_headers(spark, scratch_dir).collect()]
        assert headers == [tuple(r) for r in csvs.file_headers(lines).collect()]
        assert [h[2] for h in headers] == ["n,pad"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_header_status(spark, scratch_dir):
    _write(scratch_dir, "ok.csv", "a,b,c\n")
    _write(scratch_dir, "rev.csv", "c,b,a\n")
    _write(scratch_dir, "miss.csv", "a,c\n")
    _write(scratch_dir, "extra.csv", "a,b,c,\n")
    headers = csvs.scan_headers(spark, scratch_dir)
    got = {r["file_name"]: (r["status"], r["missing"]) for r in csvs.header_status(headers, ["a", "b", "c"]).collect()}
    assert got == {"ok.csv": ("ok", 0), "rev.csv": ("reordered", 0), "miss.csv": ("missing_column", 1),
                   "extra.csv": ("extra_column", 0)}
