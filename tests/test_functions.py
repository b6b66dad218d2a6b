"""Column expressions: key hash, intake status and verdicts."""

from __future__ import annotations

from voxscreen.functions import key_hash, keyed_fold, keyed_side, upload_status, verdict


def test_key_hash_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "k bigint")
    got = [r[0] for r in df.orderBy("k").select(key_hash(0, "k")).collect()]
    assert got == [1051467580, 2177472128, 3494744900]


def test_side_and_fold_depend_only_on_key(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r["k"]: (r["s"], r["f"]) for r in df.select("k", keyed_side("k").alias("s"), keyed_fold("k").alias("f")).collect()}
    b = {r["k"]: (r["s"], r["f"]) for r in df.repartition(7).select("k", keyed_side("k").alias("s"),
                                                                    keyed_fold("k").alias("f")).collect()}
    assert a == b
    share = sum(1 for s, _ in a.values() if s == "test") / len(a)
    assert 0.15 < share < 0.25
    assert {f for _, f in a.values()} == {0, 1, 2}


def test_upload_status_rules(spark):
    # Made-up client file names covering each rule.
    names = [(1, None), (2, ""), (3, "a.txt"), (4, "a.CSV"), (5, "a.csv "), (6, "a.csv.xlsx"),
             (7, "../a.csv"), (8, "声音_1.csv"), (9, "a.csv"), (10, "x" * 300 + ".csv")]
    df = spark.createDataFrame(names, "id int, name string")
    got = {r["id"]: r["s"] for r in df.select("id", upload_status("name").alias("s")).collect()}
    assert got == {1: "no_file", 2: "empty_name", 3: "wrong_type", 4: "wrong_type", 5: "wrong_type",
                   6: "wrong_type", 7: "accepted", 8: "accepted", 9: "accepted", 10: "accepted"}


def test_verdict(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "p double")
    assert [r[0] for r in df.select(verdict("p")).collect()] == ["negative", "positive", None, None]
