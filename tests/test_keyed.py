"""Keyed merges and row numbering against brute-force results."""

import random

from pyspark.sql import functions as F

from tallyhouse.operators.keyed import arrival, global_row_number, replace_by_key, upsert


def test_upsert_last_wins_first_customer_kept(spark):
    stored = spark.createDataFrame([("a", "c1", 1), ("b", "c2", 2)], "id string, cust string, v int")
    batch = spark.createDataFrame(
        [("a", "c9", 5, "k1", 2), ("a", "c8", None, "k1", 3), ("c", "c3", 7, "k0", 1), ("c", "c4", 8, "k2", 1)],
        "id string, cust string, v int, obj string, line long",
    ).select("id", "cust", "v", arrival(1, name=F.col("obj"), line=F.col("line")).alias("_arrival"))
    for parts in (1, 3, 7):
        got = {r.id: (r.cust, r.v) for r in upsert(stored, batch.repartition(parts), "id", ["id", "cust", "v"], ["cust"]).collect()}
        # The later NULL overwrites; the stored customer stays; ties break by object then line.
        assert got == {"a": ("c1", None), "b": ("c2", 2), "c": ("c3", 8)}


def test_global_row_number_matches_sorted_order(spark):
    rnd = random.Random(7)
    values = [(i, rnd.randint(0, 50), rnd.choice(["x", "y", None])) for i in range(500)]
    df = spark.createDataFrame(values, "id int, score int, tag string").repartition(5)
    got = {r.id: r.n for r in global_row_number(df, [F.col("score").desc(), F.col("tag").asc_nulls_last(), F.col("id")], "n").collect()}
    expected_order = sorted(values, key=lambda v: (-v[1], v[2] is None, v[2] or "", v[0]))
    assert got == {v[0]: i + 1 for i, v in enumerate(expected_order)}


def test_replace_by_key_keeps_newest_and_null_keys(spark):
    df = spark.createDataFrame(
        [("d1", None, 1.0, 1), ("d1", None, 2.0, 2), ("d1", "a", 3.0, 1), ("d2", "a", 4.0, 2), ("d2", "a", 5.0, 1)],
        "day string, cat string, total double, seq int",
    )
    got = sorted(map(tuple, replace_by_key(df, ["day", "cat"], F.col("seq")).collect()), key=str)
    assert got == sorted([("d1", None, 2.0, 2), ("d1", "a", 3.0, 1), ("d2", "a", 4.0, 2)], key=str)
