import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from deskflow.functions.numbers import rounded_percent
from deskflow.functions.ordering import ordinal, pair_all
from deskflow.functions.text import js_trim, like_contains

# Made-up titles for the search rules.
TITLES = ["Printer jam", "PRINTER", "no match", "100% done", "100 done", "a_b", "axb", "back\\slash",
          "café", "CAFÉ", "line\nbreak", None]


@pytest.mark.parametrize("text,expected", [
    ("printer", {"Printer jam", "PRINTER"}),
    ("PRINTER", {"Printer jam", "PRINTER"}),
    ("100%", {"100% done", "100 done"}),
    ("a_b", {"a_b", "axb"}),
    ("\\", {"back\\slash"}),
    ("é", {"café"}),
    ("É", {"CAFÉ"}),
    ("e\nb", {"line\nbreak"}),
])
def test_like_contains(spark, text, expected):
    df = spark.createDataFrame([(x,) for x in TITLES], "title string")
    got = {r.title for r in df.filter(like_contains("title", text)).collect()}
    assert got == expected


def test_js_trim(spark):
    df = spark.createDataFrame([(" \t a b \n",), (" 　x ",), ("   ",), (None,)], "s string")
    assert [r[0] for r in df.select(js_trim(F.col("s"))).collect()] == ["a b", "x", "", None]


def test_rounded_percent(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (0, 0), (5, 0), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(rounded_percent(F.col("a"), F.col("b"))).collect()]
    assert got == [57, 13, 0, 0, 33]


def test_ordinal_matches_row_number_under_skew(spark):
    # One group holds most rows, spread over many partitions.
    rows = [(1 if i % 10 else (i % 7) + 2, i, (i * 37) % 101) for i in range(5000)]
    df = spark.createDataFrame(rows, "g long, id long, v long").repartition(16)
    got = ordinal(df, [F.col("v").desc(), F.col("id").asc()], partition_by=["g"], partitions=16)
    want = df.withColumn("want", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc())))
    j = got.join(want, ["g", "id"])
    assert j.filter(F.col("pos") != F.col("want")).count() == 0
    assert got.count() == 5000
    flat = ordinal(df, [F.col("id").asc()])
    assert sorted(r.pos for r in flat.collect()) == list(range(1, 5001))


def test_pair_all_gives_every_pair_once(spark):
    rows = spark.createDataFrame([(i, i % 5) for i in range(40)], "ticket_id long, requester_id long")
    every = spark.createDataFrame([(u,) for u in range(12)], "user_id long")
    cond = F.col("user_id") != F.col("requester_id")
    paired = pair_all(rows, every, cond)
    parts = pair_all(rows, every.withColumnRenamed("user_id", "other"))
    assert parts.count() == 40 * 12
    got = [tuple(r) for r in paired.select("ticket_id", "user_id").collect()]
    assert sorted(got) == [(t, u) for t in range(40) for u in range(12) if u != t % 5]


def test_pair_all_spreads_small_sides_over_many_tasks(spark):
    rows, every = spark.range(3000).withColumnRenamed("id", "ticket_id"), spark.range(40).withColumnRenamed("id", "user_id")
    sizes = [r["count"] for r in pair_all(rows, every).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 * 40 and max(sizes) < sum(sizes) / 4


def test_rank_by_unique_key_matches_row_number(spark):
    from deskflow.functions.ordering import rank_by_unique_key

    # One group holds most rows; keys are sparse and span many buckets.
    rows = [(1 if i % 9 else 2 + i % 4, i * 7919 % 1_000_003 + i * 1_000_003) for i in range(4000)]
    df = spark.createDataFrame(rows, "g long, k long")
    got = rank_by_unique_key(df, "k", ["g"], width=64)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert got.join(want, ["g", "k"]).filter(F.col("pos") != F.col("want")).count() == 0
    assert got.count() == 4000
