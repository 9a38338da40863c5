"""Distributed numbering against sorting in Python."""

import random

from pyspark.sql import functions as F

from perrong.operators.ordering import numbered


def test_places_follow_the_order(spark):
    rows = [(random.Random(i).random(), i % 7 or None) for i in range(500)]
    df = spark.createDataFrame(rows, "x double, y int").repartition(8)
    got = numbered(df, [F.col("y").asc_nulls_last(), F.col("x").desc()]).collect()
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, -r[0]))
    assert [(r["x"], r["y"]) for r in sorted(got, key=lambda r: r["place"])] == want
    assert sorted(r["place"] for r in got) == list(range(1, 501))


def test_empty(spark):
    assert numbered(spark.createDataFrame([], "x int"), [F.col("x")]).collect() == []
