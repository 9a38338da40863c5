"""Bucketed ordered helpers equal plain windows, also with one very hot group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from perrong.operators import sequence
from perrong.operators.sequence import (
    number_within,
    previous_within,
    running_max_before,
    running_sum_within,
)
from tests.helpers import assert_same


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    data = []
    for i in range(3000):
        # A third of the rows share one group; null is a group of its own.
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", None])
        v = rng.choice([None, 1, 2, 3, 7])
        data.append((g, i * 10 + rng.randint(0, 5), v, rng.randint(0, 40)))
    df = spark.createDataFrame(data, "g string, o long, v int, t int")
    return df.repartition(7)


def _bucket():
    return F.floor(F.col("o") / F.lit(500))


@pytest.fixture(params=[100_000, 800, 0])
def large_group(request, monkeypatch):
    """No group, only the hot one or every group is too large for one task."""
    monkeypatch.setattr(sequence, "LARGE_GROUP", request.param)


def test_number_within(rows, large_group):
    got = number_within(rows, ["g"], "o", _bucket(), "n", "size").select("g", "o", "n", "size")
    w = Window.partitionBy("g").orderBy("o")
    want = rows.select(
        "g", "o", F.row_number().over(w).cast("long").alias("n"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("size"),
    )
    assert_same(got, want.toPandas())


def test_number_within_null_parts_and_repeated_places(spark, large_group):
    data = [(None, None, 5), (None, None, 5), (None, None, 700), (None, "", 6), ("", None, 7), ("x", "y", 8)]
    rows = spark.createDataFrame(data, "g string, h string, o long")
    got = number_within(rows, ["g", "h"], "o", _bucket(), "n", "size")
    assert got.columns == ["g", "h", "o", "size", "n"]
    want = [(*r, size, n) for r, size, n in zip(data, [3, 3, 3, 1, 1, 1], [1, 2, 3, 1, 1, 1])]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert number_within(rows.limit(0), ["g", "h"], "o", _bucket()).collect() == []


def test_previous_within(rows, large_group):
    got = previous_within(rows, ["g"], "o", ["v"], _bucket()).select(
        "g", "o", "previous_v", "has_previous"
    )
    w = Window.partitionBy("g").orderBy("o")
    want = rows.select(
        "g", "o", F.lag("v").over(w).alias("previous_v"),
        F.lag("o").over(w).isNotNull().alias("has_previous"),
    )
    assert_same(got, want.toPandas())


def test_previous_within_null_parts_and_repeated_rows(spark, large_group):
    data = [(None, None, 5, 1), (None, None, 5, 1), (None, None, 700, None), (None, None, 900, 2), (None, "", 6, 3), ("", None, 7, 4)]
    rows = spark.createDataFrame(data, "g string, h string, o long, v int")
    got = previous_within(rows, ["g", "h"], "o", ["v"], _bucket())
    assert got.columns == ["g", "h", "o", "v", "previous_v", "has_previous"]
    found = [None, 1, 1, None, None, None]
    want = [(*r, v, i in (1, 2, 3)) for i, (r, v) in enumerate(zip(data, found))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert previous_within(rows.limit(0), ["g", "h"], "o", ["v"], _bucket()).collect() == []


def test_running_max_and_sum(rows):
    got = running_max_before(rows, ["g"], "o", "t", _bucket(), "m")
    got = running_sum_within(got, ["g"], ["o"], F.col("t").cast("long"), _bucket(), "s")
    w = Window.partitionBy("g").orderBy("o")
    want = rows.select(
        "g", "o", "v", "t",
        F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        F.sum("t").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
    )
    assert_same(got.select("g", "o", "v", "t", "m", "s"), want.toPandas())
