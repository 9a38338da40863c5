"""Frequent items of the observation log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_lines(log: DataFrame, share: float = 0.01) -> DataFrame:
    """(operator, line) pairs with at least ``share`` of all rows, with counts.

    Tasks count the pairs they see before the shuffle, so one pass over the
    log moves no more than one row per pair and task.  Null is a value.
    """
    counts = log.groupBy("operator", "line").agg(F.count(F.lit(1)).alias("rows_est"))
    total = counts.agg(F.sum("rows_est").alias("n"))  # a single row
    return counts.join(F.broadcast(total), F.col("rows_est") >= F.col("n") * float(share)).drop("n")
