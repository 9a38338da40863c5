"""Numbering rows in a total order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perrong.session import saved


def numbered(df: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """``df`` with the 1-based place of every row under ``order``, in column ``name``.

    Rows are dealt out by ranges of the order, numbered within their range and
    shifted by the rows of earlier ranges; only one count per range is summed
    in a single task.  Ties get different places.
    """
    ranges = saved(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "numbered")
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shift = counts.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranges.withColumn("_within", within)
        .join(F.broadcast(shift), "_range")
        .withColumn(name, F.col("_within") + F.col("_shift"))
        .select(*df.columns, name)
    )
