"""Jobs on how reliable lines and their boards are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import reliability as ops
from perrong.sources.tables import read_table


def announced_delay_accuracy(spark: SparkSession, root: str, feed_tz: str = "Europe/Stockholm") -> DataFrame:
    """How far announced delays lie from the final one, by minutes before departure."""
    return ops.announced_delay_accuracy(read_table(spark, root, "departure_log"), feed_tz)


def line_headways(spark: SparkSession, root: str) -> DataFrame:
    """Planned and actual gaps between consecutive departures of a line at a stop."""
    return ops.line_headways(read_table(spark, root, "departure_log"))


def line_disruptions(
    spark: SparkSession, root: str, late_seconds: int = 300, min_run: int = 3, feed_tz: str = "Europe/Stockholm"
) -> DataFrame:
    """Unbroken runs of late departures of a line at a stop."""
    return ops.line_disruptions(read_table(spark, root, "departure_log"), late_seconds, min_run, feed_tz)


def vanished_departures(spark: SparkSession, root: str, feed_tz: str = "Europe/Stockholm") -> DataFrame:
    """Departures that dropped off their board before they were due."""
    return ops.vanished_departures(read_table(spark, root, "board_snapshots"), feed_tz)
