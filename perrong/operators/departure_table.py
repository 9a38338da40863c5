"""A table of departures for analysis: real timestamps, one spelling each, and mergeable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perrong.functions.display import instant_seconds
from perrong.functions.text import trim_space

NAMES = ["operator", "line", "destination"]


def _placed(feed_tz: str) -> Column:
    """Whether a log row names a stop and a real scheduled time."""
    return F.col("stop_id").isNotNull() & instant_seconds(F.col("scheduled"), feed_tz).isNotNull()


def unplaced_rows(log: DataFrame, feed_tz: str = "Europe/Stockholm") -> DataFrame:
    """The log rows that belong to no departure of the table, unchanged."""
    return log.filter(~_placed(feed_tz))


def departure_table(log: DataFrame, feed_tz: str = "Europe/Stockholm") -> DataFrame:
    """One row per stop, scheduled instant, operator, line and destination.

    Names are trimmed, empty ones count as null, and case tells none apart; they,
    the delay and the expected time come from the newest row, whose
    ``ingest_seq`` stays in the table for later merges.
    """
    instant = lambda c: F.timestamp_seconds(instant_seconds(F.col(c), feed_tz))
    rows = log.filter(_placed(feed_tz)).select(
        "stop_id",
        instant("scheduled").alias("scheduled_at"),
        "ingest_seq",
        *[F.nullif(trim_space(F.col(c)), F.lit("")).alias(c) for c in NAMES],
        instant("realtime").alias("expected_at"),
        "delay_seconds",
        F.lit(1).cast("long").alias("observations"),
        F.col("ingested_at").alias("first_seen_at"),
        F.col("ingested_at").alias("last_seen_at"),
    )
    return _combined(rows)


def merged_departures(table: DataFrame, later: DataFrame) -> DataFrame:
    """The table of all log rows behind two tables that share none."""
    return _combined(table.unionByName(later))


def _combined(rows: DataFrame) -> DataFrame:
    newest = F.struct("ingest_seq", *NAMES, "expected_at", "delay_seconds")
    same = [F.lower(c).alias(f"any_{c}") for c in NAMES]
    return rows.groupBy("stop_id", "scheduled_at", *same).agg(
        F.max(newest).alias("newest"),
        F.sum("observations").alias("observations"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    ).select("stop_id", "scheduled_at", "newest.*", "observations", "first_seen_at", "last_seen_at")


def with_stop_names(table: DataFrame, stops: DataFrame) -> DataFrame:
    """The departures with the catalogue's name of their stop, null if it lists none."""
    names = stops.groupBy("stop_id").agg(trim_space(F.min_by("name", "search_rank")).alias("stop_name"))
    return table.join(names, "stop_id", "left").select(
        "stop_id", "stop_name", *NAMES, "scheduled_at", "expected_at", "delay_seconds",
        "observations", "first_seen_at", "last_seen_at",
    )
