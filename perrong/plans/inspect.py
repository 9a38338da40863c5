"""Inspection jobs over the observation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import inspect as ops
from perrong.sources.tables import read_table


def log_head(spark: SparkSession, root: str, n: int = 5000) -> DataFrame:
    """The first n stored observations in arrival order."""
    return ops.log_head(read_table(spark, root, "departure_log"), n)


def log_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five stored observations, six display columns."""
    return ops.log_preview(read_table(spark, root, "departure_log"))


def log_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded 1% sample of the log."""
    return ops.log_sample(read_table(spark, root, "departure_log"), fraction, seed)


# The first 5000 stored rows.
LOG_HEAD_SQL = """
SELECT ingest_seq, operator, line, destination, scheduled, realtime, delay_seconds, stop_id
FROM departure_log ORDER BY ingest_seq LIMIT 5000
"""

# The first five stored rows, numbered.
LOG_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingest_seq) AS INTEGER) AS position,
       operator, line, destination, scheduled, realtime, delay_seconds
FROM (SELECT * FROM departure_log ORDER BY ingest_seq LIMIT 5)
"""
