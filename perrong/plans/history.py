"""Jobs on how departures evolve over their stored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import history as ops
from perrong.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departure_log")


def delay_revisions(spark: SparkSession, root: str) -> DataFrame:
    """First and last delay, counts and sightings per departure."""
    return ops.delay_revisions(_log(spark, root))


def departure_history(spark: SparkSession, root: str, stop_id: str = "") -> DataFrame:
    """Observation numbers within each departure."""
    return ops.departure_history(_log(spark, root), stop_id)


def delay_change_events(spark: SparkSession, root: str) -> DataFrame:
    """One event per change of a departure's reported delay."""
    return ops.delay_change_events(_log(spark, root))


def repeated_observations(spark: SparkSession, root: str) -> DataFrame:
    """Log rows that repeat an earlier row field for field."""
    return ops.repeated_observations(_log(spark, root))


def line_stop_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stops and departures per operator and line."""
    return ops.line_stop_coverage(_log(spark, root))


_KEY_WINDOW = "PARTITION BY operator, line, destination, scheduled"

# First and last delay and sightings per departure key.
DELAY_REVISIONS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER ({_KEY_WINDOW} ORDER BY ingest_seq) AS a,
            row_number() OVER ({_KEY_WINDOW} ORDER BY ingest_seq DESC) AS b
  FROM departure_log)
SELECT operator, line, destination, scheduled,
       CAST(count(*) AS BIGINT) AS observations,
       max(delay_seconds) FILTER (WHERE a = 1) AS first_delay,
       max(delay_seconds) FILTER (WHERE b = 1) AS last_delay,
       CAST(count(DISTINCT delay_seconds) AS BIGINT) AS distinct_delays,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM r GROUP BY operator, line, destination, scheduled
"""

# Observation numbers within departures over all stops.
DEPARTURE_HISTORY_SQL = f"""
SELECT ingest_seq,
       CAST(row_number() OVER ({_KEY_WINDOW} ORDER BY ingest_seq) AS BIGINT)
         AS observation_number,
       CAST(count(*) OVER ({_KEY_WINDOW}) AS BIGINT) AS observations,
       row_number() OVER ({_KEY_WINDOW} ORDER BY ingest_seq DESC) = 1 AS is_latest
FROM departure_log
"""

# Delay changes between consecutive rows of a stop and departure key.
DELAY_CHANGE_EVENTS_SQL = """
WITH r AS (
  SELECT *, lag(delay_seconds) OVER w AS prev, row_number() OVER w AS rn
  FROM departure_log
  WINDOW w AS (PARTITION BY stop_id, operator, line, destination, scheduled
               ORDER BY ingest_seq))
SELECT ingest_seq, stop_id, operator, line, destination, scheduled,
       prev AS previous_delay, delay_seconds,
       CAST(delay_seconds - prev AS INTEGER) AS change
FROM r WHERE rn > 1 AND prev IS DISTINCT FROM delay_seconds
"""

# Rows repeating an earlier row in all seven fields.
REPEATED_OBSERVATIONS_SQL = """
WITH r AS (
  SELECT ingest_seq, min(ingest_seq) OVER (
      PARTITION BY operator, line, destination, scheduled, realtime, delay_seconds, stop_id)
      AS first_ingest_seq
  FROM departure_log
  WHERE NOT (operator IS NULL AND line IS NULL AND destination IS NULL
             AND scheduled IS NULL AND realtime IS NULL AND delay_seconds IS NULL
             AND stop_id IS NULL))
SELECT ingest_seq, first_ingest_seq FROM r WHERE ingest_seq > first_ingest_seq
"""

# Stops, departures and scheduled range per operator and line.
LINE_STOP_COVERAGE_SQL = """
SELECT operator, line, CAST(count(DISTINCT stop_id) AS BIGINT) AS stops,
       CAST(count(DISTINCT {'d': destination, 's': scheduled}) AS BIGINT) AS departures,
       CAST(count(*) AS BIGINT) AS "rows",
       min(scheduled) AS first_scheduled, max(scheduled) AS last_scheduled
FROM departure_log WHERE operator IS NOT NULL AND line IS NOT NULL
GROUP BY operator, line
"""
