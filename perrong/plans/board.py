"""Board jobs: current page, whole board, summary, pagination and response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import board as ops
from perrong.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departure_log")


def current_board(
    spark: SparkSession, root: str, stop_id: str = "", page: int = 1, per_page: int = 50
) -> DataFrame:
    """One page of a stop's current board (empty stop_id: all stops)."""
    return ops.board_page(_log(spark, root), stop_id, page, per_page)


def full_board(spark: SparkSession, root: str, stop_id: str = "") -> DataFrame:
    """The whole current board of a stop in board order, for export."""
    return ops.full_board(_log(spark, root), stop_id)


def board_summary(spark: SparkSession, root: str, stop_id: str = "") -> DataFrame:
    """Raw and unique counts and newest-delay figures of a stop."""
    return ops.board_summary(_log(spark, root), stop_id)


def per_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """The board summary figures of every stop."""
    return ops.per_stop_summary(_log(spark, root))


def board_pagination(
    spark: SparkSession, root: str, stop_id: str = "", page: int = 1, per_page: int = 50
) -> DataFrame:
    """Page count and item count of a stop's board."""
    return ops.pagination(_log(spark, root), stop_id, page, per_page)


def board_response(
    spark: SparkSession,
    root: str,
    stop_id: str = "",
    page: int = 1,
    per_page: int = 50,
    as_of: str | None = None,
) -> DataFrame:
    """The dashboard's one-row departures answer."""
    return ops.board_response(_log(spark, root), stop_id, page, per_page, as_of)


def board_display(
    spark: SparkSession,
    root: str,
    stop_id: str = "",
    page: int = 1,
    per_page: int = 50,
    display_tz: str = "Europe/Stockholm",
) -> DataFrame:
    """A board page formatted for display."""
    rows = ops.board_page(_log(spark, root), stop_id, page, per_page)
    return ops.board_display(rows, display_tz)


# Newest row per departure key over all stops, numbered in board order.
_DEPARTURES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY operator, line, destination, scheduled ORDER BY ingest_seq DESC) AS rn
  FROM departure_log),
departures AS (SELECT * FROM ranked WHERE rn = 1),
board AS (
  SELECT CAST(row_number() OVER (ORDER BY scheduled DESC NULLS LAST,
           operator ASC NULLS FIRST, line ASC NULLS FIRST,
           destination ASC NULLS FIRST) AS BIGINT) AS position,
         operator, line, destination, scheduled, realtime, delay_seconds, stop_id
  FROM departures)
"""

# First page of 50 of the all-stops board.
CURRENT_BOARD_SQL = _DEPARTURES_SQL + "SELECT * FROM board WHERE position <= 50"

# The whole all-stops board.
FULL_BOARD_SQL = _DEPARTURES_SQL + "SELECT * FROM board"

# Summary figures over all stops.
BOARD_SUMMARY_SQL = """
WITH keys AS (
  SELECT operator, line, destination, scheduled, count(*) AS n,
         max(ingest_seq) AS last_seq
  FROM departure_log GROUP BY ALL),
newest AS (
  SELECT k.n, l.delay_seconds AS d
  FROM keys k JOIN departure_log l ON l.ingest_seq = k.last_seq)
SELECT CAST(sum(n) AS BIGINT) AS total_records,
       CAST(count(*) AS BIGINT) AS unique_departures,
       coalesce(CAST(printf('%.2f', avg(d)) AS DOUBLE), 0.0) AS avg_delay,
       coalesce(max(d), 0) AS max_delay,
       coalesce(min(d), 0) AS min_delay
FROM newest
"""

# Summary figures per stop.
PER_STOP_SUMMARY_SQL = """
WITH keys AS (
  SELECT stop_id, operator, line, destination, scheduled, count(*) AS n,
         max(ingest_seq) AS last_seq
  FROM departure_log WHERE stop_id IS NOT NULL GROUP BY ALL),
newest AS (
  SELECT k.stop_id, k.n, l.delay_seconds AS d
  FROM keys k JOIN departure_log l ON l.ingest_seq = k.last_seq)
SELECT stop_id,
       CAST(sum(n) AS BIGINT) AS total_records,
       CAST(count(*) AS BIGINT) AS unique_departures,
       coalesce(CAST(printf('%.2f', avg(d)) AS DOUBLE), 0.0) AS avg_delay,
       coalesce(max(d), 0) AS max_delay,
       coalesce(min(d), 0) AS min_delay
FROM newest GROUP BY stop_id
"""

# Pagination of the all-stops board with 50 rows per page.
BOARD_PAGINATION_SQL = """
WITH k AS (SELECT DISTINCT operator, line, destination, scheduled FROM departure_log)
SELECT CAST(1 AS INTEGER) AS page, CAST(50 AS INTEGER) AS per_page,
       CAST((count(*) + 49) // 50 AS BIGINT) AS total_pages,
       CAST(count(*) AS BIGINT) AS total_items
FROM k
"""

_LOCAL = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}'"
_ZONED = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})'"


def _clock(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL OR {col} = '' THEN '-'
      WHEN regexp_full_match({col}, {_LOCAL}) AND TRY_CAST({col} AS TIMESTAMP) IS NOT NULL
        THEN substr({col}, 12, 8)
      WHEN regexp_full_match({col}, {_ZONED})
           AND TRY_STRPTIME(replace({col}, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
        THEN strftime(timezone('Europe/Stockholm',
               TRY_STRPTIME(replace({col}, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')), '%H:%M:%S')
      ELSE 'Invalid Date' END"""


# First page of the all-stops board formatted for display in Europe/Stockholm.
BOARD_DISPLAY_SQL = _DEPARTURES_SQL + f"""
SELECT position,
       coalesce(nullif(operator, ''), '-') AS operator_label,
       coalesce(nullif(line, ''), '-') AS line_label,
       coalesce(nullif(destination, ''), '-') AS destination_label,
       {_clock("scheduled")} AS scheduled_label,
       {_clock("realtime")} AS realtime_label,
       CASE WHEN delay_seconds IS NULL THEN '-'
            WHEN delay_seconds > 0 THEN '+' || delay_seconds || 's'
            WHEN delay_seconds < 0 THEN delay_seconds || 's'
            ELSE 'On time' END AS delay_label,
       CASE WHEN delay_seconds > 0 THEN 'delay-positive'
            WHEN delay_seconds < 0 THEN 'delay-negative' END AS delay_class
FROM board WHERE position <= 50
"""
