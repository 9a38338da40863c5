"""Jobs over landed departure-board snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from perrong.operators import snapshots as ops
from perrong.session import run_dir
from perrong.sources.sinks import append_arrivals
from perrong.sources.tables import read_table

SNAPSHOT_ROW = [
    "snapshot_id",
    "position",
    "operator",
    "line",
    "destination",
    "scheduled",
    "realtime",
    "delay_seconds",
    "stop_id",
]


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "board_snapshots")


def usable_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Successful polls with a JSON-object body and their departure counts."""
    return ops.usable_snapshots(_snapshots(spark, root))


def explode_departures(spark: SparkSession, root: str) -> DataFrame:
    """Every departure element of usable snapshots with its position."""
    return ops.explode_departures(_snapshots(spark, root))


def valid_departures(spark: SparkSession, root: str) -> DataFrame:
    """Validity and first-invalid-rule outcome per departure element."""
    return ops.valid_departures(_snapshots(spark, root))


def snapshot_ingest(
    spark: SparkSession, root: str, on_invalid: str = "truncate", log_path: str | None = None
) -> DataFrame:
    """Flatten snapshots and append the observations to a log table.

    Rows get a unique arrival number (``ingest_seq``); rows whose
    (snapshot_id, position) is already in the log are not appended again, so
    re-running on the same snapshots adds nothing.  Returns the flattened
    rows of the log table.
    """
    target = log_path or f"{run_dir(spark, 'snapshot_ingest')}/log"
    rows = ops.flatten(_snapshots(spark, root), on_invalid)
    append_arrivals(rows, target, ["snapshot_id", "position"], ops.ARRIVAL, sort_by=["stop_id"])
    return spark.read.parquet(target).select(*SNAPSHOT_ROW)


def snapshot_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: outcome and valid, kept and lost element counts."""
    return ops.validation_report(_snapshots(spark, root))


def late_share_by_transport_mode(spark: SparkSession, root: str) -> DataFrame:
    """How many current departures of each transport mode run late."""
    return ops.late_share_by_transport_mode(_snapshots(spark, root))


def cancellation_report(spark: SparkSession, root: str) -> DataFrame:
    """How many current departures of each operator and line are cancelled or reinstated."""
    return ops.cancellation_report(_snapshots(spark, root))


def snapshot_poll_health(spark: SparkSession, root: str) -> DataFrame:
    """Per stop: poll outcomes and departures carried."""
    return ops.poll_health(_snapshots(spark, root))


def snapshot_poll_gaps(spark: SparkSession, root: str, gap_seconds: int = 120) -> DataFrame:
    """Periods where a stop's board went unpolled for too long."""
    return ops.poll_gaps(_snapshots(spark, root), gap_seconds)


# Distinct snapshots, whether usable, and their departure arrays.
_CLASSIFIED = """
snaps AS (SELECT DISTINCT snapshot_id, stop_id, polled_at, status, body FROM board_snapshots),
c AS (
  SELECT *,
    coalesce(status < 400, false) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      AS usable
  FROM snaps),
u AS (
  SELECT *, CASE WHEN usable THEN (
             CASE WHEN json_type(body, '$.departures') = 'ARRAY'
                  THEN json_array_length(body, '$.departures') ELSE 0 END) ELSE 0 END AS n
  FROM c)
"""

# One row per departure element with validity and the first-invalid rule.
_ELEMENTS = _CLASSIFIED + """,
e AS (
  SELECT snapshot_id, stop_id, i AS position,
         json_extract(body, '$.departures[' || i || ']') AS el
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM u WHERE usable AND n > 0)),
v AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND json_type(el, '$.route') = 'OBJECT'
                     AND json_type(el, '$.agency') = 'OBJECT'
                     AND json_exists(el, '$.agency.name'), false) AS valid
  FROM e),
k AS (
  SELECT *, valid AND position < coalesce(
      min(position) FILTER (WHERE NOT valid) OVER (PARTITION BY snapshot_id), 1000000)
      AS kept
  FROM v)
"""

# Usable snapshots and the length of their departure arrays.
USABLE_SNAPSHOTS_SQL = "WITH " + _CLASSIFIED + """
SELECT snapshot_id, stop_id, polled_at, CAST(n AS INTEGER) AS departures FROM u WHERE usable
"""

# Validity and kept flags per element.
VALID_DEPARTURES_SQL = "WITH " + _ELEMENTS + """
SELECT snapshot_id, CAST(position AS INTEGER) AS position, valid, kept FROM k
"""

# Flattened observations of kept elements.
SNAPSHOT_INGEST_SQL = "WITH " + _ELEMENTS + """
SELECT snapshot_id, CAST(position AS INTEGER) AS position,
  json_extract_string(el, '$.agency.name') AS operator,
  json_extract_string(el, '$.route.designation') AS line,
  json_extract_string(el, '$.route.direction') AS destination,
  json_extract_string(el, '$.scheduled') AS scheduled,
  json_extract_string(el, '$.realtime') AS realtime,
  CASE WHEN json_type(el, '$.delay') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract(el, '$.delay') AS BIGINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract(el, '$.delay') AS INTEGER) END AS delay_seconds,
  stop_id
FROM k WHERE kept
"""

# Outcome and element counts per snapshot.
SNAPSHOT_VALIDATION_REPORT_SQL = "WITH " + _ELEMENTS + """,
agg AS (
  SELECT snapshot_id, count(*) FILTER (WHERE valid) AS nv, count(*) FILTER (WHERE kept) AS nk
  FROM k GROUP BY snapshot_id),
o AS (
  SELECT u.*, CASE WHEN status >= 400 THEN 'failed'
                   WHEN NOT usable THEN 'unparseable'
                   WHEN n = 0 THEN 'no_departures' ELSE 'ok' END AS outcome
  FROM u)
SELECT o.snapshot_id, o.stop_id, o.outcome,
       CAST(CASE WHEN outcome = 'ok' THEN n ELSE 0 END AS INTEGER) AS elements,
       CAST(CASE WHEN outcome = 'ok' THEN coalesce(nv, 0) ELSE 0 END AS INTEGER) AS valid_elements,
       CAST(CASE WHEN outcome = 'ok' THEN coalesce(nk, 0) ELSE 0 END AS INTEGER) AS kept_elements
FROM o LEFT JOIN agg ON agg.snapshot_id = o.snapshot_id
"""

# Poll outcomes per stop.
SNAPSHOT_POLL_HEALTH_SQL = "WITH " + _CLASSIFIED + """
SELECT stop_id, CAST(count(*) AS BIGINT) AS polls,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status < 400 AND NOT usable) AS BIGINT) AS unparseable,
       CAST(count(*) FILTER (WHERE usable AND n = 0) AS BIGINT) AS empty,
       CAST(coalesce(sum(n) FILTER (WHERE usable), 0) AS BIGINT) AS departures,
       min(polled_at) AS first_poll, max(polled_at) AS last_poll
FROM u GROUP BY stop_id
"""

# Consecutive polls of a stop more than 120 seconds apart.
SNAPSHOT_POLL_GAPS_SQL = """
WITH s AS (SELECT DISTINCT snapshot_id, stop_id, polled_at FROM board_snapshots),
p AS (SELECT stop_id, polled_at,
             lag(polled_at) OVER (PARTITION BY stop_id ORDER BY polled_at) AS prev
      FROM s)
SELECT stop_id, prev AS gap_start, polled_at AS gap_end,
       CAST(date_diff('microsecond', prev, polled_at) // 1000000 AS BIGINT)
         AS gap_seconds_observed
FROM p WHERE prev IS NOT NULL AND date_diff('microsecond', prev, polled_at) > 120000000
"""
