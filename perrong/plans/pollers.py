"""Jobs replaying the poller start, stop and exit commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perrong.operators import pollers as ops
from perrong.sources.tables import read_table


def active_pollers(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The stop each manager polls at ``as_of`` (default: after all commands)."""
    when = F.lit(as_of).cast("timestamp") if as_of else None
    return ops.active_pollers(read_table(spark, root, "poller_commands"), when)


def monitored_stop_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots landed for each poller run's stop while it ran."""
    return ops.monitored_stop_coverage(
        read_table(spark, root, "poller_commands"), read_table(spark, root, "board_snapshots")
    )


# Start segments of each manager, their ends and the runs they form.
_RUNS = """
t AS (
  SELECT *, sum(CASE WHEN action = 'start' AND stop_id IS NOT NULL THEN 1 ELSE 0 END)
            OVER (PARTITION BY manager_id ORDER BY issued_at, command_id
                  ROWS UNBOUNDED PRECEDING) AS seg
  FROM poller_commands),
st AS (SELECT manager_id, seg, stop_id, issued_at AS seg_start FROM t
       WHERE action = 'start' AND stop_id IS NOT NULL),
en AS (
  SELECT st.manager_id, st.seg, min(t.issued_at) AS ended_at
  FROM st JOIN t ON t.manager_id = st.manager_id AND t.seg = st.seg
   AND t.action IN ('stop', 'exit') AND t.stop_id = st.stop_id
  GROUP BY st.manager_id, st.seg),
s AS (
  SELECT st.*, en.ended_at,
         lead(seg_start) OVER (PARTITION BY st.manager_id ORDER BY st.seg) AS next_start,
         lag(st.stop_id) OVER (PARTITION BY st.manager_id ORDER BY st.seg) AS prev_stop,
         lag(en.ended_at IS NULL) OVER (PARTITION BY st.manager_id ORDER BY st.seg) AS prev_open
  FROM st LEFT JOIN en ON en.manager_id = st.manager_id AND en.seg = st.seg),
r AS (
  SELECT *, sum(CASE WHEN prev_stop = stop_id AND prev_open THEN 0 ELSE 1 END)
            OVER (PARTITION BY manager_id ORDER BY seg ROWS UNBOUNDED PRECEDING) AS run
  FROM s),
runs AS (
  SELECT manager_id, stop_id, min(seg_start) AS started_at,
         arg_max(coalesce(ended_at, next_start), seg) AS ended_at,
         bool_or(seg = last_seg AND ended_at IS NULL AND next_start IS NULL) AS open_run
  FROM (SELECT *, max(seg) OVER (PARTITION BY manager_id, run) AS last_seg FROM r)
  GROUP BY manager_id, run, stop_id)
"""

# Manager pollers still running after every command.
ACTIVE_POLLERS_SQL = "WITH " + _RUNS + """
SELECT manager_id, stop_id, started_at FROM runs WHERE open_run
"""

# Distinct snapshots of each run's stop while it ran.
MONITORED_STOP_COVERAGE_SQL = "WITH " + _RUNS + """,
snaps AS (SELECT DISTINCT snapshot_id, stop_id, polled_at FROM board_snapshots)
SELECT runs.manager_id, runs.stop_id, runs.started_at,
       CASE WHEN open_run THEN NULL ELSE runs.ended_at END AS ended_at,
       CAST(count(DISTINCT snaps.snapshot_id) AS BIGINT) AS snapshots
FROM runs LEFT JOIN snaps ON snaps.stop_id = runs.stop_id
  AND snaps.polled_at >= runs.started_at
  AND (open_run OR snaps.polled_at < runs.ended_at)
GROUP BY runs.manager_id, runs.stop_id, runs.started_at, runs.ended_at, open_run
"""
