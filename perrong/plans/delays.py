"""Delay analytics jobs over the current state of departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import delays as ops
from perrong.operators.sketches import frequent_lines
from perrong.plans.sql import NEWEST_PER_KEY, NEWEST_PER_STOP_KEY
from perrong.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departure_log")


def line_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Delay figures per operator and line."""
    return ops.line_delay_stats(_log(spark, root))


def hourly_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average newest delay by scheduled hour of day."""
    return ops.hourly_delay_profile(_log(spark, root))


def delay_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Late, early, on-time and unknown departures per stop."""
    return ops.delay_class_counts(_log(spark, root))


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Newest known delays in whole-minute buckets."""
    return ops.delay_histogram(_log(spark, root))


def most_delayed_departures(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most delayed current departures of every stop."""
    return ops.most_delayed_departures(_log(spark, root), k)


def delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank delay percentiles per stop."""
    return ops.delay_percentiles(_log(spark, root))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay percentiles per stop from mergeable sketches."""
    return ops.approx_delay_quantiles(_log(spark, root))


def approx_unique_departures(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct departures per stop."""
    return ops.approx_unique_departures(_log(spark, root))


def approx_frequent_lines(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """(operator, line) pairs carrying at least ``share`` of all rows, in one pass."""
    return frequent_lines(_log(spark, root), share)


def stop_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean newest delay per stop and day, with the change since the stop's last day."""
    return ops.stop_delay_trend(_log(spark, root))


def line_punctuality_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Lines ranked by the share of current departures within a minute of schedule."""
    return ops.line_punctuality_ranking(_log(spark, root))


def unknown_delay_departures(spark: SparkSession, root: str) -> DataFrame:
    """Current departures whose newest row has no delay."""
    return ops.unknown_delay_departures(_log(spark, root))


def delay_anomalies(
    spark: SparkSession, root: str, z_min: float = 3.0, min_known: int = 10
) -> DataFrame:
    """Current departures far above their line's usual delay."""
    return ops.delay_anomalies(_log(spark, root), z_min, min_known)


# Delay figures per operator and line over the newest row of every key.
LINE_DELAY_STATS_SQL = "WITH " + NEWEST_PER_KEY + """
SELECT operator, line, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(delay_seconds) AS BIGINT) AS known_delays,
       avg(delay_seconds) AS avg_delay, max(delay_seconds) AS max_delay,
       min(delay_seconds) AS min_delay
FROM newest GROUP BY operator, line
"""

# Newest delays by the scheduled hour as written.
HOURLY_DELAY_PROFILE_SQL = "WITH " + NEWEST_PER_KEY + r"""
SELECT CAST(substr(scheduled, 12, 2) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS departures,
       CAST(count(delay_seconds) AS BIGINT) AS known_delays,
       avg(delay_seconds) AS avg_delay,
       CAST(count(*) FILTER (WHERE delay_seconds > 0) AS BIGINT) AS late
FROM newest
WHERE regexp_full_match(scheduled, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?')
GROUP BY 1
"""

# Delay classes of current departures per stop.
DELAY_CLASS_COUNTS_SQL = "WITH " + NEWEST_PER_STOP_KEY + """
SELECT stop_id,
       CAST(count(*) FILTER (WHERE delay_seconds > 0) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE delay_seconds < 0) AS BIGINT) AS early,
       CAST(count(*) FILTER (WHERE delay_seconds = 0) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE delay_seconds IS NULL) AS BIGINT) AS unknown
FROM newest_stop GROUP BY stop_id
"""

# Whole-minute histogram of newest known delays.
DELAY_HISTOGRAM_SQL = "WITH " + NEWEST_PER_KEY + """
SELECT CAST(floor(delay_seconds / 60.0) AS BIGINT) AS delay_minute,
       CAST(count(*) AS BIGINT) AS departures
FROM newest WHERE delay_seconds IS NOT NULL GROUP BY 1
"""

# Ten most delayed current departures per stop.
MOST_DELAYED_DEPARTURES_SQL = "WITH " + NEWEST_PER_STOP_KEY + """
SELECT stop_id, CAST(rk AS INTEGER) AS "rank", operator, line, destination, scheduled,
       delay_seconds
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY stop_id ORDER BY delay_seconds DESC, scheduled ASC NULLS FIRST,
    operator ASC NULLS FIRST, line ASC NULLS FIRST, destination ASC NULLS FIRST) AS rk
  FROM newest_stop WHERE delay_seconds IS NOT NULL)
WHERE rk <= 10
"""

# Nearest-rank percentiles of current known delays per stop.
DELAY_PERCENTILES_SQL = "WITH " + NEWEST_PER_STOP_KEY + """,
d AS (SELECT stop_id, delay_seconds FROM newest_stop WHERE delay_seconds IS NOT NULL),
sorted AS (
  SELECT stop_id, delay_seconds,
         row_number() OVER (PARTITION BY stop_id ORDER BY delay_seconds) AS pos,
         count(*) OVER (PARTITION BY stop_id) AS n
  FROM d)
SELECT stop_id, CAST(max(n) AS BIGINT) AS known_delays,
       min(delay_seconds) FILTER (WHERE pos >= (n + 1) // 2) AS p50,
       min(delay_seconds) FILTER (WHERE pos >= (9 * n + 9) // 10) AS p90,
       min(delay_seconds) FILTER (WHERE pos >= (99 * n + 99) // 100) AS p99
FROM sorted GROUP BY stop_id
"""

# Current departures whose newest delay is null, per stop.
UNKNOWN_DELAY_DEPARTURES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER w AS rn, count(delay_seconds) OVER (
      PARTITION BY stop_id, operator, line, destination, scheduled) AS known
  FROM departure_log WHERE stop_id IS NOT NULL
  WINDOW w AS (PARTITION BY stop_id, operator, line, destination, scheduled
               ORDER BY ingest_seq DESC))
SELECT stop_id, operator, line, destination, scheduled, realtime, ingest_seq,
       known > 0 AS had_delay
FROM r WHERE rn = 1 AND delay_seconds IS NULL
"""

# Departures three population deviations above their line's mean delay.
DELAY_ANOMALIES_SQL = "WITH " + NEWEST_PER_KEY + """,
d AS (SELECT * FROM newest WHERE delay_seconds IS NOT NULL),
s AS (
  SELECT operator, line, avg(delay_seconds) AS m, stddev_pop(delay_seconds) AS sd
  FROM d GROUP BY operator, line
  HAVING count(*) >= 10 AND stddev_pop(delay_seconds) > 0)
SELECT d.operator, d.line, d.destination, d.scheduled, d.delay_seconds,
       (d.delay_seconds - s.m) / s.sd AS z
FROM d JOIN s ON d.operator IS NOT DISTINCT FROM s.operator
             AND d.line IS NOT DISTINCT FROM s.line
WHERE (d.delay_seconds - s.m) / s.sd >= 3
"""

# Mean newest delay per stop and scheduled day, with the previous day's.
STOP_DELAY_TREND_SQL = "WITH " + NEWEST_PER_STOP_KEY + r""",
d AS (
  SELECT stop_id, substr(scheduled, 1, 10) AS day, CAST(count(*) AS BIGINT) AS departures,
         avg(delay_seconds) AS avg_delay
  FROM newest_stop
  WHERE delay_seconds IS NOT NULL
    AND regexp_full_match(scheduled, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?')
  GROUP BY stop_id, substr(scheduled, 1, 10))
SELECT stop_id, day, departures, avg_delay,
       lag(avg_delay) OVER (PARTITION BY stop_id ORDER BY day) AS previous_avg_delay,
       avg_delay - lag(avg_delay) OVER (PARTITION BY stop_id ORDER BY day) AS change
FROM d
"""

# Lines ranked by the share of current departures within 60 seconds of schedule.
LINE_PUNCTUALITY_RANKING_SQL = "WITH " + NEWEST_PER_KEY + """,
l AS (
  SELECT operator, line, CAST(count(*) AS BIGINT) AS known_delays,
         CAST(count(*) FILTER (WHERE abs(delay_seconds) <= 60) AS BIGINT) AS punctual
  FROM newest
  WHERE operator IS NOT NULL AND line IS NOT NULL AND delay_seconds IS NOT NULL
  GROUP BY operator, line)
SELECT CAST(row_number() OVER (ORDER BY punctual / known_delays DESC, known_delays DESC,
                                operator, line) AS INTEGER) AS "rank",
       operator, line, known_delays, punctual, punctual / known_delays AS punctuality
FROM l
"""
