"""Data-quality jobs on the observation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import quality as ops
from perrong.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departure_log")


def key_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Departures split only by case or padding of their text."""
    return ops.key_text_variants(_log(spark, root))


def delay_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose delay disagrees with realtime minus scheduled."""
    return ops.delay_time_consistency(_log(spark, root))


def post_departure_observations(
    spark: SparkSession, root: str, feed_tz: str = "Europe/Stockholm"
) -> DataFrame:
    """Rows stored after their departure had left, per stop."""
    return ops.post_departure_observations(_log(spark, root), feed_tz)


_FOLD = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"

# Normalised keys covering several raw keys.
KEY_TEXT_VARIANTS_SQL = f"""
SELECT {_FOLD.format(c="operator")} AS operator_norm,
       {_FOLD.format(c="line")} AS line_norm,
       {_FOLD.format(c="destination")} AS destination_norm,
       scheduled,
       CAST(count(DISTINCT {{'o': operator, 'l': line, 'd': destination, 's': scheduled}})
            AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS "rows"
FROM departure_log GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT {{'o': operator, 'l': line, 'd': destination, 's': scheduled}}) > 1
"""

_LOCAL = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}'"
_ZULU = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z'"
_OFFSET = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}'"

# Rows whose delay differs from the gap between their written times.
DELAY_TIME_CONSISTENCY_SQL = f"""
WITH r AS (
  SELECT ingest_seq, stop_id, delay_seconds,
         date_diff('second', TRY_CAST(substr(scheduled, 1, 19) AS TIMESTAMP),
                   TRY_CAST(substr(realtime, 1, 19) AS TIMESTAMP)) AS derived_delay
  FROM departure_log
  WHERE delay_seconds IS NOT NULL
    AND ((regexp_full_match(scheduled, {_LOCAL}) AND regexp_full_match(realtime, {_LOCAL}))
      OR (regexp_full_match(scheduled, {_ZULU}) AND regexp_full_match(realtime, {_ZULU}))))
SELECT ingest_seq, stop_id, delay_seconds, CAST(derived_delay AS BIGINT) AS derived_delay
FROM r WHERE derived_delay <> delay_seconds
"""

# Rows stored after their departure instant, per stop (feed zone Europe/Stockholm).
POST_DEPARTURE_OBSERVATIONS_SQL = f"""
WITH r AS (
  SELECT stop_id, ingested_at, coalesce(realtime, scheduled) AS x
  FROM departure_log WHERE stop_id IS NOT NULL),
i AS (
  SELECT stop_id, ingested_at,
    CASE WHEN regexp_full_match(x, {_LOCAL})
           THEN timezone('Europe/Stockholm', TRY_CAST(x AS TIMESTAMP))
         WHEN regexp_full_match(x, {_ZULU})
           THEN timezone('UTC', TRY_CAST(substr(x, 1, 19) AS TIMESTAMP))
         WHEN regexp_full_match(x, {_OFFSET})
           THEN TRY_STRPTIME(x, '%Y-%m-%dT%H:%M:%S%z') END AS inst
  FROM r),
l AS (SELECT stop_id, date_diff('microsecond', inst, ingested_at) AS us
      FROM i WHERE inst IS NOT NULL)
SELECT stop_id, CAST(count(*) AS BIGINT) AS stale_rows,
       CAST(max(us) // 1000000 AS BIGINT) AS max_lateness_seconds
FROM l WHERE us > 0 GROUP BY stop_id
"""
