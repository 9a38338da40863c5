"""Stop catalogue jobs: search, labels, clashes, modes, busiest and orphan stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import catalogue as ops
from perrong.sources.tables import read_table

DEFAULT_QUERY = "holm"


def _stops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_areas")


def stop_search(spark: SparkSession, root: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Find stops by name: first 20 matches by rank, accepted area types only."""
    return ops.stop_search(_stops(spark, root), q)


def stop_search_labels(spark: SparkSession, root: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Display labels of the stop search results."""
    return ops.stop_labels(ops.stop_search(_stops(spark, root), q))


def catalogue_name_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Stop names shared by several stops once case and padding are ignored."""
    return ops.catalogue_name_clashes(_stops(spark, root))


def transport_mode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stops offering each transport mode, by area type."""
    return ops.transport_mode_counts(_stops(spark, root))


def busiest_stops(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Stops with the most current departures, named from the catalogue."""
    log = read_table(spark, root, "departure_log")
    return ops.busiest_stops(log, _stops(spark, root), k)


def orphan_stop_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stop ids of the log missing from the catalogue."""
    log = read_table(spark, root, "departure_log")
    return ops.orphan_stop_ids(log, _stops(spark, root))


_SEARCH = f"""
SELECT * FROM (
  SELECT * FROM stop_areas WHERE contains(lower(name), lower('{DEFAULT_QUERY}'))
  ORDER BY search_rank LIMIT 20)
WHERE area_type IN ('META_STOP', 'RIKSHALLPLATS')
"""

# Stop search for the default query text.
STOP_SEARCH_SQL = f"""
SELECT search_rank, stop_id, name, area_type,
       coalesce(transport_modes, []::VARCHAR[]) AS transport_modes
FROM ({_SEARCH})
"""

# Labels of the stop search results for the default query text.
STOP_SEARCH_LABELS_SQL = f"""
SELECT stop_id, name || ' (' || stop_id || ')' AS title,
       area_type || ' - ' || array_to_string(coalesce(transport_modes, []::VARCHAR[]), ', ')
         AS detail
FROM ({_SEARCH})
"""

# Names held by more than one stop after trimming and lower-casing.
CATALOGUE_NAME_CLASHES_SQL = r"""
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_norm,
       CAST(count(DISTINCT stop_id) AS BIGINT) AS stops,
       list_sort(list(DISTINCT stop_id)) AS stop_ids
FROM stop_areas GROUP BY 1 HAVING count(DISTINCT stop_id) > 1
"""

# Stops per transport mode and area type.
TRANSPORT_MODE_COUNTS_SQL = """
SELECT area_type, m AS transport_mode, CAST(count(DISTINCT stop_id) AS BIGINT) AS stops
FROM (SELECT area_type, stop_id, unnest(transport_modes) AS m FROM stop_areas)
GROUP BY area_type, m
"""

# Ten stops with the most distinct departures.
BUSIEST_STOPS_SQL = """
WITH u AS (
  SELECT stop_id, count(*) AS n FROM (
    SELECT DISTINCT stop_id, operator, line, destination, scheduled
    FROM departure_log WHERE stop_id IS NOT NULL)
  GROUP BY stop_id),
t AS (SELECT stop_id, n, row_number() OVER (ORDER BY n DESC, stop_id ASC) AS rk FROM u)
SELECT CAST(t.rk AS INTEGER) AS "rank", t.stop_id, s.name, s.area_type,
       CAST(t.n AS BIGINT) AS unique_departures
FROM t LEFT JOIN stop_areas s ON s.stop_id = t.stop_id WHERE t.rk <= 10
"""

# Log stop ids unknown to the catalogue.
ORPHAN_STOP_IDS_SQL = """
SELECT stop_id, CAST(count(*) AS BIGINT) AS "rows",
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM departure_log
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM stop_areas)
GROUP BY stop_id
"""
