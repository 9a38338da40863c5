"""Jobs over recorded stop-search answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import catalogue_build
from perrong.operators import searches as ops
from perrong.session import run_dir
from perrong.sources.tables import read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_search_responses")


def stop_search_recorded(spark: SparkSession, root: str) -> DataFrame:
    """Result rows of recorded answers: first 20 groups, accepted types only."""
    return ops.recorded_results(_responses(spark, root))


def search_truncation_loss(spark: SparkSession, root: str) -> DataFrame:
    """Accepted stops returned and lost to the cut at 20, per answer."""
    return ops.truncation_loss(_responses(spark, root))


def search_query_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Searches, failures and stops found per folded query text."""
    return ops.query_popularity(_responses(spark, root))


def stop_catalogue_build(spark: SparkSession, root: str, earlier_path: str | None = None) -> DataFrame:
    """Write a catalogue of every stop that a recorded search answer shows, and return it.

    ``earlier_path`` names a catalogue table of other answers to merge with.
    """
    found = catalogue_build.catalogue_of(_responses(spark, root))
    if earlier_path:
        found = catalogue_build.merged_catalogues(spark.read.parquet(earlier_path), found)
    target = f"{run_dir(spark, 'stop_catalogue_build')}/catalogue"
    found.write.parquet(target)
    return catalogue_build.catalogue_values(spark.read.parquet(target))


# Usable answers and their group arrays, one row per group with its position.
_GROUPS = """
a AS (
  SELECT response_id, query, status, body,
         coalesce(status = 200, false) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM stop_search_responses),
g AS (
  SELECT *, CASE WHEN ok THEN (
             CASE WHEN json_type(body, '$.stop_groups') = 'ARRAY'
                  THEN json_array_length(body, '$.stop_groups') ELSE 0 END) ELSE 0 END AS n
  FROM a),
el AS (
  SELECT response_id, i AS position, json_extract(body, '$.stop_groups[' || i || ']') AS grp
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM g WHERE ok AND n > 0)),
acc AS (
  SELECT *, coalesce(json_type(grp) = 'OBJECT'
                     AND json_extract_string(grp, '$.area_type') IN ('META_STOP', 'RIKSHALLPLATS'),
                     false) AS accepted
  FROM el)
"""

# Result rows of recorded answers.
STOP_SEARCH_RECORDED_SQL = "WITH " + _GROUPS + """
SELECT response_id, CAST(position AS INTEGER) AS position,
       json_extract_string(grp, '$.id') AS stop_id,
       json_extract_string(grp, '$.name') AS name,
       json_extract_string(grp, '$.area_type') AS area_type,
       coalesce(CAST(json_extract(grp, '$.transport_modes') AS VARCHAR[]), []::VARCHAR[])
         AS transport_modes
FROM acc WHERE accepted AND position < 20
"""

# Returned, kept and qualifying groups per usable answer.
SEARCH_TRUNCATION_LOSS_SQL = "WITH " + _GROUPS + """
SELECT g.response_id, g.query, CAST(g.n AS BIGINT) AS groups_returned,
       CAST(coalesce(count(*) FILTER (WHERE accepted AND position < 20), 0) AS BIGINT) AS results,
       CAST(coalesce(count(*) FILTER (WHERE accepted), 0) AS BIGINT) AS qualifying
FROM g LEFT JOIN acc ON acc.response_id = g.response_id
WHERE g.ok GROUP BY g.response_id, g.query, g.n
"""

# Searches per folded query text.
SEARCH_QUERY_POPULARITY_SQL = r"WITH " + _GROUPS + r""",
found AS (
  SELECT response_id, count(*) FILTER (WHERE accepted AND position < 20) AS f
  FROM acc GROUP BY response_id),
q AS (
  SELECT lower(regexp_replace(query, '^\s+|\s+$', '', 'g')) AS query_text, ok,
         CASE WHEN ok THEN coalesce(f, 0) ELSE 0 END AS f
  FROM g LEFT JOIN found USING (response_id))
SELECT query_text, CAST(count(*) AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed,
       CAST(sum(f) AS BIGINT) AS stops_found
FROM q WHERE length(query_text) >= 2 GROUP BY query_text
"""
