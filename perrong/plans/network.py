"""Line network jobs: connected stop networks and hops from an origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import network as ops
from perrong.session import shared_dir
from perrong.sources.tables import read_table


def line_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Stops grouped into networks connected by shared lines."""
    shared_dir(spark)
    return ops.connected_components(read_table(spark, root, "departure_log"))


def stop_hops_from_origin(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """Line rides from ``origin`` to every reachable stop.

    Without ``origin`` the stop with the most log rows is used.
    """
    shared_dir(spark)
    log = read_table(spark, root, "departure_log")
    if origin is None:
        first = ops.busiest_stop(log).first()
        origin = first["stop_id"] if first else ""
    return ops.hops_from(log, origin)


_GRAPH = """
edges AS (
  SELECT DISTINCT stop_id, operator, line FROM departure_log
  WHERE stop_id IS NOT NULL AND operator IS NOT NULL AND line IS NOT NULL),
adj AS (
  SELECT DISTINCT a.stop_id AS s, b.stop_id AS t
  FROM edges a JOIN edges b ON a.operator = b.operator AND a.line = b.line),
nodes AS (SELECT DISTINCT stop_id FROM departure_log WHERE stop_id IS NOT NULL)
"""

# Components by reachability over shared lines.
LINE_NETWORK_COMPONENTS_SQL = "WITH RECURSIVE " + _GRAPH + """,
reach(s, t) AS (
  SELECT stop_id, stop_id FROM nodes
  UNION
  SELECT reach.s, adj.t FROM reach JOIN adj ON adj.s = reach.t)
SELECT s AS stop_id, min(t) AS component_id, CAST(count(*) AS BIGINT) AS component_stops
FROM reach GROUP BY s
"""

# Hops from the stop with the most log rows.
STOP_HOPS_FROM_ORIGIN_SQL = "WITH RECURSIVE " + _GRAPH + """,
origin AS (
  SELECT stop_id FROM departure_log WHERE stop_id IS NOT NULL
  GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 1),
bfs(stop_id, hops) AS (
  SELECT stop_id, 0 FROM origin
  UNION
  SELECT adj.t, bfs.hops + 1 FROM bfs JOIN adj ON adj.s = bfs.stop_id
  WHERE bfs.hops < (SELECT count(DISTINCT (operator, line)) FROM edges))
SELECT stop_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY stop_id
"""
