"""The line network: stops linked by the lines that serve them.

A line is a non-null (operator, line) pair; it serves every stop with a log
row of it.  The graph is bipartite (stops and lines), stored as the distinct
(stop, line) edges, which are far fewer than log rows.  Both algorithms are
iterative DataFrame jobs: each round is a pair of joins and aggregations, and
the per-round result is checkpointed to the shared folder to cut lineage, so
a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.operators import components
from perrong.session import run_dir, saved

LINE = ["operator", "line"]


def stop_line_edges(log: DataFrame) -> DataFrame:
    """Distinct (stop_id, operator, line) with all three non-null."""
    return (
        log.filter(
            F.col("stop_id").isNotNull() & F.col("operator").isNotNull() & F.col("line").isNotNull()
        )
        .select("stop_id", *LINE)
        .distinct()
    )


def stops_of(log: DataFrame) -> DataFrame:
    """Distinct non-null stop ids of the log."""
    return log.filter(F.col("stop_id").isNotNull()).select("stop_id").distinct()


def connected_components(log: DataFrame) -> DataFrame:
    """Stops grouped into networks connected by shared lines.

    A component is named by its smallest stop id.  Every stop links to the
    smallest stop of each of its lines, which connects the same stops as
    linking all pairs.
    """
    edges = stop_line_edges(log)
    first = edges.groupBy(*LINE).agg(F.min("stop_id").alias("first_stop"))
    links = saved(edges.join(first, LINE).select("stop_id", "first_stop").distinct(), "network")
    found = components.connected_components(links)
    labels = stops_of(log).join(found, F.col("stop_id") == F.col("node"), "left").select(
        "stop_id", F.coalesce("component", "stop_id").alias("component_id")
    )
    labels = saved(labels, "network")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_stops"))
    return labels.join(sizes, "component_id").select("stop_id", "component_id", "component_stops")


def hops_from(log: DataFrame, origin: str) -> DataFrame:
    """Breadth-first line rides from ``origin`` to every reachable stop.

    Each round takes the lines of the newest frontier that were not used
    before, their stops not yet reached become the next frontier at one more
    hop.  An origin absent from the log gives its own row only.
    """
    spark, base = log.sparkSession, run_dir(log.sparkSession, "hops")
    edges = saved(stop_line_edges(log), "hops")
    stops, lines = f"{base}/stops", f"{base}/lines"

    def reached() -> DataFrame:
        return spark.read.schema("stop_id string, hops int").parquet(stops)

    spark.createDataFrame([(origin,)], "stop_id string").write.parquet(f"{stops}/hops=0")
    for h in count(1):
        # Every round adds a folder with its own stops and lines; earlier ones stay as they are.
        frontier = reached().filter(F.col("hops") == h - 1)
        new = edges.join(frontier, "stop_id").select(*LINE).distinct()
        if h > 1:
            new = new.join(spark.read.schema(edges.select(*LINE).schema).parquet(f"{lines}/*"), LINE, "left_anti")
        new.write.parquet(f"{lines}/{h}")
        ridden = edges.join(spark.read.schema(new.schema).parquet(f"{lines}/{h}"), LINE).select("stop_id").distinct()
        ridden.join(reached(), "stop_id", "left_anti").write.parquet(f"{stops}/hops={h}")
        if reached().filter(F.col("hops") == h).isEmpty():
            return reached()


def busiest_stop(log: DataFrame) -> DataFrame:
    """One row: the stop with the most log rows (ties: smallest stop id)."""
    return (
        log.filter(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("stop_id").asc())
        .limit(1)
        .select("stop_id")
    )
