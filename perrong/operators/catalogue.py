"""The stop catalogue: search, labels, clashes, modes and joins with the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perrong.functions.text import fold
from perrong.schemas import KEY
from perrong.session import saved

# Area types the stop search accepts, as the search service names them.
ACCEPTED_AREA_TYPES = ["META_STOP", "RIKSHALLPLATS"]

# The search returns at most this many hits before filtering on area type.
SEARCH_CUT = 20


def stop_search(stops: DataFrame, q: str | None) -> DataFrame:
    """Stops whose name contains ``q`` (case-insensitive), cut at 20, then filtered.

    ``q`` is trimmed first; fewer than 2 remaining characters give no rows.
    The 20 matches with the smallest ``search_rank`` are taken before the
    area-type filter, so fewer than 20 rows may come back although more stops
    qualify.  The cut is a top-k: each task keeps its 20 best matches.
    """
    cols = ["search_rank", "stop_id", "name", "area_type", "transport_modes"]
    text = (q or "").strip()
    if len(text) < 2:
        return stops.select(*cols).limit(0)
    hits = stops.filter(F.lower(F.col("name")).contains(F.lower(F.lit(text))))
    top = hits.orderBy(F.col("search_rank").asc()).limit(SEARCH_CUT)
    kept = top.filter(F.col("area_type").isin(ACCEPTED_AREA_TYPES))
    return kept.select(
        "search_rank",
        "stop_id",
        "name",
        "area_type",
        F.coalesce(F.col("transport_modes"), F.array().cast("array<string>")).alias(
            "transport_modes"
        ),
    )


def stop_labels(results: DataFrame) -> DataFrame:
    """Display labels: ``name (id)`` and ``area_type - mode, mode``."""
    return results.select(
        "stop_id",
        F.concat(F.col("name"), F.lit(" ("), F.col("stop_id"), F.lit(")")).alias("title"),
        F.concat(
            F.col("area_type"), F.lit(" - "), F.array_join(F.col("transport_modes"), ", ")
        ).alias("detail"),
    )


def catalogue_name_clashes(stops: DataFrame) -> DataFrame:
    """Names shared by several stops once case and surrounding spaces are ignored."""
    g = stops.groupBy(fold(F.col("name")).alias("name_norm")).agg(
        F.count_distinct("stop_id").alias("stops"),
        F.array_sort(F.collect_set("stop_id")).alias("stop_ids"),
    )
    return g.filter(F.col("stops") > 1)


def transport_mode_counts(stops: DataFrame) -> DataFrame:
    """Stops offering each transport mode, by area type (a repeated mode counts once)."""
    modes = stops.select(
        "area_type", "stop_id", F.explode(F.array_distinct("transport_modes")).alias("transport_mode")
    )
    return modes.groupBy("area_type", "transport_mode").agg(
        F.count_distinct("stop_id").alias("stops")
    )


def busiest_stops(log: DataFrame, stops: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stops with the most distinct departures, named from the catalogue.

    Distinct keys are counted per stop with a two-level aggregation; the top k
    is cut and written before the catalogue is read, which then gives only the
    rows of those ``k`` stops.
    """
    per_stop = (
        log.filter(F.col("stop_id").isNotNull())
        .select("stop_id", *KEY)
        .distinct()
        .groupBy("stop_id")
        .agg(F.count(F.lit(1)).alias("unique_departures"))
    )
    order = [F.col("unique_departures").desc(), F.col("stop_id").asc()]
    top = per_stop.orderBy(*order).limit(int(k))
    ranked = saved(
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")), "busiest_stops"
    )
    # At most k rows, a bound set by the caller.
    known = stops.select("stop_id", "name", "area_type").join(
        F.broadcast(ranked.select("stop_id")), "stop_id", "left_semi"
    )
    named = ranked.join(known, "stop_id", "left")
    return named.select("rank", "stop_id", "name", "area_type", "unique_departures")


def orphan_stop_ids(log: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop ids in the log that the catalogue lacks, with row counts and sightings."""
    per_stop = (
        log.filter(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    return per_stop.join(stops.select("stop_id"), "stop_id", "left_anti")
