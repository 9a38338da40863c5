"""Latest observation per departure.

A departure recurs in every poll that lists it, so the log holds many rows per
departure.  Its current state is the whole row with the greatest
``ingest_seq`` (the newest stored), nulls included.

The operators here are grouped aggregations, not windows: Spark combines rows
map-side (one partial row per key and input partition) before the shuffle, so
a key that holds a large share of the log -- such as the all-null key of
undecodable messages -- never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.schemas import KEY


def latest_per_key(
    df: DataFrame,
    keys: list[str] | None = None,
    order: str = "ingest_seq",
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the whole row with the greatest ``order``.

    Null key parts are values of their own (null equals null, and differs from
    the empty string).  With ``count_as`` the number of rows of each key is
    added under that name.  Output columns: ``keys``, the remaining columns of
    ``df`` in their order, then the count.
    """
    keys = list(keys or KEY)
    rest = [c for c in df.columns if c not in keys]
    if order not in rest:
        raise ValueError(f"order column {order!r} must be a non-key column")
    # max() of a struct compares field by field; order comes first and is
    # unique, so the maximum is exactly the newest row.
    packed = F.struct(F.col(order), *[F.col(c) for c in rest if c != order])
    aggs = [F.max(packed).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in rest]
    if count_as:
        cols.append(F.col(count_as))
    return grouped.select(*cols)


def departures(
    log: DataFrame, stop_id: str | None = "", count_as: str | None = None
) -> DataFrame:
    """Current departures of a stop: the newest row per departure key.

    ``stop_id`` selects the stop's rows first; an empty string or None keeps
    every stop, and equal keys seen at different stops then merge into one
    departure.  Output: the seven observation fields, ``ingest_seq`` and, with
    ``count_as``, the number of rows of each departure under that name.
    """
    rows = filter_stop(log, stop_id).select(
        "ingest_seq", *KEY, "realtime", "delay_seconds", "stop_id"
    )
    return latest_per_key(rows, KEY, count_as=count_as)


def filter_stop(log: DataFrame, stop_id: str | None) -> DataFrame:
    """Rows of one stop; an empty string or None means all stops.

    The equality reaches the Parquet scan as a pushed filter.
    """
    if stop_id:
        return log.filter(F.col("stop_id") == F.lit(stop_id))
    return log
