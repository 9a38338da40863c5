"""How departures evolve across their stored observations.

Ordered questions ("which row came before", "which number is this row") use
the bucketed helpers of :mod:`perrong.operators.sequence`, with ranges of
``ingest_seq`` as buckets.  A departure with a very large
number of rows -- above all the all-null key of undecodable messages -- is
thereby spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perrong.operators.latest import filter_stop
from perrong.operators.sequence import number_within, previous_within
from perrong.schemas import KEY, OBSERVATION_FIELDS


#: Arrival numbers per bucket, which bounds the rows of a group that one task orders.
BUCKET_ROWS = 100_000


def arrival_bucket() -> Column:
    """The range of arrival numbers that a row falls into."""
    return F.floor(F.col("ingest_seq") / F.lit(BUCKET_ROWS))


def delay_revisions(log: DataFrame) -> DataFrame:
    """Per departure key: observations, first/last delay, distinct delays, sightings."""
    d, seq = F.col("delay_seconds"), F.col("ingest_seq")
    return log.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min_by(d, seq).alias("first_delay"),
        F.max_by(d, seq).alias("last_delay"),
        F.count_distinct(d).alias("distinct_delays"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def departure_history(log: DataFrame, stop_id: str = "") -> DataFrame:
    """Number each row within its departure and flag the newest one."""
    rows = filter_stop(log, stop_id).select("ingest_seq", *KEY)
    numbered = number_within(
        rows, KEY, "ingest_seq", arrival_bucket(), "observation_number", "observations"
    )
    return numbered.select(
        "ingest_seq",
        "observation_number",
        F.col("observations").cast("long").alias("observations"),
        (F.col("observation_number") == F.col("observations")).alias("is_latest"),
    )


def delay_change_events(log: DataFrame) -> DataFrame:
    """One event per row whose delay differs from the previous row of its stop and key.

    Null counts as a value: null to 30 and 30 to null are changes, null to
    null is not.
    """
    rows = log.select("ingest_seq", "stop_id", *KEY, "delay_seconds")
    paired = previous_within(
        rows, ["stop_id", *KEY], "ingest_seq", ["delay_seconds"], arrival_bucket()
    )
    return change_events(paired)


def change_events(paired: DataFrame) -> DataFrame:
    """Events from rows carrying ``previous_delay_seconds`` and ``has_previous``."""
    prev, cur = F.col("previous_delay_seconds"), F.col("delay_seconds")
    changed = paired.filter(F.col("has_previous") & ~prev.eqNullSafe(cur))
    return changed.select(
        "ingest_seq",
        "stop_id",
        *KEY,
        prev.cast("int").alias("previous_delay"),
        cur.alias("delay_seconds"),
        (cur - prev).cast("int").alias("change"),
    )


def repeated_observations(log: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in all seven fields, with the first one's seq.

    The first occurrence per distinct seven-field value is found by one
    aggregation and joined back on the seven fields (null equal to null);
    adaptive execution splits a skewed value if one repeats very often.
    """
    fields = [F.col(c) for c in OBSERVATION_FIELDS]
    rows = log.select("ingest_seq", *OBSERVATION_FIELDS).filter(
        F.greatest(*[c.isNotNull().cast("int") for c in fields]) == 1
    )
    firsts = rows.groupBy(*OBSERVATION_FIELDS).agg(
        F.min("ingest_seq").alias("first_ingest_seq"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 1)
    cond = None
    for c in OBSERVATION_FIELDS:
        e = rows[c].eqNullSafe(firsts[c])
        cond = e if cond is None else cond & e
    j = rows.join(firsts, cond)
    return j.filter(rows["ingest_seq"] > F.col("first_ingest_seq")).select(
        rows["ingest_seq"], "first_ingest_seq"
    )


def line_stop_coverage(log: DataFrame) -> DataFrame:
    """Per operator and line: stops seen, departures run, rows, scheduled range.

    Rows are first counted per stop and departure; the two distinct counts,
    for which Spark doubles its input, then read far fewer rows.
    """
    rows = log.filter(F.col("operator").isNotNull() & F.col("line").isNotNull())
    seen = rows.groupBy("stop_id", *KEY).agg(F.count(F.lit(1)).alias("rows"))
    return seen.groupBy("operator", "line").agg(
        F.count_distinct("stop_id").alias("stops"),
        F.count_distinct(F.struct("destination", "scheduled")).alias("departures"),
        F.sum("rows").alias("rows"),
        F.min("scheduled").alias("first_scheduled"),
        F.max("scheduled").alias("last_scheduled"),
    )
