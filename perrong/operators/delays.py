"""Delay analytics over the current state of departures.

Every figure here starts from the newest observation per departure key.  When
only the newest delay is needed the plans use ``max_by(delay, ingest_seq)``,
whose aggregation buffer is fixed-width, so Spark runs it as a hash aggregate
with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perrong.functions.display import delay_class_name
from perrong.schemas import KEY

# Scheduled text whose hour can be read: date-time, optionally Z or an offset.
SCHEDULED_HOUR_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$"


def newest_delays(log: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per ``group`` and departure key: the newest row's delay as ``delay_seconds``."""
    group = list(group or [])
    return log.groupBy(*group, *KEY).agg(
        F.max_by(F.col("delay_seconds"), F.col("ingest_seq")).alias("delay_seconds")
    )


def _stop_rows(log: DataFrame) -> DataFrame:
    return log.filter(F.col("stop_id").isNotNull())


def line_delay_stats(log: DataFrame) -> DataFrame:
    """Per operator and line: departures, known delays and their avg/max/min."""
    deps = newest_delays(log)
    d = F.col("delay_seconds")
    return deps.groupBy("operator", "line").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(d).alias("known_delays"),
        F.avg(d).alias("avg_delay"),
        F.max(d).alias("max_delay"),
        F.min(d).alias("min_delay"),
    )


def hourly_delay_profile(log: DataFrame) -> DataFrame:
    """Per scheduled hour of day (as written): departures, known, mean, late."""
    deps = newest_delays(log).filter(F.col("scheduled").rlike(SCHEDULED_HOUR_FORM))
    d = F.col("delay_seconds")
    return (
        deps.withColumn("hour", F.substring("scheduled", 12, 2).cast("int"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.count(d).alias("known_delays"),
            F.avg(d).alias("avg_delay"),
            F.count_if(d > 0).alias("late"),
        )
    )


def delay_class_counts(log: DataFrame) -> DataFrame:
    """Per stop: current departures that are late, early, on time or unknown."""
    deps = newest_delays(_stop_rows(log), ["stop_id"])
    cls = delay_class_name(F.col("delay_seconds"))
    return deps.groupBy("stop_id").agg(
        F.count_if(cls == "late").alias("late"),
        F.count_if(cls == "early").alias("early"),
        F.count_if(cls == "on_time").alias("on_time"),
        F.count_if(cls == "unknown").alias("unknown"),
    )


def delay_histogram(log: DataFrame) -> DataFrame:
    """Newest known delays network-wide in whole-minute buckets (floored)."""
    deps = newest_delays(log).filter(F.col("delay_seconds").isNotNull())
    minute = F.floor(F.col("delay_seconds") / F.lit(60)).cast("long")
    return deps.groupBy(minute.alias("delay_minute")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def most_delayed_departures(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most delayed current departures of every stop, ranked 1..k.

    The rank filter lets Spark cut each stop to ``k`` rows inside every map
    task before the shuffle, so a busy stop never arrives whole in one task.
    """
    deps = newest_delays(_stop_rows(log), ["stop_id"]).filter(
        F.col("delay_seconds").isNotNull()
    )
    w = Window.partitionBy("stop_id").orderBy(
        F.col("delay_seconds").desc(),
        F.col("scheduled").asc_nulls_first(),
        F.col("operator").asc_nulls_first(),
        F.col("line").asc_nulls_first(),
        F.col("destination").asc_nulls_first(),
    )
    ranked = deps.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= int(k))
    return ranked.select(
        "stop_id",
        F.col("rank").cast("int").alias("rank"),
        "operator",
        "line",
        "destination",
        "scheduled",
        "delay_seconds",
    )


def delay_percentiles(log: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of current known delays per stop.

    The delays of a stop are first counted per distinct value, so the ordered
    cumulative count runs over distinct delay values (a few thousand per stop
    at most) rather than over all departures of a busy stop.  The p-th
    percentile is the smallest value whose cumulative count reaches
    ``ceil(p * n)``, computed in integers.
    """
    deps = newest_delays(_stop_rows(log), ["stop_id"]).filter(
        F.col("delay_seconds").isNotNull()
    )
    counts = deps.groupBy("stop_id", "delay_seconds").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("stop_id").orderBy("delay_seconds")
    cum = counts.withColumn(
        "cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("n", F.sum("c").over(Window.partitionBy("stop_id")))
    n = F.col("n")
    need = {
        "p50": F.expr("(n + 1) div 2"),
        "p90": F.expr("(9 * n + 9) div 10"),
        "p99": F.expr("(99 * n + 99) div 100"),
    }
    return cum.groupBy("stop_id").agg(
        F.max(n).cast("long").alias("known_delays"),
        *[
            F.min(F.when(F.col("cum") >= need[p], F.col("delay_seconds"))).alias(p)
            for p in ("p50", "p90", "p99")
        ],
    )


def approx_delay_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of current known delays per stop.

    ``percentile_approx`` keeps a mergeable sketch per stop and task; its rank
    error is at most ``n / accuracy``.
    """
    deps = newest_delays(_stop_rows(log), ["stop_id"]).filter(
        F.col("delay_seconds").isNotNull()
    )
    q = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], int(accuracy))
    agg = deps.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("known_delays"), q.alias("q")
    )
    return agg.select(
        "stop_id",
        F.col("known_delays").cast("long").alias("known_delays"),
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_unique_departures(log: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct departure keys per stop.

    A sketch keeps up to 2 ** ``precision`` registers and counts a few keys
    exactly.  Spark's hash skips null fields, which would make (null, "x") and
    ("x", null) collide; each key part is therefore hashed together with its
    own null flag.
    """
    key = F.xxhash64(*[c for k in KEY for c in (F.col(k).isNull(), F.col(k))])
    return (
        _stop_rows(log)
        .groupBy("stop_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, precision)).cast("double").alias("unique_departures_est"))
    )


def unknown_delay_departures(log: DataFrame) -> DataFrame:
    """Current departures whose newest row has no delay, per stop.

    ``had_delay`` tells whether an older row of the same stop and key had one;
    since the newest delay is null, that is any non-null delay in the group.
    """
    rows = _stop_rows(log).select("stop_id", *KEY, "ingest_seq", "realtime", "delay_seconds")
    agg = rows.groupBy("stop_id", *KEY).agg(
        F.max(F.struct("ingest_seq", "realtime", "delay_seconds")).alias("r"),
        F.count("delay_seconds").alias("known"),
    )
    return agg.filter(F.col("r.delay_seconds").isNull()).select(
        "stop_id",
        *KEY,
        F.col("r.realtime").alias("realtime"),
        F.col("r.ingest_seq").alias("ingest_seq"),
        (F.col("known") > 0).alias("had_delay"),
    )


def delay_anomalies(log: DataFrame, z_min: float = 3.0, min_known: int = 10) -> DataFrame:
    """Current departures whose delay is ``z_min`` deviations above their line's mean.

    The per-line statistics are one row per line; the join back lets adaptive
    execution broadcast them when they are small and split a skewed line.
    """
    deps = newest_delays(log).filter(F.col("delay_seconds").isNotNull())
    stats = (
        deps.groupBy(F.col("operator").alias("_op"), F.col("line").alias("_line"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("delay_seconds").alias("_mean"),
            F.stddev_pop("delay_seconds").alias("_sd"),
        )
        .filter((F.col("_n") >= int(min_known)) & (F.col("_sd") > 0))
    )
    j = deps.join(
        stats,
        F.col("operator").eqNullSafe(F.col("_op")) & F.col("line").eqNullSafe(F.col("_line")),
    )
    z = (F.col("delay_seconds") - F.col("_mean")) / F.col("_sd")
    return j.select(
        "operator", "line", "destination", "scheduled", "delay_seconds", z.alias("z")
    ).filter(F.col("z") >= F.lit(float(z_min)))


def stop_delay_trend(log: DataFrame) -> DataFrame:
    """Per stop and scheduled day: mean newest delay and its change since the last day.

    Departures are the newest row per (stop, key) with a known delay and a
    scheduled text whose date can be read.  The previous day is the nearest
    earlier day with departures at that stop; the window runs over one row
    per stop and day, so a busy stop is no larger than a quiet one.
    """
    deps = newest_delays(_stop_rows(log), ["stop_id"]).filter(
        F.col("delay_seconds").isNotNull() & F.col("scheduled").rlike(SCHEDULED_HOUR_FORM)
    )
    days = deps.groupBy("stop_id", F.substring("scheduled", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("departures"), F.avg("delay_seconds").alias("avg_delay")
    )
    w = Window.partitionBy("stop_id").orderBy("day")
    prev = F.lag("avg_delay").over(w)
    return days.select(
        "stop_id",
        "day",
        "departures",
        "avg_delay",
        prev.alias("previous_avg_delay"),
        (F.col("avg_delay") - prev).alias("change"),
    )


# A current departure within this many seconds of schedule counts as punctual.
PUNCTUAL_SECONDS = 60


def line_punctuality_ranking(log: DataFrame) -> DataFrame:
    """Operators and lines ranked by the share of punctual current departures.

    Current departures are the newest row per key over all stops, with a
    known delay and a non-null operator and line.  Ties rank by more known
    delays, then operator and line.  The ranking window runs over one row
    per line.
    """
    deps = newest_delays(
        log.filter(F.col("operator").isNotNull() & F.col("line").isNotNull())
    ).filter(F.col("delay_seconds").isNotNull())
    lines = deps.groupBy("operator", "line").agg(
        F.count(F.lit(1)).alias("known_delays"),
        F.count_if(F.abs(F.col("delay_seconds")) <= PUNCTUAL_SECONDS).alias("punctual"),
    )
    share = (F.col("punctual") / F.col("known_delays")).alias("punctuality")
    lines = lines.select("operator", "line", "known_delays", "punctual", share)
    order = Window.orderBy(
        F.col("punctuality").desc(),
        F.col("known_delays").desc(),
        F.col("operator").asc(),
        F.col("line").asc(),
    )
    return lines.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "operator",
        "line",
        "known_delays",
        "punctual",
        "punctuality",
    )
