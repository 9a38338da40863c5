"""Data-quality checks on the observation log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.functions.display import (
    LOCAL_FORM,
    ZULU_FORM,
    instant_seconds,
    ntz_seconds,
    wall_time,
)
from perrong.functions.text import fold
from perrong.schemas import KEY


def key_text_variants(log: DataFrame) -> DataFrame:
    """Departures split into several keys only by case or surrounding white space.

    Rows are first counted per raw key, so text is normalised once per key.
    """
    keys = log.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        fold(F.col("operator")).alias("operator_norm"),
        fold(F.col("line")).alias("line_norm"),
        fold(F.col("destination")).alias("destination_norm"),
        "scheduled",
    )
    norm = ["operator_norm", "line_norm", "destination_norm", "scheduled"]
    agg = keys.groupBy(*norm).agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
    return agg.filter(F.col("variants") > 1)


def delay_time_consistency(log: DataFrame) -> DataFrame:
    """Rows whose stated delay differs from realtime minus scheduled.

    Only rows whose two times are both local wall times, or both UTC with Z,
    are compared; the difference is taken on the written wall times.
    """
    s, r = F.col("scheduled"), F.col("realtime")
    same_form = (s.rlike(LOCAL_FORM) & r.rlike(LOCAL_FORM)) | (
        s.rlike(ZULU_FORM) & r.rlike(ZULU_FORM)
    )
    derived = ntz_seconds(wall_time(r)) - ntz_seconds(wall_time(s))
    rows = log.filter(F.col("delay_seconds").isNotNull() & same_form)
    out = rows.select(
        "ingest_seq", "stop_id", "delay_seconds", derived.cast("long").alias("derived_delay")
    )
    return out.filter(F.col("derived_delay") != F.col("delay_seconds"))


def post_departure_observations(log: DataFrame, feed_tz: str = "Europe/Stockholm") -> DataFrame:
    """Per stop: rows stored after their departure had left, and the worst lateness.

    The departure instant is realtime when present, else scheduled, read as a
    wall time in ``feed_tz``, as UTC with Z, or with its written offset.
    """
    text = F.coalesce(F.col("realtime"), F.col("scheduled"))
    instant = instant_seconds(text, feed_tz)
    late_us = F.unix_micros(F.col("ingested_at")) - instant * F.lit(1_000_000)
    rows = log.filter(F.col("stop_id").isNotNull()).select(
        "stop_id", late_us.alias("late_us")
    )
    stale = rows.filter(F.col("late_us") > 0)
    return stale.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("stale_rows"),
        F.expr("max(late_us) div 1000000").alias("max_lateness_seconds"),
    )
