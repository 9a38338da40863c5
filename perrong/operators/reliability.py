"""How reliable lines and their boards are: early announcements, headways, disruptions, vanished departures.

A departure is a stop and a KEY whose parts count as they are, nulls included;
its newest observation is its current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perrong.functions.display import LOCAL_FORM, instant_seconds, ntz_seconds, wall_time
from perrong.operators.maintenance import STATE_KEY
from perrong.operators.latest import latest_per_key
from perrong.operators.sequence import previous_within, running_max_before, running_sum_within
from perrong.operators.snapshots import ARRIVAL, classify, flatten

DAY = 86400


def announced_delay_accuracy(log: DataFrame, feed_tz: str = "Europe/Stockholm") -> DataFrame:
    """Mean error of the delays announced so many whole minutes before departure, against the final delay.

    Scheduled times without an offset are wall times in ``feed_tz``: a repeated
    hour means its first pass, a skipped one the offset before the change.
    Departures without such a time, or without a final delay, are left out.

    Equal announcements of a departure in the same minute are counted together
    first, which also keeps long-listed departures small.
    """
    due = instant_seconds(F.col("scheduled"), feed_tz) * 1_000_000 - F.unix_micros("ingested_at")
    rows = log.filter(F.col("stop_id").isNotNull()).withColumn("left", due).filter(F.col("left").isNotNull())
    ahead = F.when(F.col("left") >= 0, F.expr("left div 60000000")).alias("minutes_ahead")
    counts = rows.groupBy(*STATE_KEY, ahead, "delay_seconds").agg(
        F.count(F.lit(1)).alias("n"), F.max("ingest_seq").alias("last")
    )
    newest = F.max(F.struct("last", "delay_seconds")).over(Window.partitionBy(*STATE_KEY))
    counts = counts.withColumn("final", newest).withColumn("error", F.col("delay_seconds") - F.col("final.delay_seconds"))
    # The final row announces nothing.
    counts = counts.withColumn("n", F.col("n") - (F.col("last") == F.col("final.last")).cast("int"))
    counts = counts.filter("minutes_ahead is not null and error is not null and n > 0")
    total = F.sum("n")
    return counts.groupBy("minutes_ahead").agg(
        total.alias("announcements"),
        (F.sum(F.col("n") * F.col("error")) / total).alias("mean_error"),
        (F.sum(F.col("n") * F.abs("error")) / total).alias("mean_abs_error"),
    )


def line_headways(log: DataFrame) -> DataFrame:
    """Planned and actual seconds between a departure and the one before it, per line and direction at a stop.

    Only departures with all key parts and plain wall times count.  The one before
    is found per day and carried over, so a busy line is not walked by one task.
    """
    newest = latest_per_key(log.select("ingest_seq", *STATE_KEY, "realtime"), STATE_KEY)
    known = newest.dropna(subset=["stop_id", "operator", "line", "destination"])
    for name in ("scheduled", "realtime"):
        seconds = F.when(F.col(name).rlike(LOCAL_FORM), ntz_seconds(wall_time(F.col(name))))
        known = known.withColumn(f"{name}_s", seconds).filter(F.col(f"{name}_s").isNotNull())
    line = ["stop_id", "operator", "line", "destination"]
    pairs = previous_within(known, line, "scheduled", ["scheduled_s", "realtime_s"], F.floor(F.col("scheduled_s") / DAY))
    gap = lambda name: (F.col(f"{name}_s") - F.col(f"previous_{name}_s")).cast("long")
    return pairs.filter("has_previous").select(
        *STATE_KEY, gap("scheduled").alias("planned_gap_seconds"), gap("realtime").alias("actual_gap_seconds")
    )


def line_disruptions(
    log: DataFrame, late_seconds: int = 300, min_run: int = 3, feed_tz: str = "Europe/Stockholm"
) -> DataFrame:
    """Unbroken runs of at least ``min_run`` departures of a line at a stop that are ``late_seconds`` late or more.

    Departures of all directions count together, by scheduled time.  Those
    without a known delay, operator, line or time neither extend nor end a run.
    A run is known by how many punctual departures come before it.
    """
    newest = latest_per_key(log.select("ingest_seq", *STATE_KEY, "delay_seconds"), STATE_KEY)
    at = instant_seconds(F.col("scheduled"), feed_tz)
    known = newest.withColumn("at", at).dropna(subset=["stop_id", "operator", "line", "delay_seconds", "at"])
    known = known.withColumn("earlier_first", -F.col("delay_seconds").cast("long"))
    late, line = F.col("delay_seconds") >= late_seconds, ["stop_id", "operator", "line"]
    order = ["at", "earlier_first", "destination", "scheduled"]
    runs = running_sum_within(known, line, order, (~late).cast("long"), F.floor(F.col("at") / DAY), "punctual_before")
    found = runs.filter(late).groupBy(*line, "punctual_before").agg(
        F.timestamp_seconds(F.min("at")).alias("started_at"),
        F.timestamp_seconds(F.max("at")).alias("ended_at"),
        F.count(F.lit(1)).alias("departures"),
        F.max("delay_seconds").alias("max_delay"),
        F.avg("delay_seconds").alias("mean_delay"),
    )
    return found.filter(F.col("departures") >= min_run).drop("punctual_before")


def vanished_departures(
    snapshots: DataFrame, feed_tz: str = "Europe/Stockholm", full_board: int = 100
) -> DataFrame:
    """Departures missing from a later board that was polled before they were due, and not shown as cancelled.

    Boards with ``full_board`` elements or more may be cut, so missing from one
    means nothing.  For every board the next one that may tell is found per day
    and carried over, so a stop that is polled often is not walked by one task.
    """
    listed = flatten(snapshots, "skip", deduplicate=False).groupBy(*STATE_KEY).agg(
        F.max(F.struct(*ARRIVAL, "realtime", "cancelled")).alias("last")
    )
    times = [instant_seconds(text, feed_tz) for text in (F.col("last.realtime"), F.col("scheduled"))]
    listed = listed.withColumn("due", F.timestamp_seconds(F.coalesce(*times)))
    listed = listed.filter(F.col("due").isNotNull() & ~F.col("last.cancelled"))

    boards = classify(snapshots).filter(F.col("usable") & F.col("items").isNotNull())
    boards = boards.select("stop_id", "snapshot_id", "polled_at", F.size("items").alias("size")).distinct()
    # From the last board to the first: the greatest negative time so far is the next one.
    back = -F.unix_micros("polled_at")
    boards = boards.withColumn("back", F.struct(back.alias("at"), (-F.col("snapshot_id")).alias("id")))
    boards = boards.withColumn("tells", F.when(F.col("size") < full_board, back))
    boards = running_max_before(boards, ["stop_id"], "back", "tells", F.floor(back / (DAY * 1_000_000)), "next")
    following = boards.select(F.col("snapshot_id").alias("board"), F.timestamp_micros(-F.col("next")).alias("missing_at"))
    found = listed.join(following, F.col("last.snapshot_id") == F.col("board")).filter("missing_at < due")
    return found.select(
        *STATE_KEY, F.col("due").alias("expected_at"), F.col("last.polled_at").alias("last_listed_at"), "missing_at"
    )
