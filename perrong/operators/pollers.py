"""Poller runs replayed from the start, stop and exit commands of each manager.

A manager runs at most one poller: ``start s`` stops its other pollers and
runs ``s`` (a start of the stop already running changes nothing), ``stop s``
and ``exit s`` end ``s`` if it runs, and a start without a stop does nothing.

The replay is a set of aggregations and joins: the non-null starts cut each
manager's command stream into segments; a segment's poller runs until the
first stop/exit of its stop inside the segment; consecutive segments of the
same stop whose earlier one never ended form one run.
Commands are ordered by ``issued_at`` and then ``command_id`` whatever the
file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.operators.sequence import running_sum_within

# Segments per ordered bucket when numbering runs.
SEG_BUCKET = 10_000


def segments(commands: DataFrame, as_of=None) -> DataFrame:
    """One row per start segment of each manager.

    Columns: manager_id, seg (1-based), stop_id, seg_start (issued_at of the
    start), ended_at (first stop/exit of that stop within the segment, or
    null), next_start (issued_at of the next segment's start, or null),
    prev_stop and prev_open (the previous segment's stop and whether it was
    still running when this one started).

    Segment numbers are a running count of starts, summed per hour of
    ``issued_at`` and carried across hours; neighbouring segments are found
    by joining on ``seg - 1`` and ``seg + 1``.  No step holds all commands of
    one manager in one task.
    """
    cmds = commands
    if as_of is not None:
        cmds = cmds.filter(F.col("issued_at") <= as_of)
    is_start = (F.col("action") == "start") & F.col("stop_id").isNotNull()
    tagged = running_sum_within(
        cmds.select("manager_id", "stop_id", "action", "issued_at", "command_id"),
        ["manager_id"],
        ["issued_at", "command_id"],
        is_start.cast("long"),
        F.date_trunc("hour", F.col("issued_at")),
        "seg",
    ).filter(F.col("seg") > 0)
    starts = tagged.filter(is_start).select(
        "manager_id", "seg", "stop_id", F.col("issued_at").alias("seg_start")
    )
    ends = tagged.filter(F.col("action").isin("stop", "exit")).select(
        F.col("manager_id").alias("_mgr"),
        F.col("seg").alias("_seg"),
        F.col("stop_id").alias("_ended_stop"),
        F.col("issued_at").alias("_end_at"),
    )
    joined = starts.join(
        ends,
        (F.col("manager_id") == F.col("_mgr"))
        & (F.col("seg") == F.col("_seg"))
        & (F.col("stop_id") == F.col("_ended_stop")),
        "left",
    )
    segs = joined.groupBy("manager_id", "seg", "stop_id", "seg_start").agg(
        F.min("_end_at").alias("ended_at")
    )
    nxt = segs.select(
        F.col("manager_id").alias("_n_mgr"),
        (F.col("seg") - 1).alias("_n_seg"),
        F.col("seg_start").alias("next_start"),
    )
    prv = segs.select(
        F.col("manager_id").alias("_p_mgr"),
        (F.col("seg") + 1).alias("_p_seg"),
        F.col("stop_id").alias("prev_stop"),
        F.col("ended_at").isNull().alias("prev_open"),
    )
    with_next = segs.join(
        nxt, (F.col("manager_id") == F.col("_n_mgr")) & (F.col("seg") == F.col("_n_seg")), "left"
    )
    both = with_next.join(
        prv, (F.col("manager_id") == F.col("_p_mgr")) & (F.col("seg") == F.col("_p_seg")), "left"
    )
    return both.drop("_n_mgr", "_n_seg", "_p_mgr", "_p_seg")


def runs(commands: DataFrame, as_of=None) -> DataFrame:
    """One row per poller run: manager_id, stop_id, started_at, ended_at.

    A run ends at the first later command of its manager that ends it: a
    stop or exit of its stop, or a start of another stop; ended_at is null
    when none has.  Run numbers are a running count of the segments that
    begin a run, bucketed like the segment numbers.
    """
    segs = segments(commands, as_of)
    continues = (F.col("prev_stop") == F.col("stop_id")) & F.coalesce(
        F.col("prev_open"), F.lit(False)
    )
    new_run = (~F.coalesce(continues, F.lit(False))).cast("long")
    marked = running_sum_within(
        segs, ["manager_id"], ["seg"], new_run, F.floor(F.col("seg") / F.lit(SEG_BUCKET)), "run"
    )
    # The segment's own end, or the next start when that start is of another stop.
    seg_end = F.coalesce(F.col("ended_at"), F.col("next_start"))
    grouped = marked.groupBy("manager_id", "run", "stop_id").agg(
        F.min("seg_start").alias("started_at"),
        F.max_by(seg_end, F.col("seg")).alias("ended_at"),
    )
    return grouped.select("manager_id", "stop_id", "started_at", "ended_at")


def active_pollers(commands: DataFrame, as_of=None) -> DataFrame:
    """The poller each manager runs at ``as_of`` (default: its latest command time).

    ``as_of`` is a timestamp column or literal; without it every command
    counts, which equals replaying up to the latest ``issued_at``.
    """
    r = runs(commands, as_of)
    return r.filter(F.col("ended_at").isNull()).select("manager_id", "stop_id", "started_at")


def monitored_stop_coverage(commands: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots of a run's stop landed while the run was on.

    Runs are few and snapshots many, so the range condition
    ``started_at <= polled_at < ended_at`` is evaluated by a join on stop_id
    and the hour bucket: each run is expanded to the hours it covers (open
    runs up to the last poll), so no stop's snapshots meet all of its runs.
    """
    r = runs(commands)
    snaps = snapshots.select("snapshot_id", "stop_id", "polled_at").distinct()
    hour = F.date_trunc("hour", F.col("polled_at"))
    snaps = snaps.withColumn("hour", hour)
    # One row: the last poll time, which bounds open runs.
    last_poll = snaps.agg(F.max("polled_at").alias("_last")).withColumn("_one", F.lit(1))
    r = r.withColumn("_one", F.lit(1)).join(F.broadcast(last_poll), "_one").drop("_one")
    span_end = F.coalesce(F.col("ended_at"), F.col("_last"))
    hours = r.withColumn(
        "hour",
        F.explode(
            F.sequence(
                F.date_trunc("hour", F.col("started_at")),
                F.greatest(F.date_trunc("hour", span_end), F.date_trunc("hour", F.col("started_at"))),
                F.expr("INTERVAL 1 HOUR"),
            )
        ),
    ).drop("_last")
    j = hours.join(snaps, ["stop_id", "hour"], "left")
    inside = (
        F.col("polled_at") >= F.col("started_at")
    ) & (F.col("ended_at").isNull() | (F.col("polled_at") < F.col("ended_at")))
    return j.groupBy("manager_id", "stop_id", "started_at", "ended_at").agg(
        F.count_distinct(F.when(inside, F.col("snapshot_id"))).alias("snapshots")
    )
