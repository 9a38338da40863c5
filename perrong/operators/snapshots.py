"""Landed departure-board snapshots: usability, elements, validity, flattening.

A snapshot is one poll of a stop's board.  Rows sharing a snapshot_id are
copies landed twice and count once.  A usable snapshot has status below 400
and a body that is a JSON object; its departures are the elements of
``body.departures`` when that is an array.

An element is valid when it is an object whose ``route`` is an object
(possibly empty) and whose ``agency`` is an object holding the key ``name``
(whose value may be null).  A board is read up to its first invalid element:
``truncate`` (the default) keeps the elements before the first invalid one;
``skip`` keeps every valid element.

Validity is evaluated on the whole array with higher-order functions, so the
first-invalid rule needs no window and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perrong.functions.json import (
    parse_variant,
    variant_array,
    variant_int32,
    variant_is_object,
    variant_json,
    variant_string,
    variant_text,
)
from perrong.operators.sequence import previous_within
from perrong.schemas import KEY

ON_INVALID = ("truncate", "skip")


def element_valid(e: Column) -> Column:
    """Validity of one departure element (a VARIANT)."""
    return F.coalesce(
        variant_is_object(e)
        & F.try_variant_get(e, "$.route", "map<string,variant>").isNotNull()
        & F.try_variant_get(e, "$.agency", "map<string,variant>").isNotNull()
        & F.try_variant_get(e, "$.agency.name", "variant").isNotNull(),
        F.lit(False),
    )


def classify(snapshots: DataFrame) -> DataFrame:
    """Landed snapshot rows with parse results.

    Adds ``usable`` (status below 400 and body a JSON object), ``items``
    (the departures array of a usable snapshot, else null), ``valid_flags``
    and ``first_invalid`` (1-based index of the first invalid element, 0 when
    none).

    Rows sharing a snapshot_id are identical copies, so the operators below
    parse every landed row where it lies and deduplicate their small outputs,
    rather than shuffling whole bodies to deduplicate the input.
    """
    v = parse_variant(F.col("body"))
    is_obj = F.coalesce(variant_is_object(v), F.lit(False))
    usable = F.coalesce(F.col("status") < 400, F.lit(False)) & is_obj
    items = F.when(usable, variant_array(v, "$.departures"))
    out = snapshots.select("*", usable.alias("usable"), items.alias("items"))
    flags = F.transform("items", element_valid)
    return out.withColumn("valid_flags", flags).withColumn(
        "first_invalid", F.array_position(F.col("valid_flags"), F.lit(False))
    )


def usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Usable snapshots with the size of their departure list (0 when none)."""
    c = classify(snapshots).filter(F.col("usable"))
    return c.select(
        "snapshot_id",
        "stop_id",
        "polled_at",
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("departures"),
    ).distinct()


def exploded(snapshots: DataFrame) -> DataFrame:
    """One row per element of every landed usable snapshot row (copies repeat)."""
    c = classify(snapshots).filter(F.col("usable") & F.col("items").isNotNull())
    rows = c.select(
        "snapshot_id",
        "stop_id",
        "polled_at",
        "first_invalid",
        F.posexplode(F.arrays_zip(F.col("items").alias("e"), F.col("valid_flags").alias("ok"))),
    )
    return rows.select(
        "snapshot_id",
        "stop_id",
        "polled_at",
        F.col("pos").cast("int").alias("position"),
        F.col("col.e").alias("element"),
        F.col("col.ok").alias("valid"),
        (
            F.col("col.ok")
            & ((F.col("first_invalid") == 0) | (F.col("pos") < F.col("first_invalid") - 1))
        ).alias("kept"),
    )


def explode_departures(snapshots: DataFrame) -> DataFrame:
    """Every element of usable snapshots with its 0-based position, as JSON text."""
    return exploded(snapshots).select(
        "snapshot_id", "stop_id", "position", variant_json(F.col("element")).alias("element")
    ).distinct()


def valid_departures(snapshots: DataFrame) -> DataFrame:
    """Validity and first-invalid-rule outcome of every element."""
    return exploded(snapshots).select("snapshot_id", "position", "valid", "kept").distinct()


def flatten(
    snapshots: DataFrame, on_invalid: str = "truncate", deduplicate: bool = True
) -> DataFrame:
    """Observations of the kept elements of usable snapshots.

    Beside the seven fields: when the board was polled, the transport mode and
    whether the departure is cancelled.

    With ``deduplicate=False`` the input must hold one row per snapshot_id
    (a stream deduplicated with checkpointed state, for example).
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, got {on_invalid!r}")
    rows = exploded(snapshots)
    rows = rows.filter(F.col("kept") if on_invalid == "truncate" else F.col("valid"))
    e = F.col("element")
    out = rows.select(
        "snapshot_id",
        "position",
        variant_text(e, "$.agency.name").alias("operator"),
        variant_text(e, "$.route.designation").alias("line"),
        variant_text(e, "$.route.direction").alias("destination"),
        variant_text(e, "$.scheduled").alias("scheduled"),
        variant_text(e, "$.realtime").alias("realtime"),
        variant_int32(e, "$.delay").alias("delay_seconds"),
        "stop_id",
        "polled_at",
        variant_string(e, "$.route.transport_mode").alias("transport_mode"),
        F.coalesce(F.to_json(F.try_variant_get(e, "$.canceled", "variant")) == "true", F.lit(False)).alias("cancelled"),
    )
    return out.distinct() if deduplicate else out


def validation_report(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: outcome, elements, valid and kept element counts."""
    c = classify(snapshots)
    n = F.coalesce(F.size("items"), F.lit(0))
    outcome = (
        F.when(F.col("status") >= 400, F.lit("failed"))
        .when(~F.col("usable"), F.lit("unparseable"))
        .when(n == 0, F.lit("no_departures"))
        .otherwise(F.lit("ok"))
    )
    valid = F.size(F.filter("valid_flags", lambda x: x))
    kept = F.when(F.col("first_invalid") == 0, n).otherwise(F.col("first_invalid") - 1)
    ok = outcome == "ok"
    return c.select(
        "snapshot_id",
        "stop_id",
        outcome.alias("outcome"),
        F.when(ok, n).otherwise(0).cast("int").alias("elements"),
        F.when(ok, valid).otherwise(0).cast("int").alias("valid_elements"),
        F.when(ok, kept).otherwise(0).cast("int").alias("kept_elements"),
    ).distinct()


def poll_health(snapshots: DataFrame) -> DataFrame:
    """Per stop: polls, failed, unparseable, empty, departures carried, poll range."""
    c = classify(snapshots)
    n = F.coalesce(F.size("items"), F.lit(0))
    per_poll = c.select(
        "snapshot_id",
        "stop_id",
        "polled_at",
        "status",
        "usable",
        F.when(F.col("usable"), n).otherwise(0).alias("n"),
    ).distinct()
    return per_poll.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("status") >= 400).alias("failed"),
        F.count_if((F.col("status") < 400) & ~F.col("usable")).alias("unparseable"),
        F.count_if(F.col("usable") & (F.col("n") == 0)).alias("empty"),
        F.sum("n").cast("long").alias("departures"),
        F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"),
    )


def poll_gaps(snapshots: DataFrame, gap_seconds: int = 120) -> DataFrame:
    """Consecutive polls of a stop more than ``gap_seconds`` apart.

    Polls are ordered by ``polled_at`` whatever their status or landing
    order; the predecessor is found per hour bucket and carried across
    buckets, so a stop polled very often is not walked by one task.
    """
    snaps = snapshots.select("snapshot_id", "stop_id", "polled_at").distinct()
    paired = previous_within(
        snaps, ["stop_id"], "polled_at", ["polled_at"], F.date_trunc("hour", F.col("polled_at"))
    )
    gap_us = F.unix_micros(F.col("polled_at")) - F.unix_micros(F.col("previous_polled_at"))
    gaps = paired.filter(F.col("has_previous") & (gap_us > F.lit(int(gap_seconds) * 1_000_000)))
    return gaps.select(
        "stop_id",
        F.col("previous_polled_at").alias("gap_start"),
        F.col("polled_at").alias("gap_end"),
        F.expr(
            "(unix_micros(polled_at) - unix_micros(previous_polled_at)) div 1000000"
        ).alias("gap_seconds_observed"),
    )


#: Arrival order of flattened rows: an observation is newer if it was polled later.
ARRIVAL = ["polled_at", "snapshot_id", "position"]


def current_departures(snapshots: DataFrame) -> DataFrame:
    """Per departure key over all stops: its newest observation and whether any was cancelled."""
    newest = F.max(F.struct(*ARRIVAL, "transport_mode", "delay_seconds", "cancelled")).alias("r")
    rows = flatten(snapshots, deduplicate=False)  # copies of a snapshot change neither
    return rows.groupBy(*KEY).agg(newest, F.max("cancelled").alias("ever_cancelled")).select(
        *KEY, "r.transport_mode", "r.delay_seconds", "r.cancelled", "ever_cancelled"
    )


def late_share_by_transport_mode(snapshots: DataFrame) -> DataFrame:
    """Current departures per transport mode and the share of known delays above zero."""
    counts = current_departures(snapshots).groupBy("transport_mode").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count("delay_seconds").alias("known_delays"),
        F.count_if(F.col("delay_seconds") > 0).alias("late"),
    )
    known = F.when(F.col("known_delays") > 0, F.col("known_delays"))
    return counts.withColumn("late_share", F.col("late") / known)


def cancellation_report(snapshots: DataFrame) -> DataFrame:
    """Per operator and line: current departures, those cancelled, and those that run after all."""
    counts = current_departures(snapshots).groupBy("operator", "line").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if("cancelled").alias("cancelled"),
        F.count_if(F.col("ever_cancelled") & ~F.col("cancelled")).alias("reinstated"),
    )
    return counts.withColumn("cancelled_share", F.col("cancelled") / F.col("departures"))
