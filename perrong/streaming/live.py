"""Live state kept up to date as log rows stream in.

Every micro-batch is summed up by itself -- rows and newest row per key -- and
appended to a log of changes; the current state is what all batches add up to.
No state is held between batches, however many departures there have been, and
rows may arrive late and in any order.

Change logs grow with every batch.  :func:`compact_changes` adds up old batches in
a new table now and then; :func:`with_compacted` reads that table and only the
batches after it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from perrong.operators.board import summarize
from perrong.operators.history import arrival_bucket, change_events
from perrong.operators.sequence import previous_within
from perrong.schemas import KEY
from perrong.sources.sinks import read_if_exists
from perrong.streaming.common import Trigger, change_log, start

STATE_KEY = ["stop_id", *KEY]


class Changes(NamedTuple):
    """What a change log holds per key and batch: a row count and, with ``newest``, the newest row's fields."""

    keys: list[str]
    count: str
    newest: list[str]


BOARD_CHANGES = Changes(STATE_KEY, "observations", ["ingest_seq", "realtime", "delay_seconds"])
SUMMARY_CHANGES = Changes(KEY, "rows", ["ingest_seq", "delay_seconds"])
RATE_CHANGES = Changes(["stop_id", "window_start"], "rows", [])


def _follow(rows: DataFrame, log: Changes, path: str, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    """Append what every micro-batch of ``rows`` adds to the change log at ``path``."""

    def summed(batch: DataFrame) -> DataFrame:
        newest = [F.max(F.struct(*log.newest)).alias("newest")] if log.newest else []
        return batch.groupBy(*log.keys).agg(F.count(F.lit(1)).alias(log.count), *newest)

    return start(change_log(rows, path, summed), checkpoint, trigger)


def added_up(changes: DataFrame, log: Changes) -> DataFrame:
    """One row per key: its rows over all batches, its newest row and the last batch that had it.

    A batch that ran again wrote its rows again; they count once.
    """
    newest = [F.max("newest").alias("newest")] if log.newest else []
    batches = changes.groupBy(*log.keys, "batch_id").agg(F.max(log.count).alias(log.count), *newest)
    return batches.groupBy(*log.keys).agg(F.sum(log.count).alias(log.count), *newest, F.max("batch_id").alias("batch_id"))


def live_board(
    log: DataFrame, changes_path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep the newest row and row count of every (stop, departure) key."""
    return _follow(log, BOARD_CHANGES, changes_path, checkpoint, trigger)


def board_state(changes: DataFrame) -> DataFrame:
    """Current state of every departure at every stop from a live-board change log."""
    return added_up(changes, BOARD_CHANGES).select(
        *STATE_KEY, "newest.realtime", "newest.delay_seconds", "newest.ingest_seq", "observations"
    )


def live_summary(
    log: DataFrame, changes_path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep per departure key the row count and newest delay, for the summary."""
    return _follow(log, SUMMARY_CHANGES, changes_path, checkpoint, trigger)


def summary_from_changes(changes: DataFrame) -> DataFrame:
    """All-stops board summary from the live-summary change log."""
    per_key = added_up(changes, SUMMARY_CHANGES)
    return summarize(per_key.select(*KEY, "rows", F.col("newest.delay_seconds").alias("last_delay")))


def ingest_rate(
    log: DataFrame, changes_path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Count stored rows per stop and UTC minute of ``ingested_at``; a late row still counts in its minute."""
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("ingested_at") / 60) * 60)
    return _follow(log.withColumn("window_start", minute), RATE_CHANGES, changes_path, checkpoint, trigger)


def rate_from_changes(changes: DataFrame) -> DataFrame:
    """Rows per stop and minute."""
    return added_up(changes, RATE_CHANGES).select("stop_id", "window_start", "rows")


def compact_changes(changes: DataFrame, log: Changes, path: str) -> None:
    """Add up all batches of a change log but the newest, and write them to the new folder ``path``.

    The newest batch is left out, since it may still be being written.
    ``log`` is one of the ``*_CHANGES`` above.
    """
    newest = changes.agg(F.max("batch_id")).first()[0]
    added_up(changes.filter(F.col("batch_id") < newest), log).select(*changes.columns).write.parquet(path)


def with_compacted(changes: DataFrame, compacted: DataFrame) -> DataFrame:
    """``compacted`` and the changes of later batches, the only ones read from ``changes``."""
    covered = compacted.agg(F.max("batch_id")).first()[0]
    later = changes if covered is None else changes.filter(F.col("batch_id") > covered)
    return compacted.unionByName(later)


DELAY_RECORD = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        *[T.StructField(k, T.StringType()) for k in STATE_KEY],
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("previous_delay_seconds", T.IntegerType()),
        T.StructField("has_previous", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def _scheduled_day() -> Column:
    """The date a departure is scheduled for; 1970-01-01 when its text has none."""
    return F.coalesce(F.expr("try_cast(left(scheduled, 10) as date)"), F.lit("1970-01-01").cast("date"))


def record_delays(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append to ``path`` the rows of a batch that begin a departure or change its delay.

    The record is its own state: a departure's last delay is that of its newest
    recorded row.  Only the scheduled days of the batch are read from it, and
    only earlier batches, so a batch that runs again finds the same changes and
    adds those that are missing.
    """
    spark = batch.sparkSession
    rows = batch.select("ingest_seq", *STATE_KEY, "delay_seconds", _scheduled_day().alias("day")).persist()
    try:
        # At most as many values as there are calendar days in the batch.
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        record = read_if_exists(spark, path, DELAY_RECORD)
        known = rows.withColumn("is_new", F.lit(True))
        if record is not None:
            before = record.filter((F.col("batch_id") < batch_id) & F.col("day").isin(days))
            known = known.unionByName(before.select(*rows.columns, F.lit(False).alias("is_new")))
        paired = previous_within(known, STATE_KEY, "ingest_seq", ["delay_seconds"], arrival_bucket())
        same = F.col("has_previous") & F.col("previous_delay_seconds").eqNullSafe(F.col("delay_seconds"))
        found = paired.filter(F.col("is_new") & ~same).withColumn("batch_id", F.lit(batch_id).cast("long"))
        if record is not None:
            written = record.filter(F.col("batch_id") == batch_id).select("ingest_seq")
            found = found.join(written, "ingest_seq", "left_anti")
        found = found.select(*DELAY_RECORD.names).hint("rebalance", "day")  # few files per day
        found.write.mode("append").partitionBy("batch_id", "day").parquet(path)
    finally:
        rows.unpersist()


def delay_changes(
    log: DataFrame, record_path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Record every departure's first delay and each change of it as the log streams in.

    A departure with very many rows is split into ranges of arrival numbers.
    The log must be delivered in ingest_seq order (any batch split).
    """
    writer = log.writeStream.foreachBatch(lambda batch, i: record_delays(batch, i, record_path))
    return start(writer, checkpoint, trigger)


def delay_events(spark: SparkSession, record_path: str) -> DataFrame:
    """The delay change events in a record kept by :func:`delay_changes`."""
    record = read_if_exists(spark, record_path, DELAY_RECORD)
    return change_events(spark.createDataFrame([], DELAY_RECORD) if record is None else record)
