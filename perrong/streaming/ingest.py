"""Streaming ingest of the departures topic and of landed board snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from perrong.operators.messages import decode_messages
from perrong.operators.snapshots import ARRIVAL, flatten
from perrong.sources.sinks import append_made, append_new_positions
from perrong.streaming.common import Trigger, append_files, start


def message_ingest(
    messages: DataFrame, log_path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Decode every message of a topic stream and append it to the log table.

    One log row per message row, redelivered copies included, with its topic
    position.  Offsets are checkpointed; a batch re-run after a restart is
    not appended twice.
    """
    rows = decode_messages(messages)
    return start(append_files(rows, log_path), checkpoint, trigger, None)


def message_ingest_once(
    messages: DataFrame, log_path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Like :func:`message_ingest`, but each topic position lands only once.

    Stored positions are kept beside the log as ranges of offsets, so a copy
    delivered in a later batch than its original is dropped.  Read the log with
    :func:`perrong.sources.sinks.read_batches`.
    """
    return start(once_per_position(decode_messages(messages), log_path), checkpoint, trigger, None)


def once_per_position(rows: DataFrame, log_path: str) -> DataStreamWriter:
    """Append the rows of a topic stream whose position is not in the log yet."""

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_positions(batch, log_path, batch_id)

    return rows.writeStream.foreachBatch(append)


def snapshot_ingest(
    snapshots: DataFrame,
    log_path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    on_invalid: str = "truncate",
) -> StreamingQuery:
    """Flatten snapshots as they land and append the observations to the log.

    A snapshot delivered twice or landed late contributes once: snapshot ids
    already seen are kept beside the log, as ranges.  A re-run batch adds nothing.
    Read the log with :func:`perrong.sources.sinks.read_batches`.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = partial(flatten, on_invalid=on_invalid, deduplicate=False)
        append_made(batch, log_path, batch_id, rows, "snapshot_id", ARRIVAL)

    return start(snapshots.writeStream.foreachBatch(append), checkpoint, trigger, None)
