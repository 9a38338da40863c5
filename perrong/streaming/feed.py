"""From landed board snapshots to every stop's board, by way of the topic.

Three steps, each with its own record of what it has finished, so the chain can
stop anywhere and go on later: boards are published as messages, the messages are
stored in the log, and the boards are written from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perrong.functions.json import encode_observation, message_text
from perrong.operators.board import board_order
from perrong.operators.messages import decode_messages
from perrong.operators.ordering import numbered
from perrong.operators.snapshots import ARRIVAL, flatten
from perrong.schemas import DEPARTURE_MESSAGES, KEY
from perrong.session import saved
from perrong.sources.sinks import append_made
from perrong.streaming.common import Trigger, start
from perrong.streaming.ingest import once_per_position

#: Where an observation comes from; messages carry it beside the seven fields.
ORIGIN = ["snapshot_id", "position"]


def publish_boards(
    snapshots: DataFrame,
    topic_path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    on_invalid: str = "truncate",
    topic: str = "board_departures",
) -> StreamingQuery:
    """Publish every observation of a stream of snapshots as one message, in the topic's column layout.

    Messages are stamped with the time of the poll and get consecutive offsets.
    A snapshot that lands again is not published again.
    """

    def messages(boards: DataFrame) -> DataFrame:
        return flatten(boards, on_invalid, deduplicate=False).select(
            *ORIGIN,
            F.lit(None).cast("binary").alias("key"),
            encode_observation(*ORIGIN).alias("value"),
            F.lit(topic).alias("topic"),
            F.lit(0).alias("partition"),
            F.col("polled_at").alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )

    def append(batch: DataFrame, batch_id: int) -> None:
        append_made(batch, topic_path, batch_id, messages, "snapshot_id", ["timestamp", *ORIGIN], number="offset")

    return start(snapshots.writeStream.foreachBatch(append), checkpoint, trigger)


def published(spark: SparkSession, topic_path: str) -> DataFrame:
    """The messages of :func:`publish_boards` as a stream; an interrupted batch may deliver some twice."""
    reader = spark.readStream.schema(DEPARTURE_MESSAGES).option("recursiveFileLookup", "true")
    return reader.parquet(f"{topic_path}/rows")


def store_messages(
    messages: DataFrame, log_path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Append each message once to the log: its position, time and origin, and the seven fields."""
    origin = F.from_json(message_text(F.col("value")), "snapshot_id long, position int")
    rows = decode_messages(messages.withColumn("origin", origin), carry=("timestamp", "origin"))
    rows = rows.withColumn("polled_at", F.col("timestamp")).select("*", "origin.*").drop("timestamp", "origin")
    return start(once_per_position(rows, log_path), checkpoint, trigger)


def every_board(log: DataFrame) -> DataFrame:
    """The current board of every stop: each departure's place, newest observation and number of observations.

    Newest is the observation that was polled last, whatever order they were
    stored in.  All boards are numbered together by ranges of their order and
    shifted to start at 1, so a busy stop is not sorted in one task.
    """
    newest = F.max(F.struct(*ARRIVAL, "realtime", "delay_seconds")).alias("newest")
    current = log.groupBy("stop_id", *KEY).agg(newest, F.count(F.lit(1)).alias("observations"))
    current = current.select("stop_id", *KEY, "newest.realtime", "newest.delay_seconds", "observations")
    placed = saved(numbered(current, [F.col("stop_id").asc_nulls_first(), *board_order()]), "boards")
    first = placed.groupBy(F.col("stop_id").alias("stop")).agg(F.min("place").alias("first"))
    return placed.join(first, placed["stop_id"].eqNullSafe(first["stop"])).select(
        "stop_id", (F.col("place") - F.col("first") + 1).cast("long").alias("board_position"),
        *KEY, "realtime", "delay_seconds", "observations",
    )
