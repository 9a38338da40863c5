"""The whole way from landed board snapshots to current boards, in one job that can be resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.plans.snapshots import _ELEMENTS
from perrong.plans.streams import FILES_PER_BATCH, run_to_end
from perrong.session import run_dir
from perrong.sources.sinks import read_batches
from perrong.sources.tables import stream_table
from perrong.streaming import feed


def feed_to_boards(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Publish the snapshots' observations, store the messages in the log and write every stop's board.

    ``state_path`` keeps the topic, the log and the progress of both streams.  A
    later run with the same path takes up what has landed since, or what an
    interrupted run left undone, and writes the boards as a new table.
    """
    base = state_path or run_dir(spark, "feed_to_boards")
    snapshots = stream_table(spark, root, "board_snapshots", FILES_PER_BATCH)
    run_to_end(feed.publish_boards(snapshots, f"{base}/topic", f"{base}/published"))
    run_to_end(feed.store_messages(feed.published(spark, f"{base}/topic"), f"{base}/log", f"{base}/stored"))
    boards = f"{run_dir(spark, 'feed_to_boards')}/boards"
    feed.every_board(read_batches(spark, f"{base}/log")).sortWithinPartitions("stop_id").write.parquet(boards)
    return spark.read.parquet(boards)


# Newest kept element per stop and departure key, in board order.
FEED_TO_BOARDS_SQL = "WITH " + _ELEMENTS + """,
o AS (
  SELECT k.stop_id, polled_at, k.snapshot_id, position,
    json_extract_string(el, '$.agency.name') AS operator,
    json_extract_string(el, '$.route.designation') AS line,
    json_extract_string(el, '$.route.direction') AS destination,
    json_extract_string(el, '$.scheduled') AS scheduled,
    json_extract_string(el, '$.realtime') AS realtime,
    CASE WHEN json_type(el, '$.delay') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(el, '$.delay') AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(el, '$.delay') AS INTEGER) END AS delay_seconds
  FROM k JOIN snaps USING (snapshot_id) WHERE kept),
r AS (
  SELECT *, row_number() OVER (PARTITION BY stop_id, operator, line, destination, scheduled
                               ORDER BY polled_at DESC, snapshot_id DESC, position DESC) AS rn,
         count(*) OVER (PARTITION BY stop_id, operator, line, destination, scheduled) AS observations
  FROM o)
SELECT stop_id,
       row_number() OVER (PARTITION BY stop_id ORDER BY scheduled DESC NULLS LAST, operator NULLS FIRST,
                          line NULLS FIRST, destination NULLS FIRST) AS board_position,
       operator, line, destination, scheduled, realtime, delay_seconds, observations
FROM r WHERE rn = 1
"""
