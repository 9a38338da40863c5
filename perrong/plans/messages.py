"""Jobs over the departures topic stored in Kafka's column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perrong.operators import messages as ops
from perrong.session import run_dir, saved
from perrong.sources.tables import read_table
from perrong.sources.topic import write_topic


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departure_messages")


def message_backfill(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Decode the whole topic in one batch and append it to a log table.

    Every message row, copies included, becomes one log row.  Returns the
    log table as written (``log_path``, by default a new folder under the
    shared checkpoint folder).
    """
    target = log_path or f"{run_dir(spark, 'message_backfill')}/log"
    rows = ops.decode_messages(_messages(spark, root))
    rows.sortWithinPartitions("stop_id").write.mode("append").parquet(target)
    return spark.read.parquet(target)


def message_publish(
    spark: SparkSession,
    root: str,
    topic: str = "board_departures",
    out_path: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Encode every log row as one unkeyed JSON message and publish it.

    With ``bootstrap_servers`` the messages go to Kafka (the Kafka connector
    must be on the classpath); otherwise they are written as files in the
    topic's column layout.  Returns the published messages.
    """
    msgs = ops.publish_messages(read_table(spark, root, "departure_log"), topic)
    if bootstrap_servers:
        write_topic(msgs, bootstrap_servers, topic)
        return msgs
    target = out_path or f"{run_dir(spark, 'message_publish')}/topic"
    msgs.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def message_field_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Top-level field names of the messages and how many messages carry each."""
    return ops.field_discovery(_messages(spark, root))


def message_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic position: decodable, type error or undecodable; missing fields."""
    return ops.validation_report(_messages(spark, root))


def message_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Topic positions delivered more than once."""
    return ops.duplicates(_messages(spark, root))


def partition_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Offsets, gaps and backward timestamps per topic partition."""
    return ops.partition_offset_audit(_messages(spark, root))


def message_quarantine(
    spark: SparkSession,
    root: str,
    log_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Ingest the topic, routing undecodable messages raw to a quarantine table.

    Each distinct topic position lands in exactly one of the two tables.
    Returns the quarantine table.
    """
    base = run_dir(spark, "message_quarantine")
    good, bad = ops.split_decodable(_messages(spark, root))
    good.sortWithinPartitions("stop_id").write.mode("append").parquet(log_path or f"{base}/log")
    target = quarantine_path or f"{base}/quarantine"
    bad.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def topic_log_reconciliation(spark: SparkSession, root: str, missing_path: str | None = None) -> DataFrame:
    """Compare the topic with the log, stop by stop, and write the observations that never reached the log."""
    messages, log = (read_table(spark, root, t) for t in ("departure_messages", "departure_log"))
    counts = saved(ops.reconciliation(messages, log), "topic_log_reconciliation")
    target = missing_path or f"{run_dir(spark, 'topic_log_reconciliation')}/missing"
    ops.missing_observations(counts).write.parquet(target)
    return ops.reconciled_stops(counts)


# Every message row decoded with the seven-field rules.
MESSAGE_BACKFILL_SQL = r"""
WITH m AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
              ELSE decode(value) END AS t
  FROM departure_messages),
o AS (
  SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_obj FROM m)
SELECT topic, "partition", "offset",
  CASE WHEN is_obj THEN json_extract_string(t, '$.operator') END AS operator,
  CASE WHEN is_obj THEN json_extract_string(t, '$.line') END AS line,
  CASE WHEN is_obj THEN json_extract_string(t, '$.destination') END AS destination,
  CASE WHEN is_obj THEN json_extract_string(t, '$.scheduled') END AS scheduled,
  CASE WHEN is_obj THEN json_extract_string(t, '$.realtime') END AS realtime,
  CASE WHEN is_obj AND json_type(t, '$.delay_seconds') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract(t, '$.delay_seconds') AS BIGINT)
            BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract(t, '$.delay_seconds') AS INTEGER) END AS delay_seconds,
  CASE WHEN is_obj THEN json_extract_string(t, '$.stop_id') END AS stop_id
FROM o
"""

# Decoded messages, one row per distinct topic position.
MESSAGE_DEDUP_SQL = MESSAGE_BACKFILL_SQL.replace(
    "FROM departure_messages),",
    "FROM (SELECT DISTINCT topic, \"partition\", \"offset\", value FROM departure_messages)),",
)

# Field names of JSON-object messages with message counts.
MESSAGE_FIELD_DISCOVERY_SQL = r"""
WITH m AS (
  SELECT CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
              ELSE decode(value) END AS t
  FROM departure_messages),
o AS (SELECT t FROM m WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END)
SELECT k AS field_name, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT unnest(list_distinct(json_keys(t))) AS k FROM o)
GROUP BY k
"""

# Topic positions with more than one row.
MESSAGE_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", CAST(count(*) AS BIGINT) AS copies
FROM departure_messages GROUP BY ALL HAVING count(*) > 1
"""

# Offsets, gaps and backward timestamps per topic partition.
PARTITION_OFFSET_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM departure_messages),
w AS (
  SELECT *, max("timestamp") OVER (
      PARTITION BY topic, "partition" ORDER BY "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM d)
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing_offsets,
       CAST(count(*) FILTER (WHERE "timestamp" < before) AS BIGINT) AS backward_timestamps
FROM w GROUP BY topic, "partition"
"""

# Undecodable messages, one per topic position.
MESSAGE_QUARANTINE_SQL = r"""
WITH d AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp"
           FROM departure_messages),
m AS (
  SELECT *, CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
                 ELSE decode(value) END AS t
  FROM d)
SELECT topic, "partition", "offset", value, "timestamp" FROM m
WHERE NOT CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
"""

# Outcome and missing field count per topic position.
MESSAGE_VALIDATION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", value FROM departure_messages),
m AS (
  SELECT *, CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
                 ELSE decode(value) END AS t
  FROM d),
o AS (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_obj
      FROM m)
SELECT topic, "partition", "offset",
  CASE WHEN NOT is_obj THEN 'undecodable'
       WHEN json_exists(t, '$.delay_seconds') AND json_type(t, '$.delay_seconds') <> 'NULL'
            AND NOT (json_type(t, '$.delay_seconds') IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract(t, '$.delay_seconds') AS BIGINT)
                         BETWEEN -2147483648 AND 2147483647)
         THEN 'type_error'
       ELSE 'ok' END AS outcome,
  CAST(CASE WHEN NOT is_obj THEN 7 ELSE
    (CASE WHEN json_exists(t, '$.operator') THEN 0 ELSE 1 END)
    + (CASE WHEN json_exists(t, '$.line') THEN 0 ELSE 1 END)
    + (CASE WHEN json_exists(t, '$.destination') THEN 0 ELSE 1 END)
    + (CASE WHEN json_exists(t, '$.scheduled') THEN 0 ELSE 1 END)
    + (CASE WHEN json_exists(t, '$.realtime') THEN 0 ELSE 1 END)
    + (CASE WHEN json_exists(t, '$.delay_seconds') THEN 0 ELSE 1 END)
    + (CASE WHEN json_exists(t, '$.stop_id') THEN 0 ELSE 1 END) END AS INTEGER) AS missing_fields
FROM o
"""
