"""The departures topic: decoding, publishing, audits and quarantine.

Message tables use Kafka's column layout (key, value, topic, partition,
offset, timestamp, timestampType); a topic position is (topic, partition,
offset), and rows sharing a position are redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.functions.json import (
    decode_observation,
    encode_observation,
    is_json_object,
    message_text,
    object_keys,
    parse_variant,
)
from perrong.operators.sequence import running_max_before
from perrong.schemas import OBSERVATION_FIELDS
from perrong.session import saved

POSITION = ["topic", "partition", "offset"]

# Offsets per ordered bucket when walking a topic partition in offset order.
OFFSET_BUCKET = 100_000


def decode_messages(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per message row: its position, the columns to ``carry`` and the seven decoded fields."""
    rec = decode_observation(message_text(F.col("value")))
    return messages.select(
        *POSITION, *carry, *[rec.getField(c).alias(c) for c in OBSERVATION_FIELDS]
    )


def publish_messages(log: DataFrame, topic: str = "board_departures") -> DataFrame:
    """One unkeyed JSON message per log row, in Kafka's writer layout."""
    return log.select(
        "ingest_seq",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        encode_observation().alias("value"),
    )


def distinct_positions(messages: DataFrame, columns: list[str]) -> DataFrame:
    """One row per topic position (copies at a position are identical)."""
    return messages.select(*POSITION, *[c for c in columns if c not in POSITION]).distinct()


def field_discovery(messages: DataFrame) -> DataFrame:
    """Top-level field names of JSON-object messages and how many messages carry each."""
    keys = object_keys(message_text(F.col("value")))
    rows = messages.select(F.explode(F.array_distinct(keys)).alias("field_name"))
    return rows.groupBy("field_name").agg(F.count(F.lit(1)).alias("messages"))


def validation_report(messages: DataFrame) -> DataFrame:
    """Per topic position: ok, type_error or undecodable, and missing field count.

    A type error is an object whose delay_seconds key holds a non-null value
    that is not a JSON integer within 32 bits.
    """
    msgs = distinct_positions(messages, ["value"])
    text = message_text(F.col("value"))
    keys = object_keys(text)
    v = parse_variant(text)
    delay = F.try_variant_get(v, "$.delay_seconds", "variant")
    bad_delay = (
        delay.isNotNull()
        & ~F.is_variant_null(delay)
        & (
            (F.schema_of_variant(delay) != F.lit("BIGINT"))
            | F.try_variant_get(delay, "$", "int").isNull()
        )
    )
    missing = sum(
        (~F.array_contains(keys, F.lit(c))).cast("int") for c in OBSERVATION_FIELDS
    )
    outcome = (
        F.when(keys.isNull(), F.lit("undecodable"))
        .when(bad_delay, F.lit("type_error"))
        .otherwise(F.lit("ok"))
    )
    return msgs.select(
        *POSITION,
        outcome.alias("outcome"),
        F.when(keys.isNull(), F.lit(7)).otherwise(missing).cast("int").alias("missing_fields"),
    )


def duplicates(messages: DataFrame) -> DataFrame:
    """Topic positions delivered more than once, with their number of copies."""
    return (
        messages.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def partition_offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: offsets held, range, gaps and backward timestamps.

    A timestamp runs backwards when it is earlier than the greatest timestamp
    of any smaller offset.  The running maximum is computed per bucket of
    offsets and carried across buckets, so a large partition is not walked by
    one task.
    """
    msgs = distinct_positions(messages, ["timestamp"])
    walked = running_max_before(
        msgs,
        ["topic", "partition"],
        "offset",
        "timestamp",
        F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)),
        "max_before",
    )
    return walked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.count_if(F.col("timestamp") < F.col("max_before")).alias("backward_timestamps"),
    )


def reconciliation(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Per distinct observation: its number of messages and of log rows.

    Copies of a message count once.  Observations are equal when all seven
    fields are, null equal to null.
    """
    sent = decode_messages(distinct_positions(messages, ["value"])).select(
        *OBSERVATION_FIELDS, F.lit(1).alias("message"), F.lit(0).alias("row")
    )
    kept = log.select(*OBSERVATION_FIELDS, F.lit(0).alias("message"), F.lit(1).alias("row"))
    return sent.unionByName(kept).groupBy(*OBSERVATION_FIELDS).agg(
        F.sum("message").alias("messages"), F.sum("row").alias("stored")
    )


def missing_observations(counts: DataFrame, step: int = 1000) -> DataFrame:
    """The observations of :func:`reconciliation` that the log lacks, each as often as it is missing."""
    missing = counts.withColumn("missing", F.col("messages") - F.col("stored")).filter("missing > 0")
    # In two steps, so that no row carries a long list.
    blocks = missing.withColumn("start", F.explode(F.expr(f"sequence(1, missing, {step})")))
    return blocks.withColumn("copy", F.explode(F.expr(f"sequence(start, least(missing, start + {step - 1}))"))).select(
        *OBSERVATION_FIELDS
    )


def reconciled_stops(counts: DataFrame) -> DataFrame:
    """Per stop: messages, log rows, and how many of them the other side lacks."""
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return counts.groupBy("stop_id").agg(
        F.sum("messages").alias("messages"),
        F.sum("stored").alias("stored"),
        more("messages", "stored").alias("missing"),
        more("stored", "messages").alias("surplus"),
    )


def split_decodable(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct positions into decodable rows and undecodable raw messages.

    Positions are deduplicated and judged once and written with the verdict,
    so every position lands in exactly one of the two.
    """
    ok = F.coalesce(is_json_object(message_text(F.col("value"))), F.lit(False))
    msgs = distinct_positions(messages, ["value", "timestamp"]).withColumn("ok", ok)
    msgs = saved(msgs, "judged_messages")
    bad = msgs.filter(~F.col("ok")).select(*POSITION, "value", "timestamp")
    return decode_messages(msgs.filter("ok")), bad

