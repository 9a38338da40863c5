"""The departures topic on Kafka.

The reader and writer use Spark's Kafka connector
(``org.apache.spark:spark-sql-kafka-0-10``), which must be on the classpath.
Messages have Kafka's columns (key, value, topic, partition, offset,
timestamp, timestampType), the same layout as the landed topic files, so
every topic job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    stream: bool = True,
) -> DataFrame:
    """The topic as a stream (default) or as one batch, from ``starting_offsets``."""
    reader = spark.readStream if stream else spark.read
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if stream and max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return r.load()


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish rows with ``key`` and ``value`` columns to the topic."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
