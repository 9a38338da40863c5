"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema avoids inference passes over large folders,
keeps streaming sources valid (they require a schema) and fixes the column
types whatever files land later.
"""

from pyspark.sql import types as T

# The departure key: one departure is one (operator, line, destination,
# scheduled).  stop_id is deliberately not part of it.
KEY = ["operator", "line", "destination", "scheduled"]

# The seven fields of one observation, in message order.
OBSERVATION_FIELDS = [
    "operator",
    "line",
    "destination",
    "scheduled",
    "realtime",
    "delay_seconds",
    "stop_id",
]

OBSERVATION = T.StructType(
    [
        T.StructField("operator", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("scheduled", T.StringType()),
        T.StructField("realtime", T.StringType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("stop_id", T.StringType()),
    ]
)

DEPARTURE_LOG = T.StructType(
    [T.StructField("ingest_seq", T.LongType())]
    + list(OBSERVATION.fields)
    + [T.StructField("ingested_at", T.TimestampType())]
)

DEPARTURE_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BOARD_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

STOP_AREAS = T.StructType(
    [
        T.StructField("stop_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("area_type", T.StringType()),
        T.StructField("transport_modes", T.ArrayType(T.StringType())),
        T.StructField("search_rank", T.LongType()),
    ]
)

STOP_SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

POLLER_COMMANDS = T.StructType(
    [
        T.StructField("command_id", T.LongType()),
        T.StructField("manager_id", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)

TABLES = {
    "departure_log": DEPARTURE_LOG,
    "departure_messages": DEPARTURE_MESSAGES,
    "board_snapshots": BOARD_SNAPSHOTS,
    "stop_areas": STOP_AREAS,
    "stop_search_responses": STOP_SEARCH_RESPONSES,
    "poller_commands": POLLER_COMMANDS,
}
