"""Log maintenance: compaction and a merged current-departure table.

Tables are written as new folders and never modified in place, so a reader
always sees a complete version and the original log stays untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.operators.latest import latest_per_key
from perrong.schemas import KEY

STATE_KEY = ["stop_id", *KEY]
STATE_COLUMNS = [*STATE_KEY, "realtime", "delay_seconds", "ingest_seq"]
COMPACTED_COLUMNS = [
    "ingest_seq",
    "operator",
    "line",
    "destination",
    "scheduled",
    "realtime",
    "delay_seconds",
    "stop_id",
    "ingested_at",
    "observations",
]


def compact(log: DataFrame) -> DataFrame:
    """Newest row of every (stop, departure) key with its observation count.

    Boards and summaries computed from these rows -- each standing for
    ``observations`` log rows -- equal those computed from the log.
    """
    rows = log.select(*COMPACTED_COLUMNS[:-1])
    return latest_per_key(rows, STATE_KEY, count_as="observations").select(*COMPACTED_COLUMNS)


def initial_state(log: DataFrame) -> DataFrame:
    """Current-departure state built from log rows: the newest row per key."""
    return latest_per_key(log.select(*STATE_COLUMNS), STATE_KEY).select(*STATE_COLUMNS)


def merge_state(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert log rows into a state table: the greater ingest_seq wins per key.

    New keys are inserted.  Merging the same rows again gives the same table,
    since a row never beats itself.
    """
    both = state.select(*STATE_COLUMNS).unionByName(rows.select(*STATE_COLUMNS))
    return latest_per_key(both, STATE_KEY).select(*STATE_COLUMNS)


def median_seq(log: DataFrame) -> DataFrame:
    """One row with the (approximate) median ingest_seq, the default merge cut."""
    return log.agg(F.percentile_approx("ingest_seq", 0.5, 10000).alias("cut"))
