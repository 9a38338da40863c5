"""Maintenance jobs: compacting the log and merging a current-departure table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perrong.operators import archive, departure_table
from perrong.operators import maintenance as ops
from perrong.session import run_dir
from perrong.sources.tables import read_table


def log_compaction(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the compacted log as a new table and return it.

    The original log is only read.
    """
    target = out_path or f"{run_dir(spark, 'log_compaction')}/compacted"
    compacted = ops.compact(read_table(spark, root, "departure_log"))
    compacted.sortWithinPartitions("stop_id").write.parquet(target)
    return spark.read.parquet(target)


def departure_state_merge(
    spark: SparkSession, root: str, cut: int | None = None, state_path: str | None = None
) -> DataFrame:
    """Build a state table from the log up to ``cut``, then upsert the rest.

    ``cut`` defaults to the median ingest_seq.  Every version of the state is
    a new folder (``v0`` the initial state, ``v1`` after the merge), so a
    reader never sees a half-written table; merging the same rows into
    ``v1`` again would write an identical table.
    """
    base = state_path or f"{run_dir(spark, 'departure_state_merge')}/state"
    log = read_table(spark, root, "departure_log")
    if cut is None:
        cut = ops.median_seq(log).first()["cut"] or 0
    # A plain number, so that both filters reach the scan.
    before = log.filter(F.col("ingest_seq") <= int(cut))
    after = log.filter(F.col("ingest_seq") > int(cut))
    ops.initial_state(before).sortWithinPartitions("stop_id").write.parquet(f"{base}/v0")
    state = spark.read.parquet(f"{base}/v0")
    ops.merge_state(state, after).sortWithinPartitions("stop_id").write.parquet(f"{base}/v1")
    return spark.read.parquet(f"{base}/v1")


def log_day_archive(
    spark: SparkSession, root: str, before: str = "2026-03-09", archive_path: str | None = None
) -> DataFrame:
    """Archive the service days before a date and return the archive's manifest.

    ``archive_path`` keeps the archive and the live log from run to run.
    """
    path = archive_path or run_dir(spark, "log_day_archive")
    archive.archive_days(read_table(spark, root, "departure_log"), path, before)
    target = f"{run_dir(spark, 'log_day_archive')}/manifest"
    archive.manifest(archive.archived_log(spark, path)).write.parquet(target)
    return spark.read.parquet(target)


def departure_table_build(
    spark: SparkSession, root: str, feed_tz: str = "Europe/Stockholm", earlier_path: str | None = None
) -> DataFrame:
    """Write a table of departures for analysis, and the log rows it can't place, and return it with stop names.

    ``earlier_path`` names a departure table of earlier log rows to merge with.
    """
    base, log = run_dir(spark, "departure_table_build"), read_table(spark, root, "departure_log")
    table = departure_table.departure_table(log, feed_tz)
    if earlier_path:
        table = departure_table.merged_departures(spark.read.parquet(earlier_path), table)
    table.write.parquet(f"{base}/departures")
    departure_table.unplaced_rows(log, feed_tz).write.parquet(f"{base}/unplaced")
    return departure_table.with_stop_names(
        spark.read.parquet(f"{base}/departures"), read_table(spark, root, "stop_areas")
    )


# Rows, departures and arrival numbers per service day before 9 March 2026.
LOG_DAY_ARCHIVE_SQL = """
WITH d AS (
  SELECT left(scheduled, 10) AS service_date, stop_id, operator, line, destination, scheduled, ingest_seq
  FROM departure_log
  WHERE regexp_full_match(scheduled,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
    AND left(scheduled, 10) < '2026-03-09')
SELECT service_date, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS departures,
       min(first) AS first_ingest_seq, max(last) AS last_ingest_seq
FROM (SELECT service_date, count(*) AS n, min(ingest_seq) AS first, max(ingest_seq) AS last
      FROM d GROUP BY service_date, stop_id, operator, line, destination, scheduled)
GROUP BY service_date
"""

# Newest row and count per stop and departure key.
LOG_COMPACTION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER w AS rn,
         count(*) OVER (PARTITION BY stop_id, operator, line, destination, scheduled) AS n
  FROM departure_log
  WINDOW w AS (PARTITION BY stop_id, operator, line, destination, scheduled
               ORDER BY ingest_seq DESC))
SELECT ingest_seq, operator, line, destination, scheduled, realtime, delay_seconds, stop_id,
       ingested_at, CAST(n AS BIGINT) AS observations
FROM r WHERE rn = 1
"""

# Final merged state: newest row per stop and departure key.
DEPARTURE_STATE_MERGE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
      PARTITION BY stop_id, operator, line, destination, scheduled
      ORDER BY ingest_seq DESC) AS rn
  FROM departure_log)
SELECT stop_id, operator, line, destination, scheduled, realtime, delay_seconds, ingest_seq
FROM r WHERE rn = 1
"""
