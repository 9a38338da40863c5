"""Writing job results as tables under a folder the cluster shares.

Appends are made idempotent by the rows' natural key: rows whose key is
already in the target are not written again, so re-running a job on the same
input adds nothing.  Nothing here deletes or overwrites existing files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from perrong.operators.ordering import numbered


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def append_arrivals(
    rows: DataFrame, path: str, key: list[str], order: list[str], sort_by: list[str] | None = None
) -> None:
    """Append the rows whose ``key`` is not yet in the log at ``path``, numbered as they arrive.

    ``ingest_seq`` continues after the log's greatest number and follows
    ``order``, so a later append always holds larger numbers.  One append at a
    time may run.  ``sort_by`` orders each written file, so Parquet row-group
    statistics let later filters on those columns skip most of the file.
    """
    schema = StructType([*rows.schema.fields, StructField("ingest_seq", LongType())])
    existing, last = read_if_exists(rows.sparkSession, path, schema), 0
    if existing is not None:
        rows = rows.join(existing.select(*key), key, "left_anti")
        last = existing.agg(F.max("ingest_seq")).first()[0] or 0
    new = numbered(rows, [F.col(c) for c in order], "ingest_seq")
    new = new.withColumn("ingest_seq", F.col("ingest_seq").cast("long") + last)
    if sort_by:
        new = new.sortWithinPartitions(*sort_by)
    new.write.mode("append").parquet(path)


#: What is known of every finished batch: the folder of its rows, the greatest number
#: given so far, and the folder with the topic positions stored so far.
BATCHES = StructType(
    [
        StructField("batch", LongType()),
        StructField("rows", StringType()),
        StructField("last", LongType()),
        StructField("positions", StringType()),
    ]
)

#: Offsets whose ranges are kept apart, so that they can be looked up by bucket.
OFFSET_BUCKET = 1_000_000


def _newest_batch(spark: SparkSession, path: str) -> Row | None:
    done = read_if_exists(spark, f"{path}/batches", BATCHES)
    return done.agg(F.max(F.struct(*BATCHES.names)).alias("newest")).first()["newest"] if done is not None else None


def _record(spark: SparkSession, path: str, *batch) -> None:
    spark.createDataFrame([batch], BATCHES).coalesce(1).write.mode("append").parquet(f"{path}/batches")


def append_batch(rows: DataFrame, path: str, batch: int, order: list[str], number: str = "ingest_seq") -> None:
    """Append a micro-batch to the log of batches at ``path``, numbered on from the last one by ``order``.

    ``batch`` rises from batch to batch of the one query that writes the log.  A
    record of finished batches tells where numbers go on, so no old row is read.
    A batch counts from the moment it is recorded: one that runs again after
    that adds nothing, and what an interrupted one left behind is never read.
    """
    spark = rows.sparkSession
    newest = _newest_batch(spark, path)
    if newest and newest["batch"] >= batch:
        return
    folder = f"{path}/rows/{uuid.uuid4().hex}"
    last = _write_numbered(rows, folder, order, number, newest["last"] if newest else 0)
    _record(spark, path, batch, folder, last, None)


def _write_numbered(rows: DataFrame, folder: str, order: list[str], number: str, last: int) -> int:
    """Write ``rows`` to ``folder``, numbered on from ``last`` by ``order``; the greatest number given so far."""
    new = numbered(rows, [F.col(c) for c in order], number)
    new.withColumn(number, F.col(number).cast("long") + last).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder).agg(F.max(number)).first()[0] or last


def append_new_positions(messages: DataFrame, path: str, batch: int) -> None:
    """Append a micro-batch of topic rows like :func:`append_batch`, each topic position only once.

    Positions stored so far are kept as ranges of offsets, cut every
    ``OFFSET_BUCKET`` offsets: a topic without gaps needs one range for a million
    messages, however long it runs.
    """
    spark, within = messages.sparkSession, ["topic", "partition"]
    newest = _newest_batch(spark, path)
    if newest and newest["batch"] >= batch:
        return
    known = spark.read.parquet(newest["positions"]) if newest else None
    folder = f"{path}/rows/{uuid.uuid4().hex}"
    _unseen(messages, known, within, "offset").write.parquet(folder)
    positions = _write_ranges(spark.read.parquet(folder), known, within, "offset", path)
    _record(spark, path, batch, folder, 0, positions)


def append_made(
    rows: DataFrame, path: str, batch: int, made: Callable[[DataFrame], DataFrame], by: str, order: list[str],
    number: str = "ingest_seq",
) -> None:
    """Append what ``made`` makes of a micro-batch like :func:`append_batch`, each value of ``by`` only once.

    ``by`` numbers the rows that come in.  A number that comes again, in this
    batch or a later one, adds nothing; those seen so far are kept as ranges, as
    for topic positions.  Of the rows without a number one in each batch counts.
    """
    spark = rows.sparkSession
    newest = _newest_batch(spark, path)
    if newest and newest["batch"] >= batch:
        return
    known = spark.read.parquet(newest["positions"]) if newest else None
    folder = f"{path}/rows/{uuid.uuid4().hex}"
    last = _write_numbered(made(_unseen(rows, known, [], by)), folder, order, number, newest["last"] if newest else 0)
    _record(spark, path, batch, folder, last, _write_ranges(rows, known, [], by, path))


def _unseen(rows: DataFrame, known: DataFrame | None, within: list[str], at: str) -> DataFrame:
    """One row for each value of ``within`` and ``at`` that lies in no ``known`` range."""
    rows = rows.dropDuplicates([*within, at])
    if known is None:
        return rows
    on = [rows[c].eqNullSafe(known[c]) for c in within]
    on.append(F.floor(rows[at] / OFFSET_BUCKET) == known["bucket"])
    return rows.join(known, [*on, rows[at].between(known["first"], known["last"])], "left_anti")


def _write_ranges(rows: DataFrame, known: DataFrame | None, within: list[str], at: str, path: str) -> str:
    """The new folder with the ``known`` ranges and the values of ``at`` in ``rows``."""
    new = rows.filter(F.col(at).isNotNull()).select(
        *within, F.floor(F.col(at) / OFFSET_BUCKET).alias("bucket"), F.col(at).alias("first"), F.col(at).alias("last")
    )
    folder = f"{path}/positions/{uuid.uuid4().hex}"
    merged_ranges(new.unionByName(known) if known is not None else new, within).write.parquet(folder)
    return folder


def merged_ranges(ranges: DataFrame, within: list[str]) -> DataFrame:
    """Ranges (first to last) that touch or overlap within a bucket, as one."""
    group = [*within, "bucket"]
    bucket = Window.partitionBy(*group).orderBy("first", "last")
    before = F.max("last").over(bucket.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int")
    runs = ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(bucket.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy(*group, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.drop("run")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the finished batches at ``path``."""
    return spark.read.parquet(*[r["rows"] for r in spark.read.schema(BATCHES).parquet(f"{path}/batches").collect()])
