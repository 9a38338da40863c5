"""Moving past service days out of the observation log into an archive kept by day."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from perrong.schemas import DEPARTURE_LOG, KEY
from perrong.sources.sinks import read_if_exists

#: What a finished run left: the log rows it knew, the folder of the live log and the one it archived to.
RUNS = StructType(
    [
        StructField("run", LongType()),
        StructField("last_seq", LongType()),
        StructField("live", StringType()),
        StructField("archived", StringType()),
    ]
)


def service_date(scheduled: Column) -> Column:
    """The day of a scheduled time as written; null for text of another form."""
    form = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
    return F.when(scheduled.rlike(form), F.substring(scheduled, 1, 10))


def archive_days(log: DataFrame, path: str, before: str) -> None:
    """Move the rows of service days before ``before`` to the archive at ``path``; the others become the live log.

    ``log`` is the log as it has grown: rows that an earlier run knew are taken
    from what that run left, by their ``ingest_seq``.  New tables are written
    beside the old ones, counted, and then published by one record, so readers
    see each row once at any time.  A run that finds nothing to move changes
    nothing.
    """
    spark = log.sparkSession
    runs = read_if_exists(spark, f"{path}/runs", RUNS)
    newest = runs.agg(F.max(F.struct(*RUNS.names)).alias("r")).first()["r"] if runs is not None else None
    rows = log.select(*DEPARTURE_LOG.names)
    if newest:
        rows = rows.filter(F.col("ingest_seq") > newest["last_seq"]).unionByName(live_log(spark, path))
    rows = rows.withColumn("service_date", service_date(F.col("scheduled")))
    past = F.coalesce(F.col("service_date") < before, F.lit(False))
    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(past).alias("past"), F.max("ingest_seq").alias("last")).first()
    if newest and not found["past"] and (found["last"] or 0) <= newest["last_seq"]:
        return
    number, live = (newest["run"] + 1 if newest else 0), f"{path}/live/{uuid.uuid4().hex}"
    archived = f"{path}/archive/{uuid.uuid4().hex}"
    # Spark balances the files of a day by size: busy days are split, quiet ones are not scattered.
    rows.filter(past).hint("rebalance", "service_date").write.partitionBy("service_date").parquet(archived)
    rows.filter(~past).drop("service_date").write.parquet(live)
    kept, moved = spark.read.schema(DEPARTURE_LOG).parquet(live).count(), _archived(spark, [archived]).count()
    if kept + moved != found["rows"] or moved != found["past"]:
        raise RuntimeError(f"{found['rows']} log rows became {moved} archived and {kept} live ones; nothing was published")
    last = max(found["last"] or 0, newest["last_seq"] if newest else 0)
    record = spark.createDataFrame([(number, last, live, archived)], RUNS)
    record.coalesce(1).write.mode("append").parquet(f"{path}/runs")


def _archived(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = StructType([*DEPARTURE_LOG.fields, StructField("service_date", StringType())])
    parts = [spark.read.schema(schema).parquet(f) for f in folders]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def live_log(spark: SparkSession, path: str) -> DataFrame:
    """The rows that no run has archived yet."""
    newest = spark.read.schema(RUNS).parquet(f"{path}/runs").agg(F.max_by("live", "run")).first()[0]
    return spark.read.schema(DEPARTURE_LOG).parquet(newest)


def archived_log(spark: SparkSession, path: str) -> DataFrame:
    """All archived rows with their ``service_date``, by which they are laid out."""
    return _archived(spark, [r["archived"] for r in spark.read.schema(RUNS).parquet(f"{path}/runs").collect()])


def manifest(archived: DataFrame) -> DataFrame:
    """Per archived day: its rows, departures, and the least and greatest arrival number."""
    departures = archived.groupBy("service_date", "stop_id", *KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingest_seq").alias("first"), F.max("ingest_seq").alias("last")
    )
    return departures.groupBy("service_date").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("departures"),
        F.min("first").alias("first_ingest_seq"),
        F.max("last").alias("last_ingest_seq"),
    )
