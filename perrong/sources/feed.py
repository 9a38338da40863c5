"""The remote departure feed and stop search service.

Polling is distributed: the stops (or search texts) are a DataFrame and each
task fetches its own rows with ``mapInPandas``, so a thousand monitored stops
are polled in parallel by the executors.  Only HTTP calls run in Python; all
parsing happens afterwards in Spark (see :mod:`perrong.operators.snapshots`
and :mod:`perrong.operators.searches`).

URLs come from templates with ``{stop_id}``, ``{query}`` and ``{key}``
fields.  The key is read from an environment variable named by the caller
and never stored in rows.  ``file://`` templates let the pollers run against
landed files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perrong.functions.tasks import fetcher
from perrong.functions.text import trim_space

FETCHED = T.StructType(
    [
        T.StructField("request", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def fetch_all(
    requests: DataFrame,
    template: str,
    field: str,
    key_env: str | None = None,
    timeout: float = 10.0,
    parallelism: int | None = None,
) -> DataFrame:
    """Fetch one URL per row of ``requests`` (column ``request``) in parallel tasks."""
    key = os.environ.get(key_env, "") if key_env else ""
    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.select(F.col("request").cast("string")).repartition(n, "request")
    return spread.mapInPandas(fetcher(template, field, key, float(timeout)), FETCHED)


def poll_boards(
    stops: DataFrame, template: str, key_env: str | None = None, timeout: float = 10.0
) -> DataFrame:
    """One board snapshot per stop in ``stops`` (column ``stop_id``).

    Output has the columns of landed snapshots: snapshot_id (a hash of stop
    and poll time), stop_id, polled_at, status and body.
    """
    got = fetch_all(
        stops.select(F.col("stop_id").alias("request")).distinct(), template, "stop_id", key_env, timeout
    )
    return got.select(
        F.abs(F.xxhash64("request", "fetched_at")).alias("snapshot_id"),
        F.col("request").alias("stop_id"),
        F.col("fetched_at").alias("polled_at"),
        "status",
        "body",
    )


def search_stops(
    queries: DataFrame, template: str, key_env: str | None = None, timeout: float = 10.0
) -> DataFrame:
    """Ask the search service for every query text (column ``query``).

    Texts are trimmed and those shorter than 2 characters are not sent.
    Output has the columns of recorded searches.
    """
    sent = queries.select(trim_space(F.col("query")).alias("request")).filter(
        F.length("request") >= 2
    ).distinct()
    got = fetch_all(sent, template, "query", key_env, timeout)
    return got.select(
        F.abs(F.xxhash64("request", "fetched_at")).alias("response_id"),
        F.col("request").alias("query"),
        F.col("fetched_at").alias("requested_at"),
        "status",
        "body",
    )
