"""Looking at the log: its first rows, a preview and a seeded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perrong.schemas import OBSERVATION_FIELDS


def log_head(log: DataFrame, n: int = 5000) -> DataFrame:
    """The ``n`` earliest stored rows (smallest ingest_seq), all fields.

    Planned as a top-k: every task keeps its ``n`` smallest rows and only
    those reach the final merge.
    """
    return log.orderBy(F.col("ingest_seq").asc()).limit(int(n)).select(
        "ingest_seq", *OBSERVATION_FIELDS
    )


def log_preview(log: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` stored rows numbered 1..n, six display columns."""
    first = log.orderBy(F.col("ingest_seq").asc()).limit(int(n))
    numbered = first.withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("ingest_seq").asc())).cast("int")
    )
    return numbered.select(
        "position", "operator", "line", "destination", "scheduled", "realtime", "delay_seconds"
    )


def log_sample(log: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A seeded Bernoulli sample: each row kept independently with ``fraction``.

    The draw is a hash of the seed and the row's ``ingest_seq``, so the same
    seed gives the same rows however the log is split into files, partitions
    or retried tasks.
    """
    if not 0.0 <= float(fraction) <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.col("ingest_seq"))
    # The low 53 bits of the hash as a uniform draw in [0, 1).
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return log.filter(u < F.lit(float(fraction)))
