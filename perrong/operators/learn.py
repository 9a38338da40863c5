"""Learning delays from the current state of departures.

Both models are hierarchies of grouped statistics fitted with aggregations
and applied with joins, so fitting and scoring are ordinary distributed
DataFrame jobs whose model tables hold one row per group.

* ``fit_delay_model`` learns the median final delay per (operator, line),
  per operator and overall; a prediction uses the most specific level
  with at least ``min_count`` (default 5) training examples (medians minimise the mean
  absolute error).
* ``fit_late_model`` learns the share of late departures along the chain
  overall -> operator -> (operator, line) -> (operator, line, hour of day),
  each level shrunk towards its parent with ``prior`` pseudo-examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perrong.functions.display import LOCAL_FORM
from perrong.operators.latest import latest_per_key
from perrong.schemas import KEY

EXAMPLE_KEY = ["stop_id", *KEY]
MEDIAN_LEVELS = [["operator", "line"], ["operator"], []]
RATE_LEVELS = [["operator"], ["operator", "line"], ["operator", "line", "hour"]]


def examples(log: DataFrame) -> DataFrame:
    """Final state of every (stop, departure) with a known delay and a local time.

    Adds ``day`` (the scheduled date text) and ``hour`` (scheduled hour).
    """
    rows = log.filter(F.col("stop_id").isNotNull()).select(
        *EXAMPLE_KEY, "ingest_seq", "delay_seconds"
    )
    latest = latest_per_key(rows, EXAMPLE_KEY)
    ok = F.col("delay_seconds").isNotNull() & F.col("scheduled").rlike(LOCAL_FORM)
    return latest.filter(ok).select(
        *EXAMPLE_KEY,
        "delay_seconds",
        F.substring("scheduled", 1, 10).alias("day"),
        F.substring("scheduled", 12, 2).cast("int").alias("hour"),
    )


def split(ex: DataFrame, split_date: str) -> tuple[DataFrame, DataFrame]:
    """Training examples (scheduled before ``split_date``) and test examples."""
    return ex.filter(F.col("day") < split_date), ex.filter(F.col("day") >= split_date)


def _match(keys: list[str], left: DataFrame, right: DataFrame) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"_{k}"])
    return cond


def _level_table(train: DataFrame, keys: list[str], stat: Column, name: str) -> DataFrame:
    grouped = train.groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
    return grouped.agg(stat.alias(name), F.count(F.lit(1)).alias(f"{name}_n"))


def fit_delay_model(train: DataFrame, accuracy: int = 10000) -> list[DataFrame]:
    """Median delay tables, most specific level first."""
    med = F.percentile_approx("delay_seconds", 0.5, accuracy).cast("double")
    return [
        _level_table(train, keys, med, f"m{i}") for i, keys in enumerate(MEDIAN_LEVELS)
    ]


def predict_delay(test: DataFrame, model: list[DataFrame], min_count: int = 5) -> DataFrame:
    """Add ``predicted_delay``: the most specific median backed by enough examples."""
    out = test
    choices = []
    for i, (keys, table) in enumerate(zip(MEDIAN_LEVELS, model)):
        if keys:
            out = out.join(table, _match(keys, out, table), "left").drop(*[f"_{k}" for k in keys])
        else:
            # The overall level is a single row.
            one = table.withColumn("_one", F.lit(1))
            out = out.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one", "left")
            out = out.drop("_one")
        choices.append(F.when(F.col(f"m{i}_n") >= int(min_count), F.col(f"m{i}")))
    choices.append(F.col(f"m{len(MEDIAN_LEVELS) - 1}"))
    return out.withColumn("predicted_delay", F.coalesce(*choices))


def fit_late_model(train: DataFrame) -> list[DataFrame]:
    """Late counts and example counts per level of the rate hierarchy."""
    late = F.count_if(F.col("delay_seconds") > 0).cast("double")
    tables = [_level_table(train, [], late, "r0")]
    tables += [_level_table(train, keys, late, f"r{i + 1}") for i, keys in enumerate(RATE_LEVELS)]
    return tables


def predict_late(test: DataFrame, model: list[DataFrame], prior: float = 20.0) -> DataFrame:
    """Add ``p_late``: the late share shrunk level by level towards its parent."""
    base = model[0].withColumn("_one", F.lit(1))
    out = test.withColumn("_one", F.lit(1)).join(F.broadcast(base), "_one", "left").drop("_one")
    p = F.coalesce(F.col("r0") / F.col("r0_n"), F.lit(0.5))
    for i, (keys, table) in enumerate(zip(RATE_LEVELS, model[1:])):
        name = f"r{i + 1}"
        out = out.join(table, _match(keys, out, table), "left").drop(*[f"_{k}" for k in keys])
        late = F.coalesce(F.col(name), F.lit(0.0))
        n = F.coalesce(F.col(f"{name}_n"), F.lit(0)).cast("double")
        p = (late + F.lit(float(prior)) * p) / (n + F.lit(float(prior)))
    return out.withColumn("p_late", p)
