"""Learning jobs: forecast final delays and the chance of running late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perrong.operators import learn as ops
from perrong.session import saved
from perrong.sources.tables import read_table

SPLIT_DATE = "2026-03-12"


def delay_forecast(spark: SparkSession, root: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Fit on departures scheduled before ``split_date``; forecast the rest."""
    ex = saved(ops.examples(read_table(spark, root, "departure_log")), "delay_examples")
    train, test = ops.split(ex, split_date)
    scored = ops.predict_delay(test, ops.fit_delay_model(train))
    return scored.select(*ops.EXAMPLE_KEY, F.col("predicted_delay").cast("double"))


def late_departure_classifier(
    spark: SparkSession, root: str, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Fit late shares before ``split_date``; score the probability of late after."""
    ex = saved(ops.examples(read_table(spark, root, "departure_log")), "delay_examples")
    train, test = ops.split(ex, split_date)
    scored = ops.predict_late(test, ops.fit_late_model(train))
    return scored.select(*ops.EXAMPLE_KEY, F.col("p_late").cast("double"))
