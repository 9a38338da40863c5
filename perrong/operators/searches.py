"""Recorded stop searches: result rows, truncation loss and query popularity.

A recorded answer is usable when its status is 200 and its body is a JSON
object; its groups are the elements of ``body.stop_groups`` in service rank
order.  The search takes the first 20 groups and then keeps the accepted
area types, which can lose accepted stops ranked below 20.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perrong.functions.json import parse_variant, variant_array, variant_is_object, variant_text
from perrong.functions.text import fold
from perrong.operators.catalogue import ACCEPTED_AREA_TYPES, SEARCH_CUT


def _accepted(g: Column) -> Column:
    return F.coalesce(
        variant_is_object(g)
        & variant_text(g, "$.area_type").isin(ACCEPTED_AREA_TYPES),
        F.lit(False),
    )


def answered(responses: DataFrame) -> DataFrame:
    """Responses with status 200 and a JSON-object body, with their ``groups`` array."""
    v = parse_variant(F.col("body"))
    ok = (F.col("status") == 200) & F.coalesce(variant_is_object(v), F.lit(False))
    return responses.filter(ok).withColumn(
        "groups", F.coalesce(variant_array(v, "$.stop_groups"), F.array().cast("array<variant>"))
    )


def recorded_results(responses: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Result rows of recorded answers: first 20 groups, accepted area types only.

    ``carry`` names extra response columns to keep on every row.
    """
    carry = list(carry or [])
    rows = answered(responses).select(
        "response_id",
        *carry,
        F.posexplode(F.slice("groups", 1, SEARCH_CUT)).alias("position", "g"),
    )
    g = F.col("g")
    kept = rows.filter(_accepted(g))
    return kept.select(
        "response_id",
        *carry,
        F.col("position").cast("int").alias("position"),
        variant_text(g, "$.id").alias("stop_id"),
        variant_text(g, "$.name").alias("name"),
        variant_text(g, "$.area_type").alias("area_type"),
        F.coalesce(
            F.try_variant_get(g, "$.transport_modes", "array<string>"),
            F.array().cast("array<string>"),
        ).alias("transport_modes"),
    )


def truncation_loss(responses: DataFrame) -> DataFrame:
    """Per usable answer: groups returned, accepted results kept, accepted overall."""
    a = answered(responses)
    return a.select(
        "response_id",
        "query",
        F.size("groups").cast("long").alias("groups_returned"),
        F.size(F.filter(F.slice("groups", 1, SEARCH_CUT), _accepted)).cast("long").alias("results"),
        F.size(F.filter("groups", _accepted)).cast("long").alias("qualifying"),
    )


def query_popularity(responses: DataFrame) -> DataFrame:
    """Per folded query text (2+ characters): searches, failures and stops found."""
    v = parse_variant(F.col("body"))
    ok = F.coalesce((F.col("status") == 200) & variant_is_object(v), F.lit(False))
    groups = F.coalesce(variant_array(v, "$.stop_groups"), F.array().cast("array<variant>"))
    found = F.when(ok, F.size(F.filter(F.slice(groups, 1, SEARCH_CUT), _accepted))).otherwise(0)
    rows = responses.select(fold(F.col("query")).alias("query_text"), ok.alias("ok"), found.alias("found"))
    rows = rows.filter(F.length("query_text") >= 2)
    return rows.groupBy("query_text").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.sum("found").cast("long").alias("stops_found"),
    )
