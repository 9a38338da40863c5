"""A stop catalogue gathered from the answers of stop searches.

Every answer shows some fields of some stops.  The catalogue keeps the newest
value of each field with the place it was seen at, so two catalogues merge into
the one that all their answers together would give.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.functions.json import variant_array, variant_string
from perrong.operators.searches import answered

FIELDS = ["name", "area_type", "transport_modes"]
#: Of two sightings, the one with the greater values is newer.
SEEN_AT = ["requested_at", "response_id", "position"]


def sightings(responses: DataFrame) -> DataFrame:
    """One row per stop group with a text id in a usable answer; fields of another type are null."""
    groups = answered(responses).select("response_id", "requested_at", F.posexplode("groups").alias("position", "g"))
    g = F.col("g")
    modes = variant_array(g, "$.transport_modes")
    are_text = F.forall(modes, lambda m: F.coalesce(F.schema_of_variant(m) == "STRING", F.lit(False)))
    rows = groups.select(
        variant_string(g, "$.id").alias("stop_id"),
        *SEEN_AT,
        variant_string(g, "$.name").alias("name"),
        variant_string(g, "$.area_type").alias("area_type"),
        F.when(are_text, modes.cast("array<string>")).alias("transport_modes"),
    )
    return rows.filter(F.col("stop_id").isNotNull())


def catalogue_of(responses: DataFrame) -> DataFrame:
    """One row per stop: each field's newest value and where it was seen, answers, first and last time seen.

    Repeated rows of one answer count once.
    """
    seen = F.struct(*SEEN_AT)
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(seen.alias("at"), c))).alias(c) for c in FIELDS]
    times = [F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen")]
    per_answer = sightings(responses).groupBy("stop_id", "response_id").agg(*newest, *times)
    return _combined(per_answer.withColumn("answers", F.lit(1).cast("long")).drop("response_id"))


def merged_catalogues(*catalogues: DataFrame) -> DataFrame:
    """The catalogue of all answers behind ``catalogues``; no answer may be behind two of them."""
    return _combined(reduce(DataFrame.unionByName, catalogues))


def _combined(parts: DataFrame) -> DataFrame:
    return parts.groupBy("stop_id").agg(
        *[F.max(c).alias(c) for c in FIELDS],
        F.sum("answers").alias("answers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def catalogue_values(catalogue: DataFrame) -> DataFrame:
    """The catalogue without the places its values were seen at."""
    values = [F.col(f"{c}.{c}").alias(c) for c in FIELDS]
    return catalogue.select("stop_id", *values, "answers", "first_seen", "last_seen")
