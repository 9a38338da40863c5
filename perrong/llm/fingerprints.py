"""Document fingerprints that tell how alike two texts are, and who is near whom.

Terms are pairs of neighbouring words, each voting with its length: long pairs
are rare and say more than "of the".  The share of equal bits estimates the
cosine between the weighted term counts of two texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perrong.llm.simhash import bit_distance, fingerprints, near_pairs

TERM_WORDS = 2


def document_fingerprints(docs: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """(``key``, fingerprint) for each distinct key; equal texts get equal fingerprints.

    Null and blank texts get fingerprint 0.
    """
    return fingerprints(docs, key, text, TERM_WORDS, weighted=True)


def likeness(a: Column, b: Column) -> Column:
    """How alike the texts behind two fingerprints are: 0 (unrelated) to 1 (equal)."""
    cosine = F.cos(bit_distance(a, b) * F.lit(math.pi / 64))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), cosine))


def near_counts(prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(fingerprint, near): rows of ``prints`` within ``radius`` bits of each distinct fingerprint.

    Every row with the fingerprint itself counts.  Equal fingerprints are
    counted first, so a group of copies enters the search as one.
    """
    distinct = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("rows"))
    pairs = near_pairs(distinct.select("fingerprint"), radius, blocks)
    ends = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    beside = (
        ends.join(distinct, ends["b"] == distinct["fingerprint"])
        .groupBy("a")
        .agg(F.sum("rows").alias("beside"))
    )
    return distinct.join(beside, distinct["fingerprint"] == beside["a"], "left").select(
        "fingerprint", (F.col("rows") + F.coalesce("beside", F.lit(0))).alias("near")
    )
