"""Exact duplicates, with the most frequent texts handled apart.

A text that fills a large part of the corpus would send that part of the rows
to one task.  A frequent-items summary (Misra-Gries counters, merged across
tasks) names the candidates, an exact count verifies them, and the few verified
winners are broadcast, so their copies are settled where they lie.  All other
texts have few copies each and are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perrong.llm.simhash import lower_ascii
from perrong.session import saved


def exact_duplicates(docs: DataFrame, frequent: int = 1000, counters: int = 20000) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are equal when they are the same after lower-casing A-Z; the largest
    doc_id of a group stays.  At most ``frequent`` texts are broadcast; with
    ``counters`` counters a text that they miss holds at most one row in
    ``counters``.  A null text equals an empty one.  A row without a doc_id
    counts in group_size but is never the one kept, unless its group has no
    doc_id at all, where keep_id is null and no row is kept.
    """
    text = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    rows = saved(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256")), "exact_duplicates")
    top = rows.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {counters})").alias("top"))
    candidates = top.select(F.explode("top.item").alias("text_sha256"))
    winners = (
        rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    winners = saved(winners, "exact_duplicates")
    settled = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    shuffled = (
        rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
        .withColumn("keep_id", F.max("doc_id").over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return settled.unionByName(shuffled).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )


EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents),
g AS (SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY 1)
SELECT doc_id, keep_id, group_size, coalesce(doc_id = keep_id, false) AS kept, text_sha256
FROM t JOIN g USING (text_sha256)
"""
