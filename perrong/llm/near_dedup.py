"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.llm.simhash import as_hex, fingerprints, lower_ascii, near_pairs
from perrong.operators.components import connected_components
from perrong.session import saved


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, blocks: int = 7
) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of documents that say nearly the same.

    Documents link when their fingerprints (of ``shingle``-word terms, A-Z in
    lower case) differ in at most ``max_bits`` bits; a group is everything
    reachable over links, named by its smallest doc_id.

    Copies share a fingerprint, so links are sought between distinct
    fingerprints, each standing for its smallest doc_id.  The bits are cut
    into ``blocks`` blocks of which close fingerprints share all but
    ``max_bits``; candidates meet on the shared blocks and are verified there.
    The result does not depend on ``blocks``, only the work does: 7 blocks compare
    27 bits at least and suit up to a hundred million distinct fingerprints; with
    10 blocks it is 38 bits, for many billions, in 210 tables instead of 35.

    A null or blank text has fingerprint zero and links like any other.
    Repeated rows of one doc_id count as one document; rows without a doc_id
    are left out.
    """
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("text")).filter("doc_id is not null")
    prints = saved(fingerprints(texts, ["doc_id"], "text", shingle), "near_duplicates")
    first = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "near_duplicates")
    pairs = near_pairs(first.select("fingerprint"), max_bits, blocks)
    of = lambda end: first.select(F.col("fingerprint").alias(end), F.col("first_doc").alias(f"doc_{end}"))
    links = pairs.join(of("a"), "a").join(of("b"), "b").select("doc_a", "doc_b")
    groups = connected_components(saved(links, "near_duplicates"))
    named = first.join(groups, first["first_doc"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_doc").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of every group the smallest doc_id stays.

    Rows without a doc_id cannot be named in a group and stay.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    gone = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
