"""From raw documents to an encoded training mix.

Each stage takes what the one before kept: low-quality texts go, repeated
passages are cut, one document of each near-duplicate group stays, sources are
mixed to their target weights, and the mix is encoded into vocabulary pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perrong.llm import line_dedup, mixing, near_dedup, pieces, quality
from perrong.llm.queries import documents
from perrong.session import saved
from perrong.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier does not reject."""
    labels = spark.read.schema("doc_id long, quality int").parquet(table_path(sf_dir, "labels"))
    return quality.good_documents(docs, labels)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go."""
    cut = line_dedup.without_repeated_lines(docs, removed_as="_lines_cut")
    kept = cut.filter((F.col("_lines_cut") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return near_dedup.one_of_each_group(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of source weights 1, 2, 3 takes it."""
    return mixing.mixed_documents(docs, copy="copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as vocabulary pieces, each copy of a document segmented in its own way."""
    return pieces.encode_documents(docs, copy="copy")


STAGES = [
    ("quality", keep_good_texts),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next reads it."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
