"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perrong.llm import (
    exact_dedup,
    html_text,
    language,
    line_dedup,
    mixing,
    near_dedup,
    phrases,
    pieces,
    quality,
    sharding,
    substring_dedup,
    token_alignment,
)
from perrong.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.read.schema(schema).parquet(table_path(root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    mixed = mixing.mixed_sizes(documents(spark, root))
    taken = F.col("copies") * F.col("size")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    return near_dedup.near_duplicates(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one had."""
    return line_dedup.without_repeated_lines(documents(spark, root))


def _fold(folds: int) -> Column:
    """A fixed fold number of each document, for holding documents out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; those of fold 1 of 3 are never learned from."""
    labels = spark.read.schema("doc_id long, quality int, toxic int").parquet(table_path(root, "labels"))
    stats = quality.document_statistics(documents(spark, root))
    model = quality.fit(stats, labels.filter(_fold(3) != 1))
    return quality.score(stats, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; those of fold 0 of 5 are never learned from."""
    docs = documents(spark, root)
    found = language.identify(docs, language.fit(docs.filter(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.schema("page_id long, url string, html string").parquet(table_path(root, "pages"))
    return html_text.page_texts(pages)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings that occur more than once."""
    left = substring_dedup.without_repeated_strings(documents(spark, root))
    # A removed string may begin or end within a character, whose rest is then replaced.
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as vocabulary pieces, segmented with merge dropout."""
    return pieces.encode_documents(documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal size in bytes."""
    placed = sharding.shard_documents(documents(spark, root), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, and how common its token pairs are."""
    return token_alignment.align_documents(documents(spark, root))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, root))
