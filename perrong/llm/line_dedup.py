"""Removing passages that other documents, or the same one, already had.

Every three consecutive lines form a window, and so do all lines of a shorter
text.  A window that occurs again is a copied passage rather than a common line;
all but its first occurrence go.
Overlapping windows cover longer passages together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, lines, h1, h2): each window's line numbers and its 128-bit hash.

    Lines are compared without surrounding white space; blank lines belong to
    no window and do not interrupt one.
    """
    numbered = F.transform(_lines(F.col("text")), lambda x, i: F.struct(i.alias("i"), F.trim(x).alias("x")))
    full = docs.select("doc_id", F.filter(numbered, lambda s: s["x"] != "").alias("full"))
    last = F.greatest(F.size("full") - WINDOW_LINES, F.lit(0))
    placed = full.filter(F.size("full") > 0).select("doc_id", "full", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    part = [F.get("full", F.col("at") + j) for j in range(WINDOW_LINES)]
    return placed.select(
        "doc_id",
        F.array_compact(F.array(*[p["i"] for p in part])).alias("lines"),
        F.xxhash64(*[p["x"] for p in part]).alias("h1"),
        F.xxhash64(F.least(F.size("full"), F.lit(WINDOW_LINES)), *[p["x"] for p in reversed(part)]).alias("h2"),
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, removed): per document the numbers of its lines that repeat an earlier passage.

    Earlier means a smaller doc_id, or further up in the same document.
    """
    windows = line_windows(docs.filter("doc_id is not null"))
    place = F.struct("doc_id", "lines")
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first"))
        .filter("times > 1")
    )
    later = windows.join(repeated, ["h1", "h2"]).filter(place > F.col("first"))
    covered = later.select("doc_id", F.explode("lines").alias("line"))
    return covered.groupBy("doc_id").agg(F.collect_set("line").alias("removed"))


def without_repeated_lines(docs: DataFrame, lines_as: str = "n_lines", removed_as: str = "n_removed") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus the number of lines it had and lost.

    Texts without repeats, null ones included, stay as they are; a text made of
    repeats only becomes empty.  Rows without a doc_id stay as they are, and
    repeated rows of one doc_id lose the same lines.  Other columns keep their
    values; a figure whose name one of them has is left out.
    """
    lines = _lines(F.col("text"))
    everything = F.sequence(F.lit(0), F.size(lines) - 1)
    repeated = repeated_lines(docs).select(F.col("doc_id").alias("_repeated_in"), F.col("removed").alias("_repeated"))
    kept = F.transform(F.array_except(everything, F.col("_repeated")), lambda i: F.get(lines, i))
    joined = docs.join(repeated, F.col("doc_id") == F.col("_repeated_in"), "left")
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    figures = {lines_as: F.size(lines), removed_as: F.coalesce(F.size("_repeated"), F.lit(0))}
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        *[figure.alias(name) for name, figure in figures.items() if name not in docs.columns],
    )
