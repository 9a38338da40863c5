"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  A document's rate -- how often the
mix should take it -- stays as close to once as the target allows, measured by
relative entropy with a document's weight growing with its length.  The dual of
that problem has one multiplier per source and is convex; its solution tilts
rates exponentially.  Newton steps find all multipliers at once from a
histogram of document sizes, so an iteration never touches documents.  Rates
are then rounded into whole copies.

What the mix does is a small table with one row per source, the recipe; the
copies of a document follow from its own row and its source's recipe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perrong.operators.ordering import numbered
from perrong.session import saved

WORD = r"[^\x20\x09-\x0D]+"

NEWTON_STEPS = 12
#: Rounds that correct what whole copies leave of a source's target.
CORRECTIONS = 3
#: Size classes per doubling of the size, and hash slots within a class.
CLASSES, SLOTS = 32, 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A join key that tells the null source from every named one."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, documents, target) with the words of all documents shared by weight.

    Sources in code point order, null last, take ``weights`` in turn.  No
    target exceeds ``most`` times its source's words; what is over is shared
    again by weight until nothing is.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    placed = numbered(sources, [F.col("source").asc_nulls_last()])
    cycle = F.array(*[F.lit(w) for w in weights])
    weighed = placed.withColumn("weight", F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int")))
    weighed = saved(weighed.withColumn("cap", F.col("source_size") * most), "source_targets")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        capped = F.col("cap") <= F.col("weight") * per_weight
        filled, open_weight, count = weighed.agg(
            F.sum(F.when(capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(capped, 0).otherwise(F.col("weight"))),
            F.count(F.when(capped, 1)),
        ).first()
        if count == full or not open_weight:
            break
        full, per_weight = count, (total - filled) / open_weight
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(float(per_weight)))
    return weighed.select("source", "source_size", "documents", target.alias("target"))


def _rate(size: Column, most: int) -> Column:
    """Times the mix should take a document of ``size`` words; needs its source's recipe."""
    reach = size / (size + F.col("mean_size"))
    return (
        F.when((F.col("target") <= 0) | (size <= 0), F.lit(0.0))
        .when(F.col("target") >= F.col("source_size") * most, F.lit(float(most)))
        .otherwise(F.least(F.lit(float(most)), F.exp(F.col("tilt") * reach)))
    )


def _tilts(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``targets`` with each source's dual multiplier ``tilt``, by guarded Newton steps.

    A step needs, per source, the words taken at the present tilt and their
    slope: sums over a histogram with a bounded number of size classes, in
    which all documents of a class were added up before the shuffle.
    """
    cells = sizes.filter("size > 0").groupBy("key", F.floor(F.log2("size") * CLASSES).alias("cell")).agg(
        F.sum("size").alias("words"), F.avg("size").alias("mid")
    )
    named = targets.withColumn("key", _source_key(F.col("source"))).withColumn(
        "mean_size", F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0))
    )
    state = cells.join(named, "key").withColumns(
        {"tilt": F.lit(0.0), "low": F.lit(-60.0), "high": F.lit(60.0)}
    )
    source = Window.partitionBy("key")
    reach = F.col("mid") / (F.col("mid") + F.col("mean_size"))
    for _ in range(NEWTON_STEPS):
        raw = F.exp(F.col("tilt") * reach)
        state = state.withColumns(
            {
                "taken": F.sum(F.col("words") * F.least(raw, F.lit(float(most)))).over(source),
                "slope": F.sum(F.when(raw < most, F.col("words") * raw * reach).otherwise(0.0)).over(source),
            }
        )
        short = F.col("taken") < F.col("target")
        state = state.withColumns(
            {
                "low": F.when(short, F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(short, F.col("high")).otherwise(F.col("tilt")),
                "step": F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.greatest("slope", F.lit(1e-9)),
            }
        )
        newton = F.col("tilt") + F.col("step")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        state = state.withColumn("tilt", F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2))
    found = state.groupBy("key").agg(F.first("tilt").alias("tilt"))
    return named.join(found, "key", "left").fillna(0.0, ["tilt"])


def _copies(key: Column, size: Column, most: int, corrections: int) -> tuple[Column, Column]:
    """(copies of a document, its place in the order of corrections); needs its source's recipe."""
    chance = F.xxhash64(key, F.lit("copies")).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
    copies = F.floor(_rate(size, most) + chance).cast("long")
    slot = F.pmod(F.xxhash64(key, F.lit("correction")), F.lit(SLOTS))
    place = F.floor(F.log2(F.greatest(size, F.lit(1))) * CLASSES) * SLOTS + slot
    for i in range(corrections):
        change = F.col("changes")[i]
        can = (size > 0) & F.when(change["by"] > 0, copies < most).otherwise(copies > 0)
        copies = copies + F.when(can & (place <= change["upto"]), change["by"]).otherwise(0)
    return copies, place


def recipe(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """One row per source: its words, target and what turns a document's size into copies.

    ``sizes`` has doc_id, source and size.  Random rounding leaves a source
    some words off its target; each correction adds or drops one copy of the
    source's shortest documents, up to the place where the gap closes.
    """
    sizes = sizes.withColumn("key", _source_key(F.col("source")))
    none = F.expr("cast(array() as array<struct<by: bigint, upto: bigint>>)")
    found = saved(
        _tilts(sizes, source_targets(sizes, weights, most), most).withColumn("changes", none), "recipe"
    )
    for done in range(CORRECTIONS):
        known = sizes.join(found.drop("source"), "key")
        copies, place = _copies(F.col("doc_id"), F.col("size"), most, done)
        taken = known.select("key", "size", copies.alias("copies"), place.alias("place"))
        cells = taken.groupBy("key", "place").agg(
            F.sum(F.col("size") * F.col("copies")).alias("taken"),
            F.sum(F.when(F.col("copies") < most, F.col("size")).otherwise(0)).alias("can_add"),
            F.sum(F.when(F.col("copies") > 0, F.col("size")).otherwise(0)).alias("can_drop"),
        )
        source = Window.partitionBy("key")
        gaps = cells.join(found.select("key", "target"), "key").withColumn(
            "gap", F.col("target") - F.sum("taken").over(source)
        )
        gaps = gaps.withColumn("can", F.when(F.col("gap") > 0, F.col("can_add")).otherwise(F.col("can_drop")))
        closed = F.sum("can").over(source.orderBy("place")) - F.col("can") / 2
        upto = gaps.withColumn("closed", closed).groupBy("key").agg(
            F.signum(F.first("gap")).cast("long").alias("by"),
            F.coalesce(F.max(F.when(F.col("closed") <= F.abs("gap"), F.col("place"))), F.lit(-1)).alias("upto"),
        )
        change = F.struct(F.coalesce("by", F.lit(0)).alias("by"), F.coalesce("upto", F.lit(-1)).alias("upto"))
        found = saved(
            found.join(upto, "key", "left")
            .withColumn("changes", F.concat("changes", F.array(change)))
            .drop("by", "upto"),
            "recipe",
        )
    return found


def with_copies(docs: DataFrame, size: str, plan: DataFrame, most: int = 3) -> DataFrame:
    """``docs`` with source_size, target and ``copies``, the times the mix takes each row."""
    plan = plan.select("key", "source_size", "target", "mean_size", "tilt", "changes")
    joined = docs.withColumn("key", _source_key(F.col("source"))).join(plan, "key")
    copies, _ = _copies(F.col("doc_id"), F.col(size), most, CORRECTIONS)
    return joined.withColumn("copies", copies).select(*docs.columns, "source_size", "target", "copies")


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) with the number of words of each text."""
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")


def mixed_sizes(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies), one row per row of ``docs``.

    Whole documents are taken up to ``most`` times.  Documents without words
    are never taken; a null source is a source of its own; reruns agree.
    """
    sizes = document_sizes(docs)
    return with_copies(sizes, "size", recipe(sizes, weights, most), most)


def mixed_documents(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, copy: str | None = None
) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it.

    With ``copy``, a column of that name numbers the copies of each row from 1.
    """
    plan = recipe(document_sizes(docs), weights, most)
    # Whole rows travel in one column, so that none of theirs meets a column of the plan.
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    counted = with_copies(rows, "size", plan, most).filter("copies > 0")
    times = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(copy or "copy")
    return counted.select("row", times).select("row.*", *([copy] if copy else []))
