"""SimHash fingerprints and the pairs of them that differ in few bits.

A term's 64-bit hash votes on every bit of its document's fingerprint; the
majority decides.  Similar texts share most terms and so most bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words; everything else belongs to a word.
SEPARATORS = r"[\x20\x09-\x0D]+"

#: A vote counter holds two bits' counts: those of bit j and of bit j + 32.
LANES = 0x0000000100000001
LANE_BITS = 32


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def fingerprints(
    docs: DataFrame, key: list[str], text: str, shingle: int, weighted: bool = False
) -> DataFrame:
    """(``key``, fingerprint): one 64-bit fingerprint for each distinct key.

    A term is ``shingle`` consecutive words joined by spaces, counted as often
    as it occurs; a text of fewer words is one term.  Its XXH64 hash adds one
    vote to every bit it sets, or as many votes as the term has characters if
    ``weighted`` (longer terms are rarer and say more).  A bit is 1 if it has
    over half of all votes.  Texts without words get the fingerprint 0.
    """
    split = docs.select(*key, words(F.col(text)).alias("_words"))
    last = F.greatest(F.size("_words") - shingle, F.lit(0))
    at = F.when(F.size("_words") > 0, F.sequence(F.lit(0), last))
    placed = split.select(*key, "_words", F.explode_outer(at).alias("_at"))
    term = F.concat_ws(" ", *[F.get("_words", F.col("_at") + j) for j in range(shingle)])
    hashed = placed.select(
        *key,
        F.when(F.col("_at").isNotNull(), F.xxhash64(term)).alias("_hash"),
        (F.length(term) if weighted else F.lit(1)).cast("long").alias("_weight"),
    )
    lane = [F.shiftright("_hash", j).bitwiseAND(F.lit(LANES)) for j in range(LANE_BITS)]
    votes = hashed.groupBy(*key).agg(
        F.sum("_weight").alias("_all"),
        *[F.sum(x * F.col("_weight") if weighted else x).alias(f"_v{j}") for j, x in enumerate(lane)],
    )
    bits = []
    for j in range(LANE_BITS):
        low = F.col(f"_v{j}").bitwiseAND(F.lit((1 << LANE_BITS) - 1))
        high = F.shiftrightunsigned(f"_v{j}", LANE_BITS)
        for count, bit in ((low, j), (high, j + LANE_BITS)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits.append(F.when(count * 2 > F.col("_all"), F.lit(value)).otherwise(F.lit(0).cast("long")))
    joined = bits[0]
    for b in bits[1:]:
        joined = joined.bitwiseOR(b)
    return votes.select(*key, joined.alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def bit_distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def block_masks(radius: int, blocks: int) -> list[int]:
    """Masks such that two fingerprints within ``radius`` bits agree under one of them.

    The 64 bits are cut into ``blocks`` blocks.  At most ``radius`` blocks
    differ, so some choice of ``blocks - radius`` blocks is the same in both.
    """
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    block = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(block, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """(a, b, bits): all pairs ``a < b`` of fingerprints that differ in at most ``radius`` bits.

    ``prints`` has one column of distinct fingerprints.  Every mask gives one
    table keyed by the masked bits; pairs that meet in a table are verified
    inside the join, which returns only true pairs, each from the first table
    where it meets.  More ``blocks`` mean more tables with longer keys and fewer
    chance meetings.
    """
    fp = F.col(prints.columns[0])
    masks = block_masks(radius, blocks)
    held = F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("t", "mask")
    tables = prints.select(fp.alias("fp"), held).select(
        "fp", "t", F.col("fp").bitwiseAND(F.col("mask")).alias("part")
    )
    # Spark estimates the tables by the size of ``prints``, which they exceed many times,
    # and would send them to every machine; sorted and merged, they stay where they are.
    x, y = tables.alias("x"), tables.alias("y").hint("merge")
    apart = bit_distance(F.col("x.fp"), F.col("y.fp"))
    differing = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(t)) for t, m in enumerate(masks)])
    met = x.join(
        y,
        (F.col("x.t") == F.col("y.t"))
        & (F.col("x.part") == F.col("y.part"))
        & (F.col("x.fp") < F.col("y.fp"))
        & (apart <= radius)
        & (F.col("x.t") == first),
    )
    return met.select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"), apart.alias("bits"))
