"""Dealing documents out to shards of nearly equal size, copies of a text together.

Best fit, largest first: groups of equal texts are taken by falling size, and
each enters the shard with the least room that can still take it.  Free room is
kept in a balanced tree, so a group costs the logarithm of the number of shards.

Groups of one size are interchangeable.  Packing therefore needs only how many
groups there are of each size, and Spark gives each group its place in that
order.  Sizes count as rounded up by at most 1/2048, which bounds the number of
different ones, whatever the corpus holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perrong.operators.ordering import numbered
from perrong.session import saved

#: Leading binary digits of a size that count.
DIGITS = 12

# A tree is (entry, weight, entries below, entries above) or None.  Parents have
# greater weights than their children, and weights look random, which balances it.


def _split(tree, entry):
    """The entries below ``entry`` and the others, as two trees."""
    if tree is None:
        return None, None
    middle, weight, below, above = tree
    if middle < entry:
        low, high = _split(above, entry)
        return (middle, weight, below, low), high
    low, high = _split(below, entry)
    return low, (middle, weight, high, above)


def _join(low, high):
    """One tree of two, all entries of ``low`` being below those of ``high``."""
    if low is None or high is None:
        return low or high
    if low[1] > high[1]:
        return (*low[:3], _join(low[3], high))
    return (*high[:2], _join(low, high[2]), high[3])


def _take_least(tree):
    """The least entry, and the tree without it."""
    entry, weight, below, above = tree
    if below is None:
        return entry, above
    least, below = _take_least(below)
    return least, (entry, weight, below, above)


def pack(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Best-fit packing of (size, number of groups), by falling size, into shards of ``capacity``.

    Returns runs (size, number of groups, shard) in the order of ``sizes``.  A
    shard opens only when no other has room; a group above ``capacity`` fills
    one alone.
    """
    rooms, opened, runs = None, 0, []
    for size, left in sizes:
        while left:
            low, high = _split(rooms, (size, -1))
            if high is None:
                room, shard, opened = max(capacity, size), opened, opened + 1
            else:
                (room, shard), high = _take_least(high)
            taken = min(left, room // size)
            runs.append((size, taken, shard))
            left -= taken
            entry = (room - taken * size, shard)
            rooms = _join(low, high)
            low, high = _split(rooms, entry)
            leaf = (entry, shard * 0x9E3779B97F4A7C15 % (1 << 64), None, None)
            rooms = _join(_join(low, leaf), high)
    return runs


def pack_evenly(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """:func:`pack` with the least capacity, to a small step, that needs at most ``shards``."""
    total, others = sum(size * n for size, n in sizes), shards
    for size, n in sizes:
        # Groups above the mean of what is left fill shards of their own.
        alone = 0
        while alone < n and others > 1 and size * others > total:
            total, others, alone = total - size, others - 1, alone + 1
        if alone < n:
            break
    mean, slack = -(-total // others), 0
    while True:
        runs = pack(sizes, mean + slack)
        if len({shard for _, _, shard in runs}) <= shards:
            return runs
        slack = max(1, mean >> 18, 2 * slack)


def _rounded(size: Column) -> Column:
    """``size`` rounded up to ``DIGITS`` binary digits."""
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(size)) - DIGITS, F.lit(0))).cast("long")
    return F.ceil(size / unit) * unit


def shard_documents(docs: DataFrame, shards: int = 24, capacity: int | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot), one row per row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 8, for its number.  Shards get
    sizes as equal as whole groups of equal texts allow; with ``capacity``, in
    bytes, there are instead as few shards as best fit needs.  ``slot`` numbers
    the rows of a shard from 0 in a mixed but repeatable order.  A null text
    counts as empty; repeated rows and rows without a doc_id count like others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("digest"))
    rows = saved(rows, "shards")
    groups = rows.groupBy("digest").agg(_rounded(F.sum("size")).alias("group_size"))
    groups = saved(numbered(saved(groups, "shards"), [F.desc("group_size"), F.col("digest")]), "shards")
    counts = groups.groupBy("group_size").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = sorted(((c["group_size"], c["n"]) for c in counts), reverse=True)
    runs, last = [], 0
    for group_size, n, shard in pack(counts, capacity) if capacity else pack_evenly(counts, shards):
        runs.append((group_size, last, last := last + n, shard))
    runs = docs.sparkSession.createDataFrame(runs, "group_size long, after long, upto long, shard int")
    dealt = groups.join(F.broadcast(runs), "group_size").filter("place > after and place <= upto")
    rows = saved(rows.join(dealt.select("digest", "shard"), "digest"), "shards")

    mixed = [F.col("shard"), F.xxhash64("doc_id", "digest"), F.col("doc_id")]
    starts = numbered(rows, mixed)
    first = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()
    before, shift = 0, []
    for r in sorted(first):
        shift.append((r["shard"], before))
        before += r["n"]
    shift = docs.sparkSession.createDataFrame(shift, "shard int, before long")
    slot = (F.col("place") - F.col("before") - 1).cast("long")
    return starts.join(F.broadcast(shift), "shard").select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
