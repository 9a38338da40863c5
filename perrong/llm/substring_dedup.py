"""Removing every long byte string that occurs more than once in a corpus.

Sorting all suffixes of a corpus would move each byte many times.  Two equal
strings of LENGTH bytes contain the same least-hashed GRAM bytes, their anchor,
at the same place.  So only stretches of text whose anchors occur elsewhere can
hold repeats; they are grouped by anchor, and each shard of groups builds a
suffix array with common prefixes to find what exactly repeats.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.llm.suffix_array import repeated_starts
from perrong.session import saved

GRAM = 32
#: Starts examined at once; positions within a slab fit the low bits of a hash.
SLAB, PLACE_BITS = 1 << 19, 21
#: Bytes of text in one suffix array.
SHARD = 1 << 22
#: Anchors with more distinct surroundings are compared string by string instead.
CROWDED = 4000

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[:1] = 1
    return np.cumprod(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def string_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each string ``data[start : start + length]``."""
    terms = (data.astype(np.uint64) + np.uint64(1)) * _powers(ODD, len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    return _mixed((total[start + length] - total[start]) * _powers(INVERSE, len(data) + 1)[start])


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in a constant number of passes."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Overlapping or touching spans of the same owner joined into one."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    far = int(end.max()) + 1  # keeps owners apart in one running maximum
    code = np.cumsum(np.concatenate([[0], owner[1:] != owner[:-1]])) * far
    reach = np.maximum.accumulate(code + end)
    new = np.concatenate([[True], code[1:] + start[1:] > reach[:-1]])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(owner)]]) - 1
    return owner[first], start[first], reach[last] - code[first]


def _slabs(ids: list[int], texts: list[bytes], length: int):
    """(ids, offsets, sizes, data): texts of about SLAB bytes, long ones overlapping by length - 1."""
    held, size = [], 0
    for i, t in zip(ids, texts):
        for at in range(0, max(1, len(t) - length + 1), SLAB):
            part = t[at : at + SLAB + length - 1]
            if len(part) >= length:
                held.append((i, at, part))
                size += len(part)
            if size >= SLAB:
                yield held
                held, size = [], 0
    if held:
        yield held


def _anchors(length: int):
    """Rows (anchor, around, times, doc_id, lo, hi) for stretches of starts with the same anchor.

    ``around`` hashes all bytes of the strings that start in lo ... hi.  What
    repeats within a slab is settled here: its stretches are returned merged,
    without an anchor, and one of them stands for all with its ``times``.
    """

    def run(batches):
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            for held in _slabs(batch.column("doc_id").to_pylist(), texts, length):
                sizes = np.array([len(h[2]) for h in held])
                data = np.frombuffer(b"".join(h[2] for h in held), np.uint8)
                begin = np.cumsum(sizes) - sizes
                gram = string_hashes(data, np.arange(len(data) - GRAM + 1), GRAM)
                place = np.uint64((1 << PLACE_BITS) - 1)
                keyed = (gram & ~place) | np.arange(len(gram), dtype=np.uint64)
                anchor = (_least_in_window(keyed, length - GRAM + 1) & place).astype(np.int64)
                owner = np.repeat(np.arange(len(held)), sizes)[: len(anchor)]
                whole = np.arange(len(anchor)) + length <= (begin + sizes)[owner]
                start = np.flatnonzero(whole)
                new = np.concatenate([[True], (np.diff(anchor[start]) != 0) | (np.diff(owner[start]) != 0)])
                lo = start[new]
                hi = np.concatenate([start[np.flatnonzero(new)[1:] - 1], start[-1:]])
                key = gram[anchor[lo]]
                shape = (np.uint64(1 << 20) * (anchor[lo] - lo).astype(np.uint64)) + (hi - lo).astype(np.uint64)
                around = string_hashes(data, lo, hi - lo + length) ^ _mixed(shape)
                _, first, which, times = np.unique(key ^ _mixed(around), return_index=True, return_inverse=True, return_counts=True)
                many = np.flatnonzero(times[which] > 1)
                part, a, b = _merged(owner[lo[many]], lo[many], hi[many] + length)
                ids, offset = np.array([h[0] for h in held]), np.array([h[1] for h in held]) - begin
                columns = [
                    pa.array(np.concatenate([key[first].view(np.int64), np.zeros(len(a), np.int64)]), mask=np.arange(len(first) + len(a)) >= len(first)),
                    *[
                        pa.array(np.concatenate([x, y]))
                        for x, y in (
                            (around[first].view(np.int64), np.zeros(len(a), np.int64)),
                            (times, np.full(len(a), 2)),
                            (ids[owner[lo[first]]], ids[part]),
                            ((lo + offset[owner[lo]])[first], a + offset[part]),
                            ((hi + offset[owner[lo]])[first], b + offset[part] - length),
                        )
                    ],
                ]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "around", "times", "doc_id", "lo", "hi"])

    return run


def _compare(length: int):
    """Suffix arrays over shards of whole anchor groups, giving the spans that repeat."""

    def repeats(rows):
        owner, at = repeated_starts([r[3] for r in rows], length)
        ids, lo = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        owner, start, end = _merged(owner, at, at + length)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[owner]), pa.array(lo[owner] + start), pa.array(lo[owner] + end)], ["doc_id", "from", "to"]
        )

    def run(batches):
        shard, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD and row[0] != shard[-1][0]:
                    yield repeats(shard)
                    shard, size = [], 0
                shard.append(row)
                size += len(row[3])
        if shard:
            yield repeats(shard)

    return run


def _string_rows(length: int):
    """(anchor, hash, doc_id, from) of every single string in crowded surroundings."""

    def run(batches):
        for batch in batches:
            for anchor, doc, lo, data in zip(*(c.to_pylist() for c in batch.columns)):
                start = np.arange(len(data) - length + 1)
                found = string_hashes(np.frombuffer(data, np.uint8), start, length).view(np.int64)
                n = len(start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.full(n, anchor), found, np.full(n, doc), lo + start)],
                    ["anchor", "hash", "doc_id", "from"],
                )

    return run


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, from, to): byte spans of ``docs`` covered by strings of ``length`` bytes that occur again.

    Texts are compared as UTF-8 bytes, the same text included; strings never
    cross texts.  Spans of one document may overlap.
    """
    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    schema = "anchor long, around long, times long, doc_id long, lo long, hi long"
    found = saved(texts.mapInArrow(_anchors(length), schema), "anchors")
    spans = F.col("lo").alias("from"), (F.col("hi") + length).alias("to")
    settled = found.filter("anchor is null").select("doc_id", *spans)
    anchors = found.filter("anchor is not null")
    shared = anchors.groupBy("anchor").agg(F.sum("times").alias("all")).filter("all > 1").select("anchor")
    met = saved(anchors.join(shared, "anchor"), "anchors_met")
    stretch = F.struct("doc_id", "lo", "hi")
    kinds = saved(
        met.groupBy("anchor", "around").agg(F.sum("times").alias("all"), F.min(stretch).alias("one")), "anchor_kinds"
    )
    equal = met.join(kinds.filter("all > 1").select("anchor", "around"), ["anchor", "around"]).select("doc_id", *spans)
    # Different surroundings of one anchor can still share strings.
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("all").alias("least"))
    mixed = mixed.filter("kinds > 1 and least = 1").select("anchor", "kinds")
    wanted = kinds.join(mixed, "anchor").select("anchor", "kinds", "one.*")
    data = F.expr(f"substring(cast(text as binary), cast(lo as int) + 1, cast(hi - lo as int) + {length})")
    cut = saved(
        texts.join(wanted, "doc_id").select("anchor", "kinds", "doc_id", "lo", data.alias("data")), "anchor_texts"
    )
    few = cut.filter(F.col("kinds") <= CROWDED).select("anchor", "doc_id", "lo", "data")
    compared = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare(length), "doc_id long, from long, to long"
    )
    strings = cut.filter(F.col("kinds") > CROWDED).select("anchor", "doc_id", "lo", "data").mapInArrow(
        _string_rows(length), "anchor long, hash long, doc_id long, from long"
    )
    twice = strings.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("all")).filter("all > 1").drop("all")
    crowded = strings.join(twice, ["anchor", "hash"]).select("doc_id", "from", (F.col("from") + length).alias("to"))
    return settled.unionByName(equal).unionByName(compared).unionByName(crowded)


def _cut(batches):
    """Texts without their spans, as bytes, with what was removed."""
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data = (text or "").encode("utf-8", "replace")
            if not spans:
                out.append((doc, len(data), 0, 0, hashlib.sha256(data).hexdigest(), data))
                continue
            at = np.array([(s["from"], s["to"]) for s in spans])
            _, start, end = _merged(np.zeros(len(at), np.int64), at[:, 0], at[:, 1])
            kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)]))
            out.append((doc, len(data), int((end - start).sum()), len(start), hashlib.sha256(kept).hexdigest(), kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, types)], names)


def without_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept), one row per row of ``docs``.

    Every byte covered by a ``length``-byte string that also starts elsewhere
    is removed, all occurrences alike; ``kept`` holds the remaining bytes.  A
    null text is empty; rows without a doc_id are kept whole.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(_cut, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
