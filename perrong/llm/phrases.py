"""Phrases whose words occur together more than apart: collocations of two to four words.

Words get numbers by falling frequency, so frequent pairs of neighbours gather in
few tiles of the table of all pairs.  Tasks count the pairs of such a tile
directly, with one cell for each; those of thin tiles are sorted.  The frequent pairs are
then numbered in the same way and paired with the word that follows, which
counts phrases of three words, and so on.

Only phrases with ``min_count`` occurrences matter, and all parts of one are as
frequent, so texts shrink to their frequent stretches as phrases grow.
"""

from __future__ import annotations

import sys
from collections import Counter
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perrong.llm.portions import portions
from perrong.operators.ordering import numbered
from perrong.session import saved

#: Bytes of text that are split into words together.
SLAB = 1 << 20
#: Different words, and different pairs, that a task holds before it passes their counts on.
WORDS_HELD, PAIRS_HELD = 1 << 17, 1 << 19
#: A tile holds the pairs of 256 left numbers and 256 right ones.
BITS = 8
CELLS = 1 << 2 * BITS
#: A tile with this many pairs at hand is added up with one cell for each of them.
DENSE = CELLS >> 2

#: Lower-cases A-Z, makes tabs spaces and all marks that end a piece full stops.
MARKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")


def _words(text: str | None):
    """The words of ``text`` as lists of bytes, with b"." between pieces."""
    data, at = (text or "").encode().translate(MARKS), 0
    while at < len(data):
        end = data.find(b" ", at + SLAB)
        end = len(data) if end < 0 else end
        yield data[at:end].replace(b".", b" . ").split()
        at = end


def _word_counts(batches):
    """(lang, word, n) over a task; the null word stands for all words of a language."""
    counts: dict[str, dict[bytes, int]] = {}

    def passed_on():
        for lang, words in counts.items():
            words.pop(b".", None)
            names = pa.array([None, *words], pa.binary()).cast(pa.string())
            n = pa.array([sum(words.values()), *words.values()], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), names, n], ["lang", "word", "n"])
        counts.clear()

    for batch in portions(batches, SLAB):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for words in _words(text.as_py()):
                counts.setdefault(lang, Counter()).update(words)
        if sum(map(len, counts.values())) > WORDS_HELD:
            yield from passed_on()
    yield from passed_on()


def _ids(count: int) -> type:
    """The integers that hold numbers below ``count``."""
    return np.int32 if count < 1 << 31 else np.int64


def _stretches(heads: np.ndarray, nexts: np.ndarray, ids: type) -> pa.RecordBatch:
    """One row of phrases and the words that follow them; all that lies between frequent stretches shrinks to a -1."""
    known = (heads >= 0) & (nexts >= 0)
    keep = known.copy()
    keep[1:] |= known[:-1]
    columns = [np.where(known, part, -1)[keep].astype(ids).tobytes() for part in (heads, nexts)]
    return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["heads", "nexts"])


def _numbered_words(shared, last: bool, ids: type):
    """Fills in the numbers of the words at hand; in the ``last`` round, returns neighbours."""

    def run(batches):
        held = shared.value
        if "numbers" not in held:
            held["numbers"] = {}
            for lang, word, place in zip(*(held["table"].column(c).to_pylist() for c in ("lang", "word", "place"))):
                held["numbers"].setdefault(lang, {})[word.encode()] = place
        for batch in portions(batches, SLAB):
            found = []
            for lang, text, old in zip(*(batch.column(c) for c in ("lang", "text", "places"))):
                number = held["numbers"].get(lang.as_py(), {}).get
                parts = [np.fromiter(map(number, w, repeat(-1)), np.int64, len(w)) for w in _words(text.as_py())]
                places = np.concatenate([*parts, [-1]])
                if old.is_valid:
                    places = np.maximum(places, np.frombuffer(old.as_buffer(), np.int64))
                found.append(places)
            if last:
                places = np.concatenate([*found, [-1]])
                yield _stretches(places[:-1], places[1:], ids)
            else:
                places = pa.array([p.tobytes() for p in found], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("text"), places], batch.schema.names)

    return run


def _numbered_pairs(shared, last: bool, old_ids: type, ids: type, right: int):
    """Fills in the numbers of the pairs at hand; in the ``last`` round, returns them with the words that follow."""

    def run(batches):
        table = shared.value["table"]
        keys, places = (table.column(c).to_numpy() for c in ("pair", "place"))
        for batch in batches:
            for heads, nexts, old in zip(*(batch.column(c) for c in ("heads", "nexts", "places"))):
                head, after = (np.frombuffer(x.as_buffer(), old_ids).astype(np.int64) for x in (heads, nexts))
                pair = np.where(head >= 0, head * right + after, -1)
                at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
                found = np.where(keys[at] == pair, places[at], -1) if len(keys) else np.full(len(pair), -1)
                if old.is_valid:
                    found = np.maximum(found, np.frombuffer(old.as_buffer(), np.int64))
                if last:
                    # A longer phrase is frequent only if it goes on with a frequent one.
                    yield _stretches(np.where(found[1:] >= 0, found[:-1], -1), after[1:], ids)
                else:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x], pa.binary()) for x in (heads.as_py(), nexts.as_py(), found.tobytes())],
                        batch.schema.names,
                    )

    return run


def _tile_sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys with the sums of their counts: thick tiles by cell, the others by sorting."""
    tiles, tile, hits = np.unique(keys >> 2 * BITS, return_inverse=True, return_counts=True)
    thick = np.flatnonzero(hits >= DENSE)
    place = np.full(len(tiles), -1)
    place[thick] = np.arange(len(thick))
    place = place[tile]
    dense = place >= 0
    sums = np.bincount(place[dense] * CELLS + (keys[dense] & CELLS - 1), counts[dense], len(thick) * CELLS)
    cells = np.flatnonzero(sums)
    thin = np.sort(keys[~dense]) if counts.max(initial=1) == 1 else keys[~dense][order := np.argsort(keys[~dense])]
    first = np.flatnonzero(np.diff(thin, prepend=-1))
    if counts.max(initial=1) == 1:
        added = np.diff(first, append=len(thin))
    else:
        added = np.add.reduceat(counts[~dense][order], first) if len(first) else counts[:0]
    keys = np.concatenate([tiles[thick][cells // CELLS] << 2 * BITS | cells % CELLS, thin[first]])
    return keys, np.concatenate([sums[cells].astype(np.int64), added])


class PairCounts:
    """Counts of pairs that grow by parts; equal pairs are added up whenever they have doubled."""

    def __init__(self):
        none = np.zeros(0, np.int64)
        self.parts, self.size, self.most = [(none, none)], 0, PAIRS_HELD

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > self.most:
            self.total()
            self.most = max(PAIRS_HELD, 2 * self.size)

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self.parts = [_tile_sums(*map(np.concatenate, zip(*self.parts)))]
        self.size = len(self.parts[0][0])
        return self.parts[0]


def _pair_counts(ids: type, width: int, shares: int):
    """Counts the pairs of a task, ``width`` tiles lying side by side, and deals them to ``shares`` rows."""

    def passed_on(held: PairCounts) -> pa.RecordBatch:
        keys, counts = held.total()
        # Each row of a tile goes its own way, so that thick tiles are spread.
        share = ((keys >> BITS) * 0x9E3779B1 >> 16) % shares
        order = np.argsort(share, kind="stable")
        found, first = np.unique(share[order], return_index=True)
        bounds = pa.array(np.append(first, len(keys)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (keys, counts)]
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *lists], ["share", "pairs", "counts"])

    def run(batches):
        held = PairCounts()
        for batch in batches:
            for row in zip(batch.column("heads"), batch.column("nexts")):
                left, right = (np.frombuffer(x.as_buffer(), ids).astype(np.int64) for x in row)
                left, right = left[left >= 0], right[left >= 0]
                tile = (left >> BITS) * width + (right >> BITS)
                cell = (left & (1 << BITS) - 1) << BITS | right & (1 << BITS) - 1
                held.add(*_tile_sums(tile << 2 * BITS | cell, np.ones(len(left), np.int64)))
                if held.size > PAIRS_HELD:
                    yield passed_on(held)
                    held = PairCounts()
        yield passed_on(held)

    return run


def _frequent_pairs(min_count: int, width: int):
    """Adds up the rows of a task; returns pairs with at least ``min_count`` occurrences."""

    def run(batches):
        held = PairCounts()
        for batch in batches:
            held.add(*(batch.column(c).flatten().to_numpy() for c in ("pairs", "counts")))
        keys, counts = held.total()
        keys, counts = keys[counts >= min_count], counts[counts >= min_count]
        tile, cell = keys >> 2 * BITS, keys & CELLS - 1
        left, right = (tile // width << BITS) | cell >> BITS, (tile % width << BITS) | cell & (1 << BITS) - 1
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (left, right, counts)], ["head", "next", "n"])

    return run


def frequent_pairs(rows: DataFrame, ids: type, width: int, shares: int, min_count: int) -> DataFrame:
    """(head, next, n): the pairs in ``rows`` of stretches that occur ``min_count`` times.

    Every one of the ``shares`` has a task to itself: a task holds all its pairs at
    once, so shares that are merged for being small on disk could exceed its memory.
    """
    counted = rows.mapInArrow(_pair_counts(ids, width, shares), "share int, pairs array<long>, counts array<long>")
    shared_out = counted.repartitionById(shares, "share")
    return shared_out.mapInArrow(_frequent_pairs(min_count, width), "head long, next long, n long")


def _in_rounds(rows: DataFrame, table: DataFrame, size: int, at_once: int, step, result: str) -> DataFrame:
    """Apply ``step`` to ``rows`` with at most ``at_once`` numbers of ``table`` at a time, and store the result."""
    context = rows.sparkSession.sparkContext
    rows = rows.withColumn("places", F.lit(None).cast("binary"))
    for start in range(0, max(size, 1), at_once):
        last = start + at_once >= size
        part = table.filter(F.col("place").between(start, start + at_once - 1)).toArrow()
        shared = context.broadcast({"table": part.sort_by("pair") if "pair" in part.column_names else part})
        rows = saved(rows.mapInArrow(step(shared, last), result if last else rows.schema), "phrases")
    return rows


def frequent_phrases(
    docs: DataFrame, min_count: int = 30, longest: int = 4, at_once: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``min_count`` times in their language.

    Returns (lang, phrase, length, n), and (lang, n) with the number of all
    words.  At most ``at_once`` words or phrases are sent to the tasks together;
    more take further rounds over the texts.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = texts.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word")
    counts = saved(counts.agg(F.sum("n").alias("n")).filter(F.col("word").isNull() | (F.col("n") >= min_count)), "phrases")
    totals = counts.filter("word is null").select("lang", "n")

    def ranked(table: DataFrame, *ties: str) -> DataFrame:
        table = numbered(table, [F.desc("n"), *map(F.col, ties)])
        return saved(table.withColumn("place", (F.col("place") - 1).cast("long")), "phrases")

    words = ranked(counts.filter("word is not null"), "lang", "word")
    size = right = words.count()
    ids, result = _ids(right), "heads binary, nexts binary"
    rows = _in_rounds(texts, words, size, at_once, lambda *a: _numbered_words(*a, ids), result)
    phrases = words.select("place", "lang", F.col("word").alias("phrase"), "n")
    found, width = [phrases.withColumn("length", F.lit(1))], (right >> BITS) + 1
    # Counts are shared out like any shuffle of the session.
    shares = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_word = words.select(F.col("place").alias("next"), "word")
    for length in range(2, longest + 1):
        pairs = frequent_pairs(rows, ids, width, shares, min_count)
        pairs = ranked(saved(pairs, "phrases"), "head", "next")
        if length < longest:
            size = pairs.count()
            table = pairs.select((F.col("head") * right + F.col("next")).alias("pair"), "place")
            kinds = ids, _ids(max(size, right))
            rows = _in_rounds(rows, table, size, at_once, lambda *a: _numbered_pairs(*a, *kinds, right), result)
            ids = kinds[1]
        start = phrases.select(F.col("place").alias("head"), "lang", F.col("phrase").alias("start"))
        named = pairs.join(start, "head").join(last_word, "next")
        phrases = saved(named.select("place", "lang", F.concat_ws(" ", "start", "word").alias("phrase"), "n"), "phrases")
        found.append(phrases.withColumn("length", F.lit(length)))
    return reduce(DataFrame.unionByName, found).drop("place"), totals


def collocations(
    docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000, at_once: int = 1 << 20
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two words or more.

    A phrase of ``a`` occurrences is cut where it holds together least: with
    ``l`` occurrences of the part before the cut and ``r`` of the rest, its score
    is floor(2000000 * a / (l + r)), at most a million.  Ties go to the first cut.
    Phrases that lie within a longer one in 80% of their occurrences are left out.

    A-Z count as lower case.  Phrases lie within pieces, which end at line ends
    and at ``. , ; : ! ?``; words end at spaces and tabs.  ``n`` is the number of
    words of the language; a null language counts as ``und``, a null text as
    empty.  Rows count each, with or without a doc_id.
    """
    phrases, totals = frequent_phrases(docs, min_count, longest, at_once)
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    cuts = phrases.filter("length > 1").select(
        "lang", "phrase", "length", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")
    )
    cuts = cuts.withColumn("start", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', cut - length)"))
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("start", "l"), ["lang", "start"]).join(part("rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("wide_a", wide("a")).withColumn("score", F.expr("2000000 * wide_a div (l + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    inner = phrases.filter("length > 2").withColumn("words", F.split("phrase", " "))
    inner = inner.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, length - size + 1)")))
    inner = inner.select("lang", F.expr("array_join(slice(words, at, size), ' ')").alias("phrase"), "n")
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("within").isNull() | (wide("within") * 100 < wide("a") * 80)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
