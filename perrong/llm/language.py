"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of up to three bytes predicts the
next byte: by the counts after the longest known context or, through an escape,
after a shorter one.  A text's code length under a language is the sum of
-log2 of these probabilities; the language that codes it shortest wins.  The
statistics are frozen after training, so each distinct byte string of a batch is
looked up once.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
UNDETERMINED = "und"
#: About so many documents of each language are learned from.
SAMPLE_DOCUMENTS = 3000
#: Bytes that are scored at once.
SLAB = 1 << 20


def _text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow text column, and the offsets where its texts start and end."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _count_grams(batches):
    """(lang, gram, n): how often each string of ORDER + 1 bytes occurs in each language."""
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in set(languages):
            data, bounds = _text_bytes(batch.column("text").filter(pa.array(languages == lang)))
            if len(data) <= ORDER:
                continue
            gram = np.zeros(len(data) - ORDER, np.int64)
            for j in range(ORDER + 1):
                gram = gram << 8 | data[j : len(gram) + j]
            whole = np.ones(len(gram), bool)  # not across two texts
            for j in range(ORDER):
                crossing = bounds[1:-1] - 1 - j
                whole[crossing[(crossing >= 0) & (crossing < len(gram))]] = False
            grams, n = np.unique(gram[whole], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where these are."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = np.flatnonzero(keys[at] == wanted)
    return hit, at[hit]


class LanguageModel:
    """The known contexts of each language and the bytes after them.

    ``orders`` has for each context length the sorted contexts with their
    escape probability, and the sorted contexts with a next byte and its
    probability.  All keys carry the language's number above 32 bits.
    """

    def __init__(self, languages: list[str], grams: np.ndarray, lang: np.ndarray, counts: np.ndarray):
        self.languages, self.orders = languages, []
        for order in range(ORDER + 1) if len(grams) else ():
            strings, where = np.unique(lang << 32 | grams & (1 << 8 * (order + 1)) - 1, return_inverse=True)
            n = np.bincount(where, counts)
            contexts, group = np.unique(strings >> 32 << 32 | (strings & 0xFFFFFFFF) >> 8, return_inverse=True)
            total, kinds = np.bincount(group, n), np.bincount(group)
            escape, shorter = kinds / (total + kinds), 1 / 256  # before any statistics: all bytes alike
            if order:
                _, _, known, chance = self.orders[-1]
                shorter = chance[np.searchsorted(known, strings >> 32 << 32 | strings & (1 << 8 * order) - 1)]
            self.orders.append((contexts, escape, strings, n / (total + kinds)[group] + escape[group] * shorter))

    def _bits(self, grams: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Code length of the last byte of ``grams`` under each language, given ``before`` bytes of context."""
        chance = np.full((len(self.languages), len(grams)), 1 / 256)
        for order, (contexts, escape, strings, known) in enumerate(self.orders):
            long = np.flatnonzero(before >= order)
            string = grams[long] & (1 << 8 * (order + 1)) - 1
            for i, row in enumerate(chance):
                hit, at = _find(contexts, i << 32 | string >> 8)
                row[long[hit]] *= escape[at]
                inside, at = _find(strings, i << 32 | string[hit])
                row[long[hit[inside]]] = known[at]
        return -np.log2(chance.T).astype(np.float32, order="C")

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of each text (``bounds`` of ``data``) under each language."""
        total = np.zeros((len(bounds) - 1, len(self.languages)))
        for start in range(0, len(data), SLAB):
            end = min(len(data), start + SLAB)
            gram = np.zeros(end - start, np.int64)
            for j in range(ORDER, -1, -1):
                lead = max(0, j - start)
                gram <<= 8
                gram[lead:] |= data[start + lead - j : end - j]
            before = np.full(end - start, ORDER)
            for i in range(ORDER - 1, -1, -1):  # a text begins without context
                first = bounds[:-1] + i - start
                before[first[(first >= 0) & (first < len(before))]] = i
            gram = before << 32 | gram & (1 << 8 * (before + 1)) - 1
            distinct, where = np.unique(gram, return_inverse=True)
            bits = self._bits(distinct & 0xFFFFFFFF, distinct >> 32)[where]
            low, high = np.searchsorted(bounds, start, "right") - 1, np.searchsorted(bounds, end, "left")
            inside = np.arange(low, high)[bounds[low + 1 : high + 1] > np.maximum(bounds[low:high], start)]
            total[inside] += np.add.reduceat(bits, np.maximum(bounds[inside] - start, 0), axis=0, dtype=np.float64)
        return total


def fit(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    About ``sample`` documents of each language are drawn by a hash of their
    doc_id; languages with fewer are used whole.  The counting is distributed,
    and all byte strings of the drawn documents reach the model.
    """
    known = docs.filter("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 40)) / float(1 << 40)
    drawn = known.join(F.broadcast(sizes), "lang").filter(draw * F.col("rows") < sample)
    grams = drawn.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long")
    found = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(found["lang"]))
    code = found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    return LanguageModel(languages, found["gram"].to_numpy(np.int64), code, found["n"].to_numpy(np.float64))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score), one row per row of ``docs``, from whole texts alone.

    ``score`` is the probability of the predicted language given the text, all
    languages being equally likely before.  A null text or one without any
    letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            data, bounds = _text_bytes(batch.column("text"))
            letter = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))])
            has = letter[bounds[1:]] > letter[bounds[:-1]]
            for i in np.flatnonzero(~has & (bounds[1:] > bounds[:-1])):
                has[i] = any(map(str.isalpha, batch.column("text")[i].as_py()))
            best, score = np.full(len(has), len(names) - 1), np.zeros(len(has))
            if model.languages and has.any():
                bits = model.code_lengths(data, bounds)
                odds = np.exp2(bits.min(1, keepdims=True) - bits)
                best = np.where(has, bits.argmin(1), best)
                score = np.where(has, 1 / odds.sum(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
