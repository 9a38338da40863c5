"""A quality classifier on statistics of whole texts.

Random Fourier features turn the statistics into a linear model of a Gaussian
kernel.  Ridge regression on them needs only sums over the labelled rows, which
partitions add up on their own; isotonic regression then turns raw scores into
probabilities.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.session import saved

#: What ``text_statistics`` measures, in order.
STATISTICS = [
    "log_bytes", "lower", "upper", "digits", "blanks", "stops", "symbols", "other", "log_words",
    "word_length", "distinct_words", "repeated_neighbours", "most_common_byte", "byte_entropy", "line_length",
]

FEATURES = 256
#: Texts of this many bytes get half the weight of long ones.
SHORT_BYTES = 50
#: Width of the Gaussian kernel in standard deviations, per root of the number of statistics.
KERNEL_WIDTH = 2.0
RIDGE = 1e-5
CALIBRATION_BINS = 400
SEED = 11


def _byte_groups() -> np.ndarray:
    """For each byte, the index of its group among lower ... other in STATISTICS, from 0."""
    group = np.full(256, 5)
    group[128:] = 6
    group[97:123], group[65:91], group[48:58] = 0, 1, 2
    group[[9, 10, 11, 12, 13, 32]] = 3
    group[[ord(c) for c in ".,;:'\"-()?"]] = 4
    return group


GROUPS = _byte_groups()


def text_statistics(text: str | None) -> list[float]:
    """The numbers that describe a text's quality; all zero for a null or empty one."""
    if not text:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data, minlength=256)
    shares = np.bincount(GROUPS, counts, 7) / len(data)
    p = counts[counts > 0] / len(data)
    words = text.split()
    n = max(1, len(words))
    same = sum(map(str.__eq__, words, words[1:]))
    return [
        np.log1p(len(data)), *shares, np.log1p(len(words)), np.log1p(len(data) / n), len(set(words)) / n**0.9,
        same / n, counts[33:].max() / len(data), float(-(p * np.log2(p)).sum()), np.log1p(len(data) / (counts[10] + 1)),
    ]


def _measure(batches):
    for batch in batches:
        rows = [text_statistics(t.as_py()) for t in batch.column(1)]
        values = pa.array(rows, pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "stats"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats), one row per row of ``docs``."""
    return saved(docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, stats array<double>"), "quality")


class QualityModel:
    """Weights of the fitted classifier; small, and the same for any number of documents."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.scale = mean, scale
        self.directions = rng.normal(0, 1 / KERNEL_WIDTH / np.sqrt(len(mean)), (len(mean), FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.edges, self.levels = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant.

        Far outliers are drawn in, and so are the statistics of short texts,
        which vary by chance.
        """
        size = np.expm1(stats[:, :1])
        x = np.clip((stats - self.mean) / self.scale, -8, 8) * (size / (size + SHORT_BYTES))
        waves = np.sqrt(2 / FEATURES) * np.cos(x @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability that a text is of good quality."""
        return np.interp(self.raw(stats), self.edges, self.levels)


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to ``sums / counts``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for s, n in zip(sums, counts):
        pools.append([s, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            s2, n2, k2 = pools.pop()
            pools[-1] = [pools[-1][0] + s2, pools[-1][1] + n2, pools[-1][2] + k2]
    return np.concatenate([np.full(int(k), s / n) for s, n, k in pools])


def _matrix(batch) -> np.ndarray:
    values = batch.column("stats").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, len(STATISTICS))


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the rows of ``stats`` whose doc_id has a ``quality`` of 0 or 1 in ``labels``.

    Every labelled row counts.  Without labels every text scores 0.5.
    """
    known = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("y"))
    rows = saved(stats.join(known, "doc_id").select("stats", "y"), "quality_labelled")
    column = [F.col("stats")[i] for i in range(len(STATISTICS))]
    moments = rows.agg(*[F.avg(c) for c in column], *[F.stddev_pop(c) for c in column]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    found = np.array(moments, float).reshape(2, -1)
    model = QualityModel(found[0], np.maximum(found[1], 1e-6))

    def partial_sums(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch))
            total += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"]
        )

    def added(row, pdf):
        import pandas as pd

        return pd.DataFrame({"row": [row[0]], "sums": [np.sum(np.stack(pdf["sums"]), axis=0)]})

    schema = "row long, sums array<double>"
    # Few large tasks, so that there are no more sums to add up when there is more to learn from.
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    equations = rows.coalesce(tasks).mapInArrow(partial_sums, schema).groupBy("row").applyInPandas(added, schema)
    system = np.array([r["sums"] for r in sorted(equations.collect(), key=lambda r: r["row"])])
    left, right = system[:, :-1], system[:, -1]
    penalty = RIDGE * left[-1, -1] * np.eye(len(left)) / FEATURES
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(left + penalty + 1e-9 * np.eye(len(left)), right)

    def binned(batches):
        for batch in batches:
            raw = np.clip(model.raw(_matrix(batch)), -0.5, 1.5)
            place = ((raw + 0.5) / 2 * (CALIBRATION_BINS - 1)).round().astype("int64")
            yield pa.RecordBatch.from_arrays([pa.array(place), batch.column("y")], ["bin", "y"])

    bins = rows.mapInArrow(binned, "bin long, y double").groupBy("bin").agg(F.sum("y"), F.count("y"))
    bin_of, good, count = np.array(sorted(tuple(r) for r in bins.collect())).T
    model.edges = bin_of / (CALIBRATION_BINS - 1) * 2 - 0.5
    model.levels = isotonic(good, count)
    return model


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score), one row per row of ``stats``."""

    def run(batches):
        for batch in batches:
            found = pa.array(model.score(_matrix(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier learned from ``labels`` does not reject."""
    stats = document_statistics(docs)
    rejected = score(stats, fit(stats, labels)).filter("score < 0.5").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
