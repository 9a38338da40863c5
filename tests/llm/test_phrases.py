"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from perrong.llm import phrases
from perrong.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, n string, phrase string"


def plain_collocations(rows, min_count, longest, top):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for length in range(1, longest + 1):
                for i in range(len(words) - length + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i : i + length])] += 1
    out = []
    for lang, f in counts.items():
        frequent, found = {p: a for p, a in f.items() if a >= min_count}, []
        for p, a in frequent.items():
            inside = (b for q, b in frequent.items() if len(q) > len(p) and " %s " % " ".join(p) in " %s " % " ".join(q))
            if len(p) > 1 and not any(100 * b >= 80 * a for b in inside):
                cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(2)
    words = ["New", "york", "City", "the", "of", "été", "ÉTÉ", "a-b", "x\x00y", "of\tthe", "end.", "then,", "\n", "東京", "  ", "..."]
    weights = [9, 7, 5, 9, 8, 3, 2, 2, 1, 2, 2, 2, 1, 2, 2, 1]
    rows = [
        (i, " ".join(rng.choices(words, weights, k=rng.randrange(60))), rng.choice(["en", "en", "fr", None, "und"]), "?", "?")
        for i in range(150)
    ]
    rows += [(500 + i, "one fixed sentence that every page repeats", "en", "?", "?") for i in range(20)]
    return rows + [(1000, None, "en", "?", "?"), (None, "", None, "?", "?"), (1001, "of the " * 200, "de", "?", "?")]


@pytest.mark.parametrize("at_once, slab, held, dense", [(1 << 20, 1 << 22, 1 << 22, 1 << 12), (5, 40, 30, 2)])
def test_collocations_match_plain_counts(spark, monkeypatch, at_once, slab, held, dense):
    for name, value in {"SLAB": slab, "PAIRS_HELD": held, "WORDS_HELD": held, "DENSE": dense}.items():
        monkeypatch.setattr(phrases, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations(docs, min_count=6, top=25, at_once=at_once)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 6, 4, 25)


def test_no_phrases(spark):
    for rows in [], [(1, "too few words", "en", "?", "?")]:
        assert collocations(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_no_task_adds_up_more_than_its_share_of_pairs(spark):
    heads, nexts = (x.astype(np.int32) for x in np.divmod(np.arange(4096), 64))
    rows = spark.createDataFrame([(heads.tobytes(), nexts.tobytes())] * 3, "heads binary, nexts binary")
    pairs = phrases.frequent_pairs(rows, np.int32, 1, 16, 3).groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("pairs"), F.min("n"), F.max("n")
    )
    found = pairs.collect()
    assert sum(r["pairs"] for r in found) == 4096 and {(r[2], r[3]) for r in found} == {(3, 3)}
    assert len(found) > 8 and max(r["pairs"] for r in found) < 1024
