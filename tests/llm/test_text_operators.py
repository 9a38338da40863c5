"""Mixing, duplicates, repeated passages and strings on small made-up rows with odd ones among them."""

import hashlib
import os
import random

from pyspark.sql import functions as F

from perrong.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from perrong.llm.line_dedup import without_repeated_lines
from perrong.llm.mixing import mixed_documents, mixed_sizes
from perrong.llm.queries import documents
from perrong.llm.substring_dedup import without_repeated_strings
from perrong.llm.suffix_array import repeated_starts, suffix_array
from tests.helpers import assert_same, duckdb_answer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_exact_duplicates_match_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        if os.path.isdir(root):
            got = exact_duplicates(documents(spark, root), frequent=5, counters=50)
            assert_same(got, duckdb_answer(EXACT_DUPLICATES_SQL, root))


def test_exact_duplicates_of_null_empty_and_case(spark):
    rows = [(1, None), (2, ""), (3, "Ab É"), (4, "aB É"), (5, "ab é"), (None, "only")]
    got = {r["doc_id"]: r for r in exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True), None: (None, 1, False),
    }
    assert got[4]["text_sha256"] == hashlib.sha256("ab É".encode()).hexdigest()


def test_mix_meets_targets_in_whole_copies(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([1, 5, 40, 300]), None, rng.choice(["a", "b", "B", "c", None]), 0) for i in range(600)]
    rows += [(1000 + i, " ", None, "blank", 0) for i in range(3)] + [(2000, None, None, "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("key", "target", "copies", "size", "row", "tilt"):
        docs = docs.withColumn(name, F.lit("clash"))
    mix = mixed_sizes(docs).collect()
    assert mix == mixed_sizes(docs).collect() and len(mix) == len(rows)
    total, taken = sum(r["size"] for r in mix), {}
    for r in mix:
        assert 0 <= r["copies"] <= 3 and (r["size"] or not r["copies"])
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    targets = {r["source"]: (r["source_size"], r["target"]) for r in mix}
    weight = dict(zip(["B", "a", "b", "blank", "c", None], [1, 2, 3, 1, 2, 3]))
    assert abs(sum(t for _, t in targets.values()) - total) < 1e-3
    free = {s: t / weight[s] for s, (size, t) in targets.items() if t < 3 * size}
    assert max(free.values()) - min(free.values()) < 1e-3
    assert all(abs(taken[s] - t) <= max(3, 0.02 * t) for s, (_, t) in targets.items())
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns and copies.count() == sum(r["copies"] for r in mix)
    assert copies.filter("key = 'clash' and target = 'clash' and copies = 'clash'").count() == copies.count()


def test_mix_of_nothing(spark):
    assert mixed_sizes(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [r["copies"] for r in mixed_sizes(spark.createDataFrame([(1, None, None, None, 0)], SCHEMA)).collect()] == [0]


def test_later_line_windows_go(spark):
    rows = [
        (1, "a\nb\nc\nd\nown"), (2, "x\n a\nb \n\nc\nd\ny"), (3, "a\nb\nno"), (4, "p\nq\nr\np\nq\nr"), (5, None), (6, ""),
        (7, "a\nb\nc"), (None, "a\nb\nc"),
    ]
    docs = spark.createDataFrame([(*r, "keep") for r in rows], "doc_id long, text string, lines string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_lines(docs).collect()}
    assert got == {
        1: ("a\nb\nc\nd\nown", 0), 2: ("x\n\ny", 4), 3: ("a\nb\nno", 0), 4: ("p\nq\nr", 3), 5: (None, 0), 6: ("", 0),
        7: ("", 3), None: ("a\nb\nc", 0),
    }


def test_later_copies_of_short_texts_go(spark):
    rows = [(1, "one line"), (2, " one line\n"), (3, "p\nq"), (4, "p\n\nq"), (5, "q\np"), (6, "p"), (7, "p\nq\nr"), (8, " ")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in got} == dict(
        (i, {2: ("", 1), 4: ("", 2)}.get(i, (text, 0))) for i, text in rows
    )


def test_suffix_arrays_of_random_texts():
    import numpy as np

    rng = random.Random(4)
    for _ in range(300):
        text = [rng.randrange(1, rng.choice([2, 3, 200])) for _ in range(rng.randrange(50))] + [0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(25))) for _ in range(rng.randrange(5))]
        places = {}
        for i, t in enumerate(texts):
            for j in range(len(t) - 4):
                places.setdefault(t[j : j + 5], []).append((i, j))
        want = sorted(p for group in places.values() if len(group) > 1 for p in group)
        assert sorted(zip(*(x.tolist() for x in repeated_starts(texts, 5)))) == want


def cut_by_hand(rows, length):
    seen, covered = {}, {i: bytearray(len((t or "").encode())) for i, t in rows}
    for i, t in rows:
        data = (t or "").encode()
        for j in range(len(data) - length + 1):
            seen.setdefault(data[j : j + length], []).append((i, j))
    for places in seen.values():
        for i, j in places if len(places) > 1 else []:
            covered[i][j : j + length] = b"\1" * length
    out = {}
    for i, t in rows:
        data, gone = (t or "").encode(), covered[i]
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for before, g in zip(b"\0" + bytes(gone), gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_strings_match_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"wörd{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [text(60) for _ in range(4)]
    rows = [(i, text(rng.randrange(60)) + rng.choice([*shared, ""]) + text(rng.randrange(40))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "z" * 3000), (103, rows[0][1]), (104, shared[0][5:] * 2)]
    want = cut_by_hand(rows, 120)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for crowded in (4000, 2):  # with suffix arrays, and string by string
        monkeypatch.setattr("perrong.llm.substring_dedup.CROWDED", crowded)
        got = without_repeated_strings(docs, 120).drop("kept").collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want


def test_columns_named_like_figures_keep_their_values(spark):
    rows = [(i, "one\ntwo\nthree", "a", "b", "c") for i in range(2)] + [(None, None, "a", "b", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, n_lines string, `h1.x` string")
    got = without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    want = [(0, "one\ntwo\nthree", "a", "b", "c", 0), (1, "", "a", "b", "c", 3), (None, None, "a", "b", "c", 0)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_duplicates, without_repeated_lines, without_repeated_strings, mixed_documents):
        assert operator(none).collect() == []
