"""SimHash fingerprints, close pairs and near-duplicate groups against plain Python."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from perrong.llm.near_dedup import near_duplicates, one_of_each_group
from perrong.llm.simhash import near_pairs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: copies, a near copy, short, blank, null and odd white space.
LONG = " ".join(f"word{i * 7 % 501}" for i in range(600))
TEXTS = [
    (1, LONG), (2, LONG.upper()), (3, LONG + " tail"), (4, "one two three"), (5, "One\ttwo\n three"),
    (6, ""), (7, None), (8, " \t\n"), (9, "a b c d e"), (10, "ÄÖ ä b c d"), (11, "completely other words here now"),
]


def fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lower)
    if not words:
        return 0
    terms = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(t.encode(), 42) for t in terms]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    prints = {i: fingerprint(t) for i, t in TEXTS}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(TEXTS + [(1, LONG)], "doc_id long, text string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert group[3] == group[2] == 1 and group[8] == 6


def test_all_close_pairs_once(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for bits in (1, 3, 4, 5):
            q = p
            for b in rng.sample(range(64), bits):
                q ^= 1 << b
            prints.add(q)
    signed = [p - (1 << 64 if p >> 63 else 0) for p in prints]
    want = sorted(
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    )
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    assert sorted((r["a"], r["b"]) for r in near_pairs(df, 4, 7).collect()) == want


def test_tables_of_fingerprints_are_never_broadcast(spark, capsys):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    near_pairs(prints, 4, 7).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_row_of_each_group_stays_with_all_columns(spark):
    rows = [(i, t, "x", "y") for i, t in TEXTS] + [(None, "no id", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 4, 6, 9, 10, 11, None}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
