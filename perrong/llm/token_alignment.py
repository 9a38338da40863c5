"""Aligning the tokens of two tokenizers, and how common each pair of linked tokens is.

Both tokenizers cut the same bytes.  Where tokens of both end, a group ends; all
tokens of one group are linked.  A space between two words always starts a token
of either kind, so alignment works word by word, and every word is tokenized
once for as long as a task remembers it.

The number of documents that link a pair is counted in dense vectors.  A minimal
perfect hash of all distinct pairs gives each its place; the pair stored there
tells whether a looked-up one is known.  Every task adds up one vector, vectors
are summed in a tree, and the sums are looked up for the pairs of each document,
which are stored when its text is aligned.  So every text is aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perrong.llm.portions import portions
from perrong.session import saved

#: A space that starts a token in both tokenizers: between a non-space and a word.
CUT = re.compile(r" (?<=[^ ] )(?=\S)")
#: Characters whose words are looked up together.
SLAB = 1 << 20
#: Bytes of texts that are aligned together.
PORTION = 1 << 22
#: Characters of remembered words after which a task forgets the rare ones.
KEPT = 1 << 22
#: New words that are tokenized as one string.
RUN = 64
#: Links of one group above which equal ids in it are put together before they are paired.
CROSSED = 256
#: Counts that travel in one row.
SLICE = 1 << 18
MIX = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]

OUTPUT = {
    "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
    "n_best": "long", "count_sum": "long", "groups_sha256": "string",
}


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all items of the slices ``starts[i] : starts[i] + lengths[i]``, in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _added_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys``, sorted, and the sum of ``times`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive stretches of the given lengths."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


class PairHash:
    """A minimal perfect hash: each of ``keys`` (distinct, not negative) gets its own number below their count.

    Keys that hash to a cell of their own take it; the others go on to the next,
    smaller level.  A key's number is the count of taken cells before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, before = [], keys.astype(np.int64), 0
        while len(left):
            cells = 2 * len(left) + 1
            cell = self._cell(left, len(self.levels), cells)
            taken = np.bincount(cell, minlength=cells) == 1
            packed = np.packbits(taken, bitorder="little")
            packed = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)
            ones = np.bitwise_count(packed).astype(np.int64)
            self.levels.append((cells, packed, before + np.cumsum(ones) - ones))
            before += int(taken.sum())
            left = left[~taken[cell]]
        self.keys = np.full(len(keys), -1, np.int64)
        self.keys[self._number(keys)] = keys

    @staticmethod
    def _cell(keys: np.ndarray, level: int, cells: int) -> np.ndarray:
        x = (keys.astype(np.uint64) + np.uint64(level + 1) * np.uint64(MIX[1] >> 8)) * np.uint64(MIX[0])
        x = (x ^ (x >> np.uint64(32))) * np.uint64(MIX[1])
        return ((x ^ (x >> np.uint64(29))) % np.uint64(cells)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        number, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (cells, packed, before) in enumerate(self.levels):
            cell = self._cell(keys[open_], level, cells)
            word, bit = packed[cell >> 6], (cell & 63).astype(np.uint64)
            hit = ((word >> bit) & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            number[open_[hit]] = (before[cell >> 6] + np.bitwise_count(lower))[hit]
            open_ = open_[~hit]
        return number

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``, -1 for those it was not made for."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        number = self._number(keys)
        return np.where(self.keys[number] == keys, number, -1)


class Aligner:
    """Two tokenizers, and the alignment of every word that came up so far."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        # The byte-level alphabet: printable Latin-1 characters stand for themselves, other bytes for 256 and up.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in names]
        b = self.b
        self.b_bytes = [
            bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(b.get_piece_size())
        ]
        self.a_length = np.array([len(t) for t in self.a_bytes], np.int64)
        self.b_length = np.array([len(t) for t in self.b_bytes], np.int64)
        #: How ids are written: those of A before another one and last in their group, then those of B.
        written = ((self.a_bytes, ","), (self.a_bytes, "|"), (self.b_bytes, ","), (self.b_bytes, ";"))
        self.marked = [f"{i}{end}" for tokens, end in written for i in range(len(tokens))]
        self.marked_length = np.fromiter(map(len, self.marked), np.int64, len(self.marked))
        #: Numbers of pairs lie below this.
        self.kinds = len(self.a_length) * len(self.b_length)
        self.forget()

    def forget(self, written: bool = False) -> None:
        """Start anew; with ``written`` the groups of words are kept as text too."""
        self.written = written
        self.known: dict[str, int] = {}
        self.kept = 0
        self.lossy, self.groups = np.zeros(0, bool), []
        #: How often each word came up, earlier times counting less.
        self.used = np.zeros(0, np.int64)
        #: Per word: tokens of both kinds, groups, links, entries in ``pairs`` and ``times``.
        self.sizes = np.zeros((0, 5), np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def forget_rare(self) -> None:
        """Keep the words that came up most, half of ``KEPT`` characters at most, under new numbers."""
        length, least = np.fromiter(map(len, self.known), np.int64, len(self.known)), 1
        while length[self.used > least].sum() > KEPT // 2:
            least *= 2
        common, n = self.used > least, self.sizes[:, 4]
        pairs = np.repeat(common, n)
        self.known = dict(zip(compress(self.known, common), range(len(common))))
        self.kept = int(length[common].sum())
        self.lossy, self.groups = self.lossy[common], list(compress(self.groups, common))
        self.sizes, self.used = self.sizes[common], self.used[common] // 2
        self.pairs, self.times = self.pairs[pairs], self.times[pairs]

    def words(self, parts: list[str]) -> np.ndarray:
        """The numbers of words; new ones are tokenized and aligned."""
        numbers = np.fromiter(map(self.known.get, parts, repeat(-1)), np.int64, len(parts))
        missing = np.flatnonzero(numbers < 0)
        new = list(dict.fromkeys(parts[i] for i in missing.tolist()))
        if new:
            self._learn(new)
            numbers[missing] = [self.known[parts[i]] for i in missing.tolist()]
        self.used += np.bincount(numbers, minlength=len(self.used))
        return numbers

    def _learn(self, new: list[str]) -> None:
        # Words without spaces at their ends are cut the same way in a row, which takes half the time.
        rowed = [w for w in new if not w[0].isspace() and w[-1] != " "]
        if len(rowed) < len(new):
            new = rowed + [w for w in new if w[0].isspace() or w[-1] == " "]
        spaced = [" " + w for w in new]
        n_a, ids_a, same_a = self._byte_level(spaced, len(rowed))
        n_b, ids_b, same_b = self._flat(self.b.encode(new, num_threads=1), self.b_bytes, spaced)
        same = same_a & same_b
        if not same.all():
            ids_a, ids_b = ids_a[np.repeat(same, n_a)], ids_b[np.repeat(same, n_b)]
            n_a, n_b = n_a * same, n_b * same
        end_a, end_b = np.cumsum(self.a_length[ids_a]), np.cumsum(self.b_length[ids_b])
        ends = np.zeros(end_a[-1] + 1 if len(end_a) else 1, np.int8)
        ends[end_a] = 1
        ends[end_b] += 1
        shared = ends == 2
        group = np.cumsum(shared) - shared
        group_a, group_b, groups = group[end_a], group[end_b], int(shared.sum())
        group_word = np.zeros(groups, np.int64)
        group_word[group_a] = np.repeat(np.arange(len(new)), n_a)
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        if self.written:
            self.groups += self._written(ids_a, ids_b, group_a, group_b, in_a, in_b, n_a + n_b)

        # Every A id with every B id of its group.
        size_a, size_b = len(self.a_length), len(self.b_length)
        times_a, times_b = np.ones(len(ids_a), np.int64), np.ones(len(ids_b), np.int64)
        if (in_a * in_b).max(initial=0) > CROSSED:
            key_a, times_a = _added_up(group_a * size_a + ids_a, times_a)
            key_b, times_b = _added_up(group_b * size_b + ids_b, times_b)
            group_a, ids_a, ids_b = key_a // size_a, key_a % size_a, key_b % size_b
            in_b = np.bincount(key_b // size_b, minlength=groups)
        width = in_b[group_a]
        partner = _ragged((np.cumsum(in_b) - in_b)[group_a], width)
        pair = np.repeat(ids_a * size_b, width) + ids_b[partner]
        times = np.repeat(times_a, width) * times_b[partner]
        n_pairs = np.bincount(group_word[group_a], width, len(new)).astype(np.int64)
        n_groups = np.bincount(group_word, minlength=len(new))

        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.kept += sum(map(len, new))
        self.lossy = np.concatenate([self.lossy, ~same])
        self.used = np.concatenate([self.used, np.zeros(len(new), np.int64)])
        sizes = np.stack([n_a, n_b, n_groups, _sums(times, n_pairs), n_pairs], 1)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pairs, self.times = np.concatenate([self.pairs, pair]), np.concatenate([self.times, times])

    def _byte_level(self, spaced: list[str], rowed: int) -> tuple[np.ndarray, ...]:
        """What ``_flat`` gives for tokenizer A; the first ``rowed`` words may be tokenized in a row."""
        rows = ["".join(spaced[i : min(i + RUN, rowed)]) for i in range(0, rowed, RUN)] + spaced[rowed:]
        tokens = [e.ids for e in self.a.encode_batch_fast(rows, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(tokens), np.int64)
        if b"".join(map(self.a_bytes.__getitem__, ids.tolist())) == "".join(spaced).encode():
            ends = np.cumsum(pc.binary_length(pa.array(spaced, pa.large_string())).to_numpy())
            n = np.diff(np.searchsorted(np.cumsum(self.a_length[ids]), ends, "right"), prepend=0)
            return n, ids, np.ones(len(n), bool)
        tokens = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        return self._flat(tokens, self.a_bytes, spaced)

    @staticmethod
    def _flat(tokens: list[list[int]], as_bytes: list[bytes], words: list[str]) -> tuple[np.ndarray, ...]:
        """Number of tokens per word, their ids in turn, and whether they give the word back."""
        n = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ids = np.fromiter(chain.from_iterable(tokens), np.int64, n.sum())
        if b"".join(map(as_bytes.__getitem__, ids.tolist())) == "".join(words).encode():
            # Nearly always: no token loses a byte, and none is left over.
            return n, ids, np.ones(len(n), bool)
        same = [b"".join(map(as_bytes.__getitem__, t)) == w.encode() for t, w in zip(tokens, words)]
        return n, ids, np.array(same, bool)

    def _written(self, ids_a, ids_b, group_a, group_b, in_a, in_b, n) -> list[str]:
        """The groups of every word as text; ``n`` tokens of both kinds belong to each."""
        until_a, until_b = np.cumsum(in_a), np.cumsum(in_b)
        place_a = np.arange(len(ids_a)) + (until_b - in_b)[group_a]
        place_b = np.arange(len(ids_b)) + until_a[group_b]
        size_a, size_b = len(self.a_length), len(self.b_length)
        marked = np.zeros(len(ids_a) + len(ids_b), np.int64)
        marked[place_a], marked[place_b] = ids_a, ids_b + 2 * size_a
        marked[place_a[until_a - 1]] += size_a
        marked[place_b[until_b - 1]] += size_b
        text = "".join(map(self.marked.__getitem__, marked.tolist()))
        length = _sums(self.marked_length[marked], n)
        ends = np.cumsum(length)
        return [text[i:j] for i, j in zip((ends - length).tolist(), (ends - (length > 0)).tolist())]

    def texts(self, texts) -> list[np.ndarray]:
        """The word numbers of each text; none where a tokenizer would not give back its bytes."""
        if self.kept > KEPT:
            self.forget_rare()
        found, held, sizes, waiting = [[] for _ in texts], [], [], 0
        owners = []

        def look_up() -> None:
            nonlocal held, sizes, owners, waiting
            numbers = self.words(held)
            for owner, part in zip(owners, np.split(numbers, np.cumsum(sizes)[:-1]) if sizes else []):
                found[owner].append(part)
            held, sizes, owners, waiting = [], [], [], 0

        for i, text in enumerate(texts):
            at = 0
            while text and at < len(text):
                cut = CUT.search(text, at + SLAB) if len(text) - at > SLAB else None
                part = text[at : cut.start()] if cut else text[at:] if at else text
                at = cut.end() if cut else len(text)
                words = CUT.split(part)
                held += words
                sizes.append(len(words))
                owners.append(i)
                waiting += len(part)
                if waiting >= SLAB:
                    look_up()
        look_up()
        none = np.zeros(0, np.int64)
        found = [np.concatenate(f) if len(f) > 1 else f[0] if f else none for f in found]
        return [none if len(f) and self.lossy[f].any() else f for f in found]


def _aligner(shared) -> Aligner:
    """The aligner of this worker process, kept from task to task."""
    held = shared.value
    if "aligner" not in held:
        held["aligner"] = Aligner(held["byte_level"], held["pieces"])
        held["aligner"].forget(written=True)
    return held["aligner"]


def _aligned(shared):
    """Maps batches of texts to their figures, and the different linked pairs of each with their links."""

    def run(batches):
        aligner = _aligner(shared)
        for batch in portions(batches, PORTION):
            texts = aligner.texts(batch.column("text").to_pylist())
            sizes, kinds = aligner.sizes, aligner.kinds
            n, length = sizes[:, 4], np.fromiter(map(len, texts), np.int64, len(texts))
            words = np.concatenate([*texts, length[:0]])
            figures = [pa.array(_sums(sizes[words, i], length)) for i in range(4)]
            digests = pa.array([_digest(aligner.groups, words) for words in texts], pa.string())

            text = np.repeat(np.arange(len(texts)), length)
            words, often = np.unique(text * len(n) + words, return_counts=True)
            text, words = words // len(n), words % len(n)
            at = _ragged((np.cumsum(n) - n)[words], n[words])
            found, times = _added_up(
                np.repeat(text * kinds, n[words]) + aligner.pairs[at], np.repeat(often, n[words]) * aligner.times[at]
            )
            bounds = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * kinds).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in (found % kinds, times)]
            none = pa.array(np.zeros(len(texts), np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *figures, none, none, digests, *lists], ["doc_id", *OUTPUT, "pairs", "times"]
            )

    return run


def _document_counts(numbers):
    """Maps the pairs of documents to how many of them hold each, as slices of one vector per task."""

    def run(batches):
        pair_hash = _pair_hash(numbers.value)
        counts = np.zeros(len(pair_hash.keys), np.int64)
        for batch in batches:
            found = pair_hash.find(batch.column("pairs").flatten().to_numpy())
            counts += np.bincount(found[found >= 0], minlength=len(counts))
        yield _slices(counts)

    return run


def _slices(counts: np.ndarray) -> pa.RecordBatch:
    parts = [counts[i : i + SLICE].tobytes() for i in range(0, len(counts), SLICE)]
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"]
    )


def _add_up(batches):
    """Sums the vectors of every slice that a task holds."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            more = np.frombuffer(counts.as_buffer(), np.int64)
            sums[number] = sums[number] + more if number in sums else more
    for number, counts in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["slice", "counts"]
        )


def _pair_hash(held: dict) -> PairHash:
    """The hash of the keys in ``held``, made once per worker process."""
    if "hash" not in held:
        held["hash"] = PairHash(held["keys"])
    return held["hash"]


def _look_up(numbers, size_a: int, size_b: int):
    """Maps aligned documents to themselves, with the figures on counts added to what is there."""

    def run(batches):
        pair_hash, counts = _pair_hash(numbers.value), numbers.value["counts"]
        best = np.zeros(size_a, np.int64)
        np.maximum.at(best, pair_hash.keys // size_b, counts)
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            length = pc.list_value_length(batch.column("pairs")).to_numpy().astype(np.int64)
            place = pair_hash.find(pairs)
            count = np.where(place >= 0, counts[place] if len(counts) else 0, 0)
            top = (place >= 0) & (count == best[pairs // size_b])
            for name, more in (("n_best", times * top), ("count_sum", times * count)):
                more = pa.array(batch.column(name).to_numpy() + _sums(more, length))
                batch = batch.set_column(batch.schema.get_field_index(name), name, more)
            yield batch

    return run


def _digest(groups: list[str], words: np.ndarray) -> str:
    if not len(words):
        return ""
    digest = hashlib.sha256()
    for start in range(0, len(words), 1 << 16):
        part = ";".join([groups[w] for w in words[start : start + (1 << 16)].tolist()])
        digest.update((";" + part if start else part).encode())
    return digest.hexdigest()


def align_documents(
    docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, pairs_at_once: int = 1 << 23
) -> DataFrame:
    """How two tokenizers cut each text: one row per row of ``docs``.

    Columns: doc_id; n_a, n_b, n_groups, n_links (tokens, groups, linked
    occurrences); n_best, links whose pair is in as many documents as any pair of
    its A id; count_sum, the documents of the pair summed over links; and
    groups_sha256, a digest of the groups written as ``a1,a2|b1;a3|b2``.

    Tokenizer A is a byte-level BPE file of ``tokenizers``, B a SentencePiece
    model; both default to files in the folder TOKENIZER_DIR names and are sent
    to the tasks.  A text that is null, empty or not given back byte by byte has
    no tokens: zeros and an empty digest.  Every row counts as a document.

    At most about ``pairs_at_once`` pairs are hashed, counted and sent to the
    tasks together.  More take further passes, split by A id, so memory does not
    grow with the corpus.
    """
    spark, folder = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        files = {"byte_level": f.read()}
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        files["pieces"] = f.read()
    shared, aligner = spark.sparkContext.broadcast(files), Aligner(**files)
    size_a, size_b = len(aligner.a_length), len(aligner.b_length)

    columns = {"doc_id": "long", **OUTPUT, "pairs": "array<long>", "times": "array<long>"}
    schema = ", ".join(f"{c} {t}" for c, t in columns.items())
    rows = linked = saved(docs.select("doc_id", "text").mapInArrow(_aligned(shared), schema), "token_alignment")
    pairs = saved(linked.select(F.explode("pairs").alias("pair")).distinct(), "token_pairs")
    passes = max(1, -(-pairs.count() // pairs_at_once))
    # One vector per task: as many tasks as keep all cores busy, whatever the number of files.
    tasks = 4 * spark.sparkContext.defaultParallelism
    part = F.pmod(F.xxhash64(F.expr(f"pair div {size_b}")), F.lit(passes))
    for number in range(passes):
        keys = np.sort(pairs.filter(part == number).toArrow().column("pair").to_numpy())
        numbers = spark.sparkContext.broadcast({"keys": keys})
        vectors = linked.select("pairs").coalesce(tasks)
        vectors = vectors.mapInArrow(_document_counts(numbers), "slice int, counts binary")
        branch = F.floor(F.spark_partition_id() / F.ceil(F.sqrt(F.lit(tasks))))
        sums = vectors.repartition("slice", branch).mapInArrow(_add_up, vectors.schema)
        sums = sums.repartition("slice").mapInArrow(_add_up, vectors.schema).collect()
        counts = np.frombuffer(b"".join(bytes(r["counts"]) for r in sorted(sums)), np.int64)
        numbers = spark.sparkContext.broadcast({"keys": keys, "counts": counts})
        rows = rows.mapInArrow(_look_up(numbers, size_a, size_b), schema)
        if number + 1 < passes:
            rows = saved(rows, "token_alignment")
    return rows.select("doc_id", *OUTPUT)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
