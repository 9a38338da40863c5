"""Encoding texts into SentencePiece vocabulary pieces with merge dropout, and back.

A word starts as single characters; the best-scored pair of neighbours that
forms a piece merges first, until no pair is left.  With dropout, a keyed hash
skips some of these merges, drawn anew for every occurrence of a word, so a word
is segmented in different ways at different places.  Every segmentation decodes
to the exact text, and reruns with the same seed agree.

Occurrences that made the same choices so far share one state, and states are
kept for later texts.  Only a choice that no occurrence made before costs a
merge; all others are looked up.
"""

from __future__ import annotations

import heapq
import os
import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How SentencePiece writes a space.
SPACE = "▁"
#: Characters that are encoded together.
SLAB = 1 << 21
#: Words with more characters are merged one by one with a heap.
LONG_WORD = 48
#: Symbols in kept states after which they are built anew, which bounds their memory.
KEPT_SYMBOLS = 1 << 23
NO_MERGE = np.iinfo(np.int64).max
MASK = (1 << 64) - 1
MIX = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]

#: A space between two words, where a long text can be cut.
CUT = re.compile("(?<=[^ ]) (?=[^ ])")
#: Words with all but the first of the spaces before them.
SPACED = re.compile(" ( *[^ ]*)")


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all items of the slices ``starts[i] : starts[i] + lengths[i]``, in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _skipped(keys: np.ndarray, choice: int | np.ndarray, dropout: float) -> np.ndarray:
    """Whether the occurrences with these keys skip the merge that is their choice number ``choice``."""
    if not dropout:
        return np.zeros(np.broadcast(keys, choice).shape, bool)
    x = keys + np.asarray(choice, np.uint64) * np.uint64(MIX[0])
    for shift, factor in ((30, MIX[2]), (27, MIX[3])):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) < np.uint64(int(dropout * (1 << 53)))


class States:
    """Words on their way from characters to pieces, as arrays that grow.

    A state holds the symbols of a word and what each forms with the next one,
    -1 for nothing or a skipped merge.  ``best`` is the place of the merge that
    is due, -1 at the end.  ``after`` leads from twice the state to the one with
    this merge done, and from the odd number above to the one with it skipped.
    """

    def __init__(self):
        self.root: dict[str, int] = {}
        self.count = self.filled = 0
        self.start, self.length = np.zeros(1 << 10, np.int64), np.zeros(1 << 10, np.int32)
        self.best, self.after = np.full(1 << 10, -1, np.int32), np.full((1 << 10, 2), -1, np.int32)
        self.symbols, self.formed = np.zeros(1 << 12, np.int32), np.zeros(1 << 12, np.int32)

    def add(self, symbols: np.ndarray, formed: np.ndarray, length: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The numbers of new states, given their symbols in turn."""
        count, filled = self.count + len(length), self.filled + len(symbols)
        for names, size in ((("start", "length", "best", "after"), count), (("symbols", "formed"), filled)):
            for name in names if size > len(getattr(self, names[0])) else ():
                old = getattr(self, name)
                grown = np.full((max(size, len(old) * 3 // 2), *old.shape[1:]), -1, old.dtype)
                grown[: len(old)] = old
                setattr(self, name, grown)
        new = slice(self.count, count)
        self.start[new], self.length[new], self.best[new] = self.filled + np.cumsum(length) - length, length, best
        self.symbols[self.filled : filled], self.formed[self.filled : filled] = symbols, formed
        self.count, self.filled = count, filled
        return np.arange(new.start, count)


class Pieces:
    """Lookup tables of a byte-fallback BPE vocabulary; ``load`` reads a model file."""

    def __init__(self, names: list[str], scores: list[float], bytes_at: dict[int, int], special: set[int]):
        self.size = len(names)
        plain = {p: i for i, p in enumerate(names) if i not in bytes_at and i not in special}
        order = {s: k for k, s in enumerate(sorted({scores[i] for i in plain.values()}, reverse=True))}
        self.rank = np.array([order.get(s, 0) for s in scores], np.int64)
        self.byte_piece = np.zeros(256, np.int64)
        for i, b in bytes_at.items():
            self.byte_piece[b] = i
        # Characters without a piece of their own become size + code point and never merge.
        self.piece_of_char = np.arange(self.size, self.size + 0x110000)
        for p, i in plain.items():
            if len(p) == 1 and p != SPACE:
                self.piece_of_char[ord(p)] = i
        self.piece_of_char[32] = plain[SPACE]
        pairs = {}
        for p, i in plain.items():
            for cut in range(1, len(p)):
                left, right = plain.get(p[:cut]), plain.get(p[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
        self.shift = 64 - max(4, (4 * len(pairs)).bit_length())
        self.pair_key = np.full(1 << 64 - self.shift, -1, np.int64)
        self.pair_piece = np.full(1 << 64 - self.shift, -1, np.int64)
        for key, i in pairs.items():
            slot = (key * MIX[0] & MASK) >> self.shift
            while self.pair_key[slot] >= 0:
                slot = (slot + 1) % len(self.pair_key)
            self.pair_key[slot], self.pair_piece[slot] = key, i
        text = [bytes([bytes_at[i]]) if i in bytes_at else b"" if i in special else p.replace(SPACE, " ").encode()
                for i, p in enumerate(names)]
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.text_length = np.array([len(t) for t in text], np.int64)
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.states = States()

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_file=path)
        ids = range(m.get_piece_size())
        as_byte = {i: int(m.id_to_piece(i)[3:5], 16) for i in ids if m.is_byte(i)}
        special = {i for i in ids if m.is_control(i) or m.is_unknown(i) or m.is_unused(i)}
        return cls([m.id_to_piece(i) for i in ids], [m.get_score(i) for i in ids], as_byte, special)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -2)
        slot = ((key.astype(np.uint64) * np.uint64(MIX[0])) >> np.uint64(self.shift)).astype(np.int64)
        found = np.where(self.pair_key[slot] == key, self.pair_piece[slot], -1)
        open_ = np.flatnonzero((self.pair_key[slot] != key) & (self.pair_key[slot] >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.pair_key)
            at = self.pair_key[slot[open_]]
            hit = at == key[open_]
            found[open_[hit]] = self.pair_piece[slot[open_[hit]]]
            open_ = open_[~hit & (at >= 0)]
        return found

    def _merge_long(self, symbols: np.ndarray, key: np.uint64, dropout: float) -> list[int]:
        """Segment one word with a heap of candidate merges: n log n for n characters."""
        piece, after = list(map(int, symbols)), list(range(1, len(symbols) + 1))
        before, alive, heap = list(range(-1, len(symbols) - 1)), [True] * len(symbols), []
        # Each merge makes at most two new candidates.
        skips = iter(_skipped(key, np.arange(3 * len(symbols)), dropout).tolist())

        def offer(at: np.ndarray) -> None:
            left = np.array([piece[i] for i in at])
            right = np.array([piece[after[i]] for i in at])
            for i, a, b, m in zip(at.tolist(), left.tolist(), right.tolist(), self.merged(left, right).tolist()):
                if m >= 0:
                    heapq.heappush(heap, (int(self.rank[m]), i, a, b, m))

        offer(np.arange(len(piece) - 1))
        while heap:
            _, i, a, b, m = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or j >= len(piece) or piece[i] != a or piece[j] != b or next(skips):
                continue
            piece[i], alive[j], after[i] = m, False, after[j]
            if after[j] < len(piece):
                before[after[j]] = i
            offer(np.array([k for k in (before[i], i) if k >= 0 and after[k] < len(piece)], np.int64))
        return [p for p, a in zip(piece, alive) if a]

    def _symbols(self, words: list[str]) -> np.ndarray:
        """The characters of all ``words`` in turn, each word after one space."""
        points = np.frombuffer((" " + " ".join(words)).encode("utf-32-le", "surrogatepass"), np.uint32)
        return self.piece_of_char[points]

    def _add_states(self, symbols: np.ndarray, formed: np.ndarray, length: np.ndarray, changed: np.ndarray) -> np.ndarray:
        """New states, after looking up what the symbols at ``changed`` form with the next ones."""
        start = np.cumsum(length) - length
        last = np.zeros(len(symbols), bool)
        last[start + length - 1] = True
        formed[changed] = -1
        changed = changed[~last[changed]]
        formed[changed] = self.merged(symbols[changed], symbols[changed + 1])
        order = np.where(formed >= 0, (self.rank[formed] << 32) | np.arange(len(formed)), NO_MERGE)
        best = np.minimum.reduceat(order, start)
        return self.states.add(symbols, formed, length, np.where(best == NO_MERGE, -1, (best & 0xFFFFFFFF) - start))

    def _roots(self, words: list[str]) -> np.ndarray:
        """The states in which ``words`` are single characters; -1 for long words."""
        root = self.states.root
        new = [w for w in words if w not in root]
        short = [w for w in new if len(w) < LONG_WORD]
        root.update(dict.fromkeys(new, -1))
        if short:
            symbols, length = self._symbols(short), np.fromiter(map(len, short), np.int64, len(short)) + 1
            added = self._add_states(symbols, np.full(len(symbols), -1), length, np.arange(len(symbols)))
            root.update(zip(short, added.tolist()))
        return np.fromiter(map(root.__getitem__, words), np.int64, len(words))

    def _follow(self, state: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """New states after doing or skipping the merges that are due in ``state``."""
        s, length = self.states, self.states.length[state].astype(np.int64)
        at = _ragged(s.start[state], length)
        symbols, formed = s.symbols[at].astype(np.int64), s.formed[at].astype(np.int64)
        due = np.cumsum(length) - length + s.best[state]
        formed[due[skip]] = -1
        due = due[~skip]
        symbols[due] = formed[due]
        keep = np.ones(len(symbols), bool)
        keep[due + 1] = False
        due = (np.cumsum(keep) - 1)[due]
        return self._add_states(symbols[keep], formed[keep], length - ~skip, np.concatenate([due[due > 0] - 1, due]))

    def _segment(self, state: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """The final state of each occurrence that starts in ``state``."""
        s, state, choice = self.states, state.copy(), 0
        open_ = np.flatnonzero(s.best[state] >= 0)
        at, keys = state[open_], keys[open_]
        while len(open_):
            way = 2 * at + _skipped(keys, choice, dropout)
            at = s.after.reshape(-1)[way]
            new = way[at < 0]
            if len(new):
                s.after.reshape(-1)[new] = np.arange(len(new))  # one of those that go the same new way takes it
                new = new[s.after.reshape(-1)[new] == np.arange(len(new))]
                found = self._follow(new >> 1, (new & 1).astype(bool))
                s.after.reshape(-1)[new] = found
                at = s.after.reshape(-1)[way]
            more = s.best[at] >= 0
            state[open_[~more]] = at[~more]
            open_, at, keys, choice = open_[more], at[more].astype(np.int64), keys[more], choice + 1
        return state

    def _with_bytes(self, symbols: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell out characters without a piece as the pieces of their UTF-8 bytes."""
        bare = np.flatnonzero(symbols >= self.size)
        if not len(bare):
            return symbols, count
        kinds, kind = np.unique(symbols[bare] - self.size, return_inverse=True)
        spelled = [chr(c).encode("utf-8", "replace") for c in kinds.tolist()]
        length = np.fromiter(map(len, spelled), np.int64, len(spelled))
        size = np.ones(len(symbols), np.int64)
        size[bare] = length[kind]
        at = np.repeat(np.arange(len(symbols)), size)
        out = symbols[at]
        data = np.frombuffer(b"".join(spelled), np.uint8)
        out[out >= self.size] = self.byte_piece[data[_ragged((np.cumsum(length) - length)[kind], length[kind])]]
        word = np.repeat(np.arange(len(count)), count)[at]
        return out, np.bincount(word, minlength=len(count))

    def encode(
        self, texts: list[str], dropout: float = 0.0, seed: int = 0, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all ``texts`` in turn and their number per text.

        The merges that a word skips depend on ``seed`` and on the text's key
        (by default its number) plus the word's place in the text.
        """
        words, sizes = [], []
        for t in texts:
            parts = SPACED.findall(" " + t) if "  " in t or t[:1] == " " else t.split(" ") if t else []
            words += parts
            sizes.append(len(parts))
        sizes = np.array(sizes, np.int64)
        if not words:
            return np.zeros(0, np.int64), sizes
        if self.states.filled > KEPT_SYMBOLS:
            self.states = States()
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        word, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        length = np.fromiter(map(len, names), np.int64, len(names))[word] + 1
        place, text = np.cumsum(length) - length, np.repeat(np.arange(len(sizes)), sizes)
        begin = np.concatenate([place, [0]])[np.cumsum(sizes) - sizes]
        keys = np.arange(len(texts), dtype=np.uint64) << np.uint64(32) if keys is None else keys
        keys = keys[text] + (place - begin[text]).astype(np.uint64) + np.uint64(seed * MIX[1] & MASK)
        state = self._roots(names)[word]
        long = np.flatnonzero(state < 0)
        state[long] = 0
        state = self._segment(state, keys, dropout)
        known: dict[int, np.ndarray] = {}
        for i in long.tolist():
            if dropout or word[i] not in known:
                found = np.array(self._merge_long(self._symbols([words[i]]), keys[i], dropout))
                known[word[i]] = self.states.add(found, np.full(len(found), -1), np.array([len(found)]), np.array([-1]))
            state[i] = known[word[i]][0]
        count = self.states.length[state].astype(np.int64)
        ids = self.states.symbols[_ragged(self.states.start[state], count)].astype(np.int64)
        ids, count = self._with_bytes(ids, count)
        total = np.concatenate([[0], np.cumsum(count)])
        ends = np.cumsum(sizes)
        return ids, total[ends] - total[ends - sizes]

    def decode(self, ids: np.ndarray, count: np.ndarray) -> pa.Array:
        """The texts behind pieces; ``count`` pieces belong to each."""
        length = self.text_length[ids]
        data = self.text[_ragged(self.text_start[ids], length)]
        total = np.concatenate([[0], np.cumsum(length)])
        bounds = total[np.concatenate([[0], np.cumsum(count)])]
        # The space before the first word of a text is not part of it.
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        data = np.delete(data, bounds[filled])
        gone = np.zeros(len(bounds), np.int64)
        gone[filled + 1] = 1
        bounds = np.ascontiguousarray(bounds - np.cumsum(gone))
        return pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(bounds), pa.py_buffer(data))


def _slabs(texts):
    """(positions, parts, offsets): about SLAB characters at a time, longer texts cut between words.

    Each part has the position of its text and its offset in it.
    """
    held, size = [], 0
    for i, t in enumerate(texts):
        t, offset = t or "", 0
        while len(t) > SLAB and (cut := CUT.search(t, SLAB)):
            yield zip(*held, (i, t[: cut.start()], offset))
            held, size, t, offset = [], 0, t[cut.end() :], offset + cut.end()
        held.append((i, t, offset))
        size += len(t)
        if size >= SLAB:
            yield zip(*held)
            held, size = [], 0
    if held:
        yield zip(*held)


def encode_documents(
    docs: DataFrame, dropout: float = 0.1, seed: int = 1, model: str | None = None, copy: str | None = None
) -> DataFrame:
    """(doc_id, pieces, n_pieces, lossless), one row per row of ``docs``.

    ``model`` is a SentencePiece BPE model file with byte fallback, by default
    the one in the folder TOKENIZER_DIR names; it is read once and sent to the
    tasks.  ``copy`` names a column that numbers the copies of a document, which
    then skip different merges.  ``lossless`` tells whether the pieces decode to
    the exact text.  A null or empty text has no pieces.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(path))

    def run(batches):
        pieces = shared.value
        for batch in batches:
            texts, keys = batch.column("text"), batch.column("key").to_numpy().astype(np.uint64)
            held = []
            for places, parts, offsets in _slabs(t.as_py() for t in texts):
                places = np.array(places)
                ids, count = pieces.encode(parts, dropout, seed, keys[places] + np.array(offsets, np.uint64))
                same = pc.equal(pieces.decode(ids, count), pa.array(parts, pa.large_string()))
                held.append((places, ids.astype(np.int32), count, same.to_numpy(zero_copy_only=False)))
            place = np.concatenate([h[0] for h in held]) if held else np.zeros(0, np.int64)
            count = np.bincount(place, np.concatenate([h[2] for h in held]) if held else None, len(texts)).astype(np.int64)
            same = np.ones(len(texts), bool)
            for places, _, _, ok in held:
                np.logical_and.at(same, places, ok)
            ids = np.concatenate([h[1] for h in held]) if held else np.zeros(0, np.int32)
            bounds = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(count), pa.array(same)],
                ["doc_id", "pieces", "n_pieces", "lossless"],
            )

    schema = "doc_id long, pieces array<int>, n_pieces long, lossless boolean"
    # The text tells rows without a doc_id apart.
    key = F.xxhash64("doc_id", "text", F.col(copy) if copy else F.lit(1))
    return docs.select("doc_id", "text", key.alias("key")).mapInArrow(run, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
