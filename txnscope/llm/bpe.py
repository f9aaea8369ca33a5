"""Byte-level BPE encoding and decoding by speculation and verification.

Every new word is first cut by greedy longest match.  Such a cut equals the outcome of the merges
exactly when each pair of neighbouring tokens is compatible: undoing merges from the latest to the
earliest never uncovers, across the border, a merge that would have come first.  Array operations test
all pairs of all new words at once; only words that fail go through the merges themselves.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.common import text_chunks

#: How byte-level vocabularies of this family split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same split for texts without UNUSUAL characters, where it runs twice as fast.
PLAIN_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]++| ?\d++| ?[^\s\w]++|\s+(?!\S)|\s+")
UNUSUAL = re.compile("[_\x1c-\x1f\x85\xa0\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]")
#: Words a task remembers before it starts anew.
MEMORY = 1_000_000
#: Longer words are not remembered.
LONG = 64


@cache
def _byte_names() -> dict[str, int]:
    """Vocabulary files write bytes as printable characters: those that print stand for themselves."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(vocabulary: str) -> tuple[dict[bytes, int], dict[str, int], list[tuple[bytes, bytes]]]:
    """Ids of the tokens by their bytes, ids of the special tokens, and the merges in order."""
    spec = json.loads(vocabulary)
    model, steps = spec["model"], spec.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError("a byte-level BPE vocabulary without normalizer or prefix space is needed")
    names = _byte_names()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    raw = {name: bytes(names[c] for c in name) for name in model["vocab"] if name not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return {b: model["vocab"][name] for name, b in raw.items()}, special, [(raw[a], raw[b]) for a, b in merges]


class BytePairCodec:
    """Encodes as the vocabulary's own library does, without adding special tokens, and decodes."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the JSON text of a byte-level BPE tokenizer."""
        self.ids, self.special, merges = read_vocabulary(vocabulary)
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.pieces = [b""] * size
        for raw, i in self.ids.items():
            self.pieces[i] = raw
        for content, i in self.special.items():
            self.pieces[i] = content.encode()

        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank = np.full(size, -1)
        keys = np.empty(len(merges), np.int64)
        for rank, (a, b) in enumerate(merges):
            x, y, both = self.ids[a], self.ids[b], self.ids[a + b]
            keys[rank] = x * size + y
            self.merges[x, y] = (rank, both)
            self.left[both], self.right[both], self.rank[both] = x, y, rank
        order = np.argsort(keys)
        self._pair_keys, self._pair_ranks = keys[order], order
        self._single = [self.ids[bytes([b])] for b in range(256)]
        self._formed = {raw for raw, i in self.ids.items() if self._merge(raw) == [i]}
        self._starts = {raw[:k] for raw in self._formed for k in range(1, len(raw) + 1)}
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._known: dict[str, bytes] = {}

    def _greedy(self, word: bytes) -> list[int]:
        """Longest match first, among tokens that their own bytes merge into."""
        out, i, n = [], 0, len(word)
        starts, formed, ids = self._starts, self._formed, self.ids
        while i < n:
            j = best = i + 1
            while j <= n and word[i:j] in starts:
                if word[i:j] in formed:
                    best = j
                j += 1
            out.append(ids[word[i:best]])
            i = best
        return out

    def _merge(self, word: bytes) -> list[int]:
        """Apply merges by rank, leftmost first, in time near linear in the word."""
        ids = [self._single[b] for b in word]
        if len(word) <= LONG:
            get, none = self.merges.get, (len(self.merges), -1)
            steps = [get(p, none) for p in zip(ids, ids[1:], strict=False)]
            while steps and (best := min(steps)) is not none:
                i = steps.index(best)
                ids[i : i + 2] = [best[1]]
                del steps[i]
                if i:
                    steps[i - 1] = get((ids[i - 1], ids[i]), none)
                if i < len(steps):
                    steps[i] = get((ids[i], ids[i + 1]), none)
            return ids
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(self.merges[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in self.merges]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = self.merges[pair][1], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (p := (ids[a], ids[b])) in self.merges:
                    heapq.heappush(queue, (self.merges[p][0], a, p))
        return [i for i in ids if i >= 0]

    def _rank_of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or a number above all ranks."""
        keys = x * len(self.rank) + y
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], len(self._pair_keys))

    def compatible(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether merging the joined bytes of each pair of tokens gives back the same two tokens."""
        good = np.ones(len(x), bool)
        at = np.arange(len(x))
        x, y = x.copy(), y.copy()
        limit = np.full(len(x), len(self._pair_keys))
        while len(at):
            clash = self._rank_of(x, y) < limit
            good[at[clash]] = False
            rx, ry = self.rank[x], self.rank[y]
            go = ~clash & ((rx >= 0) | (ry >= 0))
            at, x, y, rx, ry = at[go], x[go], y[go], rx[go], ry[go]
            undo_left = rx > ry
            # Of equal merges the left one comes first, so one that formed y must also come before the border's.
            limit = np.where(undo_left, rx, ry + 1)
            x, y = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
        return good

    def _learn(self, words: Iterable[str]) -> None:
        raw = [w.encode() for w in words]
        cuts = [self._greedy(w) for w in raw]
        ends = np.cumsum([len(c) for c in cuts])
        flat = np.array([i for c in cuts for i in c])
        inner = np.ones(len(flat), bool)
        inner[ends - 1] = False
        at = np.flatnonzero(inner)
        failed = at[~self.compatible(flat[at], flat[at + 1])]
        for i in np.unique(np.searchsorted(ends, failed, "right")):
            cuts[i] = self._merge(raw[i])
        self._known.update(zip(words, (np.array(c, "<u4").tobytes() for c in cuts), strict=True))

    def _plain(self, texts: list[str]) -> list[bytes]:
        cut = [(WORDS if UNUSUAL.search(t) else PLAIN_WORDS).findall(t) for t in texts]
        known = self._known
        new = list(set(chain.from_iterable(cut)).difference(known))
        if new:
            self._learn(new)
        out = [b"".join(map(known.__getitem__, words)) for words in cut]
        for w in new:
            if len(w) > LONG:
                del known[w]
        if len(known) > MEMORY:
            known.clear()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; special tokens in a text are recognised."""
        if self._split is None or not any(s in t for t in texts for s in self.special):
            return self._plain(texts)
        parts = [self._split.split(t) for t in texts]
        plain = iter(self._plain([p for ps in parts for p in ps[::2]]))
        return [b"".join(next(plain) if k % 2 == 0 else np.array([self.special[p]], "<u4").tobytes() for k, p in enumerate(ps)) for ps in parts]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I").tolist())).decode("utf-8", "replace")


_codecs: dict[str, BytePairCodec] = {}


def codec_of(vocabulary: str) -> BytePairCodec:
    """One codec per vocabulary and Python process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = BytePairCodec(vocabulary)
    return _codecs[key]


def share_vocabulary(spark: SparkSession, path: str):
    """Read a vocabulary file where the driver runs and send its text to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def round_trips(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns per row ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``.  A null
    text counts as empty and has no ids.  Other columns are ignored; ids may repeat or be null.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                raw = data.tobytes()
                ids = codec.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                columns = [batch.column(0).slice(lo, hi - lo), pa.array(ids, pa.binary()), pa.array([codec.decode(x) for x in ids], pa.string())]
                yield pa.record_batch(columns, names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")
