"""Best-fit packing of tokenised documents into sequences of a fixed length.

Best-fit decreasing takes pieces from the longest to the shortest and puts each into the open sequence
with the least room that still holds it, found by a segment tree over remaining capacities.  Pieces of
one length are interchangeable, so the plan is made from the count of each length and places whole runs
of equal pieces at once: it needs as many steps for a billion documents as for a thousand.  Spark then
ranks the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.llm.bpe import codec_of, read_vocabulary, share_vocabulary
from txnscope.llm.common import stored, text_chunks

SEQUENCE_LENGTH = 2048
#: The token that ends every document.
END = 0
#: Characters from which on a text goes through this library's own codec: tiktoken fails on a run of a million spaces.
LONG_TEXT = 1 << 19
#: The byte-level split, with possessive repeats.
_SPLIT = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class TightestRoom:
    """Segment tree over capacities that finds the smallest open one that is large enough."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def mark(self, room: int, is_open: bool) -> None:
        i = room + self.size
        self.open[i] = is_open
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def find(self, least: int) -> int | None:
        i = least + self.size
        if self.open[i]:
            return least
        while i > 1:
            if i % 2 == 0 and self.open[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.open[2 * i] else 2 * i + 1
                return i - self.size
            i //= 2
        return None


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Each step (length, rank, sequence, per_sequence, offset) places the pieces of a length from
    ``rank`` on, ``per_sequence`` of them side by side in each sequence from ``sequence`` on.
    """
    rooms, tree = {capacity: []}, TightestRoom(capacity)
    steps, unused = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            rooms.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            room = tree.find(length)
            if room is None:
                room = capacity
                first, n = unused, -(-(total - rank) // (capacity // length))
                unused += n
            else:
                first, n = rooms[room].pop()
                tree.mark(room, bool(rooms[room]))
            each = min(room // length, total - rank)
            filled = min(n, (total - rank) // each)
            steps.append((length, rank, first, each, capacity - room))
            rank += filled * each
            leave(room - each * length, first, filled)
            leave(room, first + filled, n - filled)
    return steps


def _cutter(shared, capacity: int):
    """Cut texts into pieces of token ids, packed into two bytes each where the vocabulary allows it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, special, _ = read_vocabulary(shared.value)
        encoder = tiktoken.Encoding("documents", pat_str=_SPLIT, mergeable_ranks=ids_of, special_tokens=special)
        kind = "<u2" if encoder.max_token_value < 1 << 16 else "<u4"
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                raw, rows = data.tobytes(), []
                for i in range(hi - lo):
                    text = raw[offsets[i] : offsets[i + 1]].decode("utf-8", "replace")
                    found = encoder.encode_to_numpy(text, allowed_special="all") if len(text) < LONG_TEXT else np.frombuffer(codec_of(shared.value).encode([text])[0], "<u4")
                    tokens = np.append(found, END).astype(kind)
                    first = (len(tokens) - 1) % capacity + 1
                    bounds = [0, *range(first, len(tokens) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                        rows.append((ids[lo + i], piece, a, b - a, tokens[a:b].tobytes(), part, int(seen[b - a])))
                        seen[b - a] += 1
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)], names=_PIECE_NAMES)

    return cut


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "packed", "part", "nth"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
PIECE = "doc_id long, piece int, start long, length long, packed binary, part long, nth long"


def _ids(packed: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Unpack token ids into lists of ``sizes`` integers."""
    raw = b"".join(packed.to_pylist())
    ids = np.frombuffer(raw, f"<u{len(raw) // int(sizes.sum())}").astype(np.int32)
    return pa.ListArray.from_arrays(np.r_[0, sizes.cumsum()].astype(np.int32), ids)


def _placer(shared):
    """Look up the sequence and the offset of pieces by length and rank."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, each, offset = shared.value.T
        keys = (length << 48) | rank
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, len(b), 1024)):
            size, at = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            i = np.searchsorted(keys, (size << 48) | at, "right") - 1
            past = at - rank[i]
            columns = [*batch.columns[:4], sequence[i] + past // each[i], offset[i] + past % each[i] * size, _ids(batch.column(4), size)]
            yield pa.record_batch(columns, names=[*_PIECE_NAMES[:4], "sequence_id", "offset", "ids"])

    return place


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole documents, end each with token 0, and pack them into sequences of ``capacity`` tokens.

    Only a document longer than a sequence is cut, into full sequences after a first piece that may be
    shorter.  Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before
    it), ``length``, ``sequence_id``, ``offset`` and ``ids``, its tokens: a sequence is the ids of its
    pieces in the order of their offsets.  A null or empty text is the end token alone.  Ids may repeat or be null; other columns
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = stored(rows.mapInArrow(_cutter(share_vocabulary(spark, vocabulary_path), capacity), PIECE), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(totals, capacity)), np.int64).reshape(-1, 5)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).select(*_PIECE_NAMES[:5], (F.col("before") + F.col("nth")).alias("rank"))
    out = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids array<int>"
    return ranked.mapInArrow(_placer(spark.sparkContext.broadcast(plan)), out)
