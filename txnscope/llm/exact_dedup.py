"""Exact deduplication by a tree of merges over sorted runs of text digests.

Every input partition becomes one run: a row for each distinct text with the best id among its
copies, in digest order.  In each round sixteen neighbouring runs meet, cut into slices of the
digest space so that one round's merge spreads over the cluster, and the merge keeps the best id and
the summed count of every digest.  A text that fills a third of the corpus is one row of each run, so
its documents never gather in one merge.  The winners then go back down to the runs, which name their members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.common import numbered, stored

FAN_IN = 16
KEY_BYTES = 48
RUN = "run long, key binary, best long, n long"


def _digest(text: bytes) -> bytes:
    """SHA-256 of the text with A-Z lowered, then an independent BLAKE2 digest that verifies it."""
    text = text.lower()
    return hashlib.sha256(text).digest() + hashlib.blake2b(text, digest_size=KEY_BYTES - 32).digest()


def _first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's run: distinct keys in order, each with the ranks of its documents in order."""
    run = TaskContext.get().partitionId()
    members: dict[bytes, list[int]] = {}
    for batch in batches:
        for rank, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            members.setdefault(_digest(text or b""), []).append(rank)
    keys = sorted(members)
    for i in range(0, len(keys), 10_000):
        part = keys[i : i + 10_000]
        ranks = [sorted(members[k]) for k in part]
        columns = [pa.array([run] * len(part)), pa.array(part, pa.binary()), pa.array([r[0] for r in ranks]), pa.array([len(r) for r in ranks]), pa.array(ranks, pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["run", "key", "best", "n", "ranks"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge runs that arrive interleaved in key order: the smallest rank and the total count of each key."""
    held: tuple[int, bytes, int, int] | None = None

    def out(runs, keys, best, n):
        return pa.record_batch([pa.array(runs), pa.array(keys, pa.binary()), pa.array(best), pa.array(n)], names=["run", "key", "best", "n"])

    for batch in batches:
        if not len(batch):
            continue
        run, best, n = (batch.column(i).to_numpy() for i in (0, 2, 3))
        keys = batch.column(1).to_pylist()
        raw = np.frombuffer(b"".join(keys), np.uint64).reshape(len(keys), -1)
        new = np.ones(len(keys), bool)
        new[1:] = (raw[1:] != raw[:-1]).any(1) | (run[1:] != run[:-1])
        at = np.flatnonzero(new)
        runs, best, n = run[at], np.minimum.reduceat(best, at), np.add.reduceat(n, at)
        keys = [keys[i] for i in at]
        if held:
            if held[:2] == (runs[0], keys[0]):
                best[0], n[0] = min(best[0], held[2]), n[0] + held[3]
            else:
                yield out([held[0]], [held[1]], [held[2]], [held[3]])
        held = (int(runs[-1]), keys[-1], int(best[-1]), int(n[-1]))
        yield out(runs[:-1], keys[:-1], best[:-1], n[:-1])
    if held:
        yield out([held[0]], [held[1]], [held[2]], [held[3]])


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Group equal texts and choose the document of each group that stays.

    Texts are equal when identical after lowering A-Z only; a null text counts as empty.  ``keep`` is
    ``smallest`` or ``largest`` id.  Returns one row per input row that has an id: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the lowered text.  Rows that repeat an
    id with the same text are copies like any other, and all rows of the id that stays are marked kept.
    An empty table gives an empty result; other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    sign = 1 if keep == "smallest" else -1
    ranked = docs.select((F.col(id_col).cast("long") * sign).alias("rank"), F.col(text_col).cast("string").alias("text"))
    runs = stored(ranked.where("rank is not null").mapInArrow(_first_runs, f"{RUN}, ranks array<long>"), "digest-runs")

    level = runs.select("run", "key", "best", "n")
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        met = level.withColumn("run", F.floor(F.col("run") / FAN_IN)).withColumn("slice", F.substring("key", 1, 2))
        met = met.repartition("run", "slice").sortWithinPartitions("run", "key")
        level = met.select("run", "key", "best", "n").mapInArrow(_merge, RUN)
        left = -(-left // FAN_IN)

    winners = level.select("key", F.col("best").alias("winner"), F.col("n").alias("group_size"))
    members = runs.select("key", "ranks").join(winners, "key").select("key", "winner", "group_size", F.explode("ranks").alias("rank"))
    return members.select(
        (F.col("rank") * sign).alias("doc_id"),
        (F.col("winner") * sign).alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
        F.lower(F.hex(F.substring("key", 1, 32))).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with the first row of each group of equal texts, in their own columns.

    Rows are told apart by a stored key, so documents without an id stay unless they are copies, and of
    repeated rows one stays.
    """
    rows, key = numbered(docs)
    stay = copies(rows, key, text_col).where("kept").select(F.col("doc_id").alias("_stays"))
    return rows.join(stay, rows[key] == stay["_stays"], "left_semi").drop(key)
