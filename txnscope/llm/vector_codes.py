"""Short codes for embeddings: each vector is cut into parts, and each part becomes the index of its nearest codebook entry.

Codebooks are refined over whole rounds of the data in integer arithmetic, so the result depends on
neither the order nor the partitioning of the rows.  Nearest entries are found by equal-average search:
the squared gap between two component sums, over the dimension, never exceeds the squared distance.
Entries are therefore tried outwards from a part's own sum until that bound passes the best distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.common import stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Labels that hold at least one in this many rows get their totals sent to all tasks, so none is shuffled to one task.
LARGE_LABEL = 1000


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part; ties go to the lower index."""
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, total = sums[order], parts.sum(1)
    start = np.searchsorted(sums, total)
    best, index = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    sides = [np.arange(len(parts))] * 2
    for step in range(len(entries)):
        for side, place in enumerate((start + step, start - 1 - step)):
            rows = sides[side]
            rows = rows[(place[rows] >= 0) & (place[rows] < len(entries))]
            gap = (sums[place[rows]] - total[rows]).astype(float)
            # The hair's breadth covers rounding: an entry too many is tried, never one too few.
            sides[side] = rows = rows[gap * gap <= parts.shape[1] * best[rows].astype(float) * (1 + 1e-9)]
            entry = order[place[rows]]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
            best[rows[closer]], index[rows[closer]] = distance[closer], entry[closer]
    return index, best


def _whole_parts(column: pa.Array, width: int, parts: int) -> np.ndarray:
    """Vectors of equal length as integers: rows x parts x components, the last part filled up with zeros."""
    size = -(-width // parts)
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    limit = isqrt(2**62 // width) // 2
    whole = np.zeros((len(flat), parts * size), np.int64)
    whole[:, :width] = np.clip(np.floor(flat * SCALE), -limit, limit)
    return whole.reshape(len(flat), parts, size)


def _refined(vectors: DataFrame, width: int, books: np.ndarray) -> np.ndarray:
    """Codebooks with every entry replaced by the mean of the parts nearest to it, rounded down."""
    parts, entries, _ = books.shape
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, object), np.zeros((parts, entries), np.int64)
        for batch in batches:
            whole = _whole_parts(batch.column(0), width, parts)
            for p in range(parts):
                index, _ = nearest_entries(whole[:, p], shared.value[p])
                for e in np.unique(index):
                    sums[p, e] += whole[index == e, p].sum(0).astype(object)
                counts[p] += np.bincount(index, minlength=entries)
        hit = np.argwhere(counts)
        if len(hit):
            text = [",".join(map(str, sums[p, e])) for p, e in hit]
            yield pa.record_batch([pa.array(hit[:, 0]), pa.array(hit[:, 1]), pa.array(counts[tuple(hit.T)]), pa.array(text)], names=["part", "entry", "n", "sums"])

    partial = vectors.select("vector").mapInArrow(totals, "part long, entry long, n long, sums string")
    columns = F.posexplode(F.split("sums", ",")).alias("at", "value")
    summed = partial.select("part", "entry", "n", columns).groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    out = books.copy()
    for r in summed.collect():
        out[r["part"], r["entry"], r["at"]] = int(r["total"]) // r["n"]
    return out


def encode_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (parts x entries x components) to decode them with.

    The codes have ``vec_id``, ``label``, ``indexes`` (the nearest entry of each part) and ``error`` (their
    squared distances, summed).  Vectors that are null, or hold null or non-finite components, are left out.
    The first codebook comes from the ``entries`` smallest ids, equal ids in order of their vectors; fewer
    vectors give fewer entries.  If lengths differ, the most common one counts (ties: the longest); vectors
    of another length, and empty ones, have null codes.  A length that ``parts`` does not divide is filled up with zeros.  Components
    beyond about 90,000 count as that limit (for 64 of them), so that distances fit a long.  An empty table
    gives no rows.  The vectors are read once a round, never shuffled.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = df.where(F.col(vector_col).isNotNull() & sound).select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    common = vectors.groupBy(F.size("vector").alias("width")).count().where("width > 0").orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else None
    fitting = vectors.where(F.size("vector") == width)
    first = fitting.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    books = _whole_parts(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), width, parts).transpose(1, 0, 2) if first else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if first else 0):
        books = _refined(fitting, width, books)
    shared = df.sparkSession.sparkContext.broadcast(books)
    fields = "label " + vectors.schema["label"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch.column(1)), width or -1)
            for rows, known in ((batch.filter(fits), True), (batch.filter(pc.invert(fits)), False)):
                codes, error = pa.nulls(len(rows), pa.list_(pa.int32())), pa.nulls(len(rows), pa.int64())
                if known and len(rows):
                    whole = _whole_parts(rows.column(1), width, parts)
                    found = [nearest_entries(whole[:, p], shared.value[p]) for p in range(parts)]
                    codes = pa.array(np.stack([i for i, _ in found], 1).astype(np.int32).tolist(), pa.list_(pa.int32()))
                    error = pa.array(sum(d for _, d in found))
                yield pa.record_batch([rows.column(0), rows.column(2), codes, error], names=["vec_id", "label", "indexes", "error"])

    return vectors.mapInArrow(encode, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {fields}, indexes array<int>, error long"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all vectors of the same label, those without one together.

    Totals of labels with at least a thousandth of all rows (so at most a thousand totals) go to every
    task; rows of rarer labels are joined by a shuffle in which no label is large.
    """
    codes = stored(codes, "vector_codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum(F.col("error").cast("decimal(38,0)")).cast("long").alias("label_error"), F.count(F.lit(1)).alias("n"))
    rows = codes.count()
    large = totals.where(F.col("n") * LARGE_LABEL >= rows).select("of", "label_error")
    same = F.col("label").eqNullSafe(F.col("of"))
    common = codes.join(F.broadcast(large), same).drop("of")
    rare = codes.join(F.broadcast(large.select("of")), same, "left_anti")
    return common.unionByName(rare.join(totals.where(F.col("n") * LARGE_LABEL < rows).select("of", "label_error"), same).drop("of"))
