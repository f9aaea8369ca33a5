"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is a weighted set of five-word shingles: a shingle weighs its count times the mean inverse
document frequency of its words.  Improved consistent weighted sampling draws the same shingle from
two documents with a chance equal to their weighted Jaccard similarity.  Groups of samples form bands;
documents that share a band are candidates, and only pairs whose weighted Jaccard similarity, computed
from the whole texts, reaches the threshold are linked.

Documents with the same words collapse first.  Within a band each document is checked against the
smallest id there, then groups that are still apart are checked against each other, best estimate
first, until nothing joins; whatever pairs then remain are checked in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.common import numbered, runs_of, stored, text_chunks, texts_of
from txnscope.llm.components import connected_components
from txnscope.llm.words import Words, hash_words, mix, shingles

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 10, 3
SAMPLES = BANDS * ROWS
#: A word in at most this share of the documents has the full inverse frequency, so at most
#: (mean distinct words of a document) / RARE words need a weight of their own.
RARE = 0.001
#: Pairs that agree on fewer samples than this are not compared: at the threshold 24 agree on
#: average with a deviation of 2.2, so fewer than 12 is over five deviations away.
LEAST_AGREEING = 12
BLOCK = 2048
#: A document's shingle weights summed over so many parts by hash.  Two documents cannot share more weight
#: than the lesser sums add up to, which rules out most pairs without their texts.
PARTS = 128
_LEVELS = 64
_KEEP = np.uint64(((1 << 46) - 1) << 6)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of this task that hold each word."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in parts])
        order = np.argsort(keys)
        keys, n = keys[order], np.concatenate([c for _, c in parts])[order]
        at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[at], np.add.reduceat(n, at)

    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            words = hash_words(data, offsets)
            pairs = np.sort((words.text_index().astype(np.uint64) << np.uint64(52)) | (words.hashes >> np.uint64(12)))
            if len(pairs):
                pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]]
                parts.append(np.unique(pairs & np.uint64((1 << 52) - 1), return_counts=True))
            if len(parts) > 64:
                parts = [merged()]
    if parts:
        keys, n = merged()
        for i in range(0, len(keys), 100_000):
            yield pa.record_batch([keys[i : i + 100_000].astype(np.int64), n[i : i + 100_000].astype(np.int64)], names=["word", "n"])


class Weights:
    """Inverse document frequencies in 1/64 steps of their largest value, RARE's."""

    def __init__(self, words: np.ndarray, shares: np.ndarray) -> None:
        order = np.argsort(words)
        self.words = words[order].astype(np.uint64)
        self.levels = np.maximum(1.0, np.log(shares[order]) / np.log(RARE) * (_LEVELS - 1))

    def of_shingles(self, words: Words, first: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Mean level of the words of each shingle, a whole number below 64."""
        keys = words.hashes >> np.uint64(12)
        level = np.full(len(keys) + 1, _LEVELS - 1.0)
        level[-1] = 0
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
            level[:-1] = np.where(self.words[at] == keys, self.levels[at], level[:-1])
        width = np.minimum(words.counts, SHINGLE)[text]
        total = np.zeros(len(first))
        for k in range(SHINGLE):
            total += np.where(width > k, level[np.minimum(first + k, len(keys))], 0)
        return np.rint(total / width).astype(np.uint64)


def word_weights(texts: DataFrame) -> Weights:
    """Document frequencies over the whole corpus; only words above the share RARE come to the driver."""
    counts = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = texts.count()
    common = counts.where(F.col("n") > RARE * total).toPandas()
    return Weights(common["word"].to_numpy(np.int64), common["n"].to_numpy(float) / max(total, 1))


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, weights: Weights) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, then text index, hash and weight of every distinct shingle, ordered by text and hash."""
    words = hash_words(data, offsets)
    text, hashes, first = shingles(words, SHINGLE)
    level = weights.of_shingles(words, first, text)
    keys = (hashes & _KEEP) | level
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        keys[lo:hi].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    n = np.diff(np.r_[at, len(keys)])
    keys = keys[at]
    return words, text[at], keys >> np.uint64(6), n * (keys & np.uint64(_LEVELS - 1)).astype(np.float64)


_pools: list[np.ndarray] = []


def _pool() -> list[np.ndarray]:
    """Draws of the sampling scheme, which a shingle's hash picks: r and ln c from Gamma(2, 1), beta uniform."""
    if not _pools:
        rng = np.random.default_rng(11)
        r, c, beta = rng.gamma(2, 1, 1 << 16), rng.gamma(2, 1, 1 << 16), rng.random(1 << 16)
        _pools.extend(x.astype(np.float32) for x in (r, 1 / r, np.log(c), beta))
    return _pools


def samples(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """SAMPLES consistent weighted samples per text, a 32-bit name each; texts without shingles get zeros.

    The shingle with the least ln a is drawn; 128 is added to make every value positive, so that the
    bits of the floats sort as whole numbers and one minimum finds the value and its name.
    """
    out = np.zeros((n_texts, SAMPLES), np.uint32)
    if not len(text):
        return out
    r, inverse, log_c, beta = _pool()
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    log_w = np.log(weights).astype(np.float32)
    for k in range(SAMPLES):
        x = (hashes + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        pick = (x >> np.uint64(48)).astype(np.int64)
        t = np.floor(log_w * inverse[pick] + beta[pick])
        log_a = log_c[pick] - r[pick] * (t - beta[pick] + 1)
        order = (log_a + np.float32(128)).view(np.uint32).astype(np.uint64) << np.uint64(32)
        name = (x ^ (t.astype(np.int32).astype(np.uint64) * np.uint64(0x2545F491))) & np.uint64(0xFFFFFFFF)
        out[text[starts], k] = (np.minimum.reduceat(order | name, starts) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return out


SKETCH = "doc_id long, words binary, sketch binary, profile binary"


def _sketcher(shared):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                words, text, hashes, weights = weighted_shingles(data, offsets, shared.value)
                drawn = samples(text, hashes, weights, hi - lo)
                part = text * PARTS + (hashes % np.uint64(PARTS)).astype(np.int64)
                profiles = np.bincount(part, weights, minlength=(hi - lo) * PARTS).astype(np.uint32).reshape(hi - lo, PARTS)
                b = words.bounds
                named = [hashlib.blake2b(words.hashes[b[i] : b[i + 1]].tobytes(), digest_size=16).digest() if b[i] < b[i + 1] else None for i in range(hi - lo)]
                columns = [batch.column(0).slice(lo, hi - lo), pa.array(named, pa.binary()), *(pa.array([x.tobytes() for x in rows], pa.binary()) for rows in (drawn, profiles))]
                yield pa.record_batch(columns, names=["doc_id", "words", "sketch", "profile"])

    return sketch


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A key for each band of each sketch, made of the band's samples."""
    drawn = sketches.reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), drawn.shape[:2]).copy()
    for k in range(ROWS):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + drawn[:, :, k])
    return key.view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each band of each sketch."""
    for batch in batches:
        if len(batch):
            keys = band_keys(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32))
            yield pa.record_batch([np.repeat(batch.column(0).to_numpy(), BANDS), keys.reshape(-1)], names=["id", "band"])


def _similar(shared, threshold: float):
    """Keep pairs whose texts reach the threshold of weighted Jaccard similarity."""

    def similarity(one: tuple, other: tuple) -> float:
        (ha, wa), (hb, wb) = one, other
        _, ia, ib = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
        both = np.minimum(wa[ia], wb[ib]).sum()
        return both / max(wa.sum() + wb.sum() - both, 1e-9)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int, tuple] | None = None

        def sets(column: pa.Array, rows: np.ndarray) -> Iterator[tuple]:
            data, offsets = texts_of(column)
            for i in rows:
                yield weighted_shingles(data[offsets[i] : offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]]), shared.value)[2:]

        for batch in batches:
            if not len(batch):
                continue
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found = np.zeros(len(batch), bool)
            for i, other in enumerate(sets(batch.column(3), np.arange(len(batch)))):
                if last is None or last[0] != b[i]:
                    last = (b[i], next(sets(batch.column(2), np.array([i]))))
                found[i] = similarity(other, last[1]) >= threshold
            yield pa.record_batch([a[found], b[found]], names=["a", "b"])

    return keep


def _rivals(threshold: float, best_only: bool):
    """Within one block of a band, pairs from different groups that may be similar enough.

    ``visits`` marks documents outside the band's main group, which are compared with the whole block.
    A pair is named once: in the first band that both share, and in the first block if both visit all of them.
    With ``best_only`` each visitor names only its likeliest partner, so the pairs grow with the documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, ["band", "block"]):
            ids, roots = table.column("id").to_numpy(), table.column("root").to_numpy()
            sketches, profiles = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32).reshape(len(table), -1) for c in ("sketch", "profile"))
            totals = profiles.sum(1, dtype=np.float64)
            keys = band_keys(sketches)
            band, block = table.column("band")[0].as_py(), table.column("block")[0].as_py()
            earlier = keys[:, : int((keys[0] == band).argmax())]
            visits = table.column("visits").to_numpy(zero_copy_only=False)
            guests = np.flatnonzero(visits)
            for lo in range(0, len(guests), 64):
                g = guests[lo : lo + 64]
                agree = np.zeros((len(g), len(ids)), np.int16)
                for k in range(SAMPLES):
                    agree += sketches[g, k][:, None] == sketches[None, :, k]
                x, y = np.nonzero((agree >= LEAST_AGREEING) & (roots[g][:, None] != roots[None, :]))
                x = g[x]
                once = ~visits[y] | ((block == 0) & (best_only | (x < y)))
                once[once] = (earlier[x[once]] != earlier[y[once]]).all(1)
                x, y = x[once], y[once]
                near = np.minimum(totals[x], totals[y]) >= threshold * np.maximum(totals[x], totals[y])
                x, y = x[near], y[near]
                most = np.concatenate([np.minimum(profiles[x[i : i + 4096]], profiles[y[i : i + 4096]]).sum(1, dtype=np.float64) for i in range(0, len(x), 4096)] or [totals[:0]])
                bound = most / (totals[x] + totals[y] - most)
                near = bound >= threshold
                x, y, bound = x[near], y[near], bound[near]
                if best_only and len(x):
                    order = np.lexsort((-bound, x))
                    x, y = x[order], y[order]
                    first = np.r_[True, x[1:] != x[:-1]]
                    x, y = x[first], y[first]
                yield pa.record_batch([np.maximum(ids[x], ids[y]), np.minimum(ids[x], ids[y])], names=["a", "b"])

    return run


def _verified(pairs: DataFrame, texts: DataFrame, shared, threshold: float) -> DataFrame:
    """The pairs (a, b) that are similar; a pair carries both whole texts to the task that compares them."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_b", "text_a")
    return both.mapInArrow(_similar(shared, threshold), "a long, b long")


def _apart(bands: DataFrame, roots: DataFrame, sketched: DataFrame, threshold: float, best_only: bool) -> DataFrame:
    """Pairs that share a band, lie in different groups so far and have similar sketches.

    A band's largest group is dealt over blocks by id; documents of its other groups visit every block.
    """
    placed = bands.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    split = sizes.groupBy("band").agg(F.count("*").alias("groups"), F.max(F.struct("n", "root"))["root"].alias("main"))
    rows = placed.join(split.where("groups > 1"), "band").join(sketched, "id")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    visits = F.col("root") != F.col("main")
    block = F.when(visits, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), blocks).cast("int")))
    dealt = rows.select("band", F.explode(block).alias("block"), "id", "root", visits.alias("visits"), "sketch", "profile")
    dealt = dealt.repartition("band", "block").sortWithinPartitions("band", "block")
    return dealt.mapInArrow(_rivals(threshold, best_only), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Group documents that are linked by near-duplicate pairs.

    Returns one row per input row that has an id: ``doc_id``, ``class_id`` (the smallest id that links
    reach), ``kept`` (it is its own class id).  A text without words, null included, links with nothing.
    Repeated rows of an id are in the class of that id.  Other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    shared = spark.sparkContext.broadcast(word_weights(texts.select("text")))
    sketches = stored(texts.mapInArrow(_sketcher(shared), SKETCH), "sketches")
    worded = sketches.where("words is not null")
    copies = worded.groupBy("words").agg(F.min("doc_id").alias("id"), F.min("sketch").alias("sketch"), F.min("profile").alias("profile"))
    distinct = stored(copies, "distinct-texts")

    bands = distinct.select("id", "sketch").mapInArrow(_bands, "id long, band long")
    groups = bands.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    shared_bands = stored(bands.join(groups, "band"), "shared-bands")
    sharing = stored(shared_bands.select("id").distinct(), "candidates")
    rivals = stored(texts.join(sharing.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi"), "candidate-texts")
    sketched = stored(distinct.drop("words").join(sharing, "id", "left_semi"), "candidate-sketches")
    pairs = shared_bands.where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    tested = stored(pairs, "candidate-pairs")
    roots = connected_components(_verified(tested, rivals, shared, threshold))

    best_only = True
    while True:
        found = stored(_apart(shared_bands, roots, sketched, threshold, best_only).join(tested, ["a", "b"], "left_anti"), "candidate-pairs")
        links = stored(_verified(found, rivals, shared, threshold), "near-links")
        joined = not links.isEmpty()
        if joined:
            roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))
        if not best_only:
            break
        tested, best_only = tested.union(found), joined

    leaders = distinct.select("words", "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
    classes = leaders.select("words", F.coalesce("root", "id").alias("class_id"))
    out = sketches.select("doc_id", "words").join(classes, "words", "left")
    return out.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents with the first row of each group of near-duplicates, in their own columns.

    Rows are told apart by a stored key, so documents without an id stay unless they are near copies.
    """
    rows, key = numbered(docs)
    stay = near_duplicates(rows, key, text_col, threshold).where("kept").select(F.col("doc_id").alias("_stays"))
    return rows.join(stay, rows[key] == stay["_stays"], "left_semi").drop(key)
