"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams.

FTRL-proximal learning gives every feature its own rate, and its L1 penalty leaves only the few
features that tell toxic texts apart, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.common import text_chunks
from txnscope.llm.words import hash_words, mix

#: Labelled documents the model is fitted on, about; a hash of the id chooses them.
SAMPLE = 12_000
EPOCHS = 4
#: Word beginnings, in bytes, that count as words of their own, so that inflected forms share a weight.
BEGINNINGS = (4, 5)
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1
_EMPTY = np.zeros(0, np.uint32)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and 32-bit hash of each word, word pair, pair with one word between, and word beginning."""
    words = hash_words(data, offsets, BEGINNINGS)
    text, h = words.text_index(), words.hashes
    texts, hashes = [text], [h]
    for gap in (1, 2):
        same = text[:-gap] == text[gap:]
        texts.append(text[:-gap][same])
        hashes.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + (h[gap:] >> np.uint64(1)))[same])
    for k, beginning in words.prefixes.items():
        texts.append(text)
        hashes.append(mix(beginning + np.uint64(k)))
    return np.concatenate(texts), (np.concatenate(hashes) >> np.uint64(32)).astype(np.uint32)


@dataclass
class ToxicityModel:
    """Weights of the features that count, by ascending hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Chance that each text is toxic; a feature counts once however often it occurs."""
        n = len(offsets) - 1
        text, hashes = features(data, offsets)
        total = np.full(n, self.bias)
        if len(self.hashes):
            hit = np.flatnonzero(self._marks()[hashes >> np.uint32(8)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[hit]), len(self.hashes) - 1)
            same = self.hashes[at] == hashes[hit]
            pairs = np.unique(text[hit][same] * len(self.hashes) + at[same])
            total += np.bincount(pairs // len(self.hashes), self.weights[pairs % len(self.hashes)], minlength=n)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def _marks(self) -> np.ndarray:
        """Which leading 24 bits any weighted feature has: a quick first test."""
        if "marks" not in self.__dict__:
            self.__dict__["marks"] = np.zeros(1 << 24, bool)
            self.__dict__["marks"][self.hashes >> np.uint32(8)] = True
        return self.__dict__["marks"]


def fit(rows: list[tuple[int, np.ndarray]], epochs: int = EPOCHS) -> ToxicityModel:
    """FTRL-proximal logistic regression over (label, distinct feature hashes) rows, in hash order of the rows.

    Features of fewer than three rows are left out.
    """
    every = np.sort(np.concatenate([x for _, x in rows])) if rows else _EMPTY
    at = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.zeros(0, np.int64)
    vocabulary = every[at[np.diff(np.r_[at, len(every)]) >= 3]]
    z, n = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    coded = []
    for label, x in rows:
        i = np.minimum(np.searchsorted(vocabulary, x), max(len(vocabulary) - 1, 0))
        coded.append((label, np.r_[i[vocabulary[i] == x] if len(vocabulary) else i[:0], len(vocabulary)]))
    penalty = np.full(len(z), L1)
    penalty[-1] = 0

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * penalty[i] - z[i]
        return np.where(np.abs(z[i]) > penalty[i], shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2), 0.0)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for k in order.permutation(len(coded)):
            label, i = coded[k]
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    w = weights(np.arange(len(z)))
    used = np.flatnonzero(w[:-1])
    return ToxicityModel(vocabulary[used], w[used], float(w[-1]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label and distinct features of labelled texts."""
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch.column(1)):
            text, hashes = features(data, offsets)
            pairs = np.unique((text.astype(np.uint64) << np.uint64(32)) | hashes)
            cuts = np.searchsorted(pairs >> np.uint64(32), np.arange(hi - lo + 1, dtype=np.uint64))
            packed = [pairs[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(packed, pa.binary())], names=["label", "features"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(y, np.frombuffer(x, np.uint32)) for b in batches for y, x in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)]
    model = fit(sorted(rows, key=lambda r: (len(r[1]), r[1].tobytes(), r[0])))
    yield pa.record_batch([pa.array([-1, *model.hashes.tolist()]), pa.array([model.bias, *model.weights])], names=["feature", "weight"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit the model on about ``sample`` labelled documents, or on all when fewer have a 0/1 label.

    A document labelled more than once is toxic if any label says so.  Without labels every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    fitted = texts.select("label", "text").mapInArrow(_rows, "label int, features binary").repartition(1).mapInArrow(_fit, "feature long, weight double")
    found = fitted.toPandas()
    bias = found.loc[found["feature"] == -1, "weight"]
    found = found[found["feature"] >= 0].sort_values("feature")
    return ToxicityModel(found["feature"].to_numpy(np.uint32), found["weight"].to_numpy(float), float(bias.sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every row, from its whole text.

    Null and empty texts get the model's base score.  Other columns are ignored; ids may repeat or be null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(shared.value.score(data, offsets))], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, in their own columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(at)):
                yield batch.slice(lo, hi - lo).filter(pa.array(shared.value.score(data, offsets) < threshold))

    return docs.mapInArrow(keep, docs.schema)
