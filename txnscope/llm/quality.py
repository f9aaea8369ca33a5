"""Quality scores learned from trusted good texts and unlabelled web text alone.

No bad examples are needed: the share of good texts among the web texts (the class prior) is estimated
first, and a logistic model then minimises the non-negative unbiased risk.  That risk takes what the
good texts contribute out of the web texts' loss, and never lets the rest, the loss on bad texts, fall
below zero, where a model would only be learning the sample by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.common import text_chunks
from txnscope.llm.words import hash_words

#: Trusted and web texts the model is fitted on, about; a hash of the id chooses them.
TRUSTED_SAMPLE, WEB_SAMPLE = 10_000, 20_000
STEPS, RATE, DECAY = 400, 0.05, 1e-4
FEW_WORDS = 20
#: Characters that count as one kind; any other byte counts as a small letter.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,", ";:", "!", "?", "\"'`", "()[]{}<>", "|", "#$%&*", "-_=+~^", "/\\@")
_WIDTH = len(KINDS) + 1
_KIND = np.zeros(256, np.int64)
for _k, _characters in enumerate(KINDS):
    _KIND[list(_characters.encode())] = _k + 1
_SPAN = 1 << 20
N_FEATURES = _WIDTH * _WIDTH + 4


def style(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of each text: how often kinds of characters follow each other, repeated words, word and text length."""
    n = len(offsets) - 1
    follow = np.zeros(n * _WIDTH * _WIDTH)
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    for lo in range(0, len(data) - 1, _SPAN):
        kind, owner = _KIND[data[lo : lo + _SPAN + 1]], text[lo : lo + _SPAN + 1]
        inside = owner[1:] == owner[:-1]
        pairs = (owner[:-1].astype(np.int64) * _WIDTH + kind[:-1]) * _WIDTH + kind[1:]
        follow += np.bincount(pairs[inside], minlength=len(follow))
    follow = follow.reshape(n, -1) / np.maximum(np.diff(offsets) - 1, 1)[:, None]
    words = hash_words(data, offsets)
    owner, counts = words.text_index(), np.maximum(words.counts, 1)
    again = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    ordered = words.hashes[np.lexsort((words.hashes, owner))]
    seen = (ordered[1:] == ordered[:-1]) & (owner[1:] == owner[:-1])
    rates = [np.bincount(owner[1:][hit], minlength=n) / counts for hit in (again, seen)]
    lengths = [np.log1p(np.diff(offsets) / counts) / 4, np.log1p(words.counts) / 12]
    return np.column_stack([np.sqrt(follow), *rates, *lengths]).astype(np.float32)


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(gradient, width: int) -> np.ndarray:
    """Weights after a fixed number of Adam steps along ``gradient``."""
    w, first, second = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, STEPS + 1):
        g = gradient(w) + DECAY * w
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w


def minimise_risk(trusted: np.ndarray, web: np.ndarray, prior: float) -> np.ndarray:
    """Weights of least non-negative unbiased risk, for ``prior`` as the share of good texts in ``web``."""

    def gradient(w: np.ndarray) -> np.ndarray:
        good, mixed = trusted @ w, web @ w
        as_good = -prior * ((1 - _chance(good)) @ trusted) / len(good)
        as_bad = _chance(mixed) @ web / len(mixed) - prior * (_chance(good) @ trusted) / len(good)
        risk_of_bad = np.logaddexp(0, mixed).mean() - prior * np.logaddexp(0, good).mean()
        return as_good + as_bad if risk_of_bad >= 0 else -as_bad

    return _descend(gradient, trusted.shape[1])


def estimate_prior(trusted: np.ndarray, web: np.ndarray) -> float:
    """Share of good texts in ``web``: the least ratio of web to trusted texts among those a classifier ranks highest.

    The classifier tells the two samples apart on their even rows; the odd rows are ranked.  Bad texts
    gather at the low end, so at some cut nearly only good ones lie above it.  A margin for chance keeps
    the cut from moving to where a few rows decide.
    """

    def gradient(w: np.ndarray) -> np.ndarray:
        good, mixed = trusted[::2], web[::2]
        return _chance(mixed @ w) @ mixed / len(mixed) - (1 - _chance(good @ w)) @ good / len(good)

    w = _descend(gradient, trusted.shape[1])
    good, mixed = np.sort(trusted[1::2] @ w), np.sort(web[1::2] @ w)
    if not len(good) or not len(mixed):
        return 0.5
    above_good = 1 - np.arange(len(good)) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
    margin = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(mixed))
    best = np.argmin((above_mixed + margin) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 1.0))


@dataclass
class QualityModel:
    """Weights for standardised style features; the last weight is the bias."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Chance that each text is good."""
        return _chance(standardised(style(data, offsets), self.mean, self.scale) @ self.weights)


def standardised(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Deviations from the average web text, and a constant; those of texts with few words, left to chance, count less."""
    words = np.expm1(x[:, -1:].astype(float) * 12)
    return np.column_stack([np.clip((x - mean) / scale, -5, 5) * words / (words + FEW_WORDS), np.ones(len(x))])


def fit(trusted: np.ndarray, web: np.ndarray) -> QualityModel:
    """Model from style features of trusted and web texts; without either, every text scores 0.5."""
    if not len(trusted) or not len(web):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES + 1), 0.5)
    mean, scale = web.mean(0, dtype=float), np.maximum(web.std(0, dtype=float), 0.01)
    good, mixed = standardised(trusted, mean, scale), standardised(web, mean, scale)
    prior = estimate_prior(good, mixed)
    return QualityModel(mean, scale, minimise_risk(good, mixed, prior), prior)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch.column(2)):
            packed = pa.array([x.tobytes() for x in style(data, offsets)], pa.binary())
            yield pa.record_batch([*batch.slice(lo, hi - lo).columns[:2], packed], names=["trusted", "web", "features"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row: the arrays of the fitted model, end to end.  Rows are sorted first, so their order has no effect."""
    rows = sorted((x, t, w) for b in batches for t, w, x in zip(*(c.to_pylist() for c in b.columns), strict=True))
    trusted, web = (np.frombuffer(b"".join(r[0] for r in rows if r[k]), np.float32).reshape(-1, N_FEATURES) for k in (1, 2))
    rng = np.random.default_rng(3)
    model = fit(rng.permutation(trusted), rng.permutation(web))
    yield pa.record_batch([pa.array([np.r_[model.prior, model.mean, model.scale, model.weights].tolist()])], names=["model"])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", trusted: int = TRUSTED_SAMPLE, web: int = WEB_SAMPLE) -> QualityModel:
    """Fit the model on about ``trusted`` documents labelled 1 and about ``web`` documents of any kind.

    Only the label 1 is used.  A document with several labels is trusted if none of them is another one.
    Smaller tables are used in full; documents without an id teach nothing.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(F.col(label_col).eqNullSafe(1)).alias("good")).where("good")
    draw = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1 << 20))
    chosen = known.where(draw < int(min(1.0, trusted / max(known.count(), 1)) * (1 << 20)))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    of_web = F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(1 << 20)) < int(min(1.0, web / max(docs.count(), 1)) * (1 << 20))
    sample = texts.withColumn("web", of_web).join(F.broadcast(chosen), "id", "left").withColumn("trusted", F.coalesce("good", F.lit(False)))
    rows = sample.where("trusted or web").select("trusted", "web", "text").mapInArrow(_rows, "trusted boolean, web boolean, features binary")
    found = rows.repartition(1).mapInArrow(_fit, "model array<double>").first()
    if found is None:
        return fit(np.zeros((0, N_FEATURES)), np.zeros((0, N_FEATURES)))
    parts = np.split(np.array(found["model"]), [1, 1 + N_FEATURES, 1 + 2 * N_FEATURES])
    return QualityModel(parts[1], parts[2], parts[3], float(parts[0][0]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier good) of every row, from its whole text.

    A null text counts as empty and is scored by the same model.  Other columns are ignored; ids may repeat or be null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(shared.value.score(data, offsets))], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")
