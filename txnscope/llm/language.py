"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent n-grams of one to three characters.  A text's
own list is compared with each profile by out-of-place distance: how many places apart each n-gram
stands in the two lists, or the list's full length when the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.llm.common import text_chunks

PROFILE_SIZE = 300
#: Labelled documents per language that profiles are learned from, on average.
SAMPLE_PER_LANGUAGE = 5000
UNDETERMINED = "und"
_BITS = 14
_GRAM = np.uint64((1 << 3 * _BITS) - 1)


@cache
def _letters() -> np.ndarray:
    """A small code for the lower-case form of every letter; 0 for every other character."""
    codes = np.zeros(0x110000, np.uint16)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            codes[i] = ord(c.lower()[0]) % ((1 << _BITS) - 1) + 1
    return codes


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, n-gram and count of every distinct n-gram, ordered by text and falling count."""
    letters, texts = [], []
    for i, (lo, hi) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        points = np.frombuffer(data[lo:hi].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        letters += [np.zeros(1, np.uint16), _letters()[points]]
        texts += [i] * 2
    letters.append(np.zeros(1, np.uint16))
    texts.append(len(offsets) - 1)
    text = np.repeat(np.array(texts, np.uint64), [len(x) for x in letters]) << np.uint64(3 * _BITS)
    one = np.concatenate(letters).astype(np.uint64)
    gap = one == 0
    keep = ~(gap & np.r_[False, gap[:-1]])
    one, text, gap = one[keep], text[keep], gap[keep]
    two = (one[:-1] << np.uint64(_BITS)) | one[1:]
    three = (two[:-1] << np.uint64(_BITS)) | one[2:]
    keys = np.concatenate([text[~gap] | one[~gap], text[:-1][~gap[:-1]] | two[~gap[:-1]], text[1:-1][~gap[1:-1]] | three[~gap[1:-1]]])
    keys.sort()
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    n = np.diff(np.r_[at, len(keys)])
    keys = keys[at]
    index = (keys >> np.uint64(3 * _BITS)).astype(np.int64)
    order = np.argsort((index << 40) - n, kind="stable")
    return index[order], (keys & _GRAM)[order].astype(np.int64), n[order]


def _ranks(index: np.ndarray, n_texts: int) -> np.ndarray:
    return np.arange(len(index)) - np.searchsorted(index, np.arange(n_texts))[index]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of each language within this task."""
    totals: dict[str, dict[int, int]] = {}
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for lo, _, data, offsets in text_chunks(batch.column(0)):
            index, gram, n = grams(data, offsets)
            names = np.array([langs[lo + i] for i in range(len(offsets) - 1)], object)
            for lang in set(names):
                rows = (names == lang)[index]
                found, back = np.unique(gram[rows], return_inverse=True)
                total = totals.setdefault(lang, {})
                for g, c in zip(found.tolist(), np.bincount(back, n[rows]).astype(np.int64).tolist(), strict=True):
                    total[g] = total.get(g, 0) + c
    for lang, total in totals.items():
        yield pa.record_batch([pa.array([lang] * len(total), pa.string()), pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], names=["lang", "gram", "n"])


class Profiles:
    """Places of n-grams in the profiles of all languages."""

    def __init__(self, ranked: dict[str, list[int]]) -> None:
        self.languages = sorted(ranked)
        self.grams = np.array(sorted({g for grams in ranked.values() for g in grams}), np.int64)
        self.places = np.full((len(self.grams) + 1, len(self.languages)), PROFILE_SIZE, np.int32)
        for k, lang in enumerate(self.languages):
            self.places[np.searchsorted(self.grams, np.array(ranked[lang], np.int64)), k] = np.arange(len(ranked[lang]))

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The nearest language and its closeness for each text; ``und`` and 0 without letters or profiles."""
        n = len(offsets) - 1
        index, gram, _ = grams(data, offsets)
        rank = _ranks(index, n)
        top = rank < PROFILE_SIZE
        index, gram, rank = index[top], gram[top], rank[top]
        size = np.bincount(index, minlength=n)
        if not len(self.languages) or not len(index):
            return [UNDETERMINED] * n, np.zeros(n)
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        at = np.where(self.grams[at] == gram, at, len(self.grams))
        distance = np.empty((n, len(self.languages)))
        for k in range(len(self.languages)):
            place = self.places[at, k]
            out = np.where(place < PROFILE_SIZE, np.abs(place - rank), PROFILE_SIZE)
            distance[:, k] = np.bincount(index, out, minlength=n)
        best = distance.argmin(1)
        score = np.where(size > 0, 1 - distance.min(1) / np.maximum(size * PROFILE_SIZE, 1), 0.0)
        return [self.languages[b] if s else UNDETERMINED for b, s in zip(best, size, strict=True)], score


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample: int = SAMPLE_PER_LANGUAGE) -> Profiles:
    """Profiles from labelled documents: about ``sample`` of each language, chosen by a hash of the id, or all it has.

    Rows without a text or a language teach nothing.
    """
    known = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col).alias("draw"))
    known = known.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Profiles({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = known.where(F.pmod("draw", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")
    counts = chosen.mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked: dict[str, list[int]] = {}
    for r in counts.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect():
        ranked.setdefault(r["lang"], []).append(r["gram"])
    return Profiles(ranked)


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, closeness to the profile) of every row, from its whole text.

    A text that is null, empty or without a letter is ``und`` with score 0.  Equal distances go to the
    language first in the alphabet.  Other columns are ignored; ids may repeat or be null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(1)):
                langs, scores = shared.value.predict(data, offsets)
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(langs, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def drop_undetermined(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """The documents written in some language of the profiles, in their own columns.

    A document goes if it has no letters, or shares no frequent n-gram with any profile.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(at)):
                yield batch.slice(lo, hi - lo).filter(pa.array(shared.value.predict(data, offsets)[1] > 0))

    return docs.mapInArrow(keep, docs.schema)
