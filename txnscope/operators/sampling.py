"""Splitting, folds, class weights and resampling.

Random choices order rows by a seeded hash of their id, so they are exact,
repeatable and independent of partitioning; positions come from the bucketed
ranks of ``ordering.rank_by_hash`` rather than a window over a binary label.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.ordering import rank_by_hash, seeded_hash


def class_counts(df: DataFrame, label: str = "Class") -> dict[int, int]:
    """Rows per class (a two-row result for a binary label)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def test_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """ceil(test_size × n) test rows shared by largest remainder of n_test × n_c / n."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    quotas = {c: (n_test * k) // n for c, k in counts.items()}
    left = n_test - sum(quotas.values())
    by_rest = sorted(counts, key=lambda c: (-((n_test * counts[c]) % n), c))
    for c in by_rest[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "Class", id_col: str = "txn_id", counts: dict[int, int] | None = None) -> DataFrame:
    """Adds ``split`` ('train' / 'test') with exact per-class test quotas."""
    counts = counts or class_counts(df, label)
    quotas = test_quotas(counts, test_size)
    ranked = rank_by_hash(df, [label], seed, "split", id_col, sum(counts.values()))
    quota = F.element_at(F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]), F.col(label))
    return ranked.withColumn("split", F.when(F.col("rank") <= quota, F.lit("test")).otherwise(F.lit("train"))).drop("rank")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = "Class", id_col: str = "txn_id", counts: dict[int, int] | None = None) -> DataFrame:
    """Adds ``fold`` in 1..k.  Classes are dealt round-robin one after another, so both
    per-class and overall fold sizes differ by at most one."""
    counts = counts or class_counts(df, label)
    offsets, run = {}, 0
    for c in sorted(counts):
        offsets[c] = run
        run += counts[c]
    ranked = rank_by_hash(df, [label], seed, "fold", id_col, run)
    off = F.element_at(F.create_map(*[x for c, o in offsets.items() for x in (F.lit(c), F.lit(o))]), F.col(label))
    return ranked.withColumn("fold", (F.pmod(off + F.col("rank") - 1, F.lit(k)) + 1).cast("int")).drop("rank")


def balanced_weights(df: DataFrame, label: str = "Class", counts: dict[int, int] | None = None) -> DataFrame:
    """Adds ``weight`` = n / (2 × n_class); each class's weights sum to n / 2."""
    counts = counts or class_counts(df, label)
    n = sum(counts.values())
    w = F.element_at(F.create_map(*[x for c, k in counts.items() for x in (F.lit(c), F.lit(n / (2 * k)))]), F.col(label))
    return df.withColumn("weight", w)


def positive_weight_value(counts: dict[int, int], mode: str | float = "auto") -> float:
    if mode == "auto":
        return counts.get(0, 0) / counts[1]
    if mode is None or mode == "none":
        return 1.0
    return float(mode)


def positive_weight(df: DataFrame, mode: str | float = "auto", label: str = "Class", counts: dict[int, int] | None = None) -> DataFrame:
    """Adds ``weight``: positives weigh n_neg / n_pos (auto), 1 (none) or a given number."""
    counts = counts or class_counts(df, label)
    w = positive_weight_value(counts, mode)
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(w)).otherwise(F.lit(1.0)))


def random_undersample(df: DataFrame, ratio: float = 0.1, seed: int = 42, label: str = "Class", id_col: str = "txn_id", counts: dict[int, int] | None = None) -> DataFrame:
    """All positives plus floor(n_pos / ratio) negatives drawn without replacement."""
    counts = counts or class_counts(df, label)
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    keep = math.floor(n_pos / ratio)
    if n_neg and n_pos / n_neg > ratio:
        raise ValueError(f"positives are already above {ratio} of negatives")
    if keep > n_neg:
        raise ValueError(f"need {keep} negatives but only {n_neg} exist")
    neg = rank_by_hash(df.where(F.col(label) == 0), [], seed, "undersample", id_col, n_neg)
    neg = neg.where(F.col("rank") <= keep).drop("rank")
    return df.where(F.col(label) == 1).unionByName(neg)


def sample_n(df: DataFrame, size: int, seed: int = 42, id_col: str = "txn_id") -> DataFrame:
    """Exactly min(size, n) distinct rows, uniform without replacement (a bounded top-k by hash)."""
    return df.withColumn("_h", seeded_hash(seed, "sample", id_col)).orderBy("_h", id_col).limit(size).drop("_h")
