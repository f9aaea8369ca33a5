"""Score metrics over (group keys…, label, score) pairs.

Everything is grouped: the same code evaluates models, folds, strategies or
merchants in one plan.  The precision-recall curve is computed once per call
and every curve metric is an aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.operators.ordering import ROWS_PER_BUCKET, running_totals


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def f1_of(precision: Column, recall: Column) -> Column:
    return F.when((precision + recall) == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))


def score_counts(pairs: DataFrame, keys: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives at each distinct score of each group (ties collapse here)."""
    pos = F.col(label) == 1
    return pairs.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.count_if(pos).alias("pos"),
        F.count_if(~pos).alias("neg"),
    )


def threshold_curve(
    pairs: DataFrame,
    keys: list[str],
    label: str = "label",
    score: str = "score",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """One row per (group, distinct score): counts and precision/recall/F1 of ``score >= t``.

    Also carries ``pos`` (positives at exactly t), ``n_pos`` and ``n_neg`` for
    later aggregates.
    """
    return curve_from_counts(score_counts(pairs, keys, label, score), keys, rows_per_bucket)


def curve_from_counts(counts: DataFrame, keys: list[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The curve from ``score_counts``: positives and negatives (``pos``, ``neg``) per group and ``threshold``."""
    rt = running_totals(counts, keys, "threshold", ["pos", "neg"], descending=True, rows_per_bucket=rows_per_bucket)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    n_pos, n_neg = F.col("total_pos"), F.col("total_neg")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, n_pos)
    return rt.select(
        *keys,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (n_pos - tp).alias("fn"),
        (n_neg - fp).alias("tn"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1_of(precision, recall).alias("f1"),
        "pos",
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
    )


def ap_column(curve_prefix: str = "") -> Column:
    """Step-sum average precision over curve rows: Σ pos_t × precision_t / P (null when P is 0)."""
    p = F.first(f"{curve_prefix}n_pos")
    return F.when(p == 0, F.lit(None).cast("double")).otherwise(F.sum(F.col("pos") * F.col("precision")) / p)


def best_f1_columns() -> list[Column]:
    """Highest F1 and its threshold; the lowest threshold wins ties."""
    best = F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("neg_t")))
    return [best.alias("_best")]


def recall_at_precision_column(min_precision: float) -> Column:
    """Largest recall with precision >= floor, counting the end point (precision 1, recall 0)."""
    hit = F.max(F.when(F.col("precision") >= F.lit(min_precision), F.col("recall")))
    end = F.lit(0.0) if min_precision <= 1 else F.lit(None).cast("double")
    return F.greatest(hit, end) if min_precision <= 1 else hit


def curve_summary(curve: DataFrame, keys: list[str], min_precision: float = 0.8) -> DataFrame:
    """Per group: ap, best_f1, best_threshold, recall_at_p<floor>."""
    agg = curve.groupBy(*keys).agg(
        ap_column().alias("ap"),
        *best_f1_columns(),
        recall_at_precision_column(min_precision).alias("recall_at_floor"),
    )
    return agg.select(
        *keys,
        "ap",
        F.col("_best.f1").alias("best_f1"),
        (-F.col("_best.neg_t")).alias("best_threshold"),
        "recall_at_floor",
    )


def confusion(pairs: DataFrame, keys: list[str], threshold: float | Column = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """tn, fp, fn, tp of ``score >= threshold`` per group; all four always present."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pos = F.col(label) == 1
    flag = F.col(score) >= t
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).alias("n_positives"),
        F.count_if(~pos & ~flag).alias("tn"),
        F.count_if(~pos & flag).alias("fp"),
        F.count_if(pos & ~flag).alias("fn"),
        F.count_if(pos & flag).alias("tp"),
    )


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    den = 2 * tp + fp + fn
    return F.when(den == 0, F.lit(0.0)).otherwise((2 * tp).cast("double") / den)


def evaluate(pairs: DataFrame, keys: list[str], threshold: float = 0.5, min_precision: float = 0.8, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One evaluation record per group (accuracy deliberately left out)."""
    summary = curve_summary(threshold_curve(pairs, keys, rows_per_bucket=rows_per_bucket), keys, min_precision)
    counts = confusion(pairs, keys, threshold)
    return counts.join(summary, keys, "left").select(
        *keys,
        "n",
        "n_positives",
        "ap",
        "best_f1",
        "best_threshold",
        f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1_at_05"),
        F.col("recall_at_floor").alias("recall_at_p80"),
        "tn",
        "fp",
        "fn",
        "tp",
    )


def precision_floor_threshold(curve: DataFrame, keys: list[str], floors: list[float], groups: DataFrame | None = None) -> DataFrame:
    """Per (group, floor): highest recall with precision >= floor, lowest threshold on ties.

    No end point here: an unreachable floor gives achieved false, threshold 0.5
    and recall null.  ``groups`` may name groups without a curve, which reach none.
    """
    floor_list = F.array(*[F.lit(float(f)) for f in floors])
    hits = curve.select(*keys, "threshold", "precision", "recall", F.explode(floor_list).alias("min_precision")).where(
        F.col("precision") >= F.col("min_precision")
    )
    best = hits.groupBy(*keys, "min_precision").agg(F.max(F.struct(F.col("recall"), (-F.col("threshold")).alias("neg_t"))).alias("_b"))
    groups = (curve.select(*keys).distinct() if groups is None else groups).select(*keys, F.explode(floor_list).alias("min_precision"))
    out = groups.join(best, [*keys, "min_precision"], "left")
    achieved = F.col("_b").isNotNull()
    return out.select(
        *keys,
        "min_precision",
        achieved.alias("achieved"),
        F.when(achieved, -F.col("_b.neg_t")).otherwise(F.lit(0.5)).alias("threshold"),
        F.col("_b.recall").alias("recall"),
    )
