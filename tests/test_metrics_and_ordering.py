"""Curves, average precision, confusion counts and distributed ranks against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscope.operators import metrics as M
from txnscope.operators import ordering as O

# Scores with ties across classes, a model without positives and a one-row model.
PAIRS = (
    [("m1", 1, 0.9), ("m1", 0, 0.9), ("m1", 1, 0.8), ("m1", 0, 0.3), ("m1", 0, 0.3), ("m1", 1, 0.1), ("m1", 0, 0.05)]
    + [("m2", 0, 0.4), ("m2", 0, 0.6), ("m2", 0, 0.6)]
    + [("m3", 1, 0.5)]
    + [("m4", int(i % 7 == 0), round((i * 37 % 101) / 101, 3)) for i in range(200)]
)


def brute_curve(rows):
    labels = np.array([r[1] for r in rows])
    scores = np.array([r[2] for r in rows])
    out = {}
    for t in sorted(set(scores)):
        flag = scores >= t
        tp = int((flag & (labels == 1)).sum())
        fp = int((flag & (labels == 0)).sum())
        out[t] = (tp, fp)
    return out, int(labels.sum())


def brute_ap(rows):
    curve, n_pos = brute_curve(rows)
    if n_pos == 0:
        return None
    labels = np.array([r[1] for r in rows])
    scores = np.array([r[2] for r in rows])
    total = 0.0
    for t, (tp, fp) in curve.items():
        pos_here = int(((scores == t) & (labels == 1)).sum())
        total += pos_here * tp / (tp + fp)
    return total / n_pos


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(PAIRS, "model_name string, label int, score double")


@pytest.mark.parametrize("rows_per_bucket", [1 << 20, 3])
def test_threshold_curve_and_ap(pairs, rows_per_bucket):
    curve = M.threshold_curve(pairs, ["model_name"], rows_per_bucket=rows_per_bucket)
    got = {(r["model_name"], r["threshold"]): (r["tp"], r["fp"]) for r in curve.collect()}
    aps = {r[0]: r[1] for r in curve.groupBy("model_name").agg(M.ap_column()).collect()}
    for name in ["m1", "m2", "m3", "m4"]:
        rows = [p for p in PAIRS if p[0] == name]
        want, _ = brute_curve(rows)
        assert {t: v for (m, t), v in got.items() if m == name} == want
        ap = brute_ap(rows)
        assert (aps[name] is None) if ap is None else aps[name] == pytest.approx(ap, abs=1e-12)


def test_confusion_counts(pairs):
    got = {r["model_name"]: (r["tn"], r["fp"], r["fn"], r["tp"]) for r in M.confusion(pairs, ["model_name"], 0.5).collect()}
    for name in ["m1", "m2", "m3", "m4"]:
        rows = [p for p in PAIRS if p[0] == name]
        tn = sum(1 for _, y, s in rows if y == 0 and s < 0.5)
        fp = sum(1 for _, y, s in rows if y == 0 and s >= 0.5)
        fn = sum(1 for _, y, s in rows if y == 1 and s < 0.5)
        tp = sum(1 for _, y, s in rows if y == 1 and s >= 0.5)
        assert got[name] == (tn, fp, fn, tp)


def test_rank_by_hash_is_a_permutation_in_every_bucketing(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "txn_id").withColumn("g", (F.col("txn_id") % 3).cast("int"))
    one = O.rank_by_hash(df, ["g"], 7, "t", "txn_id", 500).collect()
    many = O.rank_by_hash(df, ["g"], 7, "t", "txn_id", 500, rows_per_bucket=16).collect()
    assert {(r["txn_id"], r["rank"]) for r in one} == {(r["txn_id"], r["rank"]) for r in many}
    for g in range(3):
        ranks = sorted(r["rank"] for r in one if r["g"] == g)
        assert ranks == list(range(1, len(ranks) + 1))


def test_exact_quantiles_match_numpy(spark):
    vals = [float(v) for v in [5, 1, 1, 1, 9, 3, 3, 7, 2, 2, 2, 2, 8]]
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(vals)], "k int, x double")
    got = {r["k"]: r for r in O.exact_quantiles(df, ["k"], "x", {"q1": 0.25, "med": 0.5, "q3": 0.75}, rows_per_bucket=2).collect()}
    for k in (0, 1):
        xs = np.array([v for i, v in enumerate(vals) if i % 2 == k])
        for name, q in [("q1", 0.25), ("med", 0.5), ("q3", 0.75)]:
            assert got[k][name] == pytest.approx(float(np.quantile(xs, q)))
