"""Training jobs: sizes, folds, thresholds and rankings recomputed from the scores each job made."""

from __future__ import annotations

import numpy as np
import pytest

from txnscope.operators import boosting as B
from txnscope.operators import trees as TR
from txnscope.plans import modeling
from txnscope.schema import MODEL_INPUTS
from txnscope.sources.tables import labelled_rows

FEW = B.BoostingProfile(n_trees=4)


def best_f1(label: np.ndarray, score: np.ndarray) -> tuple[float, float]:
    """Highest F1 of flagging at or above a score, and the lowest score that reaches it."""
    found = [(2 * label[score >= t].sum() / ((score >= t).sum() + label.sum()), -t) for t in np.unique(score)]
    return max(found)[0], -max(found)[1]


def average_precision(label: np.ndarray, score: np.ndarray) -> float:
    return sum(label[score == t].sum() * label[score >= t].mean() for t in np.unique(score)) / label.sum()


@pytest.fixture
def recorded(monkeypatch):
    """Few trees, and every table of test scores that a job makes."""
    monkeypatch.setattr(B, "DEPTHWISE", FEW)
    seen, real = {}, modeling.scored_pairs

    def keep(model, rows, key):
        pairs = real(model, rows, key)
        seen[key] = pairs.select("label", "score").toPandas().to_numpy(float).T
        return pairs

    monkeypatch.setattr(modeling, "scored_pairs", keep)
    return seen


def test_depthwise_fit_keeps_to_its_limits_and_learns(spark, sf001, recorded):
    nodes = modeling.fit_boosted_depthwise(spark, sf001).collect()
    trees = TR.trees_from_rows(nodes)
    assert 0 < len(trees) <= 4
    for tree in trees:
        assert all(n.feature in MODEL_INPUTS and n.cover == pytest.approx(tree[n.left].cover + tree[n.right].cover) for n in tree.values() if not n.is_leaf)
        depth, level = 0, [0]
        while level := [c for k in level if not tree[k].is_leaf for c in (tree[k].left, tree[k].right)]:
            depth += 1
        assert depth <= 4


def test_threshold_is_the_best_one_of_the_training_scores(spark, sf001, recorded):
    row = modeling.fit_with_policy(spark, sf001).first()
    label, score = recorded["m"]
    f1, threshold = best_f1(label, score)
    assert len(label) == labelled_rows(spark, sf001).count()
    assert (row["policy"], row["threshold"], row["metric_value"]) == ("max_f1", pytest.approx(threshold), pytest.approx(f1))
    assert average_precision(label, score) > 2 * label.mean()
    with pytest.raises(ValueError):
        modeling.fit_with_policy(spark, sf001, "no such policy")


def test_fold_metrics_and_their_summaries(spark, sf001, recorded, monkeypatch):
    seen, real = [], modeling.out_of_fold_scores

    def once(*args, **more):
        seen.append(seen[0] if seen else real(*args, **more))
        return seen[0]

    monkeypatch.setattr(modeling, "out_of_fold_scores", once)
    folds = sorted(modeling.cross_validate(spark, sf001).collect(), key=lambda r: r["fold"])
    scores = seen[0].toPandas()
    assert len(scores) == scores["txn_id"].nunique() == labelled_rows(spark, sf001).count()
    assert [r["fold"] for r in folds] == [1, 2, 3, 4, 5]
    for r in folds:
        part = scores[scores["fold"] == r["fold"]]
        label, score = part["label"].to_numpy(float), part["score"].to_numpy()
        assert (r["n_rows"], r["n_positives"]) == (len(part), label.sum())
        assert r["ap"] == pytest.approx(average_precision(label, score))
        assert (r["best_f1"], r["best_threshold"]) == pytest.approx(best_f1(label, score))
    summary = modeling.cv_summary(spark, sf001).first()
    ap = [r["ap"] for r in folds]
    assert tuple(summary) == pytest.approx((5, np.mean(ap), np.std(ap), np.mean([r["best_f1"] for r in folds])))
    pooled = modeling.oof_evaluation(spark, sf001).first()
    label, score = scores["label"].to_numpy(float), scores["score"].to_numpy()
    assert (pooled["n"], pooled["n_positives"], pooled["ap"]) == (len(scores), label.sum(), pytest.approx(average_precision(label, score)))


def test_strategies_resample_training_rows_alone_and_are_ranked(spark, sf001, recorded, monkeypatch):
    table = modeling.imbalance_comparison_job(spark, sf001)
    rows = {r["strategy"]: r for r in table.collect()}
    labels = labelled_rows(spark, sf001).select("txn_id", "Class")
    counts = modeling.stratified_split(spark, sf001).select("txn_id", "split").join(labels, "txn_id").groupBy("split", "Class").count()
    split = {(r["split"], r["Class"]): r["count"] for r in counts.collect()}
    n, p = split["train", 0], split["train", 1]
    new = int(np.floor(0.1 * n - p))
    assert (rows["smote"]["train_rows"], rows["smote"]["train_positives"]) == (n + p + new, p + new)
    assert (rows["undersample"]["train_rows"], rows["undersample"]["train_positives"]) == (p + int(p / 0.1), p)
    assert (rows["class_weight"]["train_rows"], rows["class_weight"]["train_positives"]) == (n + p, p)
    ap = {}
    for name, r in rows.items():
        label, score = recorded[name]
        assert len(label) == split["test", 0] + split["test", 1]
        ap[name] = average_precision(label, score)
        assert (r["ap"], r["best_f1"]) == pytest.approx((ap[name], best_f1(label, score)[0]))
    order = sorted(ap, key=lambda s: (-ap[s], ["smote", "undersample", "class_weight"].index(s)))
    assert [rows[s]["rank"] for s in order] == [1, 2, 3] and [rows[s]["winner"] for s in order] == [True, False, False]
    monkeypatch.setattr(modeling, "imbalance_comparison_job", lambda *_: table)
    for r in modeling.strategy_summary(spark, sf001).collect():
        assert (r["rank"], r["winner"], r["train_rows"]) == tuple(rows[r["strategy"]][c] for c in ("rank", "winner", "train_rows"))
        assert all(r[c] == pytest.approx(rows[r["strategy"]][c], abs=5.01e-5) and round(r[c], 4) == r[c] for c in ("ap", "best_f1", "f1_at_05", "recall_at_p80"))


def test_baseline_and_policy_table_come_from_one_held_out_split(spark, sf001, recorded):
    row = modeling.baseline_training_job(spark, sf001).first()
    label, score = recorded["logit_baseline"]
    assert (row["n_test"], row["test_positives"], row["n_train"] + row["n_test"]) == (len(label), label.sum(), labelled_rows(spark, sf001).count())
    assert row["ap"] == pytest.approx(average_precision(label, score))
    assert (row["best_f1"], row["best_threshold"]) == pytest.approx(best_f1(label, score))
    flagged = score >= 0.5
    assert (row["tp"], row["fp"]) == (label[flagged].sum(), (1 - label[flagged]).sum())
    policies = modeling.cheapest_alert_threshold(spark, sf001).collect()
    label, score = recorded["logistic"]
    assert len(policies) == 5
    for r in policies:
        # The table shows thresholds to four decimals; the counts are those of the exact one.
        exact = [r["threshold"], *score[abs(score - r["threshold"]) < 5.01e-5]]
        assert (r["tp"], r["fp"], r["fn"]) in [(label[score >= t].sum(), (1 - label[score >= t]).sum(), label[score < t].sum()) for t in exact]
        assert r["total_cost"] == pytest.approx(500 * r["fn"] + 25 * r["fp"])
