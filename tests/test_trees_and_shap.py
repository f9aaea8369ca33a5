"""Tree scoring and exact Shapley attributions against brute force on a hand-built ensemble."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscope.operators import treeshap as TS
from txnscope.operators.trees import Node, ScoringModel, with_margin

NAMES = ["a", "b", "c"]


def _inner(i, f, s, left, right, missing, cover):
    return Node(i, f, s, left, right, missing, None, 1.0, cover)


def _leaf(i, v, cover):
    return Node(i, None, None, None, None, None, v, None, cover)


def small_model() -> ScoringModel:
    # Two depth-2 trees; the second splits on "a" twice and sends missing values left.
    t0 = {
        0: _inner(0, "a", 0.5, 1, 2, 2, 10.0),
        1: _inner(1, "b", -1.0, 3, 4, 3, 6.0),
        2: _leaf(2, 0.7, 4.0),
        3: _leaf(3, -0.4, 2.0),
        4: _leaf(4, 0.1, 4.0),
    }
    t1 = {
        0: _inner(0, "c", 2.0, 1, 2, 1, 8.0),
        1: _inner(1, "a", -0.25, 3, 4, 3, 5.0),
        2: _inner(2, "a", 1.5, 5, 6, 6, 3.0),
        3: _leaf(3, 0.25, 1.0),
        4: _leaf(4, -0.3, 4.0),
        5: _leaf(5, 0.05, 2.0),
        6: _leaf(6, 0.9, 1.0),
    }
    return ScoringModel("toy", "boosted_depthwise", 0.5, None, NAMES, {}, True, base_margin=-0.2, trees=[t0, t1])


def goes_left(n: Node, x: float | None) -> bool:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return n.missing == n.left
    return x < n.split


def leaf_value(tree, row) -> float:
    n = tree[0]
    while not n.is_leaf:
        n = tree[n.left if goes_left(n, row[NAMES.index(n.feature)]) else n.right]
    return n.leaf_value


def v_of(tree, row, present: set[int], node_id: int = 0) -> float:
    n = tree[node_id]
    if n.is_leaf:
        return n.leaf_value
    if NAMES.index(n.feature) in present:
        return v_of(tree, row, present, n.left if goes_left(n, row[NAMES.index(n.feature)]) else n.right)
    l, r = tree[n.left], tree[n.right]
    return (l.cover * v_of(tree, row, present, n.left) + r.cover * v_of(tree, row, present, n.right)) / n.cover


def brute_shapley(model: ScoringModel, row) -> list[float]:
    m = len(NAMES)
    phi = [0.0] * m
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                for t in model.trees:
                    phi[i] += w * (v_of(t, row, set(s) | {i}) - v_of(t, row, set(s)))
    return phi


ROWS = [
    (0.1, -2.0, 1.0),
    (0.9, 0.0, 3.0),
    (-0.3, -1.0, 2.0),
    (0.5, -1.0, 2.0),  # exactly on splits: equal goes right
    (float("nan"), 5.0, 1.0),  # NaN counts as missing
    (None, None, None),  # all missing
    (1.6, None, 2.5),
]


def test_batch_scoring_matches_traversal(spark):
    model = small_model()
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(ROWS)], "i long, a double, b double, c double")
    got = [r["margin"] for r in with_margin(model, df).orderBy("i").collect()]
    for row, g in zip(ROWS, got):
        want = model.base_margin + sum(leaf_value(t, row) for t in model.trees)
        assert g == pytest.approx(want, abs=1e-12)


def test_attributions_match_brute_force_and_add_up():
    model = small_model()
    tables = TS.build_tables(model)
    x = np.array([[np.nan if v is None else v for v in r] for r in ROWS], dtype=float)
    phi = TS.attributions(tables, x)
    base = TS.expected_value(model)
    for k, row in enumerate(ROWS):
        assert phi[k] == pytest.approx(brute_shapley(model, row), abs=1e-12)
        margin = model.base_margin + sum(leaf_value(t, row) for t in model.trees)
        assert base + phi[k].sum() == pytest.approx(margin, abs=1e-12)


def test_long_paths_match_the_sum_over_all_sets():
    # Twenty distinct features on one path: each set size has a closed weight, and sets are summed by dynamic programming.
    rng = np.random.default_rng(1)
    d, v = 20, 0.7
    z, o = rng.random(d), rng.integers(0, 2, d).astype(float)
    z[3] = 0.0
    want = []
    for i in range(d):
        by_size = [1.0]
        for j in range(d):
            if j != i:
                by_size = [a * z[j] + b * o[j] for a, b in zip([*by_size, 0.0], [0.0, *by_size])]
        want.append(v * (o[i] - z[i]) * sum(c * math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s, c in enumerate(by_size)))
    assert TS.path_attributions(o[None], z, v)[0] == pytest.approx(want, abs=1e-14)


def test_deep_trees_match_brute_force(monkeypatch):
    # With tables switched off every path takes the route of long ones.
    monkeypatch.setattr(TS, "MAX_TABLE_FEATURES", 0)
    test_attributions_match_brute_force_and_add_up()


def test_with_shap_runs_in_spark(spark):
    model = small_model()
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(ROWS)], "txn_id long, a double, b double, c double")
    out = TS.with_shap(model, df, with_margin=True).orderBy("txn_id").collect()
    for r, row in zip(out, ROWS):
        assert [r[f"shap_{i}"] for i in range(3)] == pytest.approx(brute_shapley(model, row), abs=1e-12)
        assert r["margin"] == pytest.approx(model.base_margin + sum(leaf_value(t, row) for t in model.trees), abs=1e-12)
    long = TS.shap_long(model, TS.with_shap(model, df))
    assert long.count() == len(ROWS) * len(NAMES)
    assert long.where(F.col("feature").isNull()).count() == 0


def test_incomplete_node_tables_are_refused():
    from txnscope.operators.trees import IncompleteModelError, node_problems

    model = small_model()
    assert node_problems(model.trees) == {}
    broken = {k: Node(**{**v.__dict__}) for k, v in model.trees[1].items()}
    broken[2].split = None
    broken[1].right = None
    broken[6].leaf_value = None
    gaps = node_problems([model.trees[0], broken])
    assert gaps == {"inner node without split": 1, "inner node without both children": 1, "leaf without value": 1}
    assert issubclass(IncompleteModelError, ValueError)
