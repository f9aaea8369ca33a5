"""Models fitted together: as good as alone, in no more passes over the rows.  All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscope.operators import boosting as B
from txnscope.operators import trees as TR
from txnscope.plans import modeling
from txnscope.schema import RAW_INPUTS

INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 9, (600, 3)).astype(float)
    y = rng.random(600) < 0.1 + 0.7 * ((x[:, 0] > 5) & (x[:, 1] < 4))
    x[::40, 2] = np.nan
    return spark.createDataFrame([(*map(float, v), int(t)) for v, t in zip(x, y)], "a double, b double, c double, Class int")


def test_models_fitted_together_share_their_passes_and_equal_those_fitted_alone(rows, monkeypatch):
    passes, real = [], B.level_sums
    monkeypatch.setattr(B, "level_sums", lambda *a: passes.append(1) or real(*a))
    monkeypatch.setattr(B, "FOLD", 2)
    profiles = [B.BoostingProfile(n_trees=5), B.leafwise(n_trees=3), B.BoostingProfile(n_trees=5, max_depth=2)]
    both = rows.withColumn("model", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    together = B.fit_together(both, INPUTS, profiles)
    assert len(passes) <= 5 * 4
    for profile, (start, trees) in zip(profiles, together):
        ((alone_start, alone),) = B.fit_together(rows.withColumn("model", F.lit(0)), INPUTS, [profile])
        assert start == pytest.approx(alone_start) and len(trees) == len(alone) == profile.n_trees
        assert not TR.node_problems(trees)
        for got, want in zip(trees, alone):
            assert [(n.feature, n.split) for n in got.values()] == [(n.feature, n.split) for n in want.values()]
            assert [n.leaf_value for n in got.values() if n.is_leaf] == pytest.approx([n.leaf_value for n in want.values() if n.is_leaf], rel=1e-4)
            assert all(n.cover == pytest.approx(got[n.left].cover + got[n.right].cover) for n in got.values() if not n.is_leaf)


def test_models_that_learn_from_the_same_rows_share_one_copy_of_them(spark, monkeypatch):
    rng = np.random.default_rng(5)
    y = np.arange(400) % 5 == 0
    values = rng.normal(size=(400, len(RAW_INPUTS))) + 1.5 * y[:, None]
    train = spark.createDataFrame([(*map(float, v), int(t)) for v, t in zip(values, y)], [*RAW_INPUTS, "Class"])
    copies, real = [], B.fit_together
    monkeypatch.setattr(B, "fit_together", lambda rows, *a, **b: copies.append(rows.count()) or real(rows, *a, **b))
    profiles = {"deep": B.BoostingProfile(n_trees=3), "plain": B.leafwise(n_trees=2)}
    together = modeling.fit_boosted({name: (profile, train) for name, profile in profiles.items()})
    assert copies == [400]
    for name, profile in profiles.items():
        alone = modeling.fit_boosted({name: (profile, train)})[name]
        assert together[name].trees == alone.trees and together[name].base_margin == alone.base_margin
