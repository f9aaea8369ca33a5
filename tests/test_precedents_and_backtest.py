"""Nearest earlier frauds against brute force, and models tested on the hours after their training rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from txnscope.operators.boosting import BoostingProfile
from txnscope.operators.precedents import nearest_earlier
from txnscope.plans import modeling
from txnscope.sources.tables import labelled_rows


def by_hand(cases: pd.DataFrame, known: pd.DataFrame, inputs: list[str], k: int) -> dict:
    found = {}
    for case in cases.to_dict("records"):
        earlier = known[known.t < case["t"]]
        far = np.sqrt(((earlier[inputs].to_numpy() - [case[c] for c in inputs]) ** 2).sum(1))
        for rank, i in enumerate(np.lexsort((earlier.id, far))[:k]):
            found[case["id"], rank + 1] = (earlier.id.iloc[i], far[i])
    return found


def test_nearest_earlier_rows_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.standard_normal((900, 3)) + rng.integers(0, 4, (900, 1)) * 10, 1)
    x[600:700] = x[0]
    rows = pd.DataFrame(x, columns=["a", "b", "c"]).assign(id=range(900), t=rng.integers(0, 50, 900))
    cases, known = rows[rows.id % 3 == 0], rows[rows.id % 2 == 0]
    frames = [spark.createDataFrame(df) for df in (cases, known)]
    got = {(r["q"], r["rank"]): (r["nb"], pytest.approx(r["dist"])) for r in nearest_earlier(*frames, ["a", "b", "c"], "id", "t", 5, block_rows=32).collect()}
    assert got == by_hand(cases, known, ["a", "b", "c"], 5)
    assert nearest_earlier(frames[0], frames[1].limit(0), ["a", "b", "c"], "id", "t", 5).count() == 0
    assert nearest_earlier(frames[0].limit(0), frames[1], ["a", "b", "c"], "id", "t", 5).count() == 0


def test_blocks_are_tested_by_models_of_the_past(spark, sf001, tmp_path):
    rows = labelled_rows(spark, sf001)
    small = BoostingProfile(n_trees=3)
    got = {r["block"]: r for r in modeling.walk_forward(spark, rows.where("Time < 86400"), str(tmp_path / "day"), small).collect()}
    table = rows.where("Time < 86400").select("Time", "Class").toPandas()
    block = table.Time // 21600
    for b, r in got.items():
        now = table[block == b]
        assert (r["n_train"], r["n_test"], r["n_fraud"]) == ((block < b).sum(), len(now), now.Class.sum())
        assert (r["tp"] + r["fn"], r["tp"] + r["fp"] + r["tn"] + r["fn"], r["total_cost"]) == (r["n_fraud"], r["n_test"], 500 * r["fn"] + 25 * r["fp"])
    assert set(got) == {b for b in set(block) if table[block < b].Class.nunique() == 2}
    # Without the later blocks, the earlier ones come out the same.
    again = modeling.walk_forward(spark, rows.where("Time < 64800"), str(tmp_path / "part"), small).collect()
    assert again and all(r["threshold"] == pytest.approx(got[r["block"]]["threshold"]) and r["tp"] == got[r["block"]]["tp"] for r in again)
    assert modeling.walk_forward(spark, rows.where("Class = 0"), str(tmp_path / "none"), small).count() == 0
