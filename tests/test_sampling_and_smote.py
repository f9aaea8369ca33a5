"""Exact splits and folds, weights, undersampling and SMOTE geometry on built rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnscope.operators import sampling as S
from txnscope.operators import smote as SM

INPUTS = ["x0", "x1", "x2"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    data = []
    for i in range(1000):
        y = 1 if i % 37 == 0 else 0
        x = rng.standard_normal(3) + (2.0 if y else 0.0)
        data.append((10_000 + i, y, *map(float, x)))
    # Repeated positive vectors: identical points must not break the neighbour search.
    for j in range(6):
        data.append((20_000 + j, 1, 1.5, 1.5, 1.5))
    return spark.createDataFrame(data, "row_id long, Class int, x0 double, x1 double, x2 double")


def test_split_has_exact_quotas_and_is_deterministic(rows):
    counts = S.class_counts(rows)
    quotas = S.test_quotas(counts, 0.2)
    a = S.stratified_split(rows, 0.2, 42, id_col="row_id")
    b = S.stratified_split(rows.repartition(5), 0.2, 42, id_col="row_id")
    got = {r[0]: r[1] for r in a.where(F.col("split") == "test").groupBy("Class").count().collect()}
    assert got == quotas
    assert sum(quotas.values()) == -(-sum(counts.values()) * 2 // 10)
    def assignment(df):
        return sorted((r["row_id"], r["split"]) for r in df.select("row_id", "split").collect())

    assert assignment(a) == assignment(b)


def test_folds_cover_every_row_once_and_balance_classes(rows):
    f = S.stratified_folds(rows, 5, 42, id_col="row_id")
    assert f.count() == rows.count()
    assert f.select("row_id").distinct().count() == rows.count()
    per = f.groupBy("Class", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in per if r["Class"] == c]
        assert max(sizes) - min(sizes) <= 1
    overall = [r["count"] for r in f.groupBy("fold").count().collect()]
    assert max(overall) - min(overall) <= 1


def test_balanced_weights_sum_to_half_per_class(rows):
    w = S.balanced_weights(rows).groupBy("Class").agg(F.sum("weight").alias("s")).collect()
    n = rows.count()
    for r in w:
        assert r["s"] == pytest.approx(n / 2)


def test_undersample_keeps_all_positives(rows):
    u = S.random_undersample(rows, 0.1, 42, id_col="row_id")
    counts = S.class_counts(rows)
    got = S.class_counts(u)
    assert got[1] == counts[1]
    assert got[1] / got[0] == pytest.approx(0.1, abs=0.01)


def brute_knn(pos: list[tuple], k: int) -> dict[int, list[int]]:
    ids = np.array([p[0] for p in pos])
    x = np.array([p[1:] for p in pos], dtype=float)
    out = {}
    for i, q in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        order = sorted(range(len(ids)), key=lambda j: (d[j], ids[j]))[:k]
        out[int(q)] = [int(ids[j]) for j in order]
    return out


def test_exact_neighbours_match_brute_force_across_blocks(rows):
    pos = rows.where("Class = 1").select("row_id", *INPUTS)
    local = [tuple(r) for r in pos.collect()]
    want = brute_knn(local, 5)
    nn = SM.nearest_neighbours(pos, INPUTS, 5, "row_id", len(local), block_rows=7).collect()
    got: dict[int, list[tuple[int, int]]] = {}
    for r in nn:
        got.setdefault(r["q"], []).append((r["nn_rank"], r["nb"]))
    for q, nbs in want.items():
        assert [nb for _, nb in sorted(got[q])] == nbs


def test_far_blocks_are_skipped_and_equal_rows_not_compared_pairwise(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 100, (12, 4))
    x = np.concatenate([np.repeat(centres, 40, 0) + rng.normal(0, 1, (480, 4)), np.full((200, 4), 500.0)])
    inputs = ["a", "b", "c", "d"]
    pos = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "row_id long, a double, b double, c double, d double")
    local = [tuple(r) for r in pos.where("row_id < 480").collect()]
    want = brute_knn(local, 3)
    got: dict[int, list[tuple]] = {}
    for r in SM.nearest_neighbours(pos, inputs, 3, "row_id", len(x), block_rows=20).collect():
        got.setdefault(r["q"], []).append((r["nn_rank"], r["nb"], r["dist"]))
    assert all([nb for _, nb, _ in sorted(got[q])] == nbs for q, nbs in want.items())
    assert all(len(got[q]) == 3 and all(d == 0 for _, _, d in got[q]) for q in range(480, 680))
    own = SM.search_own_blocks(pos, inputs, 3, "row_id", len(x), block_rows=20)
    n_blocks = own.select("_block").distinct().count()
    searched = own.selectExpr("row_id", "size(_search) AS n").collect()
    assert sum(r["n"] for r in searched) < 0.25 * len(x) * (n_blocks - 1)
    assert all(r["n"] == 0 for r in searched if r["row_id"] >= 480)


def test_approximate_search_is_exact_within_one_block(rows):
    pos = rows.where("Class = 1").select("row_id", *INPUTS)
    n = pos.count()
    a = {(r["q"], r["nb"]) for r in SM.approximate_neighbours(pos, INPUTS, 3, "row_id", block_rows=4 * n).collect()}
    e = {(r["q"], r["nb"]) for r in SM.nearest_neighbours(pos, INPUTS, 3, "row_id", n).collect()}
    assert a == e


@pytest.mark.parametrize("approximate", [False, True])
def test_smote_rows_lie_between_a_positive_and_a_neighbour(rows, approximate):
    out = SM.smote(rows, INPUTS, 0.1, 5, 42, block_rows=8, approximate=approximate)
    n_pos, n_neg = S.class_counts(rows)[1], S.class_counts(rows)[0]
    synth = out.where("is_synthetic").collect()
    assert len(synth) == int(np.floor(0.1 * n_neg - n_pos))
    assert out.where("NOT is_synthetic").count() == rows.count()
    assert out.select("row_id").distinct().count() == out.count()
    local = [tuple(r) for r in rows.where("Class = 1").select("row_id", *INPUTS).collect()]
    pos, place = np.array([r[1:] for r in local]), {r[0]: i for i, r in enumerate(local)}
    exact = brute_knn(local, 5)
    near = [list(range(len(local))) if approximate else [place[nb] for nb in exact[r[0]]] for r in local]
    for r in synth:
        v = np.array([r[c] for c in INPUTS])
        # The point lies on a segment between a positive and one of its nearest: distance to the nearest segment is ~0.
        best = np.inf
        for i, a in enumerate(pos):
            d = pos[near[i]] - a
            denom = (d * d).sum(1)
            t = np.clip(np.where(denom > 0, ((v - a) * d).sum(1) / np.where(denom > 0, denom, 1), 0), 0, 1)
            best = min(best, float(np.min(np.linalg.norm(a + t[:, None] * d - v, axis=1))))
        assert best < 1e-9


def test_a_full_block_is_searched_in_little_memory():
    rng = np.random.default_rng(3)
    inputs = [f"x{i}" for i in range(31)]
    block = pd.DataFrame(rng.standard_normal((4096, 31)), columns=inputs).assign(row_id=range(4096))
    tracemalloc.start()
    found = SM.block_topk(block, block, inputs, "row_id", 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5 * 4096 and peak < 100 * 2**20


def test_a_full_block_of_equal_rows_is_searched_in_little_memory():
    inputs = [f"c{i}" for i in range(31)]
    block = pd.DataFrame(np.ones((SM.BLOCK_ROWS, len(inputs))), columns=inputs).assign(row_id=range(SM.BLOCK_ROWS))
    tracemalloc.start()
    found = SM.block_topk(block, block, inputs, "row_id", 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5 * SM.BLOCK_ROWS and (found["dist"] == 0).all()
    assert peak < 150_000_000
