"""Gradient-boosted trees of limited depth, several models in the same passes over the rows.

Two profiles: one with positive-class weights and row sampling, and a leaf-budgeted, unweighted challenger.
Trees grow level by level, so a leaf budget L becomes a depth limit of floor(log2 L), which never exceeds it.

Inputs are cut into bins once.  Each pass over the rows adds up gradients per model, node, input and bin; only
these sums reach the driver.  A pass serves one level of one tree of every model, so the folds of a
cross-validation take as many passes as a single fit.  Models that learn from the same rows share one binned copy
of them.  Of two sibling nodes the smaller is counted; the other is what remains of their parent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.leafwise import MISSING, GrownNode, RoutingTree, find_split, named_tree, split_node
from txnscope.operators.shipping import ship_by_value
from txnscope.operators.trees import Node

ship_by_value(__name__)

#: Trees after which the rows' log-odds so far are written, so that a lost task repeats little work.
FOLD = 25
#: Split values lie at most one in so many rows away from the exact quantiles.
ACCURACY = 5000
#: Up to so many tasks send their sums straight to the driver; those of more tasks are first added up by Spark.
FEW_TASKS = 32
#: Bytes of binned rows that a task holds, about.
TASK_BYTES = 64_000_000

NODE_TABLE_SCHEMA = (
    "tree_id int, node_id int, feature string, split double, left_child int, right_child int, "
    "missing_child int, leaf_value double, gain double, cover double"
)


@dataclass
class BoostingProfile:
    n_trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    row_sampling: float = 0.8
    input_sampling: float = 0.8
    weighted: bool = True
    seed: int = 42
    max_bins: int = 32
    min_rows: int = 1
    min_hessian: float = 1.0
    ridge: float = 1.0


DEPTHWISE = BoostingProfile()


def leafwise(n_trees: int = 100, max_leaves: int = 31, learning_rate: float = 0.05, input_sampling: float = 0.8, seed: int = 42) -> BoostingProfile:
    return BoostingProfile(
        n_trees=n_trees,
        max_depth=max(1, int(math.floor(math.log2(max_leaves)))),
        learning_rate=learning_rate,
        row_sampling=1.0,
        input_sampling=input_sampling,
        weighted=False,
        seed=seed,
    )


LEAFWISE = leafwise()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Fit:
    """One of the models that are fitted together."""

    profile: BoostingProfile
    edges: list[np.ndarray]
    start: float
    positive_weight: float
    rng: np.random.Generator
    trees: list[dict[int, Node]]


@dataclass
class Level:
    """What one pass counts for a model: the nodes ``asked`` of its growing tree, over the ``chosen`` inputs."""

    growing: RoutingTree
    asked: list[int]
    chosen: np.ndarray
    width: int
    positive_weight: float
    row_sampling: float
    draw: np.uint64


def prepared(train: DataFrame, inputs: list[str], profiles: list[BoostingProfile], label: str, learns_from: list[int]) -> list[Fit]:
    """Split values, prior log-odds and class weight of every model, from its own rows."""
    shares = np.linspace(0, 1, max(p.max_bins for p in profiles) + 1).tolist()
    quantiles = [F.percentile_approx(F.when(~F.isnan(c), F.col(c)), shares, ACCURACY).alias(c) for c in inputs]
    found = {r["model"]: r for r in train.groupBy("model").agg(F.count("*").alias("_n"), F.count_if(F.col(label) == 1).alias("_p"), *quantiles).collect()}
    fits = []
    for profile, rows in zip(profiles, learns_from, strict=True):
        r = found[rows]
        n, p = r["_n"], r["_p"]
        weight = (n - p) / p if profile.weighted and 0 < p < n else 1.0
        share = min(max(weight * p / (n - p + weight * p), 1e-9), 1 - 1e-9)
        edges = [np.unique(np.array(r[c] or [], dtype=float)) for c in inputs]
        fits.append(Fit(profile, edges, math.log(share / (1 - share)), weight, np.random.default_rng(profile.seed), []))
    return fits


def binned(train: DataFrame, inputs: list[str], label: str, fits: list[Fit], learns_from: list[int]) -> RDD:
    """Rows in blocks: (bins as inputs x rows, labels, row hashes, log-odds so far of each model that learns from them)."""
    edges = {rows: f.edges for rows, f in zip(learns_from, fits, strict=True)}
    starts = {rows: {k: f.start for k, f in enumerate(fits) if learns_from[k] == rows} for rows in edges}
    factors = np.random.default_rng(1).integers(1, 1 << 63, len(inputs), dtype=np.uint64)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, pdf in batch.groupby("model"):
                x = pdf[inputs].to_numpy(dtype=float, na_value=np.nan)
                bins = np.stack([np.where(np.isnan(c), MISSING, np.searchsorted(e, c, side="right")).astype(np.uint8) for c, e in zip(x.T, edges[k], strict=True)])
                yield pd.DataFrame({"model": [k], "bins": [bins.tobytes()], "labels": [pdf[label].to_numpy(np.uint8).tobytes()]})

    def arrays(row: tuple) -> tuple:
        y = np.frombuffer(row[2], np.uint8)
        x = np.frombuffer(row[1], np.uint8).reshape(-1, len(y))
        return x, y, mix((x * factors[:, None]).sum(0)), {k: np.full(len(y), start, np.float32) for k, start in starts[row[0]].items()}

    packed = train.select("model", *inputs, label).mapInPandas(pack, "model int, bins binary, labels binary")
    packed = packed.persist(StorageLevel.MEMORY_AND_DISK)
    size = packed.agg(F.sum(F.length("bins"))).first()[0]
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))
    blocks = packed.repartition(tasks).rdd.map(arrays).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.checkpoint()
    blocks.count()
    packed.unpersist()
    return blocks


def advanced(blocks: RDD, trees: dict[int, RoutingTree]) -> RDD:
    """The blocks with each model's newest tree added to their log-odds."""

    def add(block: tuple) -> tuple:
        x, y, hashes, margins = block
        return x, y, hashes, {k: (m + trees[k].value[trees[k].leaves(x)]).astype(np.float32) if k in trees else m for k, m in margins.items()}

    return blocks.map(add).persist(StorageLevel.MEMORY_AND_DISK)


def level_sums(blocks: RDD, levels: dict[int, Level]) -> dict[int, np.ndarray]:
    """Per model: sums of gradient, hessian and weight, as asked nodes x chosen inputs x bins x 3."""

    def count(part: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
        totals = {}
        for x, y, hashes, k, margin in ((*block[:3], *model) for block in part for model in block[3].items() if model[0] in levels):
            level = levels[k]
            slots = np.full(len(level.growing.left), -1)
            slots[level.asked] = np.arange(len(level.asked))
            slot = slots[level.growing.leaves(x)]
            drawn = mix(hashes + level.draw) < level.row_sampling * 2.0**64
            rows = np.flatnonzero((slot >= 0) & drawn)
            p, label = 1 / (1 + np.exp(-margin[rows].astype(float))), y[rows]
            weight = np.where(label == 1, level.positive_weight, 1.0)
            kinds = (weight * (p - label), weight * p * (1 - p), weight)
            if k not in totals:
                totals[k] = np.zeros((len(level.chosen), 3, len(level.asked) * level.width))
            first = slot[rows] * level.width
            for f, out in zip(level.chosen, totals[k], strict=True):
                cell = first + np.minimum(x[f, rows], level.width - 1)
                for i, values in enumerate(kinds):
                    out[i] += np.bincount(cell, values, minlength=out.shape[1])
        yield from totals.items()

    parts, sums = blocks.mapPartitions(count), {}
    if blocks.getNumPartitions() > FEW_TASKS:
        parts = parts.reduceByKey(np.add, FEW_TASKS)
    for k, found in parts.collect():
        sums[k] = sums[k] + found if k in sums else found
    return {k: s.reshape(len(s), 3, -1, levels[k].width).transpose(2, 0, 3, 1) for k, s in sums.items()}


def grown(blocks: RDD, fits: list[Fit], number: int) -> dict[int, list[GrownNode]]:
    """The next tree of every model that has trees to come, level by level."""
    nodes, sums, asked, chosen, draws = {}, {}, {}, {}, {}
    for k, f in enumerate(fits):
        if number < f.profile.n_trees:
            n = len(f.edges)
            chosen[k] = np.sort(f.rng.choice(n, max(1, round(f.profile.input_sampling * n)), replace=False))
            draws[k] = f.rng.integers(1 << 63, dtype=np.uint64)
            nodes[k], sums[k], asked[k] = [GrownNode(0.0, 0.0, 0.0)], {}, [(0, None, None)]
    for depth in range(max(f.profile.max_depth for f in fits)):
        levels = {}
        for k, pairs in asked.items():
            f = fits[k]
            width = max(len(e) for e in f.edges) + 2
            levels[k] = Level(RoutingTree.of(nodes[k]), [p[0] for p in pairs], chosen[k], width, f.positive_weight, f.profile.row_sampling, draws[k])
        if not levels:
            break
        found = level_sums(blocks, levels)
        for k, pairs in list(asked.items()):
            tree, asked[k] = nodes[k], []
            level = {}
            for (small, large, parent), counted in zip(pairs, found[k], strict=True):
                level[small] = counted
                if large is not None:
                    level[large] = sums[k][parent] - counted
            sums[k] = level
            if depth == 0:
                tree[0].gradient, tree[0].hessian, tree[0].n = level[0][0].sum(0)
            for i, counted in level.items():
                find_split(tree[i], counted, chosen[k], fits[k].profile)
                if tree[i].gain > 0:
                    split_node(tree, i)
                    asked[k].append((*sorted((tree[i].left, tree[i].right), key=lambda c: tree[c].n), i))
            if not asked[k] or depth + 1 == fits[k].profile.max_depth:
                del asked[k]
    return nodes


def fit_together(
    train: DataFrame, inputs: list[str], profiles: list[BoostingProfile], label: str = "Class", learns_from: list[int] | None = None
) -> list[tuple[float, list[dict[int, Node]]]]:
    """(base log-odds, trees) of every profile, fitted on the rows whose ``model`` is its place in the list.

    Where several profiles learn from the same rows, ``learns_from`` gives the ``model`` of each profile's rows.
    A model has fewer trees than asked for where no split helps.
    """
    learns_from = learns_from or list(range(len(profiles)))
    fits = prepared(train, inputs, profiles, label, learns_from)
    before, blocks = None, binned(train, inputs, label, fits, learns_from)
    for number in range(max(p.n_trees for p in profiles)):
        newest, trees = {}, grown(blocks, fits, number)
        if before:
            before.unpersist()
        for k, nodes in trees.items():
            if len(nodes) > 1:
                newest[k] = RoutingTree.of(nodes, fits[k].profile.learning_rate, fits[k].profile.ridge)
                fits[k].trees.append(named_tree(nodes, newest[k], inputs, fits[k].edges))
        before, blocks = blocks, advanced(blocks, newest)
        if (number + 1) % FOLD == 0:
            blocks.checkpoint()
    before.unpersist()
    blocks.unpersist()
    return [(f.start, f.trees) for f in fits]


def node_rows(trees: list[dict[int, Node]]) -> list[tuple]:
    return [
        (t_id, n.node_id, n.feature, n.split, n.left, n.right, n.missing, n.leaf_value, n.gain, n.cover)
        for t_id, t in enumerate(trees)
        for n in sorted(t.values(), key=lambda n: n.node_id)
    ]
