"""Exact path-dependent TreeSHAP for node-table ensembles, evaluated in Arrow batches.

Each root-to-leaf path is a product game over its distinct features: feature
j has a cover fraction z_j (product of child/parent cover ratios where j
splits on the path) and, for a given row, o_j = 1 when the row follows every
split on j along the path.  With leaf value v and d distinct path features,

    phi_i = v · (o_i − z_i) · Σ_{S ⊆ D∖{i}} |S|!(d−|S|−1)!/d! · Π_{j∈S} o_j · Π_{j∉S∪{i}} z_j

(Lundberg et al., 2020; the per-path form of Mitchell et al., "GPUTreeShap",
2022).  A short path has few patterns of o, so its attributions are tabulated
once on the driver, shipped with the task closure, and each batch looks them
up by pattern index.  Longer paths are evaluated for the rows themselves, in
polynomial time, so trees may have any depth.  Rows never leave their
partition: there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.operators.shipping import ship_by_value
from txnscope.operators.trees import ScoringModel, ensemble_margin, pack_trees, visited_nodes

#: Distinct features up to which a path's patterns are tabulated.
MAX_TABLE_FEATURES = 8

ship_by_value(__name__)


@dataclass
class LeafPath:
    features: list[int]          # distinct input positions on the path
    steps: list[list[tuple[int, bool]]]  # per feature: (node index in the tree's inner list, went left)
    fractions: np.ndarray        # cover fraction z per feature
    value: float
    table: np.ndarray | None     # (2^d, d) attributions per pattern, for short paths


@dataclass
class TreeTables:
    inner_feature: np.ndarray    # input position per inner node
    inner_split: np.ndarray
    inner_missing_left: np.ndarray
    leaves: list[LeafPath]


def path_attributions(o: np.ndarray, z: np.ndarray, v: float) -> np.ndarray:
    """Attributions of a path's d features for rows of o (n x d, zeros and ones).

    |S|!(d−|S|−1)!/d! is the integral of t^|S| (1−t)^(d−|S|−1) over 0 to 1, so the sum over all sets S is
    the integral of Π_{j≠i} ((1−t) z_j + t o_j), a polynomial of degree d−1.  Gauss-Legendre quadrature
    with (d+1)/2 points integrates it exactly: the work grows with d², not with 2^d.
    """
    n, d = o.shape
    out = np.zeros((n, d))
    for point, weight in zip(*np.polynomial.legendre.leggauss((d + 1) // 2), strict=True):
        t = (point + 1) / 2
        factors = (1 - t) * z + t * o
        edge = np.ones((n, 1))
        before = np.cumprod(np.hstack([edge, factors[:, :-1]]), axis=1)
        after = np.cumprod(np.hstack([edge, factors[:, :0:-1]]), axis=1)[:, ::-1]
        out += weight / 2 * before * after
    return v * (o - z) * out


def pattern_table(z: np.ndarray, v: float) -> np.ndarray:
    """Attributions of each path feature for every one of the 2^d patterns of o."""
    d = len(z)
    return path_attributions(((np.arange(1 << d)[:, None] >> np.arange(d)) & 1).astype(float), z, v)


def build_tables(model: ScoringModel, covers=None) -> list[TreeTables]:
    """Per-tree lookup tables.  ``covers`` may replace node covers: {(tree, node): cover}."""
    pos = {f: i for i, f in enumerate(model.feature_names)}
    tables = []
    for t_idx, tree in enumerate(model.trees):
        cover = (lambda n: covers.get((t_idx, n.node_id), n.cover)) if covers else (lambda n: n.cover)
        inner_ids = [nid for nid, n in sorted(tree.items()) if not n.is_leaf]
        inner_index = {nid: k for k, nid in enumerate(inner_ids)}
        leaves: list[LeafPath] = []

        def walk(nid: int, path: list[tuple[int, bool, float]]):
            n = tree[nid]
            if n.is_leaf:
                feats: list[int] = []
                steps: dict[int, list[tuple[int, bool]]] = {}
                z: dict[int, float] = {}
                for inner_nid, went_left, ratio in path:
                    f = pos[tree[inner_nid].feature]
                    if f not in steps:
                        feats.append(f)
                        steps[f] = []
                        z[f] = 1.0
                    steps[f].append((inner_index[inner_nid], went_left))
                    z[f] *= ratio
                zs = np.array([z[f] for f in feats])
                table = pattern_table(zs, n.leaf_value) if len(feats) <= MAX_TABLE_FEATURES else None
                leaves.append(LeafPath(feats, [steps[f] for f in feats], zs, n.leaf_value, table))
                return
            # A node that no background row reaches keeps its stored covers.
            weigh = cover if cover(n) > 0 else (lambda node: node.cover)
            parent = weigh(n)
            for child, left in ((n.left, True), (n.right, False)):
                ratio = weigh(tree[child]) / parent if parent > 0 else 0.0
                walk(child, path + [(nid, left, ratio)])

        walk(0, [])
        tables.append(
            TreeTables(
                inner_feature=np.array([pos[tree[i].feature] for i in inner_ids], dtype=np.int64),
                inner_split=np.array([tree[i].split for i in inner_ids], dtype=float),
                inner_missing_left=np.array([tree[i].missing == tree[i].left for i in inner_ids], dtype=bool),
                leaves=leaves,
            )
        )
    return tables


def attributions(tables: list[TreeTables], x: np.ndarray) -> np.ndarray:
    """(n, n_inputs) attributions for a batch of input rows (NaN marks a missing input)."""
    n = x.shape[0]
    phi = np.zeros_like(x, dtype=float)
    missing = np.isnan(x)
    for t in tables:
        xs = x[:, t.inner_feature]
        left = np.where(missing[:, t.inner_feature], t.inner_missing_left[None, :], xs < t.inner_split[None, :])
        for leaf in t.leaves:
            follows = np.ones((len(leaf.features), n), dtype=bool)
            for ok, steps in zip(follows, leaf.steps, strict=True):
                for k, went_left in steps:
                    ok &= left[:, k] if went_left else ~left[:, k]
            if leaf.table is None:
                phi[:, leaf.features] += path_attributions(follows.T.astype(float), leaf.fractions, leaf.value)
            else:
                phi[:, leaf.features] += leaf.table[(1 << np.arange(len(follows))) @ follows]
    return phi


def expected_value(model: ScoringModel, covers=None) -> float:
    """base_margin plus each tree's cover-weighted mean leaf value."""
    total = model.base_margin
    for t_idx, tree in enumerate(model.trees):
        recounted = covers and covers.get((t_idx, 0), tree[0].cover) > 0
        cv = (lambda n: covers.get((t_idx, n.node_id), n.cover)) if recounted else (lambda n: n.cover)
        root = cv(tree[0])
        total += sum(n.leaf_value * cv(n) / root for n in tree.values() if n.is_leaf)
    return total


def background_covers(model: ScoringModel, inputs: DataFrame) -> DataFrame:
    """(tree, node_id, n): how many rows of ``inputs`` reach each node of the ensemble, 0 included.

    Each task adds up its own rows, so the shuffle carries one row per node and task.
    """
    packed = pack_trees(model)
    names = model.feature_names

    def run(batches):
        visits = [np.zeros(len(t.feature), dtype=np.int64) for t in packed]
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan)
            for t, seen in zip(packed, visits, strict=True):
                for node in visited_nodes(t, x):
                    seen += np.bincount(node, minlength=len(seen))
        for i, (tree, seen) in enumerate(zip(model.trees, visits, strict=True)):
            ids = np.array(sorted(tree))
            yield pd.DataFrame({"tree": i, "node_id": ids, "n": seen[ids]})

    return inputs.select(*names).mapInPandas(run, "tree int, node_id int, n long").groupBy("tree", "node_id").agg(F.sum("n").alias("n"))


def shap_columns(model: ScoringModel) -> list[str]:
    return [f"shap_{i}" for i in range(len(model.feature_names))]


def with_shap(model: ScoringModel, inputs: DataFrame, covers=None, with_margin: bool = False) -> DataFrame:
    """Append one attribution column per model input (``shap_0`` …) to rows holding the inputs,
    and with ``with_margin`` the log-odds ``margin`` first, from the same Arrow batch.

    Only the inputs are read in Python; all other columns pass through the
    batch untouched.
    """
    tables = build_tables(model, covers)
    packed = pack_trees(model) if with_margin else None
    base = model.base_margin
    names = model.feature_names
    out_cols = shap_columns(model)

    def run(batches):
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan)
            phi = pd.DataFrame(attributions(tables, x), columns=out_cols)
            if packed is not None:
                phi.insert(0, "margin", ensemble_margin(packed, base, x))
            yield pd.concat([pdf.reset_index(drop=True), phi], axis=1)

    extra = [T.StructField("margin", T.DoubleType())] if with_margin else []
    schema = T.StructType([*inputs.schema.fields, *extra, *[T.StructField(c, T.DoubleType()) for c in out_cols]])
    return inputs.mapInPandas(run, schema)


def shap_long(model: ScoringModel, with_phi: DataFrame, id_col: str = "txn_id") -> DataFrame:
    """(id, feature, shap) rows from the wide attribution columns."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(c).alias("shap")) for f, c in zip(model.feature_names, shap_columns(model))])
    )
    return with_phi.select(id_col, cells.alias("_c")).select(id_col, "_c.feature", "_c.shap")
