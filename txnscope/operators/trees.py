"""Stored models: loading, scoring, importance and base value.

A node table (one row per tree node) is the model.  For scoring, each tree is
packed into a few numpy arrays indexed by node id; every Arrow batch walks
all rows down a tree at once, one level per step, so the cost per row is the
ensemble's depth times its tree count, with no per-row Python.  (Compiled into
one SQL expression, a hundred trees exceed the JVM's 64 KB method limit, and
Spark falls back to interpreting the whole expression per row.)  Logistic
models are a 31-term linear expression and stay in the JVM.  The model
itself lives on the driver, as any fitted Spark ML model does; its size is
checked on load and the packed arrays travel with the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.functions.features import scaled_inputs
from txnscope.operators.shipping import ship_by_value
from txnscope.sources.tables import read_table

ship_by_value(__name__)

MAX_MODEL_NODES = 2_000_000

REGISTRY_COLUMNS = [
    "model_name", "model_type", "threshold", "review_threshold", "base_margin", "intercept",
    "feature_names", "has_explainer", "amount_mean", "amount_std", "time_mean", "time_std", "hour_mean", "hour_std",
]
SCALER_KEYS = ["amount_mean", "amount_std", "time_mean", "time_std", "hour_mean", "hour_std"]
TREE_TYPES = ("boosted_depthwise", "boosted_leafwise")


@dataclass
class Node:
    node_id: int
    feature: str | None
    split: float | None
    left: int | None
    right: int | None
    missing: int | None
    leaf_value: float | None
    gain: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass
class ScoringModel:
    """A fitted model with everything scoring needs: inputs, parameters and thresholds."""

    model_name: str
    model_type: str
    threshold: float
    review_threshold: float | None
    feature_names: list[str]
    scaler: dict[str, float]
    has_explainer: bool
    base_margin: float = 0.0
    intercept: float = 0.0
    trees: list[dict[int, Node]] = field(default_factory=list)
    coefficients: dict[str, float] = field(default_factory=dict)

    @property
    def is_tree(self) -> bool:
        return self.model_type in TREE_TYPES

    @property
    def resolved_review_threshold(self) -> float:
        return default_review(self.threshold) if self.review_threshold is None else self.review_threshold


def default_review(threshold: float) -> float:
    """The review threshold used when none is set: max(0.20, threshold / 2)."""
    return max(0.20, threshold / 2)


def _nan_to_none(v):
    return None if v is None or v != v else float(v)


def load_model(spark: SparkSession, base: str, model_name: str, parameters: bool = True) -> ScoringModel:
    """Read one model's registry row and, with ``parameters``, its node table or coefficients.

    Without parameters the model carries only its inputs, scaler and thresholds,
    which is all that feature preparation needs.
    """
    reg = read_table(spark, base, "model_registry").where(F.col("model_name") == model_name).select(*REGISTRY_COLUMNS).collect()
    if len(reg) != 1:
        raise KeyError(f"model {model_name!r} is not in the registry")
    r = reg[0].asDict()
    m = ScoringModel(
        model_name=model_name,
        model_type=r["model_type"],
        threshold=float(r["threshold"]),
        review_threshold=_nan_to_none(r["review_threshold"]),
        feature_names=list(r["feature_names"]),
        scaler={k: float(r[k]) for k in SCALER_KEYS},
        has_explainer=bool(r["has_explainer"]),
        base_margin=_nan_to_none(r["base_margin"]) or 0.0,
        intercept=_nan_to_none(r["intercept"]) or 0.0,
    )
    if not parameters:
        return m
    if m.is_tree:
        nodes = read_table(spark, base, "model_trees").where(F.col("model_name") == model_name).drop("model_name").dropDuplicates(["tree_id", "node_id"])
        try:
            m.trees = trees_from_rows(bounded_collect(nodes, MAX_MODEL_NODES))
        except IncompleteModelError as e:
            raise IncompleteModelError(f"model {model_name!r}: {e}") from None
    else:
        coefs = read_table(spark, base, "model_coefficients").where(F.col("model_name") == model_name)
        m.coefficients = {row["feature"]: float(row["coefficient"]) for row in bounded_collect(coefs.dropDuplicates(["feature"]), 100_000)}
    return m


def bounded_collect(df: DataFrame, limit: int) -> list:
    """Collect a model-sized table, refusing anything larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"model table exceeds {limit} rows")
    return rows


class IncompleteModelError(ValueError):
    """A stored node table cannot be scored exactly: splits, children or leaf values are missing."""


def node_problems(trees: list[dict[int, Node]]) -> dict[str, int]:
    """Counts of each structural gap that makes a tree unscorable."""
    gaps = {"inner node without split": 0, "inner node without both children": 0, "missing child not one of the children": 0,
            "child id not in the tree": 0, "leaf without value": 0, "tree without node 0": 0}
    for t in trees:
        if 0 not in t:
            gaps["tree without node 0"] += 1
        for n in t.values():
            if n.is_leaf:
                gaps["leaf without value"] += n.leaf_value is None
                continue
            gaps["inner node without split"] += n.split is None
            if n.left is None or n.right is None:
                gaps["inner node without both children"] += 1
                continue
            gaps["missing child not one of the children"] += n.missing not in (n.left, n.right)
            gaps["child id not in the tree"] += (n.left not in t) + (n.right not in t)
    return {k: v for k, v in gaps.items() if v}


def trees_from_rows(rows) -> list[dict[int, Node]]:
    by_tree: dict[int, dict[int, Node]] = {}
    for r in rows:
        n = Node(
            node_id=int(r["node_id"]),
            feature=r["feature"],
            split=_nan_to_none(r["split"]),
            left=r["left_child"],
            right=r["right_child"],
            missing=r["missing_child"],
            leaf_value=_nan_to_none(r["leaf_value"]),
            gain=_nan_to_none(r["gain"]),
            cover=float(r["cover"]),
        )
        by_tree.setdefault(int(r["tree_id"]), {})[n.node_id] = n
    trees = [by_tree[t] for t in sorted(by_tree)]
    gaps = node_problems(trees)
    if gaps:
        raise IncompleteModelError("node table cannot be scored exactly: " + "; ".join(f"{v} × {k}" for k, v in gaps.items()))
    return trees


def model_inputs(model: ScoringModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the model's inputs in ``feature_names`` order."""
    exprs = scaled_inputs(model.scaler)
    return df.select(*keep, *[exprs[f].alias(f) for f in model.feature_names])


def sql_double(v: float) -> str:
    """A SQL double literal that round-trips ``v`` exactly."""
    return f"{float(v)!r}D" if v >= 0 else f"({float(v)!r}D)"


def linear_margin_sql(model: ScoringModel) -> str:
    """Log-odds of a logistic model as SQL text over input columns named as in ``feature_names``."""
    terms = [sql_double(model.intercept), *[f"{sql_double(model.coefficients.get(f, 0.0))} * `{f}`" for f in model.feature_names]]
    return " + ".join(terms)


@dataclass
class PackedTree:
    """One tree as arrays indexed by node id; unused ids are zero-valued leaves."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    missing_left: np.ndarray
    leaf_value: np.ndarray
    is_leaf: np.ndarray
    depth: int


def _depth(tree: dict[int, Node], node_id: int = 0) -> int:
    n = tree[node_id]
    return 0 if n.is_leaf else 1 + max(_depth(tree, n.left), _depth(tree, n.right))


def pack_trees(model: ScoringModel) -> list[PackedTree]:
    position = {f: i for i, f in enumerate(model.feature_names)}
    packed = []
    for tree in model.trees:
        size = max(tree) + 1
        p = PackedTree(
            feature=np.zeros(size, dtype=np.int64),
            split=np.zeros(size),
            left=np.arange(size),
            right=np.arange(size),
            missing_left=np.zeros(size, dtype=bool),
            leaf_value=np.zeros(size),
            is_leaf=np.ones(size, dtype=bool),
            depth=_depth(tree),
        )
        for i, n in tree.items():
            if n.is_leaf:
                p.leaf_value[i] = n.leaf_value
            else:
                p.is_leaf[i] = False
                p.feature[i] = position[n.feature]
                p.split[i] = n.split
                p.left[i], p.right[i] = n.left, n.right
                p.missing_left[i] = n.missing == n.left
        packed.append(p)
    return packed


def ensemble_margin(packed: list[PackedTree], base_margin: float, x: np.ndarray) -> np.ndarray:
    """base_margin plus, tree by tree, the leaf each row reaches: left when the input is
    strictly below the split, the missing child when it is NaN (nulls arrive as NaN)."""
    n = x.shape[0]
    rows = np.arange(n)
    missing = np.isnan(x)
    total = np.full(n, float(base_margin))
    for t in packed:
        node = np.zeros(n, dtype=np.int64)
        for _ in range(t.depth):
            f = t.feature[node]
            go_left = np.where(missing[rows, f], t.missing_left[node], x[rows, f] < t.split[node])
            node = np.where(t.is_leaf[node], node, np.where(go_left, t.left[node], t.right[node]))
        total += t.leaf_value[node]
    return total


def visited_nodes(t: PackedTree, x: np.ndarray) -> Iterator[np.ndarray]:
    """Level by level, the nodes of one tree that rows reach; a row that has reached its leaf is left out."""
    node = np.zeros(len(x), dtype=np.int64)
    yield node
    for _ in range(t.depth):
        inner = ~t.is_leaf[node]
        x, node = x[inner], node[inner]
        value = x[np.arange(len(x)), t.feature[node]]
        go_left = np.where(np.isnan(value), t.missing_left[node], value < t.split[node])
        node = np.where(go_left, t.left[node], t.right[node])
        yield node


def with_margin(model: ScoringModel, inputs: DataFrame) -> DataFrame:
    """``inputs`` (holding the model's input columns) plus ``margin``, the log-odds."""
    if not model.is_tree:
        return inputs.select("*", F.expr(linear_margin_sql(model)).alias("margin"))
    packed = pack_trees(model)
    names = model.feature_names
    base = model.base_margin

    def run(batches):
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan)
            yield pdf.assign(margin=ensemble_margin(packed, base, x))

    schema = T.StructType([*inputs.schema.fields, T.StructField("margin", T.DoubleType())])
    return inputs.mapInPandas(run, schema)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score(model: ScoringModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the inputs, ``margin`` and ``fraud_probability``."""
    return with_margin(model, model_inputs(model, df, keep)).withColumn("fraud_probability", sigmoid(F.col("margin")))


def node_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_trees").dropDuplicates(["model_name", "tree_id", "node_id"])


def tree_importance(nodes: DataFrame, registry: DataFrame) -> DataFrame:
    """Normalised mean gain (depth-wise models) or split count (leaf-wise) for every input."""
    feats = registry.where(F.col("model_type").isin(*TREE_TYPES)).select(
        "model_name", "model_type", F.posexplode("feature_names").alias("pos", "feature")
    )
    inner = nodes.where(F.col("feature").isNotNull()).groupBy("model_name", "feature").agg(
        F.avg("gain").alias("mean_gain"), F.count(F.lit(1)).alias("n_splits")
    )
    j = feats.join(inner, ["model_name", "feature"], "left")
    total = F.sum(F.coalesce("mean_gain", F.lit(0.0))).over(Window.partitionBy("model_name"))
    gain_share = F.coalesce(F.try_divide(F.col("mean_gain"), total), F.lit(0.0))
    imp = F.when(F.col("model_type") == "boosted_depthwise", gain_share).otherwise(F.coalesce(F.col("n_splits"), F.lit(0)).cast("double"))
    return j.select("model_name", "feature", imp.alias("importance"))


def expected_values(nodes: DataFrame, registry: DataFrame) -> DataFrame:
    """base_margin + Σ over trees of the cover-weighted mean leaf value, per tree model."""
    roots = nodes.where(F.col("node_id") == 0).select("model_name", "tree_id", F.col("cover").alias("root_cover"))
    leaves = nodes.where(F.col("feature").isNull()).join(roots, ["model_name", "tree_id"])
    # A leaf without a value leaves the expectation undefined: the model gets null, not a partial sum.
    weighted = F.sum(F.col("leaf_value") * F.col("cover") / F.col("root_cover"))
    per_model = leaves.groupBy("model_name").agg(F.when(F.count_if(F.col("leaf_value").isNull()) == 0, weighted).alias("_ev"))
    reg = registry.where(F.col("model_type").isin(*TREE_TYPES)).select("model_name", "base_margin")
    return reg.join(per_model, "model_name").select("model_name", (F.coalesce("base_margin", F.lit(0.0)) + F.col("_ev")).alias("base_value"))
