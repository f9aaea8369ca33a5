"""A single boosted model fitted with Spark ML and exported to the node-table layout.

The fitted model's own persisted node data is read back and converted:
Spark sends a row left when x <= t, the node table when x < split, so
split = nextafter(t, +inf); leaf outputs become log-odds (Spark's margin is
halved: p = 1 / (1 + exp(−2F))); covers are the weighted training counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.boosting import BoostingProfile
from txnscope.operators.trees import Node, ScoringModel


def fit_gbt(train: DataFrame, inputs: list[str], profile: BoostingProfile, label: str = "Class", weight: str = "weight"):
    vec = VectorAssembler(inputCols=inputs, outputCol="features").transform(train)
    cols = ["features", F.col(label).cast("double").alias("label")]
    if profile.weighted:
        cols.append(F.col(weight).alias("weight"))
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=profile.n_trees,
        maxDepth=profile.max_depth,
        stepSize=profile.learning_rate,
        subsamplingRate=profile.row_sampling,
        featureSubsetStrategy=str(profile.input_sampling),
        seed=profile.seed,
        maxBins=profile.max_bins,
        lossType="logistic",
    )
    if profile.weighted:
        gbt = gbt.setWeightCol("weight")
    return gbt.fit(vec.select(*cols))


def export_trees(spark, fitted, folder: str) -> list[dict[int, Node]]:
    """Node tables of a fitted GBT model, read from its persisted form."""
    fitted.write().save(folder)
    data = spark.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.gain",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
    ).collect()
    weights = list(fitted.treeWeights)
    return convert_nodes(data, weights)


def convert_nodes(rows, weights: list[float], names: list[str] | None = None) -> list[dict[int, Node]]:
    trees: dict[int, dict[int, dict]] = {}
    for r in rows:
        trees.setdefault(int(r["treeID"]), {})[int(r["id"])] = r.asDict()
    out = []
    for t in sorted(trees):
        raw = trees[t]
        nodes: dict[int, Node] = {}

        def build(nid: int) -> float:
            r = raw[nid]
            if r["leftChild"] < 0:
                cover = float(r["impurityStats"][0])
                nodes[nid] = Node(nid, None, None, None, None, None, 2.0 * weights[t] * float(r["prediction"]), None, cover)
                return cover
            lc, rc = int(r["leftChild"]), int(r["rightChild"])
            cl, cr = build(lc), build(rc)
            split = float(np.nextafter(float(r["leftCategoriesOrThreshold"][0]), np.inf))
            feature = int(r["featureIndex"])
            nodes[nid] = Node(nid, str(feature), split, lc, rc, lc if cl >= cr else rc, None, float(r["gain"]), cl + cr)
            return cl + cr

        build(0)
        out.append(nodes)
    return out


def name_features(trees: list[dict[int, Node]], names: list[str]) -> list[dict[int, Node]]:
    for t in trees:
        for n in t.values():
            if n.feature is not None:
                n.feature = names[int(n.feature)]
    return trees


def fitted_model(spark, train: DataFrame, inputs: list[str], profile: BoostingProfile, scaler: dict[str, float], name: str, folder: str, threshold: float = 0.5) -> ScoringModel:
    """Fit, export and wrap as a ScoringModel over the node table."""
    fitted = fit_gbt(train, inputs, profile)
    trees = name_features(export_trees(spark, fitted, folder), inputs)
    return ScoringModel(
        model_name=name,
        model_type="boosted_depthwise" if profile.weighted else "boosted_leafwise",
        threshold=threshold,
        review_threshold=None,
        feature_names=list(inputs),
        scaler=dict(scaler),
        has_explainer=True,
        base_margin=0.0,
        trees=trees,
    )
