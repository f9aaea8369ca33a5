"""Reviews of logged, stored and freshly trained models, against counts made row by row."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from txnscope.operators.metrics import curve_summary, threshold_curve
from txnscope.plans import evaluation, modeling
from txnscope.sources.tables import evaluation_pairs, labelled_rows, read_score_log, table_path


def cost(rows: pd.DataFrame, threshold: float) -> float:
    flagged = rows.score >= threshold
    return 500.0 * ((rows.label == 1) & ~flagged).sum() + 25.0 * ((rows.label == 0) & flagged).sum()


def test_models_without_usable_scores_keep_their_rows(spark, sf0001, tmp_path):
    log = read_score_log(spark, sf0001)
    silent = log.limit(5).withColumn("model_name", F.lit("silent")).withColumn("score", F.lit(None).cast("double"))
    log.unionByName(silent).write.parquet(table_path(str(tmp_path), "score_log"))
    spark.read.parquet(table_path(sf0001, "card_txns")).write.parquet(table_path(str(tmp_path), "card_txns"))

    def of_silent(query):
        return query(spark, str(tmp_path)).where("model_name = 'silent'").collect()

    [e] = of_silent(evaluation.evaluate_scores)
    assert (e["n"], e["ap"], e["best_f1"], e["best_threshold"], e["recall_at_p80"], e["tn"]) == (0, None, 0.0, 0.5, 0.0, 0)
    assert [r["recall"] for r in of_silent(evaluation.recall_at_precision)] == [0.0]
    assert [(r["achieved"], r["threshold"], r["recall"]) for r in of_silent(evaluation.precision_floor_threshold)] == [(False, 0.5, None)] * 2
    assert len(of_silent(evaluation.cost_curve)) == 200
    assert [(r["threshold"], r["total_cost"]) for r in of_silent(evaluation.cost_optimal_threshold)] == [(0.01, 0.0)]
    assert [(r["tp"], r["fp"], r["tn"], r["fn"]) for r in of_silent(evaluation.evaluate_threshold)] == [(0, 0, 0, 0)]
    assert len(of_silent(evaluation.compare_policies)) == 5
    [c] = evaluation.challenger_review_job(spark, str(tmp_path)).where("challenger = 'silent'").collect()
    assert (c["n_common"], c["prod_ap"], c["cost_change"]) == (0, None, 0.0)


def test_merchant_thresholds_cost_what_a_recount_says(spark, sf001):
    pairs = evaluation_pairs(read_score_log(spark, sf001).where("model_name = 'gbt_prod'"), labelled_rows(spark, sf001), ("merchant_id",)).toPandas()
    rows = evaluation.merchant_policy_thresholds(spark, sf001).collect()
    by_merchant = dict(list(pairs.groupby("merchant_id")))
    assert len(rows) == 5 * sum(p.label.sum() > 0 for p in by_merchant.values())
    for r in rows:
        mine = by_merchant[r["merchant_id"]]
        assert (r["total_cost"], r["global_cost"]) == (cost(mine, r["threshold"]), cost(mine, r["global_threshold"]))
        assert r["saving"] >= 0 or r["policy"] != "cost_optimal"
        assert r["saving"] == 0 or r["policy"] != "fixed_050"


def test_challengers_are_compared_on_common_transactions(spark, sf001):
    pairs = evaluation.evaluation_pairs_query(spark, sf001)
    wide = pairs.groupBy("txn_id", "label").pivot("model_name").agg(F.first("score")).toPandas()
    found = {r["challenger"]: r for r in evaluation.challenger_review_job(spark, sf001).collect()}
    assert set(found) == {"gbt_canary", "lr_shadow"}
    for name, r in found.items():
        both = wide.dropna(subset=["gbt_prod", name])
        fraud = both[both.label == 1]
        assert (r["n_common"], r["n_fraud"]) == (len(both), len(fraud))
        assert r["fraud_gained"] == ((fraud[name] >= 0.5) & (fraud.gbt_prod < 0.5)).sum()
        change = cost(both.rename(columns={name: "score"}), 0.5) - cost(both.rename(columns={"gbt_prod": "score"}), 0.5)
        assert r["cost_change"] == change
        one = spark.createDataFrame(both[["label", name]].rename(columns={name: "score"})).withColumn("k", F.lit(1))
        assert math.isclose(r["challenger_ap"], curve_summary(threshold_curve(one, ["k"]), ["k"]).first()["ap"], rel_tol=1e-9)


def test_baseline_coefficients_solve_the_weighted_fit(spark, sf0001):
    found = {r["feature"]: r["coefficient"] for r in modeling.logistic_coefficients(spark, sf0001).collect()}
    rows = labelled_rows(spark, sf0001)
    train = modeling.stratified_split(spark, sf0001).where("split = 'train'").select("txn_id")
    rows = rows.join(train, "txn_id")
    x = modeling.with_inputs(rows, modeling.fit_scaler(rows), ["Class"]).toPandas()
    y = x.pop("Class")
    weight = y.map(len(y) / (2.0 * y.value_counts()))
    p = 1 / (1 + (-(x @ pd.Series(found).drop("intercept")[x.columns] + found["intercept"])).map(math.exp))
    residual = weight * (y - p)
    assert abs(residual.sum()) < 1e-3
    for name in x.columns:
        assert (residual * x[name]).sum() == pytest.approx(found[name], abs=1e-3)
