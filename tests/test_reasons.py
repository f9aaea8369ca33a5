"""Tiers, decisions and reason ranking as plain column expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnscope.functions import reasons as R


def test_tier_boundaries_belong_to_the_higher_tier(spark):
    ps = [0.0, 0.1999, 0.2, 0.5999, 0.6, 0.8999, 0.9, 1.0, None]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(R.risk_tier(F.col("p"))).collect()]
    assert got == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL", None]


def test_decision_thresholds_and_missing_probability(spark):
    rows = [(0.7, 0.7, 0.35), (0.69, 0.7, 0.35), (0.35, 0.7, 0.35), (0.3499, 0.7, 0.35), (None, 0.7, 0.35)]
    df = spark.createDataFrame(rows, "p double, t double, r double")
    got = [x[0] for x in df.select(R.decision(F.col("p"), F.col("t"), F.col("r"))).collect()]
    assert got == [R.FLAG, R.REVIEW, R.REVIEW, R.ALLOW, R.REVIEW]


def test_drivers_and_protective_order_by_effect_then_input_order(spark):
    names = ["a", "b", "c", "d", "e"]
    # Ties between a/d (0.5) and b/e (-0.2); c has no effect and appears in neither list.
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0, 0.5, -0.2, 0.0, 0.5, -0.2)], ", ".join(f"{n} double" for n in names + [f"s{i}" for i in range(5)]))
    shap = [f"s{i}" for i in range(5)]
    out = df.select(
        R.top_drivers(names, names, shap, F.lit(3)).alias("d"),
        R.top_protective(names, names, shap, F.lit(1)).alias("p"),
    ).first()
    assert [(x["feature"], x["shap_impact"], x["direction"]) for x in out["d"]] == [("a", 0.5, R.INCREASES), ("d", 0.5, R.INCREASES)]
    assert [(x["feature"], x["value"]) for x in out["p"]] == [("b", 2.0)]
    assert out["d"][0]["explanation"] == "Behavioural signal a at 1.00 raised the fraud score by 0.500 log-odds."


def test_fallback_reasons_pick_components_furthest_from_zero(spark):
    comps = ["V1", "V2", "V3"]
    df = spark.createDataFrame([(-3.0, None, 2.0)], "V1 double, V2 double, V3 double")
    got = df.select(R.fallback_reasons(comps, F.lit(5)).alias("r")).first()["r"]
    assert [(x["feature"], x["direction"]) for x in got] == [("V1", R.FALLBACK_UP), ("V3", R.FALLBACK_DOWN)]
    assert abs(got[0]["shap_impact"] - 0.3) < 1e-12


def test_triage_narrative_cites_at_most_three_reasons(spark):
    names = [f"f{i}" for i in range(5)]
    vals = [0.4, 0.3, 0.2, 0.1, 0.05]
    df = spark.createDataFrame([tuple([1.0] * 5 + vals)], ", ".join(f"{n} double" for n in names + [f"s{i}" for i in range(5)]))
    reasons = R.top_drivers(names, names, [f"s{i}" for i in range(5)], F.lit(5))
    text = df.select(R.triage_narrative(F.lit("HIGH"), F.lit(0.875), F.lit(0.5), F.lit(R.FLAG), reasons)).first()[0]
    assert text == (
        "HIGH risk: fraud probability 87.5% against a threshold of 50.0%. Decision FLAG_FRAUD: the transaction is blocked. "
        "Reasons: f0 (+0.400); f1 (+0.300); f2 (+0.200)."
    )
