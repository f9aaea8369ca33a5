"""Triage: score, decide and explain transactions with a stored bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions import reasons as R
from txnscope.operators import explain as EX
from txnscope.operators import trees as TR
from txnscope.schema import COMPONENTS, RAW_INPUTS
from txnscope.plans.scoring import boosted_scores_sql
from txnscope.sources.tables import LABELLED_ROWS_SQL, labelled_rows, read_table, with_ctes

CHAMPION = "gbt_depth4"
MAX_CONFIG_ROWS = 10_000


def prediction_records(model: TR.ScoringModel, rows: DataFrame, top_n: int = 3) -> DataFrame:
    """Full prediction records keyed by transaction_id (txn_id as decimal text)."""
    p = EX.predictions(model, rows.withColumn("transaction_id", F.col("txn_id").cast("string")), "transaction_id", top_n=top_n)
    return p


def score_transactions_from(p: DataFrame) -> DataFrame:
    return p.select(
        "transaction_id",
        "fraud_probability",
        "risk_level",
        "decision",
        "threshold_used",
        "is_flagged",
        F.transform("top_reasons", lambda r: r["feature"]).alias("reason_features"),
        F.transform("top_reasons", lambda r: r["shap_impact"]).alias("reason_impacts"),
        F.transform("protective_factors", lambda r: r["feature"]).alias("protective_features"),
        "narrative",
    )


def triage_table_from(p: DataFrame) -> DataFrame:
    """Flat analyst table: drivers as 'feature (+impact)' joined by '; '."""
    return p.select(
        "transaction_id",
        "fraud_probability",
        "risk_level",
        "decision",
        "is_flagged",
        R.impact_list(F.col("top_reasons")).alias("top_reasons"),
    )


def _records(spark: SparkSession, base: str, model_name: str = CHAMPION, top_n: int = 3) -> DataFrame:
    return prediction_records(TR.load_model(spark, base, model_name), labelled_rows(spark, base), top_n)


def score_transactions(spark: SparkSession, base: str) -> DataFrame:
    return score_transactions_from(_records(spark, base))


def triage_table(spark: SparkSession, base: str) -> DataFrame:
    return triage_table_from(_records(spark, base))


def triage_narrative(spark: SparkSession, base: str) -> DataFrame:
    p = _records(spark, base)
    return p.select(
        "transaction_id",
        R.pct1(F.col("fraud_probability")).alias("probability_pct"),
        R.pct1(F.col("threshold_used")).alias("threshold_pct"),
        F.least(F.size("top_reasons"), F.lit(R.NARRATIVE_REASONS)).cast("int").alias("n_reasons"),
        "narrative",
    )


def _decided(spark: SparkSession, base: str) -> DataFrame:
    m = TR.load_model(spark, base, CHAMPION)
    s = TR.score(m, labelled_rows(spark, base), ["txn_id"])
    dec = R.decision(F.col("fraud_probability"), F.lit(m.threshold), F.lit(m.resolved_review_threshold))
    return s.select("txn_id", "fraud_probability", dec.alias("decision"))


def risk_tier(spark: SparkSession, base: str) -> DataFrame:
    m = TR.load_model(spark, base, CHAMPION)
    s = TR.score(m, labelled_rows(spark, base), ["txn_id"])
    return s.select("txn_id", "fraud_probability", R.risk_tier(F.col("fraud_probability")).alias("risk_level"))


def triage_decision(spark: SparkSession, base: str) -> DataFrame:
    d = _decided(spark, base)
    return d.select("txn_id", "decision", (F.col("decision") == R.FLAG).alias("is_flagged"))


def triage_counts_from(decided: DataFrame) -> DataFrame:
    dec = F.col("decision")
    return decided.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(dec == R.FLAG).alias("n_flagged"),
        F.count_if(dec == R.REVIEW).alias("n_review"),
        F.count_if(dec == R.ALLOW).alias("n_allowed"),
    )


def triage_counts(spark: SparkSession, base: str) -> DataFrame:
    return triage_counts_from(_decided(spark, base))


def policy_table(spark: SparkSession, base: str) -> DataFrame:
    """(model_name, policy, threshold, review_threshold) for every model under its own
    setting and under each named preset.  Presets are a small configuration table."""
    presets = TR.bounded_collect(read_table(spark, base, "threshold_presets").select("preset_name", "threshold", "review_threshold"), MAX_CONFIG_ROWS)
    options = [F.struct(F.lit("model_default").alias("policy"), F.col("threshold").alias("threshold"), F.nanvl("review_threshold", F.lit(None).cast("double")).alias("review"))]
    for p in presets:
        rv = p["review_threshold"]
        rv = None if rv is None or rv != rv else float(rv)
        options.append(F.struct(F.lit(p["preset_name"]).alias("policy"), F.lit(float(p["threshold"])).alias("threshold"), F.lit(rv).cast("double").alias("review")))
    reg = read_table(spark, base, "model_registry").select("model_name", "threshold", "review_threshold")
    x = reg.select("model_name", F.explode(F.array(*options)).alias("_p"))
    t = F.col("_p.threshold")
    review = F.coalesce(F.col("_p.review"), F.greatest(F.lit(0.20), t / 2))
    return x.select("model_name", F.col("_p.policy").alias("policy"), t.alias("threshold"), review.alias("review_threshold"))


def apply_policy(spark: SparkSession, base: str) -> DataFrame:
    return policy_table(spark, base)


def triage_by_preset(spark: SparkSession, base: str) -> DataFrame:
    """Decision counts of the champion under its own setting and every preset, in one aggregate."""
    pol = TR.bounded_collect(policy_table(spark, base).where(F.col("model_name") == CHAMPION), MAX_CONFIG_ROWS)
    m = TR.load_model(spark, base, CHAMPION)
    s = TR.score(m, labelled_rows(spark, base), [])
    p = F.col("fraud_probability")
    aggs = []
    for i, r in enumerate(pol):
        dec = R.decision(p, F.lit(float(r["threshold"])), F.lit(float(r["review_threshold"])))
        aggs += [F.count_if(dec == d).alias(f"_{i}_{d}") for d in (R.FLAG, R.REVIEW, R.ALLOW)]
    a = s.agg(*aggs)
    cells = [
        F.struct(F.lit(r["policy"]).alias("policy"), F.lit(d).alias("decision"), F.col(f"_{i}_{d}").alias("n"))
        for i, r in enumerate(pol)
        for d in (R.FLAG, R.REVIEW, R.ALLOW)
    ]
    return a.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*").where(F.col("n") > 0)


def what_if_rescoring(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction rescored under every scenario; no join, one generator per row."""
    m = TR.load_model(spark, base, CHAMPION)
    ov = TR.bounded_collect(read_table(spark, base, "whatif_overrides").select("scenario_id", "field", "value"), MAX_CONFIG_ROWS)
    scenarios: dict[int, dict[str, float]] = {}
    for r in ov:
        fields = scenarios.setdefault(int(r["scenario_id"]), {})
        if r["field"] in RAW_INPUTS and r["value"] is not None:
            fields[r["field"]] = float(r["value"])
    structs = [
        F.struct(F.lit(sid).alias("scenario_id"), *[F.lit(fields.get(c)).cast("double").alias(c) for c in RAW_INPUTS], *[F.lit(c in fields).alias(f"set_{c}") for c in RAW_INPUTS])
        for sid, fields in sorted(scenarios.items())
    ]
    rows = labelled_rows(spark, base).select("txn_id", *RAW_INPUTS)
    x = rows.select("txn_id", *RAW_INPUTS, F.explode(F.array(*structs)).alias("_s"))
    x = x.select("txn_id", F.col("_s.scenario_id").alias("scenario_id"), *[F.when(F.col(f"_s.set_{c}"), F.col(f"_s.{c}")).otherwise(F.col(c)).alias(c) for c in RAW_INPUTS])
    s = TR.score(m, x, ["scenario_id", "txn_id"])
    dec = R.decision(F.col("fraud_probability"), F.lit(m.threshold), F.lit(m.resolved_review_threshold))
    return s.select(F.col("scenario_id").cast("int").alias("scenario_id"), "txn_id", "fraud_probability", dec.alias("decision"))


def fallback_reasons(spark: SparkSession, base: str, model_name: str = "logit_balanced", top_n: int = 3) -> DataFrame:
    m = TR.load_model(spark, base, model_name)
    rows = labelled_rows(spark, base)
    arr = R.fallback_reasons(COMPONENTS, F.lit(top_n)) if not m.has_explainer else None
    if arr is None:
        raise ValueError(f"{model_name} has an explainer; fallback reasons apply to models without one")
    x = rows.select("txn_id", F.posexplode(arr).alias("_i", "_r"))
    return x.select(
        "txn_id",
        (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_r.feature").alias("feature"),
        F.col("_r.value").alias("value"),
        F.col("_r.shap_impact").alias("impact"),
        F.col("_r.direction").alias("direction"),
    )


# Reference SQL (DuckDB): the three components furthest from zero per labelled row, component order on ties.
FALLBACK_REASONS_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    "cells AS (" + " UNION ALL ".join(f"SELECT txn_id, {i} AS pos, '{c}' AS feature, {c} AS value FROM labelled" for i, c in enumerate(COMPONENTS)) + ")",
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY abs(value) DESC, pos) AS rank FROM cells WHERE value IS NOT NULL)",
    final="SELECT txn_id, CAST(rank AS INTEGER) AS rank, feature, value, 0.1 * abs(value) AS impact, "
    "CASE WHEN value < 0 THEN 'RISK_INCREASER' ELSE 'RISK_DECREASER' END AS direction FROM ranked WHERE rank <= 3",
)

# Reference SQL (DuckDB): tier and decision of every labelled row under the champion, from the recursive scores.
_CHAMPION_SCORES_SQL = (
    "SELECT txn_id, 1.0 / (1.0 + exp(-margin)) AS p, threshold AS t, "
    "coalesce(CASE WHEN isnan(review_threshold) THEN NULL ELSE review_threshold END, greatest(0.20, threshold / 2)) AS r "
    f"FROM scored JOIN model_registry USING (model_name) WHERE model_name = '{CHAMPION}'"
)
RISK_TIER_SQL = boosted_scores_sql(
    "SELECT txn_id, p AS fraud_probability, "
    "CASE WHEN p < 0.20 THEN 'LOW' WHEN p < 0.60 THEN 'MEDIUM' WHEN p < 0.90 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level "
    f"FROM ({_CHAMPION_SCORES_SQL}) s"
)
TRIAGE_DECISION_SQL = boosted_scores_sql(
    "SELECT txn_id, CASE WHEN p >= t THEN 'FLAG_FRAUD' WHEN p >= r THEN 'MANUAL_REVIEW' ELSE 'ALLOW' END AS decision, "
    f"p >= t AS is_flagged FROM ({_CHAMPION_SCORES_SQL}) s"
)

# Reference SQL (DuckDB): flag and review thresholds of every model under its own setting and each preset.
_POLICIES_SQL = (
    "pol AS (SELECT model_name, 'model_default' AS policy, threshold AS t, "
    "CASE WHEN isnan(review_threshold) THEN NULL ELSE review_threshold END AS r FROM model_registry "
    "UNION ALL SELECT m.model_name, p.preset_name, p.threshold, CASE WHEN isnan(p.review_threshold) THEN NULL ELSE p.review_threshold END "
    "FROM model_registry m, threshold_presets p)"
)
APPLY_POLICY_SQL = with_ctes(
    _POLICIES_SQL, final="SELECT model_name, policy, t AS threshold, coalesce(r, greatest(0.20, t / 2)) AS review_threshold FROM pol"
)

# Reference SQL (DuckDB): decision totals of the champion, and decision counts under every policy.
TRIAGE_COUNTS_SQL = boosted_scores_sql(
    "SELECT count(*) AS n_total, count(*) FILTER (WHERE p >= t) AS n_flagged, count(*) FILTER (WHERE p < t AND p >= r) AS n_review, "
    f"count(*) FILTER (WHERE p < t AND p < r) AS n_allowed FROM ({_CHAMPION_SCORES_SQL}) s"
)
TRIAGE_BY_PRESET_SQL = boosted_scores_sql(
    "SELECT policy, decision, count(*) AS n FROM (SELECT pol.policy, CASE WHEN s.p >= pol.t THEN 'FLAG_FRAUD' "
    "WHEN s.p >= coalesce(pol.r, greatest(0.20, pol.t / 2)) THEN 'MANUAL_REVIEW' ELSE 'ALLOW' END AS decision "
    f"FROM ({_CHAMPION_SCORES_SQL}) s, pol WHERE pol.model_name = '{CHAMPION}') d GROUP BY policy, decision",
    extra=(_POLICIES_SQL,),
)

# Reference SQL (DuckDB): every labelled row rescored by the champion under each what-if scenario.
_OVERRIDES_SQL = (
    "ov AS (SELECT s.scenario_id, "
    + ", ".join(f"max(o.value) FILTER (WHERE o.field = '{c}' AND o.value IS NOT NULL) AS o_{c}" for c in RAW_INPUTS)
    + " FROM (SELECT DISTINCT scenario_id FROM whatif_overrides) s LEFT JOIN whatif_overrides o USING (scenario_id) GROUP BY s.scenario_id)"
)
_SCENARIO_SOURCE_SQL = (
    "src AS (SELECT ov.scenario_id AS sid, l.txn_id, "
    + ", ".join(f"coalesce(o_{c}, l.{c}) AS {c}" for c in RAW_INPUTS)
    + " FROM labelled l, ov)"
)
WHAT_IF_RESCORING_SQL = boosted_scores_sql(
    "SELECT CAST(sid AS INTEGER) AS scenario_id, txn_id, p AS fraud_probability, "
    "CASE WHEN p >= t THEN 'FLAG_FRAUD' WHEN p >= r THEN 'MANUAL_REVIEW' ELSE 'ALLOW' END AS decision "
    "FROM (SELECT sid, txn_id, 1.0 / (1.0 + exp(-margin)) AS p, threshold AS t, "
    "coalesce(CASE WHEN isnan(review_threshold) THEN NULL ELSE review_threshold END, greatest(0.20, threshold / 2)) AS r "
    f"FROM scored JOIN model_registry USING (model_name) WHERE model_name = '{CHAMPION}') s",
    source=_SCENARIO_SOURCE_SQL,
    extra=(_OVERRIDES_SQL,),
)
