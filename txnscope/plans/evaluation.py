"""Evaluation of the logged production, shadow and canary scores.

The evaluation set pairs each model's latest logged score of a transaction with
that transaction's fraud label; every metric below is computed from it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.functions.reasons import risk_tier
from txnscope.operators import metrics, policies
from txnscope.sources import sinks
from txnscope.sources.storage import run_dir
from txnscope.sources.tables import (
    EVALUATION_PAIRS_SQL,
    LABELLED_ROWS_SQL,
    evaluation_pairs,
    labelled_rows,
    logged_models,
    pairs_for,
    read_score_log,
    with_ctes,
)

M = ["model_name"]


def evaluation_pairs_query(spark: SparkSession, base: str) -> DataFrame:
    return pairs_for(spark, base)


def threshold_curve(spark: SparkSession, base: str) -> DataFrame:
    curve = metrics.threshold_curve(pairs_for(spark, base), M)
    return curve.select("model_name", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    pairs = pairs_for(spark, base)
    counts = pairs.groupBy(*M).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_positives"))
    ap = metrics.threshold_curve(pairs, M).groupBy(*M).agg(metrics.ap_column().alias("ap"))
    out = logged_models(spark, base).join(counts, M, "left").join(ap, M, "left")
    return out.select("model_name", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_positives", F.lit(0)).alias("n_positives"), "ap")


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    c = metrics.confusion(pairs_for(spark, base), M, 0.5)
    return logged_models(spark, base).join(c, M, "left").select(
        "model_name", *[F.coalesce(k, F.lit(0)).alias(k) for k in ["tn", "fp", "fn", "tp"]]
    )


def f1_at_threshold(spark: SparkSession, base: str) -> DataFrame:
    c = confusion_counts(spark, base)
    return c.select("model_name", metrics.f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def error_rates(spark: SparkSession, base: str) -> DataFrame:
    c = confusion_counts(spark, base)
    return c.select(
        "model_name",
        F.try_divide(100.0 * F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr_pct"),
        F.try_divide(100.0 * F.col("tp"), F.col("tp") + F.col("fn")).alias("tpr_pct"),
    )


def recall_at_precision(spark: SparkSession, base: str, min_precision: float = 0.8) -> DataFrame:
    curve = metrics.threshold_curve(pairs_for(spark, base), M)
    r = curve.groupBy(*M).agg(metrics.recall_at_precision_column(min_precision).alias("recall"))
    r = logged_models(spark, base).join(r, M, "left")
    if min_precision <= 1:
        r = r.fillna(0.0, ["recall"])
    return r.select("model_name", F.lit(float(min_precision)).alias("min_precision"), "recall")


def evaluate_scores(spark: SparkSession, base: str) -> DataFrame:
    """One evaluation record per logged model; one without usable scores has counts of 0 and a null ap."""
    e = logged_models(spark, base).join(metrics.evaluate(pairs_for(spark, base), M), M, "left")
    return e.fillna(0, ["n", "n_positives", "best_f1", "f1_at_05", "recall_at_p80", "tn", "fp", "fn", "tp"]).fillna(0.5, ["best_threshold"])


def best_f1_threshold(spark: SparkSession, base: str) -> DataFrame:
    s = metrics.curve_summary(metrics.threshold_curve(pairs_for(spark, base), M), M)
    return logged_models(spark, base).join(s, M, "left").select(
        "model_name",
        F.coalesce("best_threshold", F.lit(0.5)).alias("threshold"),
        F.coalesce("best_f1", F.lit(0.0)).alias("f1"),
    )


def curves_by_model(spark: SparkSession, base: str) -> DataFrame:
    curve = metrics.threshold_curve(pairs_for(spark, base), M)
    best = metrics.curve_summary(curve, M).select("model_name", F.col("best_threshold").alias("_bt"))
    return curve.join(best, M).select(
        "model_name", "threshold", "precision", "recall", "f1", (F.col("threshold") == F.col("_bt")).alias("is_best")
    )


def precision_floor_threshold(spark: SparkSession, base: str) -> DataFrame:
    curve = metrics.threshold_curve(pairs_for(spark, base), M)
    return metrics.precision_floor_threshold(curve, M, [0.8, 0.9], logged_models(spark, base))


def cost_curve(spark: SparkSession, base: str) -> DataFrame:
    return policies.cost_curve(pairs_for(spark, base), M, groups=logged_models(spark, base))


def cost_optimal_threshold(spark: SparkSession, base: str) -> DataFrame:
    return policies.cost_optimal_threshold(cost_curve(spark, base), M)


def evaluate_threshold(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    return policies.evaluate_threshold(pairs_for(spark, base), M, threshold, groups=logged_models(spark, base))


def compare_policies(spark: SparkSession, base: str) -> DataFrame:
    """The five alert policies of every logged model, written as the run's policy table."""
    pairs = pairs_for(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    table = policies.compare_policies(pairs, M, logged_models(spark, base))
    out = sinks.write_parquet(table, f"{run_dir(spark, 'compare_policies')}/policy_table")
    pairs.unpersist()
    return spark.read.parquet(out)


def flag_at_threshold(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    pairs = pairs_for(spark, base)
    return pairs.select("model_name", "txn_id", (F.col("score") >= F.lit(float(threshold))).cast("int").alias("flag"))


def ap_by_merchant(spark: SparkSession, base: str, model: str = "gbt_prod") -> DataFrame:
    """Average precision per merchant; one merchant may hold a large share of pairs.

    The curve's running totals are range-bucketed by score, so a hot merchant's
    pairs spread over many tasks instead of one window partition.
    """
    log = read_score_log(spark, base).where(F.col("model_name") == model)
    pairs = evaluation_pairs(log, labelled_rows(spark, base), ("merchant_id",))
    curve = metrics.threshold_curve(pairs, ["merchant_id"])
    out = curve.groupBy("merchant_id").agg(
        F.first("n_pos").alias("n_positives"),
        (F.first("n_pos") + F.first("n_neg")).alias("n"),
        metrics.ap_column().alias("ap"),
    )
    return out.where(F.col("n_positives") > 0).select("merchant_id", "n", "n_positives", "ap")


def tier_fraud_rates(spark: SparkSession, base: str) -> DataFrame:
    """Observed fraud rate and mean score of each risk tier, per logged model."""
    fraud = F.count_if(F.col("label") == 1)
    return pairs_for(spark, base).groupBy("model_name", risk_tier(F.col("score")).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("n"), fraud.alias("n_fraud"), (fraud / F.count(F.lit(1))).alias("fraud_rate"), F.avg("score").alias("mean_score")
    )


def merchant_policy_thresholds(spark: SparkSession, base: str, model: str = "gbt_prod") -> DataFrame:
    """What each merchant would save if the alert policies were tuned on its own transactions.

    The five global thresholds become constants, so their cost is one plain aggregate per merchant.
    """
    log = read_score_log(spark, base).where(F.col("model_name") == model)
    found = evaluation_pairs(log, labelled_rows(spark, base), ("merchant_id",))
    pairs = spark.read.parquet(sinks.write_parquet(found, f"{run_dir(spark, 'merchant_policy_thresholds')}/pairs"))
    overall = {r["policy"]: r["threshold"] for r in policies.policy_counts(pairs, M).collect()}
    if not overall:
        overall = dict.fromkeys(policies.POLICIES, 0.5)
    fraud = F.col("label") == 1

    def cost(threshold: float) -> Column:
        flagged = F.col("score") >= F.lit(threshold)
        return policies.COST_FN * F.count_if(fraud & ~flagged) + policies.COST_FP * F.count_if(~fraud & flagged)

    rows = [F.struct(F.lit(p).alias("policy"), F.lit(t).alias("global_threshold"), cost(t).alias("global_cost")) for p, t in overall.items()]
    at_global = pairs.groupBy("merchant_id").agg(F.array(*rows).alias("_g"), F.count_if(fraud).alias("_frauds")).where("_frauds > 0")
    at_global = at_global.select("merchant_id", F.explode("_g").alias("_g")).select("merchant_id", "_g.*")
    own = policies.policy_counts(pairs, ["merchant_id"])
    own = own.withColumn("total_cost", policies.COST_FN * F.col("fn") + policies.COST_FP * F.col("fp"))
    return at_global.join(own, ["merchant_id", "policy"]).select(
        "merchant_id", "policy", "threshold", "global_threshold", "total_cost", "global_cost", (F.col("global_cost") - F.col("total_cost")).alias("saving")
    )


def challenger_review_job(spark: SparkSession, base: str, production: str = "gbt_prod") -> DataFrame:
    """Compare every other logged model with the production model on the transactions that both scored."""
    pairs = pairs_for(spark, base)
    prod = pairs.where(F.col("model_name") == production).select("txn_id", F.col("score").alias("prod_score"))
    both = pairs.where(F.col("model_name") != production).join(prod, "txn_id").select(F.col("model_name").alias("challenger"), "label", "score", "prod_score")
    common = spark.read.parquet(sinks.write_parquet(both, f"{run_dir(spark, 'challenger_review_job')}/common"))

    ranked = {"prod_ap": F.col("prod_score"), "challenger_ap": F.col("score")}
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), score.alias("score")) for side, score in ranked.items()]))
    scores = common.select("challenger", "label", sides.alias("_s")).select("challenger", "label", "_s.*")
    keys = ["challenger", "side"]
    ap = metrics.threshold_curve(scores, keys).groupBy(*keys).agg(metrics.ap_column().alias("ap"))
    ap = ap.groupBy("challenger").agg(*[F.max(F.when(F.col("side") == s, F.col("ap"))).alias(s) for s in ranked])

    fraud, new, old = F.col("label") == 1, F.col("score") >= 0.5, F.col("prod_score") >= 0.5
    counts = {"n_fraud": fraud, "fraud_gained": fraud & new & ~old, "fraud_lost": fraud & old & ~new, "alarms_added": ~fraud & new & ~old, "alarms_removed": ~fraud & old & ~new}
    changes = common.groupBy("challenger").agg(F.count(F.lit(1)).alias("n_common"), *[F.count_if(c).alias(name) for name, c in counts.items()])
    models = logged_models(spark, base).where(F.col("model_name") != production).select(F.col("model_name").alias("challenger"))
    out = models.join(changes, "challenger", "left").join(ap, "challenger", "left").fillna(0, ["n_common", *counts])
    cost = policies.COST_FN * (F.col("fraud_lost") - F.col("fraud_gained")) + policies.COST_FP * (F.col("alarms_added") - F.col("alarms_removed"))
    return out.select(
        "challenger", "n_common", "n_fraud", "prod_ap", "challenger_ap", "fraud_gained", "fraud_lost", "alarms_added", "alarms_removed", cost.alias("cost_change")
    )


def select_champion(spark: SparkSession, base: str, candidates: tuple[str, ...] = ("gbt_prod", "gbt_canary"), others: tuple[str, ...] = ("lr_shadow",)) -> DataFrame:
    """AP of each logged model; the eligible tree model with the highest AP wins, list order on ties."""
    names = [*candidates, *others]
    log = read_score_log(spark, base).where(F.col("model_name").isin(names))
    pairs = evaluation_pairs(log, labelled_rows(spark, base))
    s = metrics.curve_summary(metrics.threshold_curve(pairs, M), M)
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("model_name"))
    eligible = F.col("model_name").isin(list(candidates))
    models = spark.createDataFrame([(n,) for n in names], "model_name string")
    d = models.join(s, M, "left").select(
        "model_name", "ap", eligible.alias("eligible"), F.coalesce("best_threshold", F.lit(0.5)).alias("best_threshold"), order.alias("_o")
    )
    eligible = F.col("eligible")
    rank_key = F.when(eligible, F.struct(F.when(F.col("ap").isNull(), 1).otherwise(0), -F.col("ap"), F.col("_o")))
    winner = F.min(rank_key).over(Window.partitionBy())
    return d.select(
        "model_name", "ap", "eligible", "best_threshold", F.coalesce(rank_key == winner, F.lit(False)).alias("is_champion")
    )


# Reference SQL (DuckDB) for the precision-recall curve of every model, as CTEs.
CURVE_SQL = (
    "counts AS (SELECT model_name, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label <> 1) AS neg FROM pairs GROUP BY model_name, score), "
    "cum AS (SELECT model_name, threshold, pos, "
    "CAST(sum(pos) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS BIGINT) AS tp, "
    "CAST(sum(neg) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS BIGINT) AS fp, "
    "CAST(sum(pos) OVER (PARTITION BY model_name) AS BIGINT) AS n_pos, "
    "CAST(sum(neg) OVER (PARTITION BY model_name) AS BIGINT) AS n_neg FROM counts), "
    "curve0 AS (SELECT model_name, threshold, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn, "
    "CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision, "
    "CASE WHEN n_pos = 0 THEN 0.0 ELSE tp / n_pos END AS recall, pos, n_pos, n_neg FROM cum), "
    "curve AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM curve0), "
    "best AS (SELECT model_name, arg_min(threshold, (-f1, threshold)) AS best_threshold, max(f1) AS best_f1 FROM curve GROUP BY model_name), "
    "conf AS (SELECT model_name, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_positives, "
    "count(*) FILTER (WHERE label <> 1 AND score < 0.5) AS tn, count(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp "
    "FROM pairs GROUP BY model_name)"
)
_BASE = (LABELLED_ROWS_SQL, EVALUATION_PAIRS_SQL, CURVE_SQL)

EVALUATION_PAIRS_QUERY_SQL = with_ctes(LABELLED_ROWS_SQL, EVALUATION_PAIRS_SQL, final="SELECT model_name, txn_id, label, score FROM pairs")
THRESHOLD_CURVE_SQL = with_ctes(*_BASE, final="SELECT model_name, threshold, tp, fp, fn, tn, precision, recall, f1 FROM curve")
AVERAGE_PRECISION_SQL = with_ctes(
    *_BASE,
    final="SELECT c.model_name, c.n, c.n_positives, a.ap FROM conf c LEFT JOIN "
    "(SELECT model_name, CASE WHEN max(n_pos) = 0 THEN NULL ELSE sum(pos * precision) / max(n_pos) END AS ap FROM curve GROUP BY model_name) a USING (model_name)",
)
CONFUSION_COUNTS_SQL = with_ctes(*_BASE, final="SELECT model_name, tn, fp, fn, tp FROM conf")
F1_AT_THRESHOLD_SQL = with_ctes(*_BASE, final="SELECT model_name, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM conf")
ERROR_RATES_SQL = with_ctes(
    *_BASE,
    final="SELECT model_name, CASE WHEN fp + tn = 0 THEN NULL ELSE 100.0 * fp / (fp + tn) END AS fpr_pct, "
    "CASE WHEN tp + fn = 0 THEN NULL ELSE 100.0 * tp / (tp + fn) END AS tpr_pct FROM conf",
)
RECALL_AT_PRECISION_SQL = with_ctes(
    *_BASE, final="SELECT model_name, 0.8::DOUBLE AS min_precision, greatest(coalesce(max(recall) FILTER (WHERE precision >= 0.8), 0.0), 0.0) AS recall FROM curve GROUP BY model_name"
)
EVALUATE_SCORES_SQL = with_ctes(
    *_BASE,
    final="SELECT c.model_name, c.n, c.n_positives, a.ap, b.best_f1, b.best_threshold, "
    "CASE WHEN 2 * c.tp + c.fp + c.fn = 0 THEN 0.0 ELSE 2 * c.tp / (2 * c.tp + c.fp + c.fn) END AS f1_at_05, r.recall_at_p80, c.tn, c.fp, c.fn, c.tp "
    "FROM conf c LEFT JOIN (SELECT model_name, CASE WHEN max(n_pos) = 0 THEN NULL ELSE sum(pos * precision) / max(n_pos) END AS ap FROM curve GROUP BY model_name) a USING (model_name) "
    "LEFT JOIN best b USING (model_name) "
    "LEFT JOIN (SELECT model_name, coalesce(max(recall) FILTER (WHERE precision >= 0.8), 0.0) AS recall_at_p80 FROM curve GROUP BY model_name) r USING (model_name)",
)
BEST_F1_THRESHOLD_SQL = with_ctes(*_BASE, final="SELECT model_name, best_threshold AS threshold, best_f1 AS f1 FROM best")
CURVES_BY_MODEL_SQL = with_ctes(
    *_BASE, final="SELECT c.model_name, c.threshold, c.precision, c.recall, c.f1, c.threshold = b.best_threshold AS is_best FROM curve c JOIN best b USING (model_name)"
)
PRECISION_FLOOR_THRESHOLD_SQL = with_ctes(
    *_BASE,
    final="SELECT m.model_name, f.min_precision, h.recall IS NOT NULL AS achieved, coalesce(h.threshold, 0.5) AS threshold, h.recall "
    "FROM (SELECT DISTINCT model_name FROM curve) m CROSS JOIN (VALUES (0.8::DOUBLE), (0.9::DOUBLE)) f(min_precision) "
    "LEFT JOIN (SELECT c.model_name, f2.fl, arg_min(c.threshold, (-c.recall, c.threshold)) AS threshold, max(c.recall) AS recall "
    "FROM curve c JOIN (VALUES (0.8::DOUBLE), (0.9::DOUBLE)) f2(fl) ON c.precision >= f2.fl GROUP BY c.model_name, f2.fl) h "
    "ON h.model_name = m.model_name AND h.fl = f.min_precision",
)
FLAG_AT_THRESHOLD_SQL = with_ctes(LABELLED_ROWS_SQL, EVALUATION_PAIRS_SQL, final="SELECT model_name, txn_id, CAST(score >= 0.5 AS INTEGER) AS flag FROM pairs")
EVALUATE_THRESHOLD_SQL = with_ctes(
    *_BASE,
    final="SELECT model_name, 0.5::DOUBLE AS threshold, round(p, 4) AS precision, round(r, 4) AS recall, "
    "round(CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END, 4) AS f1, round(500.0 * fn + 25.0 * fp, 2)::DOUBLE AS total_cost, tp, fp, tn, fn "
    "FROM (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r FROM conf)",
)

# Reference SQL (DuckDB): average precision of the production model per merchant with positives.
AP_BY_MERCHANT_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    EVALUATION_PAIRS_SQL,
    "mp AS (SELECT l.merchant_id, p.label, p.score FROM pairs p JOIN labelled l USING (txn_id) WHERE p.model_name = 'gbt_prod')",
    "mc AS (SELECT merchant_id, score AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg "
    "FROM mp GROUP BY merchant_id, score)",
    "mcum AS (SELECT merchant_id, pos, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, "
    "sum(pos) OVER (PARTITION BY merchant_id) AS n_pos, sum(pos + neg) OVER (PARTITION BY merchant_id) AS n "
    "FROM mc WINDOW w AS (PARTITION BY merchant_id ORDER BY t DESC))",
    final="SELECT merchant_id, CAST(max(n) AS BIGINT) AS n, CAST(max(n_pos) AS BIGINT) AS n_positives, "
    "sum(pos * tp / (tp + fp)) / max(n_pos) AS ap FROM mcum GROUP BY merchant_id HAVING max(n_pos) > 0",
)

# Reference SQL (DuckDB): missed-fraud and false-alarm cost on the fixed 200-point grid, and its cheapest point.
COST_GRID_SQL = (
    "grid AS (SELECT CAST(i AS INTEGER) AS point, CASE WHEN i = 199 THEN 0.99::DOUBLE "
    "ELSE i * ((0.99::DOUBLE - 0.01::DOUBLE) / 199) + 0.01::DOUBLE END AS threshold FROM range(200) r(i)), "
    "costs AS (SELECT p.model_name, g.point, g.threshold, "
    "count(*) FILTER (WHERE p.label = 1 AND p.score < g.threshold) AS fn, "
    "count(*) FILTER (WHERE p.label <> 1 AND p.score >= g.threshold) AS fp "
    "FROM pairs p CROSS JOIN grid g GROUP BY p.model_name, g.point, g.threshold)"
)
COST_CURVE_SQL = with_ctes(
    LABELLED_ROWS_SQL, EVALUATION_PAIRS_SQL, COST_GRID_SQL,
    final="SELECT model_name, point, threshold, fn, fp, (500.0 * fn + 25.0 * fp)::DOUBLE AS total_cost FROM costs",
)
COST_OPTIMAL_THRESHOLD_SQL = with_ctes(
    LABELLED_ROWS_SQL, EVALUATION_PAIRS_SQL, COST_GRID_SQL,
    final="SELECT model_name, arg_min(threshold, (500.0 * fn + 25.0 * fp, threshold)) AS threshold, "
    "min(500.0 * fn + 25.0 * fp)::DOUBLE AS total_cost FROM costs GROUP BY model_name",
)

# Reference SQL (DuckDB): AP and best-F1 threshold of the logged candidates; the eligible tree model
# with the highest AP is champion, list order on ties.
SELECT_CHAMPION_SQL = with_ctes(
    *_BASE,
    "ap AS (SELECT model_name, CASE WHEN max(n_pos) = 0 THEN NULL ELSE sum(pos * precision) / max(n_pos) END AS ap FROM curve GROUP BY model_name)",
    "m AS (SELECT * FROM (VALUES ('gbt_prod', 1, true), ('gbt_canary', 2, true), ('lr_shadow', 3, false)) v(model_name, o, eligible))",
    "j AS (SELECT m.model_name, m.o, m.eligible, a.ap, coalesce(b.best_threshold, 0.5) AS best_threshold "
    "FROM m LEFT JOIN ap a USING (model_name) LEFT JOIN best b USING (model_name))",
    final="SELECT model_name, ap, eligible, best_threshold, "
    "model_name = (SELECT model_name FROM j WHERE eligible ORDER BY ap DESC NULLS LAST, o LIMIT 1) AS is_champion FROM j",
)

# Reference SQL (DuckDB): the fixed 0.5 threshold and four tuned policies, evaluated per logged model.
COMPARE_POLICIES_SQL = with_ctes(
    *_BASE,
    COST_GRID_SQL,
    "floors AS (SELECT c.model_name, f2.fl, arg_min(c.threshold, (-c.recall, c.threshold)) AS t "
    "FROM curve c JOIN (VALUES (0.8::DOUBLE), (0.9::DOUBLE)) f2(fl) ON c.precision >= f2.fl GROUP BY c.model_name, f2.fl)",
    "cheapest AS (SELECT model_name, arg_min(threshold, (500.0 * fn + 25.0 * fp, threshold)) AS t FROM costs GROUP BY model_name)",
    "models AS (SELECT DISTINCT model_name FROM pairs)",
    "th AS (SELECT model_name, 'fixed_050' AS policy, 0.5::DOUBLE AS t FROM models "
    "UNION ALL SELECT m.model_name, 'max_f1', coalesce(b.best_threshold, 0.5) FROM models m LEFT JOIN best b USING (model_name) "
    "UNION ALL SELECT m.model_name, 'precision_80', coalesce(f.t, 0.5) FROM models m LEFT JOIN floors f ON f.model_name = m.model_name AND f.fl = 0.8::DOUBLE "
    "UNION ALL SELECT m.model_name, 'precision_90', coalesce(f.t, 0.5) FROM models m LEFT JOIN floors f ON f.model_name = m.model_name AND f.fl = 0.9::DOUBLE "
    "UNION ALL SELECT m.model_name, 'cost_optimal', coalesce(c.t, 0.01) FROM models m LEFT JOIN cheapest c USING (model_name))",
    "cnt AS (SELECT th.model_name, th.policy, th.t, count(*) FILTER (WHERE p.label = 1 AND p.score >= th.t) AS tp, "
    "count(*) FILTER (WHERE p.label <> 1 AND p.score >= th.t) AS fp, count(*) FILTER (WHERE p.label <> 1 AND p.score < th.t) AS tn, "
    "count(*) FILTER (WHERE p.label = 1 AND p.score < th.t) AS fn FROM th JOIN pairs p USING (model_name) GROUP BY th.model_name, th.policy, th.t)",
    final="SELECT model_name, policy, round(t, 4) AS threshold, round(pr, 4) AS precision, round(rc, 4) AS recall, "
    "round(CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END, 4) AS f1, round(500.0 * fn + 25.0 * fp, 2)::DOUBLE AS total_cost, "
    "tp, fp, tn, fn FROM (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr, "
    "CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rc FROM cnt)",
)

# Reference SQL (DuckDB): fraud rate and mean score per model and risk tier.
TIER_FRAUD_RATES_SQL = with_ctes(
    LABELLED_ROWS_SQL, EVALUATION_PAIRS_SQL,
    final="SELECT model_name, CASE WHEN score < 0.2 THEN 'LOW' WHEN score < 0.6 THEN 'MEDIUM' WHEN score < 0.9 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level, "
    "count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_fraud, count(*) FILTER (WHERE label = 1) / count(*) AS fraud_rate, avg(score) AS mean_score "
    "FROM pairs GROUP BY ALL",
)
