"""Splits, weights, resampling, model fitting, cross-validation and the training jobs.

Training jobs validate their input, split it exactly, fit the scaler on
training rows only, fit Spark ML models, score with the exported model as a
JVM expression and evaluate with the grouped metric operators.  Intermediate
tables that are read several times are persisted for the job and released
once its outputs are written; outputs go to a fresh run folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.functions.features import scaled_inputs
from txnscope.operators import boosting as B
from txnscope.operators import logistic as LG
from txnscope.operators import metrics as MT
from txnscope.operators import policies as PL
from txnscope.operators import quality as Q
from txnscope.operators import sampling as S
from txnscope.operators import trees as TR
from txnscope.operators.features import fit_scaler
from txnscope.operators.leafwise import fit_leafwise
from txnscope.operators.single_boosting import fitted_model
from txnscope.operators.smote import smote
from txnscope.persistence import save_model
from txnscope.schema import MODEL_INPUTS
from txnscope.sources import sinks
from txnscope.sources.storage import run_dir, shared_root
from txnscope.sources.tables import LABELLED_ROWS_SQL, labelled_rows, with_ctes

SEED = 42


def with_inputs(df: DataFrame, scaler: dict[str, float], keep: list) -> DataFrame:
    exprs = scaled_inputs(scaler)
    return df.select(*keep, *[exprs[f].alias(f) for f in MODEL_INPUTS])


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return S.stratified_split(labelled_rows(spark, base).select("txn_id", "Class"), 0.2, SEED)


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    return S.stratified_folds(labelled_rows(spark, base).select("txn_id", "Class"), 5, SEED)


def balanced_weights(spark: SparkSession, base: str) -> DataFrame:
    return S.balanced_weights(labelled_rows(spark, base).select("txn_id", "Class"))


def positive_weight(spark: SparkSession, base: str) -> DataFrame:
    return S.positive_weight(labelled_rows(spark, base).select("txn_id", "Class"), "auto")


# Reference SQL (DuckDB): inverse class-frequency weights, and the negative-to-positive ratio for positives.
_CLASS_COUNTS_SQL = (
    "k AS (SELECT count(*) AS n, count(*) FILTER (WHERE Class = 0) AS n0, count(*) FILTER (WHERE Class = 1) AS n1 FROM labelled)"
)
BALANCED_WEIGHTS_SQL = with_ctes(
    LABELLED_ROWS_SQL, _CLASS_COUNTS_SQL,
    final="SELECT txn_id, Class, n / (2.0 * CASE WHEN Class = 1 THEN n1 ELSE n0 END) AS weight FROM labelled, k",
)
POSITIVE_WEIGHT_SQL = with_ctes(
    LABELLED_ROWS_SQL, _CLASS_COUNTS_SQL,
    final="SELECT txn_id, Class, CASE WHEN Class = 1 THEN n0 / n1 ELSE 1.0 END::DOUBLE AS weight FROM labelled, k",
)


def random_undersample(spark: SparkSession, base: str) -> DataFrame:
    return S.random_undersample(labelled_rows(spark, base).select("txn_id", "Class"), 0.1, SEED)


def sample_n_rows(spark: SparkSession, base: str, size: int = 1500) -> DataFrame:
    return S.sample_n(labelled_rows(spark, base).select("txn_id", "Class"), size, SEED)


def check_trainable(spark: SparkSession, base: str, test_size: float = 0.2) -> DataFrame:
    rows = labelled_rows(spark, base)
    report = trainable_report(S.stratified_split(rows.select("txn_id", "Class"), test_size, SEED), set(rows.columns))
    require_trainable(report)
    return report


def trainable_report(split: DataFrame, columns: set[str]) -> DataFrame:
    has_inputs = F.lit("Time" in columns and "Amount" in columns)
    c = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("Class") == 1).alias("n_positives"), F.count_if(F.col("Class") == 0).alias("n_negatives")
    )
    return c.select("split", "n_rows", "n_positives", "n_negatives", ((F.col("n_positives") > 0) & (F.col("n_negatives") > 0) & has_inputs).alias("ok"))


# Reference SQL (DuckDB): the exact per-class quotas of a 0.2 stratified split, as rows per split.
# n_test = ceil(0.2 × n) in double arithmetic; class c gets floor(n_test × n_c / n), and the one row
# left over (if any) goes to the larger remainder, the smaller class id on equal remainders.
CHECK_TRAINABLE_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    _CLASS_COUNTS_SQL,
    "t AS (SELECT n, n0, n1, CAST(ceil(0.2::DOUBLE * n) AS BIGINT) AS nt FROM k)",
    "q AS (SELECT *, (nt * n0) // n AS q0, (nt * n1) // n AS q1, (nt * n0) % n AS r0, (nt * n1) % n AS r1 FROM t)",
    "qq AS (SELECT n, n0, n1, q0 + CASE WHEN nt - q0 - q1 = 1 AND r0 >= r1 THEN 1 ELSE 0 END AS t0, "
    "q1 + CASE WHEN nt - q0 - q1 = 1 AND r1 > r0 THEN 1 ELSE 0 END AS t1 FROM q)",
    final="SELECT 'test' AS split, t0 + t1 AS n_rows, t1 AS n_positives, t0 AS n_negatives, t0 > 0 AND t1 > 0 AS ok FROM qq "
    "UNION ALL SELECT 'train', n - t0 - t1, n1 - t1, n0 - t0, n0 - t0 > 0 AND n1 - t1 > 0 FROM qq",
)


def require_trainable(report: DataFrame) -> None:
    bad = [r["split"] for r in report.collect() if not r["ok"]]
    if bad:
        raise ValueError(f"not trainable: split(s) {', '.join(bad)} lack a class or the time/amount inputs")


def _validated(spark: SparkSession, base: str) -> DataFrame:
    rows = labelled_rows(spark, base)
    Q.require_valid(Q.validation_report(spark, rows))
    return rows


def _split(rows: DataFrame, test_size: float = 0.2):
    counts = S.class_counts(rows)
    split = S.stratified_split(rows, test_size, SEED, counts=counts).persist(StorageLevel.MEMORY_AND_DISK)
    return split, split.where(F.col("split") == "train").drop("split"), split.where(F.col("split") == "test").drop("split")


def fit_logistic_model(train: DataFrame, name: str = "logistic", weights: str = "balanced") -> TR.ScoringModel:
    """Scaler on the training rows, then the weighted logistic fit."""
    scaler = fit_scaler(train)
    counts = S.class_counts(train)
    x = with_inputs(train, scaler, ["Class"])
    if weights == "balanced":
        x = S.balanced_weights(x, counts=counts)
    else:
        x = x.withColumn("weight", F.lit(1.0))
    fitted = LG.fit_logistic(x, MODEL_INPUTS, weight_sum=float(sum(counts.values())))
    return LG.as_scoring_model(fitted, name, MODEL_INPUTS, scaler)


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the balanced logistic model fitted on all labelled rows, saved with its scaler."""
    rows = labelled_rows(spark, base)
    m = fit_logistic_model(rows, "logit_fit")
    save_model(spark, m, f"{run_dir(spark, 'fit_logistic')}/model")
    return LG.coefficient_table(spark, m)


def scored_pairs(model: TR.ScoringModel, rows: DataFrame, key: str) -> DataFrame:
    s = TR.score(model, rows, ["txn_id", "Class"])
    return s.select(F.lit(key).alias("model"), "txn_id", F.col("Class").alias("label"), F.col("fraud_probability").alias("score"))


def cheapest_alert_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Raw transactions to the five-row alert-policy table of a fresh logistic model on its test split."""
    rows = _validated(spark, base)
    split, train, test = _split(rows)
    m = fit_logistic_model(train)
    folder = run_dir(spark, "cheapest_alert_threshold")
    pairs = spark.read.parquet(sinks.write_parquet(scored_pairs(m, test, "logistic"), f"{folder}/test_scores"))
    table = PL.compare_policies(pairs, ["model"]).select(
        "policy", "threshold", "precision", "recall", "f1", "total_cost", "tp", "fp", "fn", "tn"
    )
    out = sinks.write_parquet(table, f"{folder}/policy_table")
    split.unpersist()
    return spark.read.parquet(out)


def baseline_training_job(spark: SparkSession, base: str) -> DataFrame:
    rows = _validated(spark, base)
    split, train, test = _split(rows)
    require_trainable(trainable_report(split, set(rows.columns)))
    m = fit_logistic_model(train, "logit_baseline")
    folder = run_dir(spark, "baseline_training_job")
    save_model(spark, m, f"{folder}/model")
    pairs = scored_pairs(m, test, "logit_baseline")
    ev = MT.evaluate(pairs, ["model"])
    counts = split.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if((F.col("split") == "train") & (F.col("Class") == 1)).alias("train_positives"),
        F.count_if((F.col("split") == "test") & (F.col("Class") == 1)).alias("test_positives"),
    )
    table = ev.join(counts.withColumn("model", F.lit("logit_baseline")), "model").select(
        "model", "n_train", "n_test", "train_positives", "test_positives", "ap", "best_f1", "best_threshold", "f1_at_05", "recall_at_p80", "tp", "fp", "fn", "tn"
    )
    out = sinks.write_parquet(table, f"{folder}/metrics")
    split.unpersist()
    return spark.read.parquet(out)


def logistic_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients and intercept of the baseline job's model, which learns from the training split alone."""
    split, train, _ = _split(_validated(spark, base))
    table = LG.coefficient_table(spark, fit_logistic_model(train, "logit_baseline"))
    split.unpersist()
    return table


def imbalance_comparison_job(spark: SparkSession, base: str, strategies: tuple[str, ...] = ("smote", "undersample", "class_weight")) -> DataFrame:
    """Each strategy resamples or weights the training rows only; all are scored on one test split."""
    rows = _validated(spark, base)
    split, train, test = _split(rows)
    scaler = fit_scaler(train)
    train_x = with_inputs(train, scaler, ["txn_id", "Class"]).persist(StorageLevel.MEMORY_AND_DISK)
    counts = S.class_counts(train)
    folder = run_dir(spark, "imbalance_comparison_job")
    results, sizes = [], []
    for name in strategies:
        if name == "smote":
            data = smote(train_x.withColumnRenamed("txn_id", "row_id"), MODEL_INPUTS, 0.1, 5, SEED).withColumn("weight", F.lit(1.0))
        elif name == "undersample":
            data = S.random_undersample(train_x, 0.1, SEED, counts=counts).withColumn("weight", F.lit(1.0))
        elif name == "class_weight":
            data = S.balanced_weights(train_x, counts=counts)
        else:
            raise ValueError(f"unknown strategy {name!r}")
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        n = data.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Class") == 1).alias("p"), F.sum("weight").alias("w")).first()
        fitted = LG.fit_logistic(data, MODEL_INPUTS, weight_sum=float(n["w"]))
        m = LG.as_scoring_model(fitted, name, MODEL_INPUTS, scaler)
        results.append(scored_pairs(m, test, name))
        sizes.append((name, int(n["n"]), int(n["p"])))
        data.unpersist()
    pairs = results[0]
    for r in results[1:]:
        pairs = pairs.unionByName(r)
    pairs = pairs.withColumnRenamed("model", "strategy")
    sinks.write_parquet(MT.threshold_curve(pairs, ["strategy"]).select("strategy", "threshold", "precision", "recall", "f1"), f"{folder}/curves")
    ev = MT.evaluate(pairs, ["strategy"])
    order = {s: i for i, s in enumerate(strategies)}
    size_df = spark.createDataFrame([(s, a, b, order[s]) for s, a, b in sizes], "strategy string, train_rows long, train_positives long, _o int")
    j = size_df.join(ev, "strategy")
    rank = F.row_number().over(Window.orderBy(F.col("ap").desc_nulls_last(), "_o")).cast("int")
    table = j.select("strategy", "train_rows", "train_positives", "ap", "best_f1", "f1_at_05", "recall_at_p80", rank.alias("rank"))
    table = table.withColumn("winner", F.col("rank") == 1)
    out = sinks.write_parquet(table, f"{folder}/strategies")
    train_x.unpersist()
    split.unpersist()
    return spark.read.parquet(out)


def strategy_summary(spark: SparkSession, base: str) -> DataFrame:
    """The rebalancing strategies by rank, as a rounded report table."""
    metrics = [F.round(c, 4).alias(c) for c in ("ap", "best_f1", "f1_at_05", "recall_at_p80")]
    return imbalance_comparison_job(spark, base).select("rank", "strategy", *metrics, "train_rows", "train_positives", "winner")


#: Models that are fitted in the same passes; those with the same training rows share a binned copy of them.
FITTED_TOGETHER = 16


def fit_boosted(fits: dict[str, tuple[B.BoostingProfile, DataFrame]]) -> dict[str, TR.ScoringModel]:
    """Fit each named model, with the scaler of its rows, on its rows; all of them share their passes over the rows.

    Models that are given the very same frame also share its scaler and its binned copy.
    """
    models, names = {}, list(fits)
    for i in range(0, len(names), FITTED_TOGETHER):
        group = names[i : i + FITTED_TOGETHER]
        frames = list({id(fits[name][1]): fits[name][1] for name in group}.values())
        learns_from = [next(k for k, frame in enumerate(frames) if frame is fits[name][1]) for name in group]
        with ThreadPoolExecutor(max_workers=4) as pool:
            scalers = list(pool.map(fit_scaler, frames))
        rows = [with_inputs(frame, scaler, ["Class", F.lit(k).alias("model")]) for k, (frame, scaler) in enumerate(zip(frames, scalers))]
        fitted = B.fit_together(reduce(DataFrame.unionByName, rows), MODEL_INPUTS, [fits[name][0] for name in group], learns_from=learns_from)
        for name, k, (start, trees) in zip(group, learns_from, fitted):
            kind = "boosted_depthwise" if fits[name][0].weighted else "boosted_leafwise"
            models[name] = TR.ScoringModel(name, kind, 0.5, None, list(MODEL_INPUTS), dict(scalers[k]), True, base_margin=start, trees=trees)
    return models


def _fit_boosted(spark: SparkSession, rows: DataFrame, profile: B.BoostingProfile, name: str, folder: str) -> TR.ScoringModel:
    scaler = fit_scaler(rows)
    counts = S.class_counts(rows)
    x = with_inputs(rows, scaler, ["Class"])
    x = S.positive_weight(x, "auto" if profile.weighted else "none", counts=counts)
    return fitted_model(spark, x, MODEL_INPUTS, profile, scaler, name, folder)


def node_table_df(spark: SparkSession, m: TR.ScoringModel) -> DataFrame:
    return spark.createDataFrame(B.node_rows(m.trees), B.NODE_TABLE_SCHEMA)


def fit_boosted_depthwise(spark: SparkSession, base: str) -> DataFrame:
    folder = run_dir(spark, "fit_boosted_depthwise")
    m = _fit_boosted(spark, labelled_rows(spark, base), B.DEPTHWISE, "gbt_depthwise_fit", f"{folder}/spark_model")
    save_model(spark, m, f"{folder}/model")
    return node_table_df(spark, m)


def fit_boosted_leafwise(spark: SparkSession, base: str) -> DataFrame:
    """Node table of an unweighted ensemble grown leaf by leaf, up to 31 leaves a tree; the model is saved."""
    shared_root(spark)
    rows = labelled_rows(spark, base)
    scaler = fit_scaler(rows)
    m = fit_leafwise(with_inputs(rows, scaler, ["Class"]), MODEL_INPUTS, scaler, "gbt_leafwise_fit")
    save_model(spark, m, f"{run_dir(spark, 'fit_boosted_leafwise')}/model")
    return node_table_df(spark, m)


def fold_fits(folds: DataFrame, profiles: dict[str, B.BoostingProfile], k: int) -> dict[str, tuple[B.BoostingProfile, DataFrame]]:
    """What to fit for a cross-validation of each named profile: one model per fold, on the rows of the others."""
    others = {f: folds.where(F.col("fold") != f) for f in range(1, k + 1)}
    return {f"{name}_{f}": (profile, rows) for name, profile in profiles.items() for f, rows in others.items()}


def fold_scores(spark: SparkSession, models: dict[str, TR.ScoringModel], folds: DataFrame, k: int, folder: str, name: str = "fold") -> DataFrame:
    """(fold, txn_id, label, score): each fold scored by the model that was fitted on the others."""
    parts = []
    for f in range(1, k + 1):
        s = TR.score(models[f"{name}_{f}"], folds.where(F.col("fold") == f), ["txn_id", "Class"])
        parts.append(s.select(F.lit(f).alias("fold"), "txn_id", F.col("Class").alias("label"), F.col("fraud_probability").alias("score")))
    return spark.read.parquet(sinks.write_parquet(reduce(DataFrame.unionByName, parts), f"{folder}/out_of_fold"))


def out_of_fold_scores(spark: SparkSession, rows: DataFrame, profile: B.BoostingProfile, folder: str, k: int = 5) -> DataFrame:
    """(fold, txn_id, label, score): each fold scored by a scaler and model fitted on the others."""
    folds = S.stratified_folds(rows, k, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    scores = fold_scores(spark, fit_boosted(fold_fits(folds, {"fold": profile}, k)), folds, k, folder)
    folds.unpersist()
    return scores


def fold_metrics(oof: DataFrame) -> DataFrame:
    ev = MT.evaluate(oof, ["fold"])
    return ev.select(F.col("fold").cast("int").alias("fold"), F.col("n").alias("n_rows"), "n_positives", "ap", "best_f1", "best_threshold", "recall_at_p80")


def cross_validate(spark: SparkSession, base: str) -> DataFrame:
    folder = run_dir(spark, "cross_validate")
    oof = out_of_fold_scores(spark, labelled_rows(spark, base), B.DEPTHWISE, folder)
    out = sinks.write_parquet(fold_metrics(oof), f"{folder}/fold_metrics")
    return spark.read.parquet(out)


def oof_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """One evaluation over the out-of-fold scores of all folds together."""
    oof = out_of_fold_scores(spark, labelled_rows(spark, base), B.DEPTHWISE, run_dir(spark, "oof_evaluation"))
    return MT.evaluate(oof.withColumn("pool", F.lit("all")), ["pool"]).select("n", "n_positives", "ap", "best_f1", "best_threshold", "recall_at_p80")


BLOCK_SECONDS = 21_600
BLOCK_SCORES = "block long, txn_id long, label int, score double"


def walk_forward(spark: SparkSession, rows: DataFrame, folder: str, profile: B.BoostingProfile = B.DEPTHWISE, parallelism: int = 4) -> DataFrame:
    """Test each six-hour block of transactions with a model and threshold learned from earlier blocks alone.

    Returns one row per tested block; the scores of all tested rows are written to ``folder``.  Blocks before
    which not both classes occur are left out.
    """
    finite = F.abs("Time") < float("inf")
    blocks = rows.where(finite).withColumn("block", F.floor(F.col("Time") / BLOCK_SECONDS)).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = sorted(blocks.groupBy("block").agg(F.count("*").alias("n"), F.count_if(F.col("Class") == 1).alias("pos")).collect())
    tested, n, pos = [], 0, 0
    for size in sizes:
        if 0 < pos < n:
            tested.append((size["block"], n))
        n, pos = n + size["n"], pos + size["pos"]

    pasts = {block: blocks.where(F.col("block") < block) for block, _ in tested}
    models = fit_boosted({f"before_{block}": (profile, past) for block, past in pasts.items()})

    def one(block: int, n_train: int) -> tuple[int, int, float]:
        past, m = pasts[block], models[f"before_{block}"]
        threshold, _ = policy_threshold(scored_pairs(m, past, "m"), "max_f1")
        scores = TR.score(m, blocks.where(F.col("block") == block), ["block", "txn_id", "Class"])
        sinks.write_parquet(scores.select("block", "txn_id", F.col("Class").alias("label"), F.col("fraud_probability").alias("score")), f"{folder}/test_scores/{block}")
        return block, n_train, threshold

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = list(pool.map(lambda t: one(*t), tested))
    blocks.unpersist()
    written = [f"{folder}/test_scores/{block}" for block, _ in tested]
    scores = spark.read.schema(BLOCK_SCORES).parquet(*written) if written else spark.createDataFrame([], BLOCK_SCORES)
    fitted = spark.createDataFrame(fits, "block long, n_train long, threshold double")
    ap = MT.threshold_curve(scores, ["block"]).groupBy("block").agg(MT.ap_column().alias("ap"))
    fraud, flagged = F.col("label") == 1, F.col("score") >= F.col("threshold")
    counts = {"n_test": F.lit(True), "n_fraud": fraud, "tp": fraud & flagged, "fp": ~fraud & flagged, "tn": ~fraud & ~flagged, "fn": fraud & ~flagged}
    out = scores.join(F.broadcast(fitted), "block").groupBy("block", "n_train", "threshold").agg(*[F.count_if(c).alias(k) for k, c in counts.items()])
    cost = (PL.COST_FN * F.col("fn") + PL.COST_FP * F.col("fp")).cast("double").alias("total_cost")
    return out.join(ap, "block", "left").select("block", "n_train", "n_test", "n_fraud", "ap", "threshold", "tp", "fp", "tn", "fn", cost)


def walk_forward_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether the boosted model and its threshold hold over time: train on the past, test on the next six hours."""
    folder = run_dir(spark, "walk_forward_job")
    return spark.read.parquet(sinks.write_parquet(walk_forward(spark, labelled_rows(spark, base), folder), f"{folder}/blocks"))


def oof_policy_job(spark: SparkSession, base: str) -> DataFrame:
    """Tune the alert policies on out-of-fold scores of the training rows and report them on the test rows.

    The test rows meet the finished model and thresholds once; they choose nothing.
    """
    rows = _validated(spark, base)
    split, train, test = _split(rows)
    require_trainable(trainable_report(split, set(rows.columns)))
    folder = run_dir(spark, "oof_policy_job")
    folds = S.stratified_folds(train, 5, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    models = fit_boosted(fold_fits(folds, {"fold": B.DEPTHWISE}, 5) | {"champion": (B.DEPTHWISE, train)})
    oof = fold_scores(spark, models, folds, 5, folder).withColumn("model", F.lit("champion"))
    folds.unpersist()
    thresholds = {r["policy"]: r["threshold"] for r in PL.policy_counts(oof, ["model"]).collect()}
    m = models["champion"]
    m.threshold = thresholds["max_f1"]
    save_model(spark, m, f"{folder}/model")
    scores = sinks.write_parquet(scored_pairs(m, test, "champion"), f"{folder}/test_scores")
    split.unpersist()
    pairs = spark.read.parquet(scores)
    parts = [PL.evaluate_threshold(pairs, ["model"], t).select(F.lit(p).alias("policy"), "*").drop("model") for p, t in thresholds.items()]
    return spark.read.parquet(sinks.write_parquet(reduce(DataFrame.unionByName, parts), f"{folder}/policies"))


def cv_summary_from(folds: DataFrame) -> DataFrame:
    return folds.agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("ap").alias("ap_mean"),
        F.stddev_pop("ap").alias("ap_std"),
        F.avg("best_f1").alias("best_f1_mean"),
    )


def cv_summary(spark: SparkSession, base: str) -> DataFrame:
    return cv_summary_from(cross_validate(spark, base))


POLICY_NAMES = ("max_f1", "precision_80", "cost")


def policy_threshold(pairs: DataFrame, policy: str) -> tuple[float, float]:
    """(threshold, metric) chosen on the given scores by a named policy."""
    if policy not in POLICY_NAMES:
        raise ValueError(f"unknown policy {policy!r}; choose one of {', '.join(POLICY_NAMES)}")
    keys = ["model"]
    if policy == "max_f1":
        r = MT.curve_summary(MT.threshold_curve(pairs, keys), keys).first()
        return (0.5, 0.0) if r is None else (float(r["best_threshold"]), float(r["best_f1"]))
    if policy == "precision_80":
        r = MT.precision_floor_threshold(MT.threshold_curve(pairs, keys), keys, [0.8]).first()
        return float(r["threshold"]), (None if r["recall"] is None else float(r["recall"]))
    r = PL.cost_optimal_threshold(PL.cost_curve(pairs, keys), keys).first()
    return float(r["threshold"]), float(r["total_cost"])


def fit_with_policy(spark: SparkSession, base: str, policy: str = "max_f1") -> DataFrame:
    if policy not in POLICY_NAMES:
        raise ValueError(f"unknown policy {policy!r}")
    rows = labelled_rows(spark, base)
    folder = run_dir(spark, "fit_with_policy")
    m = _fit_boosted(spark, rows, B.DEPTHWISE, "gbt_policy_fit", f"{folder}/spark_model")
    pairs = scored_pairs(m, rows, "m")
    t, metric = policy_threshold(pairs, policy)
    m.threshold = t
    save_model(spark, m, f"{folder}/model")
    return spark.createDataFrame([(policy, t, metric)], "policy string, threshold double, metric_value double")


def champion_training_job(spark: SparkSession, base: str, n_trees: int = 100) -> DataFrame:
    """Cross-validate both boosted profiles, fit three candidates on the training split,
    pick the better tree model by test AP, tune its threshold by best F1 and save it."""
    rows = _validated(spark, base)
    split, train, test = _split(rows)
    folder = run_dir(spark, "champion_training_job")
    depth = B.BoostingProfile(n_trees=n_trees)
    leaf = B.leafwise(n_trees=n_trees)
    profiles = {"gbt_depthwise": depth, "gbt_leafwise": leaf}
    folds = S.stratified_folds(train, 5, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    fits = {name: (profile, train) for name, profile in profiles.items()}
    fitted = fit_boosted(fits | fold_fits(folds, {f"cv_{name}": profile for name, profile in profiles.items()}, 5))
    oof = {name: fold_scores(spark, fitted, folds, 5, f"{folder}/cv_{name}", f"cv_{name}") for name in profiles}
    folds.unpersist()
    cv_tables = [cv_summary_from(fold_metrics(scores)).withColumn("model", F.lit(name)) for name, scores in oof.items()]
    models = {name: fitted[name] for name in profiles} | {"logistic": fit_logistic_model(train, "logistic")}
    pairs = None
    for name, m in models.items():
        p = scored_pairs(m, test, name)
        pairs = p if pairs is None else pairs.unionByName(p)
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    ev = MT.evaluate(pairs, ["model"]).collect()
    by = {r["model"]: r for r in ev}
    tree_names = ["gbt_depthwise", "gbt_leafwise"]
    champ = max(tree_names, key=lambda n: (by[n]["ap"] if by[n]["ap"] is not None else -1.0, -tree_names.index(n)))
    champion = models[champ]
    champion.threshold = float(by[champ]["best_threshold"])
    save_model(spark, champion, f"{folder}/champion")
    sinks.write_parquet(PL.compare_policies(pairs.where(F.col("model") == champ), ["model"]), f"{folder}/policies")
    cv = cv_tables[0].unionByName(cv_tables[1])
    table = spark.createDataFrame(
        [(n, by[n]["ap"], by[n]["best_f1"], by[n]["best_threshold"], by[n]["f1_at_05"], by[n]["recall_at_p80"], n in tree_names, n == champ) for n in models],
        "model string, ap double, best_f1 double, best_threshold double, f1_at_05 double, recall_at_p80 double, eligible boolean, is_champion boolean",
    ).join(cv, "model", "left")
    out = sinks.write_parquet(table, f"{folder}/candidates")
    pairs.unpersist()
    split.unpersist()
    return spark.read.parquet(out)


def smote_oversample(spark: SparkSession, base: str, model_name: str = "gbt_depth4") -> DataFrame:
    """Scaled labelled rows plus synthetic positives up to a tenth of the negatives."""
    m = TR.load_model(spark, base, model_name, parameters=False)
    x = TR.model_inputs(m, labelled_rows(spark, base), ["txn_id", "Class"]).withColumnRenamed("txn_id", "row_id")
    return smote(x, MODEL_INPUTS, 0.1, 5, SEED)


def smote_approx_neighbours(spark: SparkSession, base: str, model_name: str = "gbt_depth4") -> DataFrame:
    """As ``smote_oversample``, with neighbours found by the random-projection search
    that keeps work linear in the positives when the minority is very large."""
    m = TR.load_model(spark, base, model_name, parameters=False)
    x = TR.model_inputs(m, labelled_rows(spark, base), ["txn_id", "Class"]).withColumnRenamed("txn_id", "row_id")
    return smote(x, MODEL_INPUTS, 0.1, 5, SEED, approximate=True)
