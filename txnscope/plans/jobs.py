"""End-to-end jobs that write their tables: profiling, explainability, batch triage, sinks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope import persistence as PS
from txnscope.functions import reasons as R
from txnscope.operators import explain as EX
from txnscope.operators import metrics as MT
from txnscope.operators import policies as PL
from txnscope.operators import profile as P
from txnscope.operators import trees as TR
from txnscope.operators import treeshap as TS
from txnscope.plans import evaluation as EV
from txnscope.plans.explaining import flagged_cases_from, global_importance_from
from txnscope.plans.scoring import tree_importance
from txnscope.plans.triage import prediction_records, score_transactions_from, triage_table_from
from txnscope.schema import RAW_INPUTS
from txnscope.sources import sinks
from txnscope.sources.published import PublishedTable
from txnscope.sources.storage import report_dir, run_dir
from txnscope.plans.profiling import HOURLY_RATES_SQL
from txnscope.sources.tables import LABELLED_ROWS_SQL, labelled_rows, pairs_for, read_table, with_ctes

CHAMPION = "gbt_depth4"


def eda_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Profile labelled rows: writes the supporting tables and the one-row summary."""
    rows = labelled_rows(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    folder = run_dir(spark, "eda_profile_job")
    balance = P.class_balance(rows, both=False)
    hourly = P.hourly_fraud_rate(rows)
    sinks.write_parquet(balance, f"{folder}/class_balance")
    sinks.write_parquet(P.describe_by_class(rows), f"{folder}/describe_by_class")
    hourly_path = sinks.write_parquet(hourly, f"{folder}/hourly_fraud_rate")
    sinks.write_parquet(P.separability(rows).drop("pos"), f"{folder}/separability")
    sinks.write_parquet(P.target_correlation(rows).drop("pos"), f"{folder}/target_correlation")
    peak = P.peak_hour(spark.read.parquet(hourly_path))
    med = P.exact_quantiles(rows.select("Class", "Amount"), ["Class"], "Amount", {"median": 0.5}).select("Class", "median")
    a = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("Time").alias("_tmax"),
        F.count_if(F.col("Class") == 0).alias("n_legit"),
        F.count_if(F.col("Class") == 1).alias("n_fraud"),
        F.avg(F.when(F.col("Class") == 0, F.col("Amount"))).alias("legit_amount_mean"),
        F.max(F.when(F.col("Class") == 0, F.col("Amount"))).alias("legit_amount_max"),
        F.avg(F.when(F.col("Class") == 1, F.col("Amount"))).alias("fraud_amount_mean"),
        F.max(F.when(F.col("Class") == 1, F.col("Amount"))).alias("fraud_amount_max"),
    )
    meds = med.agg(
        F.max(F.when(F.col("Class") == 0, F.col("median"))).alias("legit_amount_median"),
        F.max(F.when(F.col("Class") == 1, F.col("median"))).alias("fraud_amount_median"),
    )
    peak_row, med_row = peak.first(), meds.first()
    summary = a.select(
        "*",
        F.lit(peak_row["bucket"]).cast("int").alias("peak_hour"),
        F.lit(peak_row["fraud_rate"]).cast("double").alias("peak_rate"),
        F.lit(med_row["legit_amount_median"]).cast("double").alias("legit_amount_median"),
        F.lit(med_row["fraud_amount_median"]).cast("double").alias("fraud_amount_median"),
    ).select(
        "n_rows",
        F.lit(len(rows.columns)).cast("int").alias("n_columns"),
        F.lit(0).cast("long").alias("missing_cells"),
        (F.col("_tmax") / 3600.0).alias("span_hours"),
        "n_legit",
        "n_fraud",
        (100.0 * F.col("n_fraud") / F.col("n_rows")).alias("fraud_pct"),
        F.try_divide(F.col("n_legit").cast("double"), F.col("n_fraud")).alias("imbalance_ratio"),
        "peak_hour",
        "peak_rate",
        "legit_amount_median",
        "legit_amount_mean",
        "legit_amount_max",
        "fraud_amount_median",
        "fraud_amount_mean",
        "fraud_amount_max",
    )
    out = sinks.write_parquet(summary, f"{folder}/summary")
    rows.unpersist()
    return spark.read.parquet(out)


# Reference SQL (DuckDB): the one-row profile summary of the labelled rows.
EDA_PROFILE_SUMMARY_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    HOURLY_RATES_SQL,
    "peak AS (SELECT bucket, 100.0::DOUBLE * n_fraud / n_total AS rate FROM hourly ORDER BY rate DESC, bucket LIMIT 1)",
    "a AS (SELECT count(*) AS n_rows, max(Time) AS tmax, count(*) FILTER (WHERE Class = 0) AS n_legit, count(*) FILTER (WHERE Class = 1) AS n_fraud, "
    "quantile_cont(Amount, 0.5) FILTER (WHERE Class = 0) AS legit_median, avg(Amount) FILTER (WHERE Class = 0) AS legit_mean, "
    "max(Amount) FILTER (WHERE Class = 0) AS legit_max, quantile_cont(Amount, 0.5) FILTER (WHERE Class = 1) AS fraud_median, "
    "avg(Amount) FILTER (WHERE Class = 1) AS fraud_mean, max(Amount) FILTER (WHERE Class = 1) AS fraud_max FROM labelled)",
    final="SELECT n_rows, 33 AS n_columns, 0 AS missing_cells, tmax / 3600 AS span_hours, n_legit, n_fraud, "
    "100.0::DOUBLE * n_fraud / n_rows AS fraud_pct, CASE WHEN n_fraud = 0 THEN NULL ELSE n_legit::DOUBLE / n_fraud END AS imbalance_ratio, "
    "peak.bucket AS peak_hour, peak.rate AS peak_rate, legit_median, legit_mean, legit_max, fraud_median, fraud_mean, fraud_max FROM a, peak",
)


def explainability_job(spark: SparkSession, base: str, model_name: str = CHAMPION) -> DataFrame:
    """Global attribution ranking over every labelled row, plus the base value and flagged cases."""
    m = TR.load_model(spark, base, model_name)
    folder = run_dir(spark, "explainability_job")
    rows = labelled_rows(spark, base)
    e = EX.explained(m, rows, [])
    spark.createDataFrame([(model_name, TS.expected_value(m))], "model_name string, base_value double").write.parquet(f"{folder}/base_value")
    shap = TS.shap_columns(m)
    imp = global_importance_from(m, e)
    imp_path = sinks.write_parquet(imp, f"{folder}/global_importance")
    cases = flagged_cases_from(TR.score(m, rows, ["txn_id", "Class"]), m.threshold).select("case_rank", "txn_id")
    names = m.feature_names
    explained_cases = EX.explained(m, rows.join(F.broadcast(cases), "txn_id"), ["case_rank", "txn_id"]).select(
        "case_rank",
        "txn_id",
        "fraud_probability",
        R.top_drivers(names, names, shap, F.lit(3)).alias("drivers"),
        R.top_protective(names, names, shap, F.lit(3)).alias("protective"),
    )
    sinks.write_json(explained_cases, f"{folder}/flagged_cases")
    return spark.read.parquet(imp_path)


def batch_triage_job(spark: SparkSession, base: str, model_name: str = CHAMPION) -> DataFrame:
    """Score every labelled row with the saved bundle; write CSV and JSON; recheck after reload."""
    folder = run_dir(spark, "batch_triage_job")
    bundle = PS.save_model(spark, TR.load_model(spark, base, model_name), f"{folder}/bundle")
    m = PS.load_model(spark, bundle)
    rows = labelled_rows(spark, base)
    records = prediction_records(m, rows)
    rec_path = sinks.write_parquet(records.drop(*m.feature_names, *TS.shap_columns(m), "margin"), f"{folder}/records")
    records = spark.read.parquet(rec_path)
    sinks.write_csv(triage_table_from(records), f"{folder}/triage_csv")
    sinks.write_json(json_records(records), f"{folder}/predictions_json")
    back = PS.load_model(spark.newSession(), bundle)
    decision = R.decision(F.col("fraud_probability"), F.lit(back.threshold), F.lit(back.resolved_review_threshold))
    again = TR.score(back, rows, ["txn_id"]).select(F.col("txn_id").cast("string").alias("transaction_id"), decision.alias("_d"))
    diff = records.join(again, "transaction_id", "full").where(~F.col("decision").eqNullSafe(F.col("_d"))).limit(1).count()
    if diff:
        raise ValueError("reloaded bundle changed decisions")
    return triage_table_from(records)


def json_records(records: DataFrame) -> DataFrame:
    """Nested prediction records; probability and thresholds rounded to 4 decimals."""
    return records.select(
        "transaction_id",
        F.round("fraud_probability", 4).alias("fraud_probability"),
        "risk_level",
        "decision",
        F.round("threshold_used", 4).alias("threshold_used"),
        "is_flagged",
        "top_reasons",
        "protective_factors",
        F.col("narrative").alias("narrative_summary"),
    )


def write_triage_csv(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the triage table as headered CSV in place of the last run's, and return the rows read back.

    ``folder`` is a ``PublishedTable``, by default the lasting report folder ``triage_csv``.
    """
    m = TR.load_model(spark, base, CHAMPION)
    table = triage_table_from(prediction_records(m, labelled_rows(spark, base)))
    published = PublishedTable(spark, folder or report_dir(spark, "triage_csv"))
    run = published.draft()
    path = sinks.write_csv(table, published.path(run))
    schema = "transaction_id string, fraud_probability double, risk_level string, decision string, is_flagged boolean, top_reasons string"
    back = spark.read.schema(schema).option("header", True).csv(path)
    published.commit(run, back.count(), replaces=True)
    return back.withColumn("top_reasons", F.coalesce("top_reasons", F.lit("")))


def write_results_json(spark: SparkSession, base: str) -> DataFrame:
    m = TR.load_model(spark, base, CHAMPION)
    records = prediction_records(m, labelled_rows(spark, base))
    path = sinks.write_json(json_records(records), f"{run_dir(spark, 'write_results_json')}/predictions")
    back = spark.read.json(path)
    return back.select(
        "transaction_id",
        "fraud_probability",
        "threshold_used",
        "decision",
        F.size("top_reasons").cast("int").alias("n_top_reasons"),
        F.size("protective_factors").cast("int").alias("n_protective"),
    )


def write_metric_tables(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Put each report table in place of the last run's, in a folder of its own; returns the row counts.

    The folders are ``PublishedTable``s under ``folder``, by default the lasting report folder ``metrics``.
    """
    folder = folder or report_dir(spark, "metrics")
    tables = {
        "evaluate_scores": EV.evaluate_scores(spark, base),
        "compare_policies": EV.compare_policies(spark, base),
        "curves_by_model": EV.curves_by_model(spark, base),
        "tree_importance": tree_importance(spark, base),
        "explainability_job": explainability_job(spark, base),
    }
    counts = [(name, PublishedTable(spark, f"{folder}/{name}").replace(df).count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, n_rows long")
