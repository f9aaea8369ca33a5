"""Score, decide and explain rows in one narrow stage.

The input projection runs in the JVM; one Arrow hop computes the ensemble's
log-odds and the attributions together; probability, reasons and narratives
are JVM expressions again.  There is no shuffle, so the same plan serves
batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions import reasons as R
from txnscope.operators import trees as TR
from txnscope.operators import treeshap as TS
from txnscope.schema import COMPONENTS


def explained(model: TR.ScoringModel, rows: DataFrame, keep: list[str], covers=None) -> DataFrame:
    """``keep`` columns, model inputs, margin, fraud_probability and (with an explainer) shap columns."""
    if model.is_tree and model.has_explainer:
        x = TR.model_inputs(model, rows, keep)
        e = TS.with_shap(model, x, covers, with_margin=True)
        probability = TR.sigmoid(F.col("margin")).alias("fraud_probability")
        return e.select(*x.columns, "margin", probability, *TS.shap_columns(model))
    return TR.score(model, rows, keep)


def reason_arrays(model: TR.ScoringModel, top_n: Column) -> tuple[Column, Column, Column]:
    """(drivers, protective, source) over a frame produced by ``explained``."""
    if model.is_tree and model.has_explainer:
        names = model.feature_names
        shap = TS.shap_columns(model)
        return (
            R.top_drivers(names, names, shap, top_n),
            R.top_protective(names, names, shap, top_n),
            F.lit("attribution"),
        )
    empty = F.array().cast(f"array<{R_TYPE}>")
    return R.fallback_reasons(COMPONENTS, top_n), empty, F.lit("fallback")


R_TYPE = "struct<feature:string,value:double,shap_impact:double,direction:string,explanation:string>"


def predictions(
    model: TR.ScoringModel,
    rows: DataFrame,
    id_col: str,
    top_n: Column | int = 3,
    threshold: Column | None = None,
    keep: list[str] | None = None,
    covers=None,
) -> DataFrame:
    """One prediction record per row.

    ``threshold`` may carry a per-row override; the review threshold is always
    the model's own.  The flag uses the same threshold as the decision.
    """
    keep = list(keep or [])
    cols = [id_col, *[c for c in keep if c != id_col]]
    e = explained(model, rows, cols, covers)
    n = top_n if isinstance(top_n, Column) else F.lit(int(top_n))
    drivers, protective, source = reason_arrays(model, n)
    t = F.coalesce(threshold, F.lit(model.threshold)) if threshold is not None else F.lit(model.threshold)
    review = F.lit(model.resolved_review_threshold)
    p = F.col("fraud_probability")
    d = e.select(
        *cols,
        *model.feature_names,
        "margin",
        "fraud_probability",
        t.alias("threshold_used"),
        review.alias("review_threshold"),
        drivers.alias("top_reasons"),
        protective.alias("protective_factors"),
        source.alias("reason_source"),
    )
    dec = R.decision(p, F.col("threshold_used"), F.col("review_threshold"))
    d = d.withColumn("risk_level", R.risk_tier(p)).withColumn("decision", dec).withColumn("is_flagged", F.col("decision") == R.FLAG)
    return d.withColumn(
        "narrative", R.triage_narrative(F.col("risk_level"), p, F.col("threshold_used"), F.col("decision"), F.col("top_reasons"))
    )
