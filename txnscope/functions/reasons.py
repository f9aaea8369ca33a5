"""Reason, tier, decision and narrative expressions.

All wording here is plain column arithmetic: ``format_string``, ``when`` and
higher-order array functions, evaluated per row in the JVM.  Numbers are
rounded (half away from zero) before they are formatted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk tiers by fraud probability: LOW below 0.20, MEDIUM below 0.60, HIGH below 0.90, else CRITICAL.
TIER_BOUNDS = [(0.20, "LOW"), (0.60, "MEDIUM"), (0.90, "HIGH")]
TOP_TIER = "CRITICAL"
# Decisions, strongest first, and the action each one takes.
FLAG, REVIEW, ALLOW = "FLAG_FRAUD", "MANUAL_REVIEW", "ALLOW"
ACTIONS = {FLAG: "blocked", REVIEW: "held for review", ALLOW: "allowed"}
# Direction labels: attribution-based reasons, and fallback reasons read off raw components.
INCREASES, DECREASES = "INCREASES_RISK", "DECREASES_RISK"
FALLBACK_UP, FALLBACK_DOWN = "RISK_INCREASER", "RISK_DECREASER"
# Narrative cap: a triage narrative cites at most this many reasons.
NARRATIVE_REASONS = 3


def risk_tier(p: Column) -> Column:
    """Tier from the probability alone; a boundary belongs to the higher tier."""
    expr = None
    for bound, name in TIER_BOUNDS:
        expr = F.when(p < F.lit(bound), F.lit(name)) if expr is None else expr.when(p < F.lit(bound), F.lit(name))
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(TOP_TIER)))


def decision(p: Column, threshold: Column, review: Column) -> Column:
    """Flag at or above the threshold, review at or above the review threshold, else allow.
    A missing probability is sent to review."""
    return (
        F.when(p.isNull(), F.lit(REVIEW))
        .when(p >= threshold, F.lit(FLAG))
        .when(p >= review, F.lit(REVIEW))
        .otherwise(F.lit(ALLOW))
    )


def family(feature: Column) -> Column:
    return F.when(feature.contains("Amount"), F.lit("amount")).when(
        feature.contains("Hour") | feature.contains("Time"), F.lit("timing")
    ).otherwise(F.lit("behavioural"))


def attribution_direction(shap: Column) -> Column:
    return F.when(shap > 0, F.lit(INCREASES)).otherwise(F.lit(DECREASES))


def reason_text(feature: Column, value: Column, shap: Column) -> Column:
    """One sentence naming the family, the input value, the direction and the size of the effect."""
    fam = family(feature)
    v = F.format_string("%.2f", F.round(value, 2))
    size = F.format_string("%.3f", F.round(F.abs(shap), 3))
    moved = F.when(shap > 0, F.lit("raised")).otherwise(F.lit("lowered"))
    subject = (
        F.when(fam == "amount", F.format_string("The transaction amount (scaled value %s)", v))
        .when(fam == "timing", F.format_string("The transaction timing (%s = %s)", feature, v))
        .otherwise(F.format_string("Behavioural signal %s at %s", feature, v))
    )
    return F.format_string("%s %s the fraud score by %s log-odds.", subject, moved, size)


def attribution_entries(names: list[str], input_cols: list[str], shap_cols: list[str], descending: bool) -> Column:
    """Array of (sort key, position, feature, value, shap); sorting it orders by |effect|, then position."""
    return F.array(
        *[
            F.struct(
                (-F.col(s) if descending else F.col(s)).alias("k"),
                F.lit(i).alias("pos"),
                F.lit(n).alias("feature"),
                F.col(c).alias("value"),
                F.col(s).alias("shap"),
            )
            for i, (n, c, s) in enumerate(zip(names, input_cols, shap_cols))
        ]
    )


def as_reason(e: Column) -> Column:
    return F.struct(
        e["feature"].alias("feature"),
        e["value"].alias("value"),
        e["shap"].alias("shap_impact"),
        attribution_direction(e["shap"]).alias("direction"),
        reason_text(e["feature"], e["value"], e["shap"]).alias("explanation"),
    )


def top_drivers(names: list[str], input_cols: list[str], shap_cols: list[str], top_n: Column) -> Column:
    """Strictly positive attributions, largest first, input order on ties, at most ``top_n``."""
    e = F.filter(attribution_entries(names, input_cols, shap_cols, True), lambda x: x["shap"] > 0)
    return F.transform(F.slice(F.array_sort(e), 1, top_n), as_reason)


def top_protective(names: list[str], input_cols: list[str], shap_cols: list[str], top_n: Column) -> Column:
    """Strictly negative attributions, most negative first, input order on ties, at most ``top_n``."""
    e = F.filter(attribution_entries(names, input_cols, shap_cols, False), lambda x: x["shap"] < 0)
    return F.transform(F.slice(F.array_sort(e), 1, top_n), as_reason)


def fallback_reasons(components: list[str], top_n: Column) -> Column:
    """Without an explainer: the components furthest from zero, impact 0.1 × |value|.

    A negative component value is read as raising risk.
    """
    entries = F.array(
        *[
            F.struct(
                (-F.abs(F.col(c))).alias("k"),
                F.lit(i).alias("pos"),
                F.lit(c).alias("feature"),
                F.col(c).alias("value"),
            )
            for i, c in enumerate(components)
        ]
    )
    picked = F.slice(F.array_sort(F.filter(entries, lambda x: x["value"].isNotNull())), 1, top_n)

    def to_reason(e: Column) -> Column:
        impact = F.abs(e["value"]) * 0.1
        up = e["value"] < 0
        return F.struct(
            e["feature"].alias("feature"),
            e["value"].alias("value"),
            impact.alias("shap_impact"),
            F.when(up, F.lit(FALLBACK_UP)).otherwise(F.lit(FALLBACK_DOWN)).alias("direction"),
            F.format_string(
                "Component %s is %s, far from typical (%s risk).",
                e["feature"],
                F.format_string("%.2f", F.round(e["value"], 2)),
                F.when(up, F.lit("raises")).otherwise(F.lit("lowers")),
            ).alias("explanation"),
        )

    return F.transform(picked, to_reason)


def pct1(x: Column) -> Column:
    """100 × x rounded half away from zero to one decimal."""
    return F.round(x * 100.0, 1)


def impact_list(reasons: Column, n: Column | int | None = None) -> Column:
    """'feature (+impact); …' with impacts to three decimals."""
    r = reasons if n is None else F.slice(reasons, 1, n if isinstance(n, Column) else F.lit(n))
    return F.array_join(
        F.transform(r, lambda x: F.format_string("%s (%s%.3f)", x["feature"], F.when(x["shap_impact"] >= 0, F.lit("+")).otherwise(F.lit("")), F.round(x["shap_impact"], 3))),
        "; ",
    )


def triage_narrative(tier: Column, p: Column, threshold: Column, dec: Column, reasons: Column) -> Column:
    """Analyst text: tier, probability against threshold, action, and at most three reasons."""
    action = F.when(dec == FLAG, F.lit(ACTIONS[FLAG])).when(dec == REVIEW, F.lit(ACTIONS[REVIEW])).otherwise(F.lit(ACTIONS[ALLOW]))
    cited = impact_list(reasons, NARRATIVE_REASONS)
    because = F.when(F.size(reasons) > 0, F.concat(F.lit("Reasons: "), cited, F.lit("."))).otherwise(F.lit("No specific reason stood out."))
    return F.format_string(
        "%s risk: fraud probability %s%% against a threshold of %s%%. Decision %s: the transaction is %s. %s",
        F.coalesce(tier, F.lit("UNKNOWN")),
        F.coalesce(F.format_string("%.1f", pct1(p)), F.lit("n/a")),
        F.format_string("%.1f", pct1(threshold)),
        dec,
        action,
        because,
    )


def explanation_narrative(p: Column, flagged: Column, drivers: Column, protective: Column) -> Column:
    """Three lines: flagged or cleared with the probability, the drivers, the top protective factor."""
    head = F.format_string(
        "%s: estimated fraud probability %s%%.",
        F.when(flagged, F.lit("FLAGGED")).otherwise(F.lit("CLEARED")),
        F.format_string("%.1f", pct1(p)),
    )
    drv = F.when(F.size(drivers) > 0, F.concat(F.lit("Main drivers: "), impact_list(drivers), F.lit("."))).otherwise(
        F.lit("Main drivers: none pushed the score up.")
    )
    prot = F.when(F.size(protective) > 0, F.format_string("Strongest protective factor: %s.", F.get(protective, F.lit(0))["feature"])).otherwise(
        F.lit("Strongest protective factor: none.")
    )
    return F.concat_ws("\n", head, drv, prot)
