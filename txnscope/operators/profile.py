"""Profiling aggregates over labelled transactions.

Per-class statistics have one row per class (the label domain is {0, 1}), so
joining them back to the rows is a broadcast of a proven-tiny table; a shuffle
join on a two-valued key would put all rows into two tasks.

Each operator is one or two aggregates; quantiles are exact and distributed
(see ``ordering.exact_quantiles``), and per-row arithmetic stays in the JVM.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation

from txnscope.operators.shipping import ship_by_value
from txnscope.operators.ordering import exact_quantiles, value_positions
from txnscope.schema import COMPONENTS, RAW_INPUTS

SEPARABILITY_FEATURES = [*COMPONENTS, "Amount"]

ship_by_value(__name__)


def long_form(df: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """(keys…, feature, value) rows, one per input cell."""
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    return df.select(*keys, cells.alias("_c")).select(*keys, "_c.feature", "_c.value")


def class_balance(df: DataFrame, label: str = "Class", both: bool = True) -> DataFrame:
    """Counts and shares of both classes; without rows of one class it fails, or gives a null ratio if not ``both``."""
    a = df.agg(F.count_if(F.col(label) == 0).alias("n_legit"), F.count_if(F.col(label) == 1).alias("n_fraud"))
    total = F.col("n_legit") + F.col("n_fraud")
    guard = F.when((F.col("n_legit") == 0) | (F.col("n_fraud") == 0), F.raise_error(F.lit("class_balance needs rows of both classes")))
    ratio = F.try_divide(F.col("n_legit").cast("double"), F.col("n_fraud"))
    return a.select(
        "n_legit",
        "n_fraud",
        (100.0 * F.col("n_legit") / total).alias("legit_pct"),
        (100.0 * F.col("n_fraud") / total).alias("fraud_pct"),
        (F.coalesce(guard.cast("double"), ratio) if both else ratio).alias("imbalance_ratio"),
    )


def describe_by_class(df: DataFrame, features: list[str] = ("Amount", "Time"), label: str = "Class") -> DataFrame:
    """n, mean, sample std, min, quartiles and max per (class, feature), rounded to 2 decimals."""
    lf = long_form(df, list(features), [label])
    keys = [label, "feature"]
    moments = lf.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(lf, keys, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    d = moments.join(qs, keys)
    def r(c):
        return F.round(F.col(c), 2).alias(c)

    return d.select(label, "feature", "n", r("mean"), r("std"), r("min"), r("q25"), r("q50"), r("q75"), r("max"))


def approx_describe_by_class(df: DataFrame, features: list[str] = ("Amount", "Time"), label: str = "Class", accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate quartiles (rank error at most n / accuracy) in one pass."""
    lf = long_form(df, list(features), [label])
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    a = lf.groupBy(label, "feature").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return a.select(label, "feature", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def hour_bucket(time_col: str = "Time", window_hours: int = 48):
    return F.pmod(F.floor(F.col(time_col) / 3600), F.lit(window_hours)).cast("int")


def hourly_fraud_rate(df: DataFrame, window_hours: int = 48, label: str = "Class") -> DataFrame:
    """Fraud rate per hour bucket of a repeating window; empty buckets are absent."""
    a = df.groupBy(hour_bucket("Time", window_hours).alias("bucket")).agg(
        F.count_if(F.col(label) == 1).alias("n_fraud"), F.count(F.lit(1)).alias("n_total")
    )
    return a.select("bucket", "n_fraud", "n_total", (100.0 * F.col("n_fraud") / F.col("n_total")).alias("fraud_rate"))


def peak_hour(hourly: DataFrame) -> DataFrame:
    """Bucket with the highest rate; the lowest bucket wins ties."""
    b = hourly.agg(F.max(F.struct(F.col("fraud_rate"), (-F.col("bucket")).alias("nb"))).alias("_b"))
    return b.select((-F.col("_b.nb")).cast("int").alias("bucket"), F.col("_b.fraud_rate").alias("fraud_rate"))


def separability(df: DataFrame, features: list[str] = SEPARABILITY_FEATURES, label: str = "Class") -> DataFrame:
    """|m1 − m0| / (sqrt((v1 + v0) / 2) + 1e-8) per feature, ranked descending (feature order on ties)."""
    aggs = []
    for f in features:
        for k in (0, 1):
            v = F.when(F.col(label) == k, F.col(f))
            aggs += [F.avg(v).alias(f"{f}__m{k}"), F.var_samp(v).alias(f"{f}__v{k}")]
    a = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).alias("pos"),
            (F.abs(F.col(f"{f}__m1") - F.col(f"{f}__m0")) / (F.sqrt((F.col(f"{f}__v1") + F.col(f"{f}__v0")) / 2) + F.lit(1e-8))).alias("separability"),
        )
        for i, f in enumerate(features)
    ]
    s = a.select(F.explode(F.array(*rows)).alias("_s")).select("_s.*")
    w = Window.orderBy(F.col("separability").desc_nulls_last(), "pos")
    return s.select("feature", "separability", F.row_number().over(w).alias("rank"), "pos")


def separability_above_median(sep: DataFrame) -> DataFrame:
    w = Window.partitionBy()
    med = F.median("separability").over(w)
    return sep.select("feature", "separability", med.alias("median_separability")).withColumn(
        "above_median", F.col("separability") > F.col("median_separability")
    )


def pearson(a: str, b: str):
    """Sample Pearson r; null when either side has zero variance."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def target_correlation(df: DataFrame, features: list[str] = RAW_INPUTS, label: str = "Class") -> DataFrame:
    lab = F.col(label).cast("double")
    d = df.select(*features, lab.alias("_y"))
    a = d.agg(*[pearson(f, "_y").alias(f) for f in features])
    rows = [F.struct(F.lit(f).alias("feature"), F.lit(i).alias("pos"), F.col(f).alias("r")) for i, f in enumerate(features)]
    return a.select(F.explode(F.array(*rows)).alias("_s")).select("_s.*")


def correlation_matrix(df: DataFrame, features: list[str] = COMPONENTS) -> DataFrame:
    """Strict lower triangle of the Pearson matrix, null where a column has zero variance.

    Spark ML's ``Correlation`` reduces the Gram matrix in one tree aggregate;
    the result is features × features, so building the pair table on the
    driver is bounded by the feature count, not the data.
    """
    vec = VectorAssembler(inputCols=list(features), outputCol="_v").transform(df.select(*features)).select("_v")
    m = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    rows = []
    for i in range(len(features)):
        for j in range(i):
            r = float(m[i, j])
            rows.append((features[i], features[j], None if math.isnan(r) else r))
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, r double")


def numpy_edges(lo, hi, bins: int):
    """Histogram edge i as numpy computes it: i × step + lo, the last pinned to hi."""

    def edge(i):
        return F.when(i == bins, hi).otherwise(i * ((hi - lo) / bins) + lo)

    return edge


def density_histogram(df: DataFrame, value, bins: int = 48, label: str = "Class") -> DataFrame:
    """Per-class equal-width histogram over each class's own range; every bin present.

    A bin holds [start, end), the last also its end; a class whose values are
    all equal spans value ± 0.5.
    """
    d = df.select(F.col(label), value.alias("x"))
    rng = d.groupBy(label).agg(F.min("x").alias("_min"), F.max("x").alias("_max"), F.count(F.lit(1)).alias("_n"))
    same = F.col("_min") == F.col("_max")
    rng = rng.select(
        label,
        "_n",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    )
    edge = numpy_edges(F.col("lo"), F.col("hi"), bins)
    j = d.join(F.broadcast(rng), label)
    raw = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))), F.lit(0)), F.lit(bins - 1))
    j = j.withColumn("_i", raw)
    j = j.withColumn("_i", F.when(F.col("x") < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    j = j.withColumn("_i", F.when((F.col("x") >= edge(F.col("_i") + 1)) & (F.col("_i") < bins - 1), F.col("_i") + 1).otherwise(F.col("_i")))
    counts = j.groupBy(label, (F.col("_i") + 1).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(label, "_n", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [label, "bin"], "left").fillna(0, ["n"])
    start, end = edge(F.col("bin") - 1), edge(F.col("bin"))
    return out.select(
        label,
        "bin",
        start.alias("bin_start"),
        end.alias("bin_end"),
        "n",
        (F.col("n") / (F.col("_n") * (end - start))).alias("density"),
    )


def ecdf(df: DataFrame, value: str = "Amount", label: str = "Class") -> DataFrame:
    """Per (class, distinct value): count, first/last 1-based positions and ECDF at both."""
    p = value_positions(df.select(label, value), [label], value)
    den = (F.col("n") - 1).cast("double")

    def frac(c):
        return F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col(c) / den)

    return p.select(
        label,
        value,
        "n_at_value",
        (F.col("first_pos") + 1).alias("first_position"),
        (F.col("last_pos") + 1).alias("last_position"),
        frac("first_pos").alias("ecdf_first"),
        frac("last_pos").alias("ecdf_last"),
    )


def kernel_density(df: DataFrame, feature: str = "V14", grid_points: int = 1000, label: str = "Class", clip=(0.005, 0.995)) -> DataFrame:
    """Per-class Gaussian KDE of a clipped feature on an even grid (Silverman-style bandwidth s·n^(−1/5)).

    Distinct values are weighted by their count; each partition adds its
    share to every grid point in Arrow batches and the partial sums are
    reduced by key, so no task sees a whole class.
    """
    lo_q, hi_q = exact_quantiles(df.select(feature), [], feature, {"lo_q": clip[0], "hi_q": clip[1]}).select("lo_q", "hi_q").first()
    clipped = df.select(label, F.least(F.greatest(F.col(feature), F.lit(lo_q)), F.lit(hi_q)).alias("x"))
    stats = clipped.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.stddev_samp("x").alias("s")
    )
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    weighted = clipped.groupBy(label, "x").agg(F.count(F.lit(1)).alias("w")).join(F.broadcast(stats.select(label, "lo", "hi", "h")), label)

    def partial(batches):
        for pdf in batches:
            out = []
            for cls, g in pdf.groupby(label, sort=False):
                lo, hi, h = float(g["lo"].iloc[0]), float(g["hi"].iloc[0]), float(g["h"].iloc[0])
                pad = (hi - lo) / 2
                grid = np.linspace(lo - pad, hi + pad, grid_points)
                x = g["x"].to_numpy()
                w = g["w"].to_numpy().astype(float)
                acc = np.zeros(grid_points)
                if h > 0:
                    for s in range(0, len(x), 512):
                        z = (grid[:, None] - x[None, s : s + 512]) / h
                        acc += np.exp(-0.5 * z * z) @ w[s : s + 512]
                out.append(pd.DataFrame({label: cls, "point": np.arange(grid_points, dtype=np.int32), "x": grid, "part": acc}))
            if out:
                yield pd.concat(out, ignore_index=True)

    schema = f"{label} int, point int, x double, part double"
    parts = weighted.mapInPandas(partial, schema)
    sums = parts.groupBy(label, "point").agg(F.max("x").alias("x"), F.sum("part").alias("_s"))
    out = sums.join(F.broadcast(stats.select(label, "n", "h")), label)
    return out.select(label, "point", "x", (F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def box_stats(df: DataFrame, value: str = "Amount", label: str = "Class") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count per class."""
    q = exact_quantiles(df.select(label, value), [label], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = df.select(label, value).join(F.broadcast(q.select(label, "q1", "q3", "iqr")), label)
    v = F.col(value)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy(label).agg(F.min(F.when(v >= lo_fence, v)).alias("whisker_low"), F.max(F.when(v <= hi_fence, v)).alias("whisker_high"))
    o = j.join(F.broadcast(w), label).groupBy(label).agg(F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).alias("n_outliers"))
    return q.join(w, label).join(o, label).select(label, "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers")


def winsorize(df: DataFrame, value: str = "Amount", q: float = 0.99, label: str = "Class", id_col: str = "txn_id") -> DataFrame:
    """Cap each value at its own class's q-quantile."""
    p = exact_quantiles(df.select(label, value), [label], value, {"_cap": q}).select(label, "_cap")
    return df.select(id_col, label, value).join(F.broadcast(p), label).select(id_col, label, value, F.least(F.col(value), F.col("_cap")).alias(f"{value.lower()}_capped"))
