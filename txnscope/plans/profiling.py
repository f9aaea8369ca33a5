"""Profiling queries over the labelled transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.functions.features import hour_of_day
from txnscope.operators import profile as P
from txnscope.schema import COMPONENTS, RAW_INPUTS
from txnscope.sources.tables import LABELLED_ROWS_SQL, labelled_rows, with_ctes


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return P.class_balance(labelled_rows(spark, base))


# Reference SQL (DuckDB): class counts, shares and imbalance ratio of the labelled rows.
CLASS_BALANCE_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    "counts AS (SELECT count(*) FILTER (WHERE Class = 0) AS n_legit, count(*) FILTER (WHERE Class = 1) AS n_fraud FROM labelled)",
    final="SELECT n_legit, n_fraud, 100.0::DOUBLE * n_legit / (n_legit + n_fraud) AS legit_pct, "
    "100.0::DOUBLE * n_fraud / (n_legit + n_fraud) AS fraud_pct, n_legit::DOUBLE / n_fraud AS imbalance_ratio FROM counts",
)


def describe_by_class(spark: SparkSession, base: str) -> DataFrame:
    return P.describe_by_class(labelled_rows(spark, base))


def approx_describe_by_class(spark: SparkSession, base: str) -> DataFrame:
    return P.approx_describe_by_class(labelled_rows(spark, base))


def hourly_fraud_rate(spark: SparkSession, base: str) -> DataFrame:
    return P.hourly_fraud_rate(labelled_rows(spark, base))


def peak_fraud_hour(spark: SparkSession, base: str) -> DataFrame:
    return P.peak_hour(P.hourly_fraud_rate(labelled_rows(spark, base)))


# Reference SQL (DuckDB): fraud rate per hour bucket of a repeating 48-hour window, and its peak.
HOURLY_RATES_SQL = (
    "hourly AS (SELECT CAST(((CAST(floor(Time / 3600) AS BIGINT) % 48) + 48) % 48 AS INTEGER) AS bucket, "
    "count(*) FILTER (WHERE Class = 1) AS n_fraud, count(*) AS n_total FROM labelled GROUP BY 1)"
)
HOURLY_FRAUD_RATE_SQL = with_ctes(
    LABELLED_ROWS_SQL, HOURLY_RATES_SQL, final="SELECT bucket, n_fraud, n_total, 100.0::DOUBLE * n_fraud / n_total AS fraud_rate FROM hourly"
)
PEAK_FRAUD_HOUR_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    HOURLY_RATES_SQL,
    final="SELECT bucket, 100.0::DOUBLE * n_fraud / n_total AS fraud_rate FROM hourly ORDER BY fraud_rate DESC, bucket LIMIT 1",
)


def feature_separability(spark: SparkSession, base: str) -> DataFrame:
    return P.separability(labelled_rows(spark, base)).drop("pos")


def separability_above_median(spark: SparkSession, base: str) -> DataFrame:
    return P.separability_above_median(P.separability(labelled_rows(spark, base)))


def target_correlation(spark: SparkSession, base: str) -> DataFrame:
    return P.target_correlation(labelled_rows(spark, base)).drop("pos")


def component_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return P.correlation_matrix(labelled_rows(spark, base))


def time_density_histogram(spark: SparkSession, base: str) -> DataFrame:
    return P.density_histogram(labelled_rows(spark, base), F.col("Time") / 3600.0, bins=48)


def amount_ecdf(spark: SparkSession, base: str) -> DataFrame:
    return P.ecdf(labelled_rows(spark, base), "Amount")


def kernel_density(spark: SparkSession, base: str) -> DataFrame:
    return P.kernel_density(labelled_rows(spark, base), "V14", 1000)


def amount_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return P.box_stats(labelled_rows(spark, base), "Amount")


def winsorize_amount(spark: SparkSession, base: str) -> DataFrame:
    return P.winsorize(labelled_rows(spark, base), "Amount", 0.99)


def top_features_from(sep: DataFrame, corr: DataFrame, k: int = 5) -> DataFrame:
    """Top-k separating features and the k most negative / most positive label correlations."""
    order = {f: i for i, f in enumerate(RAW_INPUTS)}
    pos = F.array_position(F.array(*[F.lit(f) for f in order]), F.col("feature"))
    s = sep.select(F.lit("top_separability").alias("list_name"), "feature", F.col("separability").alias("value"), pos.alias("_p"))
    c = corr.where(F.col("r").isNotNull()).select("feature", F.col("r").alias("value"), pos.alias("_p"))
    lists = [
        (s, F.col("value").desc()),
        (c.withColumn("list_name", F.lit("lowest_correlation")), F.col("value").asc()),
        (c.withColumn("list_name", F.lit("highest_correlation")), F.col("value").desc()),
    ]
    out = None
    for d, o in lists:
        ranked = d.select("list_name", "feature", "value", F.row_number().over(Window.partitionBy("list_name").orderBy(o, "_p")).alias("rank"))
        ranked = ranked.where(F.col("rank") <= k)
        out = ranked if out is None else out.unionByName(ranked)
    return out.select("list_name", F.col("rank").cast("int").alias("rank"), "feature", "value")


def top_features(spark: SparkSession, base: str) -> DataFrame:
    rows = labelled_rows(spark, base)
    return top_features_from(P.separability(rows), P.target_correlation(rows))


def first_rows(spark: SparkSession, base: str, n: int = 25) -> DataFrame:
    """The n smallest txn_id, and the smallest txn_id of each class (bounded top-k, no global sort)."""
    rows = labelled_rows(spark, base)
    first = rows.select("txn_id", "Class", "Amount").orderBy("txn_id").limit(n).select(F.lit("first").alias("kind"), "txn_id", "Class", "Amount")
    per_class = rows.groupBy("Class").agg(F.min(F.struct("txn_id", "Amount")).alias("_m"))
    per_class = per_class.select(F.lit("class_first").alias("kind"), F.col("_m.txn_id").alias("txn_id"), "Class", F.col("_m.Amount").alias("Amount"))
    return first.unionByName(per_class)


def class_slice(spark: SparkSession, base: str, label_value: int = 1) -> DataFrame:
    rows = labelled_rows(spark, base)
    return rows.where(F.col("Class") == label_value).select("txn_id", *RAW_INPUTS)


def hour_of_day_query(spark: SparkSession, base: str) -> DataFrame:
    return labelled_rows(spark, base).select("txn_id", hour_of_day(F.col("Time")).alias("hour_of_day"))


# Reference SQL (DuckDB): fractional hour of day of every labelled row (non-negative modulo).
HOUR_OF_DAY_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    final="SELECT txn_id, CASE WHEN Time % 86400 < 0 THEN Time % 86400 + 86400 ELSE Time % 86400 END / 3600 AS hour_of_day FROM labelled",
)

# Reference SQL (DuckDB): amounts capped at their own class's interpolated 0.99 quantile.
WINSORIZE_AMOUNT_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    "caps AS (SELECT Class, quantile_cont(Amount, 0.99) AS cap FROM labelled GROUP BY Class)",
    final="SELECT txn_id, Class, Amount, least(Amount, cap) AS amount_capped FROM labelled JOIN caps USING (Class)",
)

# Reference SQL (DuckDB): Pearson r of every raw input with the label.
TARGET_CORRELATION_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    final=" UNION ALL ".join(f"SELECT '{c}' AS feature, corr({c}, Class::DOUBLE) AS r FROM labelled" for c in RAW_INPUTS),
)

# Reference SQL (DuckDB): class-mean separation in pooled sample deviations, ranked, and its median.
_SEPARABILITY_SQL = (
    "sep AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {i} AS pos, abs(avg({c}) FILTER (WHERE Class = 1) - avg({c}) FILTER (WHERE Class = 0)) / "
        f"(sqrt((var_samp({c}) FILTER (WHERE Class = 1) + var_samp({c}) FILTER (WHERE Class = 0)) / 2) + 1e-8) AS separability FROM labelled"
        for i, c in enumerate([*COMPONENTS, "Amount"])
    )
    + ")"
)
FEATURE_SEPARABILITY_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    _SEPARABILITY_SQL,
    final="SELECT feature, separability, CAST(row_number() OVER (ORDER BY separability DESC NULLS LAST, pos) AS INTEGER) AS rank FROM sep",
)
SEPARABILITY_ABOVE_MEDIAN_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    _SEPARABILITY_SQL,
    final="SELECT feature, separability, median(separability) OVER () AS median_separability, "
    "separability > median(separability) OVER () AS above_median FROM sep",
)

# Reference SQL (DuckDB): per-class description of Amount and Time, rounded to 2 decimals.
DESCRIBE_BY_CLASS_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    "lf AS (SELECT Class, 'Amount' AS feature, Amount AS value FROM labelled UNION ALL SELECT Class, 'Time', Time FROM labelled)",
    final="SELECT Class, feature, count(*) AS n, round(avg(value), 2) AS mean, round(stddev_samp(value), 2) AS std, round(min(value), 2) AS min, "
    "round(quantile_cont(value, 0.25), 2) AS q25, round(quantile_cont(value, 0.5), 2) AS q50, round(quantile_cont(value, 0.75), 2) AS q75, "
    "round(max(value), 2) AS max FROM lf GROUP BY Class, feature",
)

# Reference SQL (DuckDB): quartiles, whiskers and outliers of Amount per class.
AMOUNT_BOX_STATS_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    "q AS (SELECT Class, quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.5) AS median, quantile_cont(Amount, 0.75) AS q3 "
    "FROM labelled GROUP BY Class)",
    "w AS (SELECT Class, min(Amount) FILTER (WHERE Amount >= q1 - 1.5 * (q3 - q1)) AS whisker_low, "
    "max(Amount) FILTER (WHERE Amount <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM labelled JOIN q USING (Class) GROUP BY Class)",
    final="SELECT Class, q1, median, q3, q3 - q1 AS iqr, whisker_low, whisker_high, "
    "count(*) FILTER (WHERE Amount < whisker_low OR Amount > whisker_high) AS n_outliers "
    "FROM labelled JOIN q USING (Class) JOIN w USING (Class) GROUP BY Class, q1, median, q3, whisker_low, whisker_high",
)

# Reference SQL (DuckDB): ECDF of Amount per class at every distinct amount.
AMOUNT_ECDF_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    "c AS (SELECT Class, Amount, count(*) AS n_at_value FROM labelled GROUP BY Class, Amount)",
    "r AS (SELECT *, CAST(sum(n_at_value) OVER (PARTITION BY Class ORDER BY Amount) AS BIGINT) AS cum, "
    "CAST(sum(n_at_value) OVER (PARTITION BY Class) AS BIGINT) AS n FROM c)",
    final="SELECT Class, Amount, n_at_value, cum - n_at_value + 1 AS first_position, cum AS last_position, "
    "CASE WHEN n = 1 THEN 0.0 ELSE (cum - n_at_value) / (n - 1) END AS ecdf_first, "
    "CASE WHEN n = 1 THEN 0.0 ELSE (cum - 1) / (n - 1) END AS ecdf_last FROM r",
)

# Reference SQL (DuckDB): the fraud rows' raw inputs without the label.
CLASS_SLICE_SQL = with_ctes(LABELLED_ROWS_SQL, final="SELECT txn_id, " + ", ".join(RAW_INPUTS) + " FROM labelled WHERE Class = 1")

# Reference SQL (DuckDB): the 25 smallest ids, and the smallest id of each class.
FIRST_ROWS_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    final="SELECT * FROM (SELECT 'first' AS kind, txn_id, Class, Amount FROM labelled ORDER BY txn_id LIMIT 25) "
    "UNION ALL SELECT 'class_first', min(txn_id), Class, arg_min(Amount, txn_id) FROM labelled GROUP BY Class",
)

# Reference SQL (DuckDB): Pearson r of every unordered pair of components, later component first.
COMPONENT_CORRELATION_MATRIX_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    final=" UNION ALL ".join(
        f"SELECT '{COMPONENTS[a]}' AS feature_a, '{COMPONENTS[b]}' AS feature_b, corr({COMPONENTS[a]}, {COMPONENTS[b]}) AS r FROM labelled"
        for a in range(len(COMPONENTS))
        for b in range(a)
    ),
)

# Reference SQL (DuckDB): 48 equal-width bins of hours per class over the class's own range,
# edge k = k × ((hi − lo) / 48) + lo with the last pinned to hi; a value belongs to the bin whose
# start it reaches, the last bin also holding its end.
TIME_DENSITY_HISTOGRAM_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    "r AS (SELECT Class, min(Time / 3600) AS lo0, max(Time / 3600) AS hi0, count(*) AS n FROM labelled GROUP BY Class)",
    "rr AS (SELECT Class, n, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r)",
    "e AS (SELECT Class, k, CASE WHEN k = 48 THEN hi ELSE k * ((hi - lo) / 48) + lo END AS edge FROM rr, range(49) t(k))",
    "b AS (SELECT l.Class, 1 + (SELECT count(*) FROM e WHERE e.Class = l.Class AND e.k BETWEEN 1 AND 47 AND e.edge <= l.Time / 3600) AS bin "
    "FROM labelled l)",
    "counts AS (SELECT Class, bin, count(*) AS n FROM b GROUP BY Class, bin)",
    final="SELECT rr.Class, CAST(g.bin AS INTEGER) AS bin, s.edge AS bin_start, t.edge AS bin_end, coalesce(c.n, 0) AS n, "
    "coalesce(c.n, 0) / (rr.n * (t.edge - s.edge)) AS density FROM rr CROSS JOIN range(1, 49) g(bin) "
    "JOIN e s ON s.Class = rr.Class AND s.k = g.bin - 1 JOIN e t ON t.Class = rr.Class AND t.k = g.bin "
    "LEFT JOIN counts c ON c.Class = rr.Class AND c.bin = g.bin",
)

# Reference SQL (DuckDB): Gaussian kernel density of V14 per class, clipped to its 0.5%–99.5% quantiles,
# bandwidth s × n^(−1/5), on 1,000 even points from lo − pad to hi + pad (pad = half the range).
KERNEL_DENSITY_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    "q AS (SELECT quantile_cont(V14, 0.005) AS lo_q, quantile_cont(V14, 0.995) AS hi_q FROM labelled)",
    "x AS (SELECT Class, least(greatest(V14, lo_q), hi_q) AS x FROM labelled, q)",
    "st AS (SELECT Class, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM x GROUP BY Class)",
    "grid AS (SELECT Class, CAST(i AS INTEGER) AS point, CASE WHEN i = 999 THEN hi + (hi - lo) / 2 "
    "ELSE i * (((hi + (hi - lo) / 2) - (lo - (hi - lo) / 2)) / 999) + (lo - (hi - lo) / 2) END AS gx, n, h FROM st, range(1000) t(i))",
    final="SELECT g.Class, g.point, g.gx AS x, sum(exp(-0.5 * ((g.gx - x.x) / g.h) * ((g.gx - x.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density "
    "FROM grid g JOIN x USING (Class) GROUP BY g.Class, g.point, g.gx, g.n, g.h",
)

# Reference SQL (DuckDB): five most separating features and the five lowest and highest label correlations.
TOP_FEATURES_SQL = with_ctes(
    LABELLED_ROWS_SQL,
    _SEPARABILITY_SQL,
    "corrs AS (" + " UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS pos, corr({c}, Class::DOUBLE) AS r FROM labelled" for i, c in enumerate(RAW_INPUTS)) + ")",
    final="SELECT * FROM (SELECT 'top_separability' AS list_name, CAST(row_number() OVER (ORDER BY separability DESC, pos) AS INTEGER) AS rank, "
    "feature, separability AS value FROM sep) WHERE rank <= 5 "
    "UNION ALL SELECT * FROM (SELECT 'lowest_correlation', CAST(row_number() OVER (ORDER BY r, pos) AS INTEGER) AS rank, feature, r "
    "FROM corrs WHERE r IS NOT NULL) WHERE rank <= 5 "
    "UNION ALL SELECT * FROM (SELECT 'highest_correlation', CAST(row_number() OVER (ORDER BY r DESC, pos) AS INTEGER) AS rank, feature, r "
    "FROM corrs WHERE r IS NOT NULL) WHERE rank <= 5",
)
