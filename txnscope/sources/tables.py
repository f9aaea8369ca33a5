"""Reading the transaction, score-log and model tables.

``labelled_rows`` is the cleaned transaction table every analysis and model
starts from: read with the declared schema, exact re-deliveries collapsed,
rows with a bad label or a missing/NaN input set aside.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.schema import COMPONENTS, EXPECTED_COLUMNS, SCORE_LOG_SCHEMA, TXN_SCHEMA


class MissingColumnsError(ValueError):
    """A transaction file lacks required columns and is rejected as a whole."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_source(base: str, name: str) -> tuple[str, None]:
    """A table as a stream source, stored as one file or as a folder of files.

    Spark streams a single file only when a pattern names it; the pattern here fits the table alone.
    """
    return re.sub("t$", "[t]", table_path(base, name)), None


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw transactions with declared types; rejects files lacking required columns."""
    present = set(spark.read.parquet(path).columns)
    required = ["txn_id", *EXPECTED_COLUMNS]
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(TXN_SCHEMA).parquet(path)


def is_missing(c: Column) -> Column:
    """Null, or NaN for floating values."""
    return c.isNull() | F.isnan(c)


def invalid_reason(df: DataFrame) -> Column:
    """First failed check in the order label, time, amount, components; null when valid."""
    label = F.col("Class")
    bad_components = reduce(lambda a, b: a | b, [is_missing(F.col(c)) for c in COMPONENTS])
    return (
        F.when(label.isNull() | ~label.isin(0, 1), F.lit("label"))
        .when(is_missing(F.col("Time")), F.lit("time"))
        .when(is_missing(F.col("Amount")), F.lit("amount"))
        .when(bad_components, F.lit("components"))
    )


def is_present(c: Column) -> Column:
    """Neither null nor NaN, as two simple conjuncts the optimizer can push and propagate."""
    return c.isNotNull() & ~F.isnan(c)


def is_valid(df: DataFrame) -> Column:
    """Label in {0, 1} and every model input present, as one flat conjunction (never null)."""
    label_ok = F.col("Class").isNotNull() & F.col("Class").isin(0, 1)
    return reduce(lambda a, b: a & b, [label_ok, *[is_present(F.col(c)) for c in ["Time", "Amount", *COMPONENTS]]])


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per valid txn_id, and invalid rows with a reason.

    Copies share a txn_id and all values, so collapsing on the id is exact and
    independent of file order; double postings have their own id and stay.
    Because copies are equal, validity can be decided before the collapse:
    the test then runs at the scan, and the collapse shuffles only the
    columns a query goes on to use.  The clean side filters on a flat
    conjunction rather than on the reason column, since constraint
    propagation over a wide OR inside CASE grows with every projection above it.
    """
    clean = raw.where(is_valid(raw)).dropDuplicates(["txn_id"])
    bad = raw.where(~is_valid(raw)).dropDuplicates(["txn_id"])
    quarantine = bad.withColumn("reason", invalid_reason(bad))
    return clean, quarantine


def labelled_rows(spark: SparkSession, base: str) -> DataFrame:
    """Valid labelled transactions of ``card_txns`` under ``base``."""
    clean, _ = ingest(read_transactions(spark, table_path(base, "card_txns")))
    return clean


def read_score_log(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(SCORE_LOG_SCHEMA).parquet(table_path(base, "score_log"))


def evaluation_pairs(score_log: DataFrame, labelled: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(model_name, txn_id, label, score, *extra): each model's latest score of a labelled row.

    The latest entry per (txn_id, model_name) wins, ties to the larger log_id;
    it is dropped when its score is null or NaN.  The log is reduced to its
    latest entries before the join: the partial aggregate collapses repeated
    entries of a hot pair inside the map tasks, so neither the shuffle nor the
    join sees them.  ``extra`` columns come from the labelled rows.
    """
    labels = labelled.select("txn_id", F.col("Class").alias("label"), *extra)
    latest = score_log.groupBy("model_name", "txn_id").agg(F.max(F.struct("scored_at", "log_id", "score")).alias("_last"))
    return (
        latest.where(~is_missing(F.col("_last.score")))
        .join(labels, "txn_id")
        .select("model_name", "txn_id", "label", F.col("_last.score").alias("score"), *extra)
    )


def pairs_for(spark: SparkSession, base: str) -> DataFrame:
    return evaluation_pairs(read_score_log(spark, base), labelled_rows(spark, base))


def logged_models(spark: SparkSession, base: str) -> DataFrame:
    """Every model name in the score log, so models without usable pairs still get a row."""
    return read_score_log(spark, base).select("model_name").distinct()


def present_sql(c: str) -> str:
    """DuckDB test that a double is neither null nor NaN (finite or infinite; robust to NaN statistics)."""
    return f"({c} IS NOT NULL AND (isfinite({c}) OR isinf({c})))"


# Reference SQL (DuckDB) for the cleaned labelled rows, as a CTE over the view card_txns.
LABELLED_ROWS_SQL = (
    "labelled AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id) AS _rn FROM card_txns) t "
    "WHERE _rn = 1 AND Class IN (0, 1) AND "
    + " AND ".join(present_sql(c) for c in ["Time", "Amount", *COMPONENTS])
    + ")"
)

# Reference SQL (DuckDB) for the evaluation pairs, as a CTE that needs LABELLED_ROWS_SQL.
EVALUATION_PAIRS_SQL = (
    "pairs AS (SELECT model_name, txn_id, label, score FROM ("
    "SELECT s.model_name, s.txn_id, l.Class AS label, s.score, "
    "row_number() OVER (PARTITION BY s.model_name, s.txn_id ORDER BY s.scored_at DESC, s.log_id DESC) AS rn "
    "FROM score_log s JOIN labelled l ON s.txn_id = l.txn_id) x "
    "WHERE rn = 1 AND " + present_sql("score") + ")"
)


def with_ctes(*ctes: str, final: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + final
