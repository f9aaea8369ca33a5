"""Streaming queries over the scoring requests, and the batch conform step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators import trees as TR
from txnscope.plans.scoring import boosted_scores_sql
from txnscope.schema import RAW_INPUTS, REQUEST_SCHEMA, TIMED_REQUEST_SCHEMA
from txnscope.sources import requests as RQ
from txnscope.sources.storage import run_dir
from txnscope.sources.tables import stream_source, table_path
from txnscope.streaming import scoring as ST
from txnscope.streaming import timed

CHAMPION = "gbt_depth4"


def conform_requests(spark: SparkSession, base: str) -> DataFrame:
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(table_path(base, "score_requests"))
    valid, _ = RQ.conform(requests.dropDuplicates(["request_id"]), ["request_id"])
    return valid


def score_stream(spark: SparkSession, base: str) -> DataFrame:
    """Drain the request stream into the prediction sink, restart once from the checkpoint
    (which must add nothing), and return the sink's rows."""
    m = TR.load_model(spark, base, CHAMPION)
    folder = run_dir(spark, "score_stream")
    sink = ST.score_stream(spark, m, stream_source(base, "score_requests"), folder)
    ST.score_stream(spark, m, stream_source(base, "score_requests"), folder)
    return spark.read.parquet(sink)


def triage_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    m = TR.load_model(spark, base, CHAMPION)
    folder = run_dir(spark, "triage_counts_stream")
    target = ST.decision_counts_stream(spark, m, stream_source(base, "score_requests"), folder)
    ST.decision_counts_stream(spark, m, stream_source(base, "score_requests"), folder)
    return ST.latest_counts(spark, target)


def hourly_decisions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Decisions per hour of the transaction; the second run restarts from the checkpoint and must add nothing."""
    m = TR.load_model(spark, base, CHAMPION)
    folder = run_dir(spark, "hourly_decisions_stream")
    ST.hourly_decisions_stream(spark, m, stream_source(base, "score_requests"), folder)
    return ST.latest_counts(spark, ST.hourly_decisions_stream(spark, m, stream_source(base, "score_requests"), folder))


def decision_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    """Decisions per hour of payment, published once when the hour closes, and late requests apart.

    The second run restarts from the checkpoint and must add nothing.
    """
    m = TR.load_model(spark, base, CHAMPION)
    folder, source = run_dir(spark, "decision_windows_stream"), stream_source(base, "timed_requests")
    timed.publish_hours(spark, m, source, folder)
    timed.publish_hours(spark, m, source, folder)
    requests = spark.read.schema(TIMED_REQUEST_SCHEMA).parquet(table_path(base, "timed_requests"))
    return timed.hours_so_far(spark, m, requests, folder)


def card_runs_stream(spark: SparkSession, base: str) -> DataFrame:
    """Runs of quick payments on one card, as made to test a stolen one; the second run restarts and must add nothing."""
    m = TR.load_model(spark, base, CHAMPION)
    folder, source = run_dir(spark, "card_runs_stream"), stream_source(base, "timed_requests")
    timed.store_decided(spark, m, source, folder)
    return timed.card_runs(spark.read.parquet(timed.store_decided(spark, m, source, folder)))


def _field_sql(c: str) -> str:
    kind = f"json_type(payload, '$.\"{c}\"')"
    return (
        f"CASE WHEN {kind} IS NULL THEN 0.0 WHEN {kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN CAST(json_extract(payload, '$.\"{c}\"') AS DOUBLE) ELSE NULL END AS {c}"
    )


# Reference SQL (DuckDB): one row per request whose payload is a JSON object, raw fields by exact key:
# numbers as doubles, absent keys as 0.0, anything else null.
CONFORM_REQUESTS_SQL = (
    "SELECT request_id, " + ", ".join(_field_sql(c) for c in RAW_INPUTS) + " FROM (SELECT DISTINCT ON (request_id) request_id, payload "
    "FROM score_requests) WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'"
)

# Reference SQL (DuckDB): decision counts over the distinct valid requests scored by the champion,
# a request's threshold override replacing only the flag threshold.
_REQUESTS_SQL = (
    "req AS (SELECT request_id, threshold_override, " + ", ".join(_field_sql(c) for c in RAW_INPUTS) + " FROM "
    "(SELECT DISTINCT ON (request_id) request_id, payload, threshold_override FROM score_requests) "
    "WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')"
)
TRIAGE_COUNTS_STREAM_SQL = boosted_scores_sql(
    "SELECT decision, count(*) AS n FROM (SELECT CASE WHEN p >= t THEN 'FLAG_FRAUD' WHEN p >= r THEN 'MANUAL_REVIEW' ELSE 'ALLOW' END AS decision "
    "FROM (SELECT 1.0 / (1.0 + exp(-s.margin)) AS p, coalesce(q.threshold_override, g.threshold) AS t, "
    "coalesce(CASE WHEN isnan(g.review_threshold) THEN NULL ELSE g.review_threshold END, greatest(0.20, g.threshold / 2)) AS r "
    f"FROM scored s JOIN req q ON q.request_id = s.txn_id JOIN g USING (model_name) WHERE s.model_name = '{CHAMPION}')) GROUP BY decision",
    source="src AS (SELECT 0 AS sid, request_id AS txn_id, " + ", ".join(RAW_INPUTS) + " FROM req)",
    extra=(_REQUESTS_SQL,),
)

# Reference SQL (DuckDB): the same decisions by elapsed hour of the transaction.
HOURLY_DECISIONS_STREAM_SQL = boosted_scores_sql(
    "SELECT CAST(floor(Time / 3600) AS BIGINT) AS hour, decision, count(*) AS n FROM (SELECT Time, CASE WHEN p >= t THEN 'FLAG_FRAUD' WHEN p >= r THEN 'MANUAL_REVIEW' ELSE 'ALLOW' END AS decision "
    "FROM (SELECT q.Time, 1.0 / (1.0 + exp(-s.margin)) AS p, coalesce(q.threshold_override, g.threshold) AS t, "
    "coalesce(CASE WHEN isnan(g.review_threshold) THEN NULL ELSE g.review_threshold END, greatest(0.20, g.threshold / 2)) AS r "
    f"FROM scored s JOIN req q ON q.request_id = s.txn_id JOIN g USING (model_name) WHERE s.model_name = '{CHAMPION}')) GROUP BY ALL",
    source="src AS (SELECT 0 AS sid, request_id AS txn_id, " + ", ".join(RAW_INPUTS) + " FROM req)",
    extra=(_REQUESTS_SQL,),
)
