"""Streams of requests that carry the time of the payment: counts per closed hour, and runs of payments on one card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.functions import reasons as R
from txnscope.operators import trees as TR
from txnscope.schema import TIMED_REQUEST_SCHEMA
from txnscope.sources import requests as RQ
from txnscope.streaming.scoring import run_to_completion

#: An hour closes, and its counts are published, this long after its start.
OPEN_FOR = "3 hours"
#: Payments of a run follow each other within this time, and a run has at least so many.
RUN_GAP = "10 minutes"
RUN_LENGTH = 5


def read_timed_requests(spark: SparkSession, source: tuple[str, str | None], max_files: int | None = None) -> DataFrame:
    """Stream the parquet files of a folder; ``source`` is (folder, optional file-name glob)."""
    reader = spark.readStream.schema(TIMED_REQUEST_SCHEMA)
    if source[1]:
        reader = reader.option("pathGlobFilter", source[1])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source[0])


def decided(model: TR.ScoringModel, requests: DataFrame) -> DataFrame:
    """Valid requests with their decision, the start of their hour and ``paid_at``, which no wrong clock can put ahead."""
    paid_at = F.least("happened_at", "received_at").alias("paid_at")
    kept = ["request_id", "card_id", "merchant_id", "paid_at", "received_at"]
    valid, _ = RQ.conform(requests.select("*", paid_at), kept)
    kept.append("charged")
    scores = TR.score(model, valid.withColumn("charged", F.coalesce("Amount", F.lit(0.0))), kept)
    decision = R.decision(F.col("fraud_probability"), F.lit(model.threshold), F.lit(model.resolved_review_threshold))
    return scores.select(*kept, decision.alias("decision"), F.date_trunc("hour", "paid_at").alias("hour_start"))


def _in_time() -> Column:
    return F.col("received_at") < F.col("hour_start") + F.expr(f"INTERVAL {OPEN_FOR}")


def _counts() -> list[Column]:
    return [F.count_if(F.col("decision") == d).alias(n) for d, n in ((R.FLAG, "n_flagged"), (R.REVIEW, "n_review"), (R.ALLOW, "n_allowed"))]


def publish_hours(spark: SparkSession, model: TR.ScoringModel, source: tuple[str, str | None], folder: str, max_files: int | None = None) -> None:
    """Append each hour's decision counts once, when the hour closes, and keep late requests apart.

    Files must arrive in the order of ``received_at``.  A payment is never later than its arrival, so no hour
    closes while requests in time for it can still come.  State, ids of re-sent requests included, goes when
    the hour closes.
    """
    requests = decided(model, read_timed_requests(spark, source, max_files))
    in_time = requests.where(_in_time()).withWatermark("hour_start", OPEN_FOR).dropDuplicates(["request_id", "hour_start"])
    run_to_completion(in_time.groupBy("hour_start").agg(*_counts()), f"{folder}/hours", f"{folder}/_checkpoints/hours")
    late = requests.where(~_in_time()).select("request_id", "hour_start")
    run_to_completion(late, f"{folder}/late", f"{folder}/_checkpoints/late")


def hours_so_far(spark: SparkSession, model: TR.ScoringModel, requests: DataFrame, folder: str) -> DataFrame:
    """Published hours, those still open counted from ``requests`` (only what came since they began), and late requests."""
    published = spark.read.schema("hour_start timestamp, n_flagged long, n_review long, n_allowed long").parquet(f"{folder}/hours")
    last = published.agg(F.max("hour_start")).first()[0]
    if last is not None:
        begin = F.lit(last) + F.expr("INTERVAL 1 hour")
        requests = requests.where((F.col("received_at") >= begin) & (F.col("happened_at") >= begin))
    still_open = decided(model, requests.dropDuplicates(["request_id"])).where(_in_time()).groupBy("hour_start").agg(*_counts())
    late = spark.read.schema("request_id long, hour_start timestamp").parquet(f"{folder}/late").distinct()
    late = late.groupBy("hour_start").agg(F.count("*").alias("n_late"))
    counts = ["n_flagged", "n_review", "n_allowed", "n_late"]
    return published.union(still_open).join(late, "hour_start", "full").select("hour_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def store_decided(spark: SparkSession, model: TR.ScoringModel, source: tuple[str, str | None], folder: str, max_files: int | None = None) -> str:
    """Append every decided request to a table; re-sent ones too, so the stream keeps no ids."""
    run_to_completion(decided(model, read_timed_requests(spark, source, max_files)), f"{folder}/decided", f"{folder}/_checkpoints/decided")
    return f"{folder}/decided"


def card_runs(requests: DataFrame) -> DataFrame:
    """Runs of at least RUN_LENGTH payments on one card, each within RUN_GAP of the one before.

    Payments are first joined within each card and hour, so that no task sorts all payments of a busy card.
    Only pieces that reach into the first or last minutes of an hour can go on in another one, and they alone
    are then put in order per card.
    """
    gap = F.expr(f"INTERVAL {RUN_GAP}")
    hour = ["card_id", "hour_start"]
    rows = requests.dropDuplicates([*hour, "request_id"])
    in_hour = Window.partitionBy(*hour).orderBy("paid_at", "request_id")
    begins = F.coalesce(F.col("paid_at") > F.lag("paid_at").over(in_hour) + gap, F.lit(True))
    rows = rows.withColumn("begins", begins).withColumn("piece", F.sum(F.col("begins").cast("int")).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))

    sums = [F.count("*").alias("n"), F.sum("charged").alias("charged"), F.count_if(F.col("decision") == R.FLAG).alias("flagged")]
    piece = [*hour, "piece"]
    by_merchant = rows.groupBy(*piece, "merchant_id").agg(F.min("paid_at").alias("first_at"), F.max("paid_at").alias("last_at"), *sums)
    pieces = by_merchant.groupBy(*piece).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))

    at_edge = (F.col("first_at") <= F.col("hour_start") + gap) | (F.col("last_at") + gap >= F.col("hour_start") + F.expr("INTERVAL 1 hour"))
    on_card = Window.partitionBy("card_id").orderBy("first_at")
    edges = pieces.where(at_edge).withColumn("goes_on", F.col("first_at") <= F.lag("last_at").over(on_card) + gap)
    run = F.last(F.when(~F.coalesce("goes_on", F.lit(False)), F.col("first_at")), ignorenulls=True)
    edges = edges.select(*piece, run.over(on_card.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    joined = pieces.join(edges, piece, "left").select(*piece, F.coalesce("run", "first_at").alias("run"))

    per_merchant = by_merchant.join(joined, piece).groupBy("card_id", "run", "merchant_id").agg(
        F.max("last_at").alias("last_at"), F.sum("n").alias("n"), F.sum("charged").alias("charged"), F.sum("flagged").alias("flagged")
    )
    runs = per_merchant.groupBy("card_id", F.col("run").alias("first_at")).agg(
        F.max("last_at").alias("last_at"),
        F.sum("n").alias("n_requests"),
        F.count("*").alias("n_merchants"),
        F.sum("charged").alias("total_amount"),
        F.sum("flagged").alias("n_flagged"),
    )
    return runs.where(F.col("n_requests") >= RUN_LENGTH)
