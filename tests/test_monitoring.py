"""Calibration, drift, fallback triage and timed request streams, against recounts row by row."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F
from txnscope.operators import trees as TR
from txnscope.operators.calibration import isotonic_rates
from txnscope.operators.drift import distribution_distance
from txnscope.operators.ordering import range_bounds, spread, with_bucket
from txnscope.plans import streams, triage
from txnscope.schema import TIMED_REQUEST_SCHEMA
from txnscope.sources.tables import  table_path
from txnscope.streaming import timed


def pooled(rows: list[tuple[float, int]]) -> dict[float, float]:
    """Isotonic rates by merging neighbours that are out of order."""
    blocks: list[list] = []
    for s in sorted({s for s, _ in rows}):
        labels = [y for t, y in rows if t == s]
        blocks.append([[s], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            scores, events, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + events, blocks[-1][2] + n]
    return {s: e / n for scores, e, n in blocks for s in scores}


def test_rates_equal_pooling_of_neighbours(spark):
    rng = random.Random(5)
    rows = [("a", round(s, 2), int(rng.random() < s)) for s in (rng.random() for _ in range(3000))] + [("b", s / 10, 0) for s in range(9)] + [("c", 0.5, 1)]
    pairs = spark.createDataFrame(rows, "m string, score double, label int")
    got = isotonic_rates(pairs, "m", rows_per_bucket=10).collect()
    assert len(got) == len({r[:2] for r in rows})
    want = {m: pooled([r[1:] for r in rows if r[0] == m]) for m in "abc"}
    assert all(r["calibrated"] == pytest.approx(want[r["m"]][r["score"]]) for r in got)
    assert isotonic_rates(pairs.limit(0), "m").count() == 0


def test_drift_of_equal_disjoint_and_missing_values(spark):
    left = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 2.0, 2.0)], "a double, b double, c double")
    right = spark.createDataFrame([(1.0, 5.0, None), (2.0, 7.0, None)], "a double, b double, c double")
    got = {r["field"]: tuple(r)[1:] for r in distribution_distance(left, right, ["a", "b", "c"]).collect()}
    assert got == {"a": (2, 2, 0, 0.0, 1.5, 1.5), "b": (2, 2, 0, 1.0, 1.5, 6.0), "c": (2, 0, 2, None, None, None)}


def decided_requests(spark, base: str, requests) -> pd.DataFrame:
    model = TR.load_model(spark, base, "gbt_depth4")
    return timed.decided(model, requests.dropDuplicates(["request_id"])).toPandas()


def hours_by_hand(rows: pd.DataFrame) -> dict:
    late = rows.received_at >= rows.hour_start + pd.Timedelta(hours=3)
    kinds = rows.decision.map({"FLAG_FRAUD": 0, "MANUAL_REVIEW": 1, "ALLOW": 2}).where(~late, 3)
    return {h.to_pydatetime(): tuple((kinds[g.index] == k).sum() for k in range(4)) for h, g in rows.groupby("hour_start")}


def test_hours_are_published_once_and_late_requests_kept_apart(spark, sf001, tmp_path):
    requests = spark.read.schema(TIMED_REQUEST_SCHEMA).parquet(table_path(sf001, "timed_requests"))
    want = hours_by_hand(decided_requests(spark, sf001, requests))
    got = {r["hour_start"]: tuple(r)[1:] for r in streams.decision_windows_stream(spark, sf001).collect()}
    assert got == want and sum(r[3] for r in got.values()) > 0

    # The same requests in six deliveries, read one at a time.
    ordered, source = requests.toPandas().sort_values("received_at"), str(tmp_path / "requests")
    model, folder = TR.load_model(spark, sf001, "gbt_depth4"), str(tmp_path / "out")
    for k in range(6):
        part = ordered.iloc[k * len(ordered) // 6 : (k + 1) * len(ordered) // 6]
        spark.createDataFrame(part, TIMED_REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        timed.publish_hours(spark, model, (source, None), folder)
    published = spark.read.parquet(f"{folder}/hours").collect()
    assert len(published) == len({r["hour_start"] for r in published}) > 0
    assert all(tuple(r)[1:] == want[r["hour_start"]][:3] for r in published)
    assert {r["hour_start"]: tuple(r)[1:] for r in timed.hours_so_far(spark, model, requests, folder).collect()} == want


def runs_by_hand(rows: pd.DataFrame) -> set:
    found = set()
    for card, r in rows.sort_values("paid_at").groupby("card_id"):
        for _, run in r.groupby((r.paid_at.diff() > pd.Timedelta(minutes=10)).cumsum()):
            if len(run) >= 5:
                times = run.paid_at.min().to_pydatetime(), run.paid_at.max().to_pydatetime()
                found.add((card, *times, len(run), run.merchant_id.nunique(), round(run.charged.sum(), 4), (run.decision == "FLAG_FRAUD").sum()))
    return found


def test_card_runs_equal_a_recount(spark, sf001):
    requests = spark.read.schema(TIMED_REQUEST_SCHEMA).parquet(table_path(sf001, "timed_requests"))
    got = {(*tuple(r)[:5], round(r["total_amount"], 4), r["n_flagged"]) for r in streams.card_runs_stream(spark, sf001).collect()}
    assert got == runs_by_hand(decided_requests(spark, sf001, requests)) and got


def test_runs_go_on_across_hours(spark):
    rng, start = random.Random(6), datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = []
    for card in range(4):
        at = start
        for i in range(400):
            at += timedelta(seconds=rng.choice([60, 300, 600, 601, 1500] if card else [60, 600]))
            rows.append((1000 * card + i, card, rng.randrange(5), at, 1.5, "ALLOW", at.replace(minute=0, second=0)))
    names = "request_id long, card_id long, merchant_id long, paid_at timestamp, charged double, decision string, hour_start timestamp"
    requests = spark.createDataFrame(rows + rows[:50], names)
    got = {(*tuple(r)[:5], round(r["total_amount"], 4), r["n_flagged"]) for r in timed.card_runs(requests).collect()}
    assert got == runs_by_hand(requests.dropDuplicates(["request_id"]).toPandas())


def test_card_runs_are_the_same_from_a_table_of_several_files(spark, sf0001, tmp_path):
    for name in ("model_registry", "model_trees"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    spark.read.parquet(table_path(sf0001, "timed_requests")).repartition(3).write.parquet(table_path(str(tmp_path), "timed_requests"))
    got, want = (sorted(map(tuple, streams.card_runs_stream(spark, base).select("card_id", "first_at", "n_requests").collect())) for base in (str(tmp_path), sf0001))
    assert got == want and got


def test_more_values_are_compared_in_more_tasks(spark):
    def tasks(n: int) -> int:
        values = spark.range(n).select(F.col("id").cast("double").alias("value"))
        bounds = range_bounds(values, "value", 1000)
        return spread(with_bucket(values, "value", bounds), ["_bucket"], bounds).rdd.getNumPartitions()

    assert tasks(40_000) >= 4 * tasks(10_000) - 4 >= 36


def test_drift_is_the_same_in_any_number_of_buckets(spark):
    rows = spark.range(3000).select((F.col("id") % 701).cast("double").alias("a"), F.when(F.col("id") % 3 > 0, -F.col("id") / 7).alias("b"))
    one, many = (sorted(map(tuple, distribution_distance(rows, rows.where("a > 90 or b < -200"), ["a", "b"], n).collect())) for n in (1 << 20, 100))
    assert one == many and one[0][4] > 0
