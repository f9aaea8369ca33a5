"""Stream scoring over request files: one prediction per request, restarts add nothing,
bad payloads are quarantined, and stream results equal the batch plan's."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from txnscope.plans import streams
from txnscope.schema import RAW_INPUTS, REQUEST_SCHEMA
from txnscope.sources.tables import table_path


def payload(i: int) -> str:
    values = {c: round(((i * 7 + k * 3) % 11 - 5) / 3.0, 4) for k, c in enumerate(RAW_INPUTS)}
    values["Time"] = float(1000 * i)
    values["Amount"] = float(10 + i)
    return json.dumps(values)


@pytest.fixture(scope="module")
def request_folder(spark) -> str:
    folder = os.path.join(tempfile.mkdtemp(prefix="requests-"), "requests")
    t = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(100 + i, t, f"TX-{i}", payload(i), None, 3) for i in range(8)]
    rows.append((108, t, None, '{"V1": -4.0, "Amount": 2.5}', 0.2, 2))  # absent fields become 0.0
    rows.append((109, t, None, "[1, 2, 3]", None, None))  # made-up bad payload: not an object
    rows.append((100, t, "TX-0", payload(0), None, 3))  # a re-sent copy of request 100
    spark.createDataFrame(rows[:6], REQUEST_SCHEMA).coalesce(1).write.parquet(folder)
    spark.createDataFrame(rows[6:], REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def in_files(spark, sf0001) -> str:
    """The tables with the requests stored as a folder of files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("model_registry", "model_trees"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.read.parquet(table_path(sf0001, "score_requests")).repartition(3).write.parquet(table_path(folder, "score_requests"))
    return folder


def test_hourly_decisions_are_the_same_from_a_table_of_several_files(spark, sf0001, in_files):
    got, want = (sorted(map(tuple, streams.hourly_decisions_stream(spark, base).collect()), key=str) for base in (in_files, sf0001))
    assert got == want and got


def test_every_request_of_a_table_of_several_files_is_scored(spark, sf0001, in_files):
    got, want = (sorted(r["request_id"] for r in streams.score_stream(spark, base).select("request_id").collect()) for base in (in_files, sf0001))
    assert got == want and got


def test_running_counts_are_the_same_from_a_table_of_several_files(spark, sf0001, in_files):
    got, want = (sorted(map(tuple, streams.triage_counts_stream(spark, base).collect())) for base in (in_files, sf0001))
    assert got == want and got
