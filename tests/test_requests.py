"""Request payloads: what counts as one JSON object, and late arrivals in a stream.  The requests are made up."""

from __future__ import annotations
from txnscope.sources import requests as RQ


def test_only_one_strict_json_object_is_a_request(spark):
    payloads = ['{"Time": 5}', "{'Time': 5}", '{"Time": 5} x', '{"Time": 5}, {"Time": 6}', '{"Time": NaN}', "", "[1]", "5", None, '{"Time": "NaN"}', "{}"]
    df = spark.createDataFrame(list(enumerate(payloads)), "request_id long, payload string")
    valid, bad = RQ.conform(df, ["request_id"])
    rows = {r["request_id"]: r["Time"] for r in valid.collect()}
    assert rows == {0: 5.0, 9: None, 10: 0.0}
    assert {r["request_id"] for r in bad.collect()} == set(range(11)) - set(rows)
