"""Column names and declared types of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

COMPONENTS = [f"V{i}" for i in range(1, 29)]
RAW_INPUTS = ["Time", *COMPONENTS, "Amount"]
EXPECTED_COLUMNS = [*RAW_INPUTS, "Class"]
SCALED = ["Amount_scaled", "Time_scaled", "HourOfDay_scaled"]
MODEL_INPUTS = [*COMPONENTS, *SCALED]

ID = "txn_id"
LABEL = "Class"

TXN_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in RAW_INPUTS]
    + [T.StructField("Class", T.IntegerType()), T.StructField("merchant_id", T.LongType())]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("score", T.DoubleType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("txn_ref", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("threshold_override", T.DoubleType()),
        T.StructField("top_n", T.IntegerType()),
    ]
)

TIMED_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("happened_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)

REASON_TYPE = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("shap_impact", T.DoubleType()),
        T.StructField("direction", T.StringType()),
        T.StructField("explanation", T.StringType()),
    ]
)
