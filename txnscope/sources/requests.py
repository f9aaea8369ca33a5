"""Scoring requests: parse JSON payloads into the raw transaction columns.

Fields are matched by exact, case-sensitive key.  A numeric value becomes a
double; an explicit null or a non-numeric value gives null; an absent key
gives 0.0; other keys are ignored.  A payload that is not a JSON object
gives no row and goes to quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.schema import RAW_INPUTS

#: Only what the JSON standard allows counts as JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PAYLOAD_STRUCT = ", ".join(f"`{c}` double" for c in RAW_INPUTS)


def parsed(df: DataFrame) -> DataFrame:
    """Adds ``_fields`` (typed values) and ``_keys`` (the object's key map, null when not exactly one object).

    Reading the payload as the only element of an array shows text that follows the object.
    """
    alone = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<map<string,string>>", STRICT)
    keys = F.when(F.size(alone) == 1, F.get(alone, F.lit(0)))
    return df.withColumn("_fields", F.from_json("payload", PAYLOAD_STRUCT, STRICT)).withColumn("_keys", keys)


def is_object() -> Column:
    return F.col("_keys").isNotNull()


def conformed_columns() -> list[Column]:
    return [
        F.when(F.map_contains_key("_keys", F.lit(c)), F.col(f"_fields.`{c}`")).otherwise(F.lit(0.0)).alias(c)
        for c in RAW_INPUTS
    ]


def conform(df: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows: keep + raw inputs, quarantine: original columns + reason)."""
    p = parsed(df)
    valid = p.where(is_object()).select(*keep, *conformed_columns())
    bad = p.where(~is_object()).select(*df.columns, F.lit("payload is not a JSON object").alias("reason"))
    return valid, bad
