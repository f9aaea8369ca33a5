"""The feature scaler: mean and population deviation of amount, time and hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.features import hour_of_day



def fit_scaler_stats(df: DataFrame) -> DataFrame:
    """One row of statistics fitted on ``df``; a zero deviation is reported as 1."""
    src = {"amount": F.col("Amount"), "time": F.col("Time"), "hour": hour_of_day(F.col("Time"))}
    a = df.agg(*[x for k, c in src.items() for x in (F.avg(c).alias(f"{k}_mean"), F.stddev_pop(c).alias(f"{k}_std"))])
    return a.select(
        *[x for k in src for x in (F.col(f"{k}_mean"), F.when(F.col(f"{k}_std") == 0, F.lit(1.0)).otherwise(F.col(f"{k}_std")).alias(f"{k}_std"))]
    )


def fit_scaler(df: DataFrame) -> dict[str, float]:
    """The fitted statistics as a dict (a single small row)."""
    return {k: float(v) for k, v in fit_scaler_stats(df).first().asDict().items()}
