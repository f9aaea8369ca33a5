"""Feature expressions: hour of day and the standardised model inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscope.schema import COMPONENTS


def hour_of_day(time: Column) -> Column:
    """Fractional hour of day of elapsed seconds; non-negative for negative times."""
    return F.pmod(time, F.lit(86400.0)) / 3600.0


def scaled_inputs(scaler: dict[str, float], prefix: str = "") -> dict[str, Column]:
    """The 31 model inputs as expressions over raw columns, given scaler statistics.

    ``scaler`` holds amount/time/hour mean and population deviation; V columns
    pass through unchanged.
    """

    def col(c: str) -> Column:
        return F.col(f"{prefix}{c}")

    out = {c: col(c) for c in COMPONENTS}
    out["Amount_scaled"] = (col("Amount") - F.lit(scaler["amount_mean"])) / F.lit(scaler["amount_std"])
    out["Time_scaled"] = (col("Time") - F.lit(scaler["time_mean"])) / F.lit(scaler["time_std"])
    out["HourOfDay_scaled"] = (hour_of_day(col("Time")) - F.lit(scaler["hour_mean"])) / F.lit(scaler["hour_std"])
    return out
