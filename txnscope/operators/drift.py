"""Field-by-field comparison of two tables' distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.operators.ordering import ROWS_PER_BUCKET, range_bounds, running_totals, spread, with_bucket


def _values(df: DataFrame, fields: list[str], is_left: bool) -> DataFrame:
    """One row per field and input row."""
    return df.select(*[F.col(f).cast("double").alias(f) for f in fields]).unpivot([], fields, "field", "value").withColumn("is_left", F.lit(is_left))


def _median(count: str) -> Column:
    """Mean of the two middle values, which are the same one for odd counts."""
    total = F.col(f"total_{count}")
    middles = [F.min(F.when(F.col(f"cum_{count}") > F.floor(half / 2), F.col("value"))) for half in (total - 1, total)]
    return (middles[0] + middles[1]) / 2


def distribution_distance(left: DataFrame, right: DataFrame, fields: list[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per field: ``n_left``, ``n_right``, ``n_null`` (of the right side), ``distance`` and both medians.

    ``distance`` is the largest gap between the shares of values at or below a number (Kolmogorov-Smirnov).  It
    and the medians are null where a side has no values.
    """
    both = _values(left, fields, True).union(_values(right, fields, False)).where("value is not null")
    bounds = range_bounds(both, "value", rows_per_bucket)
    placed = spread(with_bucket(both, "value", bounds), ["field", "_bucket"], bounds)
    counts = placed.groupBy("field", "_bucket", "value").agg(F.count_if("is_left").alias("left"), F.count_if(~F.col("is_left")).alias("right"))
    totals = running_totals(counts, ["field"], "value", ["left", "right"], bounds=bounds)
    gap = F.abs(F.col("cum_left") / F.nullif("total_left", F.lit(0)) - F.col("cum_right") / F.nullif("total_right", F.lit(0)))
    found = totals.groupBy("field").agg(F.max("total_left").alias("n_left"), F.max("total_right").alias("n_right"), F.max(gap).alias("distance"), _median("left").alias("left_median"), _median("right").alias("right_median"))
    nulls = _values(right, fields, False).where("value is null").groupBy("field").agg(F.count("*").alias("n_null"))
    named = left.sparkSession.createDataFrame([(f,) for f in fields], "field string").join(found, "field", "left").join(nulls, "field", "left")
    known = F.col("distance").isNotNull()
    return named.select(
        "field",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_left", "n_right", "n_null")],
        "distance",
        *[F.when(known, F.col(c)).alias(c) for c in ("left_median", "right_median")],
    )
