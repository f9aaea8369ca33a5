"""Distributed running totals and ranks.

A window with no partition key runs in one task, and partitioning by a binary
label or a handful of model names gives only a few.  Both helpers here split
the ordered rows into range buckets, run the window inside each
``(keys, bucket)`` group, and add per-bucket offsets taken from a small table
of bucket totals.  Bucket boundaries only affect balance, never results.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 1 << 14
ROWS_PER_BUCKET = 1 << 20


def bucket_of(value: Column, bounds: list[float]) -> Column:
    """Number of boundaries at or below ``value``, as a balanced CASE tree."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value >= F.lit(bounds[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return build(0, len(bounds))


def range_bounds(
    df: DataFrame,
    col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> list[float]:
    """Approximate equal-count boundaries of ``col``: one count, then one quantile sketch with
    just the boundaries needed, its accuracy scaled to resolve them."""
    n = df.agg(F.count(F.col(col))).first()[0] or 0
    buckets = min(max_buckets, max(1, math.ceil(n / rows_per_bucket)))
    if buckets == 1:
        return []
    fractions = [i / buckets for i in range(1, buckets)]
    qs = df.agg(F.percentile_approx(col, fractions, max(1000, 10 * buckets))).first()[0]
    return sorted({float(v) for v in qs or []})


def with_bucket(df: DataFrame, col: str, bounds: list[float], out: str = "_bucket") -> DataFrame:
    """Add ``out`` = the number of ``bounds`` at or below ``col`` (0 when there are none).

    A few bounds become a small CASE tree; many go through Spark ML's Bucketizer, a JVM
    binary search, so thousands of buckets stay one cheap expression.
    """
    if len(bounds) <= 16:
        return df.withColumn(out, bucket_of(F.col(col), bounds))
    splits = [float("-inf"), *bounds, float("inf")]
    b = Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep")
    return b.transform(df).withColumn(out, F.col(out).cast("int"))


def spread(df: DataFrame, keys: list[str], bounds: list[float]) -> DataFrame:
    """Deal bucketed rows over tasks by ``keys``: the more buckets, the more tasks, so that none grows with the table."""
    if not bounds:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, 4 * (len(bounds) + 1)), *keys)


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    descending: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    bounds: list[float] | None = None,
) -> DataFrame:
    """Add ``cum_<v>`` (sum over rows at or before this one in order, ties included)
    and ``total_<v>`` (sum over the key group) for each value column.

    Rows that already have their ``_bucket`` come with its ``bounds``.
    """
    if bounds is None:
        bounds = range_bounds(df, order, rows_per_bucket)
        d = with_bucket(df, order, bounds)
    else:
        d = df
    o = F.col(order).desc() if descending else F.col(order).asc()
    ob = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    within = Window.partitionBy(*keys, "_bucket").orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.select("*", *[F.sum(v).over(within).alias(f"_in_{v}") for v in values])
    if not bounds:
        whole = Window.partitionBy(*keys)
        return d.select(
            *df.columns,
            *[F.col(f"_in_{v}").alias(f"cum_{v}") for v in values],
            *[F.sum(v).over(whole).alias(f"total_{v}") for v in values],
        )
    totals = d.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(ob).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
        *[F.sum(f"_bt_{v}").over(whole).alias(f"total_{v}") for v in values],
    )
    out = d.join(offsets, [*keys, "_bucket"])
    return out.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}") for v in values],
        *[F.col(f"total_{v}") for v in values],
    )


def seeded_hash(seed: int, purpose: str, id_col: str) -> Column:
    """A reproducible pseudo-random 64-bit key per row, independent of partitioning."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), F.col(id_col))


def rank_by_hash(
    df: DataFrame,
    keys: list[str],
    seed: int,
    purpose: str,
    id_col: str,
    n_rows: int,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``rank`` (1-based) within ``keys`` in seeded-hash order, ties by id.

    The bucket is the hash's top bits, so buckets are balanced without a
    sampling pass; ``n_rows`` only picks how many bits to use.
    """
    bits = max(0, min(16, math.ceil(math.log2(max(1, n_rows) / rows_per_bucket)))) if n_rows > rows_per_bucket else 0
    h = seeded_hash(seed, purpose, id_col)
    d = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0))
    d = d.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy("_h", id_col)))
    if not bits:
        return d.select(*df.columns, F.col("_r").alias("rank"))
    counts = d.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return d.join(offsets, [*keys, "_bucket"]).select(*df.columns, (F.col("_off") + F.col("_r")).alias("rank"))


def value_positions(df: DataFrame, keys: list[str], value: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per (keys, distinct value): ``n_at_value``, 0-based ``first_pos``/``last_pos``
    in ascending order within the key group (ties take consecutive positions), and ``n``.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n_at_value"))
    rt = running_totals(counts, keys, value, ["n_at_value"], rows_per_bucket=rows_per_bucket)
    return rt.select(
        *keys,
        value,
        "n_at_value",
        (F.col("cum_n_at_value") - F.col("n_at_value")).alias("first_pos"),
        (F.col("cum_n_at_value") - 1).alias("last_pos"),
        F.col("total_n_at_value").alias("n"),
    )


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Exact quantiles per key group, linearly interpolated at position q × (n − 1).

    Values are counted per distinct value and located by running totals, so no
    task ever holds a whole group; the result has one row per key group with
    one column per entry of ``qs`` plus ``n``.
    """
    pos = value_positions(df, keys, value, rows_per_bucket)
    n1 = F.col("n") - 1
    aggs = []
    for name, q in qs.items():
        p = F.lit(float(q)) * n1
        lo = F.floor(p)
        hi = F.least(lo + 1, n1)
        covers_lo = (F.col("first_pos") <= lo) & (lo <= F.col("last_pos"))
        covers_hi = (F.col("first_pos") <= hi) & (hi <= F.col("last_pos"))
        aggs += [
            F.max(F.when(covers_lo, F.col(value))).alias(f"_{name}_lo"),
            F.max(F.when(covers_hi, F.col(value))).alias(f"_{name}_hi"),
            F.max(p - lo).alias(f"_{name}_t"),
        ]
    agg = pos.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)
    out = [
        (F.col(f"_{name}_lo") + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")) * F.col(f"_{name}_t")).alias(name)
        for name in qs
    ]
    return agg.select(*keys, "n", *out)
