"""Isotonic calibration: scores to event rates that never fall as the score rises.

Plot, score by score, the running count of events against the running count of pairs.  The best rates are the
slopes of the lowest convex line under these points.  Each range of points is reduced to its own convex line,
and the lines of a group are then reduced together.  Corners have whole-number coordinates, so n pairs with
e events leave only about the cube root of n x e of them, whatever the number of scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.ordering import ROWS_PER_BUCKET, running_totals

CORNERS = "grp string, x long, y long"


def _convex(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corners of the lowest convex line under each group's points, which come in order of x."""

    def corners(group: str, line: list[tuple[int, int]]) -> pa.RecordBatch:
        x, y = zip(*line, strict=True)
        return pa.record_batch([pa.array([group] * len(line), pa.string()), pa.array(x, pa.int64()), pa.array(y, pa.int64())], names=["grp", "x", "y"])

    group, line = None, []
    for batch in batches:
        for name, x, y in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if name != group and line:
                yield corners(group, line)
                line = []
            group = name
            while len(line) > 1:
                (x0, y0), (x1, y1) = line[-2:]
                if (y1 - y0) * (x - x1) < (y - y1) * (x1 - x0):
                    break
                line.pop()
            line.append((x, y))
    if line:
        yield corners(group, line)


def _rates(lines):
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The slope of the group's line at each row's running count."""
        for batch in batches:
            groups, at = np.array(batch.column("grp").to_pylist(), object), batch.column("cum_n").to_numpy()
            rates = np.zeros(len(batch))
            for name in set(groups.tolist()):
                x, y = lines.value[name]
                mine = groups == name
                k = np.searchsorted(x, at[mine], "left")
                rates[mine] = (y[k] - y[k - 1]) / (x[k] - x[k - 1])
            yield pa.record_batch([*batch.columns[:4], pa.array(rates)], names=["grp", "score", "n", "n_events", "calibrated"])

    return rate


def isotonic_rates(pairs: DataFrame, key: str, label: str = "label", score: str = "score", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per group and distinct score: ``n`` pairs, ``n_events`` with label 1 and the ``calibrated`` rate.

    The rates have the smallest squared error against the labels of all that never fall as the score rises.
    """
    counts = pairs.groupBy(F.col(key).alias("grp"), F.col(score).cast("double").alias("score")).agg(F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("n_events"))
    totals = running_totals(counts, ["grp"], "score", ["n", "n_events"], rows_per_bucket=rows_per_bucket)
    points = totals.select("grp", F.col("cum_n").alias("x"), F.col("cum_n_events").alias("y"))
    points = points.union(counts.select("grp", F.lit(0).alias("x"), F.lit(0).alias("y")).distinct())
    ranges = points.repartitionByRange("grp", "x").sortWithinPartitions("grp", "x").mapInArrow(_convex, CORNERS)
    corners = ranges.repartition("grp").sortWithinPartitions("grp", "x").mapInArrow(_convex, CORNERS).toArrow().sort_by([("grp", "ascending"), ("x", "ascending")])
    names, x, y = np.array(corners["grp"].to_pylist(), object), corners["x"].to_numpy(), corners["y"].to_numpy()
    lines = pairs.sparkSession.sparkContext.broadcast({name: (x[names == name], y[names == name]) for name in set(names.tolist())})
    rated = totals.select("grp", "score", "n", "n_events", "cum_n").mapInArrow(_rates(lines), "grp string, score double, n long, n_events long, calibrated double")
    return rated.withColumnRenamed("grp", key)
