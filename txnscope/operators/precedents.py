"""The nearest earlier rows of each case, exactly, by distance over the model inputs.

Known rows gather around pivots in cells.  Each case first searches the nearest cell that holds anything earlier.
The triangle inequality then tells which other cells may hold nearer rows, and only those are searched.  Cells
and cases are cut into blocks, so a task never holds more than a block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.operators.shipping import ship_by_value
from txnscope.operators.smote import BLOCK_ROWS, MAX_CELLS, block_topk
from txnscope.sources.storage import shared_root

ship_by_value(__name__)

FOUND = "q long, nb long, dist double"


def nearest_earlier(cases: DataFrame, known: DataFrame, inputs: list[str], id_col: str, time_col: str, k: int, seed: int = 42, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(case id ``q``, known id ``nb``, ``dist``, ``rank`` 1..k) among known rows with a smaller ``time_col``.

    Ties go to the smaller id.  Cases with fewer than k earlier rows have fewer, or none.
    """
    shared_root(known.sparkSession)
    cases, known = (df.select(id_col, time_col, *inputs).checkpoint() for df in (cases, known))
    n_known = known.count()
    if not n_known:
        return known.sparkSession.createDataFrame([], f"{FOUND}, rank int")
    rows_each = max(block_rows, -(-n_known // MAX_CELLS))
    n_cells, case_blocks = -(-n_known // rows_each), max(1, -(-cases.count() // block_rows))
    first = known.orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), id_col).limit(n_cells)
    pivots = np.array([list(r) for r in first.select(*inputs).collect()], dtype=float).reshape(-1, len(inputs))

    def distances(pdf: pd.DataFrame) -> np.ndarray:
        x = pdf[inputs].to_numpy(dtype=float)
        return np.stack([np.sqrt(((x - p) ** 2).sum(1)) for p in pivots], 1)

    def place(batches):
        for pdf in batches:
            d = distances(pdf)
            yield pdf.assign(_cell=d.argmin(1), _far=d.min(1))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in known.schema)
    placed = known.mapInPandas(place, f"{schema}, _cell long, _far double").checkpoint()
    cells = placed.groupBy("_cell").agg(F.count("*").alias("n"), F.max("_far").alias("radius"), F.min(time_col).alias("since")).toPandas().set_index("_cell").reindex(range(n_cells))
    radius, since = cells["radius"].fillna(0).to_numpy(float), cells["since"].fillna(np.inf).to_numpy(float)
    blocks = np.ceil(cells["n"].fillna(0).to_numpy(float) / rows_each).astype(int)
    start = np.cumsum(blocks) - blocks
    layout = known.sparkSession.createDataFrame([(c, int(start[c]), int(max(blocks[c], 1))) for c in range(n_cells)], "_cell long, _start int, _blocks int")
    block = F.col("_start") + F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), "_blocks").cast("int")
    placed = placed.join(F.broadcast(layout), "_cell").select(id_col, time_col, *inputs, block.alias("_block"))

    def choose(batches):
        """Blocks to search: those of the nearest cell at first, then those of all others that may hold nearer rows."""
        for pdf in batches:
            d = np.where(since < pdf[time_col].to_numpy(dtype=float)[:, None], distances(pdf), np.inf)
            home = np.arange(n_cells) == d.argmin(1)[:, None]
            if "_kth" in pdf:
                chosen = ~home & ((d - radius) * (1 - 1e-9) <= pdf["_kth"].to_numpy()[:, None])
            else:
                chosen = home
            ids = [[b for c in np.flatnonzero(row) for b in range(start[c], start[c] + blocks[c])] for row in chosen & np.isfinite(d)]
            yield pdf[[id_col, time_col, *inputs]].assign(_search=ids)

    def topk(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return block_topk(q, c, inputs, id_col, k, time_col)

    def search(asked: DataFrame) -> DataFrame:
        group = ["_part", "_block"]
        part = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(case_blocks)).alias("_part")
        queries = asked.mapInPandas(choose, f"{schema}, _search array<int>").select(part, F.explode("_search").alias("_block"), id_col, time_col, *inputs)
        met = placed.join(queries.select(*group).distinct(), "_block")
        met = met.select(*(F.col(c).alias(c) for c in met.columns))
        return queries.groupBy(*group).cogroup(met.groupBy(*group)).applyInPandas(topk, FOUND)

    rank = F.row_number().over(Window.partitionBy("q").orderBy("dist", "nb"))
    near = search(cases).withColumn("rank", rank).where(F.col("rank") <= k).checkpoint()
    kth = near.where(F.col("rank") == k).select(F.col("q").alias(id_col), F.col("dist").alias("_kth"))
    others = search(cases.join(kth, id_col, "left").fillna(float("inf"), ["_kth"]))
    return near.drop("rank").union(others).withColumn("rank", rank).where(F.col("rank") <= k)
