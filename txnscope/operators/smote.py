"""SMOTE oversampling with an exact or an approximate k-nearest-neighbour search.

Exact search: positives gather around pivots, in blocks of about ``block_rows``.
Each block is searched first.  The triangle inequality then tells which other
blocks can hold nearer rows, and only such pairs of blocks are compared, each in
one task that keeps only each query's k best candidates.  Where positives form
clusters, most pairs are skipped; where they don't, the work stays quadratic.

Approximate search, for minorities too large for that: positives are ordered
along a few seeded random projections and cut into consecutive blocks of
``block_rows`` (once aligned, once shifted by half a block); each block is
searched exactly and the candidates of all blockings are merged per query.
Work grows linearly with the positives and no block exceeds ``block_rows``,
even when many rows share one vector.

Synthetic rows are generated by ``spark.range`` with hashed choices and
interpolated in the JVM.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.operators.ordering import rank_by_hash, running_totals
from txnscope.operators.shipping import ship_by_value
from txnscope.sources.storage import shared_root

ship_by_value(__name__)

BLOCK_ROWS = 4096
PROJECTIONS = 4
#: Distances that a task works out at a time: 8 MB, and a few times that for what is made of them.
PAIRS_AT_ONCE = 1 << 20
#: Pairs whose rows are held side by side at a time.  Where many rows are equal, most pairs are about as near as the k-th.
EXACT_AT_ONCE = 1 << 15
#: Cells whose pivots and radii every task gets: a few megabytes.  Beyond, blocks grow instead.
MAX_CELLS = 4096


def block_topk(q: pd.DataFrame, c: pd.DataFrame, inputs: list[str], id_col: str, k: int, earlier: str | None = None) -> pd.DataFrame:
    """The k nearest candidate rows of every query row (self excluded), ties by smaller id.

    With a column ``earlier``, only candidates with a smaller value there count.

    The expanded form |x|² + |y|² − 2x·y finds, per query, every candidate
    within rounding distance of its k-th smallest value; those few get exact
    distances and are ordered by (distance, id), so equal points are chosen
    the same way in every block.
    """
    empty = pd.DataFrame({"q": pd.Series(dtype="int64"), "nb": pd.Series(dtype="int64"), "dist": pd.Series(dtype="float64")})
    if q.empty or c.empty:
        return empty
    xq = q[inputs].to_numpy(dtype=float)
    xc = c[inputs].to_numpy(dtype=float)
    sq, sc = (xq * xq).sum(1), (xc * xc).sum(1)
    qid = q[id_col].to_numpy()
    cid = c[id_col].to_numpy()
    m = min(k, xc.shape[0])
    step = max(1, PAIRS_AT_ONCE // len(xc))
    found = []
    for some in (slice(i, i + step) for i in range(0, len(xq), step)):
        d2 = sq[some, None] + sc[None, :] - 2.0 * xq[some] @ xc.T
        d2[qid[some, None] == cid[None, :]] = np.inf
        if earlier:
            d2[c[earlier].to_numpy()[None, :] >= q[earlier].to_numpy()[some, None]] = np.inf
        kth = np.partition(d2, m - 1, axis=1)[:, m - 1]
        slack = 1e-9 * (sq[some, None] + sc[None, :] + 1.0)
        rows, cols = np.nonzero((d2 <= kth[:, None] + slack) & np.isfinite(d2))
        parts = (slice(i, i + EXACT_AT_ONCE) for i in range(0, max(1, rows.size), EXACT_AT_ONCE))
        exact = np.concatenate([np.sqrt(((xq[some][rows[part]] - xc[cols[part]]) ** 2).sum(1)) for part in parts])
        order = np.lexsort((cid[cols], exact, rows))
        rows, cols, exact = rows[order], cols[order], exact[order]
        keep = np.arange(rows.size) - np.searchsorted(rows, rows, side="left") < m
        found.append(pd.DataFrame({"q": qid[some][rows[keep]], "nb": cid[cols[keep]], "dist": exact[keep]}))
    return pd.concat(found, ignore_index=True)


def search_own_blocks(pos: DataFrame, inputs: list[str], k: int, id_col: str, n_pos: int, seed: int = 42, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row with its block, its nearest rows inside the block, and the other blocks that may hold nearer ones.

    Columns: the id, ``inputs``, ``_block``, ``_near`` (nb, dist) and ``_search``.  Rows form cells around
    pivots chosen by hash.  A row in another cell is at least as far away as that cell's pivot less its
    radius, so cells where this reaches the k-th distance already found are skipped.  Equally near rows of
    other blocks change nothing, so a cell of equal rows, cut into several blocks, is not compared with itself.
    """
    rows_each = max(block_rows, -(-n_pos // MAX_CELLS))
    n_cells = -(-n_pos // rows_each)
    first = pos.orderBy(F.xxhash64(F.lit(seed), F.lit("knn-pivot"), F.col(id_col)), id_col).limit(n_cells)
    pivots = np.array([list(r) for r in first.select(*inputs).collect()], dtype=float).reshape(-1, len(inputs))

    def distances(x: np.ndarray) -> np.ndarray:
        return np.stack([np.sqrt(((x - p) ** 2).sum(1)) for p in pivots], 1)

    def place(batches):
        for pdf in batches:
            d = distances(pdf[inputs].to_numpy(dtype=float))
            yield pdf.assign(_cell=d.argmin(1), _far=d.min(1))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pos.select(id_col, *inputs).schema)
    placed = pos.select(id_col, *inputs).mapInPandas(place, f"{schema}, _cell long, _far double").checkpoint()
    cells = {r["_cell"]: r for r in placed.groupBy("_cell").agg(F.count(F.lit(1)).alias("n"), F.max("_far").alias("radius")).collect()}
    radius = np.array([cells[c]["radius"] if c in cells else 0.0 for c in range(n_cells)])
    blocks = np.array([-(-cells[c]["n"] // rows_each) if c in cells else 0 for c in range(n_cells)])
    start = np.cumsum(blocks) - blocks
    place_of = F.array(*[F.lit(int(v)) for v in start])[F.col("_cell").cast("int")]
    width = F.array(*[F.lit(int(max(v, 1))) for v in blocks])[F.col("_cell").cast("int")]
    blocked = placed.withColumn("_block", place_of + F.pmod(F.xxhash64(F.lit(seed), F.lit("knn-block"), F.col(id_col)), width).cast("int"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        found = block_topk(pdf, pdf, inputs, id_col, k).groupby("q")
        near = {q: list(zip(g["nb"], g["dist"], strict=True)) for q, g in found}
        mine = [near.get(q, []) for q in pdf[id_col]]
        kth = np.array([n[-1][1] if len(n) == k else np.inf for n in mine])
        least = distances(pdf[inputs].to_numpy(dtype=float)) - radius
        own = int(pdf["_block"].iloc[0])
        todo = (least * (1 - 1e-9) < kth[:, None]) & (blocks > 0)
        ids = [[b for c in np.flatnonzero(row) for b in range(start[c], start[c] + blocks[c]) if b != own] for row in todo]
        return pdf[[id_col, *inputs, "_block"]].assign(_near=[[{"nb": nb, "dist": d} for nb, d in n] for n in mine], _search=ids)

    return blocked.groupBy("_block").applyInPandas(search, f"{schema}, _block int, _near array<struct<nb:long,dist:double>>, _search array<int>").checkpoint()


def nearest_neighbours(pos: DataFrame, inputs: list[str], k: int, id_col: str, n_pos: int, seed: int = 42, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query id, neighbour id, distance, nn_rank 1..k) among the rows of ``pos`` (self excluded).

    Each block's rows meet only those blocks that may hold nearer ones, one pair of blocks to a task.
    Of equally near rows in one block the smaller id counts.
    """
    shared_root(pos.sparkSession)
    w = Window.partitionBy("q").orderBy("dist", "nb")
    if n_pos <= block_rows:
        alone = pos.select(id_col, *inputs).groupBy().applyInPandas(lambda pdf: block_topk(pdf, pdf, inputs, id_col, k), "q long, nb long, dist double")
        return alone.withColumn("nn_rank", F.row_number().over(w))
    own = search_own_blocks(pos, inputs, k, id_col, n_pos, seed, block_rows)
    queries = own.select(F.col("_block").alias("qb"), F.explode("_search").alias("cb"), id_col, *inputs)
    pairs = queries.select("qb", "cb").distinct()
    candidates = own.select(F.col("_block").alias("cb"), id_col, *inputs).join(pairs, "cb")
    # New names, as both sides of the cogroup come from one table.
    candidates = candidates.select(*(F.col(c).alias(c) for c in candidates.columns))

    def topk(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return block_topk(q, c, inputs, id_col, k)

    elsewhere = queries.groupBy("qb", "cb").cogroup(candidates.groupBy("qb", "cb")).applyInPandas(topk, "q long, nb long, dist double")
    inside = own.select(F.col(id_col).alias("q"), F.inline("_near"))
    return inside.unionByName(elsewhere).withColumn("nn_rank", F.row_number().over(w)).where(F.col("nn_rank") <= k)


def approximate_neighbours(
    pos: DataFrame, inputs: list[str], k: int, id_col: str, seed: int = 42, block_rows: int = BLOCK_ROWS, projections: int = PROJECTIONS
) -> DataFrame:
    """(query id, neighbour id, distance, nn_rank 1..k) from random-projection blocks.

    Each projection direction is a seeded Gaussian vector; a hashed jitter far
    below the projection's resolution breaks ties, so equal vectors still
    spread over consecutive blocks.  Positions along each projection come
    from distributed running totals, never from a single-task window.
    """
    rng = np.random.default_rng(seed)
    dirs = rng.standard_normal((projections, len(inputs)))
    jitter = F.pmod(F.xxhash64(F.lit(seed), F.lit("knn-jitter"), F.col(id_col)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    keys = [
        F.struct(F.lit(i).alias("proj"), (sum(F.col(c) * F.lit(float(w)) for c, w in zip(inputs, d)) + jitter * F.lit(1e-9)).alias("key"))
        for i, d in enumerate(dirs)
    ]
    along = pos.select(id_col, *inputs, F.explode(F.array(*keys)).alias("_p")).select(id_col, *inputs, "_p.proj", "_p.key", F.lit(1).alias("one"))
    placed = running_totals(along, ["proj"], "key", ["one"], rows_per_bucket=max(block_rows * 64, 1 << 16))
    half = block_rows // 2
    shifts = F.array(F.lit(0), F.lit(half))
    blocks = placed.select(id_col, *inputs, "proj", F.explode(shifts).alias("shift"), F.col("cum_one").alias("_pos")).withColumn(
        "blk", F.floor((F.col("_pos") - 1 + F.col("shift")) / F.lit(block_rows))
    )

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        return block_topk(pdf, pdf, inputs, id_col, k)

    found = blocks.select("proj", "shift", "blk", id_col, *inputs).groupBy("proj", "shift", "blk").applyInPandas(search, "q long, nb long, dist double")
    best = found.groupBy("q", "nb").agg(F.min("dist").alias("dist"))
    w = Window.partitionBy("q").orderBy("dist", "nb")
    return best.withColumn("nn_rank", F.row_number().over(w)).where(F.col("nn_rank") <= k)


def smote(
    rows: DataFrame,
    inputs: list[str],
    ratio: float = 0.1,
    k: int = 5,
    seed: int = 42,
    id_col: str = "row_id",
    label: str = "Class",
    block_rows: int = BLOCK_ROWS,
    approximate: bool = False,
) -> DataFrame:
    """Input rows (is_synthetic false) plus floor(ratio × n_neg − n_pos) interpolated positives.

    ``approximate`` picks the random-projection neighbour search instead of
    the exact one.
    """
    stats = rows.agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n"), F.max(id_col).alias("top")
    ).first()
    n_pos, n_neg, top = int(stats["p"]), int(stats["n"]), stats["top"]
    n_new = math.floor(ratio * n_neg - n_pos)
    if n_new <= 0:
        raise ValueError(f"positives already reach {ratio} of negatives")
    if n_pos <= k:
        raise ValueError(f"SMOTE needs more than k={k} positives, found {n_pos}")
    # The positives feed the neighbour search, the base rows and the partners;
    # one reliable checkpoint in the shared folder cuts that lineage once.
    shared_root(rows.sparkSession)
    pos = rows.where(F.col(label) == 1).select(id_col, *inputs).checkpoint()
    if approximate:
        nn = approximate_neighbours(pos, inputs, k, id_col, seed, block_rows)
    else:
        nn = nearest_neighbours(pos, inputs, k, id_col, n_pos, seed, block_rows)
    numbered = rank_by_hash(pos, [], seed, "smote-base", id_col, n_pos).withColumn("_i", F.col("rank") - 1).drop("rank")
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("smote-pick"), F.col("id")), F.lit(n_pos * k))
    gap = F.pmod(F.xxhash64(F.lit(seed), F.lit("smote-gap"), F.col("id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    new = rows.sparkSession.range(n_new).select(
        (F.lit(int(top) + 1) + F.col("id")).alias(id_col), (pick / k).cast("long").alias("_i"), (F.pmod(pick, F.lit(k)) + 1).cast("int").alias("nn_rank"), gap.alias("_u")
    )
    vec = F.array(*[F.col(c) for c in inputs])
    xs = numbered.select("_i", F.col(id_col).alias("_x_id"), vec.alias("_xv"))
    ys = pos.select(F.col(id_col).alias("_y_id"), vec.alias("_yv"))
    base = new.join(xs, "_i")
    base = base.join(nn.select(F.col("q").alias("_x_id"), "nn_rank", F.col("nb").alias("_y_id")), ["_x_id", "nn_rank"])
    base = base.join(ys, "_y_id")
    mixed = F.zip_with("_xv", "_yv", lambda a, b: a + F.col("_u") * (b - a)).alias("_v")
    synth = base.select(id_col, mixed).select(
        id_col,
        F.lit(True).alias("is_synthetic"),
        F.lit(1).cast(rows.schema[label].dataType).alias(label),
        *[F.col("_v")[i].alias(c) for i, c in enumerate(inputs)],
    )
    real = rows.select(id_col, F.lit(False).alias("is_synthetic"), label, *inputs)
    return real.unionByName(synth)
