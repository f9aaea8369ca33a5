"""Near-duplicate embeddings through a neighbour graph refined by NN-descent.

Equal vectors collapse first.  Random hyperplanes order the rest several times, and neighbours in these
orders start the graph.  Then vectors that share a neighbour are compared, round after round, and each
keeps its nearest ones, until hardly any list changes.  Links that reach the threshold join vectors into
groups.  A list full of links may hide more of them, so lists grow to the whole group: its members are
compared with each other in blocks, and every link inside a group counts.  Before that, vectors whose lists
are full of links look for their nearest neighbours outside their own group, until no such link is left.

The search moves codes of one byte per component.  Whole vectors move only where a code says that a link is
likely, and every link is confirmed in double precision.

An audit compares samples of vectors with all others, until enough of them have links.  Recall is the share of
its links that a vector keeps, averaged over these vectors, so that a dense group counts no more than its members
do.  While recall is too low, the search is repeated with twice as many new orders.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.llm.common import runs_of, stored
from txnscope.llm.components import connected_components

THRESHOLD = 0.9
NEIGHBOURS = 6
#: Orders for up to ORDERS_SUFFICE vectors; more vectors get more, by the cube root of their number.
ORDERS = 12
ORDERS_SUFFICE = 20_000
#: Vectors in each sample that the audit compares with all others, how many with links it needs, and the mean
#: share of their links that must have been found.
AUDITED = 2048
ENOUGH_LINKED = 300
RECALL = 0.99
#: Cosines of codes differ from those of the vectors by less than this, but for rare pairs, which the audit counts.
SLACK = 0.01
#: Vectors next to each other in an order that are compared, and the most that meet at a shared neighbour.
WINDOW = 256
ROUNDS = 4
#: Rounds end when fewer than this share of the vectors find a nearer neighbour.
SETTLED = 0.02
BLOCK = 1024
EDGES = "id long, other long, cosine double"


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _units(table: pa.Table, column: str = "vec") -> np.ndarray:
    """Unit vectors of one width: of codes in single precision, of whole vectors in double."""
    packed, width = table.column(column).to_pylist(), table.column("width")[0].as_py()
    kind = {1: np.int8, 4: np.float32, 8: np.float64}[len(packed[0]) // width]
    x = np.frombuffer(b"".join(packed), kind).reshape(len(table), width).astype(np.float32 if kind is np.int8 else np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components as bytes, with a digest; null for vectors that are null, empty or zero or hold a null or non-finite component."""
    for batch in batches:
        kind = np.float32 if pa.types.is_float32(batch.schema.field(1).type.value_type) else np.float64
        packed, widths = [], []
        for x in batch.column(1).to_pylist():
            v = np.array(x or [], np.float64)
            packed.append(v.astype(kind).tobytes() if v.any() and np.isfinite(v).all() else None)
            widths.append(len(v))
        digests = [v and blake2b(v, digest_size=16).digest() for v in packed]
        columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(widths, pa.int64()), pa.array(packed, pa.binary())]
        yield pa.record_batch(columns, names=["vec_id", "digest", "width", "vec"])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as one signed byte per component, in steps of the largest component over 127."""
    for batch in batches:
        for table in runs_of(iter([batch]), ["width"], 4096):
            x = _units(table)
            codes = np.rint(x / np.abs(x).max(1, keepdims=True) * 127).astype(np.int8)
            columns = [table.column(c).combine_chunks() for c in ("id", "width")]
            yield pa.record_batch([*columns, pa.array([c.tobytes() for c in codes], pa.binary())], names=["id", "width", "vec"])


def _orders(orders: int, seed: int):
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once per order, with the sides of 32 random hyperplanes it lies on."""
        for batch in batches:
            for table in runs_of(iter([batch]), ["width"], 4096):
                x = _units(table)
                planes = np.random.default_rng([x.shape[1], seed]).standard_normal((x.shape[1], 32 * orders))
                sides = (x @ planes > 0).reshape(len(x), orders, 32)
                codes = sides @ (1 << np.arange(32, dtype=np.int64))
                for k in range(orders):
                    kept = [table.column(c).combine_chunks() for c in ("id", "group", "vec")]
                    columns = [np.full(len(x), k), _column(table, "width").astype(np.int64), codes[:, k], *kept]
                    yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["nth", "width", "code", "id", "group", "vec"])

    return order


def _edges(ids: np.ndarray, others: np.ndarray, cosines: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([ids, others, cosines.astype(np.float64)], names=["id", "other", "cosine"])


def _nearest(ids: np.ndarray, groups: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The nearest neighbours of each vector within a window, outside its own group."""
    k = min(NEIGHBOURS, len(ids) - 1)
    if k > 0:
        cosines = x @ x.T
        cosines[groups[:, None] == groups[None, :]] = -2
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        best = np.take_along_axis(cosines, near, 1).reshape(-1)
        other = best > -2
        yield _edges(np.repeat(ids, k)[other], ids[near].reshape(-1)[other], best[other])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each run of WINDOW vectors in an order; runs overlap by half."""
    last: tuple | None = None
    for table in runs_of(batches, ["nth", "width"], WINDOW // 2):
        key, run = (table["nth"][0].as_py(), table["width"][0].as_py()), (_column(table, "id"), _column(table, "group"), _units(table))
        if last and last[0] == key:
            yield from _nearest(*(np.concatenate(both) for both in zip(last[1], run, strict=True)))
        else:
            yield from _nearest(*run)
        last = (key, run)


def _shared_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors that meet at one neighbour; report pairs nearer than the farthest one a list holds."""
    for table in runs_of(batches, ["hub"], WINDOW):
        if len(table) > 1:
            ids, groups, x, floor = _column(table, "id"), _column(table, "group"), _units(table), _column(table, "floor")
            cosines = x @ x.T
            a, b = np.nonzero((cosines > floor[:, None] + 1e-12) & (groups[:, None] != groups[None, :]))
            if len(a):
                yield _edges(ids[a], ids[b], cosines[a, b])


def _count_links(threshold: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each vector within a pair of blocks, weighted by the copies at the other end."""
        for table in runs_of(batches, ["root", "one", "two"]):
            ids, x, weight, block = _column(table, "id"), _units(table), _column(table, "copies"), _column(table, "block")
            a, b = np.flatnonzero(block == table["one"][0].as_py()), np.flatnonzero(block == table["two"][0].as_py())
            linked = x[a] @ x[b].T >= threshold
            if table["one"][0] == table["two"][0]:
                np.fill_diagonal(linked, False)
                yield pa.record_batch([ids[a], linked @ weight[b]], names=["id", "n"])
            else:
                yield pa.record_batch([np.r_[ids[a], ids[b]], np.r_[linked @ weight[b], weight[a] @ linked]], names=["id", "n"])

    return count


def _top(edges: DataFrame) -> DataFrame:
    """The nearest neighbours of every vector."""
    best = edges.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("cosine"), "other"))
    return best.withColumn("place", place).where(F.col("place") <= NEIGHBOURS).drop("place")


def neighbour_graph(vectors: DataFrame, known: DataFrame | None = None, effort: int = 1) -> DataFrame:
    """NN-descent over distinct vectors: ``id``, ``other``, ``cosine`` of the nearest ones outside the own group.

    ``vectors`` has ``id``, ``width``, ``group`` and ``vec``.  Vectors also meet at the neighbours in ``known``,
    a graph from an earlier search, which leads from a neighbour in another group to those around it.
    After the first round, only vectors with new neighbours bring others together.  ``effort`` multiplies the number of orders, and each effort has orders of its own.
    """
    total = vectors.count()
    orders = effort * math.ceil(ORDERS * max(1.0, total / ORDERS_SUFFICE) ** (1 / 3))
    ordered = vectors.mapInArrow(_orders(orders, effort), "nth long, width long, code long, id long, group long, vec binary")
    ordered = ordered.repartitionByRange("nth", "width", "code", "id").sortWithinPartitions("nth", "width", "code", "id")
    graph = stored(_top(ordered.mapInArrow(_windows, EDGES)), "neighbours")
    fresh = None
    for _ in range(ROUNDS):
        floors = graph.groupBy("id").agg(F.when(F.count("*") < NEIGHBOURS, -1.0).otherwise(F.min("cosine")).alias("floor"))
        members = vectors.join(floors, "id", "left").fillna(-1.0, ["floor"])
        near = graph if known is None else graph.union(known)
        met = near.select(F.col("id").alias("hub"), F.col("other").alias("id")).union(near.select(F.col("other").alias("hub"), "id"))
        if fresh is not None:
            met = met.join(fresh, "hub", "left_semi")
        met = met.distinct().join(members, "id").select("hub", "width", "id", "group", "floor", "vec")
        found = met.repartition("hub").sortWithinPartitions("hub").mapInArrow(_shared_neighbour, EDGES)
        found = stored(found.distinct().join(graph.select("id", "other"), ["id", "other"], "left_anti"), "neighbours")
        moved = found.select("id").distinct().count()
        fresh = found.select(F.explode(F.array("id", "other")).alias("hub")).distinct()
        graph = stored(_top(graph.union(found)), "neighbours")
        if moved <= SETTLED * total:
            break
    return graph


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table in runs_of(iter([batch]), ["width"], 4096):
            yield _edges(_column(table, "id"), _column(table, "other"), (_units(table) * _units(table, "vec2")).sum(1))


def _links(graph: DataFrame, exact: DataFrame, threshold: float) -> DataFrame:
    """The pairs of a graph over codes whose whole vectors reach the threshold."""
    likely = graph.where(F.col("cosine") >= threshold - SLACK).select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct()
    second = exact.select(F.col("id").alias("other"), F.col("vec").alias("vec2"))
    pairs = likely.join(exact, "id").join(second, "other").select("id", "other", "width", "vec", "vec2")
    return stored(pairs.mapInArrow(_cosines, EDGES).where(F.col("cosine") >= threshold).select("id", "other"), "links")


def _grouped(vectors: DataFrame, roots: DataFrame) -> DataFrame:
    """Vectors with the group that links have put them in so far."""
    return vectors.join(roots.select(F.col("node").alias("id"), "root"), "id", "left").select("id", "width", F.coalesce("root", "id").alias("group"), "vec")


def _join_groups(vectors: DataFrame, exact: DataFrame, graph: DataFrame, found: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Join groups by links that full lists hide: only a vector with nothing but links in its list can have more."""
    while True:
        full = found.where(F.col("cosine") >= threshold - SLACK).groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") >= NEIGHBOURS)
        open_ones = stored(_grouped(vectors.join(full, "id", "left_semi"), roots), "full-lists")
        if open_ones.select("group").distinct().limit(2).count() < 2:
            return roots
        found = neighbour_graph(open_ones, graph)
        links = _links(found, exact, threshold)
        if links.isEmpty():
            return roots
        roots = connected_components(roots.union(links))


def _links_of(asked, threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of the audited vectors (``other``): each one that leaves its group, and for each block the count of all (no ``id``)."""
        for batch in batches:
            for table in runs_of(iter([batch]), ["width"], BLOCK):
                if (width := table["width"][0].as_py()) in asked.value:
                    ids, groups, x = _column(table, "id"), _column(table, "group"), _units(table)
                    others, other_groups, y = asked.value[width]
                    linked = (x @ y.T >= threshold) & (ids[:, None] != others[None, :])
                    a, b = np.nonzero(linked & (groups[:, None] != other_groups[None, :]))
                    yield pa.record_batch([ids[a], others[b], np.zeros(len(a), np.int64)], names=["id", "other", "n"])
                    some = np.flatnonzero(linked.any(0))
                    nobody = pa.nulls(len(some), pa.int64())
                    yield pa.record_batch([nobody, pa.array(others[some]), pa.array(linked[:, some].sum(0))], names=["id", "other", "n"])

    return compare


def _audit(vectors: DataFrame, threshold: float, seed: int) -> tuple[float, DataFrame]:
    """Mean share of its links that a vector has within its group, and the links found outside the groups.

    Samples follow each other until enough vectors with links are found or every vector has been compared.
    """
    samples = math.ceil(vectors.count() / AUDITED)
    linked, kept, missed = 0, 0.0, None
    for k in range(samples):
        sample = vectors.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(samples)) == k).toArrow().sort_by("width")
        asked = {t["width"][0].as_py(): (_column(t, "id"), _column(t, "group"), _units(t)) for t in runs_of(iter(sample.to_batches()), ["width"])}
        compare = _links_of(vectors.sparkSession.sparkContext.broadcast(asked), threshold)
        links = stored(vectors.mapInArrow(compare, "id long, other long, n long"), "audit")
        shares = links.groupBy("other").agg((1 - F.count("id") / F.sum("n")).alias("share"))
        n, share = shares.agg(F.count("*"), F.coalesce(F.sum("share"), F.lit(0.0))).first()
        linked, kept = linked + n, kept + share
        outside = links.where("id is not null").select("id", "other")
        missed = outside if missed is None else missed.union(outside)
        if linked >= ENOUGH_LINKED:
            break
    return (kept / linked if linked else 1.0), missed


def link_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold`` and group them by links.

    Returns one row per input row that has an id: ``vec_id``, ``n_links`` (other vectors linked with it),
    ``component_id`` (the smallest id that links reach) and ``kept`` (it is its own component id).  Vectors
    that are null, empty or zero or hold a null or non-finite component link with nothing, and vectors link
    only with others of their width.  An empty table gives an empty result; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vec")).where("vec_id is not null")
    packed = stored(rows.mapInArrow(_pack, "vec_id long, digest binary, width long, vec binary"), "vectors")
    distinct = packed.where("vec is not null").groupBy("digest", "width", "vec").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")

    exact = distinct.select("id", "width", "vec")
    nodes = stored(exact.mapInArrow(_encode, "id long, width long, vec binary"), "vector-codes")
    graph = neighbour_graph(nodes.withColumn("group", F.col("id")))
    roots = connected_components(_links(graph, exact, threshold))
    found, effort = graph, 1
    while True:
        roots = _join_groups(nodes, exact, graph, found, roots, threshold)
        recall, missed = _audit(_grouped(exact, roots), threshold, effort)
        if recall < 1:
            roots = connected_components(roots.union(missed))
        if recall >= RECALL:
            break
        effort *= 2
        found = neighbour_graph(_grouped(nodes, roots), graph, effort)
        roots = connected_components(roots.union(_links(found, exact, threshold)))
    placed = roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
    sizes = placed.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = placed.join(sizes, "root").withColumnRenamed("node", "id").join(distinct, "id")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = members.select("root", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), "id", "block", "copies", "width", "vec")
    pairs = pairs.repartition("root", "one", "two").sortWithinPartitions("root", "one", "two")
    links = pairs.mapInArrow(_count_links(threshold), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))

    named = distinct.select("digest", "id", "copies").join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    out = packed.join(named, "digest", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
