"""Connected components of a link table of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.common import stored

LINKS = "node long, root long"


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one link from each node to the smallest node it reaches within the task."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while (up := parent.get(x, x)) != root:
            parent[x], x = root, up
        return root

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ra, rb = top(a), top(b)
            if ra != rb:
                lo, hi = (ra, rb) if ra < rb else (rb, ra)
                parent[hi] = lo
                parent.setdefault(lo, lo)
    nodes = np.fromiter(parent, np.int64, len(parent))
    roots = np.fromiter((top(int(x)) for x in nodes), np.int64, len(nodes))
    keep = nodes != roots
    nodes, roots = nodes[keep], roots[keep]
    for i in range(0, len(nodes), 100_000):
        yield pa.record_batch([nodes[i : i + 100_000], roots[i : i + 100_000]], names=["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node``, ``root``, without nodes that are their own root.

    ``links`` has two long columns, in either direction; self links and nulls count for nothing.
    Each round shrinks the links inside every task, points each node to its smallest neighbour and
    ends when every node has one link, to a node that is nobody's child.  The links between rounds
    are stored in the shared folder.
    """
    a, b = links.columns[:2]
    edges = links.select(F.col(a).cast("long"), F.col(b).cast("long")).dropna().where(F.col(a) != F.col(b))
    while True:
        edges = stored(edges.mapInArrow(_forest, LINKS).distinct(), "components")
        least = edges.groupBy("node").agg(F.min("root").alias("least"), F.count("*").alias("n"))
        many = least.where("n > 1").select(F.lit(1).alias("open"))
        chained = edges.join(edges.select(F.col("node").alias("root")).distinct(), "root", "left_semi").select(F.lit(1).alias("open"))
        if many.union(chained).isEmpty():
            return edges
        up = least.select("node", "least")
        across = edges.join(up, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pointers = up.select("node", F.col("least").alias("root"))
        above = pointers.select(F.col("node").alias("root"), F.col("root").alias("grand"))
        jumped = pointers.join(above, "root", "left").select("node", F.coalesce("grand", "root").alias("root"))
        edges = jumped.union(across)
