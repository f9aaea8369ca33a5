"""Helpers shared by the corpus operators: stored intermediate tables and text batches."""

from __future__ import annotations

import os
import shutil
import site
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.sources.storage import run_dir


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, unless their Python path already leads to it."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = [os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep), *site.getsitepackages()]
    context = spark.sparkContext
    if root not in map(os.path.abspath, filter(None, known)) and not any("txnscope.zip" in x for x in context.listFiles):
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="txnscope-"), "txnscope"), "zip", root, "txnscope")
        context.addPyFile(archive)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The table outlives the executors that wrote it, and later steps read only the columns they need.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows stored with a key of their own, and the name of its column; ids may be null or repeat."""
    key = "_row"
    while key in docs.columns:
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered"), key


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets


def text_chunks(column: pa.Array, max_bytes: int = 1 << 18, max_rows: int = 4096) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``: first row, end row, bytes, offsets.

    Working arrays take up to a hundred bytes for each byte of text, and a Python worker keeps what it once used.
    """
    if not len(column):
        return
    data, offsets = texts_of(column)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), lo + max_rows, len(column))
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str], most: int | None = None) -> Iterator[pa.Table]:
    """Consecutive rows with equal integer keys, as one table each, or several of at most ``most`` rows."""
    held, size, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys], 1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), len(batch)]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(values[lo].tolist())
            while lo < hi:
                if held and (key != last or size == most):
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
                take = hi - lo if most is None else min(hi - lo, most - size)
                held.append(batch.slice(lo, take))
                size, lo, last = size + take, lo + take, key
    if held:
        yield pa.Table.from_batches(held)
