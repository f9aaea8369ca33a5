"""Transactions from headered CSV exports whose columns may come in any order, with others among them."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.schema import EXPECTED_COLUMNS, TXN_SCHEMA

REQUIRED = ["txn_id", *EXPECTED_COLUMNS]
_NUMBER = r"^\s*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|NaN|[-+]?Infinity)\s*$"
_WHOLE = r"^\s*([-+]?\d+)(\.0*)?\s*$"


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names of one file; reads no more than its first line."""
    line = spark.read.text(path).first()
    return tuple(next(csv.reader([line["value"].removeprefix("\ufeff")]), [])) if line else ()


def _typed(name: str, kind: T.DataType) -> Column:
    """A field as a number; other text counts as null."""
    if isinstance(kind, T.DoubleType):
        return F.when(F.col(name).rlike(_NUMBER), F.col(name).try_cast(kind))
    return F.regexp_extract(name, _WHOLE, 1).try_cast(kind)


def read_csv_transactions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(raw transactions, rejected files) of all CSV files in a folder.

    Columns are taken by exact name, and extra ones are ignored.  A file that lacks a required column is
    rejected as a whole, and listed with what it lacks.  An empty field is null; ``NaN``, ``Infinity`` and
    ``-Infinity`` stand for themselves.  Files with equal headers are read together.  Only files with
    extra columns may have line breaks inside fields, so all others are split among tasks.
    """
    files = [r["path"] for r in spark.read.format("binaryFile").load(folder).select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda path: _header(spark, path), files))
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    rejected = []
    for path, header in zip(files, headers, strict=True):
        missing = [c for c in REQUIRED if c not in header]
        if missing:
            rejected.append((path, ", ".join(missing)))
        else:
            layouts[header].append(path)
    tables = [_read_layout(spark, header, paths) for header, paths in sorted(layouts.items())]
    empty = spark.createDataFrame([], TXN_SCHEMA)
    return reduce(DataFrame.unionByName, tables) if tables else empty, spark.createDataFrame(rejected, "path string, missing_columns string")


def _read_layout(spark: SparkSession, header: tuple[str, ...], paths: list[str]) -> DataFrame:
    """Files with one header.  Fields are named by position first, as names may differ in case alone."""
    fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
    extra = any(name not in TXN_SCHEMA.fieldNames() for name in header)
    rows = spark.read.schema(fields).option("header", True).option("multiLine", extra).option("escape", '"').csv(paths)
    columns = [_typed(f"c{header.index(f.name)}", f.dataType) if f.name in header else F.lit(None).cast(f.dataType) for f in TXN_SCHEMA]
    return rows.select(*(c.alias(f.name) for c, f in zip(columns, TXN_SCHEMA, strict=True)))
