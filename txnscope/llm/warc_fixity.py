"""WARC records and a Merkle audit of their replicas.

Every record is hashed with its place; ordered ranges of offsets are hashed from the hashes inside them,
level by level, up to one root per volume.  Two replicas whose roots agree are equal.  Where they differ
the audit goes down only into ranges whose hashes differ, and ends at the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.llm.common import stored

#: Each range of offsets covers this many ranges of the level below, and the lowest so many bytes.
FAN_OUT = 16
RANGE_BYTES = 1 << 14
VOLUME_RECORDS = 1000


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", volume_records: int = VOLUME_RECORDS) -> DataFrame:
    """Write pages as WARC response records: ``volume``, ``offset``, ``record_id`` and the record's bytes.

    Runs of ``volume_records`` ids share a volume, in id order.  A null url or body is empty; rows without an
    id are left out; rows that repeat an id become records of their own.
    """
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    url = F.coalesce(F.col(url_col), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col(id_col).cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))
    rows = pages.where(F.col(id_col).isNotNull()).select(F.floor(F.col(id_col) / volume_records).alias("volume"), F.col(id_col).cast("long").alias("record_id"), record.alias("record"))
    before = Window.partitionBy("volume").orderBy("record_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("volume", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record_id", "record")


def _leaves(replica: DataFrame) -> DataFrame:
    place = F.concat_ws(":", "volume", "offset", F.coalesce(F.col("record_id").cast("string"), F.lit("")))
    digest = F.sha2(F.concat(place.cast("binary"), F.lit(b":"), F.coalesce("record", F.lit(b""))), 256)
    named = replica.select("volume", "offset", "record_id", digest.alias("digest"))
    return named.where("volume is not null and offset is not null")


def _ranges(level: DataFrame, node: Column) -> DataFrame:
    """Hash each range from the ordered hashes inside it."""
    inside = F.array_sort(F.collect_list(F.struct("node", "digest")))
    joined = F.concat_ws("|", F.transform(inside, lambda x: F.concat_ws(":", x["node"], x["digest"])))
    return level.groupBy("volume", node.alias("parent")).agg(F.sha2(joined, 256).alias("digest")).withColumnRenamed("parent", "node")


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    both = left.withColumnRenamed("digest", "left_digest").join(right.withColumnRenamed("digest", "right_digest"), keys, "full")
    return both.where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records in which two replicas differ.

    Both tables have ``volume``, ``offset``, ``record_id`` and ``record``.  Returns ``volume``, ``offset``,
    ``record_id`` and ``status``: ``altered`` when both hold other bytes there, ``missing`` when only the left
    one has the record, ``extra`` when only the right one has it.  Rows without a volume or an offset have no
    place and are not compared; a null record counts as empty bytes.  A place that one replica holds twice is
    compared as one set of digests.  Equal or empty replicas give no rows.
    """
    sides = [stored(_leaves(x), "leaves") for x in (left, right)]
    bottom = F.floor(F.col("offset") / RANGE_BYTES)
    records = [x.groupBy("volume", "offset", "record_id").agg(F.concat_ws("|", F.array_sort(F.collect_list("digest"))).alias("digest")) for x in sides]
    leaves = [x.select("volume", "offset", F.concat_ws(":", F.lpad("offset", 20, "0"), "record_id").alias("node"), "digest") for x in records]
    levels = [[stored(_ranges(x, bottom), "ranges") for x in leaves]]
    widest = max(x.agg(F.max("node")).first()[0] or 0 for x in levels[0])
    while widest:
        levels.append([stored(_ranges(x, F.floor(F.col("node") / FAN_OUT)), "ranges") for x in levels[-1]])
        widest //= FAN_OUT
    suspects = _differing(*levels.pop(), ["volume", "node"]).select("volume", "node")
    while levels:
        above = suspects.select("volume", F.col("node").alias("parent"))
        inside = [x.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(above, ["volume", "parent"], "left_semi").drop("parent") for x in levels.pop()]
        suspects = _differing(*inside, ["volume", "node"]).select("volume", "node")
    near = suspects.select("volume", F.col("node").alias("parent"))
    inside = [x.withColumn("parent", bottom).join(near, ["volume", "parent"], "left_semi").drop("parent") for x in records]
    status = F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "extra").otherwise("altered")
    return _differing(*inside, ["volume", "offset", "record_id"]).select("volume", "offset", "record_id", status.alias("status"))
