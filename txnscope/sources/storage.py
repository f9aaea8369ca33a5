"""Where jobs write: run folders under the cluster's shared checkpoint directory.

Every job run gets a fresh folder, so a run never mixes its files with an
earlier run's and nothing is ever deleted; readers take the folder the run
returns.  Reports that each run replaces have one lasting folder (see
``sources.published``).  The root is the session's ``spark.checkpoint.dir`` (or the context's
checkpoint directory).  Only a local-mode session without one gets a private
scratch root, since a machine-local folder is meaningless on a cluster.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnscope-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def report_dir(spark: SparkSession, report: str) -> str:
    """The lasting folder of a report whose runs replace each other."""
    return f"{shared_root(spark)}/txnscope/reports/{report}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/txnscope/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
