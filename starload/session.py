"""Where a run keeps its files.

Staged datasets, warehouse tables and stream checkpoints must live on storage
every executor can reach.  The cluster names that place in
``spark.checkpoint.dir``; a run takes a fresh folder below it.  Only when the
setting is missing and Spark runs in one process (a laptop or a unit test) is
a temporary folder used instead; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: How stored Parquet tables are written.  Hashed keys fill most of a fact, and zstd halves them where Spark's default can't.
STORED_PARQUET = {"compression": "zstd"}


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="starload-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name unique to this call, below the shared root."""
    return f"{shared_root(spark)}/starload/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
