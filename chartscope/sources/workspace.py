"""Where jobs put the files they write when the caller names no location.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir`` (or the checkpoint directory set on the context); every run
takes a fresh sub-folder there, so concurrent or repeated runs never share files and
nothing is ever deleted.  Only a local-mode session without such a setting gets a
private temporary folder, which then also becomes its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a private one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="chartscope-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/chartscope/{purpose}-{uuid.uuid4().hex[:12]}"
