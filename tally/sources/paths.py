"""Work folders for outputs, checkpoints and exports.

Jobs that write (exports, stream checkpoints, merged tables) place their
files under the shared folder the cluster names in ``spark.checkpoint.dir``,
so any executor, and a restarted job, can reach them.  Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's work files.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a temporary folder is made and registered as the checkpoint
    folder; on a cluster an unset value is an error, since a machine-local
    folder would not be visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        # The setting is fixed once the context starts, so the folder is
        # registered as the context's checkpoint folder instead.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tally-work-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"
