"""Where intermediate and output tables go.

Jobs cut long lineage by checkpointing to the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so a lost executor never forces the whole
parse to be recomputed and query plans stay small.  Output tables of a run are
written under the same shared folder, in a new sub-folder per run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster the setting is required.  A single-machine ``local`` session
    without one gets a fresh temporary folder, which is shared by definition.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="feeledger-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's checkpoint folder the SparkContext's as well."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` and return the truncated-lineage copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output tables under the checkpoint root."""
    return f"{checkpoint_root(spark)}/feeledger-runs/{name}-{uuid.uuid4().hex}"
