"""Where jobs put what they write.

Jobs that store intermediate or final results write under the shared folder
the cluster names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory).  That folder is visible to every executor, so it
survives the loss of any one machine -- unlike a machine-local temp folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory when the setting
    was given through ``setCheckpointDir``.  When neither is set, a session
    with a ``local`` master (one machine, so every folder is shared) gets a
    fresh temporary folder of its own; on a cluster this raises, because a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir "
                "(or SparkContext.setCheckpointDir) to a location all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="featurepanel-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run.

    Every call gets its own folder, so concurrent or repeated runs never
    overwrite each other; the folder must outlive the lazy DataFrames that
    read from it, so nothing here deletes it.
    """
    return f"{shared_root(spark)}/featurepanel/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """``df.checkpoint(eager=True)`` into the shared folder: cuts the lineage
    and keeps the rows where every executor can read them after a loss."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
