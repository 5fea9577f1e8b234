"""Where a job keeps the tables it writes.

Published layers go to a lake folder and stay there.  Intermediate tables go under
``spark.checkpoint.dir``; only a local-mode session without that setting gets a fresh
folder of its own for them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only when the
    session runs in local mode and names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def default_lake(spark: SparkSession) -> str:
    """Where published layers live unless a job is told otherwise: the folder named by
    ``spark.ledgerlens.lake``, or one in the warehouse."""
    inside = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerlens"
    return spark.conf.get("spark.ledgerlens.lake", inside)


def new_run_dir(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder under the checkpoint root for what one job run need not keep."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it,
    so that later passes do not recompute its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
