"""Where jobs keep the tables they write.

Stored targets and other written tables live under the shared folder the
cluster names in ``spark.checkpoint.dir``, so every executor (and a restarted
driver) can read them and lineage is cut at each written table. Only a
local-mode session without that setting gets a fresh temporary folder, as in
tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions if missing."""
    root = spark.conf.get(_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vaultline-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
