"""Where jobs keep the tables they write.

Jobs that write (reports, ingested tables, stream state) put their output under
the shared folder the session names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh temporary folder of its own; a cluster
session without it is an error, since a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="choicelab-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """The folder of one run of ``job`` under the checkpoint root: that of ``run`` if named, else a new one.

    Spark gives each application's checkpoint folder its own name; a named run is found
    again from another application because it lies beside those, not within.
    """
    root = checkpoint_root(spark)
    if run is None:
        return f"{root}/choicelab/{job}/{uuid.uuid4().hex}"
    shared = spark.conf.get("spark.checkpoint.dir", None) or root
    return f"{shared.rstrip('/')}/choicelab/{job}/{run}"
