"""Working directories for intermediate tables and for outputs without an explicit path."""

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nobody has used yet, inside the shared folder in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="daymark-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{unique_name(prefix)}"


def unique_name(prefix: str) -> str:
    """Generate a unique directory or table name by adding a random suffix to ``prefix``."""
    return f"{prefix}_{uuid4().hex[:16]}"
