"""Session helpers: the shared work folder and a run-scoped layout under it."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every table this library writes and every stream checkpoint lives under it,
    so lost executors can recompute from files every node can read. A local
    session (``local[...]`` master) without the setting gets a fresh local
    folder; on a cluster a missing setting is an error, since a folder on one
    machine is not shared.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on the cluster's shared file system")
        path = (spark.sparkContext.getCheckpointDir() or "").removeprefix("file:")
        if not path:
            path = tempfile.mkdtemp(prefix="strata-")
            log.warning("spark.checkpoint.dir is unset; using local folder %s", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/strata/{job}/{uuid.uuid4().hex}"
