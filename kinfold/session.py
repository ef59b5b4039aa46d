"""Session helpers: the shared work folder used for checkpoints and job tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_local_dirs: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach
    (HDFS, S3, ...).  Only in local mode, where driver and executors share one
    machine, is an unset value replaced by a fresh local folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not folder:
        folder = _local_dirs.get(sc.applicationId)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running kinfold jobs")
        folder = tempfile.mkdtemp(prefix="kinfold-")
        _local_dirs[sc.applicationId] = folder
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the work folder for one job's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df, free_shuffles: bool = False):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    A reliable checkpoint runs the plan once for its eager count and again
    to write the files; persisting first lets the write read the cached
    blocks.  The cache is released once the checkpoint files exist, so the
    result depends only on those files.  ``free_shuffles`` also removes the
    shuffle files of the plan at once, not when the driver next collects garbage.
    """
    from pyspark import StorageLevel

    work_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        saved = cached.checkpoint(eager=True)
        plan = cached._jdf.queryExecution().toRdd() if free_shuffles else None
    finally:
        cached.unpersist(blocking=free_shuffles)
    if plan is not None:
        plan.cleanShuffleDependencies(True)
    return saved
