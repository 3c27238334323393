"""Session helpers: where jobs put the tables they write.

Jobs write their outputs below the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), so a lost executor
or a restarted job finds them again. Only a local session without that setting
gets a fresh private folder, the way a test run would.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables and models written by jobs in this session."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for job outputs and checkpoints"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="bourse-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def output_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Path of a job output below :func:`shared_dir`; jobs over other inputs have other folders."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "bourse", source, *parts)


def run_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A folder of its own for one run's output, so that a later run leaves what an earlier one returned as it is."""
    return output_path(spark, base_dir, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: set the checkpoint folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
