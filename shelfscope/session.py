"""Where jobs keep their checkpoints and written tables.

A cluster names a shared folder in ``spark.checkpoint.dir``; every job that
writes intermediate tables, stream checkpoints or results puts them below it.
Only when the session has no such setting and runs in local mode (a local run
or a test) is a fresh local folder created; it is then also registered as the
checkpoint folder of the SparkContext so ``DataFrame.checkpoint()`` works.
A cluster session without the setting is refused: a folder on one machine is
not visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="shelfscope-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path below the scratch root, e.g. for one job run."""
    return f"{scratch_root(spark)}/{kind}/{uuid.uuid4().hex}"
