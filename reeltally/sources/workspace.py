"""Where jobs put their outputs, checkpoints and tables.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``: on a cluster that folder is on a shared file system,
so a lost executor or a restarted driver finds the files again. Only a local
session without that setting gets a fresh folder of its own, which is then
registered as the session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SUBFOLDER = "reeltally"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating one only for local sessions."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and (named := spark.conf.get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(named)
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the "
            "whole cluster can reach before running this job"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared work area, e.g. ``work_dir(spark, 'exports')``.

    The folder depends on the setting alone: Spark's own checkpoint folder has
    a new name in every session, and outputs and stream state must be found again.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
    return "/".join([root, _SUBFOLDER, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared work area."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
