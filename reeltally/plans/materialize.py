"""Build-once tables keyed by their inputs.

Many reports read the same prepared and curated rows. Rather than recompute
them for each report, the rows are written once to the shared work folder
under a key made from the input files (path, size, modification time) and the
library's own source, and read from there afterwards. A change to an input or
to the code gives a new key, so a stale table is never read. Rows are written
to a fresh sibling folder and renamed into place only when complete, so
readers never see a partial table, and two jobs building the same key at once
do not overwrite each other: the second rename fails, and that job removes
its own copy and reads the first one's.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.workspace import work_dir


@lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of this package's Python sources."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                path = os.path.join(folder, name)
                digest.update(os.path.relpath(path, root).encode())
                with open(path, "rb") as handle:
                    digest.update(handle.read())
    return digest.hexdigest()


def _hadoop_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the input files and the code."""
    return hashlib.sha1(f"{code_version()}|{files_fingerprint(spark, paths)}".encode()).hexdigest()[:20]


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the files at the paths: names, sizes and modification times."""
    digest = hashlib.sha1()
    for path in paths:
        jvm_path, fs = _hadoop_path(spark, path)
        for status in sorted(fs.globStatus(jvm_path) or [], key=lambda s: s.getPath().toString()):
            stack = [status]
            while stack:
                entry = stack.pop()
                if entry.isDirectory():
                    stack.extend(fs.listStatus(entry.getPath()))
                else:
                    digest.update(f"{entry.getPath()}|{entry.getLen()}|{entry.getModificationTime()}".encode())
    return digest.hexdigest()[:20]


def materialized(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``build()``, written once per input fingerprint and then reused."""
    location = work_dir(spark, "materialized", name, input_fingerprint(spark, inputs))
    target, fs = _hadoop_path(spark, location)
    if not fs.exists(target):
        staging = f"{location}.building-{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(staging)
        staged, _ = _hadoop_path(spark, staging)
        fs.mkdirs(target.getParent())
        if not fs.rename(staged, target):
            fs.delete(staged, True)
    return spark.read.parquet(location)
