"""Intermediate tables of the corpus jobs, in the cluster's shared folder."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import reeltally

# Removes a query's shuffle files when it ends, not only when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder under ``spark.checkpoint.dir``, which all executors share.

    Only a local session may lack the setting; it gets a temporary folder.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        shared = tempfile.gettempdir()
    return f"{shared.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    work before them, and values such as row numbers stay what they were.
    """
    spark = table.sparkSession
    folder = new_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    result = spark.read.schema(table.schema).parquet(folder)
    _folders[result] = folder
    return result


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` returned, once nothing that is still to run reads them."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def key_columns() -> list[Column]:
    """Two never-null columns that tell documents apart by id and text."""
    return [F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")]


@lru_cache(maxsize=None)
def _send_package(application: str) -> None:
    archive = shutil.make_archive(
        f"{tempfile.mkdtemp(prefix='package-')}/reeltally", "zip", Path(reeltally.__file__).parents[1], "reeltally"
    )
    SparkContext.getOrCreate().addPyFile(archive)


def send_package(spark: SparkSession) -> None:
    """Give the executors this package, once per application, so that they need no installation of it."""
    _send_package(spark.sparkContext.applicationId)
