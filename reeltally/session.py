"""A Spark session configured for the curation jobs.

Adaptive execution re-plans joins and shuffles at run time (broadcasting a
side only when its measured size is small, splitting skewed join keys,
coalescing tiny partitions). Time zone and ANSI mode are pinned so parsing is
the same everywhere. On a cluster, pass the cluster's own settings in
``extra``; ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "reeltally", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``extra``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
