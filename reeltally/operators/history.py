"""The catalog's history: every version of each film with the period it was valid.

A film has at most one version for each snapshot, because repeats are removed
first, so no film's versions outgrow the number of snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.catalog import keep_first
from reeltally.operators.refresh import as_versions
from reeltally.schemas import CATALOG_COLUMNS


def record_versions(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per film and snapshot; the base dump's record has a NULL ``snapshot_ts``."""
    rows = as_versions(catalog).unionByName(feed.select(*CATALOG_COLUMNS, "snapshot_ts"))
    payload = tuple(c for c in CATALOG_COLUMNS if c != "id")
    return keep_first(rows, ("id", "snapshot_ts"), (), payload, descending=True)


def version_history(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Each film's versions with ``valid_from`` and ``valid_to``.

    ``valid_from`` is NULL for the base dump's record and ``valid_to`` for the
    current one. A version that changes nothing extends the one before it.
    """
    by_film = Window.partitionBy("id").orderBy(F.col("snapshot_ts").asc_nulls_first())
    record = F.struct(*CATALOG_COLUMNS)
    before = F.lag(record).over(by_film)
    changed = record_versions(catalog, feed).withColumn("same", record.eqNullSafe(before)).where(~F.col("same"))
    return changed.select(
        *CATALOG_COLUMNS,
        F.col("snapshot_ts").cast("timestamp").alias("valid_from"),
        F.lead("snapshot_ts").over(by_film).cast("timestamp").alias("valid_to"),
    )


def catalog_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The catalog's records as they stood at ``moment``."""
    at = F.lit(moment)
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*CATALOG_COLUMNS)
