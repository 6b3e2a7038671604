"""Merging a feed of newer catalog record versions into the catalog.

Per film ``id`` the newest version wins: the feed row with the greatest
``snapshot_ts``, or the catalog row when the feed has none (catalog rows carry
a NULL ``snapshot_ts`` and rank below every feed row). Arrival order does not
matter, late rows with a newer snapshot still win, and merging the same feed
again changes nothing, so a retried or restarted merge is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.catalog import keep_first
from reeltally.schemas import CATALOG_COLUMNS


def as_versions(catalog: DataFrame) -> DataFrame:
    """Catalog rows as record versions with a NULL ``snapshot_ts``."""
    return catalog.select(*CATALOG_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("snapshot_ts"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per ``id``: the version with the greatest ``snapshot_ts``.

    Rows sharing ``id`` and ``snapshot_ts`` are copies, so the remaining
    columns only break ties between identical rows. The choice is a
    partial-then-final aggregate per ``id``: an id repeated many times is
    reduced map-side first.
    """
    payload = tuple(c for c in versions.columns if c != "id")
    newest = (F.col("snapshot_ts").isNotNull(), F.col("snapshot_ts"))
    return keep_first(versions, ("id",), newest, payload, descending=True).select(*versions.columns)


def upsert_versions(current: DataFrame, feed: DataFrame) -> DataFrame:
    """``current`` (one version per ``id``, with ``snapshot_ts``) merged with feed rows.

    Rows whose id is not in the feed pass through as they are; the newest
    version is chosen only among the ids that are.
    """
    columns = [*CATALOG_COLUMNS, "snapshot_ts"]
    incoming = feed.select(*columns)
    ids = incoming.select(F.col("id").alias("feed_id")).distinct()
    same = F.col("id").eqNullSafe(F.col("feed_id"))
    touched = current.select(*columns).join(ids, same, "left_semi")
    untouched = current.select(*columns).join(ids, same, "left_anti")
    return untouched.unionByName(latest_versions(touched.unionByName(incoming)))
