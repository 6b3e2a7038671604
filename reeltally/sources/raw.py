"""Loading of the raw inputs from a folder of Parquet or CSV dumps.

Each loader reads one dataset, checks that the required columns are
present, and fixes the types the rest of the job relies on: ``id`` as a 64-bit
integer, the raw text columns as strings, the price index as a double. Reads
stay lazy, so Catalyst prunes unused columns and pushes filters to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.schemas import (
    CATALOG_REQUIRED,
    CREDITS_REQUIRED,
    INDEX_REQUIRED,
    REFRESH_REQUIRED,
    require_columns,
)
from reeltally.sources.csv import read_export_text

CATALOG_TABLE = "film_catalog"
CREDITS_TABLE = "film_credits"
INDEX_TABLE = "cpi_monthly"
REFRESH_TABLE = "catalog_refresh"


def table_path(folder: str, name: str) -> str:
    """Pattern of the dataset ``name`` inside ``folder``: ``<name>.parquet`` or, for CSV dumps, ``<name>.csv``."""
    return os.path.join(folder, f"{name}.{{parquet,csv}}")


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The dataset from Parquet or, if there is none, from headered CSV with every column as text."""
    parquet = os.path.join(folder, f"{name}.parquet")
    path = spark._jvm.org.apache.hadoop.fs.Path(parquet)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.parquet(parquet)
    return read_export_text(spark, os.path.join(folder, f"{name}.csv"))


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to their types and every other column to text."""
    return df.select(*[F.col(c).cast(types.get(c, "string")).alias(c) for c in df.columns])


def load_catalog(spark: SparkSession, folder: str, name: str = CATALOG_TABLE) -> DataFrame:
    """Raw catalog records: ``id`` as bigint, every other column as text."""
    df = require_columns(_read(spark, folder, name), CATALOG_REQUIRED, name)
    return typed(df, {"id": "bigint"})


def load_credits(spark: SparkSession, folder: str, name: str = CREDITS_TABLE) -> DataFrame:
    """Raw credits records, every column as text."""
    df = require_columns(_read(spark, folder, name), CREDITS_REQUIRED, name)
    return typed(df, {})


def load_index(spark: SparkSession, folder: str, name: str = INDEX_TABLE) -> DataFrame:
    """Raw monthly price index: ``observation_date`` text, ``CPIAUCSL`` double."""
    df = require_columns(_read(spark, folder, name), INDEX_REQUIRED, name)
    return typed(df, {"CPIAUCSL": "double"})


def load_refresh(spark: SparkSession, folder: str, name: str = REFRESH_TABLE) -> DataFrame:
    """Raw refresh feed: catalog columns as text plus the two zone-less timestamps."""
    df = require_columns(_read(spark, folder, name), REFRESH_REQUIRED, name)
    return typed(df, {"id": "bigint", "snapshot_ts": "timestamp_ntz", "ingested_at": "timestamp_ntz"})


def spread(df: DataFrame) -> DataFrame:
    """The rows dealt evenly over the cluster, for work that costs more than reading them.

    A file written as one large row group is read by one task, which would
    otherwise do all the work that follows on its rows.
    """
    return df.hint("rebalance")
