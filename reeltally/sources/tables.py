"""Named tables in the session catalog, stored under the shared work folder.

Tables are external Parquet tables at explicit paths, so their files live in
the shared folder and a new session can register them again. Two ways of
writing:

* :func:`save_table` replaces a table whose new contents do not read from it
  (the served table, report tables). Overwrite semantics make a rerun after a
  stop end in the same state as one clean run.
* :func:`replace_table_version` replaces a table whose new contents *are*
  computed from it (an in-place merge). The new contents go to a fresh version
  folder and the table is pointed at it only after the write succeeded, so a
  stop part-way leaves the previous version in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.workspace import work_dir

BASE_PROPERTY = "reeltally.base"


def table_location(spark: SparkSession, name: str) -> str:
    return work_dir(spark, "tables", name.replace(".", "/"))


def ensure_namespace(spark: SparkSession, name: str) -> None:
    """Create the database of a qualified table name, under the shared work folder."""
    if "." in name:
        database = name.split(".")[0]
        location = work_dir(spark, "databases", database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as table ``name`` with ``mode`` and return the table."""
    spark = df.sparkSession
    ensure_namespace(spark, name)
    df.write.mode(mode).format("parquet").option("path", table_location(spark, name)).saveAsTable(name)
    return spark.table(name)


def create_table_if_absent(df: DataFrame, name: str) -> DataFrame:
    """Create table ``name`` from ``df`` only when no such table exists yet."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        ensure_namespace(spark, name)
        location = work_dir(spark, "tables", name.replace(".", "/"), uuid.uuid4().hex)
        df.write.mode("errorifexists").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return next((r["value"] for r in rows if r["key"] == key), None)


def point_table(spark: SparkSession, name: str, location: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Make table ``name`` show the Parquet files at ``location``; what it showed before stays where it is."""
    ensure_namespace(spark, name)
    props = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        if props:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
        spark.catalog.refreshTable(name)
    else:
        clause = f" TBLPROPERTIES ({props})" if props else ""
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'{clause}")
    return spark.table(name)


def replace_table_version(df: DataFrame, name: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a new version folder, then point table ``name`` at it."""
    spark = df.sparkSession
    location = work_dir(spark, "tables", name.replace(".", "/"), f"v-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(location)
    return point_table(spark, name, location, properties)
