"""Jobs whose purpose is an output: exports, staged files, tables and views.

Outputs live under the shared work folder (see
:mod:`reeltally.sources.workspace`) at fixed locations and are replaced as a
whole on every run, so a rerun, or a run restarted after a stop, ends in the
same state as one clean run on the current inputs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.catalog import FILM_COLUMNS, prepare_catalog
from reeltally.operators.credits import genre_rows_from_prepared, strip_quote_columns
from reeltally.operators.history import version_history
from reeltally.operators.refresh import as_versions, latest_versions, upsert_versions
from reeltally.plans import reports
from reeltally.plans.changes import film_changes
from reeltally.plans.curation import curate_movies, refresh_curated, serve_movies
from reeltally.plans.jobs import CURATED_TABLE, SERVED_TABLE, curated_rows, prepared_catalog, prepared_credits
from reeltally.plans.materialize import files_fingerprint
from reeltally.plans.view_sql import VIEW_SQL
from reeltally.schemas import CATALOG_COLUMNS, CREDITS_COLUMNS, MOVIES_SCHEMA
from reeltally.sources.csv import cast_by_name, export_single_csv, read_csv_text, read_export_text, write_csv
from reeltally.sources.raw import CATALOG_TABLE, load_catalog, load_credits, load_index, load_refresh, table_path
from reeltally.sources.tables import (
    BASE_PROPERTY,
    create_table_if_absent,
    replace_table_version,
    save_table,
    table_property,
)
from reeltally.sources.workspace import work_dir

EXPORT_FILE = "movies.csv"
STAGED_TABLE = "movies_from_export"
MERGED_CATALOG_TABLE = "film_catalog_merged"
HISTORY_TABLE = "film_catalog_history"
REPORTS_NAMESPACE = "reports"


def _movie_types() -> dict[str, str]:
    return dict(field.split(" ", 1) for field in MOVIES_SCHEMA.split(", "))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An export read back by header name and cast to the curated column types."""
    text = read_export_text(spark, path, required=tuple(_movie_types()))
    return cast_by_name(text, _movie_types()).select(*_movie_types())


def export_curated(
    spark: SparkSession, folder: str, curated: DataFrame | None = None, export_folder: str | None = None
) -> str:
    """Write the curated movies as one headered CSV file; return its path.

    The file replaces what ``export_folder`` held, by default a folder of the work area.
    """
    rows = curated if curated is not None else curated_rows(spark, folder)
    return export_single_csv(rows, export_folder or work_dir(spark, "exports", "movies"), EXPORT_FILE)


def csv_export_single_job(spark: SparkSession, folder: str, export_folder: str | None = None) -> DataFrame:
    """Export curated movies as exactly one CSV file and read it back typed."""
    return read_export(spark, export_curated(spark, folder, export_folder=export_folder))


def export_table_name(folder: str) -> str:
    """Name of the table made from the export of ``folder``'s curated movies.

    The name carries a short key of the input folder, so "create only if
    absent" applies per dataset and one session can serve several.
    """
    return f"{STAGED_TABLE}_{hashlib.sha1(folder.encode('utf-8')).hexdigest()[:10]}"


def table_from_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table from the export unless a table of that name exists already."""
    path = export_curated(spark, folder)
    return create_table_if_absent(read_export(spark, path), export_table_name(folder))


def csv_write_staged_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the quote-stripped credits as CSV and read them back as text."""
    staged = strip_quote_columns(load_credits(spark, folder))
    path = work_dir(spark, "staged", "film_credits")
    write_csv(staged, path)
    columns = tuple(c for c in CREDITS_COLUMNS if c in staged.columns)
    return read_csv_text(spark, path, required=columns, missing_tokens=("",)).select(*columns)


def register_dashboard_views(spark: SparkSession, table: str = SERVED_TABLE) -> DataFrame:
    """Create or replace the nine report views over a served table; return each view's row count."""
    for name, query in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(movies=table)}")
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in VIEW_SQL
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionAll(part)
    return out


def register_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the movies table and register the nine dashboard views over it."""
    save_table(serve_movies(curated_rows(spark, folder)), SERVED_TABLE)
    return register_dashboard_views(spark)


def write_partitioned_movies(curated: DataFrame, path: str) -> None:
    """Write curated movies as Parquet, one folder per release year.

    Rows are range-partitioned on (release year, title, runtime) first: Spark
    samples the data to cut balanced ranges, so a busy year is split over
    several tasks, each task holds a contiguous run of years and writes only
    a few year folders, and adaptive execution merges ranges that come out
    small. The output replaces what was at ``path`` as a whole (static
    overwrite, whatever the session's default), so no year folder of an
    earlier run survives.
    """
    with_year = curated.withColumn("release_year", F.year("release_date"))
    (
        with_year.repartitionByRange("release_year", "title_lower", "runtime")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("release_year")
        .parquet(path)
    )


def write_partitioned_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write curated movies partitioned by release year and read them back."""
    path = work_dir(spark, "partitioned", "movies")
    write_partitioned_movies(curated_rows(spark, folder), path)
    return spark.read.parquet(path)


def write_report_tables(served: DataFrame, namespace: str = REPORTS_NAMESPACE) -> DataFrame:
    """Save each dashboard report as table ``<namespace>.<report>``; return row counts."""
    written = [save_table(report(served), f"{namespace}.{name}") for name, report in reports.DASHBOARD_VIEWS.items()]
    counts = [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, table in zip(reports.DASHBOARD_VIEWS, written)
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionAll(part)
    return out


def write_report_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the movies table, then save the nine reports over it as tables."""
    served = save_table(serve_movies(curated_rows(spark, folder)), SERVED_TABLE)
    return write_report_tables(served)


def refresh_movies_end_to_end_job(spark: SparkSession, folder: str, export_folder: str | None = None) -> DataFrame:
    """One entry point: raw inputs to export, served table and nine views.

    The curated rows are computed once, as the curated table. The served
    table and, beside it, the one-file export are made from that. Returns the
    served table.
    """
    curated = curate_movies(load_catalog(spark, folder), load_credits(spark, folder), load_index(spark, folder))
    curated = save_table(curated, CURATED_TABLE)
    served = save_table(serve_movies(curated), SERVED_TABLE)
    export_curated(spark, folder, curated, export_folder)
    register_dashboard_views(spark)
    return served


# Refresh feed merged into the catalog ---------------------------------------


def upsert_catalog_table(spark: SparkSession, folder: str, table: str = MERGED_CATALOG_TABLE) -> DataFrame:
    """Merge the refresh feed of ``folder`` into the catalog table, in place.

    The table starts as the base catalog dump of ``folder`` and each run
    folds the feed into the current version. A fingerprint of the dump's
    files is kept with the table: a replaced dump starts it afresh.
    Applying the same feed again leaves the contents unchanged.
    """
    feed = load_refresh(spark, folder)
    base = files_fingerprint(spark, [table_path(folder, CATALOG_TABLE)])
    if table_property(spark, table, BASE_PROPERTY) != base:
        current = latest_versions(as_versions(load_catalog(spark, folder)))
    else:
        current = spark.table(table)
    return replace_table_version(upsert_versions(current, feed), table, {BASE_PROPERTY: base})


def upsert_catalog_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with the refresh feed merged in: one row per id, newest version.

    ``snapshot_ts`` is reported as a session-time-zone timestamp (the feed's
    zone-less wall clock read in the session's zone).
    """
    merged = upsert_catalog_table(spark, folder)
    return merged.select(*CATALOG_COLUMNS, F.col("snapshot_ts").cast("timestamp").alias("snapshot_ts"))


def refreshed_rows(spark: SparkSession, folder: str, merged: DataFrame) -> DataFrame:
    """The curated movies of a catalog that the feed was merged into.

    Starts from the curated rows of the base dump and recomputes only the
    link keys of records whose current version came from a feed (their old
    and new keys); only those records are cleaned again. The result equals
    a full recomputation over the merged catalog.
    """
    changed = merged.where(F.col("snapshot_ts").isNotNull()).select("id")
    new_rows = merged.join(changed, "id", "left_semi").drop("snapshot_ts")
    new_prepared = prepare_catalog(new_rows).select("id", *FILM_COLUMNS)
    base_prepared = prepared_catalog(spark, folder).select("id", *FILM_COLUMNS)
    credit_rows = genre_rows_from_prepared(prepared_credits(spark, folder))
    _, curated = refresh_curated(
        base_prepared, curated_rows(spark, folder), changed, new_prepared, credit_rows, load_index(spark, folder)
    )
    return curated


def refresh_movies_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated movies after the feed is merged into the catalog, replacing the curated table."""
    return save_table(refreshed_rows(spark, folder, upsert_catalog_table(spark, folder)), CURATED_TABLE)


def refresh_change_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The films that the refresh feed would add to, remove from or change in the curated movies; publishes nothing."""
    merged = upsert_versions(latest_versions(as_versions(load_catalog(spark, folder))), load_refresh(spark, folder))
    return film_changes(curated_rows(spark, folder), refreshed_rows(spark, folder, merged))


def catalog_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each catalog film with its period, written as a table."""
    return save_table(version_history(load_catalog(spark, folder), load_refresh(spark, folder)), HISTORY_TABLE)
