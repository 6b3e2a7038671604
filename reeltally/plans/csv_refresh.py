"""The whole refresh from raw CSV exports into one output folder.

The folder holds the curated movies, the served table and the one-file export.
It needs no metastore: :func:`open_views` gives any later session the dashboard
views over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.curation import curate_movies, serve_movies
from reeltally.plans.outputs import EXPORT_FILE, register_dashboard_views
from reeltally.schemas import CREDITS_REQUIRED, INDEX_REQUIRED
from reeltally.sources.csv import export_single_csv, read_catalog_csv, read_csv_text
from reeltally.sources.raw import typed


def refresh_from_csv(spark: SparkSession, catalog: str, credits: str, index: str, output: str) -> DataFrame:
    """Curate the movies from three CSV exports; return the served rows.

    ``catalog``, ``credits`` and ``index`` are files or folders of headered CSV,
    with columns in any order. ``output`` gets ``curated`` and ``movies``
    (Parquet) and ``export/movies.csv``; a rerun replaces them. A missing
    column fails the run before anything is replaced.
    """
    raw_catalog = typed(read_catalog_csv(spark, catalog), {"id": "bigint"})
    raw_credits = read_csv_text(spark, credits, required=CREDITS_REQUIRED)
    raw_index = typed(read_csv_text(spark, index, required=INDEX_REQUIRED, missing_tokens=("",)), {"CPIAUCSL": "double"})
    output = output.rstrip("/")
    curate_movies(raw_catalog, raw_credits, raw_index).write.mode("overwrite").parquet(f"{output}/curated")
    curated = spark.read.parquet(f"{output}/curated")
    serve_movies(curated).write.mode("overwrite").parquet(f"{output}/movies")
    export_single_csv(curated, f"{output}/export", EXPORT_FILE)
    open_views(spark, output)
    return spark.read.parquet(f"{output}/movies")


def open_views(spark: SparkSession, output: str) -> DataFrame:
    """Register the nine dashboard views over the output folder of an earlier refresh; return their row counts."""
    return register_dashboard_views(spark, f"parquet.`{output.rstrip('/')}/movies`")
